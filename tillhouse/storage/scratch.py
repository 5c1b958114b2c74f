"""Scratch folders on shared storage, for intermediate results that must survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """This library's part of the shared folder that ``spark.checkpoint.dir`` names.

    Only a session on a single machine may leave the setting unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tillhouse"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}_{uuid.uuid4().hex[:12]}"


def is_scratch_path(path: str) -> bool:
    """Return whether ``path`` is under a path generated by ``new_scratch_path`` in any session."""
    return re.search(r"/tillhouse/[a-z]+_[0-9a-f]{12}/", path) is not None


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, computing them once and truncating their lineage."""
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
