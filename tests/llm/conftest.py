from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.texts import write_corpus


@pytest.fixture
def documents(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory for document DataFrames. ``ids`` defaults to 0, 1, ...; extra columns are passed as lists."""

    def make_documents(
        texts: list[str | None], ids: list[int | None] | None = None, **columns: list
    ) -> DataFrame:
        ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
        return spark.createDataFrame(
            pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **columns})
        )

    return make_documents


@pytest.fixture
def corpus(tmp_path: Path) -> Callable[..., str]:
    return lambda **tables: write_corpus(tmp_path / "corpus", **tables)
