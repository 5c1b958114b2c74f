"""Remove lines that are duplicated across many documents, using only DataFrame functions.

Line hashes and their document counts are stored in LSM-style levels of sorted runs. Each new batch is filtered with
a sort-merge anti join against the lines already known to be common, then written as a new run. A full level is
compacted into one run at the next level, so each entry is rewritten a logarithmic number of times.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode_outer,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from tillhouse.llm.corpus import (
    WHITE_SPACE,
    document_key,
    temp_column_name,
    text_or_empty,
)
from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.files import FileStore
from tillhouse.storage.scratch import new_scratch_path

_RUN_SCHEMA = "line_hash binary, n_documents long"


@dataclass(frozen=True, order=True)
class SortedRun:
    """The entries for batches ``first`` through ``last``, partitioned and sorted by hash."""

    level: int
    first: int
    last: int

    @property
    def name(self) -> str:
        return f"run-{self.level}-{self.first}-{self.last}"


class LineRuns:
    """Tracks each line's document frequency across the batches added to a shared ``folder``.

    A line is common once it reaches ``min_documents`` and is not counted further, so a folder cannot be reused with a
    different threshold. Runs superseded by compaction remain in the folder but are no longer read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = 10,
        runs_per_level: int = 3,
    ):
        if runs_per_level < 2:
            raise ValueError("A level must hold at least two runs")
        threshold_dir = f"counted-to-{min_documents}"
        if conflicting_dirs := set(FileStore(spark, folder).names("counted-to-*")) - {
            threshold_dir
        }:
            raise ValueError(
                f"The lines in {folder} are {min(conflicting_dirs)}, not {threshold_dir}"
            )
        self._spark = spark
        self._files = FileStore(spark, f"{folder}/{threshold_dir}")
        self._is_common = col("n_documents") >= min_documents
        self._runs_per_level = runs_per_level

    def runs(self) -> list[SortedRun]:
        """Return the active runs, excluding those already compacted into a higher level."""
        stored_runs = sorted(
            SortedRun(*map(int, name.split("-")[1:]))
            for name in self._files.names("run-*")
        )
        active_runs = []
        for run in reversed(stored_runs):
            if not any(
                active_run.first <= run.first <= active_run.last
                for active_run in active_runs
            ):
                active_runs.append(run)
        return active_runs[::-1]

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Count the ``hash_lines`` output for new documents. Batch ids must increase; replays are idempotent."""
        runs = self.runs()
        if all(run.last < batch_id for run in runs):
            counts = lines.groupBy("line_hash").agg(
                count_distinct("document").alias("n_documents")
            )
            known_common = (
                self._read(runs)
                .filter(self._is_common)
                .select(col("line_hash").alias("settled"))
            )
            # The count predicate stops Spark from pushing the join below the aggregation, where hot keys cause skew.
            join_cond = (col("line_hash") == col("settled")) & (col("n_documents") > 0)
            self._write(
                counts.join(known_common.hint("merge"), join_cond, "left_anti"),
                SortedRun(0, batch_id, batch_id),
            )
        self._compact()

    def common_lines(self) -> DataFrame:
        """Return the ``line_hash`` of every common line."""
        return self._merged(self.runs()).filter(self._is_common).select("line_hash")

    def _compact(self) -> None:
        level = 0
        while level <= (runs := self.runs())[-1].level:
            level_runs = [run for run in runs if run.level == level]
            if len(level_runs) >= self._runs_per_level:
                self._write(
                    self._merged(level_runs),
                    SortedRun(level + 1, level_runs[0].first, level_runs[-1].last),
                )
            level += 1

    def _merged(self, runs: list[SortedRun]) -> DataFrame:
        return (
            self._read(runs)
            .groupBy("line_hash")
            .agg(F.sum("n_documents").alias("n_documents"))
        )

    def _read(self, runs: list[SortedRun]) -> DataFrame:
        return self._spark.read.schema(_RUN_SCHEMA).parquet(
            *(f"{self._files.root}/{run.name}" for run in runs)
        )

    def _write(self, entries: DataFrame, run: SortedRun) -> None:
        """Write to a staging directory, then rename it so that readers never see a partial run."""
        staging_dir = f"pending{temp_column_name()}"
        entries.sortWithinPartitions("line_hash").write.parquet(
            f"{self._files.root}/{staging_dir}"
        )
        self._files.rename(staging_dir, run.name)


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return the ``document``, ``position`` and 128-bit ``line_hash`` of every non-blank line.

    The hash ignores leading and trailing whitespace and ASCII case.
    """
    lines = docs.select(document_key().alias("document"), _split_lines().alias("lines"))
    lines = lines.select(
        "document", posexplode_outer("lines").alias("position", "line")
    )
    keys = lines.select(
        "document", "position", btrim("line", lit(WHITE_SPACE)).alias("key")
    ).filter("key <> ''")
    # lower() is much faster than translate() but also changes non-ASCII letters, so use it only on ASCII lines.
    lowercased = when(octet_length("key") == length("key"), lower("key")).otherwise(
        translate("key", string.ascii_uppercase, string.ascii_lowercase)
    )
    return keys.select(
        "document",
        "position",
        unhex(substring(sha2(lowercased, 256), 1, 32)).alias("line_hash"),
    )


def drop_lines(
    docs: DataFrame, lines: DataFrame, hashes_to_drop: DataFrame
) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text``, given the ``hash_lines`` output and the hashes to drop.

    Texts are shuffled at most once and never sorted: the positions to drop are the build side of the hash join, and
    the texts are streamed. The rows of a very common line are spread across many tasks to avoid skew.
    """
    key_col = temp_column_name()
    positions_col = temp_column_name()
    matches = lookup_join(lines, hashes_to_drop, ["line_hash"], "left_semi")
    positions = matches.groupBy(col("document").alias(key_col)).agg(
        collect_set("position").alias(positions_col)
    )
    docs = lookup_join(
        docs.withColumn(key_col, document_key()),
        positions.hint("shuffle_hash"),
        [key_col],
    )

    lines_col = temp_column_name()
    dropped_positions = coalesce(positions_col, array().cast("array<int>"))
    kept_positions = array_except(
        sequence(lit(0), size(lines_col) - 1), dropped_positions
    )
    output_cols = {
        "n_lines": size(lines_col).cast("long"),
        "n_dropped": size(dropped_positions).cast("long"),
        "kept_text": array_join(
            transform(kept_positions, lambda position: col(lines_col)[position]), "\n"
        ),
    }
    return (
        docs.withColumn(lines_col, _split_lines())
        .withColumns(output_cols)
        .drop(key_col, positions_col, lines_col)
    )


def dedup_lines(
    docs: DataFrame, min_documents: int = 10, batches: int = 4, runs_per_level: int = 3
) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text``, which omits lines found in ``min_documents`` or more documents.

    A common line is removed from every document, including the first, so all ``batches`` are counted before any line
    is dropped and the batch count does not affect the result. Blank lines are preserved. Null or empty text counts as
    one blank line. Rows with the same id and text count as one document.
    """
    spark = docs.sparkSession
    folder = new_scratch_path(spark, "lines")
    lines = hash_lines(docs).withColumn("batch", pmod(F.hash("document"), lit(batches)))
    # Partitioning the output by batch would make every task sort its lines and write one file per batch.
    lines.write.parquet(f"{folder}/hashes")
    lines = spark.read.schema(lines.schema).parquet(f"{folder}/hashes")

    runs = LineRuns(spark, f"{folder}/runs", min_documents, runs_per_level)
    for batch_id in range(batches):
        runs.add(batch_id, lines.filter(col("batch") == batch_id))
    return drop_lines(docs, lines, runs.common_lines())


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")
