import re

import pyarrow.parquet as pq
import pytest

from tillhouse.llm.line_dedup import (
    LineRuns,
    SortedRun,
    dedup_lines,
    drop_lines,
    hash_lines,
)


@pytest.mark.parametrize("batches", [1, 5])
def test_line_reaching_threshold_is_removed_from_all_documents(documents, batches):
    texts = [
        "Menu\ntwice\ntwice\ntwice\n\nÉté",
        "\tMENU \r\ntwice\n \nété",
        "menu",
        "own\nowner\n\nÉté",
        "own\nowner\n\nÉté",
        "own\nmenu",
        None,
        "Menu\nnameless",
    ]
    docs = documents(texts, ids=[0, 1, 2, 3, 3, 3, 4, None])
    rows = dedup_lines(
        docs, min_documents=3, batches=batches, runs_per_level=2
    ).collect()
    assert [row[2:] for row in sorted(rows, key=lambda row: texts.index(row.text))] == [
        (6, 1, "twice\ntwice\ntwice\n\nÉté"),
        (4, 1, "twice\n \nété"),
        (1, 1, ""),
        (4, 0, "own\nowner\n\nÉté"),
        (4, 0, "own\nowner\n\nÉté"),
        (2, 1, "own"),
        (1, 0, ""),
        (2, 1, "nameless"),
    ]


def test_runs_are_compacted_sorted_and_survive_restarts_and_replays(
    spark, documents, tmp_path
):
    def make_batch(batch_id):
        return documents(
            [
                f"footer\nown {batch_id}\npair {batch_id // 2}\n{'rare' * (batch_id % 2 == 0)}"
            ],
            ids=[batch_id],
        )

    for batch_id in (0, 1, 1, 2, 3, 0, 4):
        runs = LineRuns(spark, str(tmp_path), min_documents=3, runs_per_level=2)
        runs.add(batch_id, hash_lines(make_batch(batch_id)))
    assert runs.runs() == [SortedRun(0, 4, 4), SortedRun(2, 0, 3)]
    assert (files := list(tmp_path.glob("counted-to-3/run-*/*.parquet")))
    for file in files:
        hashes = pq.read_table(file)["line_hash"].to_pylist()
        assert hashes == sorted(hashes)
    # The footer had already reached the threshold, so the last batch did not store it again.
    assert pq.read_table(tmp_path / "counted-to-3" / "run-0-4-4").num_rows == 3
    assert (
        drop_lines(make_batch(4), hash_lines(make_batch(4)), runs.common_lines())
        .first()
        .kept_text
        == "own 4\npair 2"
    )


def test_resuming_runs_with_different_threshold_raises(spark, documents, tmp_path):
    LineRuns(spark, str(tmp_path), min_documents=2).add(
        0, hash_lines(documents(["footer", "footer"]))
    )
    with pytest.raises(ValueError, match="counted-to-2"):
        LineRuns(spark, str(tmp_path), min_documents=5)


def test_uses_shuffled_hash_join_and_writes_one_hash_file_per_task(
    documents, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduped_df = dedup_lines(
        documents([f"footer\nown {i}" for i in range(40)]).coalesce(1)
    )
    assert {row.kept_text for row in deduped_df.collect()} == {
        f"own {i}" for i in range(40)
    }
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"(\w+Join).* LeftOuter", plan)) == {"ShuffledHashJoin"}
    assert sum("/hashes/" in file for file in deduped_df.inputFiles()) == 1


def test_deduplicates_document_with_many_lines(documents):
    unique_lines = [f"line {i}" for i in range(50_000)]
    docs = documents(["\nshared\n".join(unique_lines), "shared"])
    row = dedup_lines(docs, min_documents=2, batches=1).orderBy("doc_id").first()
    assert (row.n_dropped, row.kept_text) == (49_999, "\n".join(unique_lines))
