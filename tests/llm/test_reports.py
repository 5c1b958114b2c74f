"""Tests shared by all reports and operators: edge cases, empty tables, column collisions, SQL parity and plans."""

import random
import re

import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import assert_matches_sql
from tests.llm.texts import EDGE_CASE_TEXTS, make_text_rows, random_text, write_corpus
from tillhouse.llm import bpe, quality, reports
from tillhouse.llm.__main__ import main
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.language import identify_languages, train_language_profiles
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.main_text import TokenWeights, extract_main_text
from tillhouse.llm.toxicity import train_toxicity_model, score_toxicity

REPORTS = [
    reports.document_languages,
    reports.page_main_texts,
    reports.toxicity_scores,
    reports.quality_verdicts,
    reports.language_model_scores,
    reports.token_round_trips,
    reports.benchmark_contamination,
    reports.simhash_groups,
    reports.document_licenses,
    reports.common_line_removal,
]
SQL = {
    reports.quality_verdicts: reports.QUALITY_MEASURES_SQL,
    reports.benchmark_contamination: reports.BENCHMARK_CONTAMINATION_SQL,
    reports.common_line_removal: reports.COMMON_LINE_REMOVAL_SQL,
}
# Operators keyed by one of their output columns.
OPERATORS = {
    "lang_pred": lambda docs: identify_languages(docs, train_language_profiles(docs)),
    "text": lambda docs: extract_main_text(
        docs.withColumn("text", lit("old")), TokenWeights({})
    ),
    "score": lambda docs: score_toxicity(
        docs, train_toxicity_model(docs, docs, steps=1)
    ),
    "kept": lambda docs: quality.evaluate_quality(docs, keep_measures=True),
    "token_ids": lambda docs: bpe.encode(docs, bpe.Tokenizer.from_file()),
    "n_hit": lambda docs: find_contamination(
        docs, docs.withColumn("item_id", col("doc_id"))
    ),
    "licenses": scan_licenses,
    "n_dropped": lambda docs: dedup_lines(docs, batches=1),
}
INTERNAL_COLUMN_NAMES = "count words lines line_hash document position batch term row training fingerprint held_out".split()


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    rng = random.Random(0)
    lines = [*filter(None, EDGE_CASE_TEXTS[:-1]), random_text(rng, 14)]
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 30_000),
        *("\n".join(rng.choices(lines, k=5)) for _ in range(25)),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=[
            row | {"lang": rng.choice(["north", "south", None])}
            for row in make_text_rows(texts)
        ],
        pages=[
            {"page_id": page_id, "html": text} for page_id, text in enumerate(texts)
        ],
        benchmark=make_text_rows([*EDGE_CASE_TEXTS, lines[-1].upper()], "item_id"),
        labels=[
            {"doc_id": doc_id, "toxic": rng.choice([0, 1, None])}
            for doc_id in range(60)
        ],
    )


@pytest.mark.parametrize("report", REPORTS)
def test_one_row_per_input_with_duplicates_null_ids_and_column_collisions(
    spark, odd_dir, tmp_path, report
):
    for name, key in (
        ("documents", "doc_id"),
        ("pages", "page_id"),
        ("benchmark", "item_id"),
        ("labels", "doc_id"),
    ):
        rows = spark.read.parquet(f"{odd_dir}/{name}.parquet").withColumns(
            dict.fromkeys(INTERNAL_COLUMN_NAMES, lit("x"))
        )
        duplicates = rows.where(f"{key} IN (0, 7)")
        rows = rows.union(duplicates).union(duplicates.withColumn(key, lit(None)))
        rows.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = report(spark, str(tmp_path)).drop("url").collect()
    assert sorted(-1 if row[0] is None else row[0] for row in rows) == sorted(
        [-1, -1, 0, 7, *range(40)]
    )
    assert all(value is not None for row in rows for value in row[1:4])


@pytest.mark.parametrize("report", REPORTS)
def test_empty_tables_produce_no_rows(spark, corpus, report):
    assert report(spark, corpus()).collect() == []


@pytest.mark.parametrize("result", OPERATORS)
def test_operator_overwrites_output_column_and_preserves_other_columns(
    documents, result
):
    passthrough_columns = [*INTERNAL_COLUMN_NAMES, "dotted.name"]
    docs = documents(
        ["one text", "another"], lang=["north"] * 2, toxic=[0, 1], html=["<p>a", None]
    ).coalesce(1)
    input_df = docs.withColumns(
        dict.fromkeys({*passthrough_columns, result} - {"text"}, lit("old"))
    )
    df = OPERATORS[result](input_df)
    assert df.columns.count(result) == 1
    assert [
        (row[result] != "old", {row[name] for name in passthrough_columns})
        for row in df.collect()
    ] == [(True, {"old"})] * 2


@pytest.mark.parametrize("report", SQL)
@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_report_matches_reference_sql(spark, request, report, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(report(spark, data_dir).drop("kept"), SQL[report], data_dir)


@pytest.mark.parametrize(
    ("report", "unwanted"),
    [
        (reports.quality_verdicts, "Python|Arrow|Pandas|RDD|Exchange"),
        (reports.common_line_removal, "Python|Arrow|Pandas|RDD"),
        (reports.document_languages, "Exchange"),
        (reports.token_round_trips, "Exchange"),
        (reports.benchmark_contamination, "Exchange"),
        (reports.document_licenses, "Exchange"),
    ],
)
def test_plans_have_no_unnecessary_shuffle_or_python_step(
    spark, small_dir, report, unwanted
):
    assert not re.search(
        unwanted,
        report(spark, small_dir)._jdf.queryExecution().executedPlan().toString(),
    )


def test_report_runs_from_cli(spark, odd_dir, tmp_path):
    main(["document_licenses", odd_dir, str(tmp_path / "licenses")])
    assert spark.read.parquet(str(tmp_path / "licenses")).count() == 40
