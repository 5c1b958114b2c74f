import random

from pyspark.sql.functions import aggregate, col, lit, sequence, when, xxhash64

from tests.llm.texts import random_text
from tillhouse.llm import quality, reports
from tillhouse.llm.corpus import read_corpus


def test_metrics_match_hand_computed_values(documents):
    text = "a b c a b c d\n \n \n#é|\n#é|\n#é| "
    row = quality.with_measures(documents([text])).select(*quality.METRICS).first()
    assert row.asDict() == {
        "n_words": 10,
        "word_chars": 16,
        "n_symbols": 6,
        "n_dup_lines": 1,
        "n_repeat_words": 6,
    }


def test_each_rule_rejects_only_its_target_and_accepts_clean_text(documents):
    rng = random.Random(0)
    lines = [random_text(rng, 10) for _ in range(10)]
    clean = "\n".join(lines)
    # Synthetic low-quality texts, one per rule.
    bad_texts = {
        "few_words": random_text(rng, 49),
        "repeated_phrases": f"{clean} {' '.join(lines[:4])}",
        "repeated_lines": clean + "\nMore" * 7,
        "symbols": clean.replace(" ", "# ", 11),
        "odd_word_length": " ".join(word * 4 for word in clean.split()),
        "shouting": clean.upper(),
        "numbers": " ".join(map(str, range(1000, 1100))),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": clean.replace("\n", "... \n", 4),
    }
    docs = documents([*bad_texts.values(), clean, random_text(rng, 50), None])
    rules = quality.standard_rules()
    rows = docs.select(
        *(predicate.alias(name) for name, predicate in rules.items())
    ).collect()
    assert [[name for name in rules if row[name]] for row in rows] == [
        *([n] for n in bad_texts),
        [],
        [],
        ["few_words"],
    ]
    for keep_metrics in (False, True):
        results = quality.evaluate_quality(docs, keep_metrics).collect()
        assert [row.rejected_by for row in results] == [
            *bad_texts,
            None,
            None,
            "few_words",
        ]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def make_expensive(predicate):
        slow_hash = aggregate(
            sequence(lit(1), col("id") + 20_000),
            col("id"),
            lambda acc, x: xxhash64(acc, x),
        )
        return when(slow_hash != 0, predicate)

    sample_df = spark.range(200).withColumn("text", lit(""))
    rules = {
        "costly": make_expensive(col("id") < 120),
        "idle": make_expensive(col("id") < 0),
        "cheap": col("id") < 100,
    }
    assert [estimate.name for estimate in quality.estimate_rules(sample_df, rules)] == [
        "cheap",
        "costly",
        "idle",
    ]


def test_cascade_short_circuits_after_first_rejection(spark):
    rules = {"fails_on_zero": 6 / col("id") == 3, "zero": col("id") == 0}
    results = quality.apply_cascade(
        spark.range(3), rules, ["zero", "fails_on_zero"]
    ).collect()
    assert results == [(0, "zero", False), (1, None, True), (2, "fails_on_zero", False)]


def test_predictions_match_quality_labels(spark, medium_dir):
    predictions_df = reports.quality_verdicts(spark, medium_dir).join(
        read_corpus(spark, medium_dir, "labels"), "doc_id"
    )
    assert (
        predictions_df.filter("n_words >= 50")
        .selectExpr("avg(int(int(kept) = quality))")
        .first()[0]
        > 0.99
    )
