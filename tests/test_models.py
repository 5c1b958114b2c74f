"""Tests for the ML jobs: quality on held-out data, data leakage and degenerate input."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, timestamp_seconds, when

from tests.comparison import assert_matches_sql, collect_rows, run_sql
from tests.samples import utc
from tillhouse.models import anomalies, forecast, repeat_purchase, segments, sentiment
from tillhouse.plans.gold import MEASURES
from tillhouse.plans.silver import WINDOW_START_SQL
from tillhouse.sources.datasets import read_table

CUTOFF = utc("2024-02-19")


def area_under_curve(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_segments_are_compact_and_assign_customers_to_nearest_centroid(
    spark, medium_dir
):
    result = segments.customer_segments(spark, medium_dir)
    assert_matches_sql(result.drop("segment"), segments.CUSTOMER_TOTALS_SQL, medium_dir)
    customers = result.toPandas()
    features = np.log1p(customers[list(MEASURES)].clip(lower=0).to_numpy())
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(customers.segment) == set(range(5))
    centroids = np.array(
        [features[customers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == customers.segment).mean() >= 0.95
    assert ((features - centroids[customers.segment]) ** 2).sum() <= 0.25 * (
        features**2
    ).sum()


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_low_cardinality_input_gets_one_segment_per_feature_vector(
    spark, dataset, kinds
):
    amounts = [10.0] * 200 + [10.0 + i**4 for i in range(kinds)]
    data_dir = dataset(
        raw_transactions=[
            {"customer_id": n, "amount": amount} for n, amount in enumerate(amounts)
        ]
    )
    assignments = (
        segments.customer_segments(spark, data_dir)
        .select("total_amount", "segment")
        .distinct()
        .collect()
    )
    assert len(assignments) == len({row.segment for row in assignments}) == kinds


def test_sentiment_is_accurate_on_held_out_posts_without_label_leakage(
    spark, medium_dir
):
    result = sentiment.post_sentiment(spark, medium_dir)
    assert_matches_sql(result.drop("sentiment"), sentiment.POST_TEXTS_SQL, medium_dir)
    predicted = {row.post_content: row.sentiment for row in result.collect()}
    labeled_df = read_table(spark, medium_dir, "labeled_posts")
    held_out = labeled_df.where("held_out").dropna().collect()
    assert (
        np.mean([predicted[row.post_content] == row.sentiment for row in held_out])
        >= 0.93
    )

    corrupted_df = labeled_df.withColumn(
        "sentiment", when(col("held_out"), "negative").otherwise(col("sentiment"))
    )
    retrained_result = sentiment.classify(
        sentiment.train(corrupted_df), result.select("post_content")
    )
    assert {
        row.post_content: row.sentiment for row in retrained_result.collect()
    } == predicted


def test_sentiment_handles_negation_uppercase_and_long_texts(spark, medium_dir):
    # These posts are synthetic.
    expected = {
        "The fit is lovely": "positive",
        "THE FIT IS NOT LOVELY": "negative",
        "The fit is not shabby": "positive",
        "The zip is shabby though the fit is lovely": "negative",
        "filler " * 20_000 + "The fit is shabby": "negative",
    }
    texts = spark.createDataFrame(
        [(text,) for text in (*expected, "", "qqq")], "post_content string"
    )
    model = sentiment.train(read_table(spark, medium_dir, "labeled_posts"))
    predicted = dict(sentiment.classify(model, texts).collect())
    assert [predicted[text] for text in expected] == list(expected.values())
    assert {predicted[""], predicted["qqq"]} <= {"positive", "negative"}


def test_repeat_purchase_scores_are_calibrated_and_beat_frequency_baseline_without_leakage(
    spark, medium_dir
):
    scores = (
        repeat_purchase.repeat_purchase_scores(spark, medium_dir)
        .toPandas()
        .set_index("customer_id")
    )
    sql = f"""
        SELECT customer_id, count(*) FILTER (event_time < '{CUTOFF}') AS past,
               bool_or(event_time >= '{CUTOFF}' AND event_time < '{CUTOFF + timedelta(days=7)}') AS returned
        FROM raw_transactions WHERE customer_id IS NOT NULL GROUP BY ALL HAVING past > 0"""
    actual = run_sql(sql, medium_dir).to_pandas().set_index("customer_id").sort_index()
    scores = scores.sort_index()
    assert scores.past_transactions.to_dict() == actual.past.to_dict()
    assert area_under_curve(scores.probability, actual.returned) > area_under_curve(
        actual.past, actual.returned
    )
    assert scores.probability.mean() == pytest.approx(actual.returned.mean(), abs=0.1)

    pre_cutoff_df = read_table(spark, medium_dir, "raw_transactions").where(
        col("event_time") < CUTOFF
    )
    pre_cutoff_scores = (
        repeat_purchase.score(pre_cutoff_df, CUTOFF)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    pd.testing.assert_frame_equal(pre_cutoff_scores, scores)


def test_repeat_purchase_scores_use_default_without_training_data(spark, dataset):
    data_dir = dataset(
        raw_transactions=[
            {"customer_id": 1, "event_time": CUTOFF - timedelta(microseconds=1)}
        ]
    )
    assert repeat_purchase.repeat_purchase_scores(spark, data_dir).collect() == [
        (1, 1, 0.5)
    ]


def test_forecast_beats_last_week_baseline_without_leakage(spark, medium_dir):
    sql = f"SELECT {WINDOW_START_SQL} AS start, count(transaction_id) AS n FROM raw_transactions GROUP BY ALL"
    volumes = {row["start"]: row["n"] for row in run_sql(sql, medium_dir).to_pylist()}
    rows = collect_rows(forecast.window_volume_forecast(spark, medium_dir))
    result = pd.DataFrame(rows)
    assert list(result.window_start) == [
        CUTOFF + timedelta(minutes=30 * slot) for slot in range(336)
    ]
    assert list(result.last_week_count) == [
        volumes.get(start - timedelta(days=7), 0) for start in result.window_start
    ]
    actual = [volumes.get(start, 0) for start in result.window_start]
    assert ((result.forecast - actual) ** 2).mean() < (
        (result.last_week_count - actual) ** 2
    ).mean()

    pre_cutoff_df = read_table(spark, medium_dir, "raw_transactions").where(
        col("event_time") < CUTOFF
    )
    assert collect_rows(forecast.forecast_volume(pre_cutoff_df, CUTOFF)) == rows


def make_weekly_transactions(spark, weeks_back, base_volume, peak_volume):
    """Generate transactions for every half-hour window of the given past weeks, with a peak on Friday evening."""
    slots = spark.range(336).withColumn("week", explode(lit(weeks_back)))
    epoch_seconds = CUTOFF.timestamp() + col("id") * 1800 - col("week") * 336 * 1800
    transaction_id = explode(
        sequence(lit(1), when(col("id") == 232, peak_volume).otherwise(base_volume))
    )
    return slots.select(
        transaction_id.alias("transaction_id"),
        timestamp_seconds(epoch_seconds).alias("event_time"),
    )


def test_forecast_preserves_weekly_peak_and_ignores_outlier_weeks(spark):
    outlier_df = spark.sql(
        "SELECT 1 AS transaction_id, timestamp_seconds(0) AS event_time"
    )
    expected = [500 if slot == 232 else 10 for slot in range(336)]
    for weeks_back in ([1, 2, 3, 4], list(range(16, 36))):
        rows = forecast.forecast_volume(
            make_weekly_transactions(spark, weeks_back, 10, 500).union(outlier_df),
            CUTOFF,
        ).collect()
        assert [row.forecast for row in rows] == pytest.approx(expected, rel=1e-4)
    assert {
        row.forecast
        for row in forecast.forecast_volume(outlier_df.limit(0), CUTOFF).collect()
    } == {0}


def test_forecast_adapts_to_recent_level_shift(spark):
    history = make_weekly_transactions(spark, list(range(2, 20)), 20, 20).union(
        make_weekly_transactions(spark, [1], 2, 2)
    )
    total = forecast.forecast_volume(history, CUTOFF).agg(F.sum("forecast")).first()[0]
    assert total == pytest.approx(2 * 336, rel=0.2)


def test_volume_drops_flag_windows_below_half_of_accurate_forecast(spark, medium_dir):
    sql = f"""
        SELECT {WINDOW_START_SQL} AS start, count(transaction_id) AS n
        FROM (FROM raw_transactions UNION ALL FROM recent_transactions) GROUP BY ALL"""
    volumes = {row["start"]: row["n"] for row in run_sql(sql, medium_dir).to_pylist()}
    result = pd.DataFrame(collect_rows(forecast.window_volume_drops(spark, medium_dir)))
    assert list(result.volume) == [
        volumes.get(start, 0) for start in result.window_start
    ]
    assert list(result.is_drop) == list(
        (result.forecast >= 5) & (2 * result.volume < result.forecast)
    )
    assert (len(result), result.forecast.sum()) == (
        336,
        pytest.approx(result.last_week_count.sum(), rel=0.25),
    )
    assert (result.forecast - result.volume).abs().mean() < (
        result.last_week_count - result.volume
    ).abs().mean()


def test_injected_anomalies_rank_first_and_report_main_factor(spark, dataset):
    rng = random.Random(0)
    tables = {"raw_transactions": [], "raw_logs": [], "raw_posts": []}

    def add_window(customer_id, purchases, log_lines, amount):
        row = {"customer_id": customer_id, "event_time": utc("2024-01-01")}
        tables["raw_transactions"] += [
            row | {"transaction_id": 1, "amount": amount}
        ] * purchases
        tables["raw_logs"] += [row | {"log_id": 1}] * log_lines
        tables["raw_posts"] += [row | {"post_id": 1}] * rng.randint(1, 2)

    for customer_id in range(10, 400):
        purchases = rng.randint(1, 12)
        add_window(
            customer_id, purchases, purchases + rng.randint(0, 1), rng.uniform(20, 80)
        )
    add_window(1, purchases=1, log_lines=12, amount=50)
    add_window(2, purchases=4, log_lines=4, amount=90_000)
    add_window(3, purchases=5, log_lines=5, amount=None)

    ranked = anomalies.customer_window_anomalies(
        spark, dataset(**tables), places=5
    ).collect()
    assert [row.anomaly_rank for row in ranked] == [1, 2, 3, 4, 5]
    assert {row.customer_id for row in ranked[:2]} == {1, 2}
    assert 3 not in {row.customer_id for row in ranked}
    assert {row.customer_id: row.main_factor for row in ranked}[2] == "gross_amount"


def test_high_volume_customer_is_scored_against_own_baseline(spark, dataset):
    rng = random.Random(0)
    event_counts = {
        (customer_id, 0): rng.randint(1, 3) for customer_id in range(10, 300)
    }
    event_counts |= {(7, hour): rng.randint(30, 50) for hour in range(1, 60)} | {
        (7, 0): 2,
        (1, 0): 40,
    }
    rows = [
        {
            "customer_id": customer_id,
            "event_time": utc("2024-01-01") + timedelta(hours=hour),
        }
        | {
            "transaction_id": 1,
            "log_id": 1,
            "post_id": 1,
            "amount": rng.uniform(20, 80),
        }
        for (customer_id, hour), event_count in event_counts.items()
        for _ in range(event_count)
    ]
    data_dir = dataset(raw_transactions=rows, raw_logs=rows, raw_posts=rows)
    ranked = anomalies.customer_window_anomalies(spark, data_dir).collect()
    assert len(ranked) == len(event_counts)
    assert {(row.customer_id, row.log_count) for row in ranked if row.is_unusual} == {
        (7, 2),
        (1, 40),
    }
