"""Tests comparing distributed operators with Python reference implementations on random rows with many ties."""

import random
from collections import Counter
from datetime import timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import col

from tests.comparison import collect_rows
from tests.samples import utc
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import split_by_candidate_keys
from tillhouse.operators.ranks import with_rank, with_rank_scores
from tillhouse.operators.repeat import repeat_rows
from tillhouse.operators.timeline import asof_join, build_validity_periods


def row_counts(df):
    return Counter(tuple(row.values()) for row in collect_rows(df))


def random_timed_rows(rng, count, minutes):
    """Generate rows around the Unix epoch in five-second steps, so many timestamps tie or fall on a minute boundary."""
    steps = 6 * minutes
    return [
        (
            rng.randrange(3),
            utc("1970-01-01") + timedelta(seconds=5 * rng.randint(-steps, steps)),
            rng.randrange(3),
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize("minutes", [4, 40, 400])
def test_asof_join_matches_latest_candidate_within_tolerance(spark, minutes):
    rng = random.Random(minutes)
    tolerance = timedelta(minutes=3)
    rows = random_timed_rows(rng, 300, minutes)
    candidates = random_timed_rows(rng, 150, minutes)
    expected = Counter()
    for key, time, tag in rows:
        matches = [
            (t, value)
            for k, t, value in candidates
            if k == key and time - tolerance <= t <= time
        ]
        matched_time, value = max(matches, default=(None, None))
        expected[key, time, tag, value, matched_time] += 1

    left = spark.createDataFrame(rows, "key int, time timestamp, tag int")
    right = spark.createDataFrame(candidates, "key int, time timestamp, value int")
    assert (
        row_counts(asof_join(left, right, "key", "time", "value", tolerance))
        == expected
    )


@pytest.mark.parametrize("minutes", [4, 40, 400])
def test_validity_periods_span_time_buckets(spark, minutes):
    rows = random_timed_rows(random.Random(minutes), 400, minutes)
    expected = Counter()
    for key in range(3):
        max_value_by_time = dict(
            sorted((time, value) for k, time, value in rows if k == key)
        )
        starts = [
            next(run)
            for _, run in groupby(max_value_by_time.items(), key=lambda item: item[1])
        ]
        expected.update(
            (key, start, end, value)
            for (start, value), (end, _) in pairwise([*starts, (None, None)])
        )

    observations = spark.createDataFrame(rows, "key int, time timestamp, value int")
    assert (
        row_counts(build_validity_periods(observations, "key", "time", "value"))
        == expected
    )


@pytest.mark.parametrize("count", [0, 1, 7, 500])
def test_rank_scores_are_exact(spark, count):
    rng = random.Random(count)
    values = [
        rng.choice([0, rng.randint(-3, 3), rng.randint(-(2**18), 2**18), 2**62])
        for _ in range(count)
    ]
    expected = Counter(
        (value, 1 + 5 * sum(other < value for other in values) // count)
        for value in values
    )
    df = spark.createDataFrame([(value,) for value in values], "value bigint")
    assert (
        row_counts(with_rank_scores(df, {"score": col("value")}, levels=5)) == expected
    )


def test_ranks_are_exact_and_equal_for_ties(spark):
    rng = random.Random(0)
    values = [
        rng.choice([0, rng.randint(-3, 3), rng.randint(-(2**18), 2**18)])
        for _ in range(500)
    ]
    expected = Counter(
        (value, 1 + sum(other < value for other in values)) for value in values
    )
    df = spark.createDataFrame([(value,) for value in values], "value bigint")
    assert row_counts(with_rank(df, "rank", col("value"))) == expected


def test_connected_components_on_shuffled_chain_stars_and_random_edges(spark):
    rng = random.Random(0)
    edges = list(pairwise(rng.sample(range(-100, 100), 200)))
    edges += [(1999, leaf) for leaf in range(1000, 1100)] + [
        (2000, leaf) for leaf in range(2000, 2100)
    ]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(170)
    ] + [(5000, 5000)]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = Counter(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        row_counts(
            connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
        )
        == expected
    )


def test_repeat_rows_emits_all_copies_across_chunk_boundaries(spark):
    counts = [1, 3, 4, 5, 8, 41]
    df = spark.createDataFrame(
        [(0, count, count) for count in counts], "part int, n int, copies bigint"
    )
    assert row_counts(repeat_rows(df, "copies", "part", "n", piece=4)) == {
        (0, count): count for count in counts
    }


@pytest.mark.parametrize(
    ("limit", "most_passing"), [("-1", 2_000), ("16", 2_000), ("1k", 200), ("10m", 110)]
)
def test_candidate_split_has_no_false_negatives_and_preserves_all_rows(
    spark, configure, limit, most_passing
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    df = spark.range(2_000).selectExpr("id", "CAST(nullif(id, 0) AS int) AS key")
    keys_df = spark.range(101).selectExpr(
        "CASE id WHEN 0 THEN NULL WHEN 100 THEN 5000000000 ELSE id END AS key"
    )
    candidate_ids, other_ids = (
        [row.id for row in split.collect()]
        for split in split_by_candidate_keys(df, keys_df, ["key"])
    )
    assert set(range(100)) <= set(candidate_ids)
    assert len(candidate_ids) <= most_passing
    assert sorted(candidate_ids + other_ids) == list(range(2_000))
