"""Detect customer windows whose mix of spend, purchases, logs and posts deviates from the customer's baseline."""

from collections.abc import Mapping
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
    try_divide,
    zeroifnull,
)

from tillhouse.events import Feed
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.ranks import with_rank
from tillhouse.plans import activity, gold
from tillhouse.plans.silver import CUSTOMER_WINDOW_KEY, window_end
from tillhouse.sources.datasets import read_history
from tillhouse.storage.scratch import materialize

# The gross amount sums absolute values, so a purchase and its refund don't cancel out.
FACTORS = ("gross_amount", "transaction_count", "log_count", "post_count")

# With four normally distributed factors, one window in a thousand exceeds this score.
ANOMALY_THRESHOLD = 4.3

# Weight of the population prior in a customer's baseline, as an equivalent number of windows.
_PRIOR_WINDOWS = 5
# Added to each variance so that a near-constant factor cannot inflate the distance.
_VARIANCE_FLOOR = 1e-3
# Scores that differ by less than this may share a rank.
_RANK_RESOLUTION = 1e-6


def with_customer_baselines(windows: DataFrame) -> DataFrame:
    """Add ``usual_<factor>`` for each of ``FACTORS``: its leave-one-out geometric mean over the customer's windows.

    Baselines are shrunk towards a population prior that weights customers equally. The prior dominates for new
    customers and fades for active ones. ``windows`` is read three times and should be materialized.
    """
    customer_stats = windows.groupBy("customer_id").agg(
        struct(*(F.sum(log1p(name)).alias(name) for name in FACTORS)).alias("_sums"),
        struct(*(count(name).alias(name) for name in FACTORS)).alias("_counts"),
    )
    log_means = {
        name: try_divide(F.col("_sums")[name], F.col("_counts")[name])
        for name in FACTORS
    }
    priors = customer_stats.agg(
        *(zeroifnull(avg(mean)).alias(name) for name, mean in log_means.items())
    ).first()

    def compute_baseline(name: str) -> Column:
        other_sum = F.col("_sums")[name] - log1p(name)
        other_count = F.col("_counts")[name] - 1
        return expm1(
            (other_sum + _PRIOR_WINDOWS * priors[name]) / (other_count + _PRIOR_WINDOWS)
        )

    joined = lookup_join(windows, customer_stats, ["customer_id"])
    return joined.select(
        *windows.columns,
        *(compute_baseline(name).alias(f"usual_{name}") for name in FACTORS),
    )


def with_anomaly_scores(windows: DataFrame) -> DataFrame:
    """Add each window's baselines, ``anomaly_score`` and ``main_factor``, the largest contributor to the score.

    The score is the Mahalanobis distance of the log-transformed factors from the customer's baselines, using the
    covariance estimated from all windows. For example, twenty log lines are anomalous with one purchase but not
    with fifteen. A null amount is treated as equal to the baseline.
    """
    baseline_df = with_customer_baselines(windows)
    n_factors = len(FACTORS)
    deviations = [F.col(f"_deviation_{name}") for name in FACTORS]
    deviation_df = baseline_df.withColumns(
        {
            f"_deviation_{name}": zeroifnull(log1p(name) - log1p(f"usual_{name}"))
            for name in FACTORS
        }
    )
    moments = [zeroifnull(avg(x * y)) for x, y in product(deviations, repeat=2)]
    cov = np.reshape(
        deviation_df.dropna(subset=FACTORS).agg(array(*moments)).first()[0],
        (n_factors, n_factors),
    )
    precision = np.linalg.inv(cov + _VARIANCE_FLOOR * np.eye(n_factors))

    contributions = {
        name: deviation
        * sum(other * weight for other, weight in zip(deviations, weights, strict=True))
        for name, deviation, weights in zip(
            FACTORS, deviations, precision.tolist(), strict=True
        )
    }
    top = greatest(
        *(
            struct(col.alias("share"), lit(name).alias("name"))
            for name, col in contributions.items()
        )
    )
    distance = sqrt(greatest(sum(contributions.values()), lit(0.0)))
    return deviation_df.select(
        *baseline_df.columns,
        distance.alias("anomaly_score"),
        top["name"].alias("main_factor"),
    )


def ranked_windows(bronze: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return all enriched windows, most anomalous first, with an ``anomaly_rank`` and an ``is_unusual`` flag."""
    windows = activity.aggregate_customer_windows(
        activity.get_valid_records(bronze), gross_amount=F.sum(F.abs("amount"))
    )
    columns = (*CUSTOMER_WINDOW_KEY, window_end(), *gold.MEASURES, "gross_amount")
    enriched = materialize(windows.filter(activity.is_in_all_feeds()).select(*columns))
    # Materialize the scores, because their last digits may change if lost partitions are recomputed.
    scored = materialize(with_anomaly_scores(enriched))
    score = F.col("anomaly_score")
    return (
        with_rank(scored, "anomaly_rank", -score / _RANK_RESOLUTION)
        .select(
            "anomaly_rank",
            *scored.columns,
            (score > ANOMALY_THRESHOLD).alias("is_unusual"),
        )
        .orderBy("anomaly_rank", *CUSTOMER_WINDOW_KEY)
    )


def customer_window_anomalies(
    spark: SparkSession, data_dir: str, places: int | None = None
) -> DataFrame:
    """Rank the enriched customer windows by anomaly score, keeping only ranks up to ``places`` if it is given."""
    ranked = ranked_windows(read_history(spark, data_dir))
    return ranked if places is None else ranked.filter(F.col("anomaly_rank") <= places)
