"""Predict the probability of a repeat purchase within a week.

Each training week before the cutoff yields one example per customer, with features computed from
earlier history and the label taken from that week.
"""

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    log1p,
    unix_micros,
    when,
)

from tillhouse.functions.times import DAY, to_micros
from tillhouse.sources.datasets import read_table
from tillhouse.storage.scratch import materialize

TRAINING_WEEKS = 4
# Exponential decay time constants (days to reach 1/e) for the short-term and long-term activity features.
_DECAY_DAYS = (7, 21)


def build_weekly_examples(
    transactions: DataFrame, cutoff: datetime, training_weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Build each known buyer's features as of ``weeks_back`` before ``cutoff``; ``label`` marks a purchase that week."""
    history_df = transactions.filter(
        col("customer_id").isNotNull() & (col("event_time") < cutoff)
    )
    days_back = ceil(
        (unix_micros(lit(cutoff)) - unix_micros("event_time")) / to_micros(DAY)
    )
    daily_purchases_df = history_df.groupBy(
        "customer_id", days_back.alias("days_back")
    ).count()

    day_offset = col("days_back") - 7 * col("weeks_back")
    age_days = when(day_offset > 0, day_offset)
    features = [
        log(F.min(age_days)),
        log(F.max(age_days)),
        log1p(count(age_days)),
        *(log1p(F.sum(exp(-age_days / decay_days))) for decay_days in _DECAY_DAYS),
    ]
    return (
        daily_purchases_df.withColumn(
            "weeks_back", explode(lit(list(range(training_weeks + 1))))
        )
        .groupBy("customer_id", "weeks_back")
        .agg(
            F.sum(when(day_offset > 0, col("count"))).alias("past_transactions"),
            array(*features).alias("history"),
            bool_or(day_offset.between(-6, 0)).cast("double").alias("label"),
        )
        .filter(col("past_transactions").isNotNull())
    )


def score(
    transactions: DataFrame, cutoff: datetime, training_weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Predict each known buyer's purchase ``probability`` for the week from ``cutoff``, using only earlier rows.

    Trains on the last ``training_weeks`` weeks, with at most one labelled example per buyer and week. Each example's
    features cover all history before its week.
    """
    examples_df = materialize(
        build_weekly_examples(transactions, cutoff, training_weeks)
    )
    examples_df = examples_df.withColumn("features", array_to_vector("history"))
    training_df = examples_df.filter("weeks_back > 0")
    scoring_df = examples_df.filter("weeks_back = 0")
    example_count, positive_count = training_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if 0 < positive_count < example_count:
        model = LogisticRegression(regParam=0.005, maxIter=30, tol=1e-5).fit(
            training_df
        )
        scoring_df = model.transform(scoring_df).withColumn(
            "probability", vector_to_array("probability")[1]
        )
    else:
        # A classifier needs examples of both classes, so fall back to the Laplace-smoothed base rate.
        scoring_df = scoring_df.withColumn(
            "probability", lit((positive_count + 1) / (example_count + 2))
        )
    return scoring_df.select("customer_id", "past_transactions", "probability")


def repeat_purchase_scores(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 2, 19, tzinfo=UTC),
    training_weeks: int = TRAINING_WEEKS,
) -> DataFrame:
    """Predict each known buyer's probability of a repeat purchase in the week from ``cutoff``."""
    return score(
        read_table(spark, data_dir, "raw_transactions"), cutoff, training_weeks
    )
