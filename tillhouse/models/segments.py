"""Segment customers by spend and activity using k-means clustering."""

from collections.abc import Mapping

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, greatest, lit, log1p

from tillhouse.events import Feed
from tillhouse.plans import activity, gold
from tillhouse.plans.silver import alias_expressions
from tillhouse.sources.datasets import read_history
from tillhouse.storage.scratch import materialize

# k-means can converge to a poor local optimum. Refit with new seeds, up to the attempt limit, until the
# fraction of unexplained variance is at most the target ratio, and keep the best model.
_MAX_FIT_ATTEMPTS = 6
_TARGET_COST_RATIO = 0.24


def segment(bronze: Mapping[Feed, DataFrame], segments: int = 5) -> DataFrame:
    """Return each customer's four totals and ``segment``, clustered on the log-transformed, standardised totals."""
    activity_df = activity.union_feeds(bronze).filter(col("customer_id").isNotNull())
    customers_df = materialize(
        activity_df.groupBy("customer_id")
        .agg(*alias_expressions(activity.build_measures()))
        .fillna(0)
    )
    customer_count = customers_df.count()
    if customer_count < 2:
        return customers_df.withColumn("segment", lit(0))

    log_features = array(*(log1p(greatest(name, lit(0))) for name in gold.MEASURES))
    unscaled_df = customers_df.withColumn("logarithms", array_to_vector(log_features))
    scaler = StandardScaler(
        inputCol="logarithms", outputCol="features", withMean=True
    ).fit(unscaled_df)
    features_df = scaler.transform(unscaled_df)
    total_variance = (customer_count - 1) * scaler.std.numNonzeros()
    return (
        _fit_best_kmeans(features_df, segments, total_variance)
        .transform(features_df)
        .select(*customers_df.columns, "segment")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments of similar spend and activity."""
    return segment(read_history(spark, data_dir))


def _fit_best_kmeans(
    features_df: DataFrame, segments: int, total_variance: float
) -> KMeansModel:
    def evaluate_fit(model: KMeansModel) -> tuple[int, float]:
        return (
            segments - sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
        )

    fits = []
    for seed in range(_MAX_FIT_ATTEMPTS):
        kmeans = KMeans(
            k=segments,
            seed=seed,
            initSteps=2 + seed,
            maxIter=50,
            tol=0.01,
            predictionCol="segment",
        )
        model = kmeans.fit(features_df)
        fits.append((evaluate_fit(model), model))
        if fits[-1][0] <= (0, _TARGET_COST_RATIO * total_variance):
            break
    return min(fits, key=lambda fit: fit[0])[1]


CUSTOMER_TOTALS_SQL = f"""
SELECT * REPLACE (coalesce(total_amount, 0) AS total_amount)
FROM (SELECT customer_id, {activity.MEASURES_SQL} FROM ({activity.UNION_FEEDS_SQL}) GROUP BY customer_id)
WHERE customer_id IS NOT NULL
"""
