"""Classify post sentiment as positive or negative with a model trained on hand-labelled posts."""

from functools import reduce
from operator import or_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from tillhouse.sources.datasets import read_table

# English words that negate the next word, and words that start a concessive clause, which carries less weight.
NEGATIONS = ("hardly", "never", "no", "not")
CONCESSIONS = ("although", "despite", "though")

_HASH_BUCKETS = 2**15
_TERM = rf"(?:(?:{'|'.join(NEGATIONS)}) )?[\p{{L}}\p{{M}}\p{{N}}]+|\p{{So}}"
_CONCESSION = rf"\b(?:{'|'.join(CONCESSIONS)})\b[^.,;!?\n]*"


def with_terms(posts: DataFrame) -> DataFrame:
    """Tokenize the full ``post_content`` into a ``terms`` column of lowercase words and emoji.

    A negation and the following word form a single token. Tokens in a concessive clause ("... though the zip is
    poor") are prefixed with ``~`` so that the model can weight them separately from the same tokens elsewhere.
    """

    def tokenize(column: Column) -> Column:
        return regexp_extract_all(column, lit(_TERM), 0)

    text = col("_lower_case")
    main_terms = tokenize(regexp_replace(text, _CONCESSION, " "))
    concession_terms = tokenize(
        array_join(regexp_extract_all(text, lit(_CONCESSION), 0), " ")
    )
    all_terms = concat(
        main_terms, transform(concession_terms, lambda term: concat(lit("~"), term))
    )
    may_have_concession = reduce(or_, map(text.contains, CONCESSIONS))
    return (
        posts.withColumn("_lower_case", lower("post_content"))
        .withColumn(
            "terms", when(may_have_concession, all_terms).otherwise(tokenize(text))
        )
        .drop("_lower_case")
    )


def train(labelled_df: DataFrame) -> PipelineModel:
    """Fit a classifier on the ``terms`` of the labelled posts, excluding the holdout set."""
    training_df = labelled_df.filter(
        "NOT held_out AND post_content IS NOT NULL AND sentiment IS NOT NULL"
    )
    if training_df.isEmpty():
        raise ValueError("There are no labelled posts to learn from")
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_HASH_BUCKETS,
            binary=True,
        ),
        LogisticRegression(regParam=0.001, standardization=False, maxIter=30, tol=1e-4),
    ]
    label = (col("sentiment") == "positive").cast("double")
    return Pipeline(stages=stages).fit(
        with_terms(training_df).withColumn("label", label)
    )


def classify(model: PipelineModel, texts_df: DataFrame) -> DataFrame:
    """Add the predicted ``sentiment`` column. ``post_content`` must be non-null."""
    sentiment = when(col("prediction") == 1, "positive").otherwise("negative")
    return model.transform(with_terms(texts_df)).select(
        *texts_df.columns, sentiment.alias("sentiment")
    )


def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct posted or labelled text once and return it with its post count."""
    labelled_df = read_table(spark, data_dir, "labeled_posts")
    posts_df = read_table(spark, data_dir, "raw_posts").select(
        "post_content", lit(1).alias("posts")
    )
    texts_df = posts_df.union(labelled_df.select("post_content", lit(0))).filter(
        col("post_content").isNotNull()
    )
    return classify(
        train(labelled_df),
        texts_df.groupBy("post_content").agg(F.sum("posts").alias("posts")),
    )


POST_TEXTS_SQL = """
SELECT post_content, sum(posts)::BIGINT AS posts
FROM (SELECT post_content, 1 AS posts FROM raw_posts UNION ALL SELECT post_content, 0 FROM labeled_posts)
WHERE post_content IS NOT NULL GROUP BY post_content
"""
