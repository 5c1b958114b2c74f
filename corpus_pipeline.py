"""Five-stage pipeline from raw documents to token ids, where each stage consumes the previous stage's output.

Each stage takes a SparkSession, a documents DataFrame and the dataset directory. All but the last preserve the input
schema. Empty input produces empty output, and every stage accepts null or empty texts and extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, struct, when

from tillhouse.llm import bpe
from tillhouse.llm.corpus import held_out, read_corpus
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.language import identify_languages, train_language_profiles
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.storage.scratch import materialize

# Low enough that a text mixing two or three known languages still passes.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language score is below ``MIN_LANGUAGE_SCORE``.

    If there are no language labels to train on, only documents without letters are dropped.
    """
    profiles = train_language_profiles(docs.filter(~held_out(5)))
    scored_df = identify_languages(_wrap_original_row(docs), profiles)
    is_accepted = (
        col("score") >= MIN_LANGUAGE_SCORE
        if profiles.languages
        else col("n_letters") > 0
    )
    return scored_df.filter(is_accepted).select("original.*")


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents and update ``n_chars``. Documents left empty are kept."""
    deduped_df = dedup_lines(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))
    )
    columns = {
        name: col("text") if name == "text" else col("others")[name]
        for name in docs.columns
    }
    for name, updated_col in (
        ("text", col("kept_text")),
        ("n_chars", length("kept_text")),
    ):
        if name in columns:
            columns[name] = when(col("n_dropped") > 0, updated_col).otherwise(
                columns[name]
            )
    return deduped_df.select(*(column.alias(name) for name, column in columns.items()))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop whole documents that overlap a benchmark item, since the text around a match may leak the answer."""
    contamination_df = find_contamination(
        _wrap_original_row(docs), read_corpus(spark, sf_dir, "benchmark")
    )
    return contamination_df.filter("n_hit = 0").select("original.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and the SHA-256 digest of the decoded text."""
    encoded_df = bpe.round_trip(
        docs.select("doc_id", "text"), bpe.Tokenizer.from_file()
    )
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "token_ids", n_tokens, sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each stage's output to shared storage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_original_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the full row in an ``original`` struct so operators cannot overwrite its columns."""
    return docs.select("text", struct("*").alias("original"))
