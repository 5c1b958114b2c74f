"""One report per operator. Each runs its operator on a full table with production settings and summarizes the output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from tillhouse.llm import bpe, quality
from tillhouse.llm.context_tree import bits_per_byte, context_tree_model
from tillhouse.llm.corpus import held_out, read_corpus, sample_rows
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.language import identify_languages, train_language_profiles
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.main_text import (
    extract_main_text,
    label_by_markup,
    train_token_weights,
)
from tillhouse.llm.simhash import find_near_duplicate_groups
from tillhouse.llm.term_scores import score_texts
from tillhouse.llm.toxicity import train_toxicity_model, score_toxicity
from tillhouse.llm.unigram import train_unigram_model


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and per-language spans, training on 80% of the documents."""
    docs = read_corpus(spark, data_dir)
    predictions = identify_languages(
        docs.select("doc_id", "text"),
        train_language_profiles(docs.filter(~held_out(5))),
    )
    return predictions.select(
        "doc_id", held_out(5).alias("held_out"), "lang_pred", "score", "spans"
    )


def page_main_texts(
    spark: SparkSession, data_dir: str, training_pages: int = 5_000
) -> DataFrame:
    """Extract each page's main text. Training samples ``training_pages`` pages and uses those with content markup."""
    pages = read_corpus(spark, data_dir, "pages")
    weights = train_token_weights(
        label_by_markup(
            sample_rows(pages.select("page_id", "html"), "page_id", training_pages)
        )
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return extract_main_text(pages, weights).select("page_id", "url", "text", n_chars)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on the labels of 80% of the documents."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    model = train_toxicity_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out(5))
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out(5).alias("held_out"), "score", predicted, "worst_word"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics with the ``base_failed`` (too short or repetitive) and ``kept`` flags."""
    evaluated = quality.evaluate_quality(
        read_corpus(spark, data_dir), keep_measures=True
    )
    rules = quality.standard_rules(measured=True)
    base_failed = (rules["few_words"] | rules["repeated_phrases"]).alias("base_failed")
    return evaluated.select("doc_id", *quality.METRICS, base_failed, "kept")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and context tree models trained on 90% of the corpus."""
    docs = read_corpus(spark, data_dir)
    unigram_model, train_tokens = train_unigram_model(docs, ~held_out(10))
    scores = score_texts(
        docs, {"words": unigram_model, "tree": context_tree_model(docs, ~held_out(10))}
    )
    return scores.select(
        "doc_id",
        held_out(10).alias("held_out"),
        col("words.n_terms").alias("n_tokens"),
        "words.n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        col("words.log10_probability").alias("base_score"),
        col("tree.log10_probability").alias("score"),
        bits_per_byte(col("tree")).alias("bits_per_byte"),
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and decoded text."""
    return bpe.round_trip(
        read_corpus(spark, data_dir), bpe.Tokenizer.from_file()
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _digest(col("token_ids").cast("array<string>"), " ").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and hash the matching item ids."""
    contamination = find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _digest(sort_array(col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and their match locations."""
    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id", "licenses", "matches"
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by 10 or more documents; return per-document line counts and a hash of the remaining text."""
    deduplicated = dedup_lines(read_corpus(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def _digest(strings: Column, separator: str) -> Column:
    return sha2(concat_ws(separator, strings), 256)


_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

QUALITY_MEASURES_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER later || ' ' || lead(word, 2) OVER later AS phrase
    FROM words WINDOW later AS (PARTITION BY doc_id ORDER BY place)),
repeats AS (FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeats) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

BENCHMARK_CONTAMINATION_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents),
items AS (
    SELECT item_id, regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        least(len(words), 10) AS size
    FROM benchmark WHERE size > 0),
windows AS (
    SELECT item_id, size, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM items),
stretches AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING)
        AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)),
phrases AS (
    SELECT doc_id, place, ahead[:size] AS phrase
    FROM stretches JOIN (SELECT DISTINCT size FROM items) ON size <= len(ahead)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS place
        FROM phrases JOIN windows USING (phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

COMMON_LINE_REMOVAL_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS text, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (SELECT *, regexp_replace({_LOWERED}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines),
marked AS (SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS common FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (common) AS n_dropped,
    sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT common), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
