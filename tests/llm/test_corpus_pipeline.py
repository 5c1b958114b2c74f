import random

import pyarrow as pa
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.failures import simulate_executor_loss
from tests.llm.texts import make_text_rows, random_text
from tillhouse.llm import bpe
from tillhouse.llm.corpus import read_corpus
from tillhouse.storage.scratch import materialize


def test_each_stage_removes_expected_data_despite_executor_loss(spark, corpus):
    rng = random.Random(0)
    clean = [random_text(rng, 80) for _ in range(12)]
    question = random_text(rng, 12)
    footer = random_text(rng, 60)
    unknown_language_texts = [None, "", "12 + 34", "ελληνικά γράμματα"]
    texts_to_drop = [
        clean[0].upper(),
        f"{random_text(rng, 30)} {question}",
        *unknown_language_texts,
    ]
    texts = [*(f"{text}\n{footer}" for text in clean), *texts_to_drop]
    rows = [
        row | {"lang": "north" if row["doc_id"] < 12 else None, "n_chars": -1}
        for row in make_text_rows(texts)
    ]
    data_dir = corpus(
        documents=[*rows, rows[3]], benchmark=make_text_rows([question], "item_id")
    )

    docs = read_corpus(spark, data_dir).withColumns(
        dict.fromkeys(["score", "n_hit", "kept_text"], lit("own"))
    )
    input_dtypes, ids_per_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs, data_dir)
        simulate_executor_loss(spark)
        docs = materialize(result_df)
        assert docs.dtypes == input_dtypes
        ids_per_stage.append(sorted(row.doc_id for row in docs.collect()))
    ids_with_duplicate = sorted([*range(14), 3])
    assert ids_per_stage == [
        ids_with_duplicate,
        ids_with_duplicate,
        [*range(12), 13],
        list(range(12)),
    ]
    assert sorted(docs.collect()) == [
        (n, text, "north", None, len(text), *["own"] * 3)
        for n, text in enumerate(clean)
    ]

    tokens = corpus_pipeline.run(spark, data_dir).orderBy("doc_id").collect()
    assert [row.token_ids for row in tokens] == bpe.Tokenizer.from_file().encode(
        pa.array(clean)
    ).to_pylist()


def test_language_filter_without_labels_keeps_documents_with_letters(spark, corpus):
    data_dir = corpus(documents=make_text_rows(["some words", "123"]))
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, read_corpus(spark, data_dir), data_dir
    )
    assert [row.doc_id for row in filtered_df.collect()] == [0]


def test_empty_corpus_returns_no_rows(spark, corpus):
    assert corpus_pipeline.run(spark, corpus()).collect() == []
