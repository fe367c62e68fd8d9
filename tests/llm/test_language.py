"""Tests for language identification: held-out accuracy, error correction and ambiguous texts."""

import random
import string
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm.language import fit_language_model, identify_languages
from quayside.llm.queries import predict_document_languages
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_prose
from tests.support import assert_rows_equal, frame, collect_rows

N_LANGUAGES = 12


def generate_language_text(language_id, seed, n_words=80):
    """Generate text in the synthetic language identified by `language_id`."""
    rng = random.Random(language_id)
    alphabet = string.ascii_lowercase if language_id else "абвгдежзиклмноп"
    return generate_prose(
        seed, n_words, ["".join(rng.sample(alphabet, 2)) for _ in range(20)]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (f"l{n % N_LANGUAGES:02d}", generate_language_text(n % N_LANGUAGES, n))
        for n in range(600)
    ]
    rows += [
        (None, generate_language_text(1, 0)),
        ("l01", None),
        ("digits", "123"),
        ("l01", generate_language_text(2, 0)),
    ]
    return fit_language_model(frame(spark, rows, "lang string, text string"), 30)


def test_predicts_held_out_languages_without_label_leakage(
    spark, corpus_dir, corpus, tmp_path
):
    predictions_df = predict_document_languages(spark, corpus_dir).cache()
    true_labels = {doc["doc_id"]: doc["lang"] for doc in corpus}
    held_out = collect_rows(
        predictions_df.filter("held_out").select("doc_id", "lang_pred")
    )
    assert np.mean([true_labels[doc_id] == lang for doc_id, lang in held_out]) > 0.98
    assert predictions_df.filter("score BETWEEN 0 AND 1").count() == len(corpus)

    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    lang = F.when(F.col("doc_id").isin([i for i, _ in held_out]), "xx").otherwise(
        F.col("lang")
    )
    docs_df.withColumn("lang", lang).write.parquet(f"{tmp_path}/documents.parquet")
    masked_predictions_df = predict_document_languages(spark, str(tmp_path))
    assert_rows_equal(
        masked_predictions_df["doc_id", "lang_pred"],
        collect_rows(predictions_df["doc_id", "lang_pred"]),
    )


def test_identifies_all_trained_languages(spark, model):
    rows = [
        (n, generate_language_text(n % N_LANGUAGES, 1000 + n, 25)) for n in range(120)
    ]
    result_df = identify_languages(create_documents_df(spark, rows), model)[
        "doc_id", "lang_pred", "ambiguous"
    ]
    assert_rows_equal(
        result_df, [(n, f"l{n % N_LANGUAGES:02d}", False) for n, _ in rows]
    )


def test_decode_corrects_bit_errors(model):
    assert min((a != b).sum() for a, b in combinations(model.codewords, 2)) >= 7
    margins = model.codewords.astype(float)
    margins[:, [0, 5, 9]] *= -1
    assert model.decode(margins)[0].tolist() == list(range(N_LANGUAGES))


def test_tie_between_codewords_is_ambiguous(spark, model):
    assert model.decode(model.codewords[3:5].mean(0, keepdims=True))[1] < 0.05
    result_df = identify_languages(
        create_documents_df(spark, [(1, "東京の天気は晴れです")]), model
    )
    assert result_df.first().ambiguous


def test_handles_edge_case_rows(odd_docs, model):
    result_df = identify_languages(odd_docs, model)
    assert set(result_df.columns) == {*odd_docs.columns, "ambiguous"}
    expected = [
        (doc_id, not any(map(str.isalpha, text or "")), True)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    is_undetermined = "lang_pred = 'und' AND score = 0 AND ambiguous"
    assert_rows_equal(
        result_df.selectExpr("doc_id", is_undetermined, "score BETWEEN 0 AND 1"),
        expected,
    )


@pytest.mark.parametrize(
    ("labelled", "answer"), [([], ("und", 0)), ([("en", "a b")], ("en", 1))]
)
def test_handles_fewer_than_two_training_languages(spark, no_docs, labelled, answer):
    model = fit_language_model(frame(spark, labelled, "lang string, text string"))
    result_df = identify_languages(create_documents_df(spark, [(1, "text")]), model)
    assert_rows_equal(result_df["lang_pred", "score"], [answer])
    assert_rows_equal(identify_languages(no_docs, model), [])
