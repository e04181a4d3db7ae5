"""Tests for language identification: held-out accuracy and agreement with closed-form kernel ridge regression."""

import zlib
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from smeltery.llm import language, queries
from smeltery.llm.arrays import RaggedArray
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    generate_text,
    read_sample_documents,
    with_conflicting_columns,
)
from tests.making import frame

# Synthetic languages, two of which share most of their letters.
ALPHABETS = {"north": "abcdefgh", "south": "cdefghij", "east": "абвгдежз"}


def labelled(rng, docs_per_language):
    labels = [*ALPHABETS] * docs_per_language
    return [
        (i, generate_text(rng, rng.randint(5, 40), ALPHABETS[lang]), lang)
        for i, lang in enumerate(labels)
    ]


def extract_features(texts):
    presence, _ = language.extract_ngram_presence(RaggedArray.of_bytes(pa.array(texts)))
    return presence / np.sqrt(presence.sum(axis=1, keepdims=True))


def test_kernel_counts_shared_ngrams_once():
    def extract_ngrams(text):
        return {
            f"   {text}   "[start : start + length]
            for start in range(len(text) + 3)
            for length in (1, 2, 3, 4)
        }

    left = extract_ngrams("banana band")
    right = extract_ngrams("a bandana")
    vectors = extract_features(["BANANA,band", "a bandana"])
    assert vectors[0] @ vectors[1] == pytest.approx(
        len(left & right) / (len(left) * len(right)) ** 0.5
    )


def test_matches_exact_kernel_ridge_regression_when_all_rows_are_landmarks(spark):
    rng = Random(1)
    rows = labelled(rng, 10)
    x_test = extract_features([text for _, text, _ in labelled(rng, 3)])
    model = language.fit(frame(spark, rows, DOCUMENT_SCHEMA), ridge=0.1)
    x_train = extract_features([text for _, text, _ in rows])
    y_train = np.array(
        [[label == lang for lang in model.languages] for _, _, label in rows], float
    )
    expected = (
        x_test
        @ x_train.T
        @ np.linalg.solve(x_train @ x_train.T + 0.1 * np.eye(len(rows)), y_train)
    )
    assert x_test @ model.weights == pytest.approx(expected, abs=1e-3)


def test_training_sample_is_balanced_and_independent_of_partitioning_and_ids(spark):
    rng = Random(2)
    rows = [
        *labelled(rng, 30),
        *((0, generate_text(rng, 20, "abcdefgh"), "north") for _ in range(900)),
    ]
    docs_df = frame(spark, rows, DOCUMENT_SCHEMA)
    shuffled_df = docs_df.drop("doc_id").repartition(5)
    model, shuffled_model = (
        language.fit(df, max_rows=60, landmarks=15) for df in (docs_df, shuffled_df)
    )
    assert np.allclose(model.weights, shuffled_model.weights, atol=1e-5)
    assert (
        model.predict(frame(spark, labelled(rng, 50), DOCUMENT_SCHEMA))
        .where("lang != lang_pred")
        .isEmpty()
    )


def test_fit_and_predict_handle_edge_case_rows(spark):
    rng = Random(3)
    non_alphabetic = [
        (None, text, "void") for text in (None, "", " \n", "12 + 34", "😀 …")
    ]
    train_df = frame(
        spark,
        [*labelled(rng, 20) * 2, *non_alphabetic, (1, "unlabelled", None)],
        DOCUMENT_SCHEMA,
    )
    model = language.fit(with_conflicting_columns(train_df))
    assert model.languages == sorted(ALPHABETS)
    alphabetic = [
        (1, "Ж", None),
        (1, "Ж", None),
        (2, "1 " * 90_000 + generate_text(rng, 30, "cdefghij"), None),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, [*non_alphabetic, *alphabetic], DOCUMENT_SCHEMA)
    )
    predictions_df = model.predict(docs_df).selectExpr(
        "lang_pred", "score > 0 AND score <= 1"
    )
    assert_same_rows(
        predictions_df,
        [*[("und", False)] * 5, ("east", True), ("east", True), ("south", True)],
    )
    assert_same_rows(
        model.keep_identified(docs_df), docs_df.where("doc_id IS NOT NULL")
    )
    assert model.predict(docs_df.limit(0)).collect() == []

    empty_model = language.fit(docs_df.limit(0))
    assert_same_rows(
        empty_model.predict(docs_df).select("lang_pred", "score").distinct(),
        [("und", 0.0)],
    )


def test_windows_cover_full_text_without_splitting_characters():
    texts = ["", "short", "ж😀é" * 9_001, None, "a" * 2**13, "a" * (2**13 + 1)]
    windows, offsets = language._split_into_windows(
        RaggedArray.of_bytes(pa.array(texts))
    )
    windows_by_doc = np.split(
        np.array([window.tobytes().decode() for window in windows], object), offsets[1:]
    )
    assert ["".join(doc_windows) for doc_windows in windows_by_doc] == [
        text or "" for text in texts
    ]
    assert [len(doc_windows) for doc_windows in windows_by_doc] == [1, 1, 9, 1, 1, 2]


def test_identifies_long_documents_and_rejects_unseen_scripts(spark, larger_sample_dir):
    rows = [
        (row["doc_id"], row["text"], row["lang"])
        for row in read_sample_documents(larger_sample_dir)
    ]
    rng = Random(4)
    # Random words simulate the names and quotations that cause a book-length text to contain nearly every n-gram.
    passages = [
        (f"{text} {generate_text(rng, 20, ascii_lowercase)}", lang)
        for _, text, lang in rows * 3
    ]
    languages = sorted({lang for _, lang in passages})
    long_docs = [
        (-1, " ".join(text for text, label in passages if label == lang), lang)
        for lang in languages
    ]
    unseen_script_docs = [
        (-2, "Это русский текст о погоде и о жизни в большом городе", None),
        (-3, "这是一个关于天气的句子", None),
    ]
    model = language.fit(frame(spark, rows, DOCUMENT_SCHEMA))
    docs_df = frame(spark, [*long_docs, *unseen_script_docs], DOCUMENT_SCHEMA)
    assert model.predict(docs_df).where(
        "lang = lang_pred AND score > 0.7"
    ).count() == len(long_docs)
    assert_same_rows(
        model.keep_identified(docs_df).select("doc_id"), [(-1,)] * len(long_docs)
    )


def test_trains_on_long_documents_only(spark):
    rng = Random(5)
    long_docs = [
        (1, "1 " * 9_000 + generate_text(rng, 9_000, ALPHABETS[lang]), lang)
        for lang in [*ALPHABETS] * 2
    ]
    model = language.fit(frame(spark, long_docs, DOCUMENT_SCHEMA))
    held_out_docs = [
        (2, generate_text(rng, 200, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
    ]
    assert (
        model.predict(frame(spark, held_out_docs, DOCUMENT_SCHEMA))
        .where("lang != lang_pred")
        .isEmpty()
    )


def test_prediction_query_is_accurate_on_held_out_documents(spark, larger_sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_documents(larger_sample_dir)
    }
    predictions = queries.language_predictions(spark, larger_sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        i: zlib.crc32(b"%d" % i) % 4 == 2 for i in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )
