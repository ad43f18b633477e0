"""Tests for language identification: the forward algorithm over all segmentations, and held-out classification."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import make_documents_df, edge_case_rows, random_text
from tests.support.results import sort_nulls_first, collect_rows, collect_values
from tidemark.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tidemark.llm.lattice import RUN_BYTES, Lattice, PieceTrie

PIECES = PieceTrie([b"ab", b"ba", b"aba", b"bab", b"abab", b"cab", b" a"])
WORDS = [b"abab", b"", b" ababab", b"c", b"cabba", b"\xffab"]


def enumerate_segmentations(word):
    """Return every segmentation of a word as a list of piece ids."""
    if not word:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES.pieces.to_pylist())
        if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :])
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (doc_id, random_text(rng, 60, lang), lang)
        for doc_id, lang in enumerate(["aa"] * 90 + ["bb"] * 10)
    ]
    return train_language_model(make_documents_df(spark, rows), docs_per_language=30)


def test_likelihoods_and_expected_counts_match_brute_force():
    probs = np.random.default_rng(0).uniform(0.001, 0.3, (len(PIECES), 3))
    lattice = Lattice(PIECES, pa.array(WORDS))
    word_counts = np.arange(1.0, len(WORDS) + 1)

    likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for word, word_count in zip(WORDS, word_counts):
        segmentations = enumerate_segmentations(word)
        likelihoods.append(
            sum(probs[segmentation].prod(axis=0) for segmentation in segmentations)
        )
        for segmentation in segmentations:
            for piece_id, piece_count in Counter(segmentation).items():
                expected_counts[piece_id] += (
                    word_count
                    * piece_count
                    * probs[segmentation, 0].prod()
                    / likelihoods[-1][0]
                )
    assert np.allclose(lattice.log_likelihoods(np.log(probs)), np.log(likelihoods))
    assert np.allclose(
        lattice.expected_counts(np.log(probs[:, 0]), word_counts), expected_counts
    )


def test_scores_long_word_without_truncation_or_underflow():
    length = 40 * RUN_BYTES + 3
    scores = Lattice(PIECES, pa.array([b"z" * length])).log_likelihoods(
        np.full((len(PIECES), 1), -20.0)
    )
    assert scores[0, 0] == pytest.approx(-20.0 * length)


def test_classifies_unseen_documents_using_full_text_and_ignoring_metadata(
    spark, model
):
    rng = Random(2)
    expected_langs = ["aa", "bb"] * 50
    rows = [
        (doc_id, random_text(rng, 4, lang).upper(), "wrong", "aa")
        for doc_id, lang in enumerate(expected_langs)
    ]
    rows.append((100, f"{random_text(rng, 3000, 'aa')} {random_text(rng, 9000, 'bb')}"))
    predictions = collect_rows(
        identify_languages(make_documents_df(spark, rows), model)
    )
    assert [lang for _, lang, _ in predictions] == [*expected_langs, "bb"]
    assert all(0.65 < score <= 1 for _, _, score in predictions)


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    docs = make_documents_df(
        spark, enumerate(["theing shly", None, "", "1 + 2 😀", "語語語"])
    )
    predictions = collect_rows(identify_languages(docs, model))
    assert predictions[1:4] == [(1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0)]
    assert predictions[4][1] in model.languages and predictions[4][2] < 0.01
    assert collect_values(filter_by_language_score(docs, model), "doc_id") == [0]


def test_trains_and_predicts_on_edge_case_rows(odd_documents):
    model = train_language_model(odd_documents)
    predictions_df = identify_languages(odd_documents, model).selectExpr(
        "doc_id", "lang_pred <> 'und'"
    )
    assert model.languages == ("aa", "bb")
    assert collect_rows(predictions_df) == sort_nulls_first(
        (row[0], any(map(str.isalpha, row[1] or ""))) for row in edge_case_rows()
    )

    filtered_df = filter_by_language_score(odd_documents, model)
    assert (
        filtered_df.schema == odd_documents.schema
        and collect_values(filtered_df, "doc_id").count(4) == 3
    )


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(
    spark, no_documents, model
):
    docs = make_documents_df(spark, [(1, "word"), (2, "123", None), (3, None, "aa")])
    for unlabelled_df in (docs, docs.withColumn("lang", F.lit(None)), no_documents):
        empty_model = train_language_model(unlabelled_df)
        assert empty_model.languages == ()
    assert (
        collect_values(identify_languages(docs, empty_model), "lang_pred")
        == ["und"] * 3
    )
    assert collect_values(filter_by_language_score(docs, empty_model), "doc_id") == [1]
    assert identify_languages(no_documents, model).collect() == []
