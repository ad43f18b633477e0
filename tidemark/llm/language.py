"""Language identification with unigram models that marginalise over all segmentations.

Each language has its own distribution over the subword pieces of one fixed public vocabulary. The probability of a
text is the sum, over all its segmentations, of the product of the piece probabilities, computed with the forward
algorithm. No piece crosses a word boundary, so the sum factorises over words and each task scores a distinct word
only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import MB, WordCache, rebatch_by_text_size, slice_by_size
from tidemark.llm.corpus import (
    WORD_PATTERN,
    doc_id,
    unique_column_name,
    valid_utf8_text,
)
from tidemark.llm.lattice import Lattice, PieceTrie
from tidemark.llm.tokenizing import resolve_vocabulary_path

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
MAX_LANGUAGES = 512

# Smoothing weights for interpolating each language with the pooled (all-language) and uniform distributions.
POOLED_SHARE = 0.02
UNIFORM_SHARE = 0.005


@dataclass(frozen=True)
class LanguageModel:
    """The log probability of each piece (rows) in each language (columns).

    An extra last column holds a uniform background model, which covers noise and languages not seen in training.
    """

    vocabulary: PieceTrie
    languages: tuple[str, ...]
    log_prob: np.ndarray

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return the log probability of each word in each language."""
        scores = np.zeros((len(words), self.log_prob.shape[1]), np.float32)
        for span, lattice in _build_lattices(
            self.vocabulary, words, MB // self.log_prob.shape[1]
        ):
            scores[span] = lattice.log_likelihoods(self.log_prob)
        return scores


def train_language_model(
    docs: DataFrame,
    vocabulary_file: str = "byte_bpe_multi_50k.tiktoken",
    docs_per_language: int = 2000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a unigram model for each ``lang`` by expectation maximisation, one task per language.

    Training uses a hash-based sample of at most ``docs_per_language`` distinct texts per language. Rows with no
    label or no words are ignored; if no rows remain, the model has no languages.
    """
    vocabulary = PieceTrie.from_rank_file(resolve_vocabulary_path(vocabulary_file))

    def fit_language(words: pa.Table) -> pa.Table:
        words = words.sort_by("word")
        word_counts = words["count"].to_numpy()
        piece_probs = np.full(len(vocabulary), 1 / len(vocabulary))
        for _ in range(iterations):
            log_prob = np.log(piece_probs + UNIFORM_SHARE / len(vocabulary))
            lattices = _build_lattices(
                vocabulary, words["word"].combine_chunks(), MB // 4
            )
            counts = sum(
                lattice.expected_counts(log_prob, word_counts[span])
                for span, lattice in lattices
            )
            piece_probs = counts / counts.sum()
        return pa.table({"lang": words["lang"][:1], "shares": [piece_probs.tobytes()]})

    sample = _sample_labelled_docs(docs, docs_per_language)
    words = sample.select(
        "lang",
        F.explode(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)).alias("word"),
    )
    fitted = (
        words.groupBy("lang", "word")
        .count()
        .groupBy("lang")
        .applyInArrow(fit_language, "lang string, shares binary")
    )
    probs_by_lang = {
        row.lang: np.frombuffer(row.shares) for row in sorted(fitted.collect())
    }

    piece_probs = np.reshape(
        list(probs_by_lang.values()), (len(probs_by_lang), len(vocabulary))
    ).T
    pooled = piece_probs.sum(axis=1, keepdims=True) / max(len(probs_by_lang), 1)
    smoothed = (
        (1 - POOLED_SHARE - UNIFORM_SHARE) * piece_probs
        + POOLED_SHARE * pooled
        + UNIFORM_SHARE / len(vocabulary)
    )
    with_background = np.column_stack(
        [smoothed, np.full(len(vocabulary), 1 / len(vocabulary))]
    )
    return LanguageModel(
        vocabulary, tuple(probs_by_lang), np.ascontiguousarray(np.log(with_background))
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, the most likely language of its full text as ``lang_pred``, and its ``score``.

    The score is a softmax over the log-likelihoods of all languages and the background model. Its temperature is the
    square root of the word count, because the words of a text are not independent. Ties go to the language that
    sorts first. Text that is null or has no letters gets ``und`` and 0, as does every text if the model has no
    languages. Predictions depend only on the text, so duplicate rows get the same result. Other columns are
    ignored, and empty input returns no rows.
    """
    return docs.select(
        doc_id(), _make_predict_udf(model)(valid_utf8_text()).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Keep the rows whose language is identified with a score of at least ``min_score``, preserving all columns.

    A model with no languages cannot score texts, so in that case only rows with no letters are dropped.
    """
    if not model.languages:
        return docs.filter(valid_utf8_text().rlike(LETTER_PATTERN))
    prediction_col = unique_column_name(docs, "found")
    score = F.col(prediction_col)["score"]
    return (
        docs.withColumn(prediction_col, _make_predict_udf(model)(valid_utf8_text()))
        .filter((score > 0) & (score >= min_score))
        .drop(prediction_col)
    )


def _make_predict_udf(model: LanguageModel):
    if not model.languages:
        return lambda _: F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )

    def predict(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = WordCache(model.word_scores)
        for batch in text_batches:
            chunks = rebatch_by_text_size([pa.record_batch({"text": batch})], 2 * MB)
            yield pa.concat_arrays(
                [_predict(model, cache, chunk["text"]) for chunk in chunks]
            )

    # Mark as nondeterministic, or Spark may inline the UDF into every expression that uses its result.
    return F.arrow_udf(predict, "lang_pred string, score double").asNondeterministic()


def _predict(model: LanguageModel, cache: WordCache, texts: pa.Array) -> pa.StructArray:
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    cache_indices = cache.index(words.flatten())
    text_indices = pc.list_parent_indices(words).to_numpy()
    scores_by_lang = np.ascontiguousarray(cache.values.T)
    logits = np.stack(
        [
            np.bincount(text_indices, scores.take(cache_indices), len(texts))
            for scores in scores_by_lang
        ]
    )
    logits /= np.sqrt(np.maximum(words.value_lengths().to_numpy(), 1))
    best_index = logits[:-1].argmax(axis=0)
    score = np.exp(logits[:-1].max(axis=0) - np.logaddexp.reduce(logits))

    has_letter = pc.match_substring_regex(texts, LETTER_PATTERN)
    language = pc.if_else(
        has_letter, pa.array(model.languages).take(best_index), UNDETERMINED
    )
    return pa.StructArray.from_arrays(
        [language, pc.if_else(has_letter, score, 0.0)], ["lang_pred", "score"]
    )


def _build_lattices(
    vocabulary: PieceTrie, words: pa.Array, max_bytes: int
) -> Iterator[tuple[slice, Lattice]]:
    """Yield size-bounded lattices over the words, lowercased and prefixed with a space to match the vocabulary."""
    normalized = pc.binary_join_element_wise(
        "", pc.utf8_lower(words.cast(pa.string())), " "
    )
    for span in slice_by_size(pc.binary_length(normalized).to_numpy(), max_bytes):
        yield span, Lattice(vocabulary, normalized[span])


def _sample_labelled_docs(docs: DataFrame, docs_per_language: int) -> DataFrame:
    labelled = docs.select("doc_id", "text", F.col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    lang_counts = labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not lang_counts:
        return labelled.select("lang", valid_utf8_text())
    fractions = F.create_map(
        *(
            F.lit(value)
            for lang, count in lang_counts
            for value in (lang, docs_per_language / count)
        )
    )
    sampled = labelled.filter(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**40)) / 2**40
        < fractions[F.col("lang")]
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("text"))
    )
    ranked = (
        sampled.select("lang", valid_utf8_text())
        .distinct()
        .withColumn("place", row_number)
    )
    return ranked.filter(F.col("place") <= docs_per_language)
