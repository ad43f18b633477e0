"""Helpers for building small synthetic document DataFrames."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import cache
from random import Random

import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tokenizing import resolve_vocabulary_path
from tidemark.session import create_local_df
from tidemark.tables import LONG, TEXT, columns

DOCUMENTS_SCHEMA = columns(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG)

SYLLABLES = {
    "aa": ["the", "ing", "wh", "sh", "ly", "ou"],
    "bb": ["sch", "ung", "ei", "ü", "cht", "zu"],
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "text_hash row line lines kept removed found plan key done size rows copies ids score digest Offset".split()


def random_text(rng: Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text, lang, source)`` rows covering nulls, empty and very long texts, ties and duplicates."""
    rng = Random(0)
    duplicate_text = random_text(rng, 30)
    shared_text = random_text(rng, 40, "bb")
    return [
        (1, None, "aa", "web"),
        (2, "", None, None),
        (3, " \t\n\x0b\x0c\r ", "bb", ""),
        (4, duplicate_text, "aa", "web"),
        (4, duplicate_text, "aa", "web"),
        (4, random_text(rng, 25), "aa", "books"),
        (None, shared_text, "bb", "web"),
        (None, random_text(rng, 20), None, None),
        (None, None, None, None),
        (2**63 - 1, shared_text, "bb", "Ünicode"),
        (-(2**63), shared_text.replace(" ", " \t").upper(), "bb", "books"),
        (5, "\n".join(random_text(rng, 400) for _ in range(60)), "aa", "books"),
        (6, "x" * 70_000, "aa", "web"),
        (7, "12 + 34 = 46", "aa", "web"),
        (8, "😀 語   a\x00b <|endoftext|> MIT  License\r\n\r\ncc-by's ", None, "web"),
        (9, "one", "aa", "books"),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 2
) -> DataFrame:
    """Build a documents DataFrame from partial rows, defaulting ``lang`` and ``source`` to null."""
    padded_rows = [
        (*(*row, None, None)[:4], row[1] and len(row[1]) or None) for row in rows
    ]
    return create_local_df(spark, padded_rows, DOCUMENTS_SCHEMA).repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "with.dot"]}
    return df.withColumns(extra_columns | {"tags": F.create_map(F.lit("a"), F.lit(1))})


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def nulls_last(value: int | None) -> tuple:
    return value is None, value


def reference_token_ids(
    text: str | None, name: str = "byte_bpe_50k.json", specials_as_text: bool = False
) -> list[int]:
    """Return the token ids from encoding the full text directly with the ``tokenizers`` library."""
    return (
        _library(name, specials_as_text)
        .encode(text or "", add_special_tokens=False)
        .ids
    )


@cache
def _library(name: str, specials_as_text: bool) -> tokenizers.Tokenizer:
    tokenizer = tokenizers.Tokenizer.from_file(resolve_vocabulary_path(name))
    tokenizer.encode_special_tokens = specials_as_text
    return tokenizer
