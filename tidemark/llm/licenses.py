"""Detection of license notices and SPDX identifier tags in documents.

One Aho-Corasick automaton matches all phrases in a single pass over a text's words. When it matches a tag, the
expression that follows is parsed and evaluated. Rows are processed within their input partitions, with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tidemark.llm.batches import MB, rebatch_by_text_size
from tidemark.llm.corpus import doc_id, text_bytes
from tidemark.llm.license_terms import (
    UNKNOWN,
    ExpressionError,
    evaluate,
    parse_expression,
    get_restriction_score,
)

# The most common notice phrases, mapped to their labels.
COMMON_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# All notice phrases: license names and sentences unique to a license's text.
NOTICES = {
    **COMMON_NOTICES,
    "all rights reserved": "proprietary",
    "apache licence": "apache",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu general public licence": "gpl",
    "gnu lesser general public license": "lgpl",
    "isc license": "isc",
    "mit licence": "mit",
    "mozilla public license": "mpl",
    "open database license": "odbl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
}

SPDX_TAG = "spdx license identifier"
MALFORMED_TAG = "malformed-tag"

# Words consist of digits, letters and non-ASCII bytes. This table lowercases A-Z and maps non-word bytes to spaces.
NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
WORD_PATTERN = re.compile(rb"[^ ]+")
COLON_PATTERN = re.compile(rb"[ \t]*:")

FINDING_TYPE = pa.struct(
    [("word", pa.int64()), ("phrase", pa.string()), ("label", pa.string())]
)
SCAN_SCHEMA = pa.schema(
    [
        ("n_words", pa.int64()),
        ("findings", pa.list_(FINDING_TYPE)),
        ("restriction", pa.float64()),
    ]
)


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Scan each row for licenses and return ``doc_id``, ``n_words``, ``findings`` and an overall ``restriction`` score.

    Each finding has a zero-based start index ``word``, the ``phrase`` and a ``label``. A phrase matches wherever its
    words appear consecutively, ignoring case and punctuation. An SPDX tag produces one finding per license in its
    expression, labelled with the identifier, or ``malformed-tag`` if parsing fails. All notices and tags in a text
    apply together, so the strictest determines the score, from 0 (none found) to 1 (all rights reserved).

    Null text is treated as empty. Null ids and duplicate rows are preserved, other columns are ignored, and empty
    input returns no rows.
    """

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _build_automaton({**notices, SPDX_TAG: None})
        for batch in rebatch_by_text_size(batches, 4 * MB):
            results = pa.array(
                [_scan_text(automaton, text) for text in batch["text"].to_pylist()],
                pa.struct(SCAN_SCHEMA),
            )
            yield pa.RecordBatch.from_struct_array(results).add_column(
                0, "doc_id", batch["doc_id"]
            )

    output_schema = from_arrow_schema(
        SCAN_SCHEMA.insert(0, pa.field("doc_id", pa.int64()))
    )
    return docs.select(doc_id(), text_bytes()).mapInArrow(scan_partition, output_schema)


def _pad_words(words: list[bytes]) -> str:
    """Join words with spaces and pad both ends, so that only whole words match."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _build_automaton(
    labels_by_phrase: Mapping[str, str | None],
) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, label in labels_by_phrase.items():
        words = phrase.encode().translate(NORMALIZATION_TABLE).split()
        automaton.add_word(_pad_words(words), (len(words), phrase, label))
    automaton.make_automaton()
    return automaton


def _find_matches(
    automaton: ahocorasick.Automaton, words: list[bytes]
) -> Iterator[tuple[int, int, str, str | None]]:
    """Yield each match's start word index, exclusive end word index, phrase and label, ordered by end position."""
    padded_text = _pad_words(words)
    previous_offset = 0
    end_word = 0
    for end_offset, (num_words, phrase, label) in automaton.iter(padded_text):
        end_word = end_word + padded_text.count(" ", previous_offset, end_offset)
        previous_offset = end_offset
        yield end_word - num_words, end_word, phrase, label


def _scan_text(
    automaton: ahocorasick.Automaton, text: bytes
) -> tuple[int, list[tuple[int, str, str]], float]:
    normalized = text.translate(NORMALIZATION_TABLE)
    words = normalized.split()
    word_matches = WORD_PATTERN.finditer(normalized)
    words_consumed = 0
    findings, restriction, expression_end = [], 0.0, 0
    for start_word, end_word, phrase, label in _find_matches(automaton, words):
        if phrase != SPDX_TAG:
            findings.append((start_word, phrase, label))
            # A license name inside an SPDX expression is scored only as part of that expression.
            if start_word >= expression_end:
                restriction = max(restriction, get_restriction_score(label))
            continue
        last_word = next(islice(word_matches, end_word - words_consumed - 1, None))
        words_consumed = end_word
        if not (colon := COLON_PATTERN.match(text, last_word.end())):
            continue
        try:
            expression = parse_expression(text, colon.end())
        except ExpressionError:
            labels, tag_restriction = [MALFORMED_TAG], UNKNOWN
        else:
            labels, tag_restriction = evaluate(expression)
            expression_end = end_word + len(
                normalized[colon.end() : expression.end].split()
            )
        findings += [(start_word, SPDX_TAG, label) for label in set(labels)]
        restriction = max(restriction, tag_restriction)
    return len(words), sorted(findings), restriction
