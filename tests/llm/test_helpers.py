"""Tests for prefix scans, group-aligned batching and tokenization with a word cache."""

from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tests.llm.support import reference_token_ids
from tests.support.results import collect_rows
from tidemark.llm.batches import WordCache, slice_by_size, rebatch_by_group
from tidemark.llm.corpus import replicate_rows
from tidemark.llm.scans import prefix_scan
from tidemark.llm.tokenizing import Tokenizer

FRAGMENTS = [
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\x1c",
    "\x85",
    " ",
    " ",
    " ",
    "　",
    "\x00",
    "'",
    "'s",
    "ll",
    "a",
    "the",
    "Zürich",
    "語",
    "—",
    "😀",
    "12",
    "...",
    "<",
    "<|endoftext|>",
]


def test_prefix_scan_computes_running_sum_and_max_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = (
        session.range(500)
        .selectExpr("id", "id * 37 % (id + 11) AS value")
        .repartition(3)
    )
    result_df = prefix_scan(df, ["id"], {"total": "value"}, {"highest": "value"})

    values = [n * 37 % (n + 11) for n in range(500)]
    expected = zip(
        range(500),
        values,
        accumulate(values, initial=0),
        accumulate(values, max, initial=0),
    )
    assert collect_rows(result_df) == list(expected)


def test_replicate_rows_supports_arbitrary_counts(spark):
    df = spark.range(4).selectExpr(
        "element_at(array(0, 1, 4096, 10000), int(id) + 1) AS done"
    )
    assert collect_rows(replicate_rows(df, F.col("done")).groupBy("done").count()) == [
        (1, 1),
        (4096, 4096),
        (10000, 10000),
    ]


def test_slice_by_size_respects_limit_except_for_oversized_items():
    assert [
        (span.start, span.stop)
        for span in slice_by_size(np.array([2, 0, 3, 9, 1, 4, 1]), 5)
    ] == [(0, 3), (3, 4), (4, 6), (6, 7)]


def test_rebatch_by_group_does_not_split_groups():
    table = pa.table({"key": [1, 1, 1, 1, 1, 2, 3, 3, 3]})
    batches = rebatch_by_group(table.to_batches(2), ["key"])
    groups = [
        batch["key"][start:end].to_pylist()
        for batch, bounds in batches
        for start, end in pairwise(bounds)
    ]
    assert groups == [[1] * 5, [2], [3] * 3]


def test_word_cache_evicts_when_full_and_returns_correct_values():
    rng = Random(1)
    word_cache = WordCache(
        lambda words: pc.binary_length(words).to_numpy(), max_bytes=300
    )
    for _ in range(30):
        words = ["x" * rng.randrange(200) for _ in range(10)]
        indices = word_cache.index(pa.array(words))
        assert word_cache.values[indices].tolist() == list(map(len, words))
        assert len(word_cache.values) < 20


@pytest.mark.parametrize(
    ("name", "specials_as_text"),
    [
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
    ],
)
def test_token_ids_match_reference_tokenizer(name, specials_as_text):
    rng = Random(2)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(6000)]
    batches = pa.table({"text": ["", *texts]}).to_batches(1)[:1] + pa.table(
        {"text": texts}
    ).to_batches(700)

    encoded = Tokenizer.from_file(name, 7, specials_as_text).encode(batches)
    actual = [
        ids[start:end].tolist()
        for _, ids, offsets in encoded
        for start, end in pairwise(offsets)
    ]
    assert actual == [
        [*reference_token_ids(text, name, specials_as_text), 7] for text in ["", *texts]
    ]
