"""Test that token ids round-trip losslessly through PFOR blocks and token files."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    make_documents_df,
    reference_token_ids,
    nulls_last,
    edge_case_rows,
    random_text,
)
from tests.support.results import sort_nulls_first
from tidemark.llm.pfor import BLOCK_IDS, decode_blocks, encode_blocks
from tidemark.llm.token_files import TokenFile, read_token_files, write_token_files
from tidemark.llm.tokenizing import Tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file("byte_bpe_50k.json", end_id=2)


def assert_stored_in_order(spark, folder, rows):
    stored_rows = read_token_files(spark, folder).orderBy("start").collect()
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert sort_nulls_first(actual) == sort_nulls_first(
        (row[0], [*reference_token_ids(row[1]), 2]) for row in rows
    )
    assert [row.doc_id for row in stored_rows] == sorted(
        (row[0] for row in rows), key=nulls_last
    )
    assert [row.start + row.n_tokens for row in stored_rows] == np.cumsum(
        [len(ids) for _, ids in actual]
    ).tolist()


@pytest.mark.parametrize("percentile", [0.1, 50, 90, 100])
def test_blocks_round_trip_at_every_bit_width(percentile):
    random = np.random.default_rng(0)
    blocks = [random.integers(0, 2**width, BLOCK_IDS, np.uint64) for width in range(33)]
    blocks += [
        np.where(random.random(BLOCK_IDS) < 0.05, 2**32 - 1 - block, block)
        for block in blocks
    ]
    ids = np.concatenate([*blocks, [7, 2**31]]).astype(np.uint32)
    assert np.array_equal(
        decode_blocks(*encode_blocks(ids, percentile))[: len(ids)], ids
    )


def test_outlier_is_encoded_as_exception_without_increasing_bit_width():
    ids = 1000 + np.arange(BLOCK_IDS, dtype=np.uint32) % 4
    ids[5] = 1000 + (0x0201 << 2) + 1
    encoded, offsets = encode_blocks(ids, 90)
    assert offsets.tolist() == [0]
    assert encoded.tobytes() == (1000).to_bytes(4, "little") + bytes(
        [2, 1, 2, *[0b11100100] * 32, 5, 1, 2]
    )


def test_edge_case_rows_are_stored_in_doc_id_order(
    spark, odd_documents, tokenizer, tmp_path
):
    folder = str(tmp_path / "token files")
    write_token_files(odd_documents, folder, tokenizer)
    assert_stored_in_order(spark, folder, edge_case_rows())
    with pytest.raises(FileExistsError):
        write_token_files(odd_documents, folder, tokenizer)


def test_reads_multiple_files_as_one_corpus_and_ignores_orphan_files(
    spark, tokenizer, tmp_path
):
    session, random = spark.newSession(), Random(1)
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = [
        (doc_id, random_text(random, random.randrange(90)))
        for doc_id in random.sample(range(1000), 200)
    ]
    write_token_files(
        make_documents_df(session, rows),
        str(tmp_path),
        tokenizer,
        task_bytes=30_000,
        file_ids=3000,
    )
    files = sorted(tmp_path.glob("*.pfor"))
    # Simulate a partially written file left behind by a failed task.
    orphan_file = tmp_path / "00000000-000000-lost.pfor"
    orphan_file.write_bytes(files[0].read_bytes()[:500])

    assert len(files) > 6
    assert_stored_in_order(session, str(tmp_path), rows)
    with pa.OSFile(str(orphan_file)) as stream, pytest.raises(
        ValueError, match="not a complete token file"
    ):
        TokenFile(stream)

    expected_ids = [
        token for _, text in sorted(rows) for token in [*reference_token_ids(text), 2]
    ]
    with pa.OSFile(str(files[0])) as stream:
        for start, end in [(0, 0), (127, 129), (256, 384), (1000, 2999)]:
            assert TokenFile(stream).ids(start, end).tolist() == expected_ids[start:end]


def test_empty_input_writes_empty_corpus(spark, no_documents, tokenizer, tmp_path):
    write_token_files(no_documents, str(tmp_path), tokenizer)
    assert read_token_files(spark, str(tmp_path)).collect() == []
