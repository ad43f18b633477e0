"""Test the distributed separator scan against a sequential scan of the whole token stream."""

from random import Random

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support.results import collect_rows
from tidemark.llm.token_counts import count_tokens, list_token_files
from tidemark.session import create_local_df
from tidemark.tables import LONG, TEXT, columns

# The same two bytes also occur across the boundary of ids 0x0100 and 0x0002. Such unaligned matches must be ignored.
SEPARATOR = 0x0201
FILES_SCHEMA = columns(path=TEXT, length=LONG)


def write_files(folder, parts, id_type="<u2"):
    folder.mkdir(exist_ok=True)
    for index, ids in enumerate(parts):
        np.array(ids, id_type).tofile(folder / f"{index:03}.bin")
    return str(folder)


def reference_token_counts(ids):
    documents, start = [], 0
    for end, token in enumerate(ids, 1):
        if token == SEPARATOR or end == len(ids):
            documents.append((len(documents), start, end - start, token == SEPARATOR))
            start = end
    return documents


@pytest.mark.parametrize(
    ("id_type", "block_ids", "tail"),
    [("<u2", 16, []), ("<u4", 50, [5] * 120), (">u2", 10**6, [5])],
)
def test_counts_documents_spanning_blocks_and_files(
    spark, tmp_path, id_type, block_ids, tail
):
    random, session = Random(0), spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lengths = random.choices([0, 0, 1, 15, 16, 17, 49, 130], k=30)
    ids = [
        token
        for length in lengths
        for token in [*random.choices([0x0100, 2], k=length), SEPARATOR]
    ] + tail
    folder = write_files(
        tmp_path / "flat files",
        [ids[:1], ids[1:320], [], ids[320:333], ids[333:]],
        id_type,
    )
    assert collect_rows(
        count_tokens(list_token_files(session, folder), SEPARATOR, id_type, block_ids)
    ) == reference_token_counts(ids)


def test_ignores_duplicate_rows_null_rows_and_extra_columns(spark, tmp_path):
    files_df = list_token_files(
        spark, write_files(tmp_path, [[1, SEPARATOR, SEPARATOR]])
    )
    edge_case_df = files_df.union(files_df).union(
        create_local_df(spark, [(None, 4), ("nowhere", None)], FILES_SCHEMA)
    )
    assert collect_rows(
        count_tokens(with_conflicting_columns(edge_case_df), SEPARATOR)
    ) == [(0, 0, 2, True), (1, 2, 1, True)]


def test_empty_file_list_returns_no_documents(spark):
    assert (
        count_tokens(create_local_df(spark, [], FILES_SCHEMA), SEPARATOR).collect()
        == []
    )


def test_raises_on_file_with_truncated_token_id(spark, tmp_path):
    with pytest.raises(ValueError, match="000.bin"):
        count_tokens(
            list_token_files(spark, write_files(tmp_path, [[1, 2, 3]])),
            SEPARATOR,
            "<u4",
        )
