"""Tests for line deduplication: the filtered similarity join must match a brute-force all-pairs comparison."""

from fractions import Fraction
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.brute_force import brute_force_line_dedup
from tests.llm.support import make_documents_df, edge_case_rows
from tests.support.metrics import measuring
from tests.support.results import collect_rows
from tidemark.llm import line_dedup
from tidemark.llm.line_dedup import remove_repeated_lines
from tidemark.llm.set_filters import OFFERS, SEEKS, find_earlier_candidates


def make_near_duplicate_docs(seed, num_docs):
    """Generate documents from random edits of a few base lines, so that many pairs fall near any threshold."""
    rng = Random(seed)
    vocabulary = [f"w{n}" for n in range(400)]
    base_lines = [
        rng.sample(vocabulary[: 2 * size + 6], size)
        for size in (1, 2, 4, 5, 9, 10, 20, 60, 66, 130)
    ]

    def make_line():
        words = rng.choice(base_lines)
        edit_limit = len(words) // 4 + 2
        retained_words = rng.sample(
            words, max(len(words) - rng.randrange(edit_limit), 0)
        )
        extra_words = rng.choices(
            [*vocabulary, f"rare{rng.random()}"] if len(words) > 9 else vocabulary[:30],
            k=edit_limit,
        )
        return " ".join(retained_words + extra_words[: rng.randrange(edit_limit)])

    return [
        (doc_id, "\n".join(make_line() for _ in range(rng.randint(1, 7))))
        for doc_id in rng.sample(range(-99, 999), num_docs)
    ]


def run_line_dedup(docs, *args, **kwargs):
    return collect_rows(
        remove_repeated_lines(docs, *args, **kwargs), "doc_id", "text", "removed_lines"
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)], ids=str
)
def test_matches_brute_force(spark, threshold):
    rows = make_near_duplicate_docs(0, 120)
    assert run_line_dedup(
        make_documents_df(spark, rows), float(threshold)
    ) == brute_force_line_dedup(rows, threshold)


def test_matches_brute_force_with_small_stripes_low_candidate_limit_and_no_broadcast(
    spark_at_scale, monkeypatch
):
    monkeypatch.setattr(line_dedup, "FIRST_TRIES", 1)
    monkeypatch.setattr(line_dedup, "TRIES_GROWTH", 2)
    rows = make_near_duplicate_docs(1, 150)
    assert run_line_dedup(
        make_documents_df(spark_at_scale, rows), stripe_rows=6
    ) == brute_force_line_dedup(rows, Fraction(4, 5))


def test_threshold_is_inclusive_and_removed_lines_still_count_as_matches(spark):
    rows = [
        (2, "B c d e\n\nx y z\nX  z y y\r"),
        (1, "a b c d\na b c d e"),
        (3, "a b c"),
    ]
    assert run_line_dedup(make_documents_df(spark, rows)) == [
        (1, "a b c d", [1]),
        (2, "\nx y z", [0, 3]),
        (3, "a b c", []),
    ]


def test_large_group_yields_bounded_candidates_per_line():
    num_lines = 20_000
    constant_columns = {
        "size": 10,
        "position": 0,
        "role": SEEKS | OFFERS,
        "bitmap": bytes(8),
    }
    line_ids = np.random.default_rng(0).permutation(num_lines)
    entries = pa.record_batch(
        {"line": line_ids}
        | {name: [value] * num_lines for name, value in constant_columns.items()}
    )

    later_idx, earlier_idx, truncated = find_earlier_candidates(
        entries, np.array([0, num_lines]), Fraction(4, 5), tries=2
    )
    assert (
        len(later_idx) == 2 * num_lines - 3
        and (line_ids[earlier_idx] < line_ids[later_idx]).all()
    )
    assert set(line_ids[truncated]) >= set(range(3, num_lines))


def test_templated_lines_do_not_inflate_shuffle(spark):
    template = "this page was last edited by user {}"
    rows = [(n, template.format(f"name{n}")) for n in range(4000)] + [
        (4000, template.format(""))
    ]
    with measuring(spark) as metrics:
        result = run_line_dedup(make_documents_df(spark, rows), stripe_rows=20)
    assert [doc_id for doc_id, _, removed_lines in result if removed_lines] == [4000]
    assert metrics.rows_shuffled < 25 * len(rows)


def test_handles_edge_case_rows_and_preserves_other_columns(odd_documents):
    deduped_df = remove_repeated_lines(odd_documents)
    assert collect_rows(
        deduped_df, "doc_id", "text", "removed_lines"
    ) == brute_force_line_dedup(edge_case_rows(), Fraction(4, 5))
    assert collect_rows(
        deduped_df.drop("text", "tags", "removed_lines")
    ) == collect_rows(odd_documents.drop("text", "tags"))


def test_keeps_first_occurrence_of_each_line_in_large_document(spark):
    text = "\n".join(f"line {n % 5000}" for n in range(60_000))
    assert run_line_dedup(make_documents_df(spark, [(1, text)])) == [
        (1, text[: text.index("\nline 0")], list(range(5000, 60_000)))
    ]


def test_empty_input_returns_no_rows(no_documents):
    assert run_line_dedup(no_documents) == []
