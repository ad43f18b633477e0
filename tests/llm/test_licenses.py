"""Tests for license phrase matching, SPDX tags and license expressions. All notices are synthetic."""

import pytest

from tests.llm.support import make_documents_df, edge_case_rows
from tests.support.results import collect_rows
from tidemark.llm import license_terms as terms
from tidemark.llm.license_terms import ExpressionError, evaluate, parse_expression
from tidemark.llm.licenses import scan_licenses


def run_license_scan(spark, *texts, **options):
    """Return the word count, (word index, label) findings and restriction for each text."""
    rows = sorted(
        scan_licenses(make_documents_df(spark, enumerate(texts)), **options).collect()
    )
    return [
        (
            row.n_words,
            [(finding.word, finding.label) for finding in row.findings],
            row.restriction,
        )
        for row in rows
    ]


@pytest.mark.parametrize(
    ("text", "postfix", "restriction"),
    [
        ("MIT", "mit", terms.PERMISSIVE),
        (
            "GPL-2.0+ or MIT and CC-BY-NC-4.0",
            "gpl-2.0+ mit cc-by-nc-4.0 and or",
            terms.COPYLEFT,
        ),
        (
            "(GPL-2.0+ OR MIT) AND CC-BY-NC-4.0",
            "gpl-2.0+ mit or cc-by-nc-4.0 and",
            terms.LIMITED_USE,
        ),
        (
            "ISC AND GPL-2.0 WITH LLVM-exception",
            "isc gpl-2.0 llvm-exception with and",
            terms.WEAK_COPYLEFT,
        ),
        (
            "MPL-2.0 OR ((CC0-1.0)) OR Zlib */ int main()",
            "mpl-2.0 cc0-1.0 or zlib or",
            terms.PUBLIC_DOMAIN,
        ),
        ("LicenseRef-Own. Or not", "licenseref-own", terms.UNKNOWN),
        ("Mitten-1.0) OR MIT", "mitten-1.0", terms.UNKNOWN),
        ("GPL-3.0-only\nOR MIT", "gpl-3.0-only", terms.COPYLEFT),
    ],
)
def test_parses_expressions_with_correct_operator_precedence(
    text, postfix, restriction
):
    expression = parse_expression(text.encode())
    assert (" ".join(expression.postfix), evaluate(expression).restriction) == (
        postfix,
        restriction,
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        "\nMIT",
        "MIT OR",
        "AND MIT",
        "(MIT",
        "()",
        "(MIT) WITH X",
        "MIT WITH (X)",
        "MIT WITH X WITH Y",
    ],
)
def test_malformed_expression_raises(text):
    with pytest.raises(ExpressionError):
        parse_expression(text.encode())


def test_deep_nesting_does_not_hit_recursion_limit():
    assert (
        evaluate(
            parse_expression(b"(MIT AND " * 5000 + b"GPL-2.0" + b")" * 5000)
        ).restriction
        == terms.COPYLEFT
    )


def test_phrases_match_whole_words_ignoring_punctuation_and_may_overlap(spark):
    assert run_license_scan(
        spark,
        "CC-BY-NC 4.0; cc_by\ncc  by",
        "Admit license, MIT licensed, MITé license",
        "word " * 100_000 + "GNU General\r\nPublic (License)",
    ) == [
        (
            9,
            [(0, "cc-by"), (0, "cc-by-nc"), (5, "cc-by"), (7, "cc-by")],
            terms.LIMITED_USE,
        ),
        (6, [], 0.0),
        (100_004, [(100_000, "gpl")], terms.COPYLEFT),
    ]
    assert run_license_scan(spark, "ja ja ja", notices={"Ja, ja": "own"}) == [
        (3, [(0, "own"), (1, "own")], terms.UNKNOWN)
    ]


def test_spdx_tags_are_evaluated_and_combined_with_notices_outside_tags(spark):
    assert run_license_scan(
        spark,
        "// é SPDX-License-Identifier: CC-BY-NC-4.0 OR MIT",
        "SPDX-License-Identifier: MIT\nSPDX-License-Identifier : GPL-2.0 WITH Linux-syscall-note",
        "SPDX-License-Identifier: MIT. All rights reserved.",
        "SPDX-License-Identifier: (MIT OR",
        "Every SPDX license identifier is short.",
    ) == [
        (
            11,
            [(1, "cc-by-nc-4.0"), (1, "mit"), (4, "cc-by"), (4, "cc-by-nc")],
            terms.PERMISSIVE,
        ),
        (14, [(0, "mit"), (4, "gpl-2.0")], terms.WEAK_COPYLEFT),
        (7, [(0, "mit"), (4, "proprietary")], terms.PROPRIETARY),
        (5, [(0, "malformed-tag")], terms.UNKNOWN),
        (6, [], 0.0),
    ]


def test_scans_edge_case_rows_and_empty_input(odd_documents, no_documents):
    result_df = scan_licenses(odd_documents)
    assert result_df.count() == len(edge_case_rows())
    assert collect_rows(
        result_df.filter("doc_id IN (1, 2, 3, 8)").selectExpr(
            "n_words", "findings.label"
        )
    ) == [(0, []), (0, []), (0, []), (10, ["mit", "cc-by"])]
    assert scan_licenses(no_documents).collect() == []
