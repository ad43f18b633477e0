"""License restriction scores, and parsing and evaluation of SPDX license expressions."""

from __future__ import annotations

import re
from typing import NamedTuple

PUBLIC_DOMAIN = 0.1
PERMISSIVE = 0.25
WEAK_COPYLEFT = 0.45
COPYLEFT = 0.6
UNKNOWN = 0.7
LIMITED_USE = 0.8
PROPRIETARY = 1.0

# Restriction score per license family, keyed by SPDX identifier prefix. The longest matching prefix is used.
FAMILY_RESTRICTIONS = {
    **dict.fromkeys(["0bsd", "cc0", "public-domain", "unlicense"], PUBLIC_DOMAIN),
    **dict.fromkeys(
        ["apache", "bsd", "bsl", "cc-by", "isc", "mit", "zlib"], PERMISSIVE
    ),
    **dict.fromkeys(["cddl", "epl", "lgpl", "mpl"], WEAK_COPYLEFT),
    **dict.fromkeys(["agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl"], COPYLEFT),
    **dict.fromkeys(["busl", "cc-by-nc", "cc-by-nd", "sspl"], LIMITED_USE),
    "proprietary": PROPRIETARY,
}

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
TOKEN_PATTERN = re.compile(
    rb"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?)"
)


class ExpressionError(ValueError):
    """Raised when a license expression is malformed."""


class Expression(NamedTuple):
    """A parsed expression: its lowercase tokens in postfix order and its end offset in the source text."""

    postfix: list[str]
    end: int


class LicenseTerms(NamedTuple):
    """The licenses named in an expression and the score of the least restrictive way to comply with it."""

    licenses: list[str]
    restriction: float


def get_restriction_score(identifier: str) -> float:
    """Return the restriction score of a single license, in the range (0, 1]."""
    name = f"{identifier.removesuffix('+')}-"
    matching_families = [
        family for family in FAMILY_RESTRICTIONS if name.startswith(f"{family}-")
    ]
    return (
        FAMILY_RESTRICTIONS[max(matching_families, key=len)]
        if matching_families
        else UNKNOWN
    )


def parse_expression(text: bytes, start: int = 0) -> Expression:
    """Parse an expression with the shunting-yard algorithm, up to the line end or first token that cannot continue it."""
    postfix, operators, depth, end = [], [], 0, start
    expects_operand = True
    previous_token = None
    after_license = False
    while match := TOKEN_PATTERN.match(text, end):
        token = match[1].decode().lower()
        if expects_operand:
            if (
                token in PRECEDENCE
                or token == ")"
                or (token, previous_token) == ("(", "with")
            ):
                raise ExpressionError(f"expected a name, not {token!r}")
            if token == "(":
                operators.append(token)
                depth += 1
            else:
                postfix.append(token)
                expects_operand = False
                after_license = previous_token != "with"
        elif token in PRECEDENCE:
            if token == "with" and not after_license:
                raise ExpressionError("an exception must follow a single licence")
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[token]:
                postfix.append(operators.pop())
            operators.append(token)
            expects_operand = True
        elif token == ")" and depth:
            while (operator := operators.pop()) != "(":
                postfix.append(operator)
            depth, after_license = depth - 1, False
        else:
            break
        previous_token, end = token, match.end()
    if expects_operand or depth:
        raise ExpressionError("the expression is not complete")
    return Expression(postfix + operators[::-1], end)


def evaluate(expression: Expression) -> LicenseTerms:
    """Score an expression: ``or`` takes the minimum, ``and`` the maximum, and ``with`` lowers copyleft to weak copyleft."""
    licenses, scores = [], []
    for token in expression.postfix:
        if token not in PRECEDENCE:
            licenses.append(token)
            scores.append(get_restriction_score(token))
            continue
        right, left = scores.pop(), scores.pop()
        if token == "with":
            licenses.pop()
            scores.append(WEAK_COPYLEFT if left == COPYLEFT else left)
        else:
            scores.append(min(left, right) if token == "or" else max(left, right))
    return LicenseTerms(licenses, scores.pop())
