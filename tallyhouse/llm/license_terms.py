"""Known licences, and what an expression such as ``MIT OR (GPL-2.0 WITH Classpath-exception-2.0)`` allows."""

import re
from collections.abc import Iterator
from typing import NamedTuple

# Restriction scores, from 0 (unrestricted reuse) to 1 (no reuse).
PUBLIC_DOMAIN = 0.0
PERMISSIVE = 0.2
WEAK_COPYLEFT = 0.4
COPYLEFT = 0.6
UNKNOWN = 0.7
LIMITED = 0.8
PROPRIETARY = 1.0

# Licence families are keyed by the lowercase prefix of their SPDX identifiers.
RESTRICTION_BY_FAMILY = {
    "cc0": PUBLIC_DOMAIN,
    "public-domain": PUBLIC_DOMAIN,
    "unlicense": PUBLIC_DOMAIN,
    "apache": PERMISSIVE,
    "bsd": PERMISSIVE,
    "cc-by": PERMISSIVE,
    "isc": PERMISSIVE,
    "mit": PERMISSIVE,
    "zlib": PERMISSIVE,
    "epl": WEAK_COPYLEFT,
    "lgpl": WEAK_COPYLEFT,
    "mpl": WEAK_COPYLEFT,
    "agpl": COPYLEFT,
    "cc-by-sa": COPYLEFT,
    "gfdl": COPYLEFT,
    "gpl": COPYLEFT,
    "unknown": UNKNOWN,
    "cc-by-nc": LIMITED,
    "cc-by-nd": LIMITED,
    "reserved": PROPRIETARY,
}

_FAMILY_PATTERN = re.compile(
    f"({'|'.join(sorted(RESTRICTION_BY_FAMILY, key=len, reverse=True))})(?:$|[-+]|v?[0-9])"
)
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.+-]*[a-z0-9+])?)")
_PRECEDENCE = {"(": 0, "or": 1, "and": 2, "with": 3}


class LicenseTerms(NamedTuple):
    """The licence families in an expression and the lowest restriction score that satisfies it."""

    families: frozenset[str]
    restriction: float


def evaluate_expression(text: str) -> LicenseTerms | None:
    """Evaluate the licence expression at the start of lowercase ``text``, or return None if it is malformed.

    Operator precedence is ``with``, then ``and``, then ``or``. ``or`` takes the less restrictive operand and
    ``and`` the more restrictive one. A ``with`` exception downgrades copyleft to weak copyleft.
    """
    stack: list[LicenseTerms] = []
    try:
        for token in _to_postfix(text):
            if token in _PRECEDENCE:
                stack[-2:] = [_combine_terms(token, *stack[-2:])]
            else:
                family = (
                    match[1] if (match := _FAMILY_PATTERN.match(token)) else "unknown"
                )
                stack.append(
                    LicenseTerms(frozenset([family]), RESTRICTION_BY_FAMILY[family])
                )
    except ValueError:
        return None
    return stack[0]


def _combine_terms(
    operator: str, left: LicenseTerms, right: LicenseTerms
) -> LicenseTerms:
    if operator == "with":
        return (
            left._replace(restriction=WEAK_COPYLEFT)
            if left.restriction == COPYLEFT
            else left
        )
    combine = min if operator == "or" else max
    return LicenseTerms(
        left.families | right.families, combine(left.restriction, right.restriction)
    )


def _to_postfix(text: str) -> Iterator[str]:
    """Yield tokens in postfix order (shunting-yard), stopping at the end of the line or an unexpected token."""
    operator_stack: list[str] = []
    position, depth, expects_operand = 0, 0, True
    while match := _TOKEN_PATTERN.match(text, position):
        token, position = match[1], match.end()
        if expects_operand:
            if token == "(":
                operator_stack.append(token)
                depth += 1
            elif token == ")" or token in _PRECEDENCE:
                break
            else:
                yield token
                expects_operand = False
        elif token == ")" and depth:
            yield from iter(operator_stack.pop, "(")
            depth -= 1
        elif _PRECEDENCE.get(token):
            while (
                operator_stack and _PRECEDENCE[operator_stack[-1]] >= _PRECEDENCE[token]
            ):
                yield operator_stack.pop()
            operator_stack.append(token)
            expects_operand = True
        else:
            break
    if expects_operand or depth:
        raise ValueError("the expression is incomplete")
    yield from reversed(operator_stack)
