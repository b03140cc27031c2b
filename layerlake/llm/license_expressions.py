"""Parse and evaluate SPDX licence expressions, e.g. ``MIT OR (GPL-2.0+ WITH Classpath-exception-2.0)``."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
_TOKEN_PATTERN = re.compile(
    r"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?)"
)


class LicenseTerms(NamedTuple):
    """The result of evaluating an expression: its licence labels and a permissiveness score."""

    labels: frozenset[str]
    score: float


def _tokens(line: str) -> Iterator[str]:
    """Tokenize the expression at the start of a line, ignoring any trailing text."""
    position, expects_operator = 0, False
    while match := _TOKEN_PATTERN.match(line, position):
        token, position = match[1], match.end()
        token = token.upper() if token.upper() in _PRECEDENCE else token
        if expects_operator != (token in _PRECEDENCE or token == ")"):
            break
        expects_operator = token not in _PRECEDENCE and token != "("
        yield token
    if not expects_operator:
        raise ValueError("A licence is missing from the expression.")


def to_postfix(line: str) -> list[str]:
    """Convert an expression to postfix notation using the shunting-yard algorithm.

    Precedence from highest to lowest is WITH, AND, OR. Operators are case-insensitive.
    """
    output, operator_stack = [], []
    for token in _tokens(line):
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            while operator_stack and operator_stack[-1] != "(":
                output.append(operator_stack.pop())
            if not operator_stack:
                break
            operator_stack.pop()
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
        else:
            output.append(token)
    if "(" in operator_stack:
        raise ValueError("A bracket of the expression is not closed.")
    return output + operator_stack[::-1]


def evaluate(
    line: str,
    resolve_license: Callable[[str], LicenseTerms],
    apply_exception: Callable[[LicenseTerms, str], LicenseTerms],
) -> LicenseTerms:
    """Evaluate the expression at the start of a line. Raises ``ValueError`` if missing or invalid.

    OR allows either licence, so it takes the higher score. AND requires both, so it takes the lower.
    """
    stack: list[LicenseTerms | str] = []

    def resolve_operand(operand: LicenseTerms | str) -> LicenseTerms:
        return resolve_license(operand) if isinstance(operand, str) else operand

    for token in to_postfix(line):
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right = stack.pop()
        left = resolve_operand(stack.pop())
        if token != "WITH":
            right = resolve_operand(right)
            combine_scores = max if token == "OR" else min
            stack.append(
                LicenseTerms(
                    left.labels | right.labels, combine_scores(left.score, right.score)
                )
            )
        elif isinstance(right, str):
            stack.append(apply_exception(left, right))
        else:
            raise ValueError("WITH must be followed by the name of an exception.")
    return resolve_operand(stack.pop())
