"""Parse and evaluate SPDX expressions such as ``(MIT OR GPL-2.0 WITH an-exception) AND ISC``."""

import re
from collections.abc import Callable
from enum import IntEnum

_TOKEN_PATTERN = re.compile(r"[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?|\S")
_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}


class LicenseTerms(IntEnum):
    """License categories, ordered from least to most restrictive."""

    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    RESTRICTED = 4
    UNKNOWN = 5


def to_postfix(text: str) -> list[str] | None:
    """Convert the expression at the start of ``text`` to postfix with the shunting-yard algorithm.

    Operators are uppercased and identifiers lowercased. Trailing text after a complete expression,
    such as a comment terminator, is ignored. Returns ``None`` if the expression is malformed.
    """
    output = []
    operator_stack = []
    expects_operand = True
    prev_tokens = ("", "")
    for match in _TOKEN_PATTERN.finditer(text):
        token = match[0].upper()
        is_identifier = token not in _PRECEDENCE and token[0].isalnum()
        if expects_operand and is_identifier:
            output.append(token.lower())
            expects_operand = False
        elif expects_operand and token == "(" and prev_tokens[1] != "WITH":
            operator_stack.append(token)
        elif (
            expects_operand
            or token == "WITH"
            and (prev_tokens[0] == "WITH" or prev_tokens[1] == ")")
        ):
            return None
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif token == ")" and "(" in operator_stack:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
        else:
            break
        prev_tokens = (prev_tokens[1], token)
    return (
        None
        if expects_operand or "(" in operator_stack
        else output + operator_stack[::-1]
    )


def extract_license_ids(postfix: list[str]) -> list[str]:
    """Return the license identifiers in a postfix expression, excluding exception identifiers."""
    token_pairs = zip(postfix, [*postfix[1:], ""])
    return [
        token
        for token, next_token in token_pairs
        if token not in _PRECEDENCE and next_token != "WITH"
    ]


def evaluate(
    postfix: list[str], get_terms: Callable[[str], LicenseTerms]
) -> LicenseTerms:
    """Return the least restrictive terms that satisfy a postfix license expression.

    ``OR`` takes the less restrictive operand and ``AND`` the more restrictive one. A ``WITH``
    exception downgrades copyleft to weak copyleft.
    """
    stack = []
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append(get_terms(token))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "WITH":
            stack.append(
                LicenseTerms.WEAK_COPYLEFT if left == LicenseTerms.COPYLEFT else left
            )
        else:
            stack.append(max(left, right) if token == "AND" else min(left, right))
    return stack[0]
