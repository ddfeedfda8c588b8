"""Extract required literals from regular expressions for substring prefiltering."""

import re
from collections import deque

_TOKEN = re.compile(
    r"\((?:\?:|\?<?[=!]|(?!\?))|\\[bdsw.]|\[(?:[^\[\]\\]|\\[dsw.])+\]"
    r"|\{\d+(?:,\d*)?\}|[a-z0-9 |)^$.?*+]"
)


def extract_required_literals(pattern: str) -> set[str]:
    """Return alphanumeric literals such that every match of ``pattern`` contains at least one.

    If the pattern requires no literal or uses unsupported syntax, the result contains the empty
    string, which is a substring of every text.
    """
    tokens = _TOKEN.findall(pattern)
    return (
        _parse_group_literals(deque([*tokens, ")"]))
        if "".join(tokens) == pattern
        else {""}
    )


def _parse_group_literals(tokens: deque[str]) -> set[str]:
    """Consume a group's tokens and return the longest required literals of each alternative."""
    literals = set()
    candidates = []
    current_literal = ""
    while True:
        token = tokens.popleft()
        nested_literals = (
            _parse_group_literals(tokens) if token.startswith("(") else None
        )
        is_required = not tokens or tokens[0][0] not in "?*{"
        if token.isalnum() and is_required:
            current_literal += token
            continue
        candidates = [*candidates, {current_literal}]
        current_literal = ""
        if token in ("(", "(?:") and is_required:
            candidates.append(nested_literals)
        if token in ("|", ")"):
            literals |= max(
                candidates,
                key=lambda candidate: (min(map(len, candidate)), -len(candidate)),
            )
            candidates = []
        if token == ")":
            return literals
