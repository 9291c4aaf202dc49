"""Brute-force reference implementations of the corpus operators in plain Python."""

import math
import re
from collections import Counter
from itertools import combinations

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(tokens: list[str], width: int) -> list[tuple]:
    return [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]


def covered_positions(tokens: list[str], width: int, counts: Counter) -> set[int]:
    starts = (
        n for n, window in enumerate(windows(tokens, width)) if counts[window] > 1
    )
    return {start + offset for start in starts for offset in range(width)}


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = words((text or "").translate(_LOWER))
    return set(windows(tokens, min(width, len(tokens)))) if tokens else set()


def near_duplicates(
    rows: list[tuple], percent: int = 80, width: int = 5
) -> list[tuple]:
    """Compare all pairs and return each row's ID, shingle count and component's smallest ID."""
    shingle_sets = [shingles(row[1], width) for row in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        union_size = len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        if overlap and labels[a] != labels[b] and 100 * overlap >= percent * union_size:
            labels = [labels[a] if label == labels[b] else label for label in labels]
    ids_by_label: dict[int, list] = {label: [] for label in labels}
    for row, label in zip(rows, labels):
        ids_by_label[label] += [] if row[0] is None else [row[0]]
    return [
        (row[0], len(shingle_set), min(ids_by_label[label], default=None))
        for row, shingle_set, label in zip(rows, shingle_sets, labels)
    ]


def remove_repeated_windows(rows: list[tuple], width: int) -> list[tuple]:
    """Return each row's ID, the positions of its removed words, and its remaining words."""
    token_lists = [words(row[1]) for row in rows]
    counts = Counter(
        window for tokens in token_lists for window in windows(tokens, width)
    )
    removed_positions = [
        covered_positions(tokens, width, counts) for tokens in token_lists
    ]
    return [
        (
            row[0],
            sorted(positions),
            [word for n, word in enumerate(tokens) if n not in positions],
        )
        for row, tokens, positions in zip(rows, token_lists, removed_positions)
    ]


def quality_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    repeated_word_count = len(covered_positions(tokens, 8, Counter(windows(tokens, 8))))
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        repeated_word_count,
        len(tokens) < 20 or 100 * repeated_word_count > 30 * len(tokens),
    )


def peak_entropy(text: str, width: int) -> float | None:
    entropies = (
        -sum(
            count / width * math.log2(count / width)
            for count in Counter(window).values()
        )
        for window in windows(list(text), width)
    )
    return max(entropies, default=None)


def known_secrets(text: str | None) -> list[tuple]:
    assignment_prefix = (
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    )
    return _find_spans(
        text,
        assign=(
            f"(?ai){assignment_prefix}([A-Za-z0-9+/_.=-]+)",
            lambda match: len(match[2]) >= 6,
        ),
        access=("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
        hex=("[0-9a-f]+", lambda match: len(match[0]) >= 24),
    )


def personal_seeds(text: str | None) -> list[tuple]:
    return _find_spans(
        text,
        email=(
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        ip=(
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        card=(
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: _is_card_number(_extract_digits(match)),
        ),
        phone=(
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(_extract_digits(match)) <= 15,
        ),
    )


def _find_spans(text: str | None, **rules: tuple) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def _extract_digits(match: re.Match) -> list[int]:
    return [int(char) for char in match[0] if char.isdigit()]


def _is_card_number(digits: list[int]) -> bool:
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
