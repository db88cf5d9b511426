"""Brute-force reference implementations of the operators, without Spark."""

from __future__ import annotations

import hashlib
import math
import re
import string
from collections import Counter, defaultdict
from itertools import combinations, groupby

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return words((text or "").translate(LOWER))


def sliding_windows(items, width: int) -> list:
    return [items[offset : offset + width] for offset in range(len(items) - width + 1)]


def consecutive_spans(positions) -> list[tuple[int, int]]:
    """Group consecutive positions into half-open ``(start, end)`` spans."""
    groups = groupby(enumerate(sorted(positions)), key=lambda pair: pair[1] - pair[0])
    return [(run[0][1], run[-1][1] + 1) for run in (list(group) for _, group in groups)]


def overlaps(
    text: str | None, items: dict[int, str], width: int = 13, max_mismatches: int = 2
) -> list:
    """Find overlapping spans by comparing every text window with every benchmark item window."""
    text_windows = sliding_windows(re.findall(r"[^\W_]+", (text or "").lower()), width)
    spans = []
    for item_id, item in items.items():
        item_windows = sliding_windows(re.findall(r"[^\W_]+", item.lower()), width)
        matched_positions = {
            window_start + offset
            for window_start, window in enumerate(text_windows)
            if any(
                sum(map(str.__ne__, window, item_window)) <= max_mismatches
                for item_window in item_windows
            )
            for offset in range(width)
        }
        spans += [
            (start, end, item_id) for start, end in consecutive_spans(matched_positions)
        ]
    return sorted(spans)


def certain_pii(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid_match(pii_type: str, value: str) -> bool:
        digits = [int(char) for char in value if char.isdigit()]
        if pii_type == "ip":
            return all(float(octet) <= 255 for octet in value.split("."))
        if pii_type == "card":
            luhn_sum = sum(digits[::-2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
            )
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return pii_type == "email" or 8 <= len(digits) <= 15

    return [
        (pii_type, *match.span())
        for pii_type, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid_match(pii_type, match[0])
    ]


def shingles(text: str | None) -> set[tuple[str, ...]]:
    tokens = tuple(lower_words(text))
    return set(sliding_windows(tokens, min(5, len(tokens)))) if tokens else set()


def near_duplicate_groups(docs: list[tuple]) -> list[tuple]:
    """Group documents by Jaccard similarity, comparing all pairs that share a shingle."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in docs}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    for a, b in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        if b not in groups[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 75 * len(shingle_sets[a] | shingle_sets[b]):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (i, len(shingle_sets[i]), min(group), i == min(group))
        for i, group in groups.items()
    ]


def quality_counts(text: str | None) -> tuple:
    """Return ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed``."""
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(sliding_windows(tokens, 5))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(sliding_windows(tokens, 5))
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def unigram_scores(
    training_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    """Return ``n_tokens, n_known, base_score`` for each text. ``None`` represents the end token."""
    counts = Counter(
        token for text in training_texts for token in [*lower_words(text), None]
    )
    total = counts.total() + len(counts) + 1
    counts_per_text = [
        [counts[token] for token in [*lower_words(text), None]] for text in texts
    ]
    return [
        (
            len(token_counts),
            sum(n > 0 for n in token_counts),
            sum(math.log10((n + 1) / total) for n in token_counts),
        )
        for token_counts in counts_per_text
    ]


def remove_repeated_substrings(
    docs: list[tuple], min_length: int = 100
) -> dict[int, tuple[list, bytes]]:
    """Return the removed byte spans and the remaining bytes for each document id."""
    seen, result = set(), {}
    for doc_id, text in sorted(docs):
        content = (text or "").encode()
        removal_mask = bytearray(len(content))
        for offset, window in enumerate(sliding_windows(content, min_length)):
            if window in seen:
                removal_mask[offset : offset + min_length] = b"\1" * min_length
            seen.add(window)
        remaining = bytes(
            value for value, is_removed in zip(content, removal_mask) if not is_removed
        )
        result[doc_id] = [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ], remaining
    return result
