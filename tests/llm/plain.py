"""Naive pure-Python reference implementations used to verify the corpus operators."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

Document = tuple[int | None, str | None]

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def sliding_windows(words: Sequence[str], width: int) -> list[tuple[str, ...]]:
    """Return every window of `width` consecutive words."""
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def remove_duplicate_windows(docs: Sequence[Document], width: int) -> list[list[str]]:
    """Return each document's words, removing windows also found in a document with a lower ID."""
    min_doc_ids = {}
    for doc_id, text in docs:
        for window in (
            sliding_windows(split_words(text), width) if doc_id is not None else ()
        ):
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    results = []
    for doc_id, text in docs:
        words, removed = split_words(text), set()
        for start, window in enumerate(sliding_windows(words, width)):
            if doc_id is not None and min_doc_ids[window] < doc_id:
                removed.update(range(start, start + width))
        results.append([word for pos, word in enumerate(words) if pos not in removed])
    return results


def get_shingles(text: str | None, width: int) -> frozenset[tuple[str, ...]]:
    """Return distinct ASCII-lowercased shingles; text under `width` words forms a single one."""
    words = split_words((text or "").translate(_LOWER_CASE))
    return frozenset(sliding_windows(words, min(width, len(words))) if words else ())


def component_ids(docs: Sequence[Document], width: int) -> list[int | None]:
    """Return the minimum ID in each document's connected component (Jaccard similarity >= 0.8)."""
    shingles = [get_shingles(text, width) for _, text in docs]
    by_size = sorted(
        (i for i, doc_shingles in enumerate(shingles) if doc_shingles),
        key=lambda i: len(shingles[i]),
    )
    components = {i: [i] for i in range(len(docs))}
    for pos, i in enumerate(by_size):
        for j in by_size[pos + 1 :]:
            if 5 * len(shingles[i]) < 4 * len(shingles[j]):
                break
            if components[i] is components[j]:
                continue
            overlap = len(shingles[i] & shingles[j])
            if 5 * overlap >= 4 * (len(shingles[i]) + len(shingles[j]) - overlap):
                merged = components[i] + components[j]
                components.update(dict.fromkeys(merged, merged))
    member_ids = (
        [docs[member][0] for member in components[i]] for i in range(len(docs))
    )
    return [
        min((doc_id for doc_id in ids if doc_id is not None), default=None)
        for ids in member_ids
    ]


def quality_counts(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """Compute the quality metrics for a text.

    Returns the counts of words, characters in words, symbols, duplicate lines and words in repeated
    8-grams, followed by whether the text fails the quality filter.
    """
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = sliding_windows(words, 8)
    window_counts = Counter(windows)
    repeat_starts = (
        start for start, window in enumerate(windows) if window_counts[window] > 1
    )
    repeated_word_count = len(
        {pos for start in repeat_starts for pos in range(start, start + 8)}
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        repeated_word_count,
        len(words) < 20 or 100 * repeated_word_count > 30 * len(words),
    )


def sequence_lengths(segments: Iterable) -> list[int]:
    """Return each sequence's token count, asserting its segments are contiguous from offset 0."""
    lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment["offset"]):
        assert segment["offset"] == lengths[segment["sequence_id"]]
        lengths[segment["sequence_id"]] += segment["length"]
    return list(lengths.values())
