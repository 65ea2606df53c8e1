"""Suffix arrays over token ids, used to find substrings repeated across pages."""

import numpy as np


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. Each round sorts only the suffixes that are still tied."""
    n = len(tokens)
    order = np.arange(n)
    rank = np.zeros(n + 1, np.int64)
    positions, prefix_length = np.arange(n), 2
    keys = tokens.astype(np.int64) << 32
    keys[:-1] += tokens[1:] + 1
    while len(positions):
        key_order = np.argsort(keys)
        order[positions] = suffixes = order[positions][key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1, append=-1) != 0
        rank[suffixes] = 1 + np.maximum.accumulate(
            np.where(is_group_start[:-1], positions, 0)
        )
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        positions = positions[is_tied]
        suffixes = suffixes[is_tied]
        keys = (rank[suffixes] << 32) + rank[np.minimum(suffixes + prefix_length, n)]
        prefix_length *= 2
    return order


def count_pages_per_substring(
    tokens: np.ndarray, page_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the page count of the `length`-token substring at each position, and one start per distinct substring.

    `page_ids` maps each token to its page, and each page must end in a unique sentinel token. Suffixes with a common
    prefix are adjacent in the suffix array, so each repeated substring corresponds to one interval.
    """
    order = suffix_array(tokens)
    matching = np.arange(1, len(order))
    for offset in range(length):
        matching = matching[
            tokens[order[matching] + offset] == tokens[order[matching - 1] + offset]
        ]

    matches_previous = np.zeros(len(order) + 1, bool)
    matches_previous[matching] = True
    repeated = np.flatnonzero(matches_previous[:-1] | matches_previous[1:])
    starts = order[repeated]
    interval_ids = np.cumsum(~matches_previous[repeated])
    occurrences = np.sort((interval_ids << 32) + page_ids[starts])
    n_pages = np.bincount(occurrences[np.diff(occurrences, prepend=-1) != 0] >> 32)[
        interval_ids
    ]
    counts = np.ones(len(tokens), np.int64)
    counts[starts] = n_pages
    return counts, order[~matches_previous[:-1]]


def max_covering_counts(counts: np.ndarray, length: int) -> np.ndarray:
    """Return, for each token, the maximum count among the `length`-token substrings that cover it.

    `counts` is indexed by substring start position.
    """
    max_counts = counts.copy()
    for offset in range(1, length):
        np.maximum(max_counts[offset:], counts[:-offset], out=max_counts[offset:])
    return max_counts


def max_shared_page_counts(
    tokens: np.ndarray, page_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return, for each token, the maximum page count among substrings of at least `length` tokens that cover it."""
    return max_covering_counts(
        count_pages_per_substring(tokens, page_ids, length)[0], length
    )
