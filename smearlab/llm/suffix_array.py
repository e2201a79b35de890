"""Repeated substring detection in a token stream using a suffix array."""

from __future__ import annotations

import numpy as np

from smearlab.llm.tokens import run_starts


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return suffix start positions in sorted order, using prefix doubling that re-sorts only tied suffixes."""
    num_tokens = len(tokens)
    order = np.argsort(tokens)
    ranks = np.zeros(num_tokens + 1, np.int64)
    tied_indices = np.arange(num_tokens)
    is_first = run_starts(tokens[order])
    prefix_length = 1
    while len(tied_indices):
        ranks[order[tied_indices]] = np.maximum.accumulate(tied_indices * is_first) + 1
        tied_indices = tied_indices[~(is_first & np.append(is_first[1:], True))]
        suffixes = order[tied_indices]
        keys = (
            ranks[suffixes] * (num_tokens + 1)
            + ranks[np.minimum(suffixes + prefix_length, num_tokens)]
        )
        key_order = np.argsort(keys)
        order[tied_indices] = suffixes[key_order]
        is_first = run_starts(keys[key_order])
        prefix_length *= 2
    return order


def repeat_support(tokens: np.ndarray, doc_ids: np.ndarray, length: int) -> np.ndarray:
    """Return, per token, the highest document frequency of any substring of at least ``length`` tokens covering it.

    Tokens outside any repeat have a support of 1. The stream must end with a unique sentinel token.
    """
    return covering_support(window_support(tokens, doc_ids, length), length)


def window_support(tokens: np.ndarray, doc_ids: np.ndarray, length: int) -> np.ndarray:
    """Count the distinct documents that contain the ``length``-token window starting at each position."""
    order = suffix_array(tokens)
    # Suffixes that share a prefix of this length are adjacent, so each repeat is one interval of the suffix array.
    matching_indices = np.arange(1, len(tokens))
    for step in range(length):
        matching_indices = matching_indices[
            tokens[order[matching_indices] + step]
            == tokens[order[matching_indices - 1] + step]
        ]
    is_first = np.ones(len(tokens) + 1, bool)
    is_first[matching_indices] = False
    repeat_indices = np.flatnonzero(~(is_first[:-1] & is_first[1:]))
    interval_ids = np.cumsum(is_first[repeat_indices])
    interval_doc_keys = np.sort(interval_ids << 32 | doc_ids[order[repeat_indices]])
    doc_counts = np.bincount(interval_doc_keys[run_starts(interval_doc_keys)] >> 32)[
        interval_ids
    ]

    support = np.ones(len(tokens), np.int64)
    support[order[repeat_indices]] = doc_counts
    return support


def covering_support(support_by_start: np.ndarray, length: int) -> np.ndarray:
    """Return, per token, the maximum support of the windows that cover it."""
    support = support_by_start.copy()
    for step in range(1, length):
        np.maximum(support[step:], support_by_start[:-step], out=support[step:])
    return support
