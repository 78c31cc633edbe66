"""Suffix array construction for one text shard by two-stage sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from creditroll.llm.arrays import changes, lengths_to_offsets, ranges, run_offsets

_ALPHABET_SIZE = 256
_COMPARE_BATCH_SIZE = 1 << 14


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offset of every suffix of a byte array, sorted by the first ``depth`` bytes.

    Only S-type suffixes (smaller than their successor) are sorted by comparison. They fill the tail of their first
    byte's bucket. L-type suffixes (greater than their successor) are placed by induced sorting: an ascending scan of
    the buckets reaches the successor first and appends the suffix at the head pointer of its own bucket.
    """
    order = np.empty(len(text), np.int64)
    if not len(text):
        return order
    runs = run_offsets(changes(text))
    run_bytes = text[runs[:-1]]
    run_lengths = np.diff(runs)
    s_suffixes = np.flatnonzero(
        np.repeat(np.append(run_bytes[:-1] < run_bytes[1:], False), run_lengths)
    )

    bucket_offsets = lengths_to_offsets(np.bincount(text, minlength=_ALPHABET_SIZE))
    s_counts = np.bincount(text[s_suffixes], minlength=_ALPHABET_SIZE)
    keys = _prefixes(text, depth)[s_suffixes].view(f"S{depth}").ravel()
    order[ranges(bucket_offsets[1:] - s_counts, s_counts)] = s_suffixes[
        np.argsort(keys)
    ]

    heads = bucket_offsets[:-1].copy()

    def append_to_buckets(suffixes: np.ndarray) -> None:
        counts = np.bincount(text[suffixes], minlength=_ALPHABET_SIZE)
        order[ranges(heads, counts)] = suffixes[
            np.argsort(text[suffixes], kind="stable")
        ]
        heads[:] += counts

    index_in_run = ranges(0, run_lengths)
    append_to_buckets(np.array([len(text) - 1]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        # A run of equal bytes induces suffixes into the current bucket, one position back per step. Vectorise the steps.
        run_ends = order[bucket_offsets[byte] : heads[byte]]
        steps = ranges(1, index_in_run[run_ends])
        append_to_buckets(
            (np.repeat(run_ends, index_in_run[run_ends]) - steps)[
                np.argsort(steps, kind="stable")
            ]
        )
        predecessors = order[bucket_offsets[byte] : bucket_offsets[byte + 1]] - 1
        append_to_buckets(
            predecessors[(predecessors >= 0) & (text[predecessors] > byte)]
        )
    return order


def common_prefix_lengths(
    text: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) array of ``suffixes``, capped at ``depth`` bytes. The first entry is 0."""
    prefixes = _prefixes(text, depth + 1)
    lengths = np.zeros(len(suffixes), np.int64)
    for batch_start in range(1, len(suffixes), _COMPARE_BATCH_SIZE):
        starts = suffixes[batch_start - 1 : batch_start + _COMPARE_BATCH_SIZE]
        rows = prefixes[starts]
        mismatches = rows[1:] != rows[:-1]
        mismatches[:, depth] = True
        max_lengths = len(text) - np.maximum(starts[1:], starts[:-1])
        lengths[batch_start : batch_start + _COMPARE_BATCH_SIZE] = np.minimum(
            mismatches.argmax(axis=1), max_lengths
        )
    return lengths


def _prefixes(text: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.append(text, np.zeros(depth, np.uint8)), depth)
