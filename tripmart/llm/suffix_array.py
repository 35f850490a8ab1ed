"""Find maximal repeats in a set of short byte strings using an enhanced suffix array.

Follows Abouelhoda, Kurtz and Ohlebusch, "Replacing Suffix Trees with Enhanced Suffix Arrays"
(2004). Longest common prefix (LCP) intervals form a tree, which is traversed bottom-up with a
stack. Each interval is a right-maximal repeat. It is maximal if it is also left-diverse, meaning
its occurrences are not all preceded by the same byte.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tripmart.llm.batches import chunk_ranges, concat_ranges, run_starts

# Sentinel for differing preceding bytes or the start of a string. Neither allows left extension.
LEFT_DIVERSE = -1

_SUFFIX_BATCH_SIZE = 1 << 14


class Repeats(NamedTuple):
    """A batch of repeats and their flattened occurrences.

    Repeat ``i`` is ``length[i]`` bytes long. Its occurrences are the next ``count[i]`` entries of
    ``string`` and ``offset``.
    """

    length: np.ndarray
    count: np.ndarray
    string: np.ndarray
    offset: np.ndarray


def find_maximal_repeats(
    data: np.ndarray, offsets: np.ndarray, alignment: np.ndarray, min_length: int
) -> Iterator[Repeats]:
    """Yield the maximal repeats of at least ``min_length`` bytes among the strings in ``data``.

    The suffix at ``offset`` in string ``i`` is assigned to bucket ``alignment[i] - offset``. The
    caller must ensure that suffixes in different buckets never share a ``min_length``-byte prefix.
    Buckets can then be sorted independently, and those with a single left context are skipped
    because they cannot contain a maximal repeat.
    """
    n_suffixes = np.diff(offsets) - min_length + 1
    string_idx = np.repeat(np.arange(len(n_suffixes)), n_suffixes)
    offset = concat_ranges(0, n_suffixes)
    bucket = alignment[string_idx] - offset
    start = offsets[string_idx] + offset
    left_bytes = np.where(offset > 0, data[start - 1].astype(np.int16), LEFT_DIVERSE)

    reference_bytes = np.zeros(bucket.max() + 1, np.int16)
    reference_bytes[bucket] = left_bytes
    is_left_diverse = np.zeros(len(reference_bytes), bool)
    is_left_diverse[
        bucket[(left_bytes == LEFT_DIVERSE) | (left_bytes != reference_bytes[bucket])]
    ] = True
    candidates = np.flatnonzero((is_left_diverse & (np.bincount(bucket) > 1))[bucket])
    candidates = candidates[np.argsort(bucket[candidates], kind="stable")]

    width = int(np.diff(offsets).max())
    padded = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)
    bounds = np.append(run_starts(bucket[candidates]), len(candidates))
    for chunk_start, chunk_end in chunk_ranges(np.diff(bounds), _SUFFIX_BATCH_SIZE):
        suffixes = candidates[bounds[chunk_start] : bounds[chunk_end]]
        order, lcp = _sort_suffixes(
            padded[start[suffixes]], offsets[string_idx[suffixes] + 1] - start[suffixes]
        )
        suffixes = suffixes[order]
        if intervals := list(
            find_left_diverse_intervals(
                lcp.tolist(), left_bytes[suffixes].tolist(), min_length
            )
        ):
            length, low, high = np.array(intervals).T
            occurrences = suffixes[concat_ranges(low, high - low)]
            yield Repeats(
                length, high - low, string_idx[occurrences], offset[occurrences]
            )


def find_left_diverse_intervals(
    lcp: Sequence[int], left_bytes: Sequence[int], min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the prefix length and half-open range of each LCP interval that is a maximal repeat.

    ``lcp[i]`` is the common prefix length of suffixes ``i`` and ``i + 1``, and ``left_bytes[i]`` is
    the byte preceding suffix ``i``.
    """
    stack: list[tuple[int, int, int]] = []
    for index, (lcp_length, context) in enumerate(zip(lcp, left_bytes)):
        low = index
        while stack and stack[-1][0] >= lcp_length:
            length, low, prev_context = stack.pop()
            context = context if context == prev_context else LEFT_DIVERSE
            if length > lcp_length and context == LEFT_DIVERSE:
                yield length, low, index + 1
        if lcp_length >= min_length:
            stack.append((lcp_length, low, context))


def _sort_suffixes(
    rows: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and LCP array of the suffixes ``rows[i, :lengths[i]]``."""
    width = rows.shape[1]
    rows = rows * (np.arange(width) < lengths[:, None])
    order = np.lexsort((lengths, rows.view(f"S{width}")[:, 0]))
    rows, lengths = rows[order], lengths[order]
    mismatches = rows[1:] != rows[:-1]
    match_lengths = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), width)
    return order, np.append(
        np.minimum.reduce([match_lengths, lengths[1:], lengths[:-1]]), 0
    )
