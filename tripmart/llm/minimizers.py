"""Split texts into segments so that identical byte windows always share the same anchor.

A window's anchor is its minimizer (Roberts et al., 2004): the short substring with the smallest
hash, which depends only on the window's contents. Adjacent windows usually share an anchor. A
segment is a run of such windows, so each window of each text starts in exactly one segment.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Small enough to pack a position and a hash into 32 bits, and for a block to fit in the CPU cache.
_BLOCK_SIZE = 1 << 15
MAX_WINDOW = _BLOCK_SIZE
_WINDOWS_PER_BATCH = 1 << 18


class Segments(NamedTuple):
    text: np.ndarray  # index of the source text
    start: np.ndarray  # byte offset into the concatenated texts
    end: np.ndarray
    lead: np.ndarray  # byte offset of the anchor within the segment
    anchor: np.ndarray  # hash of the anchor


def anchor_length(window_size: int) -> int:
    """Return the largest power of two up to a third of the window size (at least 1)."""
    return 1 << (max(window_size // 3, 1).bit_length() - 1)


def windows_per_segment(window_size: int) -> float:
    return (window_size - anchor_length(window_size) + 2) / 2


def split_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Iterator[Segments]:
    """Yield segment batches for the concatenated texts in ``data``. No segment spans two texts."""
    for batch_start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        batch = data[batch_start : batch_start + _WINDOWS_PER_BATCH + window_size - 1]
        segments = _segment_batch(
            batch, np.clip(offsets - batch_start, 0, len(batch)), window_size
        )
        yield segments._replace(
            start=segments.start + batch_start, end=segments.end + batch_start
        )


def _segment_batch(data: np.ndarray, offsets: np.ndarray, window_size: int) -> Segments:
    block_starts = range(0, len(data) - window_size + 1, _BLOCK_SIZE)
    anchor_positions = np.concatenate(
        [
            pos
            + _minimizers(data[pos : pos + _BLOCK_SIZE + window_size - 1], window_size)
            for pos in block_starts
        ]
    )
    is_start = np.append(True, anchor_positions[1:] != anchor_positions[:-1])
    is_start[offsets[offsets < len(is_start)]] = True
    start = np.flatnonzero(is_start)
    text_index = np.searchsorted(offsets, start, side="right") - 1
    end = np.minimum(
        np.append(start[1:], len(is_start)) + window_size - 1, offsets[text_index + 1]
    )
    text_index, start, end = (
        column[end - start >= window_size] for column in (text_index, start, end)
    )

    anchors = sliding_window_view(data, anchor_length(window_size))[
        anchor_positions[start]
    ]
    hash_coefficients = np.random.PCG64(0).random_raw(anchors.shape[1]).view(np.int64)
    return Segments(
        text_index,
        start,
        end,
        anchor_positions[start] - start,
        anchors @ hash_coefficients,
    )


def _minimizers(block: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of each window's minimizer, breaking ties by leftmost position."""
    hashes, ngram_length = block.astype(np.uint32), 1
    while ngram_length < anchor_length(window_size):
        hashes = hashes[:-ngram_length] * np.uint32(0x9E3779B1) + hashes[ngram_length:]
        hashes *= np.uint32(0x85EBCA6B)
        hashes ^= hashes >> 15
        ngram_length *= 2
    min_keys = hashes << 16 | np.arange(len(hashes), dtype=np.uint32)
    n_candidates = 1
    while step := min(n_candidates, window_size - ngram_length + 1 - n_candidates):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        n_candidates += step
    return (min_keys & 0xFFFF).view(np.int32)
