"""Detect PII with regex patterns and a character-level BiLSTM-CRF tagger.

The tagger processes each text in full, in overlapping windows that are decoded independently. Where
adjacent windows disagree on their overlap, their scores are concatenated and decoded again as one
sequence, so each text gets a single consistent tag sequence.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    sequence,
    substring,
    xxhash64,
)

from tripmart.llm import bilstm_crf
from tripmart.llm.batches import derive_columns, run_starts
from tripmart.llm.documents import text_or_empty
from tripmart.llm.pii_patterns import PII_KINDS, Span, find_pattern_matches

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
TRAINING_WIDTH = 72

# Each window outputs tags for its core only; the margins on either side provide context.
_CORE, _MARGIN = 256, 32
_CORE_SLICE = slice(_MARGIN, _MARGIN + _CORE)
_WINDOWS_PER_BATCH = 384


@dataclass(frozen=True)
class Tagger:
    """A character-level PII tagger. Tag 0 is non-PII text, and tag ``n`` is ``kinds[n - 1]``."""

    weights: bilstm_crf.Weights
    kinds: Sequence[str]
    min_span: int = 6

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's runs of tagged characters in order, labelled by most frequent kind."""
        lengths = np.array([len(text) for text in texts])
        # The last core of each text ends in padding, so no window spans two texts.
        n_cores = (lengths + _MARGIN) // _CORE + 1
        starts = (np.cumsum(n_cores) - n_cores) * _CORE
        codes = np.full(
            n_cores.sum() * _CORE + 2 * _MARGIN, bilstm_crf.PADDING, np.uint8
        )
        is_text = np.zeros(n_cores.sum() * _CORE, bool)
        for text, start in zip(texts, starts.tolist()):
            codes[_MARGIN + start :][: len(text)] = _encode_chars(text)
            is_text[start : start + len(text)] = True
        windows = sliding_window_view(codes, _CORE + 2 * _MARGIN)[::_CORE].copy()
        last_windows = np.cumsum(n_cores) - 1
        windows[last_windows, -_MARGIN:] = bilstm_crf.PADDING

        tags = self._decode(windows, last_windows)
        boundaries = np.flatnonzero(np.diff(is_text & (tags > 0), prepend=False))
        spans_by_text = [[] for _ in texts]
        for start, end in boundaries.reshape(-1, 2).tolist():
            if end - start >= self.min_span:
                text_index = np.searchsorted(starts, start, side="right") - 1
                kind_index = np.bincount(tags[start:end]).argmax() - 1
                offset = int(starts[text_index])
                spans_by_text[text_index].append(
                    Span(self.kinds[kind_index], start - offset, end - offset)
                )
        return spans_by_text

    def _decode(self, windows: np.ndarray, last_windows: np.ndarray) -> np.ndarray:
        """Viterbi-decode the windows and return the concatenated tags of their cores."""
        transitions = self.weights.transitions
        paths = np.hstack(
            [bilstm_crf.viterbi(batch, transitions) for batch in self._scores(windows)]
        )
        tags = paths[_CORE_SLICE].T.copy()

        overlap = np.arange(_MARGIN // 2, _MARGIN * 3 // 2)
        has_conflict = np.append(
            (paths[overlap + _CORE, :-1] != paths[overlap, 1:]).any(axis=0), False
        )
        has_conflict[last_windows] = False
        boundaries = run_starts(has_conflict)
        for first, last in zip(
            boundaries[has_conflict[boundaries]],
            boundaries[1:][has_conflict[boundaries[:-1]]],
        ):
            score_batches = self._scores(windows[first : last + 1])
            core_scores = [
                batch[_CORE_SLICE].transpose(2, 0, 1) for batch in score_batches
            ]
            merged_scores = np.concatenate(core_scores).reshape(-1, len(transitions), 1)
            tags[first : last + 1] = bilstm_crf.viterbi(
                merged_scores, transitions
            ).reshape(-1, _CORE)
        return tags.ravel()

    def _scores(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            yield bilstm_crf.tag_scores(
                self.weights, windows[start : start + _WINDOWS_PER_BATCH].T
            )


def train_tagger(
    labelled: DataFrame,
    kinds: Sequence[str] = PII_KINDS,
    max_examples: int = 8192,
    steps: int = 500,
    seed: int = 0,
) -> Tagger | None:
    """Train a tagger on rows of ``text`` and ``spans``.

    Texts are split into short excerpts, and up to ``max_examples`` are sampled by hash and
    collected to the driver for training. Returns None if the sample has no spans of ``kinds``.
    """
    excerpt_start = col("origin")
    excerpt_starts = sequence(lit(0), length("text") - 1, lit(TRAINING_WIDTH))
    excerpt_end = excerpt_start + TRAINING_WIDTH
    overlapping_spans = F.filter(
        "spans",
        lambda span: (span["end"] > excerpt_start) & (span["start"] < excerpt_end),
    )
    excerpts = (
        labelled.filter(length("text") > 0)
        .select("text", "spans", explode(excerpt_starts).alias("origin"))
        .select(
            substring("text", excerpt_start + 1, TRAINING_WIDTH),
            overlapping_spans,
            "origin",
        )
        .toDF("text", "spans", "origin")
    )
    sample = excerpts.orderBy(xxhash64(*excerpts.columns)).limit(max_examples).collect()

    codes = np.full((TRAINING_WIDTH, len(sample)), bilstm_crf.PADDING, np.uint8)
    tags = np.zeros(codes.shape, np.int8)
    for index, (text, spans, offset) in enumerate(sample):
        codes[: len(text), index] = _encode_chars(text)
        for kind, start, end in spans or ():
            if kind in kinds:
                tags[max(start - offset, 0) : end - offset, index] = (
                    kinds.index(kind) + 1
                )
    if not tags.any():
        return None
    return Tagger(bilstm_crf.fit(codes, tags, len(kinds) + 1, steps, seed), kinds)


def detect_pii(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Return each row's ``doc_id``, ``pattern_spans`` and all ``spans``, sorted by kind and start.

    Pattern matches take precedence even if they fail validation, such as a checksum; tagger spans
    are added only if they overlap no match. Each row is processed independently and in full, so
    duplicates are preserved and there is no shuffle. Null text is treated as empty, with no spans.
    """
    kinds = [*PII_KINDS, *(tagger.kinds if tagger else ())]

    def merge_spans(
        text: str, tagger_spans: Sequence[Span]
    ) -> tuple[list[Span], list[Span]]:
        matches = dict(find_pattern_matches(text))
        valid_spans = [span for span, is_valid in matches.items() if is_valid]
        matched_positions = {
            pos for span in matches for pos in range(span.start, span.end)
        }
        extra_spans = [
            span
            for span in tagger_spans
            if matched_positions.isdisjoint(range(span.start, span.end))
        ]
        return valid_spans, sorted(
            valid_spans + extra_spans, key=lambda s: (kinds.index(s.kind), s.start)
        )

    def detect_spans(column: pa.Array) -> Iterator[tuple[list[Span], ...]]:
        texts = column.to_pylist()
        return zip(
            *map(
                merge_spans, texts, tagger.spans(texts) if tagger else [()] * len(texts)
            )
        )

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return derive_columns(
        texts, "text", detect_spans, f"pattern_spans {SPANS_TYPE}, spans {SPANS_TYPE}"
    )


def _encode_chars(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), bilstm_crf.OTHER)
