"""Find and remove long duplicate substrings using a suffix array sharded by anchor.

Suffixes with the same first ``min_length`` bytes belong to the same shard (see ``shards``), whose
LCP interval tree yields the repeats and all their occurrences.

Texts are processed as UTF-8 bytes, nulls are treated as empty, and matches never cross document
boundaries. Occurrences are ordered by ``doc_id`` (nulls last), text hash, then start offset. Rows
with the same ID and text count as one document and get the same result. Empty input produces an
empty result.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    nullif,
    sequence,
    struct,
)

from tripmart.llm.batches import (
    Batches,
    slice_batches,
    flatten_bytes,
    map_batches,
    run_starts,
)
from tripmart.llm.repeat_extension import extend_groups
from tripmart.llm.shards import (
    MAX_SHARD_FRAGMENTS,
    NULL_ID_SENTINEL,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    build_keyed_texts,
    fragment_length,
    split_hot_anchors,
    find_candidate_fragments,
    rebatch_by_anchor,
)
from tripmart.llm.suffix_array import Repeats, find_maximal_repeats
from tripmart.operators.joins import join_lookup, union_all
from tripmart.scratch import materialize


def find_repeat_groups(
    docs: DataFrame, min_length: int = 100, max_shard: int = MAX_SHARD_FRAGMENTS
) -> DataFrame:
    """Return ``doc_id``, zero-based byte ``start`` and byte ``length`` for each repeat occurrence.

    Rows in a group share ``length`` and their earliest position (``first_doc_id``,
    ``first_start``). Every group is maximal: it cannot be extended in either direction. If the
    middle of a repeat has additional occurrences, the full repeat and the middle form separate
    groups. There are two exceptions: a repeat whose parts all have additional occurrences may be
    reported only as those parts, and a repeat inside a periodic run may be reported only in the
    run's first period.
    """

    def emit_occurrences(
        fragments: pa.RecordBatch, repeat_batches: Iterable[Repeats]
    ) -> Iterator[list]:
        doc, text_hash, start = (
            fragments[name].to_numpy() for name in POSITION_COLUMNS
        )
        for repeats, first_idx in _with_first_occurrences(fragments, repeat_batches):
            fragment_idx = repeats.string
            starts = (start[fragment_idx] + repeats.offset).astype(np.int32)
            position = [doc[fragment_idx], text_hash[fragment_idx], starts]
            first_position = pa.StructArray.from_arrays(
                [column[first_idx] for column in position], POSITION_COLUMNS
            )
            yield [*position, np.repeat(repeats.length, repeats.count), first_position]

    candidates = find_candidate_fragments(docs, min_length)
    shards, hot_groups = split_hot_anchors(candidates, min_length, max_shard)
    duplicates = [
        (hot_fragments, _get_duplicate_windows(distinct_fragments, min_length))
        for hot_fragments, distinct_fragments in hot_groups
    ]
    if duplicates:
        # Scan a fragment twice if it represents several copies, so all of it is found as a repeat.
        positions = union_all(
            windows.select(*POSITION_COLUMNS) for _, windows in duplicates
        )
        shards = shards.unionByName(
            join_lookup(shards, positions, POSITION_COLUMNS, "left_semi")
        )
    occurrences = _scan_shards(
        shards,
        min_length,
        emit_occurrences,
        f"length int, first struct<{POSITION_SCHEMA}>",
    )
    for hot_fragments, windows in reversed(duplicates):
        occurrences = _expand_to_duplicates(occurrences, hot_fragments, windows)
    periodic_fragments = (
        candidates.filter(col("echoes") > 0)
        .withColumn("first", struct(*POSITION_COLUMNS))
        .withColumn("echo", explode(sequence(lit(0), "echoes")))
        .withColumn(
            "start", col("start") + col("echo") * (fragment_length() - min_length + 1)
        )
    )
    periodic_occurrences = periodic_fragments.withColumn("length", fragment_length())
    all_occurrences = occurrences.union(
        periodic_occurrences.select(occurrences.columns)
    )
    return extend_groups(all_occurrences, build_keyed_texts(docs)).select(
        nullif("doc", lit(NULL_ID_SENTINEL)).alias("doc_id"),
        "start",
        "length",
        nullif("first.doc", lit(NULL_ID_SENTINEL)).alias("first_doc_id"),
        col("first.start").alias("first_start"),
    )


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 100, max_shard: int = MAX_SHARD_FRAGMENTS
) -> DataFrame:
    """Remove all but the earliest occurrence of each repeated substring.

    Returns ``doc_id``, ``n_bytes``, the merged ``removed`` spans and the ``kept`` bytes for each
    row. A span boundary may split a multibyte character, so ``kept`` may not be valid UTF-8.
    """

    def emit_duplicate_spans(
        fragments: pa.RecordBatch, repeat_batches: Iterable[Repeats]
    ) -> Iterator[list]:
        # Each repeat covers over half its fragment, so a fragment's repeats merge into one span.
        span_start = np.full(len(fragments), 2 * min_length)
        span_end = np.zeros(len(fragments), np.int64)
        for repeats, first_idx in _with_first_occurrences(fragments, repeat_batches):
            rank = _rank_occurrences(fragments, repeats)
            is_duplicate = rank > rank[first_idx]
            ends = repeats.offset + np.repeat(repeats.length, repeats.count)
            np.minimum.at(
                span_start, repeats.string[is_duplicate], repeats.offset[is_duplicate]
            )
            np.maximum.at(span_end, repeats.string[is_duplicate], ends[is_duplicate])
        doc, text_hash, start = (
            fragments[name].to_numpy() for name in POSITION_COLUMNS
        )
        yield [
            column[span_end > 0]
            for column in (doc, text_hash, start + span_start, start + span_end)
        ]

    candidates = find_candidate_fragments(docs, min_length)
    shards, hot_groups = split_hot_anchors(candidates, min_length, max_shard)
    end = col("start") + fragment_length()
    period = fragment_length() - min_length + 1
    periodic_spans = candidates.filter(col("echoes") > 0).select(
        "doc", "text_hash", col("start") + period, end + col("echoes") * period
    )
    spans = _scan_shards(shards, min_length, emit_duplicate_spans, "end int").union(
        periodic_spans
    )
    spans = spans.withColumn("crowd", lit(0))
    for group_id, (hot_fragments, distinct_fragments) in enumerate(hot_groups, start=1):
        # A span with start and end swapped cancels the original. This preserves the earliest copy
        # of each fragment while avoiding a skewed join on the fragment.
        inverted_spans = distinct_fragments.select("first.*", "piece").select(
            "doc", "text_hash", end, "start"
        )
        spans = spans.union(
            hot_fragments.select(*POSITION_COLUMNS, end)
            .union(inverted_spans)
            .select("*", lit(group_id))
        )
    spans = spans.groupBy("doc", "text_hash")
    spans = spans.agg(collect_set(struct("start", "end", "crowd")).alias("spans"))
    texts_with_spans = build_keyed_texts(docs).join(spans, ["doc", "text_hash"], "left")
    schema = "doc_id long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary"
    return map_batches(
        texts_with_spans.select("doc_id", "text", "spans"), _remove_spans, schema
    )


def _get_duplicate_windows(distinct_fragments: DataFrame, min_length: int) -> DataFrame:
    """Return the position and ``offset`` of every window in fragments that have duplicates."""
    offsets = explode(sequence(lit(0), fragment_length() - min_length)).alias("offset")
    windows = distinct_fragments.filter(col("n") > 1).select(
        "first.*", "piece", "lead", "n", offsets
    )
    return materialize(
        windows.withColumn("start", col("start") + col("offset")), "windows"
    )


def _expand_to_duplicates(
    occurrences: DataFrame, hot_fragments: DataFrame, windows: DataFrame
) -> DataFrame:
    """Propagate each occurrence starting at one of ``windows`` to all copies of its fragment."""
    occurrences = materialize(occurrences.distinct(), "occurrences")
    matched = join_lookup(occurrences, windows, POSITION_COLUMNS).drop(
        *POSITION_COLUMNS
    )
    copies = join_lookup(
        hot_fragments, materialize(matched, "inside"), ["piece", "lead"], uses="n"
    )
    copies = copies.withColumn("start", col("start") + col("offset"))
    return occurrences.union(copies.select(occurrences.columns))


def _scan_shards(
    fragments: DataFrame, min_length: int, emit_fn: Callable, columns: str
) -> DataFrame:
    """Find each shard's repeats and map them to positions plus ``columns`` using ``emit_fn``."""

    def scan_partition(batches: Batches) -> Iterator[list]:
        for batch in rebatch_by_anchor(batches):
            alignment = (
                _dense_rank(batch["anchor"].to_numpy()) * min_length
                + batch["lead"].to_numpy()
            )
            repeat_batches = find_maximal_repeats(
                *flatten_bytes(batch["piece"]), alignment, min_length
            )
            yield from emit_fn(batch, repeat_batches)

    shards = fragments.repartition("anchor").sortWithinPartitions("anchor")
    return map_batches(shards, scan_partition, f"{POSITION_SCHEMA}, {columns}")


def _rank_occurrences(fragments: pa.RecordBatch, repeats: Repeats) -> np.ndarray:
    """Return integer sort keys that order the occurrences by position."""
    fragment_idx, inverse = np.unique(repeats.string, return_inverse=True)
    doc, text_hash, start = (
        fragments[name].to_numpy()[fragment_idx] for name in POSITION_COLUMNS
    )
    doc_key = _dense_rank(doc) * len(fragment_idx) + _dense_rank(text_hash)
    return ((_dense_rank(doc_key) << 32) + start)[inverse] + repeats.offset


def _dense_rank(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _with_first_occurrences(
    fragments: pa.RecordBatch, repeat_batches: Iterable[Repeats]
) -> Iterator[tuple[Repeats, np.ndarray]]:
    """Yield each batch with an index array mapping each occurrence to the earliest in its group."""
    for repeats in repeat_batches:
        group_ids = np.repeat(np.arange(len(repeats.count)), repeats.count)
        order = np.lexsort((_rank_occurrences(fragments, repeats), group_ids))
        yield repeats, order[run_starts(group_ids)][group_ids]


def _remove_spans(batches: Batches) -> Iterator[list]:
    for batch in slice_batches(batches, "text"):
        texts = batch["text"].to_pylist()
        removed = [
            _merge_spans(spans.values) if spans.is_valid else []
            for spans in batch["spans"]
        ]
        yield [
            batch["doc_id"],
            list(map(len, texts)),
            removed,
            list(map(_get_remaining_bytes, texts, removed)),
        ]


def _merge_spans(spans: pa.StructArray) -> list[tuple[int, int]]:
    """Merge spans into sorted, maximal intervals in which more spans have started than ended."""
    starts, ends = (np.sort(spans.field(name).to_numpy()) for name in ("start", "end"))
    has_gap = starts[1:] > ends[:-1]
    merged = zip(
        starts[np.append(True, has_gap)].tolist(),
        ends[np.append(has_gap, True)].tolist(),
    )
    return [(start, end) for start, end in merged if start < end]


def _get_remaining_bytes(text: bytes, removed: list[tuple[int, int]]) -> bytes:
    bounds = [0, *[bound for span in removed for bound in span], len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[0::2], bounds[1::2]))
