"""Partition a corpus into bounded-size shards so that identical byte windows share a shard.

Texts are split into fragments (see ``minimizers``), and a hash exchange identifies anchors that
occur more than once. Only fragments with those anchors are kept, forming one shard per anchor.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    octet_length,
    sequence,
    struct,
    substring,
    xxhash64,
)

from tripmart.llm.batches import (
    Batches,
    slice_batches,
    flatten_bytes,
    map_batches,
    run_starts,
)
from tripmart.llm.documents import text_hash, text_or_empty
from tripmart.llm.exchange import exchange_hashes, sender_column
from tripmart.llm.minimizers import MAX_WINDOW, split_segments, windows_per_segment
from tripmart.operators.joins import Lookup, union_all
from tripmart.scratch import materialize

MAX_SHARD_FRAGMENTS = 4096

NULL_ID_SENTINEL = (1 << 63) - 1
POSITION_COLUMNS = ("doc", "text_hash", "start")
POSITION_SCHEMA = "doc long, text_hash long, start int"

# Windows per fragment in each splitting pass. After the last pass, a hot anchor has one fragment.
_BAND_WIDTHS = (8, 1, 1)


def build_keyed_texts(docs: DataFrame) -> DataFrame:
    """Cast each text to binary and add the non-null sort key (``doc``, ``text_hash``)."""
    doc_id = col("doc_id").cast("long")
    return docs.select(
        doc_id,
        coalesce(doc_id, lit(NULL_ID_SENTINEL)).alias("doc"),
        text_hash().alias("text_hash"),
        text_or_empty().cast("binary").alias("text"),
    )


def fragment_length() -> Column:
    return length("piece")


def find_candidate_fragments(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the fragments whose anchors may occur more than once.

    Periodic text, such as a long line of dashes, produces consecutive identical fragments. These
    are run-length encoded as one row, with the number of additional copies in ``echoes``.
    """
    if not 1 <= min_length <= MAX_WINDOW:
        raise ValueError(f"min_length must be 1 to {MAX_WINDOW}, not {min_length}")
    texts = build_keyed_texts(docs).select(sender_column(), "doc", "text_hash", "text")
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0

    def extract_anchors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (
            segments.anchor
            for segments in split_segments(*flatten_bytes(batch["text"]), min_length)
        )

    expected_count = int(n_bytes / windows_per_segment(min_length))
    exchange_result = exchange_hashes(
        texts.select("sender", "text"), extract_anchors, expected_count
    )

    def extract_fragments(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "text"):
            data, offsets = flatten_bytes(batch["text"])
            raw = data.tobytes()
            for segments in split_segments(data, offsets, min_length):
                candidates = exchange_result.suspect(
                    batch["sender"][0].as_py(), segments.anchor
                )
                text_idx, start, end, anchor_offset, anchor = (
                    column[candidates] for column in segments
                )
                content = np.array(
                    [raw[a:b] for a, b in zip(start.tolist(), end.tolist())], object
                )
                is_repeat = np.zeros(len(content), bool)
                is_repeat[1:] = (start[1:] == end[:-1] - min_length + 1) & (
                    text_idx[1:] == text_idx[:-1]
                )
                is_repeat[1:] &= content[1:] == content[:-1]
                run_start_idx = np.flatnonzero(~is_repeat)
                doc_keys = [
                    batch[name].to_numpy()[text_idx] for name in ("doc", "text_hash")
                ]
                columns = [
                    *doc_keys,
                    start - offsets[text_idx],
                    anchor,
                    anchor_offset,
                    content,
                ]
                repeat_counts = np.diff(run_start_idx, append=len(content)) - 1
                yield [*[column[run_start_idx] for column in columns], repeat_counts]

    schema = f"{POSITION_SCHEMA}, anchor long, lead int, piece binary, echoes int"
    return materialize(map_batches(texts, extract_fragments, schema), "pieces")


def split_hot_anchors(
    fragments: DataFrame, min_length: int, max_shard: int
) -> tuple[DataFrame, list[tuple[DataFrame, DataFrame]]]:
    """Split skewed shards so that each anchor has at most ``max_shard`` fragments.

    Identical fragments of a hot anchor already form a repeat group, so only the earliest is kept.
    The deduplicated fragments are split further and rekeyed by longer anchors, so no repeat is lost.

    Returns the fragments to scan and one pair of DataFrames per splitting pass: all hot fragments,
    and the distinct ones with their ``first`` position and count ``n``.
    """
    fragments = fragments.drop("echoes")
    bounded_shards = []
    hot_groups = []
    for band_width in _BAND_WIDTHS:
        anchor_counts = fragments.groupBy("anchor").count()
        hot_anchors = materialize(
            anchor_counts.filter(col("count") > max_shard), "crowded"
        )
        if hot_anchors.isEmpty():
            break
        hot_anchors = Lookup(hot_anchors, ["anchor"], uses="count")
        bounded_shards.append(hot_anchors.join(fragments, "left_anti"))
        hot_fragments = hot_anchors.join(fragments, "left_semi")
        distinct_fragments = hot_fragments.groupBy("piece", "lead")
        distinct_fragments = distinct_fragments.agg(
            F.min(struct(*POSITION_COLUMNS)).alias("first"), count("*").alias("n")
        )
        distinct_fragments = materialize(distinct_fragments, "distinct_pieces")
        hot_groups.append((hot_fragments, distinct_fragments))
        first_occurrences = distinct_fragments.select("first.*", "lead", "piece")
        fragments = _split_by_band(
            first_occurrences, min(band_width, min_length), min_length
        )
    return union_all([*bounded_shards, fragments]), hot_groups


def _split_by_band(fragments: DataFrame, band_width: int, min_length: int) -> DataFrame:
    """Bucket each fragment's windows by distance from the anchor, in bands of ``band_width``.

    Windows in a band share all but ``band_width - 1`` bytes. That overlap becomes their new anchor.
    """
    anchor_offset = col("lead")
    last_window = fragment_length() - min_length
    bands = sequence(
        ((anchor_offset - last_window) / band_width).cast("int"),
        (anchor_offset / band_width).cast("int"),
    )
    overlap_start = anchor_offset - col("band") * band_width
    first = greatest(overlap_start - band_width + 1, lit(0))
    last = least(overlap_start, last_window)
    return fragments.withColumn("band", explode(bands)).select(
        "doc",
        "text_hash",
        (col("start") + first).alias("start"),
        xxhash64(
            substring("piece", overlap_start + 1, min_length - band_width + 1)
        ).alias("anchor"),
        (overlap_start - first).alias("lead"),
        substring("piece", first + 1, last - first + min_length).alias("piece"),
    )


def rebatch_by_anchor(batches: Batches) -> Batches:
    """Rebatch fragments so that no anchor spans two batches. The input must be sorted by anchor."""
    pending = []
    for batch in batches:
        fragments = pa.concat_batches([*pending, batch])
        last_shard_start = run_starts(fragments["anchor"].to_numpy())[-1]
        if last_shard_start:
            yield fragments.slice(0, last_shard_start)
        pending = [fragments.slice(last_shard_start)]
    yield from pending
