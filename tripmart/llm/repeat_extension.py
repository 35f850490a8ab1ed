"""Growing the repeats that were found within pieces until they are maximal in the whole texts.

All places of a group agree for as long as the least and the greatest of their continuations do. So
a group of any size is tested by a ``min`` and a ``max``, which partitions combine before a shuffle.
"""

from collections.abc import Iterator
from itertools import islice
from os.path import commonprefix

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    struct,
    xxhash64,
)

from tripmart.llm.batches import MAX_SLICE_BYTES, Batches, slice_batches, map_batches
from tripmart.llm.shards import POSITION_SCHEMA
from tripmart.operators.joins import join_lookup, union_all
from tripmart.scratch import materialize

_DOCUMENT_KEY = ["doc", "text_hash"]
_GROUP_KEY = ["first", "length"]
_GROUP_SCHEMA = f"first struct<{POSITION_SCHEMA}>, length int"

# The bytes compared on each side in the first pass, and the factor by which each pass adds to them.
_INITIAL_CONTEXT_BYTES = 128
_CONTEXT_GROWTH_FACTOR = 16


def extend_groups(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Extend each group both ways while all its places agree. Groups that become equal are one.

    An occurrence is a place with the ``length`` and the ``first`` place of its group.
    """
    groups = _merge_overlapping_groups(occurrences)
    involved = materialize(groups.select(*_DOCUMENT_KEY).distinct(), "involved")
    texts = join_lookup(
        texts.select(*_DOCUMENT_KEY, "text"), involved, _DOCUMENT_KEY, "left_semi"
    )
    texts = materialize(texts.distinct(), "texts")

    left, right = col("left"), col("right")
    extended = {
        "start": col("start") - left,
        "length": col("length") + left + right,
        "first": col("first").withField("start", col("first.start") - left),
    }
    maximal = [groups.limit(0)]
    reach = _INITIAL_CONTEXT_BYTES
    while not groups.isEmpty():
        agreement = materialize(
            _common_context_lengths(_extract_context(groups, texts, reach)), "agreement"
        )
        grown = join_lookup(
            groups, agreement, _GROUP_KEY, "left", uses="n"
        ).withColumns(extended)
        may_go_on = greatest(left, right) == reach
        maximal.append(grown.filter(~may_go_on).select(groups.columns))
        groups = _merge_overlapping_groups(
            grown.filter(may_go_on).select(groups.columns)
        )
        reach = reach * _CONTEXT_GROWTH_FACTOR
    return union_all(maximal).distinct()


def _merge_overlapping_groups(occurrences: DataFrame) -> DataFrame:
    """Undo the cutting into pieces: merge overlapping groups whose places lie alike."""
    occurrences = materialize(occurrences.distinct(), "occurrences")
    start = col("first.start")
    layout = bit_xor(xxhash64("doc", "text_hash", col("start") - start)).alias("layout")
    chain = ["first.doc", "first.text_hash", "layout"]
    in_order = Window.partitionBy(*chain).orderBy(start, "length")
    end = start + col("length")
    reached = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    merged = (
        occurrences.groupBy(*_GROUP_KEY)
        .agg(layout)
        .withColumn("is_apart", coalesce(start > reached, lit(True)))
        .withColumn("run", count_if("is_apart").over(in_order))
        .groupBy(*chain, "run")
        .agg(
            F.min(struct(*_GROUP_KEY)).alias("head"),
            (F.max(end) - F.min(start)).alias("whole"),
        )
    )
    merged = materialize(merged.select("head.*", "whole"), "runs")
    heads = join_lookup(occurrences, merged, _GROUP_KEY)
    return materialize(heads.withColumn("length", col("whole")).drop("whole"), "groups")


def _extract_context(groups: DataFrame, texts: DataFrame, reach: int) -> DataFrame:
    """Up to ``reach`` bytes ``before`` each occurrence, read backwards, and ``after`` it."""

    def flanks(text: bytes, places: list[dict]) -> Iterator[tuple]:
        for place in places:
            start = place["start"]
            end = place["start"] + place["length"]
            before = text[max(start - reach, 0) : start][::-1]
            yield place["first"], place["length"], before, text[end : end + reach]

    def cut(batches: Batches) -> Iterator[Iterator]:
        for batch in slice_batches(batches, "text"):
            rows = (row for doc in batch.to_pylist() for row in flanks(**doc))
            while lot := list(islice(rows, MAX_SLICE_BYTES // reach + 1)):
                yield zip(*lot)

    places = collect_list(struct("start", *_GROUP_KEY)).alias("places")
    marked = texts.join(
        groups.groupBy(*_DOCUMENT_KEY).agg(places), _DOCUMENT_KEY
    ).select("text", "places")
    return map_batches(marked, cut, f"{_GROUP_SCHEMA}, before binary, after binary")


def _common_context_lengths(flanks: DataFrame) -> DataFrame:
    """How many bytes to the ``left`` and ``right`` all ``n`` places of each group share."""

    def shared(batches: Batches) -> Iterator[list]:
        for batch in batches:
            sides = [batch[side].to_pylist() for side in ("before", "after")]
            lengths = [[len(commonprefix(pair)) for pair in side] for side in sides]
            yield [batch["first"], batch["length"], batch["n"], *lengths]

    extremes = [
        array(F.min(side), F.max(side)).alias(side) for side in ("before", "after")
    ]
    spanned = flanks.groupBy(*_GROUP_KEY).agg(count("*").alias("n"), *extremes)
    return map_batches(spanned, shared, f"{_GROUP_SCHEMA}, n long, left int, right int")
