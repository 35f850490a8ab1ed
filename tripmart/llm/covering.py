"""Hamming-distance similarity join on 64-bit fingerprints, using a covering code.

Implements the anchor-points algorithm from Afrati et al., "Fuzzy Joins Using MapReduce" (2012).
Anchors are Hamming codewords on bits 1 to 63, with bit 0 unconstrained. Every fingerprint is within
one bit of its home anchor, so all its matches are within one bit plus the threshold of that anchor.

Each anchor's bucket holds at most 64 fingerprints and is only probed from a small Hamming ball
around it, so the work per anchor is bounded regardless of corpus size or skew.
"""

from functools import reduce
from itertools import combinations
from operator import xor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, broadcast, col, expr, when
from pyspark.sql.types import StructType

from tripmart.operators.frames import create_df_from_rows

COVERING_RADIUS = 1

# Each fingerprint fans out to about 33, 680 and 10,600 anchors at distances 1, 2 and 3.
MAX_DISTANCE = 3


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints_df`` must have a ``fingerprint`` column with no duplicates.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    fingerprint = col("fingerprint")
    syndrome = col("syndrome")
    anchored_df = fingerprints_df.select(
        "fingerprint", _syndrome(fingerprint).alias("syndrome")
    )
    error_mask = when(syndrome > 0, expr("shiftleft(1L, syndrome)")).otherwise(0)
    anchored_df = anchored_df.withColumn("home", fingerprint.bitwiseXOR(error_mask))
    buckets_df = anchored_df.select(
        col("home").alias("anchor"), fingerprint.alias("resident")
    )

    masks_df = _anchor_flip_masks(
        fingerprints_df.sparkSession, COVERING_RADIUS + max_distance
    )
    probes_df = anchored_df.join(broadcast(masks_df), "syndrome")
    probes_df = probes_df.withColumn("anchor", fingerprint.bitwiseXOR(col("step")))
    # Each pair would match at both home anchors. Keep only the lower one to halve the shuffle.
    probes_df = probes_df.filter(col("anchor") <= col("home")).select(
        "anchor", "fingerprint"
    )

    candidates_df = probes_df.join(buckets_df.hint("shuffle_hash"), "anchor")
    distance = bit_count(fingerprint.bitwiseXOR(col("resident")))
    matches_df = candidates_df.filter(distance.between(1, max_distance))
    if max_distance < 2 * COVERING_RADIUS:
        return matches_df.select("fingerprint", "resident")
    # All fingerprints in a bucket match each other, so one edge to it preserves connectivity.
    return (
        matches_df.groupBy("anchor", "fingerprint")
        .agg(F.min("resident"))
        .drop("anchor")
    )


def _syndrome(word: Column) -> Column:
    """Compute the Hamming syndrome (XOR of set bit positions), which is 0 only for anchors."""
    masks = [
        _bits_to_int64([bit for bit in range(64) if bit >> check & 1])
        for check in range(6)
    ]
    parities = [bit_count(word.bitwiseAND(mask)) % 2 for mask in masks]
    return sum(parity * (1 << check) for check, parity in enumerate(parities))


def _anchor_flip_masks(spark: SparkSession, radius: int) -> DataFrame:
    """Return each XOR mask (``step``) of up to ``radius`` bits with the ``syndrome`` it cancels."""
    flips = [
        bits for weight in range(radius + 1) for bits in combinations(range(64), weight)
    ]
    rows = [(reduce(xor, bits, 0), _bits_to_int64(bits)) for bits in flips]
    return create_df_from_rows(
        spark, rows, StructType.fromDDL("syndrome int, step long")
    )


def _bits_to_int64(bits) -> int:
    """Return the signed 64-bit integer with the given bit positions set."""
    return sum(-(1 << 63) if bit == 63 else 1 << bit for bit in bits)
