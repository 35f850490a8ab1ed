"""Near-duplicate detection with SimHash (Charikar, 2002).

Text is split on ASCII whitespace, with A to Z lowercased. Every shingle, including repeats, is
hashed with XXH64, and a fingerprint bit is set if it is set in more than half of the hashes. Text
shorter than the shingle size forms a single shingle. Null text or text with no words has
fingerprint 0, which is treated like any other fingerprint.

Duplicate groups are the connected components of the graph of similar fingerprints. Fingerprints are
deduplicated before comparison. Empty input produces an empty result.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct, xxhash64
from xxhash import xxh64_intdigest

from tripmart.llm.batches import derive_columns
from tripmart.llm.covering import find_near_duplicate_edges
from tripmart.llm.documents import (
    DOCUMENT_KEY,
    keep_documents,
    document_key_columns,
    tie_breaker,
    text_or_empty,
    exclude_documents,
)
from tripmart.operators.components import connected_components
from tripmart.operators.joins import join_lookup
from tripmart.scratch import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash fingerprint of UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Duplicate rows are preserved. ``component_id`` is null if every id in the group is null.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    groups = members.groupBy("root").agg(
        F.min("doc_id").alias("first"), count("*").alias("size")
    )
    groups = materialize(groups.filter(col("size") > 1), "groups")
    joined = join_lookup(members, groups, ["root"], "left", uses="size")
    component_id = coalesce("first", "doc_id").alias("component_id")
    return joined.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each group, preserving all columns.

    Null ids sort last. Ties are broken by a hash of the text and then by the other columns.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)
    groups = members.groupBy("root").agg(
        F.min(sort_key).alias("first"), count("*").alias("size")
    )
    groups = materialize(groups.filter(col("size") > 1), "groups")
    candidates = join_lookup(members, groups, ["root"], uses="size")
    candidates = candidates.groupBy(
        *DOCUMENT_KEY, (sort_key == col("first")).alias("stays")
    ).count()
    keys_to_drop = materialize(
        candidates.filter(~col("stays") | (col("count") > 1)), "surplus"
    )
    deduplicated = exclude_documents(docs, keys_to_drop)

    # Rows sharing a key were all dropped together, so restore one if that key represents its group.
    keys_to_restore = keys_to_drop.filter("stays")
    if keys_to_restore.isEmpty():
        return deduplicated
    tied_rows = keep_documents(docs, keys_to_restore).select(
        *document_key_columns(), struct("*").alias("doc")
    )
    canonical_doc = min_by("doc", tie_breaker(col("doc"))).alias("doc")
    return deduplicated.union(
        tied_rows.groupBy(*DOCUMENT_KEY).agg(canonical_doc).select("doc.*")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``root`` (its group's minimum fingerprint)."""

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [[simhash(text, shingle_words) for text in texts.to_pylist()]]

    texts = docs.select(
        *document_key_columns(), text_or_empty().cast("binary").alias("text")
    )
    fingerprints = materialize(
        derive_columns(texts, "text", compute_fingerprints, "fingerprint long"),
        "fingerprints",
    )
    # Each fingerprint fans out to hundreds of anchors, so this small table needs many partitions.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(n_partitions, xxhash64("fingerprint"))
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct, max_distance)
    ).toDF("fingerprint", "root")
    joined = join_lookup(fingerprints, roots, ["fingerprint"], "left")
    return joined.withColumn("root", coalesce("root", "fingerprint"))
