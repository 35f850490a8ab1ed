"""Exact deduplication that shuffles only the texts whose fingerprints collide.

A fingerprint exchange identifies most documents as unique without shuffling them. The remaining
candidates are grouped by full text with map-side aggregation, so even a text that makes up a third
of the corpus is shuffled only once per partition. The input is scanned more than once, so pass a
materialized table.

Texts are compared byte for byte, and null is treated as empty. Among duplicates, the row with the
largest ``doc_id`` is kept; null ids sort lowest. Empty input produces an empty result.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    max_by,
    sha2,
    struct,
    when,
)

from tripmart.llm.documents import text_hash, tie_breaker, text_or_empty
from tripmart.llm.exchange import exchange_hashes, sender_column
from tripmart.operators.joins import join_lookup
from tripmart.scratch import materialize


def mark_exact_duplicates(docs: DataFrame, extra_bits: int = 10) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Rows with the same id and text each count towards ``group_size`` and get the same ``kept`` flag.
    """
    flagged = _flag_duplicate_candidates(docs, extra_bits).select(
        "doc.doc_id",
        sha2(text_or_empty("doc.text"), 256).alias("text_sha256"),
        when(col("suspect"), text_or_empty("doc.text")).alias("text"),
    )
    flagged = materialize(flagged, "screened")
    groups = (
        flagged.filter(col("text").isNotNull())
        .groupBy("text_sha256", "text")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .drop("text")
    )
    groups = materialize(groups, "copies")
    joined = join_lookup(flagged, groups, ["text_sha256"], "left", uses="group_size")
    keep_id = coalesce("keep_id", "doc_id")
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, extra_bits: int = 10) -> DataFrame:
    """Keep exactly one row per text, with all columns. The other columns break ties on id."""
    flagged = _flag_duplicate_candidates(docs, extra_bits)
    deduplicated = (
        flagged.filter("suspect")
        .groupBy(text_or_empty("doc.text"))
        .agg(max_by("doc", struct("doc.doc_id", tie_breaker(col("doc")))).alias("doc"))
    )
    return (
        flagged.filter(~col("suspect"))
        .select("doc.*")
        .union(deduplicated.select("doc.*"))
    )


def _flag_duplicate_candidates(docs: DataFrame, extra_bits: int) -> DataFrame:
    """Return each row as a ``doc`` struct, with a ``suspect`` flag for possible duplicates."""
    hashed = docs.select(
        struct("*").alias("doc"), sender_column(), text_hash().alias("hash")
    )
    bitmaps = exchange_hashes(
        hashed.drop("doc"),
        lambda batch: [batch["hash"].to_numpy()],
        docs.count(),
        extra_bits,
    )

    @arrow_udf("boolean")
    def is_candidate(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for senders, hashes in batches:
            yield pa.array(
                bitmaps.suspect(senders[0].as_py(), hashes.to_numpy(), search=True)
            )

    return hashed.select("doc", is_candidate("sender", "hash").alias("suspect"))
