"""Mix sources to target weights by upsampling or downsampling their documents.

Only per-source aggregates are shuffled. A document's copy count depends only on its source's rate
and its own hash, so reruns and task retries are deterministic and large sources cause no data skew.

Null text has zero words, and a null source is treated like any other source. Duplicate rows are
each counted and get the same number of copies. Empty input produces an empty result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from tripmart.llm.documents import text_or_empty
from tripmart.operators.joins import join_lookup
from tripmart.operators.numbering import with_row_number
from tripmart.scratch import materialize


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(text), lit(r"\S+")).cast("long")


def source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Sum ``size`` over the documents of each ``source`` as ``source_size``."""
    return materialize(
        docs.groupBy("source").agg(F.sum(size).alias("source_size")), "sources"
    )


def assign_round_robin_weights(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign each source a ``weight`` round-robin, in code point order with nulls last."""
    ranked = with_row_number(sources, [asc_nulls_last("source")], "rank")
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", lit([float(w) for w in weights])[weight_index]
    ).drop("rank")


def repetition_rates(
    sources: DataFrame, budget_ratio: float, max_rate: float
) -> DataFrame:
    """Add ``target`` and ``rate`` to rows of ``source``, ``source_size`` and ``weight``.

    A budget of ``budget_ratio`` times the total size is allocated to the sources by weight. Each
    target is capped at ``max_rate`` times its source's size; the excess is redistributed by weight
    and is dropped only if every source is capped. Sources with no words or no positive weight get a
    target of zero.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    sources = sources.select("source", "source_size", weight.alias("weight"))
    sources = materialize(sources, "weights")
    max_target = col("source_size") * float(max_rate)
    target = least(
        max_target,
        col("weight") * _solve_target_per_weight(sources, max_target, budget_ratio),
    )
    rate = coalesce(try_divide(target, col("source_size")), lit(0.0))
    return sources.withColumns({"target": target, "rate": rate})


def _solve_target_per_weight(
    sources: DataFrame, max_target: Column, budget_ratio: float
) -> float:
    """Find the target per unit weight by water-filling until no more sources reach their cap."""
    target_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * target_per_weight >= max_target
        total_size, capped_total, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_target).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
            count_if(is_capped),
        ).first()
        if not uncapped_weight or n_capped <= prev_n_capped:
            return target_per_weight
        target_per_weight = (total_size * budget_ratio - capped_total) / uncapped_weight
        prev_n_capped = n_capped


def assign_copy_counts(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Return each row as a ``doc`` struct, with its source's ``rates`` columns and ``copies``.

    ``copies`` is the integer part of the rate, plus one with probability equal to the fractional
    part. Sampling uses a hash of ``doc_id``, or of the whole row if the id is null. Sources missing
    from ``rates`` get zero copies.
    """
    sampling_key = coalesce(col("doc.doc_id").cast("long"), xxhash64(to_json("doc")))
    uniform_draw = shiftrightunsigned(xxhash64(lit(seed), sampling_key), 11) / float(
        1 << 53
    )
    rate = coalesce("rate", lit(0.0))
    doc_structs = docs.select(struct("*").alias("doc"), "source")
    docs_with_rates = join_lookup(
        doc_structs, materialize(rates, "rates"), ["source"], "left"
    )
    return docs_with_rates.withColumn(
        "copies", floor(rate) + (uniform_draw < rate % 1).cast("long")
    )


def mix(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Return one row per copy, numbered from 0 in ``copy`` (overwritten if it already exists)."""
    sampled = assign_copy_counts(docs, rates, seed).filter(col("copies") > 0)
    copies = sampled.select(
        "doc", explode(sequence(lit(0), col("copies") - 1)).alias("copy")
    )
    return copies.select(col("doc").withField("copy", col("copy")).alias("doc")).select(
        "doc.*"
    )
