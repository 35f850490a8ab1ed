"""Running totals over groups of any size.

A window sends a whole group to one task. Here each group is cut into blocks that follow its order.
One window runs over the block totals and another inside each block, and their sum is the answer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64


def compute_block_offsets(
    rows: DataFrame, by: Sequence[str], block: str, weights: Sequence[str]
) -> DataFrame:
    """One row per group and block, saying where the block lies within its group.

    For each weight ``w`` it has the sum of the earlier blocks (``w_before``), that sum including
    this block (``w_through``) and the sum of the whole group (``w_total``).
    """
    group = Window.partitionBy(*by).orderBy(block)
    so_far = group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = {}
    for weight in weights:
        offsets[f"{weight}_before"] = F.sum(weight).over(so_far) - col(weight)
        offsets[f"{weight}_through"] = F.sum(weight).over(so_far)
        offsets[f"{weight}_total"] = F.sum(weight).over(whole)
    sums = rows.groupBy(*by, block).agg(
        *[F.sum(weight).alias(weight) for weight in weights]
    )
    return sums.withColumns(offsets).drop(*weights)


def with_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: str,
    block: Column,
    weights: Sequence[str],
    only_blocks: Column | None = None,
) -> DataFrame:
    """Add ``w_running`` and ``w_total`` for each weight ``w``, per group of ``by``.

    ``block`` is a whole number that never falls as ``order`` rises. ``only_blocks`` is a condition
    on the columns of :func:`block_offsets`; rows of other blocks are counted but not returned.
    """
    # As fields of one struct, null keys match in a plain equi-join, whose partitioning the window
    # reuses. No key is nullable, so the join adds no filters and both sides share one computation
    # of ``rows``. Sorting by a struct is slow, hence the hash in front of it.
    keys = {"_group": struct(*by), "_block": coalesce(block, lit(0))}
    with_hash = {"_hash": xxhash64(*keys)}
    place = ["_hash", *keys]
    keyed = rows.withColumns(keys).drop(*by)
    offsets = compute_block_offsets(keyed, ["_group"], "_block", weights)
    if only_blocks is not None:
        offsets = offsets.filter(only_blocks)
    in_block = (
        Window.partitionBy(*place)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Blocks are few beside rows, and a hash join drops the rows of unwanted ones before any sort.
    offsets = offsets.withColumns(with_hash).hint("shuffle_hash")
    placed = keyed.withColumns(with_hash).join(offsets, place)
    return placed.select(
        "_group.*",
        *[name for name in rows.columns if name not in by],
        *[f"{weight}_total" for weight in weights],
        *[
            (col(f"{weight}_before") + F.sum(weight).over(in_block)).alias(
                f"{weight}_running"
            )
            for weight in weights
        ],
    )
