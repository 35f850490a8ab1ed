"""Connected components for graphs of any size and diameter.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each pass shortens
every path to a fraction of its length without adding edges, until each component is a star centred
on its smallest node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tripmart.operators.joins import Lookup
from tripmart.scratch import materialize

_HOPS_PER_PASS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two columns of the same orderable type. Root nodes have no output row.
    """
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    oriented_edges = oriented_edges.filter(col("high") != col("low"))
    while True:
        # A checkpoint would retain the plan's size estimates, which each pass's joins multiply.
        oriented_edges = materialize(oriented_edges.distinct(), "links")
        if _is_star_forest(oriented_edges):
            return oriented_edges.toDF("node", "root")
        oriented_edges = _contract_edges(oriented_edges)


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Redirect edges towards smaller nodes while preserving connectivity.

    A node's parent is its smallest neighbour. Its other smaller neighbours are reattached to that
    parent, then the low endpoint of every edge follows parent pointers for a fixed number of hops.
    """
    parents = edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("parent"))
    parents = Lookup(materialize(parents, "parents"), ["node"])
    child = when(col("low") == col("parent"), col("node")).otherwise(col("low"))
    edges = parents.join(edges.toDF("node", "low"), "left").select(child, "parent")
    for _ in range(_HOPS_PER_PASS):
        with_parents = parents.join(edges.toDF("high", "node"), "left", costly=True)
        edges = with_parents.select("high", coalesce("parent", "node").alias("low"))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter((col("is_high") == 1) & (col("n") > 1)).isEmpty()
