"""All-pairs shortest travel times between zones, including pairs with no direct trips."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, nullifzero

from tripmart.functions.measures import metered_seconds
from tripmart.network.matrix import collect_zone_matrix
from tripmart.operators.frames import create_df_from_columns
from tripmart.operators.percentiles import Percentile, exact_percentiles
from tripmart.schemas import INT, LONG, ROUTE_COLUMNS, build_schema

_PATHS_SCHEMA = build_schema(
    from_zone=INT, to_zone=INT, fastest_seconds=LONG, legs=INT, direct_seconds=LONG
)


def leg_times(trips: DataFrame) -> DataFrame:
    """Compute the lower median trip duration, in whole seconds, for each inter-zone route."""
    interzone_trips = trips.filter(col("pulocationid") != col("dolocationid"))
    durations = interzone_trips.withColumn("seconds", metered_seconds())
    lower_median = Percentile("seconds", 0.5, interpolate=False)
    return exact_percentiles(durations, ROUTE_COLUMNS, {"seconds": lower_median})


def find_fastest_paths(trips: DataFrame) -> DataFrame:
    """Find the shortest travel time for each reachable zone pair, breaking ties by fewest legs."""
    zones, direct_seconds = collect_zone_matrix(leg_times(trips), "seconds")

    # Add a per-leg penalty too small to outweigh one second. The minimum-cost path is then the
    # fastest with the fewest legs, and both values can be decoded from its cost.
    scale = 2 * len(zones)
    costs = _floyd_warshall(
        np.where(direct_seconds > 0, direct_seconds * scale + 1, np.inf)
    )
    np.fill_diagonal(costs, np.inf)
    start, end = np.nonzero(np.isfinite(costs))
    seconds, legs = np.divmod(costs[start, end], scale)

    columns = [zones[start], zones[end], seconds, legs, direct_seconds[start, end]]
    paths = create_df_from_columns(trips.sparkSession, columns, _PATHS_SCHEMA)
    return paths.withColumn("direct_seconds", nullifzero("direct_seconds"))


def _floyd_warshall(costs: np.ndarray) -> np.ndarray:
    """Compute all-pairs shortest path costs with the Floyd-Warshall algorithm."""
    for via in range(len(costs)):
        costs = np.minimum(costs, costs[:, [via]] + costs[[via], :])
    return costs
