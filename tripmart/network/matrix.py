"""Collect per-route metrics into an adjacency matrix."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripmart.errors import TripmartError
from tripmart.functions.predicates import all_of, fails
from tripmart.rules import MAX_ZONE_ID
from tripmart.schemas import ROUTE_COLUMNS
from tripmart.scratch import checkpoint


class ZoneMatrix(NamedTuple):
    """``values[i, j]`` is the metric from ``zones[i]`` to ``zones[j]``, or 0 if no route exists."""

    zones: np.ndarray
    values: np.ndarray


def collect_zone_matrix(routes: DataFrame, value_col: str) -> ZoneMatrix:
    """Collect a DataFrame with one row per route into a matrix, ordered by ascending zone id.

    Zone ids are validated against the staging range before collecting, which bounds the size.
    """
    routes = checkpoint(routes.select(*ROUTE_COLUMNS, value_col))
    in_bounds = all_of(col(zone).between(1, MAX_ZONE_ID) for zone in ROUTE_COLUMNS)
    if routes.filter(fails(in_bounds)).count() > 0:
        raise TripmartError(
            f"the zone graph takes only zone ids from 1 to {MAX_ZONE_ID}"
        )
    origins, destinations, route_values = (
        column.to_numpy() for column in routes.toArrow().columns
    )
    zones = np.union1d(origins, destinations)
    values = np.zeros((len(zones), len(zones)))
    values[np.searchsorted(zones, origins), np.searchsorted(zones, destinations)] = (
        route_values
    )
    return ZoneMatrix(zones, values)


def collect_trip_matrix(trips: DataFrame) -> ZoneMatrix:
    """Collect the trip count per route into a matrix."""
    return collect_zone_matrix(trips.groupBy(*ROUTE_COLUMNS).count(), "count")
