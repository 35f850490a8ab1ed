"""Zone PageRank: the long-run location distribution of a cab that keeps taking local fares."""

import numpy as np
from pyspark.sql import DataFrame

from tripmart.network.matrix import collect_trip_matrix
from tripmart.operators.frames import create_df_from_columns
from tripmart.schemas import DOUBLE, INT, LONG, build_schema

_RANKS_SCHEMA = build_schema(location_id=INT, pickups=LONG, dropoffs=LONG, score=DOUBLE)


def flow_rank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each zone's PageRank, weighting routes by trip count. The scores sum to 1."""
    zones, flows = collect_trip_matrix(trips)
    columns = [zones, flows.sum(axis=1), flows.sum(axis=0), _page_rank(flows, damping)]
    return create_df_from_columns(trips.sparkSession, columns, _RANKS_SCHEMA)


def _page_rank(flows: np.ndarray, damping: float) -> np.ndarray:
    """Solve PageRank exactly. Dangling nodes (no pickups) distribute their score uniformly."""
    uniform = np.ones(len(flows)) / len(flows)
    pickups = flows.sum(axis=1, keepdims=True)
    transitions = np.where(pickups > 0, flows / np.maximum(pickups, 1), uniform)
    return np.linalg.solve(
        np.eye(len(flows)) - damping * transitions.T, (1 - damping) * uniform
    )
