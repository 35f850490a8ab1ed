"""Community detection on the zone graph, to find regions that trips tend to stay within.

Uses the Louvain method (Blondel et al., "Fast unfolding of communities in large networks", 2008):
move individual zones, then whole regions, until modularity stops improving.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripmart.network.matrix import collect_trip_matrix
from tripmart.operators.frames import create_df_from_columns
from tripmart.schemas import INT, LONG, build_schema

_REGIONS_SCHEMA = build_schema(location_id=INT, region_id=INT, linked_trips=LONG)

# Modularity gains below this are floating-point noise.
_MIN_MODULARITY_GAIN = 1e-12


def detect_travel_regions(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Assign each zone with inter-zone trips to a region, identified by its smallest zone id.

    The search runs twice, initialised from singletons and from boroughs, and keeps the higher
    modularity, so it never scores worse than the boroughs. The result is deterministic.
    """
    zone_ids, flows = collect_trip_matrix(
        trips.filter(col("pulocationid") != col("dolocationid"))
    )
    weights = flows + flows.T
    zone_boroughs = zones.filter(col("locationid").isin(zone_ids.tolist())).select(
        "locationid", "borough"
    )
    borough_by_zone = dict(zone_boroughs.collect())
    boroughs = [borough_by_zone.get(zone) for zone in zone_ids.tolist()]

    initialisations = [
        np.arange(len(zone_ids)),
        np.array([boroughs.index(name) for name in boroughs], int),
    ]
    results = [
        _optimise_modularity(weights, initial_labels)
        for initial_labels in initialisations
    ]
    best_labels = max(results, key=lambda labels: modularity(weights, labels))
    _, first_member, region = np.unique(
        best_labels, return_index=True, return_inverse=True
    )
    columns = [zone_ids, zone_ids[first_member][region], weights.sum(axis=1)]
    return create_df_from_columns(trips.sparkSession, columns, _REGIONS_SCHEMA)


def modularity(weights: np.ndarray, labels: np.ndarray) -> float:
    """Return the fraction of edge weight within regions minus the fraction expected at random."""
    fractions = _aggregate_region_weights(weights, labels) / weights.sum()
    return float(np.trace(fractions) - (fractions.sum(axis=1) ** 2).sum())


def _aggregate_region_weights(weights: np.ndarray, labels: np.ndarray) -> np.ndarray:
    membership = np.eye(len(labels))[labels]
    return membership.T @ weights @ membership


def _optimise_modularity(weights: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Alternate between moving zones and merging regions until modularity stops improving."""
    while True:
        labels = _move_nodes(weights, labels)
        merged = _move_nodes(
            _aggregate_region_weights(weights, labels), np.arange(len(labels))
        )[labels]
        if len(set(merged)) == len(set(labels)):
            return labels
        labels = merged


def _move_nodes(weights: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Move each node to the community with the highest modularity gain, until convergence."""
    labels = labels.copy()
    degrees = weights.sum(axis=1)
    total_weight = weights.sum()
    converged = False
    while not converged:
        converged = True
        for node, current_label in enumerate(labels):
            contributions = (
                weights[node] - degrees[node] * degrees / total_weight
            ) / total_weight
            contributions[node] = 0
            gains = np.bincount(labels, contributions, minlength=len(labels))
            if gains.max() > gains[current_label] + _MIN_MODULARITY_GAIN:
                labels[node], converged = gains.argmax(), False
    return labels
