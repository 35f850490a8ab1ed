"""Segment trips by distance, duration and fare using k-means.

MLlib's k-means scans the full dataset dozens of times. Here a single pass aggregates the trips to a
fixed-size grid, on which good initial centroids are cheap to fit. Full passes then refine them
until the assignments converge, which usually takes two iterations.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    least,
    lit,
    stddev_pop,
    struct,
)

from tripmart.functions.casts import is_finite
from tripmart.functions.predicates import all_of
from tripmart.scratch import materialize

MEASURES = ("trip_distance", "trip_duration_minutes", "fare_amount")
_SCALED_COLUMNS = ("x", "y", "z")

# Grid cells are 0.1 standard deviations wide. Outliers are clamped to the outermost cells, so there
# are at most 61 ** 3 cells.
_CELL_WIDTH = 0.1
_MAX_CELL_INDEX = 30

# Downcasting to float can underflow a tiny positive measure to 0, whose logarithm is undefined.
_SMALLEST_FLOAT = 1e-45

# Larger than the squared rounding error of a mean, but smaller than the squared distance between
# two distinct floats.
_SQUARED_DISTANCE_TOLERANCE = 1e-18


def segment_trips(trips: DataFrame, k: int = 5, tolerance: float = 0.005) -> DataFrame:
    """Assign each trip with finite measures a ``segment`` from 1 to ``k``, by ascending distance.

    Trips are clustered on their standardised log measures. ``tolerance`` is the maximum fraction
    of trips that may be closer to another segment's mean than to their own.
    """
    finite_trips = trips.filter(all_of(is_finite(col(name)) for name in MEASURES))
    points = _standardise_measures(
        materialize(finite_trips.select("trip_id", *MEASURES), "segment-points")
    )
    cells = _aggregate_to_grid(points)
    if len(cells) == 0:
        return points.select("trip_id", *MEASURES, lit(1).alias("segment"))

    centroids, means = _refine_centroids(
        points, _fit_grid_centroids(cells, k), k, tolerance
    )
    segment_ids = (np.argsort(np.argsort(means[:, 0], kind="stable")) + 1).tolist()
    segment = get(lit(segment_ids), _nearest_centroid(centroids)["index"])
    return points.select("trip_id", *MEASURES, segment.alias("segment"))


def _standardise_measures(df: DataFrame) -> DataFrame:
    logs = [F.log(greatest(name, lit(_SMALLEST_FLOAT))) for name in MEASURES]
    moments = df.agg(*[struct(avg(log), stddev_pop(log)) for log in logs]).first()
    return df.withColumns(
        {
            axis: (log - mean) / stddev if stddev else lit(0.0)
            for axis, log, (mean, stddev) in zip(_SCALED_COLUMNS, logs, moments)
        }
    )


def _aggregate_to_grid(points: DataFrame) -> np.ndarray:
    """Return the mean point and trip count of each non-empty cell, in deterministic order."""
    limit = lit(_MAX_CELL_INDEX)
    cell_keys = [
        least(greatest(floor(col(a) / _CELL_WIDTH), -limit), limit)
        for a in _SCALED_COLUMNS
    ]
    table = (
        points.groupBy(*cell_keys)
        .agg(*[avg(axis) for axis in _SCALED_COLUMNS], count("*"))
        .toArrow()
    )
    columns = np.array([column.to_numpy() for column in table.columns], dtype=float)
    return columns[
        len(_SCALED_COLUMNS) :, np.lexsort(columns[: len(_SCALED_COLUMNS)])
    ].T


def _fit_grid_centroids(
    cells: np.ndarray, k: int, max_iterations: int = 200
) -> np.ndarray:
    """Run weighted Lloyd's algorithm, initialised with ``k`` quantile bins of the coordinate sum."""
    coordinates, weights = cells[:, :-1], cells[:, -1]
    order = np.argsort(coordinates.sum(axis=1), kind="stable")
    labels = np.empty(len(cells), dtype=int)
    labels[order] = (
        (np.cumsum(weights[order]) - weights[order] / 2) * k // weights.sum()
    )
    for _ in range(max_iterations):
        cluster_masks = [labels == label for label in np.unique(labels)]
        centroids = np.array(
            [
                np.average(coordinates[m], axis=0, weights=weights[m])
                for m in cluster_masks
            ]
        )
        distances = ((coordinates[:, None] - centroids) ** 2).sum(axis=2)
        prev_labels, labels = labels, distances.argmin(axis=1)
        if np.array_equal(prev_labels, labels):
            break
    return centroids


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray, k: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on all trips and return the assignment centroids and cluster means."""
    prev_centroids = None
    while True:
        nearest = _nearest_centroid(centroids)
        prev_index = (
            lit(-1)
            if prev_centroids is None
            else _nearest_centroid(prev_centroids)["index"]
        )
        segments = sorted(
            points.select(
                *_SCALED_COLUMNS, nearest.alias("nearest"), prev_index.alias("before")
            )
            .groupBy("nearest.index")
            .agg(
                count("*").alias("trips"),
                count_if(col("before") != col("nearest.index")).alias("moved"),
                array(*[avg(axis) for axis in _SCALED_COLUMNS]).alias("mean"),
            )
            .collect()
        )
        if sum(s.moved for s in segments) <= tolerance * sum(s.trips for s in segments):
            return prev_centroids, centroids

        prev_centroids = centroids[[segment["index"] for segment in segments]]
        centroids = np.array([segment.mean for segment in segments])
        if (
            len(centroids) < k
            and (outlier := _find_farthest_point(points, centroids)) is not None
        ):
            prev_centroids = None
            centroids = np.vstack([centroids, outlier])


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and ``index``."""
    candidates = []
    for index, centroid in enumerate(centroids.tolist()):
        offsets = [
            col(axis) - coordinate
            for axis, coordinate in zip(_SCALED_COLUMNS, centroid)
        ]
        distance = sum(offset * offset for offset in offsets)
        candidates.append(struct(distance.alias("distance"), lit(index).alias("index")))
    return array_min(array(*candidates))


def _find_farthest_point(
    points: DataFrame, centroids: np.ndarray
) -> list[float] | None:
    """Return the point farthest from its nearest centroid, used to reseed an empty cluster.

    Returns ``None`` if every point coincides with a centroid.
    """
    distance, *point = points.agg(
        F.max(struct(_nearest_centroid(centroids)["distance"], *_SCALED_COLUMNS))
    ).first()[0]
    return point if distance > _SQUARED_DISTANCE_TOLERANCE else None
