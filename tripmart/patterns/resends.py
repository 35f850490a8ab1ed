"""Detect near-duplicate trips that were resent with shifted timestamps and so got different IDs.

Trips that agree on ``MATCH_COLUMNS`` are treated as points in (pickup time, dropoff time) space and
bucketed into a grid whose cell width equals the tolerance. All points in a cell are linked to each
other, and any other links must be to the eight adjacent cells. The connected components graph
therefore has one node per cell and at most four edges per cell, regardless of how many trips a cell
contains.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tripmart.functions.clock import SECOND, micros, bucket_index
from tripmart.functions.keys import trip_key
from tripmart.operators.components import connected_components
from tripmart.operators.joins import join_lookup
from tripmart.schemas import DROPOFF, PICKUP, ROUTE_COLUMNS
from tripmart.scratch import materialize

# Columns that must match exactly across records of the same trip.
MATCH_COLUMNS = ("trip_distance", *ROUTE_COLUMNS, "vendorid")

# The four cells around a grid corner, as offsets east (later pickup) and north (later dropoff).
_CORNER_CELL_OFFSETS = {"sw": [0, 0], "se": [1, 0], "nw": [0, 1], "ne": [1, 1]}


def find_resend_groups(trips: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Transitively group matching trips whose pickup and dropoff times are both within tolerance.

    Returns the trips in groups of two or more. The group ID is the ID of its earliest trip.
    """
    cell_width = tolerance_seconds * SECOND
    pickup = micros(col(PICKUP))
    dropoff = micros(col(DROPOFF))
    points = _filter_candidate_trips(trips, bucket_index(pickup, cell_width)).select(
        trip_key().alias("trip_id"),
        PICKUP,
        _cell_key(
            bucket_index(pickup, cell_width),
            bucket_index(dropoff, cell_width),
            struct(*MATCH_COLUMNS),
        ).alias("cell"),
        (pickup % cell_width).alias("x"),
        (dropoff % cell_width).alias("y"),
    )
    points = materialize(points, "resend-candidates")

    components = connected_components(_find_linked_cells(points)).withColumnRenamed(
        "node", "cell"
    )
    members = join_lookup(points, components, ["cell"], "left")
    members = members.withColumn("root", coalesce("root", "cell"))
    groups = members.groupBy("root").agg(
        F.min(struct(PICKUP, "trip_id"))["trip_id"].alias("group_id"),
        count("*").alias("group_size"),
    )
    groups = materialize(groups.filter(col("group_size") > 1), "resend-groups")
    grouped = join_lookup(members, groups, ["root"], uses="group_size")
    is_first = (col("trip_id") == col("group_id")).alias("is_first")
    return grouped.select("trip_id", "group_id", "group_size", is_first)


def _filter_candidate_trips(trips: DataFrame, pickup_bucket: Column) -> DataFrame:
    """Keep trips that have a matching trip in the same or an adjacent ``pickup_bucket``.

    Most trips have none, and this prefilter drops them by shuffling only integers: a hash of
    ``MATCH_COLUMNS`` plus the bucket index, once for each of two overlapping bucket pairs. Hash
    collisions only add false positives.
    """
    blocking_key = shiftright(xxhash64(*MATCH_COLUMNS), 1) + pickup_bucket
    candidate_keys = (
        trips.select(blocking_key.alias("own"))
        .withColumn("pair", explode(array("own", col("own") + 1)))
        .groupBy("pair")
        .agg(
            count("*").alias("trips"),
            sequence(F.min("own"), F.max("own")).alias("members"),
        )
        .filter(col("trips") > 1)
        .select(explode("members").alias("own"), "trips")
    )
    keyed_trips = trips.withColumn("own", blocking_key)
    candidate_keys = materialize(candidate_keys, "crowded")
    return join_lookup(
        keyed_trips, candidate_keys, ["own"], "left_semi", uses="trips"
    ).drop("own")


def _find_linked_cells(points: DataFrame) -> DataFrame:
    """Return pairs of adjacent cells that have points within the tolerance of each other.

    A point one cell east is within the pickup tolerance if and only if its ``x`` is no greater, and
    likewise for dropoff and ``y`` one cell north. Adjacent cells share a grid corner, so one sweep
    by ``x`` per corner, tracking the minimum or maximum ``y`` of each cell, covers all their
    points.
    """
    y, offset = col("y"), col("step")

    def y_in_cell(name: str) -> Column:
        return when(offset == lit(_CORNER_CELL_OFFSETS[name]), y)

    y_bounds = (
        points.withColumn("step", explode(lit(list(_CORNER_CELL_OFFSETS.values()))))
        .groupBy(_offset_cell(col("cell"), -offset[0], -offset[1]).alias("corner"), "x")
        .agg(
            *[F.max(y_in_cell(name)).alias(name) for name in ("sw", "se")],
            *[F.min(y_in_cell(name)).alias(name) for name in ("nw", "ne")],
        )
    )
    running_window = Window.partitionBy("corner.column", "corner").orderBy("x")
    link_conditions = {
        ("sw", "ne"): F.min("ne").over(running_window) <= col("sw"),
        ("nw", "se"): col("nw") <= F.max("se").over(running_window),
        ("sw", "se"): col("sw").isNotNull()
        & F.max("se").over(running_window).isNotNull(),
        ("sw", "nw"): F.min("nw").over(running_window)
        <= F.max("sw").over(running_window),
    }
    cells = {
        name: _offset_cell(col("corner"), *cell_offset)
        for name, cell_offset in _CORNER_CELL_OFFSETS.items()
    }
    links = [
        when(is_linked, struct(cells[src].alias("one"), cells[dst].alias("other")))
        for (src, dst), is_linked in link_conditions.items()
    ]
    return (
        y_bounds.select(array(*links).alias("links")).select(inline("links")).dropna()
    )


def _cell_key(
    pickup_bucket: Column, dropoff_bucket: Column, match_key: Column
) -> Column:
    return struct(
        pickup_bucket.alias("column"),
        dropoff_bucket.alias("row"),
        match_key.alias("alike"),
    )


def _offset_cell(cell: Column, dx: Column | int, dy: Column | int) -> Column:
    return _cell_key(cell["column"] + dx, cell["row"] + dy, cell["alike"])
