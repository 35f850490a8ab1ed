"""Compare the zone graph algorithms with naive reference implementations."""

import heapq
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.support.compare import run_sql
from tests.support.rows import record, make_staged_df, values
from tripmart.errors import TripmartError
from tripmart.network import queries
from tripmart.network.matrix import collect_trip_matrix
from tripmart.network.paths import find_fastest_paths
from tripmart.network.regions import detect_travel_regions
from tripmart.rules import MAX_ZONE_ID
from tripmart.schemas import ROUTE_COLUMNS
from tripmart.sources import inputs
from tripmart.sql_text import load_sql


def run_sql_as_tuples(query_name, data_dir):
    return [
        tuple(row.values())
        for row in run_sql(load_sql(query_name), data_dir).to_pylist()
    ]


def make_route_trip(src, dst, seconds=600):
    return record(seconds=seconds, pulocationid=src, dolocationid=dst)


def test_flow_rank_matches_pagerank_power_iteration(spark, data_dir):
    routes = run_sql_as_tuples("route_trips", data_dir)
    pickups, dropoffs = Counter(), Counter()
    for src, dst, trip_count in routes:
        pickups[src] += trip_count
        dropoffs[dst] += trip_count
    zones = sorted(pickups | dropoffs)
    scores = dict.fromkeys(zones, 1 / len(zones))
    for _ in range(150):
        dangling_mass = sum(
            score for zone, score in scores.items() if not pickups[zone]
        )
        next_scores = dict.fromkeys(zones, (0.15 + 0.85 * dangling_mass) / len(zones))
        for src, dst, trip_count in routes:
            next_scores[dst] += 0.85 * scores[src] * trip_count / pickups[src]
        scores = next_scores

    ranks_df = queries.zone_flow_rank(spark, data_dir)

    expected = [
        (z, pickups[z], dropoffs[z], pytest.approx(scores[z], rel=1e-8)) for z in zones
    ]
    assert values(ranks_df, *ranks_df.columns) == expected


def test_fastest_paths_match_dijkstra(spark, data_dir):
    legs = defaultdict(dict)
    for src, dst, seconds in run_sql_as_tuples("leg_times", data_dir):
        legs[src][dst] = seconds
    expected = []
    for origin in list(legs):
        best, queue = {}, [(0, 0, origin)]
        while queue:
            seconds, leg_count, zone = heapq.heappop(queue)
            if zone not in best:
                best[zone] = (seconds, leg_count)
                for dst, leg_seconds in legs[zone].items():
                    heapq.heappush(queue, (seconds + leg_seconds, leg_count + 1, dst))
        expected += [
            (origin, z, *best[z], legs[origin].get(z)) for z in best if z != origin
        ]

    paths_df = queries.zone_fastest_paths(spark, data_dir)

    assert values(paths_df, *paths_df.columns) == sorted(expected)


def test_fastest_paths_break_ties_by_fewest_legs(spark):
    trips_df = make_staged_df(
        spark,
        [
            make_route_trip(1, 2),
            make_route_trip(2, 3),
            make_route_trip(1, 3, 1200),
            make_route_trip(1, 3, 5000),
        ],
    )
    path_df = find_fastest_paths(trips_df).filter("from_zone = 1 AND to_zone = 3")
    assert values(path_df, "fastest_seconds", "legs", "direct_seconds") == [
        (1200, 1, 1200)
    ]


def test_region_modularity_meets_borough_baseline_and_is_locally_optimal(
    spark, data_dir
):
    weights = defaultdict(Counter)
    for src, dst, trip_count in run_sql_as_tuples("route_trips", data_dir):
        if src != dst:
            weights[src][dst] += trip_count
            weights[dst][src] += trip_count
    degree = {zone: neighbors.total() for zone, neighbors in weights.items()}
    total_degree = sum(degree.values())

    def modularity_term(a, b):
        return weights[a][b] / total_degree - degree[a] * degree[b] / total_degree**2

    def modularity(labels):
        return sum(
            modularity_term(a, b)
            for a in degree
            for b in degree
            if labels.get(a) == labels.get(b)
        )

    regions_df = queries.zone_travel_regions(spark, data_dir)

    region_by_zone = dict(values(regions_df, "location_id", "region_id"))
    borough_by_zone = dict(
        values(inputs.zones(spark, data_dir), "locationid", "borough")
    )
    assert dict(values(regions_df, "location_id", "linked_trips")) == degree
    assert all(
        region_by_zone[region_id] == region_id <= zone
        for zone, region_id in region_by_zone.items()
    )
    assert modularity(region_by_zone) >= modularity(borough_by_zone)
    for zone in degree:
        gain_by_region = Counter()
        for other_zone in degree.keys() - {zone}:
            gain_by_region[region_by_zone[other_zone]] += 2 * modularity_term(
                zone, other_zone
            )
        assert (
            max(gain_by_region.values()) - gain_by_region[region_by_zone[zone]] <= 1e-9
        )


def test_two_cliques_with_one_bridge_are_two_regions(spark, zones):
    routes = [(1, 2), (2, 203), (203, 1), (4, 105), (105, 6), (6, 4), (1, 4), (9, 9)]
    regions_df = detect_travel_regions(
        make_staged_df(spark, [make_route_trip(*route) for route in routes]), zones
    )
    expected = {1: 1, 2: 1, 203: 1, 4: 4, 6: 4, 105: 4}
    assert dict(values(regions_df, "location_id", "region_id")) == expected


def test_rejects_graph_with_too_many_zones(spark):
    zone_id = col("id").cast("int")
    trips_df = spark.range(1, MAX_ZONE_ID + 2).withColumns(
        dict.fromkeys(ROUTE_COLUMNS, zone_id)
    )
    with pytest.raises(TripmartError, match="only zone ids"):
        collect_trip_matrix(trips_df)
