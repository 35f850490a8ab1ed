"""Tests for pattern detection on dense trip data, where pairwise comparison is too expensive."""

import random
from datetime import datetime, timedelta

from tests.support.rows import record, make_staged_df, values
from tripmart.patterns.occupancy import daily_peaks
from tripmart.patterns.resends import find_resend_groups
from tripmart.patterns.sharing import sharing_potential
from tripmart.schemas import DROPOFF, PICKUP

NEW_YEAR = datetime(2024, 1, 1)


def test_resend_groups_match_pairwise_reference(spark):
    rng = random.Random(3)
    pickups = [
        NEW_YEAR + timedelta(seconds=10 * rng.randint(-90, 90)) for _ in range(500)
    ]
    staged_df = make_staged_df(
        spark, [record(ts, 10 * rng.randint(6, 180)) for ts in pickups]
    )
    trips = values(staged_df, PICKUP, "trip_id", DROPOFF)

    def is_near_duplicate(left, right):
        return max(abs(left[0] - right[0]), abs(left[2] - right[2])) <= timedelta(
            seconds=60
        )

    groups = []
    for trip in trips:
        matches = [
            group
            for group in groups
            if any(is_near_duplicate(trip, other) for other in group)
        ]
        groups = [group for group in groups if group not in matches] + [
            sum(matches, [trip])
        ]
    expected = [
        (t[1], min(group)[1], len(group))
        for group in groups
        for t in group
        if group[1:]
    ]

    assert values(
        find_resend_groups(staged_df), "trip_id", "group_id", "group_size"
    ) == sorted(expected)


def test_long_resend_chain_forms_single_group(spark):
    chain = [
        record(NEW_YEAR + timedelta(minutes=offset)) for offset in range(-700, 700)
    ]
    groups_df = find_resend_groups(make_staged_df(spark, chain))
    assert values(groups_df.filter("is_first"), "group_size") == [1400]
    assert groups_df.select("group_id").distinct().count() == 1


def test_counts_shareable_trips_on_dense_route(spark):
    shareable_trips = [
        record(NEW_YEAR, 60 + offset, passenger_count=3) for offset in range(5000)
    ]
    over_capacity_trip = record(NEW_YEAR, 6000, passenger_count=4)
    boundary_trip = record(NEW_YEAR - timedelta(seconds=300), passenger_count=3)
    sharing_df = sharing_potential(
        make_staged_df(spark, [*shareable_trips, over_capacity_trip, boundary_trip])
    )
    assert values(sharing_df, "year", "trips", "shareable_trips", "companions") == [
        (2023, 1, 1, 5000),
        (2024, 5001, 5000, 5000 * 5000),
    ]


def test_occupancy_interval_includes_pickup_and_excludes_dropoff(spark):
    trips = [
        record("2023-12-31 23:30:00", 3600),
        record("2023-12-31 23:45:00", 900),
        record("2024-01-01 00:30:00", 1800),
        record("2024-01-01 23:00:00", 3600),
    ]
    peaks_df = daily_peaks(make_staged_df(spark, trips))
    assert values(peaks_df, "peak_at", "peak_trips", "occupied_hours") == [
        (datetime(2023, 12, 31, 23, 45), 2, 0.75),
        (NEW_YEAR, 1, 2.0),
    ]
