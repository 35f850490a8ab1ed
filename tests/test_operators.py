"""Compare the generic operators with plain Python on random data with ties, nulls and key skew."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit

from tests.support.rows import INFINITY, values
from tripmart.operators.asof import join_asof_forward
from tripmart.operators.components import connected_components
from tripmart.operators.frames import create_df_from_rows
from tripmart.operators.gaps import fill_gaps
from tripmart.operators.histograms import magnitude_band
from tripmart.operators.numbering import with_row_number
from tripmart.operators.percentiles import Percentile, exact_percentiles
from tripmart.operators.repeats import flag_possible_duplicates
from tripmart.operators.running import with_running_totals
from tripmart.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP_NTZ, build_schema
from tripmart.session import settings


@pytest.fixture
def chance():
    return random.Random(7)


def test_percentiles_match_numpy(spark, chance):
    def random_value():
        heavy_tailed_value = chance.lognormvariate(0, 9)
        return chance.choice(
            [None, 0.0, -0.0, 5.0, chance.gauss(0, 3), heavy_tailed_value]
        )

    rows = [
        (chance.choice(["hot"] * 6 + ["a", "b", None]), random_value())
        for _ in range(3000)
    ]
    rows += [("single", 2.5), ("pair", 1.0), ("pair", 1000.0)]
    quantiles = [0.0, 0.1, 0.5, 0.95, 1.0]
    percentiles = {
        f"p{i}": Percentile("x", quantile) for i, quantile in enumerate(quantiles)
    }
    percentiles["lower_median"] = Percentile("x", 0.5, interpolate=False)
    df = create_df_from_rows(spark, rows, build_schema(group=STRING, x=DOUBLE))

    results = exact_percentiles(df, ["group"], percentiles).collect()

    assert len(results) == 6
    for group, *actual in results:
        sample = [x for key, x in rows if key == group and x is not None]
        lower_median = np.quantile(sample, 0.5, method="lower")
        assert actual == pytest.approx(
            [*np.quantile(sample, quantiles), lower_median, len(sample)]
        )


def test_percentile_adjacent_to_infinity_is_not_nan(spark):
    df = create_df_from_rows(
        spark, [(1.0,), (2.0,), (INFINITY,), (INFINITY,)], build_schema(x=DOUBLE)
    )
    percentiles = {f"p{rank}": Percentile("x", rank / 100) for rank in (0, 50, 90)}
    assert tuple(exact_percentiles(df, [], percentiles).first()) == (
        1.0,
        INFINITY,
        INFINITY,
        4,
    )


def test_magnitude_bands_are_monotonic(spark):
    positives = [5e-324, 1e-45, 0.5, 1.0, 1.1, 3e38, 1e308, INFINITY]
    sorted_rows = (
        [(-x,) for x in reversed(positives)] + [(0.0,)] + [(x,) for x in positives]
    )
    df = create_df_from_rows(spark, sorted_rows, build_schema(x=DOUBLE))
    bands = [band for (band,) in df.select(magnitude_band(col("x"))).collect()]
    assert bands == sorted(bands)


def test_running_totals_carry_across_blocks_including_null_group(spark, chance):
    rows = [
        (group, pos, chance.randint(-5, 9))
        for group in ("a", None)
        for pos in range(0, 300, 3)
    ]
    df = create_df_from_rows(spark, rows, build_schema(group=STRING, at=INT, n=LONG))

    results = with_running_totals(
        df, ["group"], "at", floor(col("at") / 40), ["n"]
    ).collect()

    assert len(results) == len(rows)
    for row in results:
        group_rows = [(pos, n) for group, pos, n in rows if group == row.group]
        assert row.n_running == sum(n for pos, n in group_rows if pos <= row.at)
        assert row.n_total == sum(n for _, n in group_rows)


def test_row_numbers_are_ordered_and_consecutive(spark, chance):
    keys = [chance.choice([None, 50, chance.randrange(100)]) for _ in range(2000)]
    df = create_df_from_rows(
        spark, [(key,) for key in keys], build_schema(key=INT)
    ).repartition(5)
    sorted_keys = sorted(keys, key=lambda key: -1 if key is None else key)

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = with_row_number(df, ["key"], "number")

    assert values(numbered_df, "number", "key") == list(enumerate(sorted_keys, start=1))


def test_forward_asof_join_matches_next_event_across_any_gap(spark, chance):
    def random_timestamp():
        minutes = chance.choice([0, 59, 60, 61, 600, 10**6]) + chance.choice(
            [0, 0, 1 / 60e6]
        )
        return datetime(2023, 12, 31, 23) + timedelta(minutes=minutes)

    probes = [
        (chance.randrange(8), random_timestamp(), probe_id) for probe_id in range(300)
    ]
    events = [
        (chance.randrange(7), random_timestamp(), f"{chance.random()}")
        for _ in range(30)
    ]
    joined_df = join_asof_forward(
        create_df_from_rows(
            spark, probes, build_schema(key=INT, at=TIMESTAMP_NTZ, number=INT)
        ),
        create_df_from_rows(
            spark, events, build_schema(key=INT, at=TIMESTAMP_NTZ, name=STRING)
        ),
        key="key",
        time="at",
        payload="name",
    )

    def find_next_event_name(probe_key, probe_ts):
        candidates = [
            (ts, name)
            for key, ts, name in events
            if key == probe_key and ts >= probe_ts
        ]
        return min(candidates)[1] if candidates else None

    expected = [
        (probe_id, find_next_event_name(key, ts)) for key, ts, probe_id in probes
    ]
    assert values(joined_df.select("number", "next.name"), "number", "name") == expected


def test_connected_components_on_long_chains_stars_and_random_graphs(spark, chance):
    shuffled = chance.sample(range(1000, 1200), 200)
    edges = [(node, node + 1) for node in range(300)] + list(
        zip(shuffled, shuffled[1:])
    )
    edges += [(2100, leaf) for leaf in range(2000, 2050)] + [(9000, 9000)]
    edges += [
        (chance.randrange(3000, 3200), chance.randrange(3000, 3200)) for _ in range(120)
    ]
    components = defaultdict(set)
    for src, dst in edges:
        merged = components[src] | components[dst] | {src, dst}
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    ]

    roots_df = connected_components(
        create_df_from_rows(spark, edges, build_schema(one=INT, other=INT))
    )

    assert values(roots_df, "node", "root") == sorted(expected)


def test_gaps_are_filled_for_each_group(spark):
    totals_df = create_df_from_rows(
        spark, [("a", 2, 7), (None, 1, 8)], build_schema(g=STRING, slot=INT, n=INT)
    )
    filled_df = fill_gaps(totals_df, ["g"], "slot", lit([1, 2]))
    expected = [(None, 1, 8), (None, 2, None), ("a", 1, None), ("a", 2, 7)]
    assert values(filled_df, "g", "slot", "n") == expected


def test_flags_all_duplicate_keys_including_null(spark):
    keys = [("a",), ("A",), ("b",), ("b",), ("",), (None,), (None,)]
    df = create_df_from_rows(spark, keys, build_schema(key=STRING))
    flagged_df = flag_possible_duplicates(df, ["key"], "is")
    assert values(flagged_df.filter(col("is")), "key") == [None, None, "b", "b"]
