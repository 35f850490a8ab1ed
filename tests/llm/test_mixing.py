from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    get_physical_plan,
    create_stored_df,
)
from tripmart.llm import mixing, queries

SOURCES_SCHEMA = "source string, source_size long, weight double"
DOCS_SCHEMA = "doc_id long, text string, source string"


def test_word_count_splits_on_ascii_whitespace_only(spark):
    word_counts = (
        create_stored_df(spark, enumerate(EDGE_CASE_TEXTS))
        .orderBy("doc_id")
        .select(mixing.word_count())
    )
    assert [count for (count,) in word_counts.collect()] == [0, 0, 0, 1, 3, 2, 20_000]


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a10", "a9", "～", "\U0001f600", None]
    sources = create_stored_df(
        spark, [(name,) for name in names[::-1]], "source string"
    )
    assert row_multiset(
        mixing.assign_round_robin_weights(sources, [3, 1, 2])
    ) == row_multiset(zip(names, [3, 1, 2, 3, 1, 2, 3]))


@pytest.mark.parametrize(
    ("share", "targets"),
    [
        (0.01, {"a": 5, "b": 10 / 6, None: 10 / 3, "empty": 0, "unwanted": 0}),
        (0.55, {"a": 20, "b": 330, None: 200, "empty": 0, "unwanted": 0}),
        (5.0, {"a": 20, "b": 1600, None: 200, "empty": 0, "unwanted": 0}),
    ],
)
def test_excess_is_redistributed_until_no_source_exceeds_max_rate(
    spark, share, targets
):
    rows = [("a", 10, 3.0), ("b", 800, 1.0), (None, 100, 2.0)]
    rows += [("empty", 0, 3.0), ("unwanted", 90, None)]
    rates = mixing.repetition_rates(
        create_stored_df(spark, rows, SOURCES_SCHEMA), share, max_rate=2
    )
    assert dict(rates.select("source", "target").collect()) == pytest.approx(targets)


def test_copy_counts_use_reproducible_stochastic_rounding(spark):
    rate_by_source = {"thin": 0.25, "thick": 1.5, None: 2.0}
    rates = create_stored_df(
        spark, rate_by_source.items(), "source string, rate double"
    )
    sources = [*rate_by_source, "unlisted"]
    docs = create_stored_df(
        spark, [(n, "w", sources[n % 4]) for n in range(8000)], DOCS_SCHEMA
    )
    mixed = mixing.mix(docs, rates)
    rows = mixed.collect()
    for source, count in Counter(row.source for row in rows).items():
        assert count == pytest.approx(2000 * rate_by_source[source], abs=80)
    assert all(row["copy"] < rate_by_source[row.source] for row in rows) and len(
        set(rows)
    ) == len(rows)
    assert row_multiset(mixing.mix(docs.repartition(5), rates)) == row_multiset(rows)
    assert row_multiset(mixing.mix(docs, rates, seed=1)) != row_multiset(rows)
    assert "Exchange hashpartitioning" not in get_physical_plan(mixed)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, "a b", None, "x", 7),
        *[(1, "a", "s", "x", 7)] * 2,
        (2, None, "t", "x", 7),
    ]
    docs = create_stored_df(spark, rows, f"{DOCS_SCHEMA}, rate string, copy int")
    sources = mixing.source_sizes(docs, mixing.word_count()).withColumn(
        "weight", lit(1)
    )
    mixed = mixing.mix(docs, mixing.repetition_rates(sources, 2, 2))
    assert row_multiset(mixed) == row_multiset(
        (*row[:4], copy) for row in rows[:3] for copy in (0, 1)
    )


def test_empty_table(spark):
    docs = create_stored_df(spark, [], DOCS_SCHEMA)
    assert (
        mixing.mix(docs, queries.mix_rates(docs, mixing.word_count())).collect() == []
    )


def test_sample_source_sizes_are_within_tolerance_of_targets(spark, large_sample_dir):
    mix = queries.source_mix(spark, large_sample_dir).toArrow().to_pandas()
    sources = mix.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "first"}
    )
    assert (mix["taken"] <= 2 * mix["size"]).all()
    assert sources["target"].sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (sources["taken"] / sources["target"]).between(0.8, 1.2).all()
