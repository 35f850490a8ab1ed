from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    get_physical_plan,
    generate_text,
    create_stored_df,
)
from tests.support.compare import assert_same_table, run_sql
from tripmart import scratch, session
from tripmart.llm import golomb, queries
from tripmart.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tripmart.llm.exchange import exchange_hashes, sender_column
from tripmart.sql_text import load_sql

TEXTS = [
    *EDGE_CASE_TEXTS,
    "One",
    "one ",
    *["hot"] * 40,
    *[generate_text(n % 45, 8) for n in range(60)],
]
TEXTS += EDGE_CASE_TEXTS
ROWS = [
    *enumerate(TEXTS),
    (None, "hot"),
    (None, "lone"),
    (500, "twin"),
    (500, "twin"),
    (500, "x"),
]


def expected_duplicate_groups():
    groups = {}
    for doc_id, text in ROWS:
        groups.setdefault(text or "", []).append(doc_id)
    return {
        text: (max(set(ids) - {None}, default=None), len(ids))
        for text, ids in groups.items()
    }


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**62) | st.integers(0, 9), min_size=1))
def test_golomb_round_trip(values):
    sorted_values = np.array(sorted(values))
    assert (
        golomb.decode(golomb.encode(sorted_values), len(values)).tolist()
        == sorted_values.tolist()
    )


def test_golomb_overhead_is_under_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(10_000 << 12, size=10_000))
    assert len(golomb.encode(values)) * 8 < 10_000 * (12 + 2)


def test_hash_exchange_has_no_false_negatives_and_few_false_positives(spark):
    distinct_hashes = (
        np.random.default_rng(0).integers(-(2**63), 2**63, size=3000).tolist()
    )
    duplicate_hashes = distinct_hashes[:20]
    df = create_stored_df(
        spark,
        [
            (value,)
            for value in [distinct_hashes[0], *distinct_hashes, *duplicate_hashes]
        ],
        "hash long",
    )
    df = df.select(sender_column(), "hash")
    result = exchange_hashes(df, lambda batch: [batch["hash"].to_numpy()], 3000)
    for sender_id, sender_rows in df.toArrow().to_pandas().groupby("sender"):
        hashes = sender_rows["hash"].to_numpy()
        is_candidate = result.suspect(sender_id, hashes)
        is_duplicate = np.isin(hashes, duplicate_hashes)
        assert (
            is_candidate[is_duplicate].all()
            and is_candidate[~is_duplicate].mean() < 0.02
        )
        assert result.suspect(99, hashes).all()
        assert (result.suspect(99, hashes, search=True) == is_candidate).all()


@pytest.mark.parametrize("spare_bits", [10, 0])
def test_marked_duplicates_match_brute_force_despite_fingerprint_collisions(
    spark, spare_bits
):
    groups = expected_duplicate_groups()
    expected = [
        (
            doc_id,
            *groups[text],
            doc_id == groups[text][0],
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in [(doc_id, text or "") for doc_id, text in ROWS]
    ]
    assert row_multiset(
        mark_exact_duplicates(create_stored_df(spark, ROWS), spare_bits)
    ) == row_multiset(expected)


def test_keeps_one_row_per_text_when_input_partitioning_changes(spark):
    schema = "doc_id long, text string, doc string, suspect int, sender int"
    docs = create_stored_df(spark, [(*row, "x", 1, None) for row in ROWS], schema)
    deduplicated = drop_exact_duplicates(docs)
    expected = row_multiset(
        (doc_id, text, "x", 1, None)
        for text, (doc_id, _) in expected_duplicate_groups().items()
    )
    assert row_multiset(deduplicated.fillna("")) == expected
    with session.settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert row_multiset(deduplicated.fillna("")) == expected
    assert deduplicated.dtypes == docs.dtypes
    assert "Join" not in get_physical_plan(deduplicated)


def test_falls_back_to_full_shuffle_when_only_spark_can_read_shared_folder(
    spark, tmp_path
):
    docs = create_stored_df(spark, [(1, "a"), (2, "a"), (3, "b")]).withColumn(
        "tags", expr("map(1, 2)")
    )
    viewfs_conf = {"fs.viewfs.mounttable.shared.link./work": tmp_path.as_uri()}
    with session.settings(spark, viewfs_conf), pytest.MonkeyPatch.context() as patch:
        patch.setattr(scratch, "shared_folder", lambda _: "viewfs://shared/work")
        with pytest.warns(UserWarning, match="all rows will be shuffled"):
            deduplicated = drop_exact_duplicates(docs)
    assert sorted(deduplicated.collect()) == [(2, "a", {1: 2}), (3, "b", {1: 2})]


def test_empty_table(spark):
    docs = create_stored_df(spark, [])
    assert (
        mark_exact_duplicates(docs).collect()
        == drop_exact_duplicates(docs).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(load_sql("exact_copies"), sample_dir)
    assert_same_table(queries.exact_copies(spark, sample_dir), expected)
