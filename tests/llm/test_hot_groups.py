"""Data skew tests: one hot key holds half the rows and there are too many keys to broadcast."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, length, lit, replace, spark_partition_id, when

from tests.llm.corpus import row_multiset, generate_text, create_stored_df
from tripmart.llm.chat import format_conversations, digest_conversations
from tripmart.llm.decontamination import mark_contaminated
from tripmart.llm.documents import (
    keep_documents,
    document_key_columns,
    exclude_documents,
)
from tripmart.llm.exact_dedup import mark_exact_duplicates
from tripmart.llm.mixing import mix
from tripmart.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tripmart.llm.substring_dedup import remove_duplicate_substrings
from tripmart.scratch import materialize
from tripmart.session import settings

HOT_GROUP_SIZE = 480
HOT = range(0, HOT_GROUP_SIZE, 2)
UNIQUE = range(1, HOT_GROUP_SIZE, 2)


@pytest.fixture
def docs(spark, large_lookups):
    doc_id = col("id")
    text = when(doc_id % 2 == 0, "hot").otherwise(doc_id.cast("string"))
    df = spark.range(HOT_GROUP_SIZE, numPartitions=12).select(doc_id, text, text)
    with settings(spark, {"spark.sql.files.minPartitionNum": "24"}):
        yield materialize(df.toDF("doc_id", "text", "source"), "test")


def collect_and_assert_no_skew(df, *columns):
    """Collect ``doc_id`` and ``columns``, asserting no partition has over half the hot group."""
    rows = df.select("doc_id", *columns, spark_partition_id()).collect()
    hot_rows_per_partition = Counter(row[-1] for row in rows if row.doc_id in HOT)
    assert max(hot_rows_per_partition.values()) <= hot_rows_per_partition.total() / 2
    return row_multiset(row[:-1] for row in rows)


def test_exact_dedup_with_hot_text(docs):
    expected = [(n, HOT[-1], len(HOT)) for n in HOT] + [(n, n, 1) for n in UNIQUE]
    assert collect_and_assert_no_skew(
        mark_exact_duplicates(docs), "keep_id", "group_size"
    ) == row_multiset(expected)


def test_near_dedup_with_hot_fingerprint(docs):
    expected = [(n, 0) for n in HOT] + [(n, n) for n in UNIQUE]
    assert collect_and_assert_no_skew(
        find_near_duplicates(docs), "component_id"
    ) == row_multiset(expected)
    assert row_multiset(drop_near_duplicates(docs).select("doc_id")) == row_multiset(
        zip([0, *UNIQUE])
    )


def test_mixing_with_hot_source(spark, docs):
    rates = create_stored_df(
        spark, [("hot", 2.0), ("1", 1.0)], "source string, rate double"
    )
    expected = [(n, copy) for n in HOT for copy in (0, 1)] + [(1, 0)]
    assert collect_and_assert_no_skew(mix(docs, rates), "copy") == row_multiset(
        expected
    )


def test_document_filters_with_hot_document_key(docs):
    skewed_docs = docs.withColumn("doc_id", col("doc_id") * (col("doc_id") % 2))
    unique_keys = skewed_docs.filter("doc_id > 0").select(*document_key_columns())
    assert collect_and_assert_no_skew(
        exclude_documents(skewed_docs, unique_keys), "source"
    ) == {(0, "hot"): len(HOT)}
    assert row_multiset(
        keep_documents(skewed_docs, unique_keys).select("doc_id")
    ) == row_multiset(zip(UNIQUE))


def test_decontamination_with_hot_benchmark_item(spark, docs):
    benchmark = create_stored_df(
        spark, [(7, "hot"), (8, generate_text(0, 30))], "item_id long, text string"
    )
    expected = [(n, 7) for n in HOT] + [(n, None) for n in UNIQUE]
    assert collect_and_assert_no_skew(
        mark_contaminated(docs, benchmark), "item_id"
    ) == row_multiset(expected)


def test_chat_formatting_with_hot_conversation(docs):
    conv_id = col("doc_id") * (col("doc_id") % 2)
    turns = docs.select(conv_id, "doc_id", lit("user"), "text")
    formatted = format_conversations(turns.toDF("conv_id", "turn", "role", "text"), 16)
    expected = [(0, len(HOT))] + [(n, 1) for n in UNIQUE]
    assert row_multiset(
        digest_conversations(formatted).select("conv_id", "n_turns")
    ) == row_multiset(expected)


def test_substring_dedup_with_hot_passage(docs):
    passage = generate_text(0, 40)
    skewed_docs = docs.withColumn("text", replace("text", lit("hot"), lit(passage)))
    expected = [(n, len(passage)) for n in HOT[1:]] + [(n, 0) for n in [0, *UNIQUE]]
    n_removed = col("n_bytes") - length("kept")
    assert row_multiset(
        remove_duplicate_substrings(skewed_docs, max_shard=50).select(
            "doc_id", n_removed
        )
    ) == row_multiset(expected)
