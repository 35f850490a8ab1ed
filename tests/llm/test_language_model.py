import itertools
import random
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, create_stored_df
from tests.support.compare import assert_same_table
from tests.support.rows import list_parquet_files
from tripmart import scratch
from tripmart.llm import queries
from tripmart.llm.hmm import Hmm
from tripmart.llm.language_model import ModelSettings, score_documents
from tripmart.llm.vocabulary import count_tokens
from tripmart.sql_text import load_sql

SEQUENCES = [[2], [0, 1, 1, 3, 2], [3, 0, 0], [1, 2, 0]]
FLAT_SEQUENCES = np.concatenate(SEQUENCES), np.array(
    [len(sequence) for sequence in SEQUENCES]
)
RNG = np.random.default_rng(1)
MODEL = Hmm(
    RNG.dirichlet([1] * 3), RNG.dirichlet([1] * 3, 3), RNG.dirichlet([1] * 4, 3).T
)
SPLIT_SCHEMA = "doc_id long, text string, held_out boolean"


def path_probabilities(symbols):
    return {
        path: MODEL.initial[path[0]]
        * np.prod(
            [MODEL.transition[state_pair] for state_pair in itertools.pairwise(path)]
        )
        * MODEL.emission[symbols, path].prod()
        for path in itertools.product(range(3), repeat=len(symbols))
    }


def test_likelihood_equals_sum_over_all_paths():
    expected = [
        np.log10(sum(path_probabilities(symbols).values())) for symbols in SEQUENCES
    ]
    np.testing.assert_allclose(MODEL.log10_likelihoods(*FLAT_SEQUENCES), expected)


def test_expected_counts_match_path_enumeration():
    expected = np.zeros((4 + 1 + 3, 3))
    for symbols in SEQUENCES:
        paths = path_probabilities(symbols)
        for path, probability in paths.items():
            event_indices = [*symbols, 4, *[5 + state for state in path[:-1]]]
            np.add.at(
                expected,
                (event_indices, path + path),
                probability / sum(paths.values()),
            )
    np.testing.assert_allclose(
        MODEL.expected_counts(*FLAT_SEQUENCES), expected, rtol=1e-4
    )


def test_long_sequence_does_not_underflow():
    score = MODEL.log10_likelihoods(np.arange(20_000) % 4, np.array([20_000]))[0]
    assert -40_000 < score < -10_000


@pytest.mark.parametrize(("alphabet", "lexicon"), [(5, 40), (5000, 5000)])
def test_unigram_baseline_matches_sql_and_single_state_hmm(spark, alphabet, lexicon):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "x" * 99,
        " ONE\tone ",
        *[generate_text(n, 30) for n in range(30)],
    ]
    docs = create_stored_df(
        spark, [(n, text, n % 4 == 0) for n, text in enumerate(texts)], SPLIT_SCHEMA
    )
    settings = ModelSettings(states=1, iterations=1, alphabet=alphabet, lexicon=lexicon)
    scores = score_documents(docs, col("held_out"), settings).toArrow()
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        expected = pa.table(connection.sql(load_sql("unigram_scores")))
    assert_same_table(scores.drop_columns("score"), expected)
    np.testing.assert_allclose(scores["score"], scores["base_score"])


def test_hmm_learns_word_order(spark):
    def generate_words_by_topic(seed):
        rng = random.Random(seed)
        topics = rng.sample("xyz", 3)
        return [topic + rng.choice("abcd") for topic in topics for _ in range(30)]

    shuffled_words = random.Random(0).sample(generate_words_by_topic(-1), 90)
    rows = [(n, " ".join(generate_words_by_topic(n)), False) for n in range(60)]
    rows += [
        (-1, " ".join(generate_words_by_topic(-1)), True),
        (-2, " ".join(shuffled_words), True),
    ]
    scores = score_documents(
        create_stored_df(spark, rows, SPLIT_SCHEMA), col("held_out")
    ).filter("held_out")
    shuffled_doc, ordered_doc = scores.orderBy("doc_id").collect()
    assert ordered_doc.base_score == pytest.approx(shuffled_doc.base_score)
    assert ordered_doc.score - 20 > ordered_doc.base_score > shuffled_doc.score


def test_rare_tokens_distinguish_states_regardless_of_vocabulary_partitioning(spark):
    rng = random.Random(0)
    texts = [
        " ".join(topic + rng.choice("abcd") for _ in range(40)) for topic in "xy" * 20
    ]
    rows = [(n, text, False) for n, text in enumerate([*texts, "the " * 999])]
    rows += [(-1, "xa xb " * 10 + "ya yb " * 10, True), (-2, "xa ya xb yb " * 10, True)]
    docs = create_stored_df(spark, rows, SPLIT_SCHEMA)

    def compute_scores(**overrides):
        scored = score_documents(
            docs, col("held_out"), ModelSettings(iterations=2, **overrides)
        )
        return [row.score for row in sorted(scored.collect())]

    interleaved_score, ordered_score, *_ = partitioned_scores = compute_scores(
        alphabet=1, lexicon=20
    )
    assert ordered_score > interleaved_score + 5
    np.testing.assert_allclose(partitioned_scores, compute_scores(), rtol=1e-4)


def test_disk_usage_does_not_grow_with_iterations(spark, tmp_path, monkeypatch):
    docs = create_stored_df(
        spark, [(n, " ".join(f"w{n}x{k}" for k in range(100))) for n in range(50)]
    )

    def measure_disk_usage(iterations):
        scratch_dir = str(tmp_path / str(iterations))
        monkeypatch.setattr(scratch, "shared_folder", lambda _: scratch_dir)
        score_documents(
            docs, lit(False), ModelSettings(iterations=iterations)
        ).collect()
        return sum(file.stat().st_size for file in list_parquet_files(scratch_dir))

    assert measure_disk_usage(3) < 1.1 * measure_disk_usage(1)


def test_vocabulary_blocks_are_assigned_once_and_balanced_across_waves(spark):
    docs = create_stored_df(
        spark, [(n, generate_text(n, 200), False) for n in range(20)], SPLIT_SCHEMA
    )
    vocabulary = count_tokens(docs, block_types=20, shard_types=1000)
    blocks_by_wave = [
        [row.block for row in vocabulary.blocks_of(w).collect()]
        for w in vocabulary.waves
    ]
    blocks = sorted(row.block for row in vocabulary.blocks.collect())
    assert sorted(itertools.chain(*blocks_by_wave)) == blocks
    assert max(map(len, blocks_by_wave)) <= len(blocks) / 3


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    rows = [(None, "a b", 9, "x"), (1, "a", 9, "x"), (1, "a", 9, "x")]
    docs = create_stored_df(
        spark, rows, "doc_id long, text string, row long, score string"
    )
    scores = score_documents(
        docs, col("doc_id") < 0, ModelSettings(iterations=1)
    ).collect()
    assert sorted(row[1:5] for row in scores) == [(False, 2, 2, 7)] * 2 + [
        (False, 3, 3, 7)
    ]


@pytest.mark.parametrize("rows", [[], [(1, "a b")]])
def test_empty_training_set(spark, rows):
    scores = score_documents(
        create_stored_df(spark, rows), lit(True), ModelSettings(iterations=1)
    )
    assert [row[2:] for row in scores.collect()] == [
        pytest.approx((3, 0, 0, 0, 0))
    ] * len(rows)


def test_hmm_outperforms_unigram_baseline_on_held_out_samples(spark, sample_dir):
    scores = queries.hmm_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 10 == 0) for row in scores
    )
    held_out = [row for row in scores if row.held_out]
    assert sum(row.score for row in held_out) > 0.99 * sum(
        row.base_score for row in held_out
    )
