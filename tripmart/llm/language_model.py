"""Score documents with a hidden Markov language model trained on the corpus itself.

Every token seen in training has its own emission parameters, which split its smoothed unigram
probability across the states. Out-of-vocabulary tokens share one extra token type. With a single
state this reduces to the unigram model.

Emissions grow with the corpus, so they are kept in a table sharded like the vocabulary. In each
iteration the shards send every document block the emissions for its tokens and receive expected
counts. This shuffle data is several times the size of the corpus, so blocks are processed in a few
sequential waves, with only one wave's shuffle data on disk at a time. Each iteration overwrites the
previous iteration's tables.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tripmart.llm.batches import (
    Batches,
    derive_columns,
    chunk_ranges,
    map_batches,
    concat_ranges,
)
from tripmart.llm.documents import text_or_empty
from tripmart.llm.hmm import Chain, Hmm
from tripmart.llm.vocabulary import (
    SMOOTHING,
    Vocabulary,
    count_tokens,
    map_groups,
    decode_sequences,
    unpack,
)
from tripmart.operators.joins import union_all
from tripmart.scratch import ScratchTable, materialize
from tripmart.session import settings as session_settings

_TRAINING_TOKENS_PER_BATCH = 1 << 18

# Sentinel shard id under which initial-state and transition counts are aggregated.
_TRANSITIONS_SHARD = -1

# Columns stored with each shard's emissions so that distributing them needs no join.
_SHARD_COLUMNS = ("shard", "counts", "blocks", "slots")

# Each wave is materialized, so Spark can clean up its shuffle files.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class ModelSettings:
    """Training settings. ``alphabet`` and ``lexicon`` affect only partitioning, not the model."""

    states: int = 8
    iterations: int = 5
    alphabet: int = 1 << 15  # target number of token lookups per vocabulary shard
    lexicon: int = 1 << 18  # target number of distinct tokens per document block
    training_length: int = (
        256  # longer texts are split into multiple training sequences
    )
    seed: int = 0

    def __post_init__(self):
        if min(self.alphabet, self.lexicon) < 1:
            raise ValueError("alphabet and lexicon must be positive")


def score_documents(
    docs: DataFrame, held_out: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on all tokens of the rows that are not ``held_out``, then score every text in full.

    Returns, for each row, ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, and two log10 probabilities: ``base_score`` under the unigram model
    and ``score`` under the hidden Markov model.

    Null text is treated as empty and has only the end token. A null ``held_out`` is treated as
    false. Duplicate rows are each trained on and scored. With no training rows, all tokens are out
    of vocabulary and score 0.
    """
    held_out = coalesce(held_out, lit(False)).alias("held_out")
    texts = docs.select("doc_id", held_out, text_or_empty().alias("text"))
    with session_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        vocabulary = count_tokens(texts, settings.lexicon, settings.alphabet)
        return _scores(
            vocabulary, *train(vocabulary, settings), dict(texts.dtypes)["doc_id"]
        )


def train(vocabulary: Vocabulary, settings: ModelSettings) -> tuple[Chain, DataFrame]:
    """Run Baum-Welch. Return the chain and each shard's ``emitted`` counts by token and state."""
    spark = vocabulary.shards.sparkSession
    n_states = settings.states
    emission_table = ScratchTable(spark, "emitted")
    count_tables = {wave: ScratchTable(spark, "expected") for wave in vocabulary.waves}
    chain, emission_counts = Chain.slow(n_states), emission_table.store(
        _init_emission_counts(vocabulary, settings)
    )
    for _ in range(settings.iterations):
        counts = union_all(
            count_tables[wave].store(
                _expected_counts(
                    vocabulary.blocks_of(wave),
                    chain,
                    emissions,
                    settings.training_length,
                )
            )
            for wave, emissions in _emissions(
                vocabulary, chain, emission_counts
            ).items()
        )
        is_transition = col("shard") == _TRANSITIONS_SHARD
        emission_counts = emission_table.store(
            _aggregate_shard_counts(vocabulary, counts.where(~is_transition), n_states)
        )
        transition_counts = counts.where(is_transition).toArrow()
        if len(transition_counts):
            chain = Chain.estimated(
                _sum_emission_counts(transition_counts, n_states, 1 + n_states).astype(
                    float
                )
            )
    return chain, emission_counts


def _scores(
    vocabulary: Vocabulary, chain: Chain, emission_counts: DataFrame, id_type: str
) -> DataFrame:
    mass = vocabulary.mass
    train_tokens = vocabulary.tokens

    def score_block(block: pa.Table, block_emissions: pa.Table) -> list:
        block_emissions, (symbols, lengths) = block_emissions.sort_by(
            "shard"
        ), decode_sequences(block)
        counts = unpack(block_emissions["counts"], "<i8")
        starts = np.cumsum(lengths) - lengths
        base_score = np.add.reduceat(
            np.log10((counts + SMOOTHING) / mass)[symbols], starts
        )
        return [
            *[block[name][0].values for name in ("doc_id", "held_out", "n_tokens")],
            np.add.reduceat((counts > 0)[symbols], starts),
            np.full(len(lengths), train_tokens),
            base_score,
            base_score
            + _block_model(chain, block_emissions).log10_likelihoods(symbols, lengths),
        ]

    schema = (
        f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, "
        "train_tokens long, base_score double, score double"
    )
    scores = [
        map_groups(
            "block",
            [vocabulary.blocks_of(wave), emissions.drop("slots")],
            score_block,
            schema,
        )
        for wave, emissions in _emissions(vocabulary, chain, emission_counts).items()
    ]
    return union_all(materialize(wave_scores, "scores") for wave_scores in scores)


def _init_emission_counts(vocabulary: Vocabulary, settings: ModelSettings) -> DataFrame:
    """Initialize gamma-distributed emission counts that depend only on the token and the seed."""
    salts = np.random.PCG64(settings.seed).random_raw(2 * settings.states)

    def sample_counts(hashes: bytes) -> bytes:
        bits = pd.util.hash_array(
            (np.frombuffer(hashes, "<u8")[:, None] ^ salts).ravel()
        )
        return (
            (-np.log((bits + 0.5) / 2.0**64))
            .reshape(-1, 2)
            .sum(axis=1)
            .astype("<f4")
            .tobytes()
        )

    def sample_batch_counts(column: pa.Array) -> list:
        return [[sample_counts(hashes) for hashes in column.to_pylist()]]

    return derive_columns(
        vocabulary.shards.select(*_SHARD_COLUMNS, "hashes"),
        "hashes",
        sample_batch_counts,
        "emitted binary",
    )


def _emissions(
    vocabulary: Vocabulary, chain: Chain, emission_counts: DataFrame
) -> dict[range, DataFrame]:
    """Return each wave's emissions by block and shard: the tokens' ``slots``, training ``counts``
    and ``lifts`` (per-state multipliers of their unigram probabilities)."""
    mass = vocabulary.mass

    def decode_shards(
        batches: Batches,
    ) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
        for batch in batches:
            for row in range(len(batch)):
                (shard,) = batch.slice(row, 1).to_pylist()
                shares = chain.state_shares(np.frombuffer(shard["emitted"], "<f4"))
                yield shard, np.frombuffer(shard["counts"], "<i8"), shares

    def compute_state_masses(batches: Batches) -> Iterator[list]:
        for _, counts, shares in decode_shards(batches):
            known_mass = np.where(counts > 0, counts + SMOOTHING, 0) @ shares
            yield [np.arange(len(known_mass)), known_mass]

    shard_counts = emission_counts.select("counts", "emitted")
    masses = map_batches(shard_counts, compute_state_masses, "state long, mass double")
    state_totals = SMOOTHING * chain.usage
    for state, known_mass in masses.groupBy("state").sum("mass").collect():
        state_totals[state] += known_mass

    def build_wave_emissions(wave: range) -> DataFrame:
        def split_by_block(batches: Batches) -> Iterator[list]:
            for shard, counts, shares in decode_shards(batches):
                token_stats = counts, (shares * mass / state_totals).astype("<f4")
                block_slots = zip(shard["blocks"], shard["slots"])
                slots = {
                    block: indices for block, indices in block_slots if block in wave
                }
                packed_stats = [
                    [
                        stat.take(np.frombuffer(indices, "<i4"), 0).tobytes()
                        for indices in slots.values()
                    ]
                    for stat in token_stats
                ]
                yield [
                    list(slots),
                    [shard["shard"]] * len(slots),
                    list(slots.values()),
                    *packed_stats,
                ]

        schema = "block long, shard int, slots binary, counts binary, lifts binary"
        return map_batches(emission_counts, split_by_block, schema)

    return {wave: build_wave_emissions(wave) for wave in vocabulary.waves}


def _block_model(chain: Chain, block_emissions: pa.Table) -> Hmm:
    """Build the HMM for one block's symbols, with likelihoods relative to the unigram model."""
    lifts = unpack(block_emissions["lifts"], "<f4").reshape(-1, len(chain.initial))
    return Hmm(chain.initial, chain.transition, lifts)


def _expected_counts(
    blocks: DataFrame, chain: Chain, emissions: DataFrame, training_length: int
) -> DataFrame:
    """Run the E-step on ``blocks``, returning trained ``slots`` and ``emitted`` counts by shard."""
    n_states = len(chain.initial)

    def compute_block_counts(block: pa.Table, block_emissions: pa.Table) -> list:
        block_emissions, (symbols, lengths) = block_emissions.sort_by(
            "shard"
        ), decode_sequences(block)
        is_training = ~block["held_out"][0].values.to_numpy(zero_copy_only=False)
        symbols = symbols[np.repeat(is_training, lengths)]
        lengths = _split_sequence_lengths(lengths[is_training], training_length)
        model = _block_model(chain, block_emissions)
        offsets = np.append(0, np.cumsum(lengths))
        counts = np.zeros((len(model.emission) + 1 + n_states, n_states))
        for start, end in chunk_ranges(lengths, _TRAINING_TOKENS_PER_BATCH):
            batch = symbols[offsets[start] : offsets[end]]
            counts += model.expected_counts(batch, lengths[start:end])
        slots = block_emissions["slots"].to_pylist()
        counts_by_shard = np.split(
            counts.astype("<f4"), np.cumsum([len(indices) // 4 for indices in slots])
        )
        return [
            [*block_emissions["shard"].to_pylist(), _TRANSITIONS_SHARD],
            [*slots, np.arange(1 + n_states, dtype="<i4").tobytes()],
            [shard_counts.tobytes() for shard_counts in counts_by_shard],
        ]

    def merge_counts(partials: pa.Table) -> list:
        sums = _sum_emission_counts(partials, n_states)
        slots = np.flatnonzero(sums.any(axis=1)).astype("<i4")
        return [
            partials["shard"][:1],
            [slots.tobytes()],
            [sums.take(slots, 0).tobytes()],
        ]

    schema = "shard int, slots binary, emitted binary"
    block_counts = map_groups(
        "block", [blocks, emissions.drop("counts")], compute_block_counts, schema
    )
    return map_groups("shard", [block_counts], merge_counts, schema)


def _aggregate_shard_counts(
    vocabulary: Vocabulary, counts: DataFrame, n_states: int
) -> DataFrame:
    """Return each shard with its expected ``counts`` summed over all waves."""

    def merge_counts(shard: pa.Table, partials: pa.Table) -> list:
        sums = _sum_emission_counts(
            partials, n_states, len(unpack(shard["counts"], "<i8"))
        )
        return [*shard.select(_SHARD_COLUMNS).columns, [sums.tobytes()]]

    schema = "shard int, counts binary, blocks array<long>, slots array<binary>, emitted binary"
    return map_groups(
        "shard",
        [vocabulary.shards.select(*_SHARD_COLUMNS), counts],
        merge_counts,
        schema,
    )


def _sum_emission_counts(
    partials: pa.Table, n_states: int, min_slots: int = 0
) -> np.ndarray:
    """Sum partial ``emitted`` counts by slot and state, returning at least ``min_slots`` rows."""
    slots = unpack(partials["slots"], "<i4").astype(np.intp)
    counts = unpack(partials["emitted"], "<f4")
    sums = [
        np.bincount(slots, state_counts, min_slots)
        for state_counts in counts.reshape(-1, n_states).T
    ]
    return np.column_stack(sums).astype("<f4")


def _split_sequence_lengths(lengths: np.ndarray, max_length: int) -> np.ndarray:
    """Return the chunk lengths after splitting sequences into chunks of at most ``max_length``."""
    n_chunks = -(-lengths // max_length)
    return np.minimum(
        np.repeat(lengths, n_chunks) - max_length * concat_ranges(0, n_chunks),
        max_length,
    )
