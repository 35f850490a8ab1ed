"""Count the tokens in a corpus and dictionary-encode its documents.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Documents are
stored in blocks, each with its own token dictionary. The vocabulary is sharded, and each shard
tracks the blocks that use its tokens. A per-token value is therefore shuffled once per block,
regardless of the token's frequency, and no task has to hold the entire vocabulary.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.llm.batches import slice_batches, map_batches, run_starts
from tripmart.scratch import materialize

# Words are never empty, so the empty string is a safe end-of-text marker.
END_TOKEN = ""
SMOOTHING = 0.1

_TEXT_BYTES_PER_TYPE = 32
_SHARDS_PER_PARTITION = 4
_NUM_PASSES = 4


@dataclass(frozen=True)
class Vocabulary:
    """Sharded token counts and encoded blocks, with local token IDs ordered by shard and slot list."""

    blocks: DataFrame  # block, symbols; per document: doc_id, held_out, n_tokens
    shards: DataFrame  # shard; per slot: counts, hashes; per referencing block: blocks, slots
    waves: list[
        range
    ]  # a few block ID ranges, each with roughly the same number of blocks
    tokens: int
    types: int

    @property
    def mass(self) -> float:
        """The sum of all smoothed counts, including one extra type for unknown tokens."""
        return self.tokens + SMOOTHING * (self.types + 1)

    def blocks_of(self, block_range: range) -> DataFrame:
        return self.blocks.where(
            col("block").between(block_range.start, block_range.stop - 1)
        )


def count_tokens(texts: DataFrame, block_types: int, shard_types: int) -> Vocabulary:
    """Encode every non-null ``text`` and count tokens in the rows that are not ``held_out``."""
    blocks = _build_blocks(texts, block_types * _TEXT_BYTES_PER_TYPE)
    n_entries = blocks.agg(F.sum("n_types")).first()[0] or 1
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = min(
        math.ceil(n_entries / shard_types), _SHARDS_PER_PARTITION * n_partitions
    )
    shards = _build_shards(blocks, n_shards)
    n_tokens, n_types = shards.agg(F.sum("n_tokens"), F.sum("n_types")).first()
    block_ranges = _split_block_ranges(
        blocks, min(math.ceil(n_entries / block_types), _NUM_PASSES)
    )
    blocks = blocks.drop("types", "counts", "n_types")
    return Vocabulary(blocks, shards, block_ranges, n_tokens or 0, n_types or 0)


def decode_sequences(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's concatenated token IDs and the length of each document."""
    lengths = block["n_tokens"][0].values.to_numpy()
    data = pa.decompress(
        block["symbols"][0].as_buffer(), 4 * int(lengths.sum()), "zstd"
    )
    return np.frombuffer(data, "<i4"), lengths


def unpack(values: pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Concatenate binary values and decode them as an array of ``dtype``."""
    return np.frombuffer(b"".join(values.to_pylist()), dtype)


def map_groups(
    key: str, dfs: list[DataFrame], func: Callable[..., Iterable], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` on one or two DataFrames, where ``func`` returns a list of columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_func(*groups: pa.Table) -> pa.Table:
        return pa.table(list(func(*groups)), schema=arrow_schema)

    first, *others = (df.groupBy(key) for df in dfs)
    if others:
        return first.cogroup(*others).applyInArrow(
            lambda left, right: apply_func(left, right), schema
        )
    return first.applyInArrow(lambda group: apply_func(group), schema)


def _build_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    def encode(batches):
        for batch in slice_batches(batches, "text", block_bytes):
            tokens, offsets = _tokenize(batch["text"])
            tokens = tokens.dictionary_encode()
            lengths = np.diff(offsets)
            order = np.argsort(_hash_tokens(tokens.dictionary))
            token_ids = np.argsort(order).astype("<i4")[tokens.indices.to_numpy()]
            train_mask = np.repeat(
                ~batch["held_out"].to_numpy(zero_copy_only=False), lengths
            )
            counts = np.bincount(token_ids[train_mask], minlength=len(order))
            doc_columns = [batch["doc_id"], batch["held_out"], pa.array(lengths)]
            vocab_columns = [tokens.dictionary.take(order), pa.array(counts)]
            list_columns = [
                pa.ListArray.from_arrays([0, len(a)], a)
                for a in doc_columns + vocab_columns
            ]
            yield [
                *list_columns,
                [len(order)],
                [pa.compress(token_ids.tobytes(), "zstd", asbytes=True)],
            ]

    schema = (
        f"doc_id array<{dict(texts.dtypes)['doc_id']}>, held_out array<boolean>, "
        "n_tokens array<long>, types array<string>, counts array<long>, n_types int, symbols binary"
    )
    blocks = map_batches(texts, encode, schema)
    return materialize(
        blocks.withColumn("block", monotonically_increasing_id()), "blocks"
    )


def _split_block_ranges(blocks: DataFrame, n_ranges: int) -> list[range]:
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    quantiles = (
        blocks.approxQuantile("block", probabilities, 0.001) if probabilities else []
    )
    bounds = sorted({0, *[int(quantile) + 1 for quantile in quantiles], 1 << 63})
    return [range(*pair) for pair in pairwise(bounds)]


def _build_shards(blocks: DataFrame, n_shards: int) -> DataFrame:
    def split_by_shard(batches):
        for batch in batches:
            for block, types, counts in zip(*batch.columns):
                # Each shard covers a hash range, and a block's tokens are already sorted by hash.
                shard = ((_hash_tokens(types.values) >> 32) * n_shards >> 32).astype(
                    np.int32
                )
                starts = run_starts(shard)
                offsets = np.append(starts, len(shard))
                list_columns = [
                    pa.ListArray.from_arrays(offsets, a.values) for a in (types, counts)
                ]
                yield [
                    shard[starts],
                    np.full(len(starts), block.as_py()),
                    *list_columns,
                ]

    def merge_counts(partials: pa.Table) -> list:
        types = pc.list_flatten(partials["types"]).combine_chunks().dictionary_encode()
        slots = types.indices.to_numpy().astype("<i4")
        counts = np.bincount(
            slots, pc.list_flatten(partials["counts"]).to_numpy()
        ).astype("<i8")
        ends = np.cumsum(pc.list_value_length(partials["types"]).to_numpy())
        return [
            partials["shard"][:1],
            [counts.tobytes()],
            [_hash_tokens(types.dictionary).astype("<u8").tobytes()],
            [partials["block"].to_pylist()],
            [[block_slots.tobytes() for block_slots in np.split(slots, ends[:-1])]],
            [int(counts.sum())],
            [int(np.count_nonzero(counts))],
        ]

    partial_schema = "shard int, block long, types array<string>, counts array<long>"
    partials = map_batches(
        blocks.select("block", "types", "counts"), split_by_shard, partial_schema
    )
    schema = (
        "shard int, counts binary, hashes binary, blocks array<long>, slots array<binary>, "
        "n_tokens long, n_types long"
    )
    return materialize(map_groups("shard", [partials], merge_counts, schema), "tokens")


def _hash_tokens(tokens: pa.Array) -> np.ndarray:
    return pd.util.hash_array(tokens.to_numpy(zero_copy_only=False), categorize=False)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of tokens and the offsets that delimit each text."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    # Append a space so that splitting yields the end token. Empty text already yields that token.
    terminated = pc.binary_join_element_wise(
        trimmed, END_TOKEN, pc.if_else(pc.equal(trimmed, ""), "", " ")
    )
    tokens = pc.ascii_split_whitespace(terminated)
    return tokens.values, tokens.offsets.to_numpy().astype(np.int64)
