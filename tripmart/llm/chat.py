"""Format conversations as training text with a loss mask, and parse them back.

Turns are ordered by ``turn`` with nulls last, then by role and text. A null role or text is treated
as empty, duplicate rows are kept as separate turns, and rows with a null ``conv_id`` form one
conversation. Other columns are ignored. Empty input produces an empty result.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, floor, lit

from tripmart.llm.batches import Batches, slice_batches, map_batches
from tripmart.llm.chat_grammar import Turn, parse, render, unescape
from tripmart.llm.documents import text_or_empty
from tripmart.operators.joins import Lookup
from tripmart.scratch import materialize

_ROWS_PER_BATCH = 256
_FORMATTED_SCHEMA = (
    "part struct<section: long, lot: int>, text string, "
    "loss_spans array<struct<start: long, end: long>>, n_turns long, n_escaped long"
)
_DIGESTS_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_conversations(turns_df: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each conversation becomes one row with its ``text`` and the ``loss_spans`` of assistant turns.
    Conversations with more than ``turns_per_part`` turns are split across tasks into multiple rows,
    with ``whole`` set to false and ``part`` giving their order.
    """
    turns_df = turns_df.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    counts_df = turns_df.groupBy("conv_id").count()
    counts_df = materialize(
        counts_df.filter(col("count") > turns_per_part), "long_conversations"
    )
    long_conversations = Lookup(counts_df, ["conv_id"], uses="count")

    def render_parts(batches: Batches) -> Iterator[tuple]:
        for (conv_id, section), rows in groupby(
            _iter_rows(batches), itemgetter("conv_id", "section")
        ):
            turns = (Turn(row["role"], row["text"]) for row in rows)
            for chunk_index, chunk in enumerate(_chunked(turns, turns_per_part)):
                text, loss_spans, n_escaped = render(chunk)
                yield conv_id, (section, chunk_index), text, loss_spans, len(
                    chunk
                ), n_escaped

    def format_turns(df: DataFrame, whole: bool) -> DataFrame:
        section = lit(0).cast("long") if whole else floor(col("turn") / turns_per_part)
        df = df.withColumn("section", coalesce(section, lit((1 << 63) - 1)))
        sorted_df = df.repartition("conv_id", "section").sortWithinPartitions(
            "conv_id", "section", asc_nulls_last("turn"), "role", "text"
        )
        return _map_rows(sorted_df, render_parts, _FORMATTED_SCHEMA).withColumn(
            "whole", lit(whole)
        )

    return format_turns(
        long_conversations.join(turns_df, "left_anti"), whole=True
    ).union(format_turns(long_conversations.join(turns_df, "left_semi"), whole=False))


def digest_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse each formatted conversation and hash its turns and the text in its loss spans.

    Digests must be computed sequentially, so all parts of a long conversation are streamed through
    a single task, one part at a time.
    """
    parts_df = formatted_df.select("conv_id", "part", "text", "loss_spans", "whole")
    multipart_df = parts_df.filter(~col("whole")).repartition("conv_id")
    multipart_df = multipart_df.sortWithinPartitions("conv_id", "part")
    return _map_rows(
        parts_df.filter("whole").union(multipart_df), _compute_digests, _DIGESTS_SCHEMA
    )


def _compute_digests(batches: Batches) -> Iterator[tuple]:
    for conv_id, parts in groupby(_iter_rows(batches), itemgetter("conv_id")):
        turns_sha = hashlib.sha256()
        loss_sha = hashlib.sha256()
        n_turns = loss_chars = total_chars = 0
        for part in parts:
            text = part["text"]
            turns = [f"{turn.role}\n{turn.text}\n" for turn, _ in parse(text)]
            loss_text = "".join(
                unescape(text[s["start"] : s["end"]]) for s in part["loss_spans"]
            )
            turns_sha.update("".join(turns).encode())
            loss_sha.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            total_chars += len(text)
        yield conv_id, n_turns, turns_sha.hexdigest(), loss_chars, loss_sha.hexdigest(), total_chars


def _map_rows(df: DataFrame, func, columns: str) -> DataFrame:
    """Map each partition with ``func``, which yields tuples of ``conv_id`` and then ``columns``."""

    def process_partition(batches: Batches) -> Iterator[Iterable]:
        return (zip(*chunk) for chunk in _chunked(func(batches), _ROWS_PER_BATCH))

    return map_batches(
        df, process_partition, f"conv_id {dict(df.dtypes)['conv_id']}, {columns}"
    )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in slice_batches(batches, "text"):
        yield from batch.to_pylist()


def _chunked(items: Iterator, size: int) -> Iterator[list]:
    while chunk := list(islice(items, size)):
        yield chunk
