"""Detect duplicate hashes across partitions without shuffling the rows.

The method is that of Sanders, Schlag and Müller, "Communication Efficient Algorithms for
Fundamental Big Data Problems" (2013). Hashes are truncated to short fingerprints, which are
range-partitioned among owners. Each partition sends every owner its sorted, Golomb-coded
fingerprints, and the owner responds with one bit per fingerprint. The responses are written to the
shared folder, partitioned by sender, and read during the next scan of the same rows. This avoids
any join or broadcast that grows with the data.
"""

import re
import warnings
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.fs as arrow_fs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id

from tripmart.llm import golomb
from tripmart.llm.batches import Batches, map_batches, run_starts
from tripmart.scratch import scratch_path
from tripmart.sources.storage import Folder

_HASHES_PER_OWNER = 1 << 21
_HASHES_PER_FLUSH = 1 << 22
_MESSAGE_SCHEMA = "sender int, owner long, count int, code binary"


def sender_column() -> Column:
    """Return the partition id column that both scans need to route responses to their sender."""
    return spark_partition_id().alias("sender")


@dataclass(frozen=True)
class _HashSpace:
    """Fingerprint layout: ``bits`` wide, with the owner id above the lowest ``local_bits``."""

    bits: int
    local_bits: int

    def fingerprints(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes.view(np.uint64) >> np.uint64(64 - self.bits)).view(np.int64)


class DuplicateBitmaps:
    """Task-side reader for the owners' duplicate bitmaps. Caches one partition at a time."""

    def __init__(self, folder: str | None, space: _HashSpace):
        self._folder = folder
        self._space = space
        self._sender = None

    def suspect(
        self, sender_id: int, hashes: np.ndarray, search: bool = False
    ) -> np.ndarray:
        """Return a mask of possible duplicates. Unflagged hashes are guaranteed to be unique.

        If Spark has repartitioned the input since the exchange, some responses are stored under
        other senders. Those hashes are conservatively flagged. With ``search`` they are looked up
        across all senders instead, which is slower but gives the same result in every scan.
        """
        if self._folder is None:
            return np.ones(len(hashes), bool)
        fingerprints = self._space.fingerprints(hashes)
        self._open(sender_id)
        indices = np.searchsorted(self._sent, fingerprints, side="right") - 1
        is_missing = self._sent[indices] != fingerprints
        is_candidate = is_missing | self._repeated[indices]
        if search and is_missing.any():
            for sent, is_duplicate in self._read(self._folder):
                is_candidate &= ~np.isin(fingerprints, sent[~is_duplicate])
        return is_candidate

    def _open(self, sender_id: int) -> None:
        if sender_id != self._sender:
            sentinel = (np.array([-1]), np.array([False]))
            responses = [sentinel, *self._read(f"{self._folder}/sender={sender_id}")]
            sent, is_duplicate = map(np.concatenate, zip(*responses))
            order = np.argsort(sent, kind="stable")
            self._sender, self._sent, self._repeated = (
                sender_id,
                sent[order],
                is_duplicate[order],
            )

    def _read(self, folder: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the fingerprints and duplicate flags from each Parquet file under ``folder``."""
        filesystem, path = arrow_fs.FileSystem.from_uri(folder)
        selector = arrow_fs.FileSelector(path, allow_not_found=True, recursive=True)
        for entry in filesystem.get_file_info(selector):
            if entry.extension == "parquet":
                with filesystem.open_input_file(entry.path) as stream:
                    responses = pq.ParquetFile(stream).read(use_threads=False)
                bitmaps = zip(
                    responses["bitmap"].to_pylist(), responses["count"].to_pylist()
                )
                bits = [
                    np.unpackbits(np.frombuffer(b, np.uint8), count=n)
                    for b, n in bitmaps
                ]
                yield _decode(responses, self._space), np.concatenate(bits).view(bool)


def exchange_hashes(
    df: DataFrame,
    hashes_of: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    estimated_count: int,
    extra_bits: int = 10,
) -> DuplicateBitmaps:
    """Exchange the 64-bit hashes that ``hashes_of`` extracts from ``df`` to detect duplicates.

    ``df`` must include ``sender_column()``. ``estimated_count`` is the approximate number of
    hashes. The false positive rate is about one in ``2 ** extra_bits``. If Arrow cannot open the
    shared folder, all hashes are flagged as possible duplicates.
    """
    spark = df.sparkSession
    bits = min(max(estimated_count, 1).bit_length() + extra_bits, 62)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_owners = max(estimated_count // _HASHES_PER_OWNER, n_partitions)
    space = _HashSpace(bits, max(bits - n_owners.bit_length(), 0))
    folder = scratch_path(spark, "answers")
    folder_uri = _to_arrow_uri(Folder(spark, folder).full_path)
    if folder_uri is None:
        return DuplicateBitmaps(None, space)

    def add_duplicate_bitmaps(messages: pa.Table) -> pa.Table:
        _, inverse, counts = np.unique(
            _decode(messages, space), return_inverse=True, return_counts=True
        )
        masks = np.split(
            counts[inverse] > 1, np.cumsum(messages["count"].to_numpy())[:-1]
        )
        return messages.append_column(
            "bitmap", [[np.packbits(mask).tobytes() for mask in masks]]
        )

    messages = map_batches(
        df, partial(_emit_messages, hashes_of=hashes_of, space=space), _MESSAGE_SCHEMA
    )
    responses = messages.groupBy("owner").applyInArrow(
        add_duplicate_bitmaps, f"{_MESSAGE_SCHEMA}, bitmap binary"
    )
    responses.repartition("sender").write.partitionBy("sender").parquet(folder)
    return DuplicateBitmaps(folder_uri, space)


def _to_arrow_uri(path: str) -> str | None:
    """Convert a Hadoop local or S3 URI to Arrow's format. Return None if Arrow cannot open it."""
    uri = re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", path))
    try:
        arrow_fs.FileSystem.from_uri(uri)
    except (OSError, pa.ArrowException) as error:
        warnings.warn(
            f"tasks cannot read {path}, so all rows will be shuffled: {error}"
        )
        return None
    return uri


def _emit_messages(
    batches: Batches, hashes_of: Callable, space: _HashSpace
) -> Iterator[list]:
    for sender_id, sender_batches in groupby(
        batches, lambda batch: batch["sender"][0].as_py()
    ):
        buffer, count = [], 0
        for hashes in chain.from_iterable(map(hashes_of, sender_batches)):
            buffer.append(space.fingerprints(hashes))
            count += len(hashes)
            if count >= _HASHES_PER_FLUSH:
                yield _build_messages(sender_id, np.concatenate(buffer), space)
                buffer, count = [], 0
        if count:
            yield _build_messages(sender_id, np.concatenate(buffer), space)


def _build_messages(
    sender_id: int, fingerprints: np.ndarray, space: _HashSpace
) -> list:
    """Build one message per owner.

    Each fingerprint is included at most twice, which is enough to detect a duplicate.
    """
    ordered = np.sort(fingerprints)
    ordered = np.append(ordered[:2], ordered[2:][ordered[2:] != ordered[:-2]])
    owners = ordered >> space.local_bits
    starts = run_starts(owners)
    chunks = np.split(ordered - (owners << space.local_bits), starts[1:])
    counts, payloads = zip(*[(len(chunk), golomb.encode(chunk)) for chunk in chunks])
    return [[sender_id] * len(chunks), owners[starts], counts, payloads]


def _decode(messages: pa.Table, space: _HashSpace) -> np.ndarray:
    fields = zip(*[messages[name].to_pylist() for name in ("owner", "count", "code")])
    return np.concatenate(
        [
            golomb.decode(payload, count) + (owner << space.local_bits)
            for owner, count, payload in fields
        ]
    )
