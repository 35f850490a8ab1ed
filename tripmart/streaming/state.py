"""Streaming job state persisted across micro-batches and restarts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripmart.errors import TripmartError
from tripmart.functions.calendar import period_columns
from tripmart.operators.frames import collect_months
from tripmart.schemas import PICKUP
from tripmart.session import settings
from tripmart.sources.storage import Folder
from tripmart.sources.tables import MonthlyTable
from tripmart.streaming.journal import JournalChange, Journal

# Marker file that holds the next batch ID. It is empty while a batch is being applied.
_NEXT_BATCH = "next_batch"


@dataclass(frozen=True)
class StreamState:
    """A streaming job's state directory in shared storage and its run settings.

    Without a trigger ``interval`` such as ``"5 minutes"``, the job processes all available data
    and stops. ``max_state_partitions`` limits the shuffle partitions of jobs that use the state
    store: their state is small, and each partition writes a file in every batch.
    """

    folder: str
    interval: str | None = None
    max_state_partitions: int = 16

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each batch to ``process_batch``, which must be idempotent."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(mode)
            .trigger(**trigger)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        if mode == "append":
            return writer.start()
        # A query copies the session config on start, so the config can be restored immediately.
        spark = stream_df.sparkSession
        conf_key = "spark.sql.shuffle.partitions"
        num_partitions = min(int(spark.conf.get(conf_key)), self.max_state_partitions)
        with settings(spark, {conf_key: str(num_partitions)}):
            return writer.start()

    def start_journaled(
        self,
        stream_df: DataFrame,
        apply_change: Callable[[JournalChange], None],
        time_col: str = PICKUP,
        mode: str = "append",
        shared: MonthlyTable | None = None,
    ) -> StreamingQuery:
        """Start a query that journals each batch by ``time_col``, then calls ``apply_change``.

        A completed batch is not reapplied. An interrupted batch is retried and flagged as a replay,
        for which ``apply_change`` must rebuild all affected output from the journal.

        ``shared`` is an output table that other jobs also write to. A batch with rows for a month
        they wrote is rejected, because rebuilding from the journal would overwrite their data.
        """
        folder = Folder(stream_df.sparkSession, self.folder)
        journal = Journal(
            stream_df.sparkSession, f"{self.folder}/journal", stream_df.schema, time_col
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            journaled_months = set(journal.log.months())
            other_job_months = (
                set(shared.months()) - journaled_months if shared else set()
            )
            batch_with_period = batch_df.withColumns(period_columns(time_col))
            if other_job_months and (
                conflicts := other_job_months.intersection(
                    collect_months(batch_with_period)
                )
            ):
                raise TripmartError(
                    f"another job wrote {min(conflicts)} of {shared.path}"
                )
            journal.record(batch_df, batch_id, clustered=mode == "append")

            expected_id = (
                folder.read_text(_NEXT_BATCH) if folder.has(_NEXT_BATCH) else "0"
            )
            if expected_id != str(batch_id + 1) and (
                hours := journal.hours_of(batch_id)
            ):
                folder.write_text(_NEXT_BATCH)
                apply_change(
                    JournalChange(
                        journal,
                        batch_id,
                        hours,
                        journaled_months,
                        expected_id != str(batch_id),
                    )
                )
            folder.write_text(_NEXT_BATCH, str(batch_id + 1))

        return self.start(stream_df, process_batch, mode)
