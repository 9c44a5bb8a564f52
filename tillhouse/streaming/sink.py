"""Write streams to the warehouse with exactly-once semantics for each micro-batch.

No stream uses a watermark: late data is always included, as it is in the batch reports.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.upkeep import compact_table
from tillhouse.session import override_settings
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.warehouse import Transaction, ConcurrentWriteError, Warehouse

# Maximum number of times a micro-batch is retried after a write conflict with another job.
MAX_RETRIES = 3


@dataclass(frozen=True)
class Sink:
    """The target warehouse and trigger settings for streaming queries.

    With a trigger interval in `every`, such as `"1 minute"`, a stream runs until it is stopped.
    Otherwise it processes the available data and terminates. Either way, a restart resumes from
    its checkpoint. Each micro-batch writes only its changed rows and tombstones; tables with
    tombstones are compacted every `compact_every` micro-batches.
    """

    warehouse: Warehouse
    every: str | None = None
    compact_every: int = 256

    def start(
        self,
        name: str,
        df: DataFrame,
        write_batch: Callable[[DataFrame, Transaction], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `write_batch` with each micro-batch of `df` and the transaction to write it in.

        The batch ID is committed in the same transaction, so a batch that Spark replays after a
        restart is detected and not written again.
        """
        marker = f"last batch of {name}"

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            with self.warehouse.change() as change:
                if batch_id > change.mark(marker, -1):
                    write_batch(batch, change)
                    change.set_mark(marker, batch_id)
                    if (batch_id + 1) % self.compact_every == 0:
                        for table in filter(change.removals, list(change.written)):
                            compact_table(change, table)
                else:
                    # A replayed batch must still run so that Spark commits its state store updates.
                    batch.write.save(format="noop", mode="append")

        return self.start_idempotent(name, df, commit_batch, output_mode)

    def start_by_period(
        self, table: str, totals: DataFrame, period_col: str
    ) -> StreamingQuery:
        """Upsert a streaming aggregate into `table`, keyed by `period_col`.

        State is only one row per period, so a few state partitions suffice for any cluster size.
        """

        def write_batch(updates: DataFrame, change: Transaction) -> None:
            change.upsert(table, updates, [period_col])

        with override_settings(
            totals.sparkSession, {"spark.sql.shuffle.partitions": "4"}
        ):
            return self.start(table, totals, write_batch, "update")

    def start_polling(self, name: str, job: Callable[[], object]) -> StreamingQuery:
        """Run `job` on every trigger. The job is responsible for discovering new input."""
        ticks = self.warehouse.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        return self.start_idempotent(name, ticks, lambda _batch, _batch_id: job())

    def start_idempotent(
        self,
        name: str,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `process_batch`, which must be idempotent, with each micro-batch and its ID."""

        def process_with_retries(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.warehouse.spark):
                for _ in range(MAX_RETRIES):
                    with suppress(ConcurrentWriteError):
                        return process_batch(batch, batch_id)
                return process_batch(batch, batch_id)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            df.writeStream.outputMode(output_mode)
            .foreachBatch(process_with_retries)
            .option("checkpointLocation", f"{self.warehouse.root}/_streams/{name}")
            .trigger(**trigger)
            .start()
        )
