"""Shared setup for streaming queries: source folders, triggers and checkpoints."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from voltyard.sources.feeds import Feed
from voltyard.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamRunner:
    """Runs streaming queries from a landing folder into a warehouse.

    ``every`` is the trigger interval, such as ``"10 minutes"``. Without it, queries process the available files and
    stop, and the next run resumes from the checkpoint. ``files_per_batch`` splits a backlog into smaller batches.
    """

    landing: str
    warehouse: Warehouse
    every: str | None = None
    files_per_batch: int | None = None

    def read(self, feed: Feed) -> DataFrame:
        return feed.stream(self.warehouse.spark, self.landing, self.files_per_batch)

    def start(
        self, df: DataFrame, name: str, process_batch: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` on each micro-batch. It must be idempotent, as a restart can replay the last batch."""
        return self.start_numbered(
            df, name, lambda batch_df, _: process_batch(batch_df)
        )

    def start_numbered(
        self, df: DataFrame, name: str, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Like :meth:`start`, but also pass the batch ID, which starts at 0 and is stable across replays.

        Progress is checkpointed under ``name``. If ``df`` is an aggregation, each batch holds only the updated keys.
        """
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = df.writeStream.option(
            "checkpointLocation", self.warehouse.checkpoint(name)
        ).trigger(**trigger)
        return writer.outputMode("update").foreachBatch(process_batch).start()


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", lit(batch_id).cast("long"))


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
