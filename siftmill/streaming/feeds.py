"""Read a table as a stream and pass its micro-batches to an idempotent writer."""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from siftmill.runtime import run_concurrently, create_local_df
from siftmill.sources.files import list_names
from siftmill.sources.tables import stream_table
from siftmill.streaming.history import StreamDeduplicator

WAIT_SECONDS = 1

# Takes a micro-batch and its batch number. Must be idempotent, as the last batch may be replayed after a restart.
BatchWriter = Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class StreamSource:
    """Stream source and trigger settings. ``poll_seconds`` keeps the job running, polling for files at that interval."""

    files_per_batch: int | None = None
    poll_seconds: int | None = None

    def read(self, spark: SparkSession, data: str, table: str) -> DataFrame:
        return stream_table(spark, data, table, self.files_per_batch)

    def start(
        self, rows: DataFrame, folder: str, write_batch: BatchWriter
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": f"{self.poll_seconds} seconds"}
            if self.poll_seconds
            else {"availableNow": True}
        )
        writer = rows.writeStream.foreachBatch(write_batch).option(
            "checkpointLocation", f"{folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def run(
        self,
        rows: DataFrame,
        folder: str,
        write_batch: BatchWriter,
        companion: StreamingQuery | None = None,
    ) -> None:
        """Call ``write_batch`` on each micro-batch, or once on an empty batch if none has ever been committed.

        When either this query or its ``companion`` terminates, the other is stopped too.
        """
        with ExitStack() as stack:
            if companion:
                stack.callback(companion.stop)
            query = self.start(rows, folder, write_batch)
            stack.callback(query.stop)
            while not (
                query.awaitTermination(WAIT_SECONDS)
                or companion
                and companion.awaitTermination(WAIT_SECONDS)
            ):
                pass
        if not list_names(rows.sparkSession, f"{folder}/checkpoint/commits"):
            write_batch(
                create_local_df(
                    rows.sparkSession, [], rows.schema.toNullable().toDDL()
                ),
                0,
            )

    def run_once_each(
        self,
        rows: DataFrame,
        folder: str,
        key: str,
        time_column: str,
        write_batch: BatchWriter,
    ) -> None:
        """Like ``run``, but drop duplicate rows, no matter how late they arrive."""
        deduplicator = StreamDeduplicator(folder, key, time_column)

        def write_deduplicated(batch_df: DataFrame, batch_no: int) -> None:
            new_df = deduplicator.among(batch_df, batch_no)
            run_concurrently(
                new_df.sparkSession,
                lambda: write_batch(new_df, batch_no),
                lambda: deduplicator.remember(new_df, batch_no),
            )

        self.run(rows, folder, write_deduplicated)
