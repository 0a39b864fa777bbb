"""Stream files from a landing directory and upsert each micro-batch into a table exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.upsert_table import UpsertTable
from riskloom.sources import files
from riskloom.sources.schemas import SCHEMAS
from riskloom.sources.scratch import materialize, scratch_scope


def read_source_stream(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read Parquet files from a landing directory as a stream, using a source table's schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


@dataclass(frozen=True)
class StreamJob:
    """A stream of changed rows and the target table they are upserted into.

    ``to_rows`` transforms a micro-batch, given with its delivery ID, into target rows. On restart,
    Spark restores its state and replays the uncommitted batch with the same ID, which is skipped
    if the table has already applied it. No watermark is set, so late data is never dropped.
    """

    changes: DataFrame
    table: UpsertTable
    to_rows: Callable[[DataFrame, str], DataFrame] | None = None

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query. Trigger every ``interval``, or process available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.changes.writeStream.outputMode("update")
            .option("checkpointLocation", files.join(self.table.folder, "stream"))
            .foreachBatch(self._apply)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all files that have arrived since the last run and return the updated table."""
        self.start().awaitTermination()
        return self.table.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        delivery_id = f"batch-{batch_id}"
        # Spark commits state as the batch is consumed, so each branch must read it exactly once.
        with scratch_scope():
            if self.table.has(delivery_id):
                batch_df.write.format("noop").mode("append").save()
            elif self.to_rows is None:
                self.table.upsert(delivery_id, batch_df)
            else:
                materialized_df = materialize(batch_df, self.table.spark)
                self.table.upsert(
                    delivery_id, self.to_rows(materialized_df, delivery_id)
                )
