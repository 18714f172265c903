"""Read a landing directory as a streaming file source."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fairweather.session import defaults
from fairweather.sources.files import CSV_READ_OPTIONS

# Keep state on executor disks instead of the heap, and upload only each micro-batch's changes to the checkpoint.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LandingZone:
    """A file source that reads ``folder`` oldest file first and tracks one job's progress in ``checkpoint``.

    By default, a job stops after processing all available files and resumes from the checkpoint on restart. With a
    ``poll_every`` trigger interval, such as ``"5 minutes"``, it keeps running instead. ``files_per_batch`` splits a
    backlog into several micro-batches.
    """

    spark: SparkSession
    folder: str
    checkpoint: str
    file_format: str = "parquet"
    files_per_batch: int | None = None
    poll_every: str | None = None

    def read(self, schema: str) -> DataFrame:
        """Return a streaming DataFrame over the files in the directory and its subdirectories."""
        reader = (
            self.spark.readStream.format(self.file_format)
            .schema(schema)
            .option("recursiveFileLookup", True)
        )
        if self.file_format == "csv":
            reader = reader.options(**CSV_READ_OPTIONS)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.load(self.folder)

    def process(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame], None],
        mode: str = "append",
    ) -> None:
        """Pass each micro-batch of ``stream_df`` to ``write_batch``, which must be idempotent to allow retries.

        State is stored in RocksDB unless the session configures another state store provider.
        """
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(mode).foreachBatch(
            lambda batch_df, _: write_batch(batch_df)
        )
        # These settings can only be passed through the session config, which the query copies when it starts.
        with defaults(self.spark, _STATE_STORE_SETTINGS):
            query = (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.checkpoint)
                .start()
            )
        query.awaitTermination()
