"""Base class and helpers for streaming jobs: output tables, checkpointing and query execution."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stationmart.schemas import LONG, OBSERVATIONS, schema
from stationmart.sources.folders import Folder
from stationmart.sources.scratch import scratch_scope
from stationmart.sources.tables import Table


def read_report_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream raw reports from Parquet files under `input_dir`, including its subfolders."""
    return (
        spark.readStream.schema(OBSERVATIONS)
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )


class StreamJob(ABC):
    """A streaming query that stores its tables and checkpoint under `root`.

    Restarting a job with the same `root` resumes from its checkpoint. Jobs do not set a watermark, because
    reports must be processed no matter how late they arrive.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = Folder(spark, root)

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Return the stream of new or updated rows."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, because Spark retries the batch after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's output tables."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start in the background with the given `trigger` options, e.g. `start(df, processingTime="1 minute")`."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.apply(batch_df, batch_id)

        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        writer = writer.option("checkpointLocation", (self.root / "progress").path)
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def delivery_table(self, name: str, fields: StructType) -> Table:
        """Return a table partitioned by batch ID for exactly-once appends: a retry overwrites its own partition."""
        return Table(self.root, name, schema(fields, delivery=LONG), ("delivery",))
