"""Replay stored data through a streaming job in batches, for backfills or testing.

The job stops after each batch and resumes from its checkpoint for the next.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationmart.operators.ordering import BLOCK, OrderedBlocks
from stationmart.session import tuned
from stationmart.sources.csv_folder import read_staged_lines, write_staged_files
from stationmart.sources.scratch import create_scratch_folder, scratch_scope
from stationmart.streaming.job import StreamJob, read_report_stream

# Each batch has about one file per core, unless that would put fewer than this many rows in each file.
MIN_ROWS_PER_FILE = 40_000
# Concurrent writers keep one file open per batch, so tasks do not have to sort their input before writing.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def replay_reports(
    job: StreamJob,
    observations: DataFrame,
    order: Sequence[str] = ("row_id",),
    n_deliveries: int = 3,
) -> None:
    """Replay raw reports in ascending `order`, in batches of roughly equal size.

    Columns that the job does not use may be omitted and are read as null.
    """
    spark = observations.sparkSession
    n_rows = observations.count()
    rows_per_file = max(
        MIN_ROWS_PER_FILE,
        n_rows // (n_deliveries * spark.sparkContext.defaultParallelism),
    )
    with scratch_scope():
        folder = create_scratch_folder(spark, "feed")
        staging_folder = folder / "waiting"
        input_folder = (folder / "inbox").create()
        blocks = OrderedBlocks.cut(
            observations, order, n_blocks=n_deliveries, n_rows=n_rows
        )
        writer = blocks.rows.withColumnRenamed(BLOCK, "delivery").write.option(
            "maxRecordsPerFile", rows_per_file
        )
        with tuned(spark, _CONCURRENT_WRITER_CONF):
            writer.partitionBy("delivery").parquet(staging_folder.path)
        for batch_id in sorted(staging_folder.partition_values("delivery"), key=int):
            (staging_folder / f"delivery={batch_id}").move_to(input_folder / batch_id)
            job.catch_up(read_report_stream(spark, input_folder.path))


def replay_csv_files(job: StreamJob, lines: DataFrame, n_deliveries: int = 3) -> None:
    """Replay a table of CSV lines as text files, assigning files to batches by a hash of `dt` and `file_name`."""
    batch_id_col = F.pmod(
        F.xxhash64("dt", F.coalesce("file_name", F.lit(""))), F.lit(n_deliveries)
    )
    with scratch_scope():
        input_folder = create_scratch_folder(lines.sparkSession, "feed") / "inbox"
        for [batch_id] in sorted(lines.select(batch_id_col).distinct().collect()):
            write_staged_files(lines.filter(batch_id_col == batch_id), input_folder)
            job.catch_up(read_staged_lines(input_folder.spark.readStream, input_folder))
