from pyspark.sql import DataFrameWriter

from stationmart.streaming.job import StreamJob
from stationmart.streaming.replay import replay_reports
from tests.support import make_observations, make_report

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


class RowIdCollector(StreamJob):
    def __init__(self, spark, root):
        super().__init__(spark, root)
        self.deliveries = []

    def changes(self, stream_df):
        return stream_df.select("row_id")

    def apply(self, changes_df, batch_id):
        self.deliveries.append(sorted(row.row_id for row in changes_df.collect()))

    def result(self):
        return self.deliveries


def test_replay_uses_concurrent_file_writers_and_restores_session_config(
    spark, tmp_path, monkeypatch
):
    original_limit = spark.conf.get(MAX_FILE_WRITERS_KEY, None)
    observed_limits = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        observed_limits.append(int(spark.conf.get(MAX_FILE_WRITERS_KEY)))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    job = RowIdCollector(spark, tmp_path)
    replay_reports(
        job,
        make_observations(
            spark, [make_report(1, 8, 1.0, row_id=n * 7 % 30) for n in range(30)]
        ).coalesce(1),
    )
    assert job.result() == [list(range(start, start + 10)) for start in (0, 10, 20)]
    assert min(observed_limits) > len(job.result())
    assert spark.conf.get(MAX_FILE_WRITERS_KEY, None) == original_limit
