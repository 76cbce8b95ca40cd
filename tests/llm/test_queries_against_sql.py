import duckdb
import pytest

from stationmart.llm import queries
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.common_lines, queries.COMMON_LINES_SQL),
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["common_lines", "benchmark_overlap"],
)
def test_job_matches_reference_sql(spark, data_root, job, sql):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(
            str(data_root / "sf0.01" / f"{table}.parquet")
        ).create_view(table)
    result = job(spark, str(data_root / "sf0.01"))
    expected = connection.sql(sql)
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())
