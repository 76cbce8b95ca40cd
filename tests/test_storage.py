from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from stationmart.concurrency import run_concurrently
from stationmart.schemas import LONG, STRING, schema
from stationmart.sources import swapping
from stationmart.sources.csv_export import write_csv
from stationmart.sources.folders import Folder
from stationmart.sources.scratch import (
    materialize,
    release,
    create_scratch_folder,
    scratch_scope,
)
from stationmart.sources.tables import SHARD, Table
from tests.support import assert_same_rows, make_dataframe, create_isolated_session

FIELDS = schema(part=STRING, key=LONG, value=STRING)


def rows(spark, *values):
    return make_dataframe(
        spark, (dict(zip(FIELDS.names, row)) for row in values), FIELDS
    )


def upsert(table, *values):
    changes_df = rows(table.root.spark, *values)
    table.merge(
        changes_df,
        lambda target_df, source_df: target_df.join(
            source_df, "key", "left_anti"
        ).unionByName(source_df),
    )


@pytest.fixture
def table(folder):
    table = Table(folder, "values", FIELDS, ("part",))
    upsert(table, ("01", 1, "a"), ("01", 2, "b"), ("02", 3, "c"))
    return table


@pytest.fixture
def new_run(monkeypatch):
    """Provide a function that resets the run state to simulate a new process."""

    def start_new_run():
        monkeypatch.setattr(swapping, "_THIS_RUN", "another-process")
        monkeypatch.setattr(swapping, "_own_output", {})

    return start_new_run


def test_unwritten_table_reads_as_empty(folder):
    assert Table(folder, "values", FIELDS).read().collect() == []


def test_upsert_rewrites_only_affected_partitions(table):
    unaffected_files = set(Path(table.partition("02").folder.path).iterdir())
    upsert(table, ("01", 2, "B"), ("03", 4, "d"))
    assert_same_rows(
        table.read(), [("01", 1, "a"), ("01", 2, "B"), ("02", 3, "c"), ("03", 4, "d")]
    )
    assert set(Path(table.partition("02").folder.path).iterdir()) == unaffected_files


def test_upsert_failure_during_partition_swap_loses_no_data(
    table, monkeypatch, new_run
):
    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "move_to", raise_connection_error)
        upsert(table, ("01", 2, "B"))
    assert table.partition_values() == ["02"]

    new_run()
    for value in ("B", "later"):
        upsert(table, ("01", 2, value))
        assert_same_rows(
            table.read(), [("01", 1, "a"), ("01", 2, value), ("02", 3, "c")]
        )


def test_hot_partition_of_identical_rows_is_written_by_multiple_tasks(spark, tmp_path):
    session = create_isolated_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    partition_col = (
        F.when(F.col("id") % 1000 == 0, "rare").otherwise("hot").alias("part")
    )
    skewed_df = (
        session.range(1_000_000, numPartitions=20)
        .select(partition_col, F.lit(1).cast(LONG), F.lit(""))
        .toDF(*FIELDS.names)
    )
    table = Table(Folder(session, tmp_path), "values", FIELDS, ("part",))
    table.write(skewed_df.withColumn(SHARD, table.shard_of(skewed_df)))
    file_row_counts = (
        table.read().groupBy("part", F.input_file_name()).count().collect()
    )
    assert [row["count"] for row in file_row_counts if row.part == "rare"] == [1000]
    assert (
        max(row["count"] for row in file_row_counts) <= 400_000
        and table.read().count() == 1_000_000
    )


def test_failed_write_leaves_table_unchanged(table):
    rows_before = table.read().collect()
    with pytest.raises(Exception, match="planned failure"):
        table.write(
            table.read().withColumn(
                "value", F.raise_error("planned failure").cast("string")
            )
        )
    assert_same_rows(table.read(), rows_before)


def test_overwrite_deletes_only_output_from_current_run(
    spark, folder, table, tmp_path, new_run
):
    upsert(table, ("01", 1, "same run"))
    assert not (tmp_path / "_replaced").exists() and not list(
        (tmp_path / "_incoming").iterdir()
    )

    (tmp_path / "export").mkdir()
    (tmp_path / "export/notes.txt").write_text("someone else's")
    existing_files = {file.name for file in tmp_path.rglob("*") if file.is_file()}
    new_run()
    table.replace_partitions(rows(spark, ("01", 9, "next run")), ["01", "02"])
    write_csv(table.read(), folder, "export")
    assert_same_rows(table.read(), [("01", 9, "next run")])
    assert {
        file.name for file in (tmp_path / "_replaced").rglob("*") if file.is_file()
    } == existing_files


@pytest.mark.parametrize("name", ["", ".", "..", "a/b", "a/dt=../x", "*", "_replaced"])
def test_rejects_names_that_escape_table_directory(spark, folder, name):
    with pytest.raises(ValueError):
        Table(folder, name, FIELDS)
    with pytest.raises(ValueError):
        write_csv(rows(spark), folder, name)


def test_scratch_uses_checkpoint_dir_and_scope_removes_only_its_own_folders(spark):
    unscoped_folder = create_scratch_folder(spark, "outside")
    with scratch_scope():
        scoped_folder, thread_folder = create_scratch_folder(
            spark, "inside"
        ), *run_concurrently(spark, lambda: create_scratch_folder(spark, "x"))
        assert materialize(spark.range(5), "numbers").count() == 5
    assert unscoped_folder.path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert (
        unscoped_folder.exists()
        and not scoped_folder.exists()
        and not thread_folder.exists()
    )


def test_release_deletes_scratch_table_but_ignores_source_and_derived_dataframes(
    spark, table
):
    scratch_df = materialize(table.read(), "copy")
    file = Path(urlparse(scratch_df.inputFiles()[0]).path)
    release(table.read(), scratch_df.filter("key = 1"))
    assert file.exists() and table.read().count() == 3
    release(scratch_df)
    assert not file.exists()
