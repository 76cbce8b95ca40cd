"""Read folders of source CSV files as rows of `dt`, `file_name` and `line_text`.

Two layouts are supported:

    <folder>/any/sub/folders/weather.<dt>.csv     delivered: the original source files
    <folder>/dt=<dt>/file=<digest>/part-*         staged: written by `write_staged_files` from a table of lines

File names may be too long to use as partition values, so the staged layout stores them in `<folder>/_index/names`.
Batch reads also include a `line_id` that increases in line order within each file.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from stationmart.operators.lookup import lookup_join
from stationmart.schemas import CSV_LINES, STRING, schema
from stationmart.sources.folders import Folder
from stationmart.sources.tables import Table, empty_dataframe

_FILE_NAME_TEMPLATE = "weather.{}.csv"


def write_staged_files(lines: DataFrame, folder: Folder) -> None:
    """Append `lines` to `folder` as one new text file per `dt` and `file_name`, sorted by `line_id`.

    A file too large for one task is split into part files whose numbering preserves that order.
    """
    keyed_lines = lines.withColumn(
        "file_name", F.coalesce("file_name", F.lit(""))
    ).withColumn("file", F.md5("file_name"))
    file_index = _file_index_table(folder)
    keyed_lines.select(*file_index.schema.names).distinct().write.mode(
        "append"
    ).parquet(file_index.folder.path)
    sort_keys = ["dt", "file", "line_id"]
    sorted_lines = (
        keyed_lines.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("dt", "file", "line_text")
    )
    sorted_lines.write.mode("append").partitionBy("dt", "file").text(folder.path)


def read_staged_lines(
    reader: DataFrameReader | DataStreamReader, folder: Folder
) -> DataFrame:
    """Read the lines that `write_staged_files` has written to `folder` so far.

    `reader` is `spark.read` or `spark.readStream`. Streaming requires the folder to contain at least one file.
    """
    if isinstance(reader, DataFrameReader) and not folder.partition_values("dt"):
        return empty_dataframe(folder.spark, CSV_LINES)
    lines = reader.schema(schema(line_text=STRING, dt=STRING, file=STRING)).text(
        folder.path
    )
    lines = lines.select("*", *_line_id(lines))
    index = _file_index_table(folder).read()
    join_keys = ["dt", "file"]
    return (
        lines.join(index, join_keys)
        if lines.isStreaming
        else lookup_join(lines, index, join_keys)
    ).drop("file")


def read_delivered_lines(
    reader: DataFrameReader | DataStreamReader,
    folder: Folder,
    batch_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Recursively read lines from files named weather.<dt>.csv. `file_name` is relative to `folder`."""
    lines = reader.options(**_file_filter_options(batch_ids)).text(folder.path)
    # File URIs vary in their number of slashes, and a plus sign is literal rather than an encoded space.
    depth = len(re.split("/+", folder.uri()))
    relative_path = F.regexp_replace(
        "_metadata.file_path", rf"\A(?:[^/]++/++){{{depth}}}", ""
    )
    return lines.select(
        _batch_id_from_file_name(),
        F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("value").alias("line_text"),
        *_line_id(lines),
    )


def read_batch_lines(folder: Folder, batch_ids: Sequence[str]) -> DataFrame:
    """Read the lines of the given batches from either layout.

    Raise FileNotFoundError if a batch has no files or only zero-byte files, as loading it would erase the stored batch.
    """
    if available_ids := folder.partition_values("dt"):
        lines = read_staged_lines(folder.spark.read, folder).filter(
            F.col("dt").isin(list(batch_ids))
        )
    else:
        lines = read_delivered_lines(folder.spark.read, folder, batch_ids)
        # The binaryFile source returns one row per file and only opens files if their content is selected.
        files = folder.spark.read.options(**_file_filter_options(batch_ids)).load(
            folder.path, "binaryFile"
        )
        available_ids = [
            row.dt
            for row in files.filter("length > 0")
            .select(_batch_id_from_file_name())
            .distinct()
            .collect()
        ]
    if missing_ids := [dt for dt in batch_ids if dt not in available_ids]:
        raise FileNotFoundError(
            f"{folder.path} has no files for the batches {missing_ids}"
        )
    return lines


def _file_filter_options(batch_ids: Sequence[str] | None) -> dict:
    batch_glob = "[0-9]" * 8 if batch_ids is None else "{" + ",".join(batch_ids) + "}"
    return {
        "recursiveFileLookup": True,
        "pathGlobFilter": _FILE_NAME_TEMPLATE.format(batch_glob),
    }


def _batch_id_from_file_name() -> Column:
    return F.substring(
        "_metadata.file_name", _FILE_NAME_TEMPLATE.index("{") + 1, 8
    ).alias("dt")


def _file_index_table(folder: Folder) -> Table:
    return Table(
        folder / "_index", "names", schema(dt=STRING, file=STRING, file_name=STRING)
    )


def _line_id(lines: DataFrame) -> list[Column]:
    """Build a sortable `line_id` from the part file name, block offset and read order within the block.

    Return an empty list for streaming DataFrames, which do not support `monotonically_increasing_id`.
    """
    part_name = F.col("_metadata.file_name")
    position = F.struct(
        F.length(part_name),
        part_name,
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    return [] if lines.isStreaming else [position.alias("line_id")]
