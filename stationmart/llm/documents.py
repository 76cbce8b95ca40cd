"""Shared helpers for identifying documents and attaching operator results.

A corpus is a DataFrame with an integer `doc_id`, a string `text` and any other columns. Unless documented
otherwise, every operator follows this contract:

- Each input row produces one output row, and empty input produces empty output.
- Null text is treated as an empty string.
- Rows with the same ID and text are duplicates and get the same result. Rows with the same ID but different
  text are distinct documents, in an arbitrary but deterministic order. Null IDs sort last.
- Other columns pass through unchanged, unless a result column of the same name replaces them.
- Invalid UTF-8 is accepted. Byte-level operators process it as is, and character-level operators decode it as U+FFFD.
- Texts are processed in full regardless of length. A task needs memory for a small multiple of its longest text.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationmart.sources.scratch import materialize

# Non-null composite key that identifies a document and defines its sort order.
IDENTITY_COLUMNS = ["doc_rank", "doc_hash"]
IDENTITY_SCHEMA = "doc_rank long, doc_hash long"

_MAX_RANK = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def identity_columns() -> list[Column]:
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_RANK))
    return [rank.alias("doc_rank"), F.xxhash64(text_of(), "doc_id").alias("doc_hash")]


def text_of(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def as_valid_utf8(column: str = "text") -> Column:
    """Replace invalid UTF-8, which Spark allows in strings but Arrow's string functions and the tokenizers reject."""
    return F.make_valid_utf8(text_of(column))


def as_bytes(column: str = "text") -> Column:
    return text_of(column).cast("binary")


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Nest each row in a `doc` struct alongside its identity columns to avoid name collisions with operator columns."""
    return docs.select(*identity_columns(), F.struct("*").alias("doc"))


def unwrap_documents(
    df: DataFrame, result_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the original columns nested by `wrap_documents` and append `result_columns`."""
    result_columns = result_columns or {}
    passthrough_names = [
        name
        for name in df.schema["doc"].dataType.names
        if name.lower() not in result_columns
    ]
    columns = {name: F.col("doc")[name] for name in passthrough_names} | dict(
        result_columns
    )
    return df.select(*(column.alias(name) for name, column in columns.items()))


def materialize_with_shuffle_cleanup(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` and have Spark delete its shuffle files as soon as the table is written.

    Relying on garbage collection would leave the shuffle files from every step of an operator on disk at once.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
