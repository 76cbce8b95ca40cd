"""Header-driven CSV parsing that accepts any column order and numbers in decimal or scientific notation.

Input lines need a `line_id` that increases within each file. Headers are extracted with an aggregation and joined
back to the lines, so a large file is still processed by multiple tasks.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from stationmart.functions.measures import finite
from stationmart.operators.lookup import lookup_join
from stationmart.schemas import CSV_FIELDS, CSV_HEADER, DOUBLE, STRING
from stationmart.sources.csv_lines import (
    ANY_FIELD_PATTERN,
    BAD_NUMBER,
    GOOD,
    SKIPPED,
    WRONG_SHAPE,
    field_value,
    split_fields,
    unquoted,
    strip_bom,
)
from stationmart.sources.scratch import materialize

# Status assigned to every line of a file whose header is missing a required column.
REJECTED_FILE = "rejected_file"

_FILE_KEY = ["dt", "file_name"]
_COLUMN_NAMES = CSV_HEADER.split(",")
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_NUMBER_PATTERN = r"\A[+-]?(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?\z"


def parse_by_header(lines: DataFrame) -> DataFrame:
    """Parse like `parse_lines`, using each file's first non-empty line as its header. Empty lines are dropped.

    Duplicate column names resolve to the first occurrence, and unknown columns are ignored. Integer columns
    accept any number with an integral value, such as 8.0 or 1e3.
    """
    df = _with_nonempty_text(lines)
    indices = F.array(
        *(F.array_position("names", name).cast("int") - 1 for name in _COLUMN_NAMES)
    ).alias("places")
    df = _with_fields(df, _extract_headers(df).select("*", indices))
    raw_values = {
        field: F.get("fields", F.col("places")[index])
        for index, field in enumerate(CSV_FIELDS)
    }
    cast_failed = reduce(
        or_,
        (
            text.isNotNull() & F.col(field.name).isNull()
            for field, text in raw_values.items()
        ),
    )
    status = (
        F.when(F.array_min("places") < 0, REJECTED_FILE)
        .when(F.col("text") == F.col("header"), SKIPPED)
        .when(~_has_expected_field_count(), WRONG_SHAPE)
        .when(cast_failed, BAD_NUMBER)
        .otherwise(GOOD)
    )
    typed_df = df.withColumns(
        {
            field.name: _try_cast_field(text, field.dataType)
            for field, text in raw_values.items()
        }
    )
    return typed_df.select(*lines.columns, *CSV_FIELDS.names, status.alias("status"))


def infer_columns(lines: DataFrame) -> DataFrame:
    """Profile each file's columns: position in the declared schema (if any), value counts by type, and inferred type.

    Lines with malformed quoting or a field count that differs from the header are excluded.
    """
    df = _with_nonempty_text(lines).filter(_is_well_quoted(F.col("text")))
    headers_df = _extract_headers(df)
    data_df = _with_fields(df, headers_df).filter(
        (F.col("text") != F.col("header")) & _has_expected_field_count()
    )
    value = F.col("value")
    category = (
        F.when(value.isNull(), "n_null")
        .when(
            value.rlike(_INTEGER_PATTERN) & value.try_cast("long").isNotNull(),
            "n_integer",
        )
        .when(value.rlike(_NUMBER_PATTERN), "n_decimal")
        .otherwise("n_text")
    )
    count_cols = ["n_null", "n_integer", "n_decimal", "n_text"]
    counts_df = (
        data_df.select(*_FILE_KEY, F.posexplode("fields").alias("place", "value"))
        .withColumn("kind", category)
        .groupBy(*_FILE_KEY, "place")
        .agg(*(F.count_if(F.col("kind") == name).alias(name) for name in count_cols))
    )
    type_priority = {"n_text": "string", "n_decimal": "double", "n_integer": "bigint"}
    columns_df = headers_df.select(
        *_FILE_KEY, F.posexplode("names").alias("place", "column_name")
    )
    profile_df = columns_df.join(counts_df, [*_FILE_KEY, "place"], "left").fillna(
        0, count_cols
    )
    return profile_df.select(
        *_FILE_KEY,
        (F.col("place") + 1).alias("column_no"),
        "column_name",
        F.nullifzero(F.array_position(F.lit(_COLUMN_NAMES), F.col("column_name")))
        .cast("int")
        .alias("declared_no"),
        *count_cols,
        F.coalesce(
            *(F.when(F.col(name) > 0, type_) for name, type_ in type_priority.items())
        ).alias("inferred_type"),
    )


def _with_nonempty_text(lines: DataFrame) -> DataFrame:
    return lines.withColumn("text", strip_bom(F.col("line_text"))).filter("text != ''")


def _extract_headers(df: DataFrame) -> DataFrame:
    """Return each file's first line as `header`, with its column `names` (empty if the quoting is malformed)."""
    headers_df = materialize(
        df.groupBy(*_FILE_KEY).agg(F.min_by("text", "line_id").alias("header")),
        "headers",
    )
    names = F.when(
        _is_well_quoted(F.col("header")),
        F.transform(split_fields(F.col("header")), unquoted),
    )
    return headers_df.withColumn("names", F.coalesce(names, F.array()))


def _with_fields(df: DataFrame, headers_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        df, headers_df.withColumn("n_columns", F.size("names")).drop("names"), _FILE_KEY
    )
    fields = F.when(
        _is_well_quoted(F.col("text")),
        F.transform(split_fields(F.col("text")), field_value),
    )
    # Exploding a one-element array keeps the optimizer from repeating the split for every column.
    return joined_df.withColumn("fields", F.explode(F.array(fields)))


def _is_well_quoted(line: Column) -> Column:
    return ~line.contains('"') | line.rlike(
        rf"\A{ANY_FIELD_PATTERN}(?:,{ANY_FIELD_PATTERN})*+\z"
    )


def _has_expected_field_count() -> Column:
    return F.array_size("fields").eqNullSafe(F.col("n_columns"))


def _try_cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to `data_type`, returning null for numbers that are invalid or do not fit the type."""
    if data_type == STRING:
        return text
    if data_type == DOUBLE:
        return F.when(text.rlike(_NUMBER_PATTERN), finite(text.try_cast(DOUBLE)))
    # Inspect the digits to check for an integral value, since casting would round away a very small fraction.
    integer_part, fraction, exponent = (
        F.regexp_extract(text, _NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    n_significant = F.length(F.rtrim(F.concat(integer_part, fraction), F.lit("0")))
    power = F.when(exponent == "", 0).otherwise(exponent.try_cast("short"))
    return (
        F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
        .when(~text.rlike(_NUMBER_PATTERN), None)
        .when(n_significant == 0, 0)
        .when(
            n_significant <= F.length(integer_part) + power,
            text.try_cast("decimal(20,0)").try_cast(data_type),
        )
    )
