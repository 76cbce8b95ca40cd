"""Parse raw CSV lines into typed reports for both batch and streaming jobs.

Spark's CSV parser is too permissive here: it accepts numbers like 1e3 or 4.2d, repairs unclosed quotes,
supports only one null marker and does not report why a line is malformed. Lines are instead read as text and
validated with regular expressions. Records never span lines, which keeps large files splittable.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from stationmart.schemas import (
    CSV_FIELDS,
    CSV_HEADER,
    DOUBLE,
    INT,
    LONG,
    STRING,
    schema,
)
from stationmart.sources.scratch import materialize

# Strings treated as null in any column.
NULL_MARKERS = ["", "NA", "N/A", "NULL", "NaN"]
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Possible `status` values for a line, in order of precedence.
SKIPPED, WRONG_SHAPE, BAD_NUMBER, GOOD = STATUSES = (
    "skipped",
    "wrong_shape",
    "bad_number",
    "good",
)

MALFORMED_LINES = schema(dt=STRING, file_name=STRING, line_text=STRING, status=STRING)

ANY_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|(?!")[^,]*+)'
_NULL_FIELDS = NULL_MARKERS + [f'"{marker}"' for marker in NULL_MARKERS]
_NULL_PATTERN = "|".join(NULL_MARKERS)
_INTEGER, _DECIMAL = (
    f'(?:{number}|{_NULL_PATTERN}|"(?:{number}|{_NULL_PATTERN})")'
    for number in (r"[+-]?\d++", r"[+-]?(?:\d++\.?\d*+|\.\d++)")
)
_FIELD_PATTERN_BY_TYPE = {
    STRING: ANY_FIELD_PATTERN,
    INT: _INTEGER,
    LONG: _INTEGER,
    DOUBLE: _DECIMAL,
}

_WELL_FORMED_LINE_PATTERN = (
    r"\A" + ",".join(ANY_FIELD_PATTERN for _ in CSV_FIELDS) + r"\z"
)
_TYPED_LINE_PATTERN = (
    r"\A"
    + ",".join(_FIELD_PATTERN_BY_TYPE[field.dataType] for field in CSV_FIELDS)
    + r"\z"
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `line_text` into 15 typed columns and a `status`. Only valid lines are fully parsed."""
    text, fields = F.col("_text"), F.col("_fields")
    typed_cols = {
        field.name: fields[index].try_cast(field.dataType)
        for index, field in enumerate(CSV_FIELDS)
    }
    overflows = (
        _overflows(fields[index], field)
        for index, field in enumerate(CSV_FIELDS)
        if field.dataType != STRING
    )
    status = (
        F.when(text.isNull() | text.isin("", CSV_HEADER), SKIPPED)
        .when(fields.isNull() & ~text.rlike(_WELL_FORMED_LINE_PATTERN), WRONG_SHAPE)
        .when(fields.isNull() | reduce(or_, overflows), BAD_NUMBER)
        .otherwise(GOOD)
    )
    raw_values = F.when(
        text.rlike(_TYPED_LINE_PATTERN), F.transform(split_fields(text), field_value)
    )
    # Exploding a one-element array adds no rows. It stops the optimizer from inlining the split into every
    # downstream filter and projection, which would evaluate it dozens of times per line.
    return (
        lines.withColumn("_text", strip_bom(F.col("line_text")))
        .withColumn("_fields", F.explode(F.array(raw_values)))
        .withColumns(typed_cols)
        .withColumn("status", status)
        .drop("_text", "_fields")
    )


def parse_and_materialize(
    lines: DataFrame, parser: Callable[[DataFrame], DataFrame] = parse_lines
) -> DataFrame:
    """Parse into a scratch table for reuse, adding a unique `row_id` and nulling `line_text` for valid lines."""
    text_if_invalid = F.when(F.col("status") != GOOD, F.col("line_text"))
    parsed_df = parser(lines).withColumns(
        {"row_id": F.monotonically_increasing_id(), "line_text": text_if_invalid}
    )
    return materialize(parsed_df.drop("line_id"), "parsed")


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("status") == GOOD)


def malformed_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(~F.col("status").isin(SKIPPED, GOOD)).select(
        *MALFORMED_LINES.names
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Count each file's lines by status and check whether its first line, by `line_id`, is the expected header."""
    line_id = F.col("line_id")
    first_header_id = F.min(
        F.when(strip_bom(F.col("line_text")) == CSV_HEADER, line_id)
    )
    return (
        parse_lines(lines)
        .groupBy("dt", "file_name")
        .agg(
            first_header_id.eqNullSafe(F.min(line_id)).alias("header_ok"),
            F.count("*").alias("n_lines"),
            *(
                F.count_if(F.col("status") == status).alias(f"{status}_lines")
                for status in STATUSES
            ),
        )
    )


def strip_bom(line: Column) -> Column:
    return F.when(line.startswith(BYTE_ORDER_MARK), F.substr(line, F.lit(2))).otherwise(
        line
    )


def split_fields(line: Column) -> Column:
    """Split a well-formed line into fields, preserving their quotes."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({ANY_FIELD_PATTERN}),")
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def unquoted(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def field_value(field: Column) -> Column:
    """Return the unquoted field text, or null if it is a null marker."""
    return F.when(~field.isin(_NULL_FIELDS), unquoted(field))


def _overflows(raw_value: Column, field: StructField) -> Column:
    """Check whether a cast overflowed, which yields infinity for doubles and null for integers."""
    value = F.col(field.name)
    return (
        F.abs(value) == float("inf")
        if field.dataType == DOUBLE
        else raw_value.isNotNull() & value.isNull()
    )
