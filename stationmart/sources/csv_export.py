"""CSV exports for downstream tools. CSV has no array type, so hourly readings are serialized as a JSON object."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType

from stationmart.functions.readings import readings_from_json, readings_to_json
from stationmart.schemas import STRING
from stationmart.sources.folders import Folder, validate_folder_name
from stationmart.sources.swapping import new_staging_folder, swap_in

# Escape quotes per RFC 4180 and preserve whitespace. Empty strings are written as "", nulls as unquoted empty fields.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, parent: Folder, name: str) -> Folder:
    """Write `df` as CSV to `<parent>/<name>`, overwriting any existing export, and return the output folder."""
    staging_folder = new_staging_folder(parent, validate_folder_name(name))
    serialized_df = df.withColumns(
        {column: readings_to_json(column) for column in _array_column_names(df.schema)}
    )
    serialized_df.write.options(**_CSV_OPTIONS).csv(staging_folder.path)
    swap_in(staging_folder, parent, name)
    return parent / name


def read_csv(folder: Folder, schema: StructType) -> DataFrame:
    """Read a CSV export using the original DataFrame's schema, failing on malformed records."""
    array_cols = _array_column_names(schema)
    csv_schema = StructType(
        [
            StructField(field.name, STRING) if field.name in array_cols else field
            for field in schema
        ]
    )
    # The reader converts "" to null by default. With a nullValue that never occurs, only unquoted empty fields are null.
    reader = folder.spark.read.schema(csv_schema).options(
        **_CSV_OPTIONS,
        nullValue=uuid.uuid4().hex,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST"
    )
    return reader.csv(folder.path).withColumns(
        {name: readings_from_json(name) for name in array_cols}
    )


def _array_column_names(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, ArrayType)]
