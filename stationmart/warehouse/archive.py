"""An archive of raw reports, clustered by site and sorted by time."""

from pyspark.sql import DataFrame

from stationmart.operators.ordering import sort_with_position
from stationmart.schemas import LONG, OBSERVATIONS, SITE_HOUR, schema
from stationmart.sources.folders import Folder
from stationmart.sources.tables import Table


def write_archive(observations: DataFrame, folder: Folder) -> Table:
    """Write all reports, including invalid ones, sorted by site, date string, hour and `row_id`, with nulls last.

    Rows are sorted within each file and across files in filename order. `sort_position` is the 1-based row number.
    Queries that filter on a site can skip unrelated files using Parquet statistics.
    """
    archive = Table(folder, "archive", schema(OBSERVATIONS, sort_position=LONG))
    archive.write(
        sort_with_position(observations, [*SITE_HOUR, "row_id"], "sort_position")
    )
    return archive
