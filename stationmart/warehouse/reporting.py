"""Build the warehouse's main report: the site with the hottest day and its location."""

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame

from stationmart.functions.measures import TOLERANCE
from stationmart.operators.grouping import top_with_ties
from stationmart.schemas import CSV_FIELDS, CSV_HEADER, DAILY_AGGREGATE
from stationmart.sources.csv_export import read_csv, write_csv
from stationmart.sources.folders import Folder
from stationmart.warehouse.dimensions import GEO, SITES, join_dimension_attributes
from stationmart.warehouse.loading import LoadOptions, load_batches, load_csv_folder
from stationmart.warehouse.store import StarStore

_SOURCE_COLUMN_NAMES = dict(zip(CSV_FIELDS.names, CSV_HEADER.split(","))) | {
    "temperature": "Temperature"
}


class IncompleteStoreWarning(UserWarning):
    """Issued when a report is generated from a store with an interrupted load."""


def find_hottest_site_days(
    daily: DataFrame, geo: DataFrame, sites: DataFrame, tolerance: float = 0.0
) -> DataFrame:
    """Return all aggregate rows tied for the highest daytime mean, with their readings, region and site."""
    hottest_days = top_with_ties(
        daily.select(*DAILY_AGGREGATE.names), "avg_temp", tolerance=tolerance
    )
    return join_dimension_attributes(hottest_days, geo, sites)


def publish_csv(df: DataFrame, folder: Folder, name: str) -> DataFrame:
    """Export `df` as CSV to `<folder>/<name>`, overwriting any previous export, and return the rows read back."""
    return read_csv(write_csv(df, folder, name), df.schema)


def report_store(store: StarStore, delivered_names: bool = False) -> DataFrame:
    """Write the hottest site-days across all loaded batches to `<root>/report`, and return them.

    If `delivered_names` is set, use the column names from the source CSV header.
    Warn if a load was interrupted and not retried, since its batches may be missing or stale.
    """
    if incomplete_ids := sorted(store.journal().incomplete_batches()):
        warnings.warn(
            f"The batches {incomplete_ids} are not completely loaded",
            IncompleteStoreWarning,
            stacklevel=2,
        )
    report = find_hottest_site_days(
        store.daily(), store.dimension(GEO), store.dimension(SITES), TOLERANCE
    )
    return publish_csv(
        report.withColumnsRenamed(_SOURCE_COLUMN_NAMES) if delivered_names else report,
        store.root,
        "report",
    )


def load_then_report(
    observations: DataFrame,
    store_root: str,
    batch_ids: Sequence[str] | None = None,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Load batches into the store at `store_root`, then generate the report. Errors from either step propagate."""
    store = StarStore(observations.sparkSession, store_root)
    load_batches(observations, store, batch_ids, options)
    return report_store(store)


def report_csv_folder(
    folder: Folder, store_root: str, batch_ids: Sequence[str]
) -> DataFrame:
    """Load CSV batches, resolving columns by header, and export the report with the source column names."""
    store = StarStore(folder.spark, store_root)
    load_csv_folder(folder, store, batch_ids, LoadOptions(by_header=True))
    return report_store(store, delivered_names=True)
