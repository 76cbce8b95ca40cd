"""Load batches of reports into the star schema.

All batches are processed in a single set of Spark jobs, with the same result as loading them sequentially
in ascending ID order. Each batch overwrites any data previously loaded under its ID.
"""

import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationmart.concurrency import run_concurrently
from stationmart.functions.times import month_of
from stationmart.schemas import DAY, HOUR, OBSERVATIONS
from stationmart.sources import csv_lines
from stationmart.sources.csv_folder import read_batch_lines
from stationmart.sources.csv_headers import parse_by_header
from stationmart.sources.folders import Folder
from stationmart.sources.scratch import scratch_scope
from stationmart.sources.tables import SHARD
from stationmart.warehouse.census import Census
from stationmart.warehouse.cleaning import Adjacency
from stationmart.warehouse.dimensions import Dimension
from stationmart.warehouse.star import DIMENSION_COLUMNS, derive_star
from stationmart.warehouse.store import StarStore
from stationmart.warehouse.validation import (
    RejectedBatchError,
    get_invalid_reports,
    require_valid_batches,
)

log = logging.getLogger(__name__)


def _log_write(table: str, batch_ids: Sequence[str]) -> None:
    log.info("Wrote %s for %s", table, ", ".join(batch_ids))


@dataclass(frozen=True)
class LoadOptions:
    """Options for a batch load.

    strict: reject a batch with any validation error before writing, instead of quarantining its invalid rows.
    replace_month: also overwrite other batches' aggregate rows for the batch's month.
    adjacency: which neighboring reports can be used to fill missing values.
    by_header: resolve CSV columns by header name, and accept 8.0 or 1e3 as integers.
    after_write: callback invoked with the table name and batch IDs after each write. Raising aborts the load.
    """

    strict: bool = False
    replace_month: bool = False
    adjacency: Adjacency = Adjacency()
    by_header: bool = False
    after_write: Callable[[str, Sequence[str]], None] = _log_write


def collect_batch_ids(df: DataFrame) -> list[str]:
    """Return the distinct batch IDs in ascending order. IDs are dates, so the list is small enough to collect."""
    return sorted(row.dt for row in df.select("dt").distinct().collect())


def load_batches(
    observations: DataFrame,
    store: StarStore,
    batch_ids: Sequence[str] | None = None,
    options: LoadOptions = LoadOptions(),
) -> None:
    """Load the given batches of raw reports (all by default). Raise if a requested batch has no rows."""
    if batch_ids is not None:
        observations = observations.filter(F.col("dt").isin(list(batch_ids)))
    with scratch_scope():
        census = Census.take(observations, DIMENSION_COLUMNS)
        if missing_ids := sorted(set(batch_ids or ()).difference(census.batch_ids)):
            raise ValueError(f"The input has no rows for the batches {missing_ids}")
        _load(observations, store, census.batch_ids, options, census)


def load_month(observations: DataFrame, store_root: str, batch_id: str) -> None:
    """Run the monthly load, overwriting the batch's existing facts and its entire month in the aggregate."""
    store = StarStore(observations.sparkSession, store_root)
    load_batches(observations, store, [batch_id], LoadOptions(replace_month=True))


def resume_load(
    observations: DataFrame, store: StarStore, options: LoadOptions = LoadOptions()
) -> list[str]:
    """Load the batches that are missing or incomplete in the store, and return their IDs.

    Batches are loaded one at a time, so an interruption loses at most one batch of work.
    """
    completed_ids = store.journal().complete_batches()
    pending_ids = [
        dt for dt in collect_batch_ids(observations) if dt not in completed_ids
    ]
    for dt in pending_ids:
        with scratch_scope():
            _load(observations.filter(F.col("dt") == dt), store, [dt], options)
    return pending_ids


def load_csv_folder(
    folder: Folder,
    store: StarStore,
    batch_ids: Sequence[str],
    options: LoadOptions = LoadOptions(),
) -> None:
    """Load the CSV files for the given batches. Raise if a requested batch has no files.

    A batch can span multiple files, so its lines have no defined order. Reports for the same site-hour
    are ordered by temperature instead, nulls first.
    """
    batch_ids = validate_batch_ids(batch_ids)
    with scratch_scope():
        lines = read_batch_lines(folder, batch_ids)
        parsed = csv_lines.parse_and_materialize(
            lines, parse_by_header if options.by_header else csv_lines.parse_lines
        )
        malformed = csv_lines.malformed_lines(parsed)
        observations = csv_lines.filter_valid_lines(parsed).select(*OBSERVATIONS.names)
        if options.strict:
            if line := malformed.first():
                raise RejectedBatchError(
                    f"Batch {line.dt} has a malformed line in {line.file_name}"
                )
            require_valid_batches(observations)
        store.malformed_lines.replace_partitions(malformed, batch_ids)
        adjacency_by_value = replace(options.adjacency, repeats_by_value=True)
        _load(
            observations,
            store,
            batch_ids,
            replace(options, strict=False, adjacency=adjacency_by_value),
        )


def _load(
    observations: DataFrame,
    store: StarStore,
    batch_ids: Sequence[str],
    options: LoadOptions,
    census: Census | None = None,
) -> None:
    batch_ids = validate_batch_ids(batch_ids)
    if not batch_ids:
        return
    if options.strict:
        require_valid_batches(observations)
    census = census or Census.take(observations, DIMENSION_COLUMNS)
    sample, sample_fraction = census.sample()
    journal = store.journal()
    journal.begin(batch_ids)

    def write_quarantine() -> None:
        store.quarantine.replace_partitions(
            get_invalid_reports(observations), batch_ids
        )
        options.after_write(store.quarantine.name, batch_ids)

    def write_dimension(dimension: Dimension, rows: DataFrame) -> DataFrame:
        merged = store.grow_dimension(dimension, rows, journal)
        options.after_write(dimension.table, batch_ids)
        return merged

    def write_facts() -> None:
        store.fact_table.replace_partitions(
            star.facts().withColumn(SHARD, fact_shard), batch_ids
        )
        options.after_write(store.fact_table.name, batch_ids)

    def stage_daily() -> Callable[[], None]:
        daily = (
            star.daily()
            .withColumn("obs_month", month_of(DAY))
            .withColumn(SHARD, daily_shard)
        )
        return store.stage_daily(daily, batch_ids, options.replace_month)

    # The number of noon reports approximates the number of site-days.
    noon_sample = sample.filter(F.col(HOUR) == 12).withColumn(
        "obs_month", month_of(DAY)
    )
    star, fact_shard, daily_shard, _ = run_concurrently(
        observations.sparkSession,
        lambda: derive_star(observations, options.adjacency, write_dimension, census),
        lambda: store.fact_table.shard_of(sample, sample_fraction),
        lambda: store.daily_table.shard_of(noon_sample, sample_fraction),
        write_quarantine,
    )
    commit_daily, _ = run_concurrently(
        observations.sparkSession, stage_daily, write_facts
    )
    commit_daily()
    options.after_write(store.daily_table.name, batch_ids)
    journal.finish(f"load-{journal.next_load_no}")


def validate_batch_ids(batch_ids: Sequence[str]) -> list[str]:
    """Return sorted, deduplicated batch IDs. They become folder names, so each must be exactly eight digits."""
    if invalid_ids := [dt for dt in batch_ids if not re.fullmatch("[0-9]{8}", dt)]:
        raise ValueError(f"Batch ids are written yyyyMMdd, unlike {invalid_ids}")
    return sorted(set(batch_ids))
