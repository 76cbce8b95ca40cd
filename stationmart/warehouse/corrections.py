"""Row-level handling of duplicates, corrections and late-arriving reports, without reloading a batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationmart.functions.measures import zero_filled_mean
from stationmart.functions.times import batch_month, is_daytime, month_of
from stationmart.operators.grouping import aggregate_duplicates, last_per_group
from stationmart.schemas import (
    DAY,
    HOUR,
    MEASURE_FIELDS,
    MEASURES,
    SITE,
    SITE_HOUR,
    SITE_HOUR_FIELDS,
    STRING,
    TEMPERATURE,
    schema,
)
from stationmart.sources.folders import Folder
from stationmart.sources.tables import Table
from stationmart.warehouse.loading import collect_batch_ids
from stationmart.warehouse.validation import get_valid_reports


def current_hours_table(folder: Folder) -> Table:
    table_schema = schema(
        SITE_HOUR_FIELDS, schema(dt=STRING), MEASURE_FIELDS, merge_action=STRING
    )
    return Table(folder, "current_hours", table_schema, (DAY,))


def upsert_hours(table: Table, delivery_df: DataFrame) -> None:
    """Upsert raw reports into a `current_hours_table`, rewriting only the affected date partitions.

    Each site-hour takes all its measures from its last report in the delivery, ordered by batch and then `row_id`.
    `merge_action` is `kept` for the initial load, and `updated` or `inserted` for rows from later deliveries.
    """
    reports = get_valid_reports(delivery_df).select(
        *SITE_HOUR, "dt", "row_id", *MEASURES
    )
    is_initial_load = not table.folder.exists()

    def merge_reports(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        combined_df = existing_df.unionByName(
            updates_df.withColumn("is_new", F.lit(True)), allowMissingColumns=True
        )
        candidate = F.struct("is_new", "dt", "row_id", *MEASURES).alias("winner")
        max_exprs = [F.max(name).alias(name) for name in ("winner", "merge_action")]
        n_rows = existing_df.count() + delivery_df.count()
        latest_df = aggregate_duplicates(
            combined_df.select(*SITE_HOUR, candidate, "merge_action"),
            SITE_HOUR,
            max_exprs,
            n_rows,
        )
        action = (
            F.when(F.isnull("winner.is_new"), F.col("merge_action"))
            .when(F.isnotnull("merge_action"), "updated")
            .otherwise("kept" if is_initial_load else "inserted")
        )
        value_columns = (f"winner.{name}" for name in ("dt", *MEASURES))
        return latest_df.select(
            *SITE_HOUR, *value_columns, action.alias("merge_action")
        )

    table.merge(reports, merge_reports)


def diff_resent_batches(original_df: DataFrame, resent_df: DataFrame) -> DataFrame:
    """Return the site-hours that the resent batches would add, remove or change, with old and new temperatures."""
    key_columns = ["dt", *SITE_HOUR]

    def get_latest_reports(df: DataFrame, alias: str) -> DataFrame:
        latest_df = last_per_group(
            get_valid_reports(df), key_columns, ["row_id"], MEASURES
        )
        return latest_df.select(*key_columns, F.struct(*MEASURES).alias(alias))

    replaced_df = original_df.filter(F.col("dt").isin(collect_batch_ids(resent_df)))
    old, new = F.col("old"), F.col("new")
    n_changed = sum((~old[name].eqNullSafe(new[name])).cast("int") for name in MEASURES)
    change_kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(n_changed > 0, "changed")
    )
    joined_df = get_latest_reports(replaced_df, "old").join(
        get_latest_reports(resent_df, "new"), key_columns, "full"
    )
    return joined_df.filter(change_kind.isNotNull()).select(
        *key_columns,
        change_kind.alias("change_kind"),
        F.when(change_kind == "changed", n_changed).alias("changed_measures"),
        old[TEMPERATURE].alias("old_temp"),
        new[TEMPERATURE].alias("new_temp"),
    )


def compute_restated_means(observations: DataFrame) -> DataFrame:
    """Return the daytime mean before and after including late reports, for each affected site-day.

    A report is late if its batch month is later than its observation month.
    """
    is_late = F.col("late")
    temperature = F.col(TEMPERATURE)
    daytime_df = get_valid_reports(observations).filter(is_daytime(HOUR))
    by_site_day = daytime_df.withColumn(
        "late", month_of(DAY) < batch_month("dt")
    ).groupBy(SITE, DAY)
    return by_site_day.agg(
        F.count_if(~is_late).alias("on_time_rows"),
        F.count_if(is_late).alias("late_rows"),
        F.try_divide(F.sum(F.when(~is_late, temperature)), F.count_if(~is_late)).alias(
            "avg_before"
        ),
        zero_filled_mean(temperature).alias("avg_after"),
    ).filter(F.col("late_rows") > 0)
