"""Repair the daily aggregate from the hourly facts when the raw files are no longer available."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationmart.analysis.integrity import reconcile_aggregate
from stationmart.analysis.series import LOCATION_KEY, SITE_KEY
from stationmart.functions.measures import nan_to_null
from stationmart.functions.readings import daytime_readings
from stationmart.functions.times import DAYTIME_LABELS
from stationmart.operators.lookup import lookup_join
from stationmart.schemas import (
    BOOLEAN,
    DAILY_AGGREGATE,
    DAY,
    HOUR,
    STRING,
    TEMPERATURE,
    schema,
)
from stationmart.sources.folders import Folder
from stationmart.sources.scratch import materialize, scratch_scope
from stationmart.sources.tables import Table

_SITE_DAY_KEY = [SITE_KEY, DAY]


class RepairResult(NamedTuple):
    """The full repaired aggregate with new rows flagged as `rebuilt`, and the removed rows with their `finding`."""

    mended: Table
    removed: Table


def repair_aggregate(
    facts: DataFrame, daily: DataFrame, folder: Folder
) -> RepairResult:
    """Write a copy of `daily`, rebuilding every site-day that fails reconciliation from the facts.

    Facts are unordered, so the maximum temperature is used when an hour has multiple rows.
    """
    repaired_table = Table(
        folder, "daily_aggregate", schema(DAILY_AGGREGATE, rebuilt=BOOLEAN)
    )
    removed_table = Table(
        folder, "removed_rows", schema(DAILY_AGGREGATE, finding=STRING)
    )
    with scratch_scope():
        findings = materialize(
            reconcile_aggregate(facts, daily).select(
                *_SITE_DAY_KEY, "finding", "fact_mean"
            ),
            "findings",
        )
        daily_with_findings = lookup_join(daily, findings, _SITE_DAY_KEY, "left")
        removed_table.write(daily_with_findings.filter("finding is not null"))
        valid_rows = daily_with_findings.filter("finding is null").select(
            *DAILY_AGGREGATE.names, F.lit(False).alias("rebuilt")
        )
        repaired_table.write(
            valid_rows.unionByName(
                _rebuild_site_days(facts, findings.filter("fact_mean is not null"))
            )
        )
    return RepairResult(repaired_table, removed_table)


def _rebuild_site_days(facts: DataFrame, findings: DataFrame) -> DataFrame:
    daytime_facts = facts.filter(
        F.col(HOUR).isin(DAYTIME_LABELS) & F.col(LOCATION_KEY).isNotNull()
    )
    hour_conditions = [F.col(HOUR) == label for label in DAYTIME_LABELS]
    hourly_aggs = [
        (F.bool_or(cond), F.max(F.when(cond, nan_to_null(TEMPERATURE))))
        for cond in hour_conditions
    ]
    grouped = lookup_join(daytime_facts, findings, _SITE_DAY_KEY).groupBy(
        LOCATION_KEY, *_SITE_DAY_KEY, F.col("fact_mean").alias("avg_temp")
    )
    return grouped.agg(
        daytime_readings(hourly_aggs).alias("temperature"), F.lit(True).alias("rebuilt")
    )
