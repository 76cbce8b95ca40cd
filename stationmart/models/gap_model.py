"""Estimates for missing temperatures, even where a site has no reading for days.

A temperature is taken as the network's mean in that hour, plus the site's usual departure at that time of
day, plus a residual. A regression learns the residual from the other sites of the region in the same hour,
from the site's own days before and after, and from its wind, visibility and pressure. Where the day has
other readings, a second set of coefficients uses those too.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stationmart.analysis.series import latest_non_null, with_day_no
from stationmart.functions.measures import finite, measured
from stationmart.functions.times import is_daytime
from stationmart.models.linear import RidgeFit
from stationmart.operators.lookup import materialize_and_join
from stationmart.schemas import DAY, HOUR, SITE, SITE_HOUR, TEMPERATURE
from stationmart.sources.scratch import materialize
from stationmart.warehouse.validation import get_valid_reports

OTHER_MEASURES = ("wind_speed", "visibility", "pressure")
WHOLE_DAY_FEATURES = [
    "regional",
    "day_before",
    "day_after",
    *OTHER_MEASURES,
    "clear_sky",
]
SAME_DAY_FEATURES = ["rest_of_day", "adjacent_hours"]


def last_digit_holdout() -> Column:
    """A hold-out of one day in ten at every site: its code and the day of the month end in the same digit."""
    return F.abs(F.col(SITE) % 10) == F.dayofmonth(DAY) % 10


def estimate_gaps(observations: DataFrame, held_out: Column | None = None) -> DataFrame:
    """A `predicted_temp` for each reported site-hour that has no reading or is held out.

    `held_out` is a condition on site, date and hour. The temperatures that it covers are returned as
    `actual_temp`, to measure the model by, and play no other part.
    """
    held_out = F.lit(False) if held_out is None else held_out
    hours = materialize(_aggregate_site_hours(observations), "site-hours")
    residuals = _with_site_features(
        hours.withColumn("known", F.when(~held_out, finite("actual_temp")))
    )
    rows = _with_regional_feature(materialize(residuals, "residuals"))
    fit = RidgeFit(rows, WHOLE_DAY_FEATURES + SAME_DAY_FEATURES, "residual")
    residual = F.when(
        F.col("rest_of_day").isNull(), fit.prediction(WHOLE_DAY_FEATURES)
    ).otherwise(fit.prediction())
    wanted = rows.filter(held_out | F.col("actual_temp").isNull())
    return wanted.select(
        *SITE_HOUR, "actual_temp", (F.col("usual") + residual).alias("predicted_temp")
    )


def _aggregate_site_hours(observations: DataFrame) -> DataFrame:
    # As a number, the region keeps this a hash aggregate. Sites without a region form one of their own.
    region = F.when(F.col("region").isNotNull(), F.xxhash64("region"))
    return (
        get_valid_reports(observations)
        .groupBy(*SITE_HOUR)
        .agg(
            latest_non_null(F.col(TEMPERATURE)).alias("actual_temp"),
            F.coalesce(latest_non_null(region), F.lit(0)).alias("region"),
            *(latest_non_null(measured(name)).alias(name) for name in OTHER_MEASURES),
        )
    )


def _with_site_features(hours: DataFrame) -> DataFrame:
    """Add the `usual` temperature, the `residual`, and the features that come from the site's own series."""
    site = Window.partitionBy(SITE)
    site_day = Window.partitionBy(SITE, DAY).orderBy(HOUR)
    by_date = site.orderBy("day_no")
    departure = F.col("known") - F.col("level")
    residual = F.col("residual")
    time_of_day = _shrunk_mean(
        departure - F.col("site_offset"), Window.partitionBy(SITE, HOUR)
    )
    whole_day = site_day.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        materialize_and_join(
            with_day_no(hours), _network_hourly_means(hours), [DAY, HOUR]
        )
        .withColumns(
            {
                "site_offset": _shrunk_mean(departure, site),
                **{
                    name: F.col(name) - F.avg(name).over(site)
                    for name in OTHER_MEASURES
                },
            }
        )
        .withColumn("usual", F.col("level") + F.col("site_offset") + time_of_day)
        .withColumn("residual", F.col("known") - F.col("usual"))
        .withColumns(
            {
                "day_before": F.avg(residual).over(by_date.rangeBetween(-1, -1)),
                "day_after": F.avg(residual).over(by_date.rangeBetween(1, 1)),
                "rest_of_day": _leave_one_out_mean(
                    *_total_and_count(residual, whole_day)
                ),
                "adjacent_hours": _leave_one_out_mean(
                    *_total_and_count(residual, site_day.rangeBetween(-1, 1))
                ),
                # A clear sky warms the day and cools the night.
                "clear_sky": F.col("visibility")
                * F.when(is_daytime(HOUR), 1).otherwise(-1),
            }
        )
        .drop("known", "level", "site_offset", "day_no")
    )


def _network_hourly_means(hours: DataFrame) -> DataFrame:
    """The network's mean in each hour; for an hour without readings that of the day, or of all time."""
    levels = materialize(
        hours.groupBy(DAY, HOUR).agg(F.avg("known").alias("level")), "levels"
    )
    overall = levels.agg(F.avg("level")).scalar()
    level = F.coalesce(
        "level", F.avg("level").over(Window.partitionBy(DAY)), overall, F.lit(0.0)
    )
    return levels.withColumn("level", level)


def _with_regional_feature(rows: DataFrame) -> DataFrame:
    region_hour = ["region", DAY, HOUR]
    totals = rows.groupBy(*region_hour).agg(
        F.sum("residual").alias("total"), F.count("residual").alias("n")
    )
    regional = _leave_one_out_mean(F.col("total"), F.col("n") + 1)
    return materialize_and_join(rows, totals, region_hour).withColumn(
        "regional", regional
    )


def _total_and_count(value: Column, window: WindowSpec) -> tuple[Column, Column]:
    return F.sum(value).over(window), F.count(value).over(window)


def _shrunk_mean(value: Column, window: WindowSpec) -> Column:
    """A mean with one extra zero in it, which makes it cautious for few values and zero for none."""
    total, count = _total_and_count(value, window)
    return F.coalesce(total, F.lit(0.0)) / (count + 1)


def _leave_one_out_mean(total: Column, count: Column) -> Column:
    """A group's mean residual without the row's own, which a feature must not give away."""
    own = F.col("residual")
    return F.try_divide(
        total - F.coalesce(own, F.lit(0.0)), count - own.isNotNull().cast("int")
    )
