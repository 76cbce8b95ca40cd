"""One-day-ahead forecast of each site's daytime mean temperature.

A single regression, shared by all sites, predicts the next day's change from today's deviations from the
site's recent days, from other sites in its location, and from the day's hourly readings. All features are
differences, so a model trained on one season generalizes to the next.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationmart.analysis.series import (
    LOCATION_KEY,
    SITE_KEY,
    lookback_window,
    with_day_no,
)
from stationmart.functions.measures import finite
from stationmart.models.linear import RidgeFit
from stationmart.operators.grouping import last_per_group
from stationmart.operators.lookup import materialize_and_join
from stationmart.schemas import DAY
from stationmart.sources.scratch import materialize

# Lookback windows that the current day is compared with, as (start, end) in days ago.
LOOKBACKS = {
    "vs_yesterday": (1, 1),
    "vs_two_days_ago": (2, 2),
    "vs_week": (7, 1),
    "vs_month": (28, 1),
}
FEATURES = [*LOOKBACKS, *(f"local_{name}" for name in LOOKBACKS), "vs_readings"]


def forecast_next_day(daily: DataFrame, test_months: int = 2) -> DataFrame:
    """Train on all but the latest `test_months` calendar months, and forecast each day of the test period.

    A site-day is forecast if the site has a value on the previous day, using only data up to that previous day.
    """
    site_days = materialize(_site_features(daily), "site-days")
    location_means = site_days.groupBy(LOCATION_KEY, DAY).agg(
        *(F.avg(name).alias(f"local_{name}") for name in LOOKBACKS)
    )
    examples = materialize_and_join(
        site_days.filter(F.col("next_temp").isNotNull()),
        location_means,
        [LOCATION_KEY, DAY],
    ).withColumns(
        {
            DAY: F.date_add(DAY, 1),
            "change": finite(F.col("next_temp") - F.col("avg_temp")),
        }
    )
    first_test_day = F.unix_date(
        F.add_months(F.trunc(F.max(DAY), "month"), 1 - test_months)
    )
    is_test = F.unix_date(DAY) >= F.lit(site_days.agg(first_test_day).first()[0])
    model = RidgeFit(examples.filter(~is_test), FEATURES, "change")
    return examples.filter(is_test).select(
        SITE_KEY,
        DAY,
        F.col("avg_temp").alias("previous_temp"),
        F.col("next_temp").alias("actual_temp"),
        (F.coalesce(finite("avg_temp"), F.lit(0.0)) + model.prediction()).alias(
            "predicted_temp"
        ),
    )


def _site_features(daily: DataFrame) -> DataFrame:
    columns = ["avg_temp", "middle_reading", LOCATION_KEY]
    valid = daily.filter(~F.isnan("avg_temp")).withColumn(
        "middle_reading", _median_reading()
    )
    site_days = with_day_no(last_per_group(valid, [SITE_KEY, DAY], columns, columns))
    avg_temp = finite("avg_temp")
    return site_days.select(
        LOCATION_KEY,
        SITE_KEY,
        DAY,
        "avg_temp",
        F.max("avg_temp").over(lookback_window(-1, -1)).alias("next_temp"),
        (avg_temp - F.col("middle_reading")).alias("vs_readings"),
        *(
            (avg_temp - F.avg(avg_temp).over(lookback_window(*bounds))).alias(name)
            for name, bounds in LOOKBACKS.items()
        ),
    )


def _median_reading() -> Column:
    """Return the day's median reading, which unlike the mean is robust to gaps and spikes."""
    readings = F.sort_array(
        F.array_compact(
            F.transform("temperature.reading", lambda reading: finite(reading))
        )
    )
    return F.get(readings, (F.size(readings) / 2).cast("int"))
