"""Site temperature offsets: a daily value is modeled as its location's level on that date plus a site offset.

Levels and offsets are fitted by alternating least squares. This avoids the seasonal bias that a simple mean
would have for a site that reported only in summer.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationmart.analysis.series import LOCATION_KEY, SITE_KEY, daily_series
from stationmart.operators.lookup import materialize_and_join
from stationmart.schemas import DAY
from stationmart.sources.scratch import materialize

_SERIES_KEYS = [LOCATION_KEY, SITE_KEY]
_LOCATION_DAY_KEYS = [LOCATION_KEY, DAY]


def fit_site_offsets(
    daily: DataFrame, n_iterations: int = 10, max_broadcast_bytes: int = 16 << 20
) -> DataFrame:
    """Return the `site_offset` after `n_iterations` and the residual `rmse`, per location and site.

    If the levels, one per location and date, fit in `max_broadcast_bytes`, the values are repartitioned by site
    once and the levels are broadcast in each iteration. Otherwise every iteration joins to materialized levels.
    """
    values = materialize(daily_series(daily, LOCATION_KEY), "values")
    level_bytes = (
        values.select(*_LOCATION_DAY_KEYS)
        .distinct()
        .agg(F.sum(F.octet_length(LOCATION_KEY) + 40))
    )
    can_broadcast = (level_bytes.first()[0] or 0) <= max_broadcast_bytes
    if can_broadcast:
        values = values.repartition(*_SERIES_KEYS)

    value = F.col("avg_temp")
    level = F.col("level")
    offset = F.col("site_offset")
    fitted = values.withColumns({"level": F.lit(0.0), "site_offset": F.lit(0.0)})
    for _ in range(n_iterations):
        levels = fitted.groupBy(*_LOCATION_DAY_KEYS).agg(
            F.avg(value - offset).alias("level")
        )
        if can_broadcast:
            with_levels = values.join(F.broadcast(levels), _LOCATION_DAY_KEYS)
        else:
            with_levels = materialize_and_join(values, levels, _LOCATION_DAY_KEYS)
        fitted = with_levels.withColumn(
            "site_offset", F.avg(value - level).over(Window.partitionBy(*_SERIES_KEYS))
        )
    return fitted.groupBy(*_SERIES_KEYS).agg(
        F.count("*").alias("n_days"),
        F.max(offset).alias("site_offset"),
        F.sqrt(F.avg(F.pow(value - level - offset, 2))).alias("rmse"),
    )
