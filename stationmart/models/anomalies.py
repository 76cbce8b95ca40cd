"""Anomaly scores for reports, from a multivariate normal model of each site and season.

The model has a mean and standard deviation for each measure and the correlations between them, so it also flags
a report whose values are individually normal but jointly unlikely. Three measures enter as derived features:

- The temperature's departure from other sites of the region in the same hour detects a spike that stays within
  the seasonal range, and a site with a persistent bias larger than its altitude could explain.
- The weather code is scored by how unusual the temperature is for that code across the network.
- The wind direction is scored by its distance from the site's prevailing direction.

Gross outliers are excluded from the fit, as they would inflate the standard deviation used to detect them. Where
a site has few values of a measure, its mean is shrunk toward the network mean.
"""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationmart.concurrency import run_concurrently
from stationmart.functions.measures import measured
from stationmart.functions.times import day_night, report_date
from stationmart.operators.lookup import materialize_and_join, lookup_join
from stationmart.schemas import DAY, HOUR, MEASURES, SITE, SITE_HOUR, TEMPERATURE
from stationmart.sources.scratch import materialize
from stationmart.warehouse.validation import rejection_reason

SEASONS = ["DJF", "MAM", "JJA", "SON"]
CODE = "significant_weather_code"
DEPARTURE = "regional_departure"
DIRECTION = "wind_direction"
# Valid instrument ranges: the code tables, and slightly beyond the recorded weather extremes.
VALID_RANGES = {
    DIRECTION: (0, 15),
    "wind_speed": (0, 250),
    "wind_gust": (0, 300),
    "visibility": (0, 500_000),
    TEMPERATURE: (-90, 60),
    "pressure": (500, 1100),
    CODE: (0, 30),
}
# Prior standard deviation of each measure, on the scales of `_clean_and_transform_measures`.
PRIOR_STDDEVS = {
    TEMPERATURE: 4.0,
    DEPARTURE: 1.5,
    "pressure": 10.0,
    "wind_speed": 1.0,
    "wind_gust": 1.0,
    "visibility": 50.0,
    CODE: 1.0,
}
# Weight, in reports, of the prior standard deviations and the zero-correlation prior.
PRIOR_REPORTS = 10
# The fit excludes values more than this many prior standard deviations from the site's mean.
GROSS_ERROR_SIGMAS = 4
# An out-of-range value is scored as this many standard deviations.
IMPOSSIBLE_SIGMAS = 20.0
# Maximum natural temperature offset between a site and its region, in degrees.
MAX_SITE_OFFSET = 6.0
# A region's sites are hashed into this many folds, and a site is compared with all folds but its own.
N_FOLDS = 8

_GROUP_KEYS = [SITE, "season", "day_night"]
_REGION_HOUR_KEYS = ["region", DAY, HOUR]
_MEASURES = list(PRIOR_STDDEVS)
_SKEWED_MEASURES = ["wind_speed", "wind_gust", "visibility"]


def score_reports(observations: DataFrame, review_threshold: float = 3.5) -> DataFrame:
    """Return one row per raw report, with its `anomaly_score` and its most anomalous measure.

    The score is the Mahalanobis distance over the available measures, mapped to a standard normal scale so that
    reports with different numbers of measures are comparable. It is null for a report with no measures. An
    invalid report has no site or season to be scored against; it is flagged for review with its rejection `reason`.
    """
    reports, network_means = _prepare_reports(observations)
    valid = reports.filter("reason is null")
    initial_fit = materialize(
        valid.groupBy(*_GROUP_KEYS).agg(
            F.count("*").alias("count"), *_smoothed_means(network_means)
        ),
        "first-fit",
    )
    outlier_flags = {
        m: F.abs(F.col(m) - F.col(f"mean_{m}")) > GROSS_ERROR_SIGMAS * PRIOR_STDDEVS[m]
        for m in _MEASURES
    }
    trimmed = lookup_join(valid, initial_fit, _GROUP_KEYS, key_counts=initial_fit)
    trimmed = trimmed.withColumns(
        {m: F.when(~is_outlier, F.col(m)) for m, is_outlier in outlier_flags.items()}
    )
    model = trimmed.groupBy(*_GROUP_KEYS).agg(
        *_smoothed_means(network_means),
        *_smoothed_stddevs(),
        *_correlations(),
        *_prevailing_wind(),
    )

    z_scores = {m: _z_score(m) for m in _MEASURES} | {DIRECTION: _direction_z_score()}
    standardized = materialize_and_join(
        reports, model, _GROUP_KEYS, "left", initial_fit
    ).withColumns(z_scores)
    n_measures = sum(F.col(m).isNotNull().cast("int") for m in z_scores) + F.col(
        "n_impossible"
    )
    direction_z = F.coalesce(DIRECTION, F.lit(0.0))
    squared_distance = (
        _squared_mahalanobis()
        + direction_z * direction_z
        + F.col("n_impossible") * IMPOSSIBLE_SIGMAS**2
    )
    max_deviation = F.greatest(
        *(F.struct(F.abs(m).alias("z"), F.lit(m).alias("measure")) for m in z_scores)
    )
    is_scored = F.col("reason").isNull() & (n_measures > 0)
    scored = standardized.withColumn("squared_distance", squared_distance).select(
        "row_id",
        *SITE_HOUR,
        "season",
        "reason",
        n_measures.alias("n_measures"),
        F.when(
            is_scored, _chi_squared_to_z_score(F.col("squared_distance"), n_measures)
        ).alias("anomaly_score"),
        F.when(is_scored, F.coalesce("first_impossible", max_deviation.measure)).alias(
            "oddest_measure"
        ),
    )
    return scored.withColumn(
        "needs_review",
        F.coalesce(F.col("anomaly_score") > review_threshold, F.isnotnull("reason")),
    )


def _prepare_reports(observations: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Return the materialized reports with all model features, and the network mean of each measure."""
    scaled = _clean_and_transform_measures(observations)
    valid = scaled.filter("reason is null")
    out_of_fold_means, (network_means, code_z_score) = run_concurrently(
        observations.sparkSession,
        lambda: materialize(_out_of_fold_means(valid), "panels"),
        lambda: _summarize_network(valid),
    )
    derived_columns = {
        DEPARTURE: F.col(TEMPERATURE) - F.get("others_means", _site_fold().cast("int")),
        CODE: code_z_score,
        "season": F.get(F.lit(SEASONS), (F.month(DAY) % 12 / 3).cast("int")),
        "day_night": day_night(HOUR),
    }
    enriched = (
        lookup_join(scaled, out_of_fold_means, _REGION_HOUR_KEYS, "left")
        .withColumns(derived_columns)
        .drop("region", "others_means")
    )
    return materialize(enriched, "reports"), network_means


def _clean_and_transform_measures(observations: DataFrame) -> DataFrame:
    """Count out-of-range values and set them to null. Square-root skewed measures to bring them closer to normal."""
    in_range = {name: measured(name).between(*VALID_RANGES[name]) for name in MEASURES}
    values = {
        name: F.sqrt(name) if name in _SKEWED_MEASURES else F.col(name).cast("double")
        for name in MEASURES
    }
    return observations.select(
        "row_id",
        SITE,
        report_date(DAY).alias(DAY),
        HOUR,
        "region",
        rejection_reason().alias("reason"),
        sum(F.when(~in_range[name], 1).otherwise(0) for name in MEASURES).alias(
            "n_impossible"
        ),
        F.coalesce(*(F.when(~in_range[name], name) for name in MEASURES)).alias(
            "first_impossible"
        ),
        *(F.when(in_range[name], values[name]).alias(name) for name in MEASURES),
    )


def _site_fold() -> Column:
    return F.pmod(F.xxhash64(SITE), F.lit(N_FOLDS))


def _out_of_fold_means(reports: DataFrame) -> DataFrame:
    """Compute out-of-fold mean temperatures per region and hour. A site with duplicate reports counts once."""
    sites = reports.dropna(subset=["region", TEMPERATURE]).groupBy(
        *_REGION_HOUR_KEYS, SITE
    )
    sites = sites.agg(F.avg(TEMPERATURE).alias(TEMPERATURE)).withColumn(
        "panel", _site_fold()
    )
    fold_temps = [
        F.when(F.col("panel") == fold, F.col(TEMPERATURE)) for fold in range(N_FOLDS)
    ]
    fold_totals = (
        F.struct(
            F.zeroifnull(F.sum(temp)).alias("total"), F.count(temp).alias("n_sites")
        )
        for temp in fold_temps
    )

    def mean_excluding_fold(_: Column, excluded_fold: Column) -> Column:
        other_folds = F.filter("panels", lambda _, fold: fold != excluded_fold)
        total, n_sites = (
            F.aggregate(other_folds[field], F.lit(0.0), lambda acc, x: acc + x)
            for field in ("total", "n_sites")
        )
        return F.try_divide(total, n_sites)

    region_hours = sites.groupBy(*_REGION_HOUR_KEYS).agg(
        F.array(*fold_totals).alias("panels")
    )
    return region_hours.select(
        *_REGION_HOUR_KEYS,
        F.transform("panels", mean_excluding_fold).alias("others_means"),
    )


def _summarize_network(reports: DataFrame) -> tuple[dict[str, float], Column]:
    """Return the mean of each measure, and the temperature z-score among reports with the same weather code.

    Collects at most one row per valid code, plus the grand total row.
    """
    base_measures = [TEMPERATURE, "pressure", *_SKEWED_MEASURES]
    agg_exprs = [
        F.grouping(CODE).alias("is_total"),
        _smoothed_stddev(TEMPERATURE).alias("spread"),
    ]
    rows = (
        reports.rollup(CODE)
        .agg(*agg_exprs, *(F.avg(name).alias(name) for name in base_measures))
        .collect()
    )
    means = dict.fromkeys(_MEASURES, 0.0) | {
        name: row[name] or 0.0 for row in rows if row.is_total for name in base_measures
    }
    stats_by_code = {row[CODE]: row for row in rows}

    def lookup_code_stat(field: str) -> Column:
        values = [
            stats_by_code[code][field] if code in stats_by_code else None
            for code in range(VALID_RANGES[CODE][1] + 1)
        ]
        return F.get(F.lit(values).cast("array<double>"), F.col(CODE).cast("int"))

    return means, (
        F.col(TEMPERATURE) - lookup_code_stat(TEMPERATURE)
    ) / lookup_code_stat("spread")


def _shrinkage_weight(n_values: Column) -> Column:
    return n_values / (n_values + PRIOR_REPORTS)


def _smoothed_means(network_means: dict[str, float]) -> list[Column]:
    """Shrink means toward the network mean, weighted as two reports, so a single value is not its own baseline."""
    means = {
        m: (F.zeroifnull(F.sum(m)) + 2 * network_means[m]) / (F.count(m) + 2)
        for m in _MEASURES
    }
    means[DEPARTURE] = F.greatest(
        F.least(means[DEPARTURE], F.lit(MAX_SITE_OFFSET)), F.lit(-MAX_SITE_OFFSET)
    )
    return [mean.alias(f"mean_{measure}") for measure, mean in means.items()]


def _smoothed_stddev(measure: str) -> Column:
    prior_variance = PRIOR_STDDEVS[measure] ** 2
    return F.sqrt(
        prior_variance
        + _shrinkage_weight(F.count(measure))
        * (F.zeroifnull(F.var_pop(measure)) - prior_variance)
    )


def _smoothed_stddevs() -> list[Column]:
    return [
        _smoothed_stddev(measure).alias(f"spread_{measure}") for measure in _MEASURES
    ]


def _wind_direction_components() -> dict[str, Column]:
    angle = F.col(DIRECTION) * (math.tau / (VALID_RANGES[DIRECTION][1] + 1))
    return {"east": F.sin(angle), "north": F.cos(angle)}


def _prevailing_wind() -> list[Column]:
    """Average the wind directions as unit vectors. A steadier direction gives a longer mean vector."""
    return [
        (F.avg(component) * _shrinkage_weight(F.count(DIRECTION))).alias(name)
        for name, component in _wind_direction_components().items()
    ]


def _direction_z_score() -> Column:
    squared_distance = sum(
        F.pow(component - F.col(name), 2)
        for name, component in _wind_direction_components().items()
    )
    return F.sqrt(
        squared_distance
        / (1 - sum(F.pow(name, 2) for name in _wind_direction_components()))
    )


def _correlations() -> list[Column]:
    columns = []
    for left, right in combinations(_MEASURES, 2):
        estimate = F.try_divide(
            F.covar_pop(left, right), F.stddev_pop(left) * F.stddev_pop(right)
        )
        shrunk = estimate * _shrinkage_weight(F.count(F.col(left) + F.col(right)))
        columns.append(F.coalesce(shrunk, F.lit(0.0)).alias(f"corr_{left}_{right}"))
    return columns


def _z_score(measure: str) -> Column:
    return (F.col(measure) - F.col(f"mean_{measure}")) / F.col(f"spread_{measure}")


def _squared_mahalanobis() -> Column:
    """Compute the squared Mahalanobis distance as the sum of squared whitened z-scores.

    Uses a Cholesky factorization vectorized over each batch of rows. As column expressions, it would generate a
    method too large for the JVM to compile. A missing measure gets a zero z-score and zero correlations, which
    gives exactly the distance over the measures that are present.
    """
    n_measures = len(_MEASURES)

    @F.arrow_udf("double")
    def squared_distance(*columns: pa.Array) -> pa.Array:
        values = [column.to_numpy(zero_copy_only=False) for column in columns]
        correlations = dict(
            zip(combinations(range(n_measures), 2), values[n_measures:])
        )
        present = [~np.isnan(z_score) for z_score in values[:n_measures]]
        cholesky_rows, whitened = [], []
        for i in range(n_measures):
            row_i = []
            for j, row_j in enumerate(cholesky_rows):
                correlation = np.where(present[i] & present[j], correlations[j, i], 0.0)
                row_i.append(
                    (correlation - sum(a * b for a, b in zip(row_i, row_j))) / row_j[j]
                )
            # Floor the variance, since correlations from different subsets of reports may be inconsistent.
            residual_stddev = np.sqrt(
                np.maximum(1.0 - sum(factor * factor for factor in row_i), 0.01)
            )
            predicted = sum(factor * z for factor, z in zip(row_i, whitened))
            whitened.append(
                (np.where(present[i], values[i], 0.0) - predicted) / residual_stddev
            )
            cholesky_rows.append([*row_i, residual_stddev])
        return pa.array(sum(z * z for z in whitened))

    return squared_distance(
        *_MEASURES,
        *(f"corr_{left}_{right}" for left, right in combinations(_MEASURES, 2)),
    )


def _chi_squared_to_z_score(chi_squared: Column, degrees_of_freedom: Column) -> Column:
    """Convert a chi-squared value to a z-score using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return (F.cbrt(chi_squared / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)
