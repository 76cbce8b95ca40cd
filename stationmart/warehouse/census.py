"""Summary statistics needed for loading and cleaning, computed in a single pass over the raw reports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationmart.operators.ordering import Sample
from stationmart.schemas import SITE_HOUR, TEMPERATURE
from stationmart.sources.scratch import materialize
from stationmart.warehouse.validation import is_valid, normalize_types

# Sample about one in this many reports. The sample is only used to balance partitions and does not affect results.
SAMPLE_EVERY = 256
_SAMPLE_COLUMNS = ["row_id", *SITE_HOUR, TEMPERATURE]


@dataclass(frozen=True)
class Census:
    """Report statistics. `groups` holds the `count` of valid reports per group; a group may span multiple rows."""

    groups: DataFrame
    batch_ids: list[str]
    n_rows: int

    @classmethod
    def take(
        cls,
        observations: DataFrame,
        group_by: Sequence[Column | str],
        *agg_exprs: Column,
    ) -> "Census":
        """Aggregate reports by batch and `group_by`. `batch_ids` includes batches with only invalid reports."""
        is_sampled = F.pmod(F.xxhash64("row_id"), F.lit(SAMPLE_EVERY)) == 0
        sample_columns = (
            F.when(is_sampled, F.col(name)).alias(f"drawn_{name}")
            for name in _SAMPLE_COLUMNS
        )
        reports = normalize_types(observations.withColumn("valid", is_valid()))
        counts_df = reports.groupBy("dt", "valid", *group_by, *sample_columns).agg(
            F.count("*").alias("count"), *agg_exprs
        )
        stats_df = materialize(counts_df, "census")
        batch_sizes = dict(stats_df.groupBy("dt").sum("count").collect())
        return cls(
            stats_df.filter("valid"), sorted(batch_sizes), sum(batch_sizes.values())
        )

    def sample(self) -> Sample:
        """Return each sampled report's batch, id, site, time and temperature, with its sampling weight as `count`."""
        sample_columns = (
            F.col(f"drawn_{name}").alias(name) for name in _SAMPLE_COLUMNS
        )
        sample_df = self.groups.filter("drawn_row_id is not null").select(
            "dt", *sample_columns, F.lit(SAMPLE_EVERY).alias("count")
        )
        return Sample(sample_df, 1 / SAMPLE_EVERY)
