"""Build the daily aggregate's (hour_label, reading) array and convert it between array, map and JSON forms."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationmart.functions.measures import nan_to_null
from stationmart.functions.times import DAYTIME_LABELS
from stationmart.schemas import HOURLY_READINGS


def daytime_readings(hourly_values: Sequence[tuple[Column, Column]]) -> Column:
    """Build the readings array from one (is_present, reading) pair per daytime hour."""
    entries = (
        F.when(is_present, F.struct(F.lit(label), reading))
        for label, (is_present, reading) in zip(DAYTIME_LABELS, hourly_values)
    )
    return F.array_compact(
        F.array(*(entry.cast(HOURLY_READINGS.elementType) for entry in entries))
    ).cast(HOURLY_READINGS)


def readings_map(entries: Column | str) -> Column:
    """Convert entries to a map sorted by label, dropping null labels and keeping the last entry for each label."""

    def upsert_entry(acc: Column, entry: Column) -> Column:
        other_entries = F.filter(
            acc, lambda existing: existing.hour_label != entry.hour_label
        )
        return F.array_append(
            other_entries, entry.withField("reading", nan_to_null(entry.reading))
        )

    labelled_entries = F.filter(entries, lambda entry: entry.hour_label.isNotNull())
    return F.map_from_entries(
        F.sort_array(
            F.aggregate(labelled_entries, F.array().cast(HOURLY_READINGS), upsert_entry)
        )
    )


def readings_to_json(entries: Column | str) -> Column:
    """Serialize entries as a JSON object keyed by hour label, e.g. {"08:00":12.0,"09:00":null}."""
    return F.to_json(readings_map(entries))


def readings_from_json(json_text: Column | str) -> Column:
    return F.map_entries(F.from_json(json_text, "map<string,double>")).cast(
        HOURLY_READINGS
    )
