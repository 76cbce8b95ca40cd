"""Date and time expressions. Reports have no time zone, and results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationmart.functions.measures import as_column

# Daytime is 08:00 to 16:00 inclusive.
DAYTIME_HOURS = range(8, 17)
DAYTIME_LABELS = [f"{hour:02d}:00" for hour in DAYTIME_HOURS]

# Matches a date in the years 0001-9999 followed by an unvalidated nine-character time suffix such as T00:00:00.
_DATE_WITH_TIME = r"(?s)\A(?!0000)\d{4}-\d\d-\d\d.{9}\z"


def date_part(text: Column | str) -> Column:
    """Extract the date without validating the format. The input must be a string that `report_date` accepts."""
    return F.substring(text, 1, 10).try_cast("date")


def report_date(text: Column | str) -> Column:
    """Parse the date from a string like 2024-01-23T00:00:00. Returns null if the format or the date is invalid."""
    return F.when(as_column(text).rlike(_DATE_WITH_TIME), date_part(text))


def is_valid_hour(hour: Column | str) -> Column:
    hour = as_column(hour)
    return hour.isNotNull() & hour.between(0, 23)


def is_daytime(hour: Column | str) -> Column:
    return as_column(hour).between(DAYTIME_HOURS[0], DAYTIME_HOURS[-1])


def day_night(hour: Column | str) -> Column:
    """Return "D" for daytime hours and "N" otherwise."""
    return F.when(is_daytime(hour), "D").otherwise("N")


def hour_label(hour: Column | str) -> Column:
    """Format an hour as HH:00, e.g. 7 as 07:00. Fails the job if the hour is null or outside 0-23."""
    hour_str = as_column(hour).cast("string")
    error_message = F.concat(
        F.lit("Not an hour of the day: "), F.coalesce(hour_str, F.lit("null"))
    )
    label = F.concat(F.lpad(hour_str, 2, "0"), F.lit(":00"))
    return F.when(is_valid_hour(hour), label).otherwise(F.raise_error(error_message))


def month_of(date: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return F.substring(as_column(date).cast("string"), 1, 7)


def batch_month(batch_id: Column | str) -> Column:
    """Extract the yyyy-MM month from a yyyyMMdd batch ID."""
    return F.concat(
        F.substring(batch_id, 1, 4), F.lit("-"), F.substring(batch_id, 5, 2)
    )


def epoch_hour(date: Column | str, hour: Column | str) -> Column:
    """Return whole hours since 1970-01-01 00:00, so time differences can be computed by subtraction."""
    return F.unix_date(date) * 24 + as_column(hour)


def hour_timestamp(epoch_hours: Column | str) -> Column:
    """Convert an `epoch_hour` value to a timestamp without time zone."""
    return F.timestamp_add(
        "HOUR", epoch_hours, F.lit("1970-01-01").cast("timestamp_ntz")
    )
