"""Surrogate key and site identifier expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationmart.functions.measures import as_column

_LOW_DIGITS = 10


def trimmed_name(name: Column | str, code: Column | str) -> Column:
    """Strip the " (code)" suffix from a site name. Trims by length without checking that the suffix matches."""
    return F.left(
        name, F.length(name) - F.length(as_column(code).cast("string")) - len(" ()")
    )


def natural_key(*parts: Column | str, separator: str = "") -> Column:
    """Concatenate the key parts, or return null if any is null. Without a separator, (AB, C) and (A, BC) collide."""
    first, *rest = (as_column(part).cast("string") for part in parts)
    return F.concat(first, *(F.concat(F.lit(separator), part) for part in rest))


def md5_decimal(text: Column | str) -> Column:
    """Return the MD5 digest of a UTF-8 string as an unsigned decimal string without leading zeros.

    The value has up to 39 digits, one more than Spark's maximum decimal precision. It is expressed as
    high * 2^64 + low, so the last ten digits and the leading digits can be computed separately and concatenated.
    """
    digest = F.md5(as_column(text).cast("binary"))
    high, low = (
        F.conv(F.substring(digest, start, 16), 16, 10).cast("decimal(20,0)")
        for start in (1, 17)
    )
    base = 10**_LOW_DIGITS
    quotient, remainder = divmod(2**64, base)
    tail = high * remainder + low
    head = high * quotient + F.call_function("div", tail, F.lit(base))
    digits = F.concat(
        head.cast("string"), F.lpad((tail % base).cast("string"), _LOW_DIGITS, "0")
    )
    return F.regexp_replace(digits, r"^0+(?=\d)", "")


def surrogate_key(*parts: Column | str, separator: str = "") -> Column:
    return md5_decimal(natural_key(*parts, separator=separator))
