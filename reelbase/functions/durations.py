"""Duration texts to seconds, and seconds to human labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 durations with weeks, days, hours, minutes and seconds (fraction allowed and
# dropped). At least one part; a T must be followed by at least one part.
ISO_DURATION = (
    r"^P(?!\z)(?:(\d+)W)?(?:(\d+)D)?"
    r"(?:T(?=\d)(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:\.\d+)?S)?)?\z"
)

# The extractor reads only a leading PT with hours, minutes and seconds.
PT_PREFIX = r"^PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?"


def _part(text: Column, pattern: str, group: int) -> Column:
    """A part's number: 0 if it is absent, null if it does not fit in 64 bits."""
    digits = F.regexp_extract(text, pattern, group)
    return F.when(digits == "", F.lit(0).cast("bigint")).otherwise(digits.try_cast("bigint"))


def _weighted_sum(parts: list[Column], weights: list[int]) -> Column:
    """Sum of part x weight; null if it does not fit in 64 bits (read as invalid)."""
    total = F.lit(0).cast("bigint")
    for part, weight in zip(parts, weights):
        total = F.try_add(total, F.try_multiply(part, F.lit(weight).cast("bigint")))
    return total


def iso_seconds(text: Column) -> Column:
    """Whole seconds of an ISO 8601 duration; 0 when missing or invalid."""
    parts = [_part(text, ISO_DURATION, g) for g in range(1, 6)]
    total = _weighted_sum(parts, [604800, 86400, 3600, 60, 1])
    return F.coalesce(F.when(text.rlike(ISO_DURATION), total), F.lit(0)).cast("bigint")


def extractor_seconds(text: Column) -> Column:
    """Seconds of the longest leading PT-hours-minutes-seconds prefix; 0 otherwise."""
    parts = [_part(text, PT_PREFIX, g) for g in range(1, 4)]
    total = _weighted_sum(parts, [3600, 60, 1])
    return F.coalesce(F.when(text.rlike(PT_PREFIX), total), F.lit(0)).cast("bigint")


def humanize(seconds: Column) -> Column:
    """Label seconds in milliseconds, seconds, minutes or hours with two decimals.

    The unit is chosen on the unrounded value; the two decimals are the correctly
    rounded value of the double (ties on the exact binary value go to even).
    """
    x = seconds.cast("double")

    def fmt(value: Column, unit: str) -> Column:
        return F.concat(F.call_function("format_number", value, F.lit("0.00")), F.lit(unit))

    return (
        F.when(x < 1, fmt(x * 1000, " milliseconds"))
        .when(x < 60, fmt(x, " seconds"))
        .when(x < 3600, fmt(x / 60, " minutes"))
        .when(x.isNotNull(), fmt(x / 3600, " hours"))
    )
