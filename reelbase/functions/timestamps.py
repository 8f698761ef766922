"""Timestamps rendered as UTC text whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def utc_text(ts: Column) -> Column:
    """ISO text of a timestamp in UTC, ending in ``Z``, with any fraction of a second.

    Counted from the epoch on a clock without time zone, so the session's zone and its
    daylight-saving gaps play no part.
    """
    micros = F.unix_micros(ts)
    clock = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        F.expr("0"), F.expr("0"), F.expr("0"), (micros / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)"))
    return F.concat(F.replace(clock.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z"))


def utc_timestamp(text: Column) -> Column:
    """Timestamp of ISO text ending in ``Z`` (UTC); other or unparsable text gives null."""
    return F.when(text.endswith("Z"), text.try_cast("timestamp"))
