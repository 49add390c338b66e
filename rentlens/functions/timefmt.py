"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def batch_id(batch_ts: Column) -> Column:
    """Batch id of a zone-less batch time, as yyyyMMdd_HHmmss."""
    return F.date_format(batch_ts, "yyyyMMdd_HHmmss")


def iso_date(ts: Column) -> Column:
    """ISO yyyy-MM-dd date of a zone-less time."""
    return F.date_format(ts, "yyyy-MM-dd")


def hour_start_ntz(ts: Column) -> Column:
    """Start of the hour of a zone-less time, still zone-less."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def hour_start_utc(ts: Column) -> Column:
    """Start of the UTC hour of an instant, computed on epoch microseconds."""
    micros = F.unix_micros(ts)
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, hour))


def utc_wall_clock(ts: Column) -> Column:
    """The zone-less UTC wall-clock time of an instant, whatever the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    seconds = (F.unix_micros(ts) / F.lit(1_000_000)).cast("decimal(18,6)")
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
