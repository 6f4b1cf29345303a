"""Time rendering in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock reading of an instant, as TIMESTAMP_NTZ."""
    seconds = (F.unix_micros(ts) / F.lit(1_000_000).cast("decimal(10,0)")).cast("decimal(18,6)")
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) + F.make_dt_interval(secs=seconds)


def utc_date_string(ts: Column) -> Column:
    """yyyy-MM-dd of the instant in UTC."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM-dd")


def utc_month(ts: Column) -> Column:
    """First day of the instant's calendar month in UTC, as DATE."""
    return F.trunc(F.to_date(utc_wall_clock(ts)), "month")


def rfc3339_utc(ts: Column) -> Column:
    """RFC 3339 in UTC ending in Z, with fractional seconds only when non-zero, no trailing zeros."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    frac = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
    return F.concat(
        F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(micros != 0, F.concat(F.lit("."), frac)).otherwise(F.lit("")),
        F.lit("Z"),
    )
