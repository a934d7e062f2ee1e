"""Event-time windows: tumbling and sliding, aligned to the Unix epoch in UTC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def windowed(df: DataFrame, size: str = "5 seconds", slide: str | None = None, ts: str = "ts") -> DataFrame:
    """Add ``window_start`` and ``window_end`` for every window holding ``ts``.

    Windows are ``[start, start + size)``; with a ``slide`` each row appears in every
    overlapping window. Rows with a NULL time are dropped, as they belong to no window.
    """
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    return (
        df.where(F.col(ts).isNotNull())
        .withColumn("_w", w)
        .withColumn("window_start", F.col("_w.start"))
        .withColumn("window_end", F.col("_w.end"))
        .drop("_w")
    )


def utc_day(ts) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts) -> Column:
    """Start of the UTC hour holding an instant."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))
