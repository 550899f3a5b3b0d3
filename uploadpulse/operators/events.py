"""Projections and filters over upload events and the tables split from them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uploadpulse.functions import NS_PER_DAY, floor_div, shift_time

ATTRIBUTE_COLUMNS = ["ts", "item_id", "company_id", "category_id", "origin", "media", "country", "url_by_media"]
STATUS_COLUMNS = ["ts", "item_id", "is_created", "up_ts"]


def epoch_ns(t: dt.datetime | str) -> int:
    """Epoch nanoseconds of a UTC time given as a datetime or ISO text."""
    if isinstance(t, str):
        t = dt.datetime.fromisoformat(t)
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    delta = t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000_000 + delta.microseconds * 1000


def utc_datetime(t: dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime or ISO text."""
    if isinstance(t, str):
        t = dt.datetime.fromisoformat(t)
    return t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t.astimezone(dt.timezone.utc)


def attribute_rows(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The attribute columns of each event, with ``ts_ns`` as ``ts``, and the columns to ``keep``."""
    return events.select(F.col("ts_ns").alias("ts"), *ATTRIBUTE_COLUMNS[1:], *keep)


def status_rows(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The status columns of each event: ``is_created`` and ``up_ts`` (0 when missing), and the columns to ``keep``."""
    return events.select(F.col("ts_ns").alias("ts"), "item_id",
                         F.coalesce(F.col("is_created").cast("boolean"), F.lit(False)).alias("is_created"),
                         F.coalesce(F.col("up_ts"), F.lit(0)).cast("long").alias("up_ts"), *keep)


def since_day_start(df: DataFrame, as_of, ts_col: str = "ts_ns") -> DataFrame:
    """Rows with ``ts_col`` (epoch ns) in ``[UTC midnight of as_of, as_of)``.

    Both bounds are literals on the raw column, so the filter reaches the
    Parquet scan.
    """
    end = epoch_ns(as_of)
    start = end - end % NS_PER_DAY
    return df.where((F.col(ts_col) >= F.lit(start)) & (F.col(ts_col) < F.lit(end)))


def trailing_window(df: DataFrame, as_of, length_seconds: int = 60, ts_col: str = "date_create") -> DataFrame:
    """Rows with timestamp ``ts_col`` in ``[as_of - length, as_of)``."""
    end = utc_datetime(as_of)
    start = end - dt.timedelta(seconds=length_seconds)
    return df.where((F.col(ts_col) >= F.lit(start)) & (F.col(ts_col) < F.lit(end)))


def before(df: DataFrame, as_of, ts_col: str = "date_create") -> DataFrame:
    """Rows with timestamp ``ts_col`` strictly before ``as_of``."""
    return df.where(F.col(ts_col) < F.lit(utc_datetime(as_of)))


def created_only(facts: DataFrame) -> DataFrame:
    """Facts of created items."""
    return facts.where(F.col("is_created"))


def apply_retention(df: DataFrame, as_of, n: int, unit: str, ts_col: str = "ts") -> DataFrame:
    """Rows still alive at ``as_of`` under a time-to-live of ``n`` units counted from ``ts_col``
    (epoch ns): kept when ``ts + ttl > as_of``, so a row exactly at its expiry goes."""
    return df.where(shift_time(F.col(ts_col), n, unit) > F.lit(epoch_ns(as_of)))


def day_index(ns_col) -> F.Column:
    """Days since the epoch of an epoch-nanosecond column."""
    return floor_div(ns_col, NS_PER_DAY)
