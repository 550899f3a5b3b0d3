"""Keyed deduplication: one row per key, the last written version winning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uploadpulse import schemas

EVENT_KEY = ["item_id", "ts_ns"]
#: Of several versions of an event, the one that is largest in these columns counts.
VERSION_ORDER = ["arrived_at", "up_ts", "is_created", "request_id", "company_id", "country", "origin"]


def latest_by_key(df: DataFrame, key: Sequence[str], order: Sequence[Column | str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row whose ``order`` tuple is greatest.

    One aggregate picks the winner map-side first, so only one candidate per
    key and task is shuffled, with one copy of its columns. Name the ``columns`` that are
    needed: the others are then neither read nor shuffled. Exact copies of a row collapse into one.
    """
    key, columns = list(key), list(columns or df.columns)
    latest = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    row = F.max_by(F.struct(*[c for c in columns if c not in key]), latest).alias("_latest")
    return df.groupBy(*key).agg(row).select(*[c if c in key else F.col(f"_latest.{c}").alias(c) for c in columns])


def dedup_events(events: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Landed upload events reduced to one row per event ``(item_id, ts_ns)``.

    The latest ``arrived_at`` wins; among rows landed at the same time the
    larger ``up_ts``, then a created row, then the larger ``request_id`` in
    binary order, then the larger seller, country (none lowest) and origin. Redeliveries and exact
    repeats therefore count once, and a rewrite replaces the version it rewrites. ``columns``
    names those that are needed (all by default).
    """
    return latest_by_key(events, EVENT_KEY, VERSION_ORDER, columns or schemas.UPLOAD_COLUMNS)
