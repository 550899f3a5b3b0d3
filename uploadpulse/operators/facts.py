"""Attempt facts: first try, outcome and latencies of each item.

One fact per ``(item_id, company_id, country, origin)`` group of
deduplicated events. ``date_create`` is the group's first try; the outcome
and both latencies look at *all* events of the item, in any group.

The item-level values are computed as aggregates over the group rows, so
no event is ever paired with another event of its item: the work is linear
in the number of events, whatever an item's retry count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uploadpulse.functions import NS_PER_SECOND, from_nanos, int_div
from uploadpulse.schemas import FACT_COLUMNS, FACT_KEY

POLICIES = ("ever", "first")


def group_partials(events: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Per-group partial state of the facts.

    ``t0`` first try, ``any_created``, ``u`` largest positive ``up_ts``,
    ``uc`` largest ``up_ts`` of a created event, and ``first`` = (``ts_ns``,
    ``is_created``) of the group's earliest event. All are mergeable with
    min, max and bool_or, which lets a stream fold new events into stored
    partials.
    """
    return events.groupBy(*extra, *FACT_KEY).agg(
        F.min("ts_ns").alias("t0"),
        F.bool_or("is_created").alias("any_created"),
        F.max(F.when(F.col("up_ts") > 0, F.col("up_ts"))).alias("u"),
        F.max(F.when(F.col("is_created"), F.col("up_ts"))).alias("uc"),
        F.min(F.struct(F.col("ts_ns"), F.col("is_created"))).alias("first"),
    )


def facts_from_partials(partials: DataFrame, policy: str = "ever", extra: Sequence[str] = ()) -> DataFrame:
    """Facts from one partial row per group.

    The item-level outcome and latencies come from a window over the item's
    groups: a single shuffle on ``item_id`` of already-aggregated rows, whose
    count per item is bounded by its distinct seller, country and origin
    combinations.
    """
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}")
    item = Window.partitionBy(*extra, "item_id")
    with_item = partials.select(
        *extra, *FACT_KEY, "t0",
        F.bool_or("any_created").over(item).alias("ever_created"),
        F.min("first").over(item).alias("item_first"),
        F.coalesce(F.max("u").over(item), F.lit(0)).alias("u_item"),
        F.coalesce(F.max("uc").over(item), F.lit(0)).alias("uc_item"),
    )
    created = F.col("ever_created") if policy == "ever" else F.col("item_first.is_created")
    attempt = F.when(F.col("u_item") > 0, int_div(F.col("u_item") - F.col("t0"), NS_PER_SECOND)).otherwise(F.lit(0))
    full_time = F.when(
        created & (F.col("uc_item") > 0),
        F.greatest((F.col("uc_item") - F.col("t0")).cast("double") / F.lit(float(NS_PER_SECOND)), F.lit(0.0)),
    ).otherwise(F.lit(0.0))
    return with_item.select(
        *extra, from_nanos("t0").alias("date_create"), *FACT_KEY,
        F.coalesce(created, F.lit(False)).alias("is_created"),
        attempt.cast("long").alias("attempt"),
        full_time.alias("full_time"),
    ).select(*extra, *FACT_COLUMNS)


def attempt_facts(events: DataFrame, policy: str = "ever", extra: Sequence[str] = ()) -> DataFrame:
    """Attempt facts of deduplicated events.

    ``policy="ever"``: an item is created if any of its events is created.
    ``policy="first"``: only if its earliest event is.
    ``attempt`` = (largest positive ``up_ts`` of the item - ``t0``) in whole
    seconds cut toward zero (0 when there is none; may be negative under
    clock skew). ``full_time`` = seconds from ``t0`` to the item's last
    creation, floored at 0, and 0 for items not created. ``extra`` columns
    (for example a version sign) split the events into independent sets.
    """
    extra = list(extra)
    return facts_from_partials(group_partials(events, extra), policy, extra)


def facts_of_window(events: DataFrame, start_ns: int, end_ns: int) -> DataFrame:
    """Facts of landed events for every item with an event in ``[start_ns, end_ns)``.

    They hold all facts created in that window. The window's filter reaches the
    scan, and only the events of its items are shuffled to build facts.
    """
    from uploadpulse.operators.dedup import dedup_events

    items = events.where((F.col("ts_ns") >= start_ns) & (F.col("ts_ns") < end_ns)).select(F.col("item_id").alias("_item")).distinct()
    return attempt_facts(dedup_events(events.join(items, F.col("item_id").eqNullSafe(F.col("_item")), "left_semi")))


def upsert_facts(existing: DataFrame, history: DataFrame, batch: DataFrame, policy: str = "ever") -> DataFrame:
    """Merge a batch of new events into a facts table so that it equals a full rebuild.

    ``history`` holds the deduplicated events seen so far (as upload events)
    and ``batch`` the new ones. The facts of every item in the batch are
    recomputed from that item's whole history plus the batch; the facts of
    other items are kept as they are. Replaying a batch gives the same table,
    because the batch is deduplicated together with the history.
    """
    from uploadpulse.operators.dedup import dedup_events

    touched = batch.select("item_id").distinct()
    relevant = history.join(touched, "item_id", "left_semi").unionByName(batch)
    rebuilt = attempt_facts(dedup_events(relevant), policy)
    kept = existing.join(touched, "item_id", "left_anti")
    return kept.select(*FACT_COLUMNS).unionByName(rebuilt)
