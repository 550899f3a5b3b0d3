"""Per-item try sequences: attempt numbers, try summaries and creation histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uploadpulse.functions import NS_PER_SECOND, elapsed_seconds, int_div, utc_day
from uploadpulse.operators.events import epoch_ns


def attempt_number(events: DataFrame) -> DataFrame:
    """Number each item's tries from 1 in ``ts_ns`` order, restarting after each creation.

    ``cycle`` = 1 + the item's created events before this one, and
    ``attempt_number`` = the position within the cycle. Both come from
    running aggregates over one window per item (a single sort), not from a
    self-join.
    """
    w = Window.partitionBy("item_id").orderBy("ts_ns")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    pos = events.select("item_id", "ts_ns", "is_created").withColumn("_pos", F.row_number().over(w))
    numbered = pos.withColumn("_created_before", F.coalesce(F.count_if("is_created").over(before), F.lit(0))) \
        .withColumn("_last_end", F.coalesce(F.max(F.when(F.col("is_created"), F.col("_pos"))).over(before), F.lit(0)))
    return numbered.select("item_id", "ts_ns", "is_created",
                           (F.col("_created_before") + 1).cast("long").alias("cycle"),
                           (F.col("_pos") - F.col("_last_end")).cast("long").alias("attempt_number"))


def tries_to_create(numbered: DataFrame) -> DataFrame:
    """Created events per attempt number, and their share of all created events."""
    created = numbered.where("is_created")
    per = created.groupBy("attempt_number").agg(F.count("*").alias("creations"))
    total = created.agg(F.count("*").alias("_total"))
    return per.crossJoin(F.broadcast(total)).select(
        "attempt_number", "creations", (F.col("creations") / F.col("_total")).alias("share"))


def item_try_summary(events: DataFrame) -> DataFrame:
    """Per item: tries, creations, first and last try, first creation and distinct sellers."""
    return events.groupBy("item_id").agg(
        F.count("*").alias("tries"), F.count_if("is_created").alias("creations"),
        F.min("ts_ns").alias("first_ts"), F.max("ts_ns").alias("last_ts"),
        F.min(F.when(F.col("is_created"), F.col("ts_ns"))).alias("first_created_ts"),
        F.count_distinct("company_id").alias("sellers"))


def never_created(summary: DataFrame) -> DataFrame:
    """Items tried but never created."""
    return summary.where(F.col("creations") == 0).select("item_id", "tries", "first_ts", "last_ts")


def upload_cycles(events: DataFrame) -> DataFrame:
    """One row for each item and upload cycle; a created event ends its item's cycle.

    Seller, country and origin are those of the cycle's first event. ``full_time`` is the time in seconds from
    the first try to the creation, 0 if that is negative, unknown or never came; ``created_up_ts`` its end.
    """
    earlier = Window.partitionBy("item_id").orderBy("ts_ns").rowsBetween(Window.unboundedPreceding, -1)
    numbered = events.withColumn("cycle", (F.coalesce(F.count_if("is_created").over(earlier), F.lit(0)) + 1).cast("long"))
    cycles = numbered.groupBy("item_id", "cycle").agg(
        F.min(F.struct("ts_ns", "company_id", "country", "origin")).alias("first"), F.max("ts_ns").alias("last_ts"),
        F.count("*").alias("tries"), F.bool_or("is_created").alias("is_created"), F.max(F.when(F.col("is_created"), F.col("up_ts"))).alias("created_up_ts"))
    return cycles.select(
        "item_id", "cycle", "first.company_id", "first.country", "first.origin", F.col("first.ts_ns").alias("first_ts"), "last_ts", "tries", "is_created",
        F.when(F.col("created_up_ts") > 0, elapsed_seconds("first.ts_ns", "created_up_ts", clamp=True)).otherwise(0.0).alias("full_time"), "created_up_ts")


def creation_time_percentiles(cycles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 95th and 99th percentile of the time to creation per UTC day of the first try and origin.

    Percentiles come from mergeable summaries: exact below ``accuracy`` cycles in a group, and
    beyond that off by at most the group's size divided by ``accuracy`` in rank.
    """
    created = cycles.where("is_created and created_up_ts > 0")
    found = created.groupBy(utc_day("first_ts").alias("day"), "origin").agg(
        F.count("*").alias("cycles"), F.percentile_approx("full_time", [0.5, 0.95, 0.99], accuracy).alias("p"))
    return found.select("day", "origin", "cycles", *[F.get("p", F.lit(place)).alias(name) for place, name in enumerate(("p50", "p95", "p99"))])


def survival_curve(cycles: DataFrame, as_of) -> DataFrame:
    """Share of uploads still not created after each second, per origin, open uploads counted up to ``as_of``.

    The product-limit estimate: at each length at which some upload was created, the share goes down by
    the created uploads of that length over those of at least that length.
    """
    end = F.when(F.col("is_created"), F.col("created_up_ts")).otherwise(F.lit(epoch_ns(as_of)))
    counted = cycles.where(F.when(F.col("is_created"), F.col("created_up_ts") > 0).otherwise(F.col("first_ts") < epoch_ns(as_of)))
    lengths = counted.select("origin", "is_created", F.greatest(int_div(end - F.col("first_ts"), NS_PER_SECOND), F.lit(0)).alias("seconds"))
    per_length = lengths.groupBy("origin", "seconds").agg(F.count("*").alias("n"), F.count_if("is_created").alias("created"))
    longest_first = Window.partitionBy("origin").orderBy(F.desc("seconds"))
    staged = per_length.withColumn("at_risk", F.sum("n").over(longest_first)).where("created > 0")
    shortest_first = Window.partitionBy("origin").orderBy("seconds")
    # The last upload may be created, so a share can reach 0, which has no logarithm.
    left = F.sum(F.when(F.col("created") < F.col("at_risk"), F.log1p(-F.col("created") / F.col("at_risk"))).otherwise(0.0)).over(shortest_first)
    none_left = F.max(F.col("created") == F.col("at_risk")).over(shortest_first)
    return staged.select("origin", "seconds", "at_risk", "created", F.when(none_left, 0.0).otherwise(F.exp(left)).alias("open_share"))
