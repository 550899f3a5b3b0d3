"""Reports over the landed tables: delivery quality, ingest health, facts by day and seller."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uploadpulse import schemas
from uploadpulse.functions import (
    US_PER_SECOND, day_of_micros, floor_div, int_div, partition_key, segment, sorted_entries, utc_day,
)
from uploadpulse.functions.time import US_PER_DAY
from uploadpulse.operators.aggregates import LG_NOM_ENTRIES
from uploadpulse.operators.gauges import SEGMENTS, SIGMAS

CONSUMER_TABLE = "upload_events_consumer"


def late_arrivals(events: DataFrame) -> DataFrame:
    """Per UTC day of ``ts_ns``: rows, rows later than a minute, an hour and a day, early rows,
    and the largest delay in seconds (``ts_ns`` cut to microseconds)."""
    delay = (F.unix_micros("arrived_at") - floor_div("ts_ns", 1000)).cast("double") / F.lit(float(US_PER_SECOND))
    staged = events.select(utc_day("ts_ns").alias("day"), delay.alias("delay"))
    return staged.groupBy("day").agg(
        F.count("*").alias("rows"), F.count_if(F.col("delay") > 60).alias("late_minute"),
        F.count_if(F.col("delay") > 3600).alias("late_hour"), F.count_if(F.col("delay") > 86400).alias("late_day"),
        F.count_if(F.col("delay") < 0).alias("early"), F.max("delay").alias("max_delay_seconds"))


def duplicate_deliveries(events: DataFrame) -> DataFrame:
    """Per UTC day of ``ts_ns``: rows, distinct events, exact repeats, repeats of the same
    payload landed at other times, and events with conflicting versions.

    Three aggregation levels, each shuffling on fewer keys: distinct full
    rows, distinct payloads (all but ``arrived_at``), then events. Maps are
    compared by their sorted entries; NULLs group together.
    """
    payload = [F.col(c) if c not in ("media", "url_by_media") else sorted_entries(c).alias(c)
               for c in schemas.EVENT_COLUMNS]
    rows = events.select(*payload, "arrived_at")
    full = rows.groupBy(*schemas.EVENT_COLUMNS, "arrived_at").agg(F.count("*").alias("n"))
    versions = full.groupBy(*schemas.EVENT_COLUMNS).agg(F.sum("n").alias("n"), F.count("*").alias("full_rows"))
    per_event = versions.groupBy("item_id", "ts_ns").agg(
        F.sum("n").alias("n"), F.sum("full_rows").alias("full_rows"), F.count("*").alias("versions"))
    return per_event.groupBy(utc_day("ts_ns").alias("day")).agg(
        F.sum("n").alias("rows"), F.count("*").alias("events"),
        (F.sum("n") - F.sum("full_rows")).alias("repeated_rows"),
        (F.sum("n") - F.sum("versions")).alias("same_payload_repeats"),
        F.count_if(F.col("versions") >= 2).alias("conflicting_events"))


def clock_skew(facts: DataFrame) -> DataFrame:
    """Per UTC day of ``date_create``: facts, facts with negative attempt, and their share."""
    return facts.groupBy(day_of_micros("date_create").alias("day")).agg(
        F.count("*").alias("facts"), F.count_if(F.col("attempt") < 0).alias("negative")).withColumn(
        "share", F.col("negative") / F.col("facts"))


def daily_created_by_segment(facts: DataFrame) -> DataFrame:
    """Distinct created items per UTC day of ``date_create`` and segment; both segments every day."""
    seg = segment("country")
    per_day = facts.groupBy(day_of_micros("date_create").alias("day")).agg(
        *[F.count_distinct(F.when(F.col("is_created") & (seg == F.lit(s)), F.col("item_id"))).alias(s)
          for s in SEGMENTS])
    entries = F.array(*[F.struct(F.lit(s).alias("segment"), F.col(s).alias("created_items")) for s in SEGMENTS])
    return per_day.select("day", F.explode(entries).alias("e")).select("day", "e.segment", "e.created_items")


def daily_unique_sellers(events: DataFrame) -> DataFrame:
    """Distinct sellers per UTC day of ``ts_ns``."""
    return events.groupBy(utc_day("ts_ns").alias("day")).agg(F.count_distinct("company_id").alias("sellers"))


def seller_attempt_stats(facts: DataFrame, sigmas: float = SIGMAS) -> DataFrame:
    """Per seller: facts, created facts, mean and deviation of attempt, and the sigma bound."""
    return facts.groupBy("company_id").agg(
        F.count("*").alias("facts"), F.count_if("is_created").alias("created"),
        F.avg("attempt").alias("avg_attempt"), F.stddev_pop("attempt").alias("stddev_attempt"),
    ).withColumn("upper_bound_attempt", F.col("avg_attempt") + F.lit(sigmas) * F.col("stddev_attempt"))


def seller_daily_health(facts: DataFrame, sigmas: float = SIGMAS) -> DataFrame:
    """Per seller and UTC day of ``date_create``: facts, failed facts, failure rate, mean and
    deviation of attempt and the sigma bound, to catch one large seller going bad."""
    per = facts.groupBy("company_id", day_of_micros("date_create").alias("day")).agg(
        F.count("*").alias("facts"), F.count_if(~F.col("is_created")).alias("failed"),
        F.avg("attempt").alias("avg_attempt"), F.stddev_pop("attempt").alias("stddev_attempt"))
    return per.select("company_id", "day", "facts", "failed",
                      (F.col("failed") * F.lit(100.0) / F.col("facts")).alias("failure_rate"), "avg_attempt",
                      "stddev_attempt",
                      (F.col("avg_attempt") + F.lit(sigmas) * F.col("stddev_attempt")).alias("upper_bound_attempt"))


def daily_item_sketches(events: DataFrame) -> DataFrame:
    """Per UTC day and seller, a theta sketch of the distinct items (mergeable across days)."""
    return events.groupBy(utc_day("ts_ns").alias("day"), "company_id").agg(
        F.theta_sketch_agg("item_id", LG_NOM_ENTRIES).alias("items_sketch"))


def approx_daily_active_items(events: DataFrame) -> DataFrame:
    """Approximate distinct items per day and seller, read from the mergeable sketches."""
    return daily_item_sketches(events).select(
        "day", "company_id", F.theta_sketch_estimate("items_sketch").cast("long").alias("items"))


def consumer_assignments(consumers: DataFrame, table_name: str = CONSUMER_TABLE) -> DataFrame:
    """One row per snapshot of the named table's consumers and assigned partition.
    A snapshot with no assignment (a rebalance) gives no row."""
    return consumers.where(F.col("table_name") == table_name).select(
        "polled_at", "host", "consumer_id", F.inline("assignments"), "last_poll_time", "num_messages_read")


def ingest_progress(consumers: DataFrame, table_name: str = CONSUMER_TABLE) -> DataFrame:
    """Consumers' assigned partitions, next offsets, last poll and messages read, sorted."""
    return consumer_assignments(consumers, table_name).select(
        "polled_at", "host", "consumer_id", "topic", "partition_id", "current_offset", "last_poll_time",
        "num_messages_read").orderBy("host", "partition_id", "polled_at")


def consumer_lag(consumers: DataFrame, messages: DataFrame, topic: str = "uploads",
                 table_name: str = CONSUMER_TABLE) -> DataFrame:
    """Per partition: the latest snapshot assigning it, the end offset of the messages received
    by then, and the lag between the two.

    The latest snapshots form one row per partition, a table bounded by the
    topic's partition count; the message log is only scanned and
    aggregated per partition, never shuffled by message.
    """
    assigned = consumer_assignments(consumers, table_name).where(F.col("topic") == topic)
    latest = assigned.groupBy("partition_id").agg(
        F.max_by(F.struct("polled_at", "consumer_id", "current_offset"),
                 F.struct("polled_at", "current_offset")).alias("s")).select(
        "partition_id", "s.polled_at", "s.consumer_id", "s.current_offset")
    msgs = messages.where(F.col("topic") == topic).select(
        F.col("partition").alias("partition_id"), "offset", "received_at")
    snapshots = latest.select("partition_id", F.col("polled_at").alias("_at"))
    ends = msgs.join(snapshots, "partition_id").where(
        F.col("received_at") <= F.col("_at")).groupBy("partition_id").agg((F.max("offset") + 1).alias("end_offset"))
    return latest.join(ends, "partition_id", "left").select(
        "partition_id", "polled_at", "consumer_id", "current_offset", "end_offset",
        (F.col("end_offset") - F.col("current_offset")).alias("lag"))


def consumer_restarts(consumers: DataFrame, table_name: str = CONSUMER_TABLE) -> DataFrame:
    """Snapshots whose read counter fell below the consumer's previous snapshot."""
    w = Window.partitionBy("host", "consumer_id").orderBy("polled_at")
    staged = consumers.where(F.col("table_name") == table_name).select(
        "host", "consumer_id", "polled_at", F.lag("polled_at").over(w).alias("previous_polled_at"),
        F.lag("num_messages_read").over(w).alias("previous_read"), "num_messages_read")
    return staged.where(F.col("num_messages_read") < F.col("previous_read"))


def messages_per_partition(messages: DataFrame) -> DataFrame:
    """Distinct messages per topic partition and UTC day of receipt, offset range and gaps."""
    per = messages.select("topic", "partition", "offset", day_of_micros("received_at").alias("day")).distinct()
    return per.groupBy("topic", "partition", "day").agg(
        F.count("*").alias("messages"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset")).withColumn(
        "missing_offsets", F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages"))


def scrape_gaps(samples: DataFrame, max_gap_seconds: float = 30.0) -> DataFrame:
    """Consecutive scrape times of an instance more than ``max_gap_seconds`` apart."""
    times = samples.select("instance", "scraped_at").distinct()
    w = Window.partitionBy("instance").orderBy("scraped_at")
    staged = times.select("instance", F.col("scraped_at").alias("gap_start"),
                          F.lead("scraped_at").over(w).alias("gap_end"))
    secs = (F.unix_micros("gap_end") - F.unix_micros("gap_start")).cast("double") / F.lit(float(US_PER_SECOND))
    return staged.where(F.col("gap_end").isNotNull()).select("instance", "gap_start", "gap_end",
                                                             secs.alias("gap_seconds")).where(
        F.col("gap_seconds") > F.lit(max_gap_seconds))


def latest_item_stats(writes: DataFrame, range_size: int = 10_000_000) -> DataFrame:
    """The latest ``stat`` per item (greatest ``written_at``, then greatest ``stat``), with its id range."""
    picked = writes.groupBy("item_id").agg(
        F.max_by(F.struct("stat", "written_at"), F.struct("written_at", "stat")).alias("s"))
    return picked.select("item_id", "s.stat", "s.written_at", int_div(F.col("item_id"), range_size).alias("id_range"))


def rows_per_partition_key(events: DataFrame) -> DataFrame:
    """Rows per storage partition of the attributes (``yyyymm``) and statuses (``yyyymmdd``) tables."""
    a = events.groupBy(partition_key("ts_ns", "month").alias("partition_key")).agg(F.count("*").alias("rows"))
    s = events.groupBy(partition_key("ts_ns", "day").alias("partition_key")).agg(F.count("*").alias("rows"))
    return a.select(F.lit("attributes").alias("table_name"), "partition_key", "rows").unionByName(
        s.select(F.lit("statuses").alias("table_name"), "partition_key", "rows"))


def failure_drivers(facts: DataFrame, groups_per_day: int = 10, days_before: int = 7) -> DataFrame:
    """The groups of sellers, countries and origins that pushed each UTC day's failure rate up most against the days before.

    Facts are counted once per day and combination of the three; groups by fewer columns add these counts up.
    A group that holds the same facts as one with a column less says nothing new and is left out.
    """
    columns = ["company_id", "country", "origin"]
    base = facts.groupBy(floor_div(F.unix_micros("date_create"), US_PER_DAY).alias("day"), *columns).agg(
        F.count("*").alias("facts"), F.count_if(~F.col("is_created")).alias("failed"))
    earlier = Window.orderBy("day").rangeBetween(-days_before, -1)
    totals = base.groupBy("day").agg(F.sum("facts").alias("n"), F.sum("failed").alias("all_failed")).withColumn("n7", F.sum("n").over(earlier))
    grouped = None
    for size in range(1, len(columns) + 1):
        for by in combinations(columns, size):
            rows = base.groupBy("day", *by).agg(F.sum("facts").alias("facts"), F.sum("failed").alias("failed"))
            rows = rows.withColumn("failed7", F.coalesce(F.sum("failed").over(Window.partitionBy(*by).orderBy("day").rangeBetween(-days_before, -1)), F.lit(0)))
            for dropped in by if size > 1 else ():
                wider = F.sum("facts").over(Window.partitionBy("day", *[name for name in by if name != dropped]))
                rows = rows.withColumn(f"without_{dropped}", wider)
            kept = [F.col(f"without_{name}") > F.col("facts") for name in by if size > 1]
            rows = rows.where(reduce(Column.__and__, kept, F.lit(True))).select(
                "day", F.lit(",".join(by)).alias("grouped_by"), *[F.col(name) if name in by else F.lit(None).cast(facts.schema[name].dataType).alias(name) for name in columns],
                "facts", "failed", "failed7")
            grouped = rows if grouped is None else grouped.unionByName(rows)
    # All groups of a day have the same denominators, so this whole number orders them exactly.
    rise = F.col("failed").cast("decimal(19,0)") * F.col("n7") - F.col("failed7").cast("decimal(19,0)") * F.col("n")
    ranked = grouped.join(totals.where("n7 > 0"), "day").withColumn("rise", rise).where("rise > 0").withColumn("rank", F.row_number().over(
        Window.partitionBy("day").orderBy(F.desc("rise"), "grouped_by", *[F.asc_nulls_first(name) for name in columns])))
    change = 100 * (F.col("failed") / F.col("n") - F.col("failed7") / F.col("n7"))
    return ranked.where(F.col("rank") <= groups_per_day).select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "rank", "grouped_by", *columns, "facts", "failed", change.alias("change"))
