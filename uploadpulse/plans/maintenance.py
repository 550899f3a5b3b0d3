"""Jobs that keep the stored tables right: rebuilds, corrections, retention and erasure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from uploadpulse import schemas
from uploadpulse.functions import partition_key
from uploadpulse.operators.dedup import dedup_events
from uploadpulse.operators.events import utc_datetime
from uploadpulse.operators.item_days import facts_of_days
from uploadpulse.plans.common import raw_events
from uploadpulse.plans.stored_tables import REPORTED, STORED_INPUT, StoredTables
from uploadpulse.session import new_run_dir
from uploadpulse.sources import messages as msg
from uploadpulse.sources.table_set import PARTITION
from uploadpulse.sources.tables import read_table, replace_table, written_once
from uploadpulse.streaming.state import changed_days, changes_by_arrival

CUTOFF = "2026-03-01 00:00:00"
EXPIRY = "2026-03-09 12:00:00"


def built_tables(spark: SparkSession, events: DataFrame, only=REPORTED) -> StoredTables:
    """A new set of stored tables that follow from landed events."""
    tables = StoredTables(spark, new_run_dir(spark, "tables"))
    tables.rebuild(written_once(dedup_events(events, STORED_INPUT), "events"), only=only)
    return tables


def add_late_rows(tables: StoredTables, landed: DataFrame, late: DataFrame) -> DataFrame:
    """Merges late, rewritten or corrected rows into tables built from ``landed`` ones, restating only the items they touch.

    Returns these items' weighted rows before and after. Late rows that are among the landed ones change nothing.
    """
    history = landed.join(late.select("item_id").distinct(), "item_id", "left_semi").select(*STORED_INPUT)
    return tables.restate(dedup_events(history, STORED_INPUT), dedup_events(history.unionByName(late.select(*STORED_INPUT)), STORED_INPUT))


def fact_versions(days: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Facts that differ between signed weighted rows, with their values ``before`` and ``after`` (null where there is no such fact)."""
    values = [c for c in schemas.FACT_COLUMNS if c not in schemas.FACT_KEY]

    def version(sign: int):
        return F.max(F.when(F.col("sign") == sign, F.struct(*values)))

    both = facts_of_days(days, [*extra, "sign"]).groupBy(*extra, *schemas.FACT_KEY).agg(version(-1).alias("before"), version(1).alias("after"))
    return both.where(~F.col("before").eqNullSafe(F.col("after")))


def changed_facts(days: DataFrame) -> DataFrame:
    """Facts that differ between signed weighted rows: their key, the ``change`` (added, removed or changed) and their values now, or last."""
    change = F.when(F.col("after").isNull(), "removed").when(F.col("before").isNull(), "added").otherwise("changed")
    return fact_versions(days).withColumn("value", F.coalesce("after", "before")).select(*schemas.FACT_KEY, change.alias("change"), "value.*")


def attempt_fact_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each attempt fact with the arrival times from and until which it was current, written by month.

    The facts of any past report are the rows whose span holds its time.
    """
    landed = raw_events(spark, root).unionByName(read_table(spark, root, "event_corrections"))
    changes = fact_versions(changed_days(changes_by_arrival(landed)), ["stamp"])
    until = F.lead("stamp").over(Window.partitionBy(*schemas.FACT_KEY).orderBy("stamp"))
    history = changes.withColumn("until", until).where("after is not null").select(
        *schemas.FACT_KEY, F.timestamp_micros("stamp").alias("valid_from"), F.timestamp_micros("until").alias("valid_to"), "after.*",
        partition_key(F.col("stamp") * 1000, "month").alias("month"))
    path = new_run_dir(spark, "attempt_fact_history")
    replace_table(history, path, "month", schemas.FACT_KEY)
    return spark.read.schema(history.schema).parquet(path).drop("month")


def apply_event_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Facts that corrections of seller, country or origin add, remove or change; all stored tables follow."""
    landed = raw_events(spark, root)
    tables = built_tables(spark, landed)
    days = add_late_rows(tables, landed, read_table(spark, root, "event_corrections"))
    tables.compact()
    return changed_facts(days)


def restate_rollups_after_late_rows(spark: SparkSession, root: str, cutoff: str = CUTOFF) -> DataFrame:
    """The change log of the rows landed before ``cutoff``, restated for the items of the later rows."""
    raw, at = raw_events(spark, root), F.lit(utc_datetime(cutoff))
    early = raw.where(F.col("arrived_at") < at)
    tables = built_tables(spark, early)
    add_late_rows(tables, early, raw.where(F.col("arrived_at") >= at))
    return tables.change_log()


def retention_partitions(spark: SparkSession, root: str, as_of: str = EXPIRY) -> DataFrame:
    """What retention does to each partition of the four expiring tables: removed, rewritten or untouched."""
    return built_tables(spark, raw_events(spark, root), ["yearly", "monthly", "attributes", "statuses"]).expire(as_of)


def expire_event_rows(spark: SparkSession, root: str, as_of: str = EXPIRY) -> DataFrame:
    """Attribute and status rows left after those past their one-day retention are deleted, joined on item and time."""
    tables = built_tables(spark, raw_events(spark, root), ["attributes", "statuses"])
    tables.expire(as_of, ["attributes", "statuses"])
    return tables.attributes().join(tables.statuses(), ["item_id", "ts"]).select(*schemas.ATTRIBUTES.names, "is_created", "up_ts")


def expire_rollup_rows(spark: SparkSession, root: str, as_of: str = "2026-02-15 00:00:00") -> DataFrame:
    """Keys of the monthly and yearly tables after their rows past retention are deleted."""
    tables = built_tables(spark, raw_events(spark, root), ["yearly", "monthly"])
    tables.expire(as_of, ["monthly", "yearly"])
    monthly, yearly = (tables.rows(name).select(F.lit(name).alias("table_name"), "month_ts", "company_id", "country") for name in ("monthly", "yearly"))
    return monthly.unionByName(yearly)


def _without_erased(tables: StoredTables, events: DataFrame, erased) -> None:
    touched = events.where(erased).select("item_id").distinct()
    before = events.join(touched, "item_id", "left_semi")
    tables.restate(before, before.where(~erased))
    tables.compact()


def erase_seller(spark: SparkSession, root: str, company_id: int = 1001) -> DataFrame:
    """Rows and control totals of each partition before and after one seller's events are erased from all stored tables.

    An event belongs to the seller that its latest version names; older versions don't come back. Other
    sellers' rows are restated where they share an item with an erased event.
    """
    landed = raw_events(spark, root).unionByName(read_table(spark, root, "event_corrections"))
    events = written_once(dedup_events(landed, STORED_INPUT), "events")
    tables = StoredTables(spark, new_run_dir(spark, "tables"))
    tables.rebuild(events)
    before = tables.report().checkpoint()
    _without_erased(tables, events, F.coalesce(F.col("company_id") == company_id, F.lit(False)))
    key = ["table_name", PARTITION]
    after = tables.report().select(*key, F.col("rows").alias("rows_after"), F.col("total").alias("total_after"))
    return before.join(after, key, "left").select(
        *key, F.col("rows").alias("rows_before"), F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
        F.col("total").alias("total_before"), F.coalesce("total_after", F.lit(0)).alias("total_after"))


def all_sources(spark: SparkSession, root: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Upload rows of every source, and the quarantine and decoded messages of both topics."""
    current, legacy = (msg.unique_messages(read_table(spark, root, name)) for name in ("event_messages", "legacy_messages"))
    refused = written_once(msg.strict_quarantine(legacy), "messages")
    accepted = legacy.join(refused.select(*msg.MESSAGE_KEY), msg.MESSAGE_KEY, "left_anti")
    keep = (*msg.MESSAGE_KEY, "received_at")
    decoded = written_once(msg.decode_events(current, keep).unionByName(msg.decode_events(accepted, keep)), "messages")
    rejected = msg.quarantine(current).unionByName(refused.drop("repeated_fields"))
    columns = [F.col("received_at").alias("arrived_at") if name == "arrived_at" else name for name in schemas.UPLOAD_COLUMNS]
    rows = raw_events(spark, root).unionByName(read_table(spark, root, "event_corrections")).unionByName(decoded.select(*columns))
    numbered = F.col("partition").cast("int")
    return rows, {"messages": decoded.withColumn("partition", numbered), "quarantine": rejected.withColumn("partition", numbered)}


def rebuild_all_tables(spark: SparkSession, root: str) -> DataFrame:
    """The monthly rollup after every stored table is rebuilt from landed events, corrections and both message topics."""
    rows, messages = all_sources(spark, root)
    tables = StoredTables(spark, new_run_dir(spark, "tables"))
    tables.rebuild(written_once(dedup_events(rows, STORED_INPUT), "events"), messages)
    return tables.monthly()


def quarantine_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Messages of the older producer that cannot be decoded, with the reason and the fields that they repeat."""
    refused = msg.strict_quarantine(msg.unique_messages(read_table(spark, root, "legacy_messages")))
    return refused.select(*msg.MESSAGE_KEY, "reason", "repeated_fields")
