"""Shared inputs of the queries: deduplicated events and attempt facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from uploadpulse import schemas
from uploadpulse.operators.dedup import dedup_events
from uploadpulse.operators.facts import attempt_facts
from uploadpulse.sources.tables import read_table


def raw_events(spark: SparkSession, root: str) -> DataFrame:
    """The landed upload events, every row."""
    return read_table(spark, root, "upload_events")


def events(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The deduplicated upload events, or the ``columns`` of them that are needed."""
    return dedup_events(raw_events(spark, root), columns)


#: What attempt facts read of an event.
FACT_INPUT = ["item_id", "ts_ns", "company_id", "country", "origin", "up_ts", "is_created"]


def facts(spark: SparkSession, root: str, policy: str = "ever") -> DataFrame:
    """Attempt facts over the whole deduplicated table."""
    return attempt_facts(events(spark, root, FACT_INPUT), policy)


#: What rollups, facts and layout reports read of an event; its payload and ids stay behind.
LANDED_COLUMNS = ["ts_ns", "item_id", "company_id", "category_id", "origin", "media", "country", "up_ts", "is_created", "arrived_at"]


def landed_events(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated events, written once to the shared work folder and read back.

    For queries that read the events in several branches (rollups pair
    events with facts derived from the same events): the table is scanned
    and shuffled for deduplication once, and each branch then reads only
    its columns from the landed copy, partitioned by UTC month and sorted
    by item and time. It holds ``LANDED_COLUMNS``.
    """
    from uploadpulse.functions import partition_key
    from uploadpulse.session import new_run_dir
    from uploadpulse.sources.tables import write_table

    path = new_run_dir(spark, "events")
    write_table(events(spark, root, LANDED_COLUMNS).withColumn("month", partition_key("ts_ns", "month")), path, ["month"],
                ["item_id", "ts_ns"])
    stored = T.StructType([schemas.UPLOAD_EVENTS[c] for c in LANDED_COLUMNS] + [T.StructField("month", T.IntegerType())])
    return spark.read.schema(stored).parquet(path).select(*LANDED_COLUMNS)
