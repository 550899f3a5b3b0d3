"""Jobs that keep the derived tables on storage.

Layout of the tables:

* ``attributes`` partitioned by UTC month of ``ts`` (``month=yyyymm``),
  ``statuses`` by UTC day (``day=yyyymmdd``), both sorted by item and time;
* ``attempt_facts`` by UTC day of ``date_create``;
* ``monthly`` (mergeable states) and ``yearly`` by month, ``change_log`` by
  month of its day;
* ``item_stats`` by ``id_range`` (item id div 10^7), sorted by item.

A rebuild replaces the whole table, partitions that end up without rows too.
Merges and retention rewrite only the partitions that they touch. Every table is
read with its schema, so an empty one reads as no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uploadpulse import schemas
from uploadpulse.functions import day_of_micros, partition_key
from uploadpulse.operators import rollups
from uploadpulse.operators.events import attribute_rows, status_rows
from uploadpulse.sources.tables import clear_partitions, replace_table, write_table


def _month_of_ns(c: str):
    return partition_key(c, "month")


def write_attributes(events: DataFrame, path: str) -> None:
    """Land the attribute rows of deduplicated events."""
    replace_table(attribute_rows(events).withColumn("month", _month_of_ns("ts")), path, "month", ["item_id", "ts"])


def write_statuses(events: DataFrame, path: str) -> None:
    """Land the status rows of deduplicated events."""
    replace_table(status_rows(events).withColumn("day", partition_key("ts", "day")), path, "day", ["item_id", "ts"])


def read_attributes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.ATTRIBUTES).parquet(path).select(*schemas.ATTRIBUTES.names)


def read_statuses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.STATUSES).parquet(path).select(*schemas.STATUSES.names)


def route_events(events: DataFrame, root: str) -> tuple[str, str]:
    """Split deduplicated events into the attributes and statuses tables under ``root``."""
    a, s = f"{root}/attributes", f"{root}/statuses"
    events = events.persist()  # deduplicated once for both
    write_attributes(events, a)
    write_statuses(events, s)
    events.unpersist()
    return a, s


def write_facts(facts: DataFrame, path: str) -> None:
    """Write attempt facts partitioned by UTC day of ``date_create``."""
    replace_table(facts.withColumn("day", day_of_micros("date_create")), path, "day", schemas.FACT_KEY)


def rewrite_fact_days(spark: SparkSession, facts: DataFrame, days: DataFrame, path: str) -> None:
    """Replace the facts of some days; a day without facts left is cleared. ``facts`` must not read ``path``."""
    dated = facts.withColumn("day", day_of_micros("date_create"))
    write_table(dated, path, ["day"], schemas.FACT_KEY)
    emptied = [row.day for row in days.join(dated.select("day").distinct(), "day", "left_anti").collect()]
    clear_partitions(spark, path, "day", emptied, schemas.FACTS)


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.FACTS).parquet(path).select(*schemas.FACT_COLUMNS)


def write_monthly_states(states: DataFrame, path: str) -> None:
    """Write monthly state rows partitioned by month start."""
    replace_table(states, path, "month_ts", ["company_id", "country", "kind"])


def write_yearly(yearly: DataFrame, path: str) -> None:
    replace_table(yearly, path, "month_ts", ["company_id", "country"])


def write_change_log(log: DataFrame, path: str) -> None:
    """Write the change log partitioned by the month of its day."""
    replace_table(log.withColumn("month", _month_of_ns("day_ts")), path, "month", ["day_ts", "company_id", "country"])


def write_item_stats(stats: DataFrame, path: str) -> None:
    replace_table(stats, path, "id_range", ["item_id"])


def derive_tables(events: DataFrame, facts: DataFrame, root: str) -> dict[str, str]:
    """Write facts, monthly states, yearly rows and the change log of a set of events."""
    paths = {n: f"{root}/{n}" for n in ("attempt_facts", "monthly", "yearly", "change_log")}
    write_facts(facts, paths["attempt_facts"])
    write_monthly_states(rollups.monthly_states(events, facts), paths["monthly"])
    write_yearly(rollups.monthly_totals(events, facts), paths["yearly"])
    write_change_log(rollups.change_log(events), paths["change_log"])
    return paths

