"""Time buckets, calendar shifts, retention edges and segments."""

from pyspark.sql import functions as F

from uploadpulse.functions import month_start_ns, partition_key, shift_time, utc_day
from uploadpulse.operators.events import apply_retention, epoch_ns

NS = 1_000_000_000


def test_month_shift_clamps_to_month_end(spark):
    t = epoch_ns("2024-01-31 10:00:00")
    row = spark.range(1).select(shift_time(F.lit(t), 1, "month").alias("m"), shift_time(F.lit(t), 1, "year").alias("y"),
                                shift_time(F.lit(t), 1, "day").alias("d")).collect()[0]
    assert row.m == epoch_ns("2024-02-29 10:00:00")
    assert row.y == epoch_ns("2025-01-31 10:00:00")
    assert row.d == t + 86_400 * NS


def test_row_exactly_at_expiry_is_dropped(spark):
    as_of = "2026-03-09 12:00:00"
    edge = epoch_ns(as_of) - 86_400 * NS
    df = spark.createDataFrame([(edge,), (edge + 1,), (edge - 1,)], "ts long")
    kept = sorted(r.ts for r in apply_retention(df, as_of, 1, "day").collect())
    assert kept == [edge + 1]


def test_buckets_and_partition_keys(spark):
    t = epoch_ns("2026-02-14 23:59:59.999999")
    row = spark.range(1).select(utc_day(F.lit(t)).alias("d"), month_start_ns(F.lit(t)).alias("m"),
                                partition_key(F.lit(t), "month").alias("pm"),
                                partition_key(F.lit(t), "day").alias("pd")).collect()[0]
    assert str(row.d) == "2026-02-14" and row.m == epoch_ns("2026-02-01 00:00:00")
    assert (row.pm, row.pd) == (202602, 20260214)
