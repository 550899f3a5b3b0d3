"""Merged states equal one pass; deltas equal a rebuild; series equal snapshots."""

import math

from pyspark.sql import functions as F

from uploadpulse.functions import day_of_micros
from uploadpulse.operators import aggregates as A
from uploadpulse.operators import additive, gauges, rollups
from uploadpulse.operators.dedup import dedup_events
from uploadpulse.operators.facts import attempt_facts
from uploadpulse.operators.item_days import MONTHLY, time_entries
from uploadpulse.plans import compare
from uploadpulse.sources.tables import read_table


def _events(spark, data_dir):
    return read_table(spark, f"{data_dir}/sf0.001", "upload_events")


def test_merged_moments_equal_one_pass(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("g"), (F.col("id") % 13).alias("part"),
                                  (F.col("id") * 0.37 % 11).alias("x"))
    parts = A.moment_state(df, ["g", "part"], "x")
    merged = {r.g: (r.x.n, r.x.mean, r.x.m2) for r in A.merge_moments(parts, ["g"], ["x"]).collect()}
    once = {r.g: (r.n, r.m, r.v) for r in df.groupBy("g").agg(F.count("x").alias("n"), F.avg("x").alias("m"),
                                                              (F.var_pop("x") * F.count("x")).alias("v")).collect()}
    for g, (n, m, m2) in once.items():
        assert merged[g][0] == n and math.isclose(merged[g][1], m) and math.isclose(merged[g][2], m2)


def test_compacted_partial_states_equal_rollup(spark, data_dir):
    ev = dedup_events(_events(spark, data_dir))
    fa = attempt_facts(ev)
    partial = rollups.monthly_states(ev.withColumn("_b", day_of_micros("arrived_at")), fa, ["_b"])
    compacted = rollups.finalize_states(rollups.compact_monthly(partial))
    assert compare.spark_rows(compacted) == compare.spark_rows(
        rollups.monthly_rollup(ev, fa))


def test_deviation_is_exact_for_large_equal_values(spark):
    rows = spark.range(3).select(F.lit(12_345_678_901_234).cast("decimal(38,0)").alias("x"))
    sums = rows.agg(F.count("*").alias("n"), F.sum("x").alias("s"), F.sum(F.col("x") * F.col("x")).alias("q"))
    assert sums.select(additive.deviation(F.col("n"), F.col("s"), F.col("q"))).first()[0] == 0


def test_deviation_is_right_where_squares_exceed_38_digits(spark):
    # Made-up facts of uploads without a time of their own, as if tried since 1970.
    days = spark.range(200).selectExpr("id as item_id", "0L as day", "1L as tries", "1 as sign")
    facts = days.selectExpr("item_id", "timestamp_micros(0) as date_create", "0L as attempt", "1.7e9D + item_id % 2 * 1000 as full_time")
    sums = MONTHLY.add_up(time_entries(days.selectExpr("*", "0L as month_ts", "1L as company_id", "'RU' as country"), facts, MONTHLY.key))
    row = rollups.finalize(sums).first()
    assert row.full_time_mean == 1.7e9 + 500 and math.isclose(row.full_time_stddev, 500)


def test_series_tick_equals_snapshot(spark, data_dir):
    raw = _events(spark, data_dir)
    fa = attempt_facts(dedup_events(raw))
    series = gauges.gauge_series(raw, fa, "2026-03-02 00:00:00", "2026-03-02 06:00:00", 10)
    for tick in ("2026-03-02 00:00:10", "2026-03-02 03:17:40", "2026-03-02 06:00:00"):
        at = series.where(F.col("tick") == F.lit(tick).cast("timestamp")).select("metric", "segment", "value")
        snap = gauges.gauge_snapshot(raw, fa, tick)
        assert compare.spark_rows(at) == compare.spark_rows(snap)
