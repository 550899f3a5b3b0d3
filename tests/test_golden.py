import math

from pyspark.sql import functions as F

from golden import upload_events
from uploadpulse.operators import gauges, rollups
from uploadpulse.operators.dedup import dedup_events
from uploadpulse.operators.facts import attempt_facts
from uploadpulse.plans import compare


def _facts(spark, policy="ever"):
    return attempt_facts(dedup_events(upload_events(spark)), policy)


def test_facts_match_golden(spark):
    got = {r.item_id: (r.date_create.isoformat(), r.is_created, r.attempt, round(r.full_time, 6))
           for r in _facts(spark).collect()}
    assert got == {
        1: ("2024-01-31T23:59:00", True, 32, 32.7),
        2: ("2024-01-31T23:59:30", False, 0, 0.0),
        3: ("2024-01-31T23:59:40", True, 5, 5.0),
        4: ("2024-01-31T23:59:50", True, 30, 30.0),
        5: ("2024-02-01T00:00:15", True, -2, 0.0),
    }


def test_first_status_policy(spark):
    got = {r.item_id: (r.is_created, r.full_time) for r in _facts(spark, "first").collect()}
    assert got[1] == (False, 0.0) and got[4] == (False, 0.0) and got[3] == (True, 5.0)


def test_snapshot_matches_golden(spark):
    ev = upload_events(spark)
    snap = gauges.gauge_snapshot(ev, attempt_facts(dedup_events(ev)), "2024-02-01 00:00:30")
    got = {(r.metric, r.segment): r.value for r in snap.collect()}
    assert got[("unique_sellers", None)] == 2
    assert got[("avg_attempt", None)] == 13.0
    assert math.isclose(got[("stddev_attempt", None)], 14.886235, abs_tol=1e-6)
    assert math.isclose(got[("upper_bound_attempt", None)], 57.658706, abs_tol=1e-6)
    assert got[("failure_rate", None)] == 25.0
    assert got[("created_items", "Global")] == 1 and got[("created_items", "RU")] == 2


def test_snapshot_on_empty_input(spark):
    ev = upload_events(spark).limit(0)
    snap = {(r.metric, r.segment): r.value for r in
            gauges.gauge_snapshot(ev, attempt_facts(ev), "2024-02-01 00:00:30").collect()}
    assert len(snap) == 7
    assert snap[("unique_sellers", None)] == 0 and snap[("created_items", "RU")] == 0
    assert snap[("avg_attempt", None)] is None and snap[("failure_rate", None)] is None


def test_monthly_rollup_matches_golden(spark):
    ev = dedup_events(upload_events(spark))
    rows = rollups.monthly_rollup(ev, attempt_facts(ev)).withColumn(
        "month", F.date_format(F.timestamp_micros(F.call_function("div", F.col("month_ts"), F.lit(1000))), "yyyy-MM")).collect()
    got = {(r.month, r.company_id, r.country): (r.first_time, dict(r.media), round(r.attempt_time_mean, 6),
                                                 round(r.attempt_time_stddev, 6), round(r.full_time_mean, 6),
                                                 round(r.full_time_stddev, 6)) for r in rows}
    assert got == {
        ("2024-01", 10, "RU"): (2, {"jpg": 4, "png": 1}, 17.25, 14.855555, 17.6, 15.203125),
        ("2024-01", 20, "CN"): (0, {}, 30.0, 0.0, 30.0, 0.0),
        ("2024-02", 20, "CN"): (1, {"png": 3}, 0.0, 0.0, 0.0, 0.0),
        ("2024-02", 30, None): (1, {}, -2.0, 0.0, 0.0, 0.0),
    }


def test_yearly_equals_monthly(spark):
    ev = dedup_events(upload_events(spark))
    fa = attempt_facts(ev)
    monthly = compare.spark_rows(rollups.monthly_rollup(ev, fa))
    yearly = compare.spark_rows(rollups.yearly_rollup(rollups.monthly_totals(ev, fa)))
    assert monthly == yearly, compare.differences(monthly, yearly)


def test_change_log_matches_golden(spark):
    ev = dedup_events(upload_events(spark))
    got = {}
    for r in rollups.change_log(ev).collect():
        day = "2024-01-31" if r.day_ts < 1706745600 * 10**9 else "2024-02-01"
        for origin, n in r.origins.items():
            got[(day, r.company_id, r.country, origin)] = (n, r.item_origins.get(origin), r.try_item_origins.get(origin))
    assert got == {
        ("2024-01-31", 10, "RU", "upload/api"): (1, None, 1),
        ("2024-01-31", 10, "RU", "upload/ui"): (2, 2, 1),
        ("2024-01-31", 20, "CN", "update/manual"): (1, 1, 1),
        ("2024-02-01", 20, "CN", "update/manual"): (1, 1, 1),
        ("2024-02-01", 30, None, "upload/api"): (1, 1, None),
    }
