"""Hold timers, resets and the shared segment timer."""

import datetime as dt

from pyspark.sql import functions as F

from uploadpulse import schemas
from uploadpulse.operators import alerts, gauges

START = "2026-01-01 00:00:15"


def _samples(spark, values, metric="avg_attempt", segment=None, instance="a"):
    t0 = dt.datetime(2026, 1, 1, 0, 0, 15, tzinfo=dt.timezone.utc)
    rows = [(t0 + dt.timedelta(seconds=15 * i), instance, metric, segment, v) for i, v in enumerate(values)
            if v is not None]
    return spark.createDataFrame(rows, schemas.GAUGE_SAMPLES)


def _states(spark, values, threshold=30.0, op=">", hold=300):
    s = _samples(spark, values)
    res = gauges.resample_gauges(s, START, "2026-01-01 02:00:00", 15, 14)
    out = alerts.alert_on_metric(res, "avg_attempt", op, threshold, hold, START)
    return [r.state for r in out.orderBy("tick").collect()]


def test_fires_on_the_21st_true_tick(spark):
    assert _states(spark, [31.0] * 20) == ["pending"] * 20
    assert _states(spark, [31.0] * 21) == ["pending"] * 20 + ["firing"]


def test_equal_threshold_nan_and_gap_reset(spark):
    assert _states(spark, [30.0] * 25) == []
    states = _states(spark, [31.0] * 10 + [float("nan")] + [31.0] * 21)
    assert states == ["pending"] * 10 + ["pending"] * 20 + ["firing"]
    states = _states(spark, [31.0] * 10 + [None] + [31.0] * 21)
    assert states == ["pending"] * 10 + ["pending"] * 20 + ["firing"]


def test_segment_rule_shares_one_timer(spark):
    glob = [0.0] * 20 + [5.0] * 25
    ru = [5.0] * 20 + [0.0] * 25
    s = _samples(spark, glob, "created_items", "Global").unionByName(_samples(spark, ru, "created_items", "RU"))
    res = gauges.resample_gauges(s, START, "2026-01-01 02:00:00", 15, 14)
    out = alerts.alert_on_segments(res, "created_items", ["Global", "RU"], "==", 0.0, 600, START)
    states = [r.state for r in out.orderBy("tick").collect()]
    assert len(states) == 45 and states[40] == "firing" and states[39] == "pending"


def test_missing_segment_counts_as_zero(spark):
    s = _samples(spark, [3.0] * 5, "created_items", "Global")
    res = gauges.resample_gauges(s, START, "2026-01-01 02:00:00", 15, 14)
    out = alerts.alert_on_segments(res, "created_items", ["Global", "RU"], "==", 0.0, 600, START)
    assert out.count() == 5 and out.agg(F.max("value")).collect()[0][0] == 0.0
