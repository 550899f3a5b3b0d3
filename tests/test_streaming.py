"""Streaming jobs over small landed files: restarts, late rows and runs across batches."""

import datetime as dt
import json
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F
from uploadpulse import schemas
from uploadpulse.operators import alerts, gauges
from uploadpulse.plans import compare
from uploadpulse.session import new_run_dir
from uploadpulse.streaming import alerts as stream_alerts

NOW = {"availableNow": True}


def _land(df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)


def _run(spark, landing, schema, start):
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    start(stream).awaitTermination()


class State:
    """Stands in for the state that Spark keeps of an item."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_alert_run_keeps_its_start_across_batches(spark):
    t0 = dt.datetime(2026, 1, 1, 0, 0, 15, tzinfo=dt.timezone.utc)
    rows = [(t0 + dt.timedelta(seconds=15 * i), name, "avg_attempt", None, 31.0) for i in range(30) for name in "ab"]
    samples = spark.createDataFrame(rows, schemas.GAUGE_SAMPLES)
    rules = spark.createDataFrame([("high_avg_attempt", "avg_attempt", ">", 30.0, 300, "warning", "uploads",
                                    "Mean attempt time is {value} s", [])], schemas.ALERT_RULES)
    start, end = "2026-01-01 00:00:15", "2026-01-01 00:30:00"
    run = new_run_dir(spark, "test_alerts")
    # Both instances are scraped exactly on a tick; the second one's sample of the last instant comes a batch later.
    split = F.lit(t0 + dt.timedelta(seconds=150))
    early = (F.col("scraped_at") < split) | ((F.col("scraped_at") == split) & (F.col("instance") == "a"))
    _land(samples.where(early), f"{run}/landing")
    _land(samples.where(~early), f"{run}/landing")
    _run(spark, f"{run}/landing", schemas.GAUGE_SAMPLES,
         lambda s: stream_alerts.evaluate_stream(s, rules, f"{run}/alerts", f"{run}/checkpoint", start, end,
                                                 trigger=NOW))
    stream_alerts.flush(spark, f"{run}/alerts", rules, start, end)
    got = stream_alerts.read_states(spark, f"{run}/alerts")
    resampled = gauges.resample_gauges(samples, start, end)
    want = alerts.alert_states(resampled, rules, start).drop("run_start")
    assert compare.spark_rows(got) == compare.spark_rows(want)
    # 30 samples each, the last one still seen for 19 more ticks: 49 true ticks, firing from the 21st.
    assert got.count() == 2 * 49 and got.where(F.col("state") == "firing").count() == 2 * 29
