"""Continuous rule evaluation on arriving gauge samples.

Samples arrive in scrape order. Once a sample at time ``m`` has arrived,
every evaluation tick up to ``m`` is decided: all samples it can see are
in. Each batch therefore evaluates the ticks from the last decided one up
to its newest sample, reading only the samples of the last five minutes
before that range. Runs that cross a batch boundary keep their start
through a small carried table with one row per series still true at the
boundary, so results equal one evaluation over the whole table, whatever
the batch boundaries and restarts. ``flush`` decides the ticks after the
last sample once the input is known to be complete.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from uploadpulse import schemas
from uploadpulse.operators.alerts import alert_states
from uploadpulse.operators.events import epoch_ns
from uploadpulse.operators.gauges import resample_gauges
from uploadpulse.streaming.deltas import drop_old_versions, read_deltas, read_newest, write_delta

SERIES = ["rule", "instance", "segment"]
STATE_COLUMNS = ["rule", "instance", "segment", "tick", "state", "value", "severity", "summary"]

STATES = "rule string, instance string, segment string, tick timestamp, state string, value double, severity string, summary string, run_start timestamp"
CARRIED = "rule string, instance string, segment string, last_tick timestamp, run_start timestamp"
PROGRESS = "decided_us long"


def _iso(us: int) -> str:
    return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)).isoformat(sep=" ")


def _decided(spark: SparkSession, root: str, below: int, first_tick_us: int, step_us: int) -> int:
    progress = read_deltas(spark, f"{root}/progress", PROGRESS).where(F.col("version") < below)
    decided = progress.agg(F.max("decided_us")).collect()[0][0]
    return first_tick_us - step_us if decided is None else decided


def evaluate_range(spark: SparkSession, root: str, rules: DataFrame, samples: DataFrame, lo_us: int, hi_us: int,
                   origin: str, step_seconds: int, lookback_seconds: int, version: int) -> None:
    """Evaluate the ticks in ``(lo, hi]`` and store their states, the carried runs and the progress."""
    step_us = step_seconds * 1_000_000
    window = samples.where((F.col("scraped_at") > F.timestamp_micros(F.lit(lo_us - lookback_seconds * 1_000_000)))
                           & (F.col("scraped_at") <= F.timestamp_micros(F.lit(hi_us))))
    resampled = resample_gauges(window, origin, _iso(hi_us), step_seconds, lookback_seconds).where(
        F.unix_micros("tick") > F.lit(lo_us))
    states = alert_states(resampled, rules, origin, step_seconds)
    carry = read_deltas(spark, f"{root}/carry", CARRIED).where(F.col("version") < version)
    latest = carry.agg(F.max("version")).collect()[0][0]
    if latest is not None:
        carry = carry.where(F.col("version") == latest).where(F.unix_micros("last_tick") == F.lit(lo_us)).select(
            *SERIES, F.col("run_start").alias("_carried"))
        first = states.groupBy(*SERIES).agg(F.min("run_start").alias("_first"))
        joined = states.join(first, [states[c].eqNullSafe(first[c]) for c in SERIES]).select(
            states["*"], "_first")
        joined = joined.join(carry, [joined[c].eqNullSafe(carry[c]) for c in SERIES], "left").select(
            joined["*"], "_carried")
        continues = (F.col("_carried").isNotNull() & (F.col("run_start") == F.col("_first"))
                     & (F.unix_micros("_first") == F.lit(lo_us + step_us)))
        holds = rules.select("rule", "hold_seconds")
        states = joined.withColumn("run_start", F.when(continues, F.col("_carried")).otherwise(F.col("run_start"))) \
            .join(holds, "rule").withColumn(
            "state", F.when(F.unix_micros("tick") - F.unix_micros("run_start")
                            >= F.col("hold_seconds").cast("long") * F.lit(1_000_000), F.lit("firing"))
            .otherwise(F.lit("pending"))).drop("_first", "_carried", "hold_seconds")
    states = states.persist()
    write_delta(states.select(*STATE_COLUMNS, "run_start"), f"{root}/states", version)
    write_delta(states.where(F.unix_micros("tick") == F.lit(hi_us)).select(
        *SERIES, F.col("tick").alias("last_tick"), "run_start"), f"{root}/carry", version)
    write_delta(spark.range(1).select(F.lit(hi_us).alias("decided_us")), f"{root}/progress", version)
    states.unpersist()


def evaluate_stream(samples: DataFrame, rules: DataFrame, root: str, checkpoint: str, start: str, end: str,
                    step_seconds: int = 15, lookback_seconds: int = 300,
                    trigger: dict | None = None) -> StreamingQuery:
    """Evaluate ``rules`` on a stream of gauge samples; ticks every ``step`` from ``start`` to ``end``."""
    first_us = epoch_ns(start) // 1000
    end_us = epoch_ns(end) // 1000
    step_us = step_seconds * 1_000_000

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        samples = f"{root}/samples"
        known = read_newest(spark, samples, schemas.GAUGE_SAMPLES, batch_id).unionByName(batch.select(*schemas.GAUGE_SAMPLES.names)).persist()
        newest = batch.agg(F.max(F.unix_micros("scraped_at"))).collect()[0][0]
        lo = _decided(spark, root, batch_id, first_us, step_us)
        if newest is None:
            return
        # Later ticks look back this far at most, so older samples are let go.
        write_delta(known.where(F.unix_micros("scraped_at") > lo - lookback_seconds * 1_000_000), samples, batch_id)
        drop_old_versions(spark, samples)
        # Samples of the newest instant may still arrive in the next batch, so only earlier ticks are decided.
        hi = min(first_us + ((newest - 1 - first_us) // step_us) * step_us, end_us)
        if hi <= lo:
            write_delta(spark.range(1).select(F.lit(lo).alias("decided_us")), f"{root}/progress", batch_id)
            return
        evaluate_range(spark, root, rules, known, lo, hi, start, step_seconds, lookback_seconds, batch_id)
        known.unpersist()

    return (samples.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def flush(spark: SparkSession, root: str, rules: DataFrame, start: str, end: str, step_seconds: int = 15,
          lookback_seconds: int = 300) -> None:
    """Decide the remaining ticks up to ``end`` once no further samples will arrive."""
    first_us, end_us = epoch_ns(start) // 1000, epoch_ns(end) // 1000
    step_us = step_seconds * 1_000_000
    newest = read_deltas(spark, f"{root}/progress", PROGRESS).agg(F.max("version")).collect()[0][0]
    version = 0 if newest is None else newest + 1
    lo = _decided(spark, root, version, first_us, step_us)
    if lo >= end_us:
        return
    stored = read_newest(spark, f"{root}/samples", schemas.GAUGE_SAMPLES, 1 << 30)
    evaluate_range(spark, root, rules, stored, lo, end_us, start, step_seconds, lookback_seconds, version)


def read_states(spark: SparkSession, root: str) -> DataFrame:
    """All decided alert states."""
    return read_deltas(spark, f"{root}/states", STATES).select(*STATE_COLUMNS)
