"""Health gauges: a snapshot at one instant, a dense series of ticks, and resampling.

The seven gauges are ``unique_sellers`` (distinct sellers since UTC
midnight), ``avg_attempt``, ``stddev_attempt`` and ``upper_bound_attempt``
(mean + 3 deviations of attempt over all facts so far), ``failure_rate``
(percentage of the last minute's facts not created) and ``created_items``
per segment (distinct created items of the last minute, home market
against the rest).

The series never joins ticks with facts by range. Each fact or seller is
turned into the tick numbers where it starts and stops counting, those
are summed per tick, and a running sum over the (small) tick table gives
every tick's value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from uploadpulse.functions import NS_PER_DAY, floor_div, segment
from uploadpulse.operators.events import before, epoch_ns, since_day_start

METRICS = ["unique_sellers", "avg_attempt", "stddev_attempt", "upper_bound_attempt", "failure_rate", "created_items"]
SEGMENTS = ["Global", "RU"]
SIGMAS = 3.0


def _rate(failed: Column, total: Column) -> Column:
    return F.when(total > 0, failed.cast("double") * F.lit(100.0) / total.cast("double"))


def unique_sellers(events: DataFrame, as_of) -> DataFrame:
    """Distinct sellers with events in ``[UTC midnight of as_of, as_of)``; one row, 0 when none."""
    return since_day_start(events, as_of).agg(F.count_distinct("company_id").alias("unique_sellers"))


def attempt_stats(facts: DataFrame, as_of=None, sigmas: float = SIGMAS) -> DataFrame:
    """Mean, population deviation and ``mean + sigmas * deviation`` of attempt over all facts
    (before ``as_of`` when given). NULL values when there are no facts."""
    f = facts if as_of is None else before(facts, as_of)
    return f.agg(F.count("*").alias("facts"), F.avg("attempt").alias("avg_attempt"),
                 F.stddev_pop("attempt").alias("stddev_attempt")).withColumn(
        "upper_bound_attempt", F.col("avg_attempt") + F.lit(sigmas) * F.col("stddev_attempt"))


def _last_minute(as_of, length_seconds: int) -> Column:
    end = _utc(as_of)
    start = end - dt.timedelta(seconds=length_seconds)
    return (F.col("date_create") >= F.lit(start)) & (F.col("date_create") < F.lit(end))


def _utc(t) -> dt.datetime:
    if isinstance(t, str):
        t = dt.datetime.fromisoformat(t)
    return t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t


def failure_rate(facts: DataFrame, as_of, length_seconds: int = 60) -> DataFrame:
    """Facts of the trailing window, those not created, and their percentage (NULL when none)."""
    in_window = facts.where(_last_minute(as_of, length_seconds))
    return in_window.agg(F.count("*").alias("facts"), F.count_if(~F.col("is_created")).alias("failed")).withColumn(
        "failure_rate", _rate(F.col("failed"), F.col("facts")))


def _segment_counts(created_in_window: Column) -> list[Column]:
    seg = segment("country")
    return [F.count_distinct(F.when(created_in_window & (seg == F.lit(s)), F.col("item_id"))).alias(f"created_{s}")
            for s in SEGMENTS]


def created_by_segment(facts: DataFrame, as_of, length_seconds: int = 60) -> DataFrame:
    """Distinct created items of the trailing window per segment; always both segments."""
    win = _last_minute(as_of, length_seconds)
    one = facts.where(win & F.col("is_created")).agg(*_segment_counts(F.lit(True)))
    return one.select(F.explode(F.array(*[F.struct(F.lit(s).alias("segment"),
                                                   F.col(f"created_{s}").alias("created_items"))
                                          for s in SEGMENTS])).alias("r")).select("r.*")


def _stack_gauges(df: DataFrame, keep: list[str]) -> DataFrame:
    rows = [
        ("unique_sellers", None, F.col("unique_sellers").cast("double")),
        ("avg_attempt", None, F.col("avg_attempt")),
        ("stddev_attempt", None, F.col("stddev_attempt")),
        ("upper_bound_attempt", None, F.col("avg_attempt") + F.lit(SIGMAS) * F.col("stddev_attempt")),
        ("failure_rate", None, _rate(F.col("failed"), F.col("window_facts"))),
    ] + [("created_items", s, F.col(f"created_{s}").cast("double")) for s in SEGMENTS]
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(s).cast("string").alias("segment"),
                                 v.cast("double").alias("value")) for m, s, v in rows])
    return df.select(*keep, F.explode(entries).alias("g")).select(*keep, "g.metric", "g.segment", "g.value")


def gauge_snapshot(events: DataFrame, facts: DataFrame, as_of, length_seconds: int = 60) -> DataFrame:
    """The seven gauges at ``as_of`` as ``(metric, segment, value)`` rows.

    One aggregate over the facts before ``as_of`` yields all fact-based
    gauges at once; it is joined with the one-row seller count. On empty
    input counts are 0 and the other values NULL.
    """
    win = _last_minute(as_of, length_seconds)
    stats = before(facts, as_of).agg(
        F.avg("attempt").alias("avg_attempt"), F.stddev_pop("attempt").alias("stddev_attempt"),
        F.count_if(win).alias("window_facts"), F.count_if(win & ~F.col("is_created")).alias("failed"),
        *_segment_counts(win & F.col("is_created")))
    sellers = unique_sellers(events, as_of)
    return _stack_gauges(sellers.crossJoin(stats), [])


def tick_table(spark: SparkSession, start, end, step_seconds: int) -> DataFrame:
    """Ticks ``start + k * step`` for k = 1 .. (end - start) / step, as ``k`` and ``tick``."""
    s_ns, e_ns = epoch_ns(start), epoch_ns(end)
    step_ns = step_seconds * 1_000_000_000
    count = (e_ns - s_ns) // step_ns
    s_us, step_us = s_ns // 1000, step_ns // 1000
    return spark.range(1, count + 1).select(
        F.col("id").alias("k"), F.timestamp_micros(F.lit(s_us) + F.col("id") * F.lit(step_us)).alias("tick"))


def _first_tick_after(ns: Column, start_ns: int, step_ns: int) -> Column:
    """Number of the first tick strictly after an epoch-ns time."""
    return floor_div(ns - F.lit(start_ns), step_ns) + F.lit(1)


def _first_tick_at_or_after(ns: Column, start_ns: int, step_ns: int) -> Column:
    return -floor_div(F.lit(start_ns) - ns, step_ns)


def gauge_series(events: DataFrame, facts: DataFrame, start, end, step_seconds: int = 10,
                 length_seconds: int = 60) -> DataFrame:
    """The seven gauges at every tick of ``(start, end]``, restated from final facts.

    * Sellers: per (day, seller) the first event's tick starts a +1 that a -1
      cancels at the next midnight's tick.
    * Attempt moments: each fact adds ``(1, x, x^2)`` at the first tick after
      it; exact decimal running sums give mean and deviation.
    * Last-minute counts: each fact lies in the windows of at most
      ``ceil(length / step)`` ticks; it is expanded onto those ticks and
      counted per tick.
    """
    spark = events.sparkSession
    s_ns, e_ns = epoch_ns(start), epoch_ns(end)
    step_ns = step_seconds * 1_000_000_000
    n_ticks = (e_ns - s_ns) // step_ns
    ticks = tick_table(spark, start, end, step_seconds)
    first_day = (s_ns + step_ns) - (s_ns + step_ns) % NS_PER_DAY

    seller_days = events.where((F.col("ts_ns") >= F.lit(first_day)) & (F.col("ts_ns") < F.lit(e_ns))).groupBy(
        floor_div("ts_ns", NS_PER_DAY).alias("day"), "company_id").agg(F.min("ts_ns").alias("first_ns"))
    enter = F.greatest(_first_tick_after(F.col("first_ns"), s_ns, step_ns), F.lit(1))
    leave = _first_tick_at_or_after((F.col("day") + F.lit(1)) * F.lit(NS_PER_DAY), s_ns, step_ns)
    bounds = seller_days.select(enter.alias("enter"), leave.alias("leave")).where(F.col("enter") < F.col("leave"))
    seller_deltas = bounds.select(F.explode(F.array(
        F.struct(F.col("enter").alias("k"), F.lit(1).alias("d")),
        F.struct(F.col("leave").alias("k"), F.lit(-1).alias("d")))).alias("e")).select("e.*").where(
        F.col("k") <= F.lit(n_ticks)).groupBy("k").agg(F.sum("d").alias("seller_delta"))

    dc_ns = F.unix_micros("date_create") * F.lit(1000)
    x = F.col("attempt").cast("decimal(38,0)")
    moment_deltas = facts.where(F.col("date_create") < F.lit(_utc(end))).select(
        F.greatest(_first_tick_after(dc_ns, s_ns, step_ns), F.lit(1)).alias("k"), x.alias("x")).groupBy("k").agg(
        F.count("*").alias("dn"), F.sum("x").alias("ds"), F.sum(F.col("x") * F.col("x")).alias("dq"))

    lo = _utc(start) + dt.timedelta(seconds=step_seconds - length_seconds)
    recent = facts.where((F.col("date_create") >= F.lit(lo)) & (F.col("date_create") < F.lit(_utc(end))))
    first_k = F.greatest(_first_tick_after(dc_ns, s_ns, step_ns), F.lit(1))
    last_k = F.least(floor_div(dc_ns + F.lit(length_seconds * 1_000_000_000) - F.lit(s_ns), step_ns),
                     F.lit(n_ticks))
    spread = recent.where(last_k >= first_k).select("item_id", "is_created", "country",
                                                    F.explode(F.sequence(first_k, last_k)).alias("k"))
    window_counts = spread.groupBy("k").agg(
        F.count("*").alias("window_facts"), F.count_if(~F.col("is_created")).alias("failed"),
        *_segment_counts(F.col("is_created")))

    running = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = (ticks.join(seller_deltas, "k", "left").join(moment_deltas, "k", "left")
              .join(window_counts, "k", "left"))
    n = F.sum(F.coalesce("dn", F.lit(0))).over(running)
    s = F.sum(F.coalesce("ds", F.lit(0).cast("decimal(38,0)"))).over(running)
    q = F.sum(F.coalesce("dq", F.lit(0).cast("decimal(38,0)"))).over(running)
    cum = joined.select(
        "k", "tick", F.sum(F.coalesce("seller_delta", F.lit(0))).over(running).alias("unique_sellers"),
        n.alias("n"), s.alias("s"), q.alias("q"),
        F.coalesce("window_facts", F.lit(0)).alias("window_facts"), F.coalesce("failed", F.lit(0)).alias("failed"),
        *[F.coalesce(f"created_{seg}", F.lit(0)).alias(f"created_{seg}") for seg in SEGMENTS])
    nd = F.col("n").cast("double")
    var = (F.col("n").cast("decimal(38,0)") * F.col("q") - F.col("s") * F.col("s")).cast("double") / (nd * nd)
    stats = cum.select(
        "*", F.when(F.col("n") > 0, F.col("s").cast("double") / nd).alias("avg_attempt"),
        F.when(F.col("n") > 0, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("stddev_attempt"))
    return _stack_gauges(stats, ["tick"])


def resample_gauges(samples: DataFrame, start, end, step_seconds: int = 15, lookback_seconds: int = 300) -> DataFrame:
    """Scraped samples on the evaluation grid, as rule evaluation sees them.

    A series is ``(instance, metric, segment)``. At tick ``T`` it takes its
    latest sample with ``scraped_at`` in ``(T - lookback, T]``; several
    samples at the same time give the largest value (NaN largest). Ticks are
    ``start + k * step`` up to ``end``.

    Each sample is valid from its own time until the series' next sample or
    the end of the lookback, whichever comes first, so it is expanded onto
    exactly the ticks it serves (at most ``lookback / step``), found with one
    ``lead`` over the series; no tick is paired with every sample.
    """
    s_us = epoch_ns(start) // 1000
    e_us = epoch_ns(end) // 1000
    step_us = step_seconds * 1_000_000
    look_us = lookback_seconds * 1_000_000
    series = ["instance", "metric", "segment"]
    distinct_samples = samples.groupBy(*series, "scraped_at").agg(F.max("value").alias("value"))
    w = Window.partitionBy(*series).orderBy("scraped_at")
    at = F.unix_micros("scraped_at")
    nxt = F.lead(at).over(w)
    valid = distinct_samples.select(
        *series, "value", at.alias("at"),
        F.least(F.coalesce(nxt, at + F.lit(look_us)), at + F.lit(look_us)).alias("until"))
    first_k = F.greatest(-floor_div(F.lit(s_us) - F.col("at"), step_us), F.lit(0))
    last_k = F.least(floor_div(F.col("until") - F.lit(1) - F.lit(s_us), step_us), F.lit((e_us - s_us) // step_us))
    expanded = valid.where(last_k >= first_k).select(
        *series, "value", F.explode(F.sequence(first_k, last_k)).alias("k"))
    return expanded.select(F.timestamp_micros(F.lit(s_us) + F.col("k") * F.lit(step_us)).alias("tick"),
                           *series, "value")


def live_metrics(facts: DataFrame, grain: str = "minute") -> DataFrame:
    """Per time bucket of ``date_create``: facts, failures, failure rate, mean attempt, created items."""
    from uploadpulse.functions import time_bucket

    return facts.groupBy(time_bucket("date_create", grain).alias("minute_start")).agg(
        F.count("*").alias("facts"), F.count_if(~F.col("is_created")).alias("failed"),
        F.avg("attempt").alias("avg_attempt"),
        F.count_distinct(F.when(F.col("is_created"), F.col("item_id"))).alias("created_items"),
    ).select("minute_start", "facts", "failed", _rate(F.col("failed"), F.col("facts")).alias("failure_rate"),
             "avg_attempt", "created_items")


def latency_histogram(facts: DataFrame, width: float = 5.0, bins: int = 12) -> DataFrame:
    """Created facts per ``full_time`` bin: bin 0 below 0, bins 1..n of ``width`` seconds, bin n+1 above."""
    spark = facts.sparkSession
    ft = F.col("full_time")
    top = width * bins
    b = (F.when(ft < 0, F.lit(0)).when(ft >= F.lit(top), F.lit(bins + 1))
         .otherwise(F.floor(ft / F.lit(width)).cast("int") + F.lit(1)))
    counts = facts.where(F.col("is_created")).groupBy(b.alias("bin")).agg(F.count("*").alias("facts"))
    all_bins = spark.range(0, bins + 2).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        F.when(F.col("bin") > 0, (F.col("bin") - 1) * F.lit(width)).cast("double").alias("bin_lo"),
        F.when(F.col("bin") <= bins, F.col("bin") * F.lit(width)).cast("double").alias("bin_hi"),
        F.coalesce("facts", F.lit(0)).cast("long").alias("facts"))


def control_chart(facts: DataFrame, grain: str = "hour", sigmas: float = SIGMAS) -> DataFrame:
    """Mean attempt per bucket against the overall mean and ``mean + sigmas * deviation``."""
    from uploadpulse.functions import time_bucket

    limits = facts.agg(F.avg("attempt").alias("center"), F.stddev_pop("attempt").alias("_sd")).select(
        "center", (F.col("center") + F.lit(sigmas) * F.col("_sd")).alias("upper"))
    per = facts.groupBy(time_bucket("date_create", grain).alias("hour_start")).agg(
        F.count("*").alias("facts"), F.avg("attempt").alias("mean_attempt"))
    return per.crossJoin(F.broadcast(limits)).select(
        "hour_start", "facts", "mean_attempt", "center", "upper",
        (F.col("mean_attempt") > F.col("upper")).alias("breach"))
