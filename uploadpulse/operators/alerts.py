"""Alert rules over gauge series: pending and firing states with hold timers.

A rule compares a series' value with a threshold at every evaluation
tick. A run is a stretch of consecutive true ticks; a false, NaN, NULL or
missing tick ends it. At a true tick ``T`` of a run that started at ``S``
the alert is ``firing`` once ``T - S >= hold``, else ``pending``.

Runs are found with the gaps-and-islands method: on a regular grid, the
tick number minus the row number among true ticks is constant within a
run. That needs only a window per series, never a self-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uploadpulse.operators.events import epoch_ns

# The six rules of the monitoring setup: name, metric, comparison,
# threshold, hold time in seconds, severity. The last one watches the
# created items of both segments, Global and RU.
DEFAULT_RULES = [
    ("high_failure_rate", "failure_rate", ">", 50.0, 300, "critical"),
    ("high_avg_attempt", "avg_attempt", ">", 30.0, 300, "warning"),
    ("high_attempt_stddev", "stddev_attempt", ">", 20.0, 600, "warning"),
    ("few_unique_sellers", "unique_sellers", "<", 100.0, 600, "warning"),
    ("high_upper_bound", "upper_bound_attempt", ">", 60.0, 300, "warning"),
    ("empty_segment", "created_items", "==", 0.0, 600, "critical"),
]
EMPTY_SEGMENT_SEGMENTS = ["Global", "RU"]


def compare(value: Column, op: Column | str, threshold: Column | float) -> Column:
    """``value op threshold`` for ``>``, ``<``, ``>=``, ``<=``, ``==`` and ``!=``; NaN and NULL are never true."""
    op_c = F.lit(op) if isinstance(op, str) else op
    thr = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    result = (F.when(op_c == ">", value > thr).when(op_c == "<", value < thr)
              .when(op_c == ">=", value >= thr).when(op_c == "<=", value <= thr)
              .when(op_c == "==", value == thr).when(op_c == "!=", value != thr))
    return F.coalesce(value.isNotNull() & ~F.isnan(value) & result, F.lit(False))


def runs(true_ticks: DataFrame, series: list[str], origin, step_seconds: int, hold: Column | int) -> DataFrame:
    """Number the runs of consecutive true ticks per series and set each tick's state.

    ``true_ticks`` holds only the ticks where the condition held. Adds
    ``run_start`` and ``state``.
    """
    origin_us = epoch_ns(origin) // 1000
    step_us = step_seconds * 1_000_000
    idx = F.call_function("div", F.unix_micros("tick") - F.lit(origin_us), F.lit(step_us))
    order = Window.partitionBy(*series).orderBy("tick")
    island = true_ticks.withColumn("_island", idx - F.row_number().over(order))
    run_w = Window.partitionBy(*series, "_island")
    hold_c = hold if isinstance(hold, Column) else F.lit(hold)
    staged = island.withColumn("run_start", F.min("tick").over(run_w))
    elapsed = F.unix_micros("tick") - F.unix_micros("run_start")
    return staged.withColumn("state", F.when(elapsed >= hold_c.cast("long") * F.lit(1_000_000), F.lit("firing"))
                             .otherwise(F.lit("pending"))).drop("_island")


def alert_on_metric(resampled: DataFrame, metric: str, op: str, threshold: float, hold_seconds: int,
                    origin, step_seconds: int = 15) -> DataFrame:
    """One rule on every instance's series of ``metric``: ``instance, tick, state, value`` per true tick."""
    rows = resampled.where((F.col("metric") == metric) & compare(F.col("value"), op, threshold))
    out = runs(rows.select("instance", "segment", "tick", "value"), ["instance", "segment"], origin, step_seconds,
               hold_seconds)
    return out.select("instance", "tick", "state", "value")


def segment_totals(resampled: DataFrame, metric: str, segments: list[str]) -> DataFrame:
    """At each tick where any instance has a sample: the metric summed over instances per
    listed segment (0 when the segment has no sample), as ``tick, segment, value``."""
    spark = resampled.sparkSession
    ticks = resampled.select("tick").distinct()
    segs = spark.createDataFrame([(s,) for s in segments], "segment string")
    sums = resampled.where(F.col("metric") == metric).groupBy("tick", "segment").agg(F.sum("value").alias("value"))
    grid = ticks.crossJoin(F.broadcast(segs))
    return grid.join(sums, ["tick", "segment"], "left").select(
        "tick", "segment", F.coalesce("value", F.lit(0.0)).alias("value"))


def alert_on_segments(resampled: DataFrame, metric: str, segments: list[str], op: str, threshold: float,
                      hold_seconds: int, origin, step_seconds: int = 15) -> DataFrame:
    """A rule true when some listed segment's summed value satisfies it; one shared timer.

    ``value`` is the smallest segment value.
    """
    totals = segment_totals(resampled, metric, segments)
    per_tick = totals.groupBy("tick").agg(F.bool_or(compare(F.col("value"), op, threshold)).alias("ok"),
                                          F.min("value").alias("value"))
    out = runs(per_tick.where("ok").select(F.lit(1).alias("_one"), "tick", "value"), ["_one"], origin,
               step_seconds, hold_seconds)
    return out.select("tick", "state", "value")


def _summary(text: Column, value: Column) -> Column:
    return F.replace(text, F.lit("{value}"), F.coalesce(value.cast("string"), F.lit("")))


def alert_states(resampled: DataFrame, rules: DataFrame, origin, step_seconds: int = 15) -> DataFrame:
    """Every rule on the resampled series: one row per rule, series and true tick.

    Rules without segments check each ``(instance, segment)`` series of
    their metric. Rules with segments have a single series of summed
    segment values (instance and segment NULL). Adds ``run_start``.
    """
    plain = rules.where(F.size("segments") == 0)
    per_series = resampled.join(plain, "metric").where(compare(F.col("value"), F.col("op"), F.col("threshold")))
    plain_runs = runs(per_series.select("rule", "instance", "segment", "tick", "value", "hold_seconds"),
                      ["rule", "instance", "segment"], origin, step_seconds, F.col("hold_seconds"))

    seg_rules = rules.where(F.size("segments") > 0).select("rule", "metric", "op", "threshold", "hold_seconds",
                                                           F.explode("segments").alias("segment"))
    ticks = resampled.select("tick").distinct()
    sums = resampled.groupBy("tick", "metric", "segment").agg(F.sum("value").alias("value"))
    grid = ticks.crossJoin(seg_rules)
    seg_values = grid.join(sums, ["tick", "metric", "segment"], "left").withColumn(
        "value", F.coalesce("value", F.lit(0.0)))
    per_tick = seg_values.groupBy("rule", "tick", "hold_seconds").agg(
        F.bool_or(compare(F.col("value"), F.col("op"), F.col("threshold"))).alias("ok"),
        F.min("value").alias("value"))
    seg_runs = runs(per_tick.where("ok").select("rule", "tick", "value", "hold_seconds"), ["rule"], origin,
                    step_seconds, F.col("hold_seconds")).select(
        "rule", F.lit(None).cast("string").alias("instance"), F.lit(None).cast("string").alias("segment"),
        "tick", "value", "hold_seconds", "run_start", "state")
    states = plain_runs.select("rule", "instance", "segment", "tick", "value", "hold_seconds", "run_start",
                               "state").unionByName(seg_runs)
    return annotate_alerts(states, rules).select("rule", "instance", "segment", "tick", "state", "value", "severity", "summary", "run_start")


def annotate_alerts(states: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds severity, component and the summary text with the current value."""
    r = rules.select("rule", "severity", "component", "summary")
    return states.join(r, "rule").withColumn("summary", _summary(F.col("summary"), F.col("value")))


def alert_episodes(states: DataFrame) -> DataFrame:
    """One row per run that reached firing: start, first firing tick, last tick, length, largest value."""
    return states.groupBy("rule", "instance", "segment", "run_start").agg(
        F.min(F.when(F.col("state") == "firing", F.col("tick"))).alias("fired_at"),
        F.max("tick").alias("last_tick"), F.count("*").alias("ticks"), F.max("value").alias("max_value"),
        F.first("severity").alias("severity"),
    ).where(F.col("fired_at").isNotNull()).select(
        "rule", "instance", "segment", "run_start", "fired_at", "last_tick", "ticks", "max_value", "severity")


def series_on_grid(gauges: DataFrame, gauge_start, gauge_step_seconds: int, start, end,
                   step_seconds: int = 15) -> DataFrame:
    """Gauge values on an evaluation grid: at tick ``T`` each series takes its value at the
    latest gauge tick at or before ``T``. Both grids are regular, so the match is an
    equi-join on the gauge tick number."""
    spark = gauges.sparkSession
    g0 = epoch_ns(gauge_start) // 1000
    gstep = gauge_step_seconds * 1_000_000
    s_us, e_us = epoch_ns(start) // 1000, epoch_ns(end) // 1000
    step_us = step_seconds * 1_000_000
    evals = spark.range(0, (e_us - s_us) // step_us + 1).select(
        F.timestamp_micros(F.lit(s_us) + F.col("id") * F.lit(step_us)).alias("eval_tick"))
    evals = evals.withColumn("gk", F.call_function("div", F.unix_micros("eval_tick") - F.lit(g0), F.lit(gstep)))
    g = gauges.withColumn("gk", F.call_function("div", F.unix_micros("tick") - F.lit(g0), F.lit(gstep)))
    return evals.join(g, "gk").select(F.col("eval_tick").alias("tick"), "metric", "segment", "value")


def alerts_on_series(series: DataFrame, rules: DataFrame, origin, step_seconds: int = 15) -> DataFrame:
    """Rules over one series per metric and segment (no instances): ``rule, tick, state, value, severity``."""
    r = rules
    plain = r.where(F.size("segments") == 0)
    p = series.where(F.col("segment").isNull()).join(plain, "metric").where(
        compare(F.col("value"), F.col("op"), F.col("threshold"))).select("rule", "tick", "value", "hold_seconds")
    seg_rules = r.where(F.size("segments") > 0).select("rule", "metric", "op", "threshold", "hold_seconds",
                                                       F.explode("segments").alias("segment"))
    s = series.join(seg_rules, ["metric", "segment"]).groupBy("rule", "tick", "hold_seconds").agg(
        F.bool_or(compare(F.col("value"), F.col("op"), F.col("threshold"))).alias("ok"),
        F.min("value").alias("value")).where("ok").select("rule", "tick", "value", "hold_seconds")
    out = runs(p.unionByName(s), ["rule"], origin, step_seconds, F.col("hold_seconds"))
    return out.join(r.select("rule", "severity"), "rule").select("rule", "tick", "state", "value", "severity")


def alert_incidents(states: DataFrame, rules: DataFrame, step_seconds: int = 15) -> DataFrame:
    """Overlapping or adjoining firing alerts of all series merged into incidents per component.

    Each run of an alert fires from one tick to its last. Where runs start and end is
    counted per component and tick; a running sum tells how many fire, and an incident lasts
    until none does. Only these changes are ordered, not every tick of every alert.
    """
    alert = ["rule", "instance", "segment"]
    fired = alert_episodes(states).join(rules.select("rule", "component"), "rule").select(
        *alert, "component", "severity", F.unix_seconds("fired_at").alias("start"), (F.unix_seconds("last_tick") + step_seconds).alias("end"))
    changes = fired.select("component", F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                                                         F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))))
    in_order = Window.partitionBy("component").orderBy("at")
    open_alerts = changes.groupBy("component", "at").agg(F.sum("change").alias("change")).withColumn("firing", F.sum("change").over(in_order))
    begins = (F.col("firing") > 0) & (F.coalesce(F.lag("firing").over(in_order), F.lit(0)) == 0)
    numbered = open_alerts.withColumn("incident", F.sum(begins.cast("int")).over(in_order))
    spans = numbered.groupBy("component", "incident").agg(F.min("at").alias("start"), F.max("at").alias("end"), F.max("firing").alias("peak_alerts"))
    members = fired.join(numbered.select("component", F.col("at").alias("start"), "incident"), ["component", "start"]).groupBy("component", "incident").agg(
        F.array_sort(F.collect_set("rule")).alias("rules"), F.bool_or(F.col("severity") == "critical").alias("critical"),
        F.size(F.collect_set(F.struct(*alert))).cast("long").alias("alerts"))
    return spans.join(members, ["component", "incident"]).select(
        "component", F.timestamp_seconds("start").alias("started_at"), F.timestamp_seconds(F.col("end") - step_seconds).alias("ended_at"),
        "rules", "critical", "alerts", "peak_alerts")


def backtest_rules(resampled: DataFrame, rules: DataFrame, origin, percents: Sequence[int], holds: Sequence[int], step_seconds: int = 15) -> DataFrame:
    """Episodes and firing ticks of every rule under each threshold (``percents`` of its own) and each hold time.

    Runs of true ticks are found once for each threshold. How long a run lasts tells from which hold
    times on it would have fired, and for how many ticks, so hold times cost nothing more.
    """
    spark = rules.sparkSession
    settings = rules.crossJoin(spark.createDataFrame([(p,) for p in percents], "percent int")).withColumns(
        {"of": F.col("rule"), "rule": F.concat_ws("|", "rule", "percent"), "threshold": F.col("threshold") * F.col("percent") / 100})
    states = alert_states(resampled, settings.drop("of", "percent"), origin, step_seconds)
    lengths = (states.groupBy("rule", "instance", "segment", "run_start").agg(F.count("*").alias("ticks"))
               .groupBy("rule", "ticks").agg(F.count("*").alias("runs")))
    tried = spark.createDataFrame([(h, -(-h // step_seconds)) for h in holds], "hold_seconds int, waiting long")
    fired = lengths.join(tried, F.col("ticks") > F.col("waiting")).groupBy("rule", "hold_seconds").agg(
        F.sum("runs").alias("episodes"), F.sum(F.col("runs") * (F.col("ticks") - F.col("waiting"))).alias("firing_ticks"))
    every = settings.select("rule", "of", "percent", "threshold").crossJoin(tried.select("hold_seconds"))
    return every.join(fired, ["rule", "hold_seconds"], "left").select(
        F.col("of").alias("rule"), "percent", "hold_seconds", "threshold", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("episodes", "firing_ticks")])
