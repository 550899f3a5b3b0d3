"""Batch queries over a folder of tables.

Every function takes ``(spark, root)``; ``root`` holds ``upload_events``,
``event_messages``, ``consumer_status``, ``item_stat_writes``,
``gauge_samples`` and ``alert_rules`` as Parquet. Keyword parameters carry
the query's instants and windows; their defaults are the ones the
monitoring runs with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uploadpulse import schemas
from uploadpulse.functions import day_of_micros
from uploadpulse.functions.time import NS_PER_SECOND
from uploadpulse.operators import alerts, attempts, gauges, payload, reports, rollups
from uploadpulse.operators.alerts import DEFAULT_RULES, EMPTY_SEGMENT_SEGMENTS
from uploadpulse.operators.dedup import EVENT_KEY, dedup_events
from uploadpulse.operators.events import epoch_ns, utc_datetime
from uploadpulse.operators.facts import attempt_facts, facts_of_window, upsert_facts
from uploadpulse.plans import jobs
from uploadpulse.plans.common import FACT_INPUT, events, facts, landed_events, raw_events
from uploadpulse.session import new_run_dir
from uploadpulse.sources import messages as msg
from uploadpulse.sources.tables import preview, read_table

AS_OF = "2026-03-05 12:00:00"
SERIES_START, SERIES_END = "2026-03-02 00:00:00", "2026-03-03 00:00:00"
EVAL_START, EVAL_END = "2026-01-25 00:00:15", "2026-03-10 00:00:00"
CUTOFF = "2026-03-01 00:00:00"
#: What the attributes and statuses tables hold of an event.
ROUTED_COLUMNS = ["ts_ns", *(name for name in schemas.ATTRIBUTES.names if name != "ts"), "is_created", "up_ts"]


# Landing and layout -------------------------------------------------------

def dedup_upload_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per event ``(item_id, ts_ns)``, the last written version winning."""
    return events(spark, root)


def route_events_to_tables(spark: SparkSession, root: str) -> DataFrame:
    """Land the attributes and statuses tables and show them joined back on item and time."""
    out = new_run_dir(spark, "route_events_to_tables")
    a_path, s_path = jobs.route_events(events(spark, root, ROUTED_COLUMNS), out)
    a = jobs.read_attributes(spark, a_path)
    s = jobs.read_statuses(spark, s_path)
    return a.join(s, ["item_id", "ts"]).select(*attribute_rows_columns(), "is_created", "up_ts")


def attribute_rows_columns() -> list[str]:
    return [f.name for f in schemas.ATTRIBUTES.fields]


def publish_events(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row as one JSON message in the producer's wire format, also written as text."""
    encoded = msg.encode_events(raw_events(spark, root))
    out = new_run_dir(spark, "publish_events")
    encoded.select("value").write.mode("overwrite").text(out)
    return encoded


def ingest_progress(spark: SparkSession, root: str) -> DataFrame:
    """Consumers' assigned partitions and offsets per snapshot, sorted by host and partition."""
    return reports.ingest_progress(read_table(spark, root, "consumer_status"))


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far each partition's latest consumer snapshot trails the newest message."""
    return reports.consumer_lag(read_table(spark, root, "consumer_status"), read_table(spark, root, "event_messages"))


def consumer_restarts(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots where an ingest consumer's read counter fell back."""
    return reports.consumer_restarts(read_table(spark, root, "consumer_status"))


def messages_per_partition(spark: SparkSession, root: str) -> DataFrame:
    """Messages per topic partition and day, with offset gaps."""
    return reports.messages_per_partition(read_table(spark, root, "event_messages"))


def quarantine_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    """Raw messages that cannot be decoded, with the reason."""
    return msg.quarantine(msg.unique_messages(read_table(spark, root, "event_messages")))


def decoded_messages(spark: SparkSession, root: str) -> DataFrame:
    """The decodable messages of the upload topic as typed events (batch form of the ingest)."""
    return msg.decode_events(msg.unique_messages(read_table(spark, root, "event_messages")))


def latest_item_stats(spark: SparkSession, root: str) -> DataFrame:
    """The latest opaque statistic per item, written in ranges of 10^7 ids."""
    stats = reports.latest_item_stats(read_table(spark, root, "item_stat_writes"))
    out = new_run_dir(spark, "latest_item_stats")
    jobs.write_item_stats(stats, out)
    return spark.read.schema(stats.schema).parquet(out).select("item_id", "stat", "written_at", F.col("id_range").cast("long"))


def rows_per_partition_key(spark: SparkSession, root: str) -> DataFrame:
    """Rows per storage partition of the attributes and statuses tables."""
    return reports.rows_per_partition_key(raw_events(spark, root).select(*EVENT_KEY).distinct())


# Attempt facts ------------------------------------------------------------

def build_attempt_facts(spark: SparkSession, root: str) -> DataFrame:
    """Attempt facts per item, seller, country and origin, written partitioned by day."""
    out = new_run_dir(spark, "build_attempt_facts")
    jobs.write_facts(facts(spark, root), out)
    return jobs.read_facts(spark, out)


def attempt_facts_first_status(spark: SparkSession, root: str) -> DataFrame:
    """Attempt facts where an item is created only if its earliest try succeeded."""
    return facts(spark, root, policy="first")


def upsert_attempt_facts(spark: SparkSession, root: str, cutoff: str = CUTOFF) -> DataFrame:
    """Facts of the rows landed before ``cutoff``, merged with the rows landed after it.

    The existing table and the event history are written first; the merge
    then rewrites only the day partitions holding facts of the batch's items.
    """
    raw = raw_events(spark, root)
    t = F.lit(utc_datetime(cutoff))
    early = raw.where(F.col("arrived_at") < t)
    batch = raw.where(F.col("arrived_at") >= t)
    out = new_run_dir(spark, "upsert_attempt_facts")
    facts_path, history_path = f"{out}/attempt_facts", f"{out}/history"
    early.write.parquet(history_path)
    jobs.write_facts(attempt_facts(dedup_events(early)), facts_path)
    merge_facts_batch(spark, facts_path, history_path, batch)
    return jobs.read_facts(spark, facts_path)


def merge_facts_batch(spark: SparkSession, facts_path: str, history_path: str, batch: DataFrame) -> None:
    """Merge one batch of landed rows into a stored facts table and its event history.

    Only day partitions that hold an old or a new fact of a touched item are
    rewritten, or cleared if no fact is left; the merged rows are
    checkpointed first, so the rewrite never reads the files it replaces.
    The batch is then appended to the history, which is never rewritten.
    """
    existing = jobs.read_facts(spark, facts_path)
    history = spark.read.schema(schemas.UPLOAD_EVENTS).parquet(history_path)
    merged = upsert_facts(existing, history, batch)
    touched = batch.select("item_id").distinct()
    old_days = existing.join(touched, "item_id", "left_semi").select(day_of_micros("date_create").alias("day"))
    new_rows = merged.join(touched, "item_id", "left_semi")
    new_days = new_rows.select(day_of_micros("date_create").alias("day"))
    days = old_days.unionByName(new_days).distinct().checkpoint()
    affected = merged.withColumn("day", day_of_micros("date_create")).join(days, "day", "left_semi").drop("day").checkpoint()
    jobs.rewrite_fact_days(spark, affected, days, facts_path)
    batch.select(*history.columns).write.mode("append").parquet(history_path)


def attempt_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Each item's tries numbered from 1, restarting after each creation."""
    return attempts.attempt_number(events(spark, root, ["item_id", "ts_ns", "is_created"]))


def tries_to_create_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Created events per attempt number, with their share."""
    return attempts.tries_to_create(attempts.attempt_number(events(spark, root, ["item_id", "ts_ns", "is_created"])))


def item_try_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per item: tries, creations, first and last try, first creation, sellers."""
    return attempts.item_try_summary(events(spark, root, ["item_id", "ts_ns", "is_created", "company_id"]))


def never_created_items(spark: SparkSession, root: str) -> DataFrame:
    """Items tried but never created."""
    return attempts.never_created(attempts.item_try_summary(events(spark, root, ["item_id", "ts_ns", "is_created", "company_id"])))


def clock_skew_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day, facts with negative attempt times."""
    return reports.clock_skew(facts(spark, root))


def preview_attempt_facts(spark: SparkSession, root: str) -> DataFrame:
    """The first ten facts in key order. Only the ten lowest items can hold them, so only their facts are built."""
    raw = raw_events(spark, root)
    lowest = raw.select("item_id").distinct().orderBy("item_id").limit(10)
    first = attempt_facts(dedup_events(raw.join(lowest, "item_id", "left_semi"), FACT_INPUT))
    return preview(first, [F.col("item_id"), F.col("company_id"), F.col("country").asc_nulls_first(),
                                        F.col("origin")], 10)


def upload_cycles(spark: SparkSession, root: str) -> DataFrame:
    """One fact per item and upload cycle, so that an item uploaded again has its own outcome and time to creation."""
    return _cycles(spark, root).drop("created_up_ts")


def _cycles(spark: SparkSession, root: str) -> DataFrame:
    return attempts.upload_cycles(events(spark, root, FACT_INPUT))


def creation_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 95th and 99th percentile of the time to creation per day and origin."""
    return attempts.creation_time_percentiles(_cycles(spark, root))


def upload_survival_curve(spark: SparkSession, root: str, as_of: str = "2026-03-10 00:00:00") -> DataFrame:
    """Share of uploads still not created after each second, per origin, open uploads included."""
    return attempts.survival_curve(_cycles(spark, root), as_of)


# Rollups ------------------------------------------------------------------

def build_monthly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rollup per seller and country, with exact counts; the mergeable states are written too."""
    ev = landed_events(spark, root)
    fa = attempt_facts(ev)
    jobs.write_monthly_states(rollups.monthly_states(ev, fa), new_run_dir(spark, "monthly"))
    return rollups.monthly_rollup(ev, fa)


def build_yearly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The additive yearly form of the monthly rollup, written and merged back."""
    ev = landed_events(spark, root)
    fa = attempt_facts(ev)
    out = new_run_dir(spark, "yearly")
    yearly = rollups.monthly_totals(ev, fa)
    jobs.write_yearly(yearly, out)
    return rollups.yearly_rollup(spark.read.schema(yearly.schema).parquet(out))


def build_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Daily items by origin per seller and country, written partitioned by month."""
    out = new_run_dir(spark, "change_log")
    log = rollups.change_log(landed_events(spark, root))
    jobs.write_change_log(log, out)
    return spark.read.schema(log.schema).parquet(out).select(*schemas.CHANGE_LOG_COLUMNS)


def compact_monthly_states(spark: SparkSession, root: str) -> DataFrame:
    """Monthly states written per arrival day, compacted into one finalized row per key."""
    ev = landed_events(spark, root)
    fa = attempt_facts(ev)
    out = new_run_dir(spark, "monthly_partials")
    by_day = ev.withColumn("_batch", day_of_micros("arrived_at"))
    partial = rollups.monthly_states(by_day, fa, ["_batch"])
    jobs.write_monthly_states(partial, f"{out}/partial")
    compacted = rollups.compact_monthly(spark.read.schema(partial.schema).parquet(f"{out}/partial"))
    jobs.write_monthly_states(compacted, f"{out}/monthly")
    return rollups.finalize_states(spark.read.schema(compacted.schema).parquet(f"{out}/monthly"))


def monthly_rollup_by_seller(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rollup per seller, countries blended."""
    ev = landed_events(spark, root)
    return rollups.monthly_rollup_by_seller(ev, attempt_facts(ev))


def monthly_items_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Distinct items per month and category."""
    return rollups.monthly_items_by_category(raw_events(spark, root))


def daily_origin_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per day and origin: items, created items and items with a failed try."""
    return rollups.daily_origin_outcomes(landed_events(spark, root))


def monthly_latency_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Monthly attempt and full-time moments per country."""
    ev = landed_events(spark, root)
    return rollups.monthly_latency_by_country(ev, attempt_facts(ev))


def seller_yearly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar year and seller, totals from the yearly rollup."""
    ev = landed_events(spark, root)
    return rollups.seller_yearly_totals(ev, attempt_facts(ev))


# Gauges -------------------------------------------------------------------

def gauge_snapshot(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The seven gauges at ``as_of``."""
    return gauges.gauge_snapshot(raw_events(spark, root), facts(spark, root), as_of)


def unique_sellers_today(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Distinct sellers with events since midnight."""
    return gauges.unique_sellers(raw_events(spark, root), as_of)


def attempt_time_stats(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Mean, deviation and three-sigma bound of attempt over all facts so far."""
    return gauges.attempt_stats(facts(spark, root), as_of)


def _last_minute_facts(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    end = epoch_ns(as_of)
    return facts_of_window(raw_events(spark, root), end - 60 * NS_PER_SECOND, end)


def failure_rate_last_minute(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Share of the last minute's facts not created."""
    return gauges.failure_rate(_last_minute_facts(spark, root, as_of), as_of)


def created_items_by_segment(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Distinct created items of the last minute per segment."""
    return gauges.created_by_segment(_last_minute_facts(spark, root, as_of), as_of)


def gauge_series(spark: SparkSession, root: str, start: str = SERIES_START, end: str = SERIES_END,
                 step_seconds: int = 10) -> DataFrame:
    """The seven gauges at every tick of a day."""
    return gauges.gauge_series(raw_events(spark, root), facts(spark, root), start, end, step_seconds)


def daily_unique_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sellers per day."""
    return reports.daily_unique_sellers(raw_events(spark, root))


def seller_attempt_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: facts, created share and attempt statistics."""
    return reports.seller_attempt_stats(facts(spark, root))


def explain_failure_rate(spark: SparkSession, root: str) -> DataFrame:
    """The ten groups of sellers, countries and origins that pushed each day's failure rate up most against the week before."""
    return reports.failure_drivers(facts(spark, root))


def seller_daily_health(spark: SparkSession, root: str) -> DataFrame:
    """Per seller and day: failure rate, mean attempt time and its three-sigma bound."""
    return reports.seller_daily_health(facts(spark, root))


def approx_daily_active_items(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct items per day and seller, from mergeable sketches."""
    return reports.approx_daily_active_items(raw_events(spark, root))


def live_upload_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per minute: facts, failures, failure rate, mean attempt and created items."""
    return gauges.live_metrics(facts(spark, root), "minute")


def latency_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Created facts per five-second full-time bin."""
    return gauges.latency_histogram(facts(spark, root))


def attempt_control_chart(spark: SparkSession, root: str) -> DataFrame:
    """Hourly mean attempt against the overall three-sigma limit."""
    return gauges.control_chart(facts(spark, root), "hour")


def daily_created_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Distinct created items per day and segment."""
    return reports.daily_created_by_segment(facts(spark, root))


# Alerts -------------------------------------------------------------------

def resample_gauges(spark: SparkSession, root: str, start: str = EVAL_START, end: str = EVAL_END) -> DataFrame:
    """Scraped samples on the fifteen-second evaluation grid."""
    return gauges.resample_gauges(read_table(spark, root, "gauge_samples"), start, end)


def evaluate_alert_rules(spark: SparkSession, root: str, start: str = EVAL_START, end: str = EVAL_END) -> DataFrame:
    """Pending and firing state per rule, series and tick."""
    resampled = gauges.resample_gauges(read_table(spark, root, "gauge_samples"), start, end)
    return alerts.alert_states(resampled, read_table(spark, root, "alert_rules"), start).drop("run_start")


def alert_episodes(spark: SparkSession, root: str, start: str = EVAL_START, end: str = EVAL_END) -> DataFrame:
    """One row per alert run that reached firing."""
    resampled = gauges.resample_gauges(read_table(spark, root, "gauge_samples"), start, end)
    return alerts.alert_episodes(alerts.alert_states(resampled, read_table(spark, root, "alert_rules"), start))


def alert_incidents(spark: SparkSession, root: str, start: str = EVAL_START, end: str = EVAL_END) -> DataFrame:
    """Overlapping firing alerts of all exporters merged into incidents per component."""
    resampled, rules = gauges.resample_gauges(read_table(spark, root, "gauge_samples"), start, end), read_table(spark, root, "alert_rules")
    return alerts.alert_incidents(alerts.alert_states(resampled, rules, start), rules)


def backtest_alert_rules(spark: SparkSession, root: str, start: str = EVAL_START, end: str = EVAL_END) -> DataFrame:
    """How often and how long each rule would have fired with half to twice its threshold and holds of up to half an hour."""
    resampled = gauges.resample_gauges(read_table(spark, root, "gauge_samples"), start, end)
    return alerts.backtest_rules(resampled, read_table(spark, root, "alert_rules"), start, range(50, 201, 10), range(0, 1801, 60))


def _rule(name: str):
    for r in DEFAULT_RULES:
        if r[0] == name:
            return r
    raise KeyError(name)


def _single_rule(spark: SparkSession, root: str, name: str, start: str, end: str) -> DataFrame:
    _, metric, op, threshold, hold, _ = _rule(name)
    resampled = gauges.resample_gauges(read_table(spark, root, "gauge_samples"), start, end)
    return alerts.alert_on_metric(resampled, metric, op, threshold, hold, start)


def alert_high_failure_rate(spark: SparkSession, root: str, start: str = EVAL_START, end: str = EVAL_END):
    """Failure rate above 50 percent for five minutes, per instance."""
    return _single_rule(spark, root, "high_failure_rate", start, end)


def alert_high_avg_attempt(spark: SparkSession, root: str, start: str = EVAL_START, end: str = EVAL_END):
    """Mean attempt time above 30 seconds for five minutes, per instance."""
    return _single_rule(spark, root, "high_avg_attempt", start, end)


def alert_high_attempt_stddev(spark: SparkSession, root: str, start: str = EVAL_START, end: str = EVAL_END):
    """Attempt time deviation above 20 seconds for ten minutes, per instance."""
    return _single_rule(spark, root, "high_attempt_stddev", start, end)


def alert_few_unique_sellers(spark: SparkSession, root: str, start: str = EVAL_START, end: str = EVAL_END):
    """Fewer than 100 sellers active today for ten minutes, per instance."""
    return _single_rule(spark, root, "few_unique_sellers", start, end)


def alert_high_upper_bound(spark: SparkSession, root: str, start: str = EVAL_START, end: str = EVAL_END):
    """Three-sigma attempt bound above 60 seconds for five minutes, per instance."""
    return _single_rule(spark, root, "high_upper_bound", start, end)


def alert_empty_segment(spark: SparkSession, root: str, start: str = EVAL_START, end: str = EVAL_END):
    """Either segment without created items for ten minutes, one shared timer."""
    _, metric, op, threshold, hold, _ = _rule("empty_segment")
    resampled = gauges.resample_gauges(read_table(spark, root, "gauge_samples"), start, end)
    return alerts.alert_on_segments(resampled, metric, EMPTY_SEGMENT_SEGMENTS, op, threshold, hold, start)


def scrape_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Gaps of more than 30 seconds in each exporter's scrapes."""
    return reports.scrape_gaps(read_table(spark, root, "gauge_samples"))


def alerts_from_events(spark: SparkSession, root: str, start: str = SERIES_START, end: str = SERIES_END,
                       gauge_step: int = 10, eval_step: int = 15) -> DataFrame:
    """From upload events to gauges on a dense clock to alert states under the rules."""
    series = gauges.gauge_series(raw_events(spark, root), facts(spark, root), start, end, gauge_step)
    eval_start = epoch_ns(start) + eval_step * 1_000_000_000
    eval_start_s = _iso(eval_start)
    on_grid = alerts.series_on_grid(series, start, gauge_step, eval_start_s, end, eval_step)
    return alerts.alerts_on_series(on_grid, read_table(spark, root, "alert_rules"), eval_start_s, eval_step)


def _iso(ns: int) -> str:
    import datetime as dt

    return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=ns // 1000)).isoformat(sep=" ")


# Payload ------------------------------------------------------------------

def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per event day, how many rows arrived late and by how much."""
    return reports.late_arrivals(raw_events(spark, root))


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per event day: rows, events, exact repeats and conflicting rewrites."""
    return reports.duplicate_deliveries(raw_events(spark, root))


def unpack_event_payload(spark: SparkSession, root: str) -> DataFrame:
    """The JSON payload of each event as note, seller, country and file list."""
    return payload.unpack_payload(events(spark, root, ["item_id", "ts_ns", "data"]))


def url_counts_from_payload(spark: SparkSession, root: str) -> DataFrame:
    """URL counts rebuilt from the payload and checked against the stored map."""
    return payload.url_counts_from_payload(events(spark, root, ["item_id", "ts_ns", "data", "url_by_media"]))


def repair_event_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Each event's note, seller, country and media files packed again, broken and incomplete payloads repaired."""
    return payload.repair_payloads(events(spark, root, ["item_id", "ts_ns", "company_id", "country", "url_by_media", "data"]))


def media_host_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per media host: linked files, upload events and how many of them created their item."""
    return payload.media_hosts(events(spark, root, ["item_id", "ts_ns", "is_created", "data"]))
