"""Stored tables: reads of empty inputs, column pruning, rebuilds, merges and retention. The events are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from uploadpulse import schemas
from uploadpulse.operators.events import epoch_ns
from uploadpulse.operators.facts import attempt_facts
from uploadpulse.plans import batch, jobs


def events(spark, rows):
    """Events of one seller from (item, time, arrival)."""
    full = [{"item_id": item, "ts_ns": epoch_ns(at), "company_id": 1, "category_id": 0, "origin": "upload/ui", "media": {}, "country": "CN", "url_by_media": {},
             "event": "ERROR", "attempt_id": "", "request_id": "", "up_ts": 0, "is_created": False, "origin_id": "1", "data": "{}",
             "arrived_at": dt.datetime.fromisoformat(arrived).replace(tzinfo=dt.timezone.utc)} for item, at, arrived in rows]
    return spark.createDataFrame(full, schemas.UPLOAD_EVENTS)


def days(facts):
    return sorted((row.item_id, row.day) for row in facts.select("item_id", F.date_format("date_create", "yyyy-MM-dd").alias("day")).collect())


@pytest.mark.parametrize("query", ["build_attempt_facts", "build_yearly_rollup", "build_change_log", "latest_item_stats", "route_events_to_tables",
                                   "upsert_attempt_facts", "compact_monthly_states"])
def test_empty_tables(spark, tmp_path, query):
    for name, schema in schemas.TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert getattr(batch, query)(spark, str(tmp_path)).collect() == []


def test_facts_read_few_columns(spark, data_dir):
    plan = batch.attempt_facts_first_status(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "item_id" in plan and "url_by_media" not in plan and "data#" not in plan


def test_rebuild_and_merge_leave_one_fact(spark, tmp_path):
    path, history = f"{tmp_path}/facts", f"{tmp_path}/history"
    first = events(spark, [(1, "2026-02-10 10:00:00", "2026-02-10 10:00:01"), (2, "2026-02-10 11:00:00", "2026-02-10 11:00:01"), (3, "2026-02-12 11:00:00", "2026-02-12 11:00:01")])
    first.write.parquet(history)
    jobs.write_facts(attempt_facts(first), path)
    late = events(spark, [(3, "2026-02-05 10:00:00", "2026-02-13 10:00:00")])  # an earlier try empties 12 February
    batch.merge_facts_batch(spark, path, history, late)
    assert days(jobs.read_facts(spark, path)) == [(1, "2026-02-10"), (2, "2026-02-10"), (3, "2026-02-05")]
    batch.merge_facts_batch(spark, path, history, events(spark, [(3, "2026-02-01 10:00:00", "2026-02-14 10:00:00")]))
    assert days(jobs.read_facts(spark, path)) == [(1, "2026-02-10"), (2, "2026-02-10"), (3, "2026-02-01")]
    jobs.write_facts(attempt_facts(late), path)
    assert days(jobs.read_facts(spark, path)) == [(3, "2026-02-05")]

