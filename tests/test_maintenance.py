"""Repeated fields, retention on storage, payload repair, cycles and incidents on rows made up for the tests."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from golden import BASE, NS, upload_events
from uploadpulse import schemas
from uploadpulse.operators import alerts, attempts, payload
from uploadpulse.operators.dedup import dedup_events
from uploadpulse.plans import maintenance
from uploadpulse.sources.tables import read_table

MANY_DIGITS = "1" * 40


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_repeated_fields_of_the_legacy_topic(spark, data_dir, name):
    expected = {}
    for row in read_table(spark, f"{data_dir}/{name}", "legacy_messages").collect():
        try:
            fields = [key for key, _ in json.loads(row.value, object_pairs_hook=list)]
        except (ValueError, TypeError):
            continue
        repeated = sorted(key for key in schemas.EVENT_COLUMNS if fields.count(key) > 1)
        if repeated:
            expected[row.partition, row.offset] = repeated
    found = maintenance.quarantine_duplicate_keys(spark, f"{data_dir}/{name}").where("size(repeated_fields) > 0").collect()
    assert {(row.partition, row.offset): row.repeated_fields for row in found} == expected and expected
    assert {row.reason for row in found} == {"malformed"}


def test_retention_removes_folders_and_leaves_other_files(spark):
    tables = maintenance.built_tables(spark, upload_events(spark), ["statuses", "yearly"])
    files = {key: tables.storage.names(f"{tables.root}/{folders[0][0]}") for key, folders in tables.partitions("statuses").items()}
    assert set(files) == {"20240131", "20240201"}
    report = {(row.table_name, row.partition_key): (row.rows_before, row.rows_after, row.action) for row in tables.expire("2024-02-02 00:00:00", ["statuses", "yearly"]).collect()}
    assert report == {("statuses", 20240131): (5, 0, "removed"), ("statuses", 20240201): (2, 2, "untouched"), ("yearly", 202401): (2, 2, "untouched"),
                      ("yearly", 202402): (2, 2, "untouched")}
    [(key, [[folder, _]])] = tables.partitions("statuses").items()
    assert key == "20240201" and tables.storage.names(f"{tables.root}/{folder}") == files[key]
    root = tables.root.removeprefix("file:")
    assert not [name for _, folders, _ in os.walk(f"{root}/statuses") for name in folders if name == "partition_key=20240131"]


def test_repaired_payloads_need_no_repair(spark):
    url = "http://a.test/x.y.jpg"
    payloads = ["{}", "broken", json.dumps({"info": "é\n", "company_id": 10, "production_country": "RU", "media_files": ["b", "a"]}),
                json.dumps({"media_files": [], "production_country": "RU", "company_id": 10, "info": ""}),
                json.dumps({"info": "x", "company_id": 11, "production_country": "RU", "media_files": []}),
                json.dumps({"info": "x", "company_id": 10, "production_country": "RU", "media_files": [], "more": 1})]
    event = dedup_events(upload_events(spark)).where("item_id = 1").limit(1)
    counts = F.create_map(F.lit(f"jpg:{url}"), F.lit(2), F.lit("plain:plain"), F.lit(1), F.lit("png:a.jpg"), F.lit(3)).cast("map<string,bigint>")
    events = event.drop("data", "ts_ns").withColumn("url_by_media", counts).select("*", F.posexplode(F.array(*map(F.lit, payloads))).alias("ts_ns", "data"))
    found = {row.ts_ns: row for row in payload.repair_payloads(events).collect()}
    rebuilt = [url, url, "plain"]
    assert [found[i].media_files for i in range(6)] == [rebuilt, rebuilt, ["b", "a"], [], [], []]
    assert [found[i].repaired for i in range(6)] == [True, True, False, False, True, True]
    assert all(json.loads(row.data) == {"info": row.info, "company_id": 10, "production_country": "RU", "media_files": row.media_files} for row in found.values())
    packed = payload.repair_payloads(events).select("ts_ns", F.col("data").alias("new"))
    assert payload.repair_payloads(events.join(packed, "ts_ns").withColumn("data", F.col("new"))).where("repaired").count() == 0


def test_upload_cycles(spark):
    again = upload_events(spark).where("item_id = 1 and is_created").withColumns({"ts_ns": F.col("ts_ns") + 100 * NS, "is_created": F.lit(False), "up_ts": F.lit(0).cast("long")})
    cycles = attempts.upload_cycles(dedup_events(upload_events(spark).unionByName(again))).where("item_id in (1, 5)")
    found = {(row.item_id, row.cycle): ((row.first_ts // NS) - BASE, row.tries, row.is_created, row.full_time) for row in cycles.collect()}
    assert found == {(1, 1): (0, 2, True, 32.7), (1, 2): (120, 1, False, 0.0), (5, 1): (75, 1, True, 0.0)}


def test_percentiles_keep_their_rank_error(spark):
    cycles = spark.range(50_000).select((F.col("id") * 7919 % 50_000).cast("double").alias("full_time"), F.lit(True).alias("is_created"), F.lit(1).alias("created_up_ts"),
                                        F.lit(0).cast("long").alias("first_ts"), F.lit("o").alias("origin"))
    [row] = attempts.creation_time_percentiles(cycles, accuracy=1000).collect()
    assert row.cycles == 50_000 and all(abs(value + 1 - rank) <= 50 for value, rank in ((row.p50, 25_000), (row.p95, 47_500), (row.p99, 49_500)))


def test_overlapping_alerts_make_one_incident(spark):
    at = dt.datetime(2026, 2, 1)
    # Rule, instance, first and last firing tick (numbers of 15 seconds).
    firing = [("a", "x", 0, 3), ("a", "y", 2, 5), ("b", None, 6, 8), ("b", None, 10, 11), ("c", "x", 3, 3)]
    rows = [(rule, instance, None, at + dt.timedelta(seconds=15 * k), "firing", 1.0, "critical" if rule == "b" else "warning", "", at + dt.timedelta(seconds=15 * first))
            for rule, instance, first, last in firing for k in range(first, last + 1)]
    states = spark.createDataFrame(rows, "rule string, instance string, segment string, tick timestamp, state string, value double, severity string, summary string, run_start timestamp")
    rules = spark.createDataFrame([("a", "web"), ("b", "web"), ("c", "db")], "rule string, component string")
    found = {((row.started_at - at).seconds // 15, (row.ended_at - at).seconds // 15): (row.component, row.rules, row.critical, row.alerts, row.peak_alerts)
             for row in alerts.alert_incidents(states, rules).collect()}
    assert found == {(0, 8): ("web", ["a", "b"], True, 3, 2), (10, 11): ("web", ["b"], True, 1, 1), (3, 3): ("db", ["c"], False, 1, 1)}
