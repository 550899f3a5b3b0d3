"""Filters, aggregates and scalar functions on a few rows with known results."""

import datetime as dt

from pyspark.sql import functions as F
from uploadpulse.operators import aggregates as A
from uploadpulse.operators.events import created_only, trailing_window
from uploadpulse.sources.tables import rows_per_shard


def statuses(spark):
    rows = [(1, 10, False, 0, {"jpg": 2}), (1, 20, True, 25, {"jpg": 1, "png": 4}), (2, 5, False, 0, {}), (2, 7, False, 0, None)]
    return spark.createDataFrame(rows, "item_id long, ts long, is_created boolean, up_ts long, media map<string,bigint>")


def test_aggregates(spark):
    rows = statuses(spark)
    assert A.distinct_count(rows, [], "item_id").first().n == A.distinct_count(rows, [], "item_id", exact=False).first().n == 2
    assert {row.item_id: row.media for row in A.sum_map(rows, ["item_id"], "media").collect()} == {1: {"jpg": 3, "png": 4}, 2: {}}
    assert A.distinct_map(rows, [], "is_created", "item_id", "n").first().n == {False: 2, True: 1}
    assert A.distinct_map(rows, [], "is_created", "item_id", "n", F.col("up_ts") > 0).first().n == {True: 1}
    assert {tuple(row) for row in A.conditional_extrema(rows, ["item_id"], "ts", "is_created").collect()} == {(1, 10, 20, 20), (2, 5, 0, 0)}
    assert {tuple(row) for row in A.pick_status(rows).collect()} == {(1, True), (2, False)}
    assert {tuple(row) for row in A.pick_status(rows, "first").collect()} == {(1, False), (2, False)}
    assert {tuple(row) for row in rows_per_shard(rows, F.col("item_id") % 2).collect()} == {(1, 2), (0, 2)}


def test_filters(spark):
    noon = dt.datetime(2026, 2, 1, 12, tzinfo=dt.timezone.utc)
    facts = spark.createDataFrame([(k, noon + dt.timedelta(seconds=s), k % 2 == 0) for k, s in enumerate((-61, -60, -1, 0))], "k int, date_create timestamp, is_created boolean")
    assert [row.k for row in trailing_window(facts, noon).collect()] == [1, 2]
    assert [row.k for row in created_only(facts).collect()] == [0, 2]
