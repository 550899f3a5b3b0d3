"""Facts of a time window, URL counts, and payloads with a repeated key."""

from pyspark.sql import functions as F

from uploadpulse.operators.events import epoch_ns
from uploadpulse.operators.facts import facts_of_window
from uploadpulse.operators.payload import unpack_payload, url_counts
from uploadpulse.plans.common import facts, raw_events


def test_window_has_the_same_facts_as_all_events(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        root = f"{data_dir}/{folder}"
        every = facts(spark, root)
        first = every.agg(F.min(F.date_trunc("day", "date_create")).alias("day")).select(F.date_format("day", "yyyy-MM-dd HH:mm:ss")).first()[0]
        start = epoch_ns(first) + 6 * 3600 * 10**9
        end = start + 3 * 86400 * 10**9
        inside = F.unix_micros("date_create").between(start // 1000, end // 1000 - 1)
        near = facts_of_window(raw_events(spark, root), start, end).where(inside)
        wanted = every.where(inside)
        assert wanted.count() > 0
        assert near.exceptAll(wanted).isEmpty() and wanted.exceptAll(near).isEmpty()


def test_url_counts(spark):
    lists = spark.createDataFrame([(["b.png", "a.jpg", "b.png", None, "plain"],), ([],), (None,)], "urls array<string>")
    found = [row.counts for row in lists.select(url_counts(F.col("urls")).alias("counts")).collect()]
    assert found == [{"jpg:a.jpg": 1, "png:b.png": 2, "plain:plain": 1}, {}, {}]


def test_last_value_of_a_repeated_key_counts(spark):
    # A payload made up for this test.
    events = spark.createDataFrame([(1, 1, '{"info":"old","info":"new"}')], "item_id long, ts_ns long, data string")
    row = unpack_payload(events).first()
    assert row.payload_ok and row.info == "new"
