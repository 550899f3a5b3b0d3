"""Jobs over whole stored tables end equal to their batch definitions."""

import pytest
from pyspark.sql import functions as F
from uploadpulse import schemas
from uploadpulse.operators.dedup import dedup_events
from uploadpulse.operators.facts import attempt_facts
from uploadpulse.operators.rollups import change_log, monthly_rollup
from uploadpulse.plans import batch, compare, maintenance
from uploadpulse.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def same(got, want):
    got, want = compare.spark_rows(got), compare.spark_rows(want)
    assert got == want, compare.differences(got, want)


def test_history_reproduces_any_past_report(spark, folder):
    history = maintenance.attempt_fact_history(spark, folder).cache()
    landed = read_table(spark, folder, "upload_events").unionByName(read_table(spark, folder, "event_corrections"))
    for time in ("2026-01-30 00:00:00", "2026-02-20 12:00:00", "2026-04-01 00:00:00"):
        at = F.lit(time).cast("timestamp")
        held = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        same(held.select(*schemas.FACT_COLUMNS), attempt_facts(dedup_events(landed.where(F.col("arrived_at") <= at))))
