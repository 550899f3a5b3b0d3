"""Monthly and yearly rollups and the daily change log.

All three are keyed by a UTC bucket start in epoch nanoseconds, the seller
and the country (NULL country is a group of its own):

* monthly: created items, media totals, items per category and origin and
  moments of attempt and full time, per month;
* yearly: the long-lived additive form of the same monthly rows, where
  distinct counts have become plain numbers;
* change log: per day, items per origin in total, with a created status and
  with a failed try.

``monthly_rollup`` and ``change_log`` count exactly. ``monthly_states`` keeps
the same values as mergeable states, one row for each number or sketch, so rows
written batch by batch can be compacted later with ``compact_monthly``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uploadpulse.functions import NS_PER_DAY, NS_PER_SECOND, day_start_ns, month_start_ns
from uploadpulse.operators import additive
from uploadpulse.operators import aggregates as A
from uploadpulse.operators.additive import AdditiveTable
from uploadpulse.operators.item_days import MONTHLY, TIMES, item_days, media_entries, month_entries, time_entries, with_buckets
from uploadpulse.schemas import CHANGE_LOG_COLUMNS, ROLLUP_COLUMNS

MONTH_KEY = ["month_ts", "company_id", "country"]
DAY_KEY = ["day_ts", "company_id", "country"]


def _signed_days(events: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    return with_buckets(item_days(events, extra)).withColumn("sign", F.lit(1))


def _media(events: DataFrame, by: Sequence[str]) -> DataFrame:
    return media_entries(events.withColumns({"month_ts": month_start_ns("ts_ns"), "sign": F.lit(1)}), by)


def monthly_totals(events: DataFrame, facts: DataFrame, by: Sequence[str] = MONTH_KEY, first_time: str = "items", day_match: str = "day") -> DataFrame:
    """Monthly rollup with exact counts, in the additive form of the stored tables.

    Events are first reduced to one row for each item, day and group. ``first_time="items"`` counts
    distinct created items; ``"flag"`` counts the distinct values of the created flag
    among created events (0 or 1).
    """
    if first_time not in ("items", "flag"):
        raise ValueError("first_time must be 'items' or 'flag'")
    days = _signed_days(events)
    entries = time_entries(days, facts, by, day_match).unionByName(month_entries(days, by)).unionByName(_media(events, by))
    totals = AdditiveTable(tuple(by), MONTHLY.numbers, MONTHLY.maps).add_up(entries)
    return totals if first_time == "items" else totals.withColumn("first_time", F.least("first_time", F.lit(1)))


def _moments() -> list:
    """Mean and deviation of attempt and full time, in seconds."""
    columns = []
    for name, total, unit, high in (("attempt_time", "attempt", 1, None), ("full_time", "full_ns", NS_PER_SECOND, F.col("full_ns_squares_high"))):
        sums = F.col("pairs"), F.col(total)
        columns += [additive.mean(*sums, unit).alias(f"{name}_mean"), additive.deviation(*sums, F.col(f"{total}_squares"), unit, high).alias(f"{name}_stddev")]
    return columns


def finalize(totals: DataFrame, by: Sequence[str] = MONTH_KEY) -> DataFrame:
    """Rollup rows from their additive form."""
    columns = [c for c in ROLLUP_COLUMNS if c not in MONTH_KEY or c in by]
    return totals.withColumn("first_time", F.col("first_time").cast("long")).select("*", *_moments()).select(*columns)


def monthly_rollup(events: DataFrame, facts: DataFrame, first_time: str = "items") -> DataFrame:
    """Monthly rollup per (month, seller, country), finalized, with exact counts."""
    return finalize(monthly_totals(events, facts, MONTH_KEY, first_time))


def monthly_rollup_by_seller(events: DataFrame, facts: DataFrame) -> DataFrame:
    """Monthly rollup per (month, seller), all of a seller's countries blended."""
    by = ["month_ts", "company_id"]
    return finalize(monthly_totals(events, facts, by), by)


def monthly_states(events: DataFrame, facts: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Mergeable monthly states: one row for each number (``amount``) or set of items (``items``, a theta sketch).

    ``extra`` columns of the events (for example a batch number) split them into partial rows
    that are written apart. No row holds more than one sketch, whatever the number of categories.
    """
    by = [*MONTH_KEY, *extra]
    days = _signed_days(events, extra)
    numbers = (time_entries(days, facts, by).unionByName(_media(events, by))
               .groupBy(*by, "kind", "name").agg(F.sum("amount").alias("amount")).withColumn("items", F.lit(None).cast("binary")))
    sets = F.array(F.struct(F.when(F.col("created") > 0, "first_time").alias("kind"), F.lit("").alias("name")),
                   F.struct(F.lit("categories").alias("kind"), F.col("category_id").cast("string").alias("name")),
                   F.struct(F.lit("origins").alias("kind"), F.col("origin").alias("name")))
    sketches = (days.select(*by, "item_id", F.inline(sets)).where("kind is not null").groupBy(*by, "kind", "name")
                .agg(F.lit(None).cast(additive.WHOLE).alias("amount"), A.sketch("item_id").alias("items")))
    return numbers.unionByName(sketches)


def compact_monthly(states: DataFrame) -> DataFrame:
    """Collapse partial monthly states into one row for each key and number or set.

    Any grouping or order of the partial rows gives the same result.
    """
    by = [*MONTH_KEY, "kind", "name"]
    sums = states.where("items is null").groupBy(*by).agg(F.sum("amount").alias("amount")).withColumn("items", F.lit(None).cast("binary"))
    sets = states.where("items is not null").groupBy(*by).agg(F.lit(None).cast(additive.WHOLE).alias("amount"), A.union_sketches("items").alias("items"))
    return sums.unionByName(sets)


def counted_states(states: DataFrame) -> DataFrame:
    """Compacted monthly states in additive form, one row for each key, with the sketches' counts."""
    amount = F.coalesce("amount", A.estimate("items").cast(additive.WHOLE))
    return MONTHLY.add_up(states.select(*MONTH_KEY, "kind", "name", amount.alias("amount")))


def finalize_states(states: DataFrame) -> DataFrame:
    """Compacted monthly states as rollup rows."""
    return finalize(counted_states(states))


def yearly_rollup(yearly: DataFrame) -> DataFrame:
    """Yearly rows of any number of partial ones: counts and map values add, moments merge exactly."""
    return finalize(MONTHLY.merge(yearly))


def seller_yearly_totals(events: DataFrame, facts: DataFrame) -> DataFrame:
    """Per calendar year and seller: summed monthly counts and media, merged moments."""
    days = _signed_days(events)
    created = (days.where("created > 0").select(*MONTH_KEY, "item_id").distinct()
               .select(*MONTH_KEY, F.inline(F.array(additive.number("first_time", F.lit(1))))))
    entries = time_entries(days, facts, MONTH_KEY).unionByName(_media(events, MONTH_KEY)).unionByName(created)
    year = F.year(F.date_from_unix_date(F.call_function("div", F.col("month_ts"), F.lit(NS_PER_DAY)).cast("int")))
    by = ("year", "company_id")
    totals = AdditiveTable(by, (*TIMES, "first_time"), {"media": "string"}).add_up(entries.withColumn("year", year))
    return totals.select(*by, F.col("first_time").cast("long").alias("first_time"), "media", *_moments())


def monthly_latency_by_country(events: DataFrame, facts: DataFrame) -> DataFrame:
    """Monthly attempt and full-time moments per country, over all sellers' pairs."""
    by = ("month_ts", "country")
    totals = AdditiveTable(by, TIMES).add_up(time_entries(_signed_days(events), facts, by))
    moments = totals.select(*by, F.col("pairs").cast("long").alias("pairs"), *_moments())
    return moments.withColumnsRenamed({"attempt_time_mean": "attempt_mean", "attempt_time_stddev": "attempt_stddev"})


def item_flags(events: DataFrame) -> DataFrame:
    """Per item over all its events: ``created`` (some event created) and ``tried`` (some not)."""
    return events.groupBy("item_id").agg(F.bool_or("is_created").alias("created"),
                                         F.bool_or(~F.col("is_created")).alias("tried"))


def _origin_rows(events: DataFrame, by_cols) -> DataFrame:
    """Distinct (bucket, ..., origin, item) rows joined with the item's flags."""
    distinct_rows = events.select(*by_cols, "origin", "item_id").distinct()
    return distinct_rows.join(item_flags(events), "item_id")


def change_log(events: DataFrame) -> DataFrame:
    """Daily change log per (day, seller, country).

    ``origins``: items per origin with an event in the group; ``item_origins``
    only items ever created; ``try_item_origins`` only items with a failed
    try. Keys whose count would be 0 are absent. Events are first reduced to
    distinct (group, origin, item) rows, then joined with one flag row per
    item, so no event is paired with another.
    """
    rows = _origin_rows(events, [day_start_ns("ts_ns").alias("day_ts"), "company_id", "country"])
    per_origin = rows.groupBy(*DAY_KEY, "origin").agg(
        F.count("*").alias("n"), F.count_if("created").alias("c"), F.count_if("tried").alias("t"))
    def entry(v):
        return F.when(F.col(v) > 0, F.struct(F.col("origin"), F.col(v)))

    return per_origin.groupBy(*DAY_KEY).agg(
        F.map_from_entries(F.array_sort(F.collect_list(entry("n")))).alias("origins"),
        F.map_from_entries(F.array_sort(F.collect_list(entry("c")))).alias("item_origins"),
        F.map_from_entries(F.array_sort(F.collect_list(entry("t")))).alias("try_item_origins"),
    ).select(*CHANGE_LOG_COLUMNS)


def daily_origin_outcomes(events: DataFrame) -> DataFrame:
    """Per day and origin over all sellers: items, created items and items with a failed try."""
    rows = _origin_rows(events, [day_start_ns("ts_ns").alias("day_ts")])
    return rows.groupBy("day_ts", "origin").agg(
        F.count("*").alias("items"), F.count_if("created").alias("created_items"),
        F.count_if("tried").alias("tried_items"))


def monthly_items_by_category(events: DataFrame) -> DataFrame:
    """Distinct items per month and category over all sellers."""
    return events.groupBy(month_start_ns("ts_ns").alias("month_ts"), "category_id").agg(
        F.count_distinct("item_id").alias("items"))
