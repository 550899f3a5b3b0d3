"""Events reduced to one weighted row for each item, day, seller, country, origin and category.

An item tried a thousand times a day has one such row, so what is derived from them does not
grow with retries. Facts and all rollups come from these rows alone (and media sums).
Rows may carry a ``sign``: -1 for what an item was, +1 for what it is now. Contributions
of both then add up to the exact change of every table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uploadpulse.functions import NS_PER_DAY, US_PER_SECOND, floor_div
from uploadpulse.operators.additive import WHOLE, AdditiveTable, entry, number, split
from uploadpulse.operators.facts import facts_from_partials
from uploadpulse.schemas import FACT_KEY

MONTH_KEY = ("month_ts", "company_id", "country")
DAY_KEY = ("day_ts", "company_id", "country")
TIMES = ("pairs", "attempt", "attempt_squares", "full_ns", "full_ns_squares", "full_ns_squares_high")
MONTHLY = AdditiveTable(MONTH_KEY, (*TIMES, "first_time"), {"media": "string", "categories": "bigint", "origins": "string"})
CHANGE_LOG = AdditiveTable(DAY_KEY, ("items",), {"origins": "string", "item_origins": "string", "try_item_origins": "string"})
ITEM_DAY_KEY = ["item_id", "day", "company_id", "country", "origin", "category_id"]


def item_days(events: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The weighted rows of deduplicated events: ``tries``, ``created`` tries, first try and latest creation times."""
    return events.withColumn("day", floor_div("ts_ns", NS_PER_DAY)).groupBy(*extra, *ITEM_DAY_KEY).agg(
        F.count("*").alias("tries"), F.count_if("is_created").alias("created"), F.min("ts_ns").alias("first_ts"),
        F.max(F.when(F.col("up_ts") > 0, F.col("up_ts"))).alias("last_up"),
        F.max(F.when(F.col("is_created"), F.col("up_ts"))).alias("last_created_up"))


def facts_of_days(days: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Attempt facts from weighted rows; items are created if any of their tries is."""
    partials = days.groupBy(*extra, *FACT_KEY).agg(
        F.min("first_ts").alias("t0"), F.bool_or(F.col("created") > 0).alias("any_created"), F.max("last_up").alias("u"),
        F.max("last_created_up").alias("uc"), F.min(F.struct(F.col("first_ts").alias("ts_ns"), F.lit(False).alias("is_created"))).alias("first"))
    return facts_from_partials(partials, "ever", extra)


def _month(day: Column) -> Column:
    return F.unix_date(F.trunc(F.date_from_unix_date(day.cast("int")), "month")).cast("long") * F.lit(NS_PER_DAY)


def with_buckets(days: DataFrame) -> DataFrame:
    """Adds the start of each row's UTC month and day in epoch nanoseconds."""
    return days.withColumns({"month_ts": _month(F.col("day")), "day_ts": F.col("day") * F.lit(NS_PER_DAY)})


def day_times(facts: DataFrame, extra: Sequence[str] = (), day_match: str = "day") -> DataFrame:
    """Per item and UTC day, the number of facts dated there and the sums of their attempt and full times.

    With ``day_match="midnight"`` only facts of the day's first second count, as where a date is compared with a date-time.
    """
    if day_match not in ("day", "midnight"):
        raise ValueError("day_match must be 'day' or 'midnight'")
    at, attempt = F.unix_micros("date_create"), F.col("attempt").cast(WHOLE)
    full = F.round(F.col("full_time") * 1e9).cast(WHOLE)
    high, low = split(full * full)
    dated = facts if day_match == "day" else facts.where(F.pmod(at, F.lit(86_400 * US_PER_SECOND)) < US_PER_SECOND)
    return dated.groupBy(*extra, "item_id", floor_div(at, 86_400 * US_PER_SECOND).alias("day")).agg(
        F.count("*").alias("facts"), F.sum(attempt).alias("attempt"), F.sum(attempt * attempt).alias("attempt_squares"),
        F.sum(full).alias("full_ns"), F.sum(low).alias("full_ns_squares"), F.sum(high).alias("full_ns_squares_high"))


def time_entries(days: DataFrame, facts: DataFrame, by: Sequence[str], day_match: str = "day") -> DataFrame:
    """The times of all pairs of an event and a fact of its item dated on the event's UTC day, in sums per group.

    An event without such a fact makes one pair with times of 0. Each item and day is joined
    once, whatever its number of events and facts. ``days`` has a ``sign``, and so may ``facts``.
    """
    extra = ["sign"] if "sign" in facts.columns else []
    joined = days.join(day_times(facts, extra, day_match), [*extra, "item_id", "day"], "left")
    weight = (F.col("sign") * F.col("tries")).cast("decimal(18,0)")
    sums = [number("pairs", weight * F.coalesce("facts", F.lit(1)))]
    sums += [number(name, weight * F.coalesce(name, F.lit(0).cast(WHOLE))) for name in TIMES[1:]]
    return joined.select(*by, F.inline(F.array(*sums)))


def month_entries(days: DataFrame, by: Sequence[str] = MONTH_KEY) -> DataFrame:
    """Distinct items of each group: created ones, and those in each category and origin."""
    per_item = days.groupBy("sign", *by, "item_id").agg(F.max((F.col("created") > 0).cast("int")).alias("created"),
                                                        F.collect_set("category_id").alias("categories"), F.collect_set("origin").alias("origins"))
    sign = F.col("sign")
    return per_item.select(*by, F.inline(F.concat(
        F.array(number("first_time", sign * F.col("created"))), F.transform("categories", lambda name: entry("categories", name, sign)),
        F.transform("origins", lambda name: entry("origins", name, sign)))))


def media_entries(rows: DataFrame, by: Sequence[str] = MONTH_KEY) -> DataFrame:
    """The media files of signed rows that have a ``media`` map."""
    return rows.select(*by, F.inline(F.transform(F.map_entries("media"), lambda pair: entry("media", pair["key"], F.col("sign") * pair["value"]))))


def change_log_entries(days: DataFrame) -> DataFrame:
    """Distinct items per UTC day, seller, country and origin: all, those ever created and those with a failed try."""
    flags = days.groupBy("sign", "item_id").agg(F.max((F.col("created") > 0).cast("int")).alias("ever"),
                                                F.max((F.col("tries") > F.col("created")).cast("int")).alias("tried"))
    rows = days.select("sign", *DAY_KEY, "origin", "item_id").distinct().join(flags, ["sign", "item_id"])
    sign, origin = F.col("sign"), F.col("origin")
    return rows.select(*DAY_KEY, F.inline(F.array(
        number("items", sign), entry("origins", origin, sign), entry("item_origins", origin, sign * F.col("ever")),
        entry("try_item_origins", origin, sign * F.col("tried")))))
