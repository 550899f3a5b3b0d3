"""Tables whose rows add up: rollups kept as numbers and maps of numbers per key.

A change of such a table is a row of the same form with positive and negative numbers, and
any number of rows of one key is worth their sum. Sums are exact, so the order of changes does
not matter and a contribution can be taken back without a trace.

Means and deviations are kept as the count, the sum and the sum of squares of
whole numbers (seconds or nanoseconds). Squares of large numbers are summed in two parts, as
few of them already exceed the 38 digits of a decimal.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"
#: A square has its last 18 digits in one part and the others in the next.
PART = 10**18


def entry(kind: str, name: Column, amount: Column) -> Column:
    """One number of a row: of the column ``kind`` or, for a map, under the key ``name``."""
    return F.struct(F.lit(kind).alias("kind"), F.coalesce(name.cast("string"), F.lit("")).alias("name"), amount.cast(WHOLE).alias("amount"))


def number(kind: str, amount: Column) -> Column:
    """One plain number of a row."""
    return entry(kind, F.lit(""), amount)


@dataclass(frozen=True)
class AdditiveTable:
    """The form of a table: its key, its numbers and its maps with the type of their keys.

    A row exists while its first number is not 0.
    """

    key: tuple[str, ...]
    numbers: tuple[str, ...]
    maps: Mapping[str, str] = field(default_factory=dict)

    def entries(self, rows: DataFrame) -> DataFrame:
        """Rows taken apart, one row for each number."""
        def of_map(name: str) -> Column:
            return F.transform(F.map_entries(name), lambda pair: entry(name, pair["key"], pair["value"]))

        numbers = F.array(*[number(name, F.col(name)) for name in self.numbers])
        return rows.select(*self.key, F.inline(F.concat(numbers, *map(of_map, self.maps))))

    def add_up(self, entries: DataFrame, changes: bool = False) -> DataFrame:
        """One row for each key from rows of :meth:`entries`; with ``changes``, also where the first number stays as it was.

        The first sum runs before the shuffle and per number, so no key's rows meet in one task;
        the second only gathers a key's distinct numbers.
        """
        sums = entries.groupBy(*self.key, "kind", "name").agg(F.sum("amount").alias("amount")).where("amount <> 0")

        def gathered(name: str, key_type: str) -> Column:
            pairs = F.when(F.col("kind") == name, F.struct(F.col("name").cast(key_type).alias("key"), F.col("amount").cast("long").alias("value")))
            return F.map_from_entries(F.array_sort(F.collect_list(pairs))).alias(name)

        numbers = [F.coalesce(F.max(F.when(F.col("kind") == name, F.col("amount"))), F.lit(0).cast(WHOLE)).alias(name) for name in self.numbers]
        rows = sums.groupBy(*self.key).agg(*numbers, *[gathered(*item) for item in self.maps.items()])
        return rows if changes else rows.where(F.col(self.numbers[0]) != 0)

    def merge(self, rows: DataFrame) -> DataFrame:
        """One row for each key from any number of rows."""
        return self.add_up(self.entries(rows))


def mean(count: Column, total: Column, unit: int = 1) -> Column:
    """The mean of whole numbers that count ``unit`` to one."""
    return total.cast("double") / count.cast("double") / F.lit(float(unit))


def split(value: Column) -> tuple[Column, Column]:
    """A whole number as a multiple of ``PART`` and the rest, both with its sign."""
    part = F.lit(PART).cast("decimal(19,0)")
    return F.call_function("div", value, part).cast(WHOLE), (value % part).cast(WHOLE)


def squared_deviations(count: Column, total: Column, squares: Column, high: Column | None = None) -> Column:
    """The sum of squared deviations from the mean. The squares add up to ``squares``, and ``PART`` times ``high``.

    Deviations are taken from the whole part of the mean in exact arithmetic, so large equal values give 0.
    """
    count, total = count.cast(WHOLE), total.cast(WHOLE)
    whole = F.call_function("div", total, count).cast("decimal(19,0)")
    rest = total - whole * count
    total_high, total_low = split(total + rest)
    squares_high, squares_low = split(squares)
    carried, low = split(squares_low - whole * total_low)
    high = squares_high + (F.lit(0) if high is None else high) - whole * total_high + carried
    # The sum is not negative; with parts of one sign, nothing is lost between them as doubles.
    borrowed = low < 0
    high, low = high - borrowed.cast("int"), low + F.when(borrowed, F.lit(PART)).otherwise(F.lit(0))
    rest = rest.cast("double")
    return high.cast("double") * F.lit(float(PART)) + low.cast("double") - rest * rest / count.cast("double")


def deviation(count: Column, total: Column, squares: Column, unit: int = 1, high: Column | None = None) -> Column:
    """The population standard deviation of whole numbers that count ``unit`` to one (see :func:`squared_deviations`)."""
    return F.sqrt(F.greatest(squared_deviations(count, total, squares, high), F.lit(0.0)) / count.cast("double")) / F.lit(float(unit))
