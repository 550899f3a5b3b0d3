"""Helpers that the corpus operators share: inputs, lineage cuts, row numbers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from uploadpulse.session import new_run_dir, work_root
from uploadpulse.sources.table_set import Storage
from uploadpulse.sources.tables import written_once

#: A run of characters that are not ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder, every row."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def cut_lineage(frame: DataFrame) -> DataFrame:
    """The same rows, written once as a table to the cluster's shared checkpoint folder and read back.

    Later jobs read only the columns that they need from there, and a lost
    executor costs one task instead of the whole history of the frame.
    """
    return written_once(frame, "corpus")


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function like :func:`cut_lineage` whose tables are removed at the end.

    What is needed afterwards has to be written by :func:`cut_lineage` before that.
    """
    folder = new_run_dir(spark, "scratch")

    def write(frame: DataFrame) -> DataFrame:
        return written_once(frame, folder.removeprefix(f"{work_root(spark)}/"))

    try:
        yield write
    finally:
        Storage(spark, folder).remove(folder)


def slices(lengths: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of items with about ``limit`` units each; one larger item stands alone."""
    start = total = 0
    for i, n in enumerate(lengths):
        if total and total + n > limit:
            yield start, i
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield start, len(lengths)


def with_positions(rows: DataFrame, group: str, key: str, rows_per_part: int, name: str) -> DataFrame:
    """Adds gapless positions from 0 within each value of ``group``, without one task per group.

    Rows are dealt into parts by a hash of the unique ``key``, numbered within
    their part, and moved up by the sizes of the parts before. ``rows`` should
    be cheap to read twice. A null group is a group of its own.
    """
    parts = max(1, rows.count() // rows_per_part)
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts)))
    before = Window.partitionBy("_group").orderBy("_of_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of_part")).agg(F.count("*").alias("_n"))
               .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    numbered = dealt.withColumn("_in_part", F.row_number().over(Window.partitionBy(group, "_part").orderBy(key)) - 1)
    return (numbered.join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of_part")))
            .withColumn(name, (F.col("_before") + F.col("_in_part")).cast("long"))
            .drop("_group", "_part", "_of_part", "_before", "_in_part"))


def count_words(text: Column) -> Column:
    """Number of words of a text, as a long; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
