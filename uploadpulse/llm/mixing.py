"""Mixing sources to target weights by hash thresholds.

Each source gets a budget of words. A budget of 1.4 times the source takes every
document once and some of them a second time. Which ones follows from a hash of
the document's key: documents below their source's threshold are taken once
more. The threshold comes from a histogram of words by source and hash bucket.
The bucket in which the budget ends is split into finer buckets, twice, so that
the mix ends within one document of the budget for up to 10^10 documents of a
source. No document is sorted, and a rerun takes the same ones.

Documents without words are taken like any other and add nothing. A source
without words has a target of 0. A null source is a source of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uploadpulse.llm.common import cut_lineage

BUCKET_BITS = 12
LEVELS = 3


def reshare(sources: DataFrame, share: float, most_times: float) -> DataFrame:
    """Adds ``target``: ``share`` of all sizes, split by ``weight``, at most ``most_times`` a source's ``size``.

    What a source cannot take is shared again among the others by weight,
    until no target is above its limit. Only sums reach the driver.
    """
    limit = F.col("size") * most_times
    total = sources.agg(F.sum("size")).first()[0] or 0
    level = 0.0
    while True:
        full = limit <= F.col("weight") * level
        taken, open_weight = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight:
            break
        raised = (share * total - (taken or 0)) / open_weight
        if raised <= level:
            break
        level = raised
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)).cast("double"))


def _bucket(hashed: Column, level: int) -> Column:
    """The bits of a hash that choose the bucket at one level, the coarsest first."""
    return F.shiftrightunsigned(hashed, 64 - BUCKET_BITS * (level + 1)).bitwiseAND((1 << BUCKET_BITS) - 1)


def thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source with a budget, the bucket at every level (``at_0``, ``at_1``...) below which rows are taken.

    ``rows`` has ``source``, ``size`` and ``hashed``; ``budgets`` has ``source`` and ``left``, below the source's size.
    """
    found = budgets.select(F.col("source").alias("of"), "left")
    for level in range(LEVELS):
        # Only rows of the bucket in which the budget ended so far are counted again.
        inside = reduce(Column.__and__, [_bucket(F.col("hashed"), k) == F.col(f"at_{k}") for k in range(level)],
                        F.col("source").eqNullSafe(F.col("of")))
        sums = (rows.join(F.broadcast(found), inside).groupBy("of", _bucket(F.col("hashed"), level).alias("bucket"))
                .agg(F.sum("size").alias("words"), F.first("left").alias("budget")))
        so_far = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
        ends = (sums.withColumn("before", so_far - F.col("words")).where(F.col("before") <= F.col("budget"))
                .groupBy("of").agg(F.max_by(F.struct("bucket", "before", "words"), "bucket").alias("end"), F.first("budget").alias("budget")))
        spare = F.col("budget") - F.col("end.before")
        last = level == LEVELS - 1
        # The finest bucket is taken whole if that comes closer to the budget.
        at = F.col("end.bucket") + (F.when(2 * spare >= F.col("end.words"), 1).otherwise(0) if last else 0)
        step = ends.select(F.col("of").alias("same"), at.alias(f"at_{level}"), spare.alias("left"))
        found = cut_lineage(found.drop("left").join(step, F.col("of").eqNullSafe(F.col("same"))).drop("same"))
    return found.drop("left")


def _hashed(rows: DataFrame, key: str) -> DataFrame:
    return rows.withColumn("hashed", F.xxhash64(F.col(key), F.lit("mix")))


def shares(rows: DataFrame, sources: DataFrame, key: str) -> DataFrame:
    """For each source, how often the mix takes all of its rows, and the threshold below which it takes a row once more.

    ``rows`` has ``source`` and ``size`` (words) and should be cheap to read several times.
    ``sources`` has a row for each source with its ``size`` and ``target``.
    """
    rows = _hashed(rows, key)
    sources = sources.select(F.col("source").alias("of"), F.col("size").alias("source_size"), "target",
                             F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(1).cast("int").alias("times"))
    left = F.col("target") - F.col("times") * F.col("source_size")
    ends = thresholds(rows, sources.where(left > 0).select(F.col("of").alias("source"), left.alias("left")))
    return cut_lineage(sources.join(ends.withColumnRenamed("of", "ended"), F.col("of").eqNullSafe(F.col("ended")), "left").drop("ended"))


def with_copies(rows: DataFrame, per_source: DataFrame, key: str) -> DataFrame:
    """Adds ``copies``, the number of times that the mix takes each row, and the ``source_size`` and ``target`` of its source.

    ``per_source`` comes from ``shares``. Rows with one key are taken equally often. Columns of these three names are replaced.
    """
    below = F.lit(False)
    for level in reversed(range(LEVELS)):
        bucket, end = _bucket(F.col("hashed"), level), F.col(f"at_{level}")
        below = (bucket < end) | ((bucket == end) & below)
    # Packed in one column, the rows may have columns of any name.
    packed = _hashed(rows.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.col("source").alias("from")), "key")
    added = {"source_size", "target", "copies"}
    return (packed.join(per_source, F.col("from").eqNullSafe(F.col("of")))
            .select(*[F.col("row").getField(name).alias(name) for name in rows.columns if name not in added], "source_size", "target",
                    (F.col("times") + F.when(below, 1).otherwise(0)).alias("copies")))


def mix(rows: DataFrame, sources: DataFrame, key: str) -> DataFrame:
    """Adds ``copies`` to the rows that the ``shares`` are computed from."""
    return with_copies(rows, shares(rows, sources, key), key)
