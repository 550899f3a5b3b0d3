"""Balanced shards of whole groups by longest-processing-time scheduling.

Rows with equal group keys stay together. Groups are sorted by size and each
goes to the shard with the least load so far, kept in a heap. Only groups of at
least 1/1000 of a shard's fair share are scheduled on their own, so there are
at most 1000 of them for each shard. Smaller groups are first bundled by a hash
of their key into a fixed number of bundles. What the heap sees is therefore
bounded, whatever the size of the table.

A group larger than a fair share gets a shard that little else joins. An empty
table gives no rows.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uploadpulse.llm.common import cut_lineage, with_positions

FINENESS = 1000
ROWS_PER_PART = 200_000


def schedule(items: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Shard of each (key, size): the largest first, always to the least-loaded shard."""
    heap, placed = [(0, shard) for shard in range(shards)], {}
    for key, size in sorted(items, key=lambda item: (-item[1], item[0])):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        placed[key] = shard
    return placed


def assign_shards(rows: DataFrame, group: str, size: str, key: str, shards: int) -> DataFrame:
    """Adds ``shard`` and ``slot``, a gapless position within the shard.

    ``group`` is a long (hash a longer key first), ``size`` a non-negative
    number, ``key`` the rows' unique id. The rows are written to the
    checkpoint folder once, so select only the columns that are needed.
    """
    rows = cut_lineage(rows)
    spark, bundles = rows.sparkSession, FINENESS * shards
    groups = rows.groupBy(F.col(group).alias("_g")).agg(F.sum(size).alias("_size"))
    total = groups.agg(F.sum("_size")).first()[0] or 0
    bundle = F.pmod(F.xxhash64("_g"), F.lit(bundles))
    large = [(row._g, row._size) for row in groups.where(F.col("_size") * bundles >= total).collect()] if total else []
    small = groups.where(F.col("_size") * bundles < total).groupBy(bundle.alias("_b")).agg(F.sum("_size").alias("_size"))
    # Bundles and large groups share one schedule; their keys are told apart by a flag.
    items = [((0, g), size) for g, size in large] + [((1, row._b), row._size) for row in small.collect()]
    placed = schedule(items, shards)
    alone = spark.createDataFrame([(g, shard) for (kind, g), shard in placed.items() if kind == 0], "_g long, _own int")
    bundled = spark.createDataFrame([(b, shard) for (kind, b), shard in placed.items() if kind == 1], "_of long, _common int")
    dealt = (rows.withColumn("_b", F.pmod(F.xxhash64(group), F.lit(bundles)))
             .join(F.broadcast(alone), F.col(group) == F.col("_g"), "left")
             .join(F.broadcast(bundled), F.col("_b") == F.col("_of"), "left")
             .withColumn("shard", F.coalesce("_own", "_common", F.lit(0))).drop("_g", "_own", "_of", "_common", "_b"))
    return with_positions(dealt, "shard", key, ROWS_PER_PART, "slot")
