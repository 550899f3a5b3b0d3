"""Aggregates and mergeable aggregate states.

Distinct counts are exact by default. Where a count must be stored and
merged later, it is kept as a theta sketch (``LG_NOM_ENTRIES`` = 18: exact
up to about 260,000 distinct values, about 0.2% relative error beyond).
Mean and population deviation are kept as a moments struct
``(n, mean, m2)`` with ``m2`` the sum of squared deviations; two structs
merge exactly (Chan, Golub and LeVeque, 1983).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LG_NOM_ENTRIES = 18


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distinct_count(df: DataFrame, by: Sequence[str], col: str, exact: bool = True, alias: str = "n") -> DataFrame:
    """Distinct values of ``col`` per group (or overall when ``by`` is empty)."""
    agg = F.count_distinct(_col(col)) if exact else F.theta_sketch_estimate(
        F.theta_sketch_agg(_col(col), LG_NOM_ENTRIES))
    return df.groupBy(*by).agg(agg.alias(alias))


def sketch(col, cond=None) -> Column:
    """Aggregate: theta sketch of ``col`` over rows where ``cond`` holds (all rows if None)."""
    value = _col(col) if cond is None else F.when(_col(cond), _col(col))
    return F.theta_sketch_agg(value, LG_NOM_ENTRIES)


def union_sketches(col) -> Column:
    """Aggregate: union of theta sketches."""
    return F.theta_union_agg(_col(col), LG_NOM_ENTRIES)


def estimate(col) -> Column:
    """A theta sketch's distinct count; NULL sketches count 0."""
    return F.coalesce(F.theta_sketch_estimate(_col(col)), F.lit(0)).cast("long")


def sum_map(df: DataFrame, by: Sequence[str], map_col: str, alias: str | None = None) -> DataFrame:
    """Key-wise sum of a ``map<k, long>`` column per group. Groups with only empty maps give ``{}``.

    Two aggregations: per (group, key) sums, then one map per group. The map
    per group holds one entry per distinct key, so it is bounded by the key
    domain (media types), not by the row count.
    """
    alias = alias or map_col
    by = list(by)
    entries = df.select(*by, F.explode_outer(map_col).alias("_k", "_v"))
    per_key = entries.groupBy(*by, "_k").agg(F.sum("_v").alias("_v"))
    return per_key.groupBy(*by).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.when(F.col("_k").isNotNull(), F.struct("_k", "_v")))))
        .alias(alias))


def distinct_map(df: DataFrame, by: Sequence[str], key: str, col: str, alias: str, cond=None) -> DataFrame:
    """Per group, a map from each ``key`` value to the distinct ``col`` values with it.

    With ``cond``, only matching rows count, and keys with no match are
    absent rather than 0. Groups with no counted key give ``{}``.
    """
    by = list(by)
    rows = df.select(*by, F.col(key).alias("_key"), F.col(col).alias("_val"),
                     (F.lit(True) if cond is None else _col(cond)).alias("_ok"))
    per_key = rows.groupBy(*by, "_key").agg(F.count_distinct(F.when(F.col("_ok"), F.col("_val"))).alias("_n"))
    return per_key.groupBy(*by).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.when(F.col("_n") > 0, F.struct("_key", "_n")))))
        .alias(alias))


def moments(col) -> Column:
    """Aggregate: moments struct ``(n, mean, m2)`` of a numeric column."""
    x = _col(col).cast("double")
    return F.struct(F.count(x).alias("n"), F.avg(x).alias("mean"), (F.var_pop(x) * F.count(x)).alias("m2"))


def moment_state(df: DataFrame, by: Sequence[str], col: str, alias: str | None = None) -> DataFrame:
    """Mergeable mean and population deviation of ``col`` per group."""
    return df.groupBy(*by).agg(moments(col).alias(alias or col))


def merge_moments(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Merge moments structs per group, exactly.

    ``n = sum(n_i)``, ``mean = sum(n_i mean_i) / n`` and
    ``m2 = sum(m2_i + n_i (mean_i - mean)^2)``. The merged mean comes from a
    window over the same key, so the squared deviations are taken around the
    final mean rather than by subtracting large sums, and the aggregate reuses
    the window's partitioning.
    """
    by = list(by)
    w = Window.partitionBy(*by)
    staged = df
    for c in cols:
        n, mean = F.col(f"{c}.n"), F.col(f"{c}.mean")
        staged = staged.withColumn(f"_{c}_mean", F.sum(n * mean).over(w) / F.sum(n).over(w))
    aggs = []
    for c in cols:
        n, mean, m2 = F.col(f"{c}.n"), F.col(f"{c}.mean"), F.col(f"{c}.m2")
        total = F.sum(n)
        aggs.append(F.struct(
            total.alias("n"), F.first(f"_{c}_mean").alias("mean"),
            F.sum(m2 + n * (mean - F.col(f"_{c}_mean")) * (mean - F.col(f"_{c}_mean"))).alias("m2"),
        ).alias(c))
    return staged.groupBy(*by).agg(*aggs)


def pick_status(statuses: DataFrame, policy: str = "ever") -> DataFrame:
    """One outcome per item: ``ever`` created, or the outcome of its ``first`` status."""
    if policy == "ever":
        agg = F.bool_or("is_created")
    elif policy == "first":
        agg = F.min_by("is_created", "ts")
    else:
        raise ValueError("policy must be 'ever' or 'first'")
    return statuses.groupBy("item_id").agg(agg.alias("is_created"))


def conditional_extrema(df: DataFrame, by: Sequence[str], col: str, cond=None) -> DataFrame:
    """Smallest ``col``, and smallest and largest among rows matching ``cond``; 0 when nothing matches."""
    c = _col(col)
    matched = c if cond is None else F.when(_col(cond), c)
    return df.groupBy(*by).agg(
        F.min(c).alias("min"),
        F.coalesce(F.min(matched), F.lit(0)).alias("min_if"),
        F.coalesce(F.max(matched), F.lit(0)).alias("max_if"),
    )
