"""Table layout: declared-schema scans and time-partitioned, key-sorted writes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from uploadpulse import schemas
from uploadpulse.session import new_run_dir


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives in a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Scan one whole table of a folder with its declared schema.

    Filters and projections applied later reach the Parquet scan, so callers
    should filter on raw columns (for example ``ts_ns``) to get row-group and
    partition pruning.
    """
    schema = schema or schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = (),
                mode: str = "overwrite") -> None:
    """Write a table partitioned by ``partition_by`` and sorted by ``sort_by`` within each file.

    Rows are rebalanced on the partition columns first: adaptive execution
    then splits a partition that is too large into several tasks, so one hot
    month or day never lands in a single task. With dynamic partition
    overwrite, a rerun replaces exactly the partitions it writes.
    """
    partition_by = list(partition_by)
    out = df.hint("rebalance", *partition_by) if partition_by else df
    if partition_by or sort_by:
        out = out.sortWithinPartitions(*(partition_by + list(sort_by)))
    writer = out.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def written_once(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once as a table to a new folder ``name`` under the shared work folder and read back.

    Later jobs read only the columns that they need from there.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clear_partitions(spark: SparkSession, path: str, column: str, values: Iterable, schema: StructType) -> None:
    """Leave the given partitions of a table without rows, by writing an empty frame over each."""
    for value in values:
        spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def stored_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The rows stored under a path; none if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def partition_values(spark: SparkSession, path: str, column: str, schema: StructType) -> set:
    """Values of the partition column that have rows; none if the table does not exist yet."""
    return {row[0] for row in stored_or_empty(spark, path, schema).select(column).distinct().collect()}


def replace_table(df: DataFrame, path: str, partition_by: str, sort_by: Sequence[str] = ()) -> None:
    """Write a whole table, clearing partitions of an earlier write that have no rows any more."""
    spark, rest = df.sparkSession, StructType([f for f in df.schema if f.name != partition_by])
    before = partition_values(spark, path, partition_by, df.schema)
    write_table(df, path, [partition_by], sort_by)
    if before:
        clear_partitions(spark, path, partition_by, before - {row[0] for row in df.select(partition_by).distinct().collect()}, rest)


def rows_per_shard(df: DataFrame, shard) -> DataFrame:
    """Row count per value of a partition expression, to spot skew."""
    shard_col = F.col(shard) if isinstance(shard, str) else shard
    return df.groupBy(shard_col.alias("shard")).count()


def preview(df: DataFrame, key: Sequence, n: int = 10) -> DataFrame:
    """The first ``n`` rows in key order (a top-n, not a full sort)."""
    return df.orderBy(*key).limit(n)
