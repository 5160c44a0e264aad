"""Shared steps of the text operators: reading tables, storing intermediate results, running sums."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comove.session import new_run_path
from comove.sources.tables import table_path

# Groups are ordered in this many parts, so that no group has to pass through one task.
PARTS = 1024
# Keys with at least one in so many rows are joined without a shuffle.
FREQUENT_KEYS = 200
# Rows go to Python functions in batches of about this size, which Spark and Python both hold whole.
BATCH_BYTES = 8 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def write(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder, with small batches for the Python functions in it.

    Spark's own limit lets 10,000 long texts travel at once.
    """
    conf = df.sparkSession.conf
    before = conf.get(_BATCH_SETTING)
    conf.set(_BATCH_SETTING, BATCH_BYTES)
    try:
        df.write.parquet(path)
    finally:
        conf.set(_BATCH_SETTING, before)


def release_memory() -> None:
    """Return memory that this process has freed to the system.

    Spark keeps Python workers for later tasks, and what they hold on to
    is missing there.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and read it back.

    Later steps then start from files that outlive any executor, instead of
    repeating the work that made them.
    """
    path = new_run_path(df.sparkSession, "llm", name)
    write(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def joined_by_copy(rows: DataFrame, values: DataFrame, key: str, how: str = "inner", keys: DataFrame | None = None) -> DataFrame:
    """Join ``values``, which has one row per ``key``, to ``rows``, most of which may share a few keys.

    Keys that hold at least one in FREQUENT_KEYS rows are no more than that many
    at any size, so their values are broadcast and their rows stay where they
    are.  Only the rows of all other keys are shuffled.  Both tables are read
    more than once and should be stored; keys must not be null.  ``keys`` may
    give the keys of all rows where they are cheaper to read.
    """
    keys = rows if keys is None else keys
    least = keys.count() / FREQUENT_KEYS
    frequent = F.broadcast(stored(keys.groupBy(key).count().where(F.col("count") >= least).select(key), "frequent_keys"))
    in_place = rows.join(frequent, key, "left_semi").join(F.broadcast(values.join(frequent, key, "left_semi")), key, how)
    return in_place.unionByName(rows.join(frequent, key, "left_anti").join(values, key, how))


def running_start(df: DataFrame, group: str, key: str, size: str, start: str) -> DataFrame:
    """Add ``start``: the sum of ``size`` over the rows before this one in its group.

    Rows of a group follow the hash of ``key``, an arbitrary but repeatable
    order.  Each group is cut by that hash into parts; the parts are summed
    first, so a group of any size is spread over many tasks.  ``group`` must
    not be null.
    """
    part: Column = F.pmod(F.xxhash64(key), F.lit(PARTS))
    rows = df.withColumn("_part", part)
    sums = rows.groupBy(group, "_part").agg(F.sum(size).alias("_sum"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = stored(sums.select(group, "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")), "part_sums")
    inside = Window.partitionBy(group, "_part").orderBy(F.xxhash64(key), key, size).rowsBetween(
        Window.unboundedPreceding, -1)
    return (rows.join(sums, [group, "_part"])
            .withColumn(start, F.col("_before") + F.coalesce(F.sum(size).over(inside), F.lit(0)))
            .drop("_part", "_before"))
