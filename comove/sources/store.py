"""Versioned snapshots: write to a fresh folder, then commit it in a log.

A snapshot is never overwritten in place, so a reader holding an older
version keeps reading consistent files while a new one is written.  The
commit log is a small JSON table appended *after* the data write succeeds;
readers resolve the latest committed version from it, so a half-written
folder is never visible.  Only Spark's own writers are used.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comove.session import new_run_path

_LOG = "_commits"
_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("committed_at", T.StringType()),
])


def new_version() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, base: str, path: str, label: str = "", version: str | None = None) -> str:
    """Record ``path`` as the newest committed version below ``base``."""
    version = version or new_version()
    now = _dt.datetime.now(_dt.timezone.utc).isoformat()
    row = spark.createDataFrame([(version, path, label, now)], _LOG_SCHEMA)
    row.coalesce(1).write.mode("append").json(f"{base}/{_LOG}")
    return version


def write_snapshot(df: DataFrame, base: str, label: str = "", fmt: str = "parquet",
                   partition_by: list[str] | None = None) -> str:
    """Write ``df`` to a new version folder below ``base`` and commit it."""
    version = new_version()
    path = f"{base}/v={version}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    commit(df.sparkSession, base, path, label, version)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to a new folder of the shared work folder and read it back.

    Its plan runs once, however often the result is used, and lost executors cost none of it.
    """
    path = new_run_path(df.sparkSession, "steps", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def commits(spark: SparkSession, base: str) -> DataFrame | None:
    """The commit log below ``base``, or None when nothing was committed."""
    try:
        log = spark.read.schema(_LOG_SCHEMA).json(f"{base}/{_LOG}")
        if log.isEmpty():
            return None
        return log
    except Exception as err:  # the log folder does not exist yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def latest_path(spark: SparkSession, base: str, label: str | None = None) -> str | None:
    log = commits(spark, base)
    if log is None:
        return None
    if label is not None:
        log = log.where(F.col("label") == label)
    row = log.orderBy(F.desc("version")).select("path").first()
    return row["path"] if row else None


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise


# --------------------------------------------------------------------------- partitioned tables

_PARTS = "_partitions"
_PART_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("part", T.StringType()),
    T.StructField("path", T.StringType()),
])


def _partition_log(spark: SparkSession, base: str) -> DataFrame | None:
    try:
        log = spark.read.schema(_PART_SCHEMA).json(f"{base}/{_PARTS}")
        return None if log.isEmpty() else log
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def partition_paths(spark: SparkSession, base: str, parts: list[str] | None = None) -> list[str]:
    """Folder of the newest committed version of every partition of ``base``, or of some.

    One entry per partition value (a year or a bucket), so the list stays
    small whatever the number of rows.  Partitions left without rows have none.
    """
    log = _partition_log(spark, base)
    if log is None:
        return []
    if parts is not None:
        log = log.where(F.col("part").isin(parts))
    latest = log.groupBy("part").agg(F.max(F.struct("version", "path")).alias("_v"))
    return [r["path"] for r in latest.select("_v.path").collect() if r["path"]]


def read_partitioned(spark: SparkSession, base: str, parts: list[str] | None = None) -> DataFrame | None:
    """The current content of a partitioned table, or None when it has no rows."""
    paths = partition_paths(spark, base, parts)
    return spark.read.parquet(*paths) if paths else None


def upsert_partitions(batch: DataFrame, base: str, partition_col: str, merge) -> DataFrame:
    """Merge ``batch`` into the table at ``base``, replacing only touched partitions.

    ``merge(rows)`` receives the current rows of the partitions the batch
    touches together with the batch, and returns their new content.  Only
    those partitions are read.  The new content is written copy-on-write into
    a fresh version folder, a large partition by several tasks, and then
    committed partition by partition in an append-only log, also where no row
    is left.  Readers take the newest committed version of each partition, so
    a half-written batch is never visible and older versions stay readable.
    Nothing is deleted.  ``merge`` must be idempotent and order-independent,
    which makes re-running a batch after a failure safe.
    """
    spark = batch.sparkSession
    touched = [str(r[0]) for r in batch.select(partition_col).distinct().collect()]
    stored = read_partitioned(spark, base, touched)
    merged = merge(batch if stored is None else stored.select(*batch.columns).unionByName(batch))
    version = new_version()
    folder = f"{base}/v={version}"
    # Folders are keyed by a copy of the partition column, so each version
    # folder read on its own still holds every column.
    (merged.withColumn("_part", F.col(partition_col)).hint("rebalance", "_part")
     .write.mode("errorifexists").partitionBy("_part").parquet(folder))
    kept = {str(r[0]) for r in spark.read.parquet(folder).select("_part").distinct().collect()} if exists(spark, folder) else set()
    entries = [(version, part, f"{folder}/_part={part}" if part in kept else "") for part in touched]
    if entries:
        spark.createDataFrame(entries, _PART_SCHEMA).coalesce(1).write.mode("append").json(f"{base}/{_PARTS}")
    current = read_partitioned(spark, base)
    return current if current is not None else spark.createDataFrame([], merged.schema)


# --------------------------------------------------------------------------- state tied to input files

_STATE_SCHEMA = "version string, state string, newest timestamp, digest decimal(38,0)"


@dataclass(frozen=True)
class InputState:
    """What a job over some input files left behind, and how the files have changed since.

    ``folder`` holds its state; it is a new folder if there is none that fits.
    ``since`` is the time of the newest file the state was made from, None for
    a new one.  ``entry`` records the state as made from the files as they are.
    """

    folder: str
    since: _dt.datetime | None
    unchanged: bool
    entry: tuple


def find_state(spark: SparkSession, base: str, inputs: list[str], may_grow: bool) -> InputState:
    """The state below ``base`` that fits these input files.

    State is reused while the files it was made from are unchanged.  With
    ``may_grow`` newer files may have come since, as for a stream.
    """
    files = None
    for path in inputs:
        listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(
            "path", "modificationTime", "length")
        files = listed if files is None else files.unionByName(listed)
    digest = F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))
    newest, now = files.agg(F.max("modificationTime"), digest).first()
    try:
        last = spark.read.schema(_STATE_SCHEMA).json(f"{base}/_states").orderBy(F.desc("version")).first()
    except Exception as err:  # no state has been recorded yet
        if "PATH_NOT_FOUND" not in str(err):
            raise
        last = None
    version = new_version()
    if last is not None:
        known = files.where(F.col("modificationTime") <= F.lit(last["newest"])) if may_grow else files
        if known.agg(digest).first()[0] == last["digest"]:
            return InputState(last["state"], last["newest"], now == last["digest"], (version, last["state"], newest, now))
    folder = f"{base}/state-{version}"
    return InputState(folder, None, False, (version, folder, newest, now))


def record_state(spark: SparkSession, base: str, state: InputState) -> None:
    """Remember that ``state`` was made from the input files as they were when it was looked up."""
    spark.createDataFrame([state.entry], _STATE_SCHEMA).coalesce(1).write.mode("append").json(f"{base}/_states")


def state_folder(spark: SparkSession, base: str, inputs: list[str], may_grow: bool) -> str:
    """The folder for a job that keeps track of its own progress, as streams do: see ``find_state``."""
    state = find_state(spark, base, inputs, may_grow)
    if not state.unchanged:
        record_state(spark, base, state)
    return state.folder


def merge_new_files(rows: DataFrame, base: str, path: str, merge) -> str:
    """Call ``merge(rows, folder)`` with the rows of files added since the last call; return the folder.

    ``rows`` reads the table at ``path``.  Its older files are not opened, and
    nothing is called if there are no new ones.  Files count as merged only
    after ``merge`` has ended, so it must bear to see rows again.
    """
    spark = rows.sparkSession
    state = find_state(spark, base, [path], may_grow=True)
    if not state.unchanged:
        if state.since is not None:
            rows = rows.where(F.col("_metadata.file_modification_time") > F.lit(state.since))
        merge(rows, state.folder)
        record_state(spark, base, state)
    return state.folder
