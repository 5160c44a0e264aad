"""Feature-table jobs: build, publish, rebuild as of a moment, refresh, resume.

Every job reads its inputs from a data folder holding ``<table>.parquet``.
Writes go below the session's checkpoint folder (``comove.session``), each
to a fresh version folder that is committed only when complete.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.functions.exprs import normalize_symbol
from comove.operators import curate
from comove.operators import features as feat
from comove.operators import history
from comove.plans import inputs
from comove.session import checkpoint_root, input_state_path, work_path
from comove.sources import csv as csvio
from comove.sources import store
from comove.sources.tables import table_path

DEFAULT_AS_OF = _dt.datetime(2026, 6, 1, 0, 0, 0)
HEADLINE_PAIR = {"series_id": "CNFX_MAIN", "exchange_code": "XIDX", "symbol": "^QX500",
                  "cutoff": feat.DEFAULT_CUTOFF}


def features(spark: SparkSession, data_dir: str, as_of=None, pairings: DataFrame | None = None) -> DataFrame:
    """The feature table for every pairing (lazy, not written)."""
    pairs = pairings if pairings is not None else inputs.pairings(spark, data_dir)
    return feat.feature_table(pairs, inputs.readings(spark, data_dir, as_of), inputs.bars(spark, data_dir, as_of))


def keep_report(table: DataFrame, base: str, last_n: int = 5) -> DataFrame:
    """Store a report on a written table below ``base/report`` and return it.

    One row per column: its position, name, the number of rows and of missing
    values.  The last rows are kept beside it, below ``base/last_rows``.
    """
    counts = table.agg(F.count("*").alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in table.columns])
    lines = [F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.col("_rows").alias("n_rows"),
                      F.col(c).alias("n_null")) for i, c in enumerate(table.columns, 1)]
    keys = [c for c in ("pair_id", "period") if c in table.columns]
    last = table.orderBy(*map(F.desc, keys)).limit(last_n)
    store.write_snapshot(last, f"{base}/last_rows")
    path = store.write_snapshot(counts.select(F.inline(F.array(*lines))), f"{base}/report")
    return table.sparkSession.read.parquet(path)


def latest_report(spark: SparkSession, name: str) -> tuple[DataFrame, DataFrame] | None:
    """The report and the last rows of the newest publication of ``name``, or None."""
    base = work_path(spark, "published", name)
    paths = [store.latest_path(spark, f"{base}/{part}") for part in ("report", "last_rows")]
    return None if None in paths else tuple(spark.read.parquet(p) for p in paths)


def publish(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as the new committed snapshot of ``name``, keep a report on it, and read it back.

    Reading the written files cuts the lineage: the report and every later
    use read the snapshot instead of recomputing the plan.
    """
    base = work_path(spark, "published", name)
    written = spark.read.parquet(store.write_snapshot(df, base, label=name))
    keep_report(written, base)
    return written


def published(spark: SparkSession, name: str = "feature_table") -> DataFrame | None:
    """The newest published table of this name, without building anything, or None."""
    path = store.latest_path(spark, work_path(spark, "published", name))
    return None if path is None else spark.read.parquet(path)


def published_csv(spark: SparkSession, name: str = "feature_csv") -> DataFrame | None:
    """The newest published CSV of this name, without building anything, or None."""
    path = store.latest_path(spark, work_path(spark, "published", name))
    return None if path is None else csvio.read_feature_csv(spark, path)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship job: the feature table of every pairing, published as a snapshot.

    The new snapshot replaces the previous one as the committed version; the
    returned DataFrame reads the written files.
    """
    return publish(features(spark, data_dir), spark, "feature_table")


def single_pairing(spark: SparkSession, series_id: str, exchange_code: str, symbol: str,
                      cutoff: _dt.date) -> DataFrame:
    """A one-row pairings table for a comparison given as parameters."""
    return spark.createDataFrame(
        [(0, series_id, exchange_code, symbol, cutoff, None)],
        "pair_id bigint, series_id string, exchange_code string, symbol string, "
        "since_date date, created_at timestamp_ntz")


def headline_pair_features(spark: SparkSession, data_dir: str, series_id: str = "CNFX_MAIN",
                            exchange_code: str = "XIDX", symbol: str = "^QX500",
                            cutoff: _dt.date = feat.DEFAULT_CUTOFF) -> DataFrame:
    """Features of a single comparison (lazy): period and the 13 values."""
    pair = single_pairing(spark, series_id, exchange_code, symbol, cutoff)
    # Only this instrument's bars and this series' readings are needed; the
    # filters are pushed to the scans.
    bars = inputs.raw(spark, data_dir, "daily_bars").where(
        (F.col("exchange_code") == exchange_code)
        & (F.upper(F.trim("symbol")) == symbol.strip().upper())
        & (F.col("trade_date") >= F.lit(cutoff)))
    readings = inputs.raw(spark, data_dir, "indicator_readings").where(F.col("series_id") == series_id)
    table = feat.feature_table(pair, curate.curate_readings(curate.reading_releases(readings)),
                               curate.curate_bars(bars), mid_month_cutoffs=cutoff.day != 1)
    return table.select("period", *feat.FEATURE_VALUES)


def headline_pair_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original single comparison (headline series against the main index), published."""
    return publish(headline_pair_features(spark, data_dir), spark, "headline_pair")


def features_as_of(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The feature table as it would have been built at ``as_of``."""
    return features(spark, data_dir, as_of=as_of)


def feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every feature row with the time it was valid, stored as a table.

    One build answers what was known at any past moment: see ``history.valid_at``.
    """
    found = history.feature_history(
        inputs.pairings(spark, data_dir), curate.reading_releases(inputs.raw(spark, data_dir, "indicator_readings")),
        curate.normalize_bars(inputs.raw(spark, data_dir, "daily_bars")))
    return spark.read.parquet(store.write_snapshot(found, work_path(spark, "published", "feature_history"), label="history"))


def diff_snapshots(old: DataFrame, new: DataFrame, key=("pair_id", "period"),
                   values=tuple(feat.FEATURE_VALUES)) -> DataFrame:
    """Rows added, removed or changed between two feature snapshots.

    A full outer join on the key; NULL equals NULL when comparing values.
    """
    o = old.select(*key, F.struct(*values).alias("_o"))
    n = new.select(*key, F.struct(*values).alias("_n"))
    j = o.join(n, list(key), "full")
    same = F.lit(True)
    for v in values:
        same = same & F.col(f"_o.{v}").eqNullSafe(F.col(f"_n.{v}"))
    change = (F.when(F.col("_o").isNull(), "added")
              .when(F.col("_n").isNull(), "removed")
              .when(~same, "changed"))
    return j.select(*key, change.alias("change")).where(F.col("change").isNotNull())


def refresh_changes(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Changes between the snapshot known at ``as_of`` and today's.

    Both snapshots are computed once and checkpointed to the session's
    checkpoint folder, so the emptiness check, the publication and the
    returned changes all read the same materialised rows.  The new snapshot
    is written to a new version folder only when at least one row differs;
    the previous snapshot stays readable and unchanged.
    """
    checkpoint_root(spark)
    old = features(spark, data_dir, as_of=as_of).checkpoint()
    new = features(spark, data_dir).checkpoint()
    changes = diff_snapshots(old, new).checkpoint()
    if not changes.isEmpty():
        store.write_snapshot(new, work_path(spark, "published", "refreshed_features"), label="refresh")
    return changes


def publish_csv(spark: SparkSession, table: DataFrame, name: str) -> str:
    """Publish ``table`` as the new CSV version of ``name``; return its folder.

    Each publication is a new folder committed in the log, replacing the
    previous one as the current version without deleting it.  Lines are
    ordered by pairing and period, so equal tables give equal files.
    """
    base = work_path(spark, "published", name)
    version = store.new_version()
    path = csvio.write_feature_csv(table.orderBy("pair_id", "period"), f"{base}/v={version}")
    store.commit(spark, base, path, label=name, version=version)
    return path


def publish_feature_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feature table as CSV and return the published rows read back."""
    path = publish_csv(spark, features(spark, data_dir), "feature_csv")
    return _read_csv_as_text_period(spark, path)


def _read_csv_as_text_period(spark: SparkSession, path: str) -> DataFrame:
    rows = csvio.read_feature_csv(spark, path)
    return rows.select(F.date_format("period", "yyyy-MM").alias("period"), "pair_id", *feat.FEATURE_VALUES)


def load_published_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feature CSV and read it back for serving (period as a date)."""
    path = publish_csv(spark, features(spark, data_dir), "feature_csv")
    return csvio.read_feature_csv(spark, path)


def publish_with_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled refresh: publish the feature CSV and return the report kept on it."""
    path = publish_csv(spark, features(spark, data_dir), "feature_csv")
    return keep_report(_read_csv_as_text_period(spark, path), work_path(spark, "published", "feature_csv"))


# --------------------------------------------------------------------------- resumable build

# A batch takes some seconds whatever its size, so a large build has larger batches, not more of them.
_MOST_BATCHES = 20


def _materialized(spark: SparkSession, base: str, name: str, build) -> DataFrame:
    """The committed copy of ``name`` below ``base``, writing it on first use."""
    path = store.latest_path(spark, f"{base}/{name}")
    if path is None:
        path = store.write_snapshot(build(), f"{base}/{name}", label=name)
    return spark.read.parquet(path)


def _in_range(first, last) -> Column:
    """Whether a bar's instrument lies between two (exchange, symbol) places, both included.

    Spelt out by column, as only that reaches the scan.
    """
    exchange, symbol = F.col("exchange_code"), F.col("symbol")
    return (((exchange > first[0]) | ((exchange == first[0]) & (symbol >= first[1])))
            & ((exchange < last[0]) | ((exchange == last[0]) & (symbol <= last[1]))))


def resume_feature_build(spark: SparkSession, data_dir: str, batch_size: int = 50,
                         run_dir: str | None = None) -> DataFrame:
    """Build the feature table in batches of pairings, resuming after a stop.

    State lives in ``run_dir`` (by default a folder below the checkpoint
    folder that belongs to the input files as they are; changed files start a
    new run): the curated inputs, written once, and one
    committed folder per finished batch holding its feature rows and the ids
    of its pairings.  A batch becomes visible only when its commit record is
    appended, after both folders are complete; on restart, pairings listed
    by committed batches are skipped.  A batch holds ``batch_size`` pairings, or
    more where that would give more than ``_MOST_BATCHES`` batches.  They are
    pairings of neighbouring instruments, whose bars lie together in the stored
    copy, and a batch reads only those.  The result is the union of committed
    batches.
    """
    base = run_dir or store.state_folder(
        spark, input_state_path(spark, "resume_feature_build", data_dir),
        [table_path(data_dir, t) for t in ("pairings", "indicator_readings", "daily_bars")], may_grow=False)
    readings = _materialized(spark, base, "curated_readings", lambda: inputs.readings(spark, data_dir))
    bars = _materialized(spark, base, "curated_bars", lambda: inputs.bars(spark, data_dir).sort("exchange_code", "symbol"))
    batches = f"{base}/batches"

    def committed_paths() -> list[str]:
        log = store.commits(spark, batches)
        return [] if log is None else [r["path"] for r in log.select("path").distinct().collect()]

    pairings = inputs.pairings(spark, data_dir)
    done_paths = committed_paths()
    remaining = pairings
    if done_paths:
        finished = spark.read.parquet(*[f"{p}/pairs" for p in done_paths])
        remaining = pairings.join(finished, "pair_id", "left_anti")
    n_remaining = remaining.count()
    n_batches = min(-(-n_remaining // batch_size), _MOST_BATCHES)
    if n_batches:
        remaining = store.stored(remaining.withColumn("_symbol", normalize_symbol("symbol"))
                                 .repartitionByRange(n_batches, "exchange_code", "_symbol", "pair_id")
                                 .withColumn("_batch", F.spark_partition_id()), "pairing_batches")
    for b in range(n_batches):
        batch = remaining.where(F.col("_batch") == b)
        place = F.when(F.col("exchange_code").isNotNull() & F.col("_symbol").isNotNull(), F.struct("exchange_code", "_symbol"))
        n_pairings, first, last = batch.agg(F.count("*"), F.min(place), F.max(place)).first()
        if not n_pairings:
            continue
        own_bars = bars.where(_in_range(first, last) if first else F.lit(False))
        own_readings = readings.join(batch.select("series_id").distinct(), "series_id", "left_semi")
        path = f"{batches}/b={store.new_version()}"
        feat.feature_table(batch, own_readings, own_bars).write.parquet(f"{path}/features")
        batch.select("pair_id").write.parquet(f"{path}/pairs")
        store.commit(spark, batches, path, label="batch")
    paths = committed_paths()
    if not paths:
        return spark.createDataFrame([], features(spark, data_dir).schema)
    return spark.read.parquet(*[f"{p}/features" for p in paths]).select(*feat.FEATURE_COLUMNS)
