"""Landing and curating the raw inputs, and reports on their quality.

The curated tables are maintained by upserts that rewrite only the
partitions a batch touches (see ``sources.store.upsert_partitions``).  The
merges are maxima over a total order, so any split of the input into
batches, in any order, converges to the same table, and re-running a batch
changes nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comove.functions.exprs import nan_to_null, normalize_symbol, stable_round
from comove.operators import curate
from comove.plans import inputs
from comove.session import input_state_path
from comove.sources import store
from comove.sources.tables import SCHEMAS, read_table, table_path

READING_COLUMNS = ["series_id", "period", "value", "released_at", "first_released_at", "n_releases"]
BAR_COLUMNS = ["exchange_code", "symbol", "trade_date", "open", "high", "low", "close", "volume",
               "vendor", "received_at"]


# --------------------------------------------------------------------------- readings

def upsert_readings(batch_raw: DataFrame, ledger_path: str) -> DataFrame:
    """Merge landed readings into the release ledger; return the curated readings.

    The ledger holds distinct releases partitioned by the year of the month
    they describe; curated values are derived from it, so the number of
    distinct releases stays exact across batches and reruns.
    """
    releases = curate.reading_releases(batch_raw).withColumn("_year", F.year("period"))
    store.upsert_partitions(releases, ledger_path, "_year", lambda rows: rows.distinct())
    return stored_readings(batch_raw.sparkSession, ledger_path)


def stored_readings(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The curated readings of a release ledger."""
    ledger = store.read_partitioned(spark, ledger_path)
    if ledger is None:
        ledger = curate.reading_releases(spark.createDataFrame([], SCHEMAS["indicator_readings"]))
    return curate.curate_readings(ledger).select(*READING_COLUMNS)


def ingest_indicator_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every reading into the curated store; one current value per series and month.

    The store of these files lasts: a later call merges only the files added
    since, and with none it only reads the store.
    """
    folder = _merge_new_files(spark, data_dir, "indicator_readings", upsert_readings)
    return stored_readings(spark, folder)


def _merge_new_files(spark: SparkSession, data_dir: str, name: str, merge) -> str:
    return store.merge_new_files(read_table(spark, data_dir, name), input_state_path(spark, f"curated/{name}", data_dir),
                                 table_path(data_dir, name), merge)


# --------------------------------------------------------------------------- bars

def upsert_bars(batch_raw: DataFrame, table_path: str) -> DataFrame:
    """Merge landed deliveries into the curated bars table; return the table.

    Partitioned by trade year: a batch rewrites only the years it touches,
    however late its rows arrive.
    """
    rows = curate.normalize_bars(batch_raw).withColumn("_year", F.year("trade_date"))

    def merge(r: DataFrame) -> DataFrame:
        return curate.latest_bars(r).withColumn("_year", F.year("trade_date"))

    store.upsert_partitions(rows, table_path, "_year", merge)
    return stored_bars(batch_raw.sparkSession, table_path)


def stored_bars(spark: SparkSession, table_path: str, years: list[str] | None = None) -> DataFrame:
    """The curated bars of a table that ``upsert_bars`` maintains, or those of some trade years."""
    table = store.read_partitioned(spark, table_path, years)
    if table is None:
        table = curate.curate_bars(spark.createDataFrame([], SCHEMAS["daily_bars"]))
    return table.select(*BAR_COLUMNS)


def ingest_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every delivery into the curated bars table; failing rows are quarantined.

    The table of these files lasts, as for readings.  The quarantine (one row
    per failing bar and check, ``reason``) is a snapshot beside it.
    """

    def land(rows: DataFrame, folder: str) -> None:
        store.write_snapshot(curate.quarantine_bars(upsert_bars(rows, f"{folder}/bars")), f"{folder}/quarantine")

    return stored_bars(spark, f"{_merge_new_files(spark, data_dir, 'daily_bars', land)}/bars")


def quarantined_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated bars failing a sanity check, with the check as ``reason``."""
    return curate.quarantine_bars(inputs.bars(spark, data_dir))


# --------------------------------------------------------------------------- scans

def scan_indicator(spark: SparkSession, data_dir: str, series_ids=("CNFX_MAIN",)) -> DataFrame:
    """Full current history of the chosen series, one value per month."""
    raw = read_table(spark, data_dir, "indicator_readings").where(F.col("series_id").isin(list(series_ids)))
    return curate.curate_readings(curate.reading_releases(raw)).select("series_id", "period", "value")


def scan_daily_bars(spark: SparkSession, data_dir: str, exchange_code: str = "XIDX",
                    symbol: str = "^QX500", start=_dt.date(1978, 1, 1)) -> DataFrame:
    """Curated daily bars of one instrument from ``start``, no end date.

    Exchange and date filters reach the Parquet scan; the symbol is compared
    after normalising both sides.
    """
    raw = read_table(spark, data_dir, "daily_bars").where(
        (F.col("exchange_code") == exchange_code) & (F.col("trade_date") >= F.lit(start))
        & (normalize_symbol("symbol") == symbol.strip().upper()))
    return curate.curate_bars(raw).select("trade_date", "open", "high", "low", "close", "volume")


def filter_since(spark: SparkSession, data_dir: str, cutoff=_dt.date(1978, 1, 1)) -> DataFrame:
    """Curated readings of every series whose month starts on or after ``cutoff``."""
    return inputs.readings(spark, data_dir).where(F.col("period") >= F.lit(cutoff)).select(
        "series_id", "period", "value")


# --------------------------------------------------------------------------- reading reports

def _releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.reading_releases(read_table(spark, data_dir, "indicator_readings"))


def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months published more than once: first and latest value and the revision."""
    agg = _releases(spark, data_dir).groupBy("series_id", "period").agg(
        F.count_distinct("released_at").alias("n_releases"),
        F.min(F.struct("released_at", "obs_date", "value")).alias("_first"),
        F.max(F.struct("released_at", "obs_date", "value")).alias("_latest"))
    return agg.where(F.col("n_releases") >= 2).select(
        "series_id", "period", "n_releases",
        F.col("_first.value").alias("first_value"), F.col("_first.released_at").alias("first_released_at"),
        F.col("_latest.value").alias("latest_value"), F.col("_latest.released_at").alias("latest_released_at"),
        stable_round(F.col("_latest.value") - F.col("_first.value")).alias("revision"))


def revision_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: curated months, months revised, mean and largest absolute revision."""
    rev = reading_revisions(spark, data_dir)
    changed = ~F.col("first_value").eqNullSafe(F.col("latest_value"))
    real = F.when(F.col("revision").isNotNull() & (F.col("revision") != 0), F.abs("revision"))
    per_series = rev.groupBy("series_id").agg(
        F.count_if(changed).alias("n_revised"), F.avg(real).alias("mean_abs_revision"),
        F.max(real).alias("max_abs_revision"))
    months = inputs.readings(spark, data_dir).groupBy("series_id").agg(F.count(F.lit(1)).alias("n_months"))
    return months.join(per_series, "series_id", "left").select(
        "series_id", "n_months", F.coalesce("n_revised", F.lit(0)).cast("bigint").alias("n_revised"),
        "mean_abs_revision", "max_abs_revision")


def release_lag_stats(spark: SparkSession, data_dir: str, late_days: int = 60) -> DataFrame:
    """Per series: days from the month's end to its first publication."""
    firsts = _releases(spark, data_dir).groupBy("series_id", "period").agg(
        F.min("released_at").alias("_first"))
    lag = F.datediff(F.col("_first").cast("date"), F.last_day("period"))
    return firsts.select("series_id", lag.alias("lag_days")).groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_months"), F.min("lag_days").cast("int").alias("min_lag"),
        F.median("lag_days").cast("double").alias("median_lag"), F.max("lag_days").cast("int").alias("max_lag"),
        F.count_if(F.col("lag_days") > late_days).alias("n_late"))


def _last_valid(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("value").isNotNull()).groupBy("series_id").agg(
        F.max("period").alias("last_valid"))


def stale_series(spark: SparkSession, data_dir: str, as_of=_dt.date(2026, 6, 30), max_age: int = 2) -> DataFrame:
    """Series whose latest valid month is more than ``max_age`` months before ``as_of``."""
    series = read_table(spark, data_dir, "indicator_series").select("series_id")
    last = _last_valid(inputs.readings(spark, data_dir))
    ref = F.trunc(F.lit(as_of).cast("date"), "month")
    age = ((F.year(ref) - F.year("last_valid")) * 12 + F.month(ref) - F.month("last_valid")).cast("int")
    return series.join(last, "series_id", "left").select(
        "series_id", "last_valid", age.alias("age_months"),
        (F.col("last_valid").isNull() | (age > max_age)).alias("is_stale"))


def coverage(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Start of the latest unbroken run of monthly values, and the last valid month.

    Over the covered months only (non-NULL value), a month starts a run when
    the previous covered month is not the calendar month before it.  The
    latest such start is the coverage start.  Absent and NULL months are
    gaps alike, so dropping NULL rows never changes the result.
    """
    covered = values.where(F.col(value).isNotNull()).select(*keys, "period")
    w = Window.partitionBy(*keys).orderBy("period")
    starts = covered.withColumn(
        "_start", F.when(F.lag("period").over(w).eqNullSafe(F.add_months("period", -1)), None)
        .otherwise(F.col("period")))
    return starts.groupBy(*keys).agg(F.max("_start").alias("coverage_start"), F.max("period").alias("last_valid"))


def coverage_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per indicator series, the month from which it has a value every month."""
    readings = inputs.readings(spark, data_dir)
    cov = coverage(readings, ["series_id"], "value")
    ids = readings.select("series_id").distinct()
    return ids.join(cov, "series_id", "left").select("series_id", "coverage_start", "last_valid")


# --------------------------------------------------------------------------- bar reports

def duplicate_bar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instrument days delivered more than once; repeats versus value corrections.

    Distinct deliveries are reduced map-side first, so a day delivered
    millions of times costs one row per input task before the shuffle.
    """
    rows = curate.normalize_bars(read_table(spark, data_dir, "daily_bars"))
    per_row = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    values = F.struct("open", "high", "low", "close", "volume")
    agg = per_row.groupBy(*curate.BAR_KEY).agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"),
        F.min(values).alias("_lo"), F.max(values).alias("_hi"))
    return agg.where(F.col("n_rows") > 1).select(
        *curate.BAR_KEY, "n_rows", "n_distinct", "first_received", "last_received",
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("values_changed"))


def bar_checks():
    """Sanity checks of a curated bar: name to failing predicate.

    A comparison with a missing value never fails, except the two checks
    that test for missing values.
    """
    o, h, l, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))

    def outside(x):
        return x.isNotNull() & l.isNotNull() & h.isNotNull() & ((x < l) | (x > h))

    return {
        "close_missing": c.isNull(),
        "low_not_positive": l.isNotNull() & (l <= 0),
        "high_below_low": h.isNotNull() & l.isNotNull() & (h < l),
        "outside_range": outside(o) | outside(c),
        "volume_missing": v.isNull(),
        "volume_negative": v.isNotNull() & (v < 0),
    }


def bar_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated bars failing each check, per vendor (one aggregate over the table)."""
    checks = bar_checks()
    counts = inputs.bars(spark, data_dir).groupBy("vendor").agg(
        *[F.count_if(pred).alias(name) for name, pred in checks.items()])
    long = counts.unpivot(["vendor"], list(checks), "check_name", "n_rows")
    return long.where(F.col("n_rows") > 0).select("check_name", "vendor", "n_rows")


def table_profile(values: DataFrame, source: str, key: F.Column, value: str) -> DataFrame:
    """Rows, NULL months, first and last month and coverage start per series."""
    keyed = values.withColumn("series_key", key)
    stats = keyed.groupBy("series_key").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(value).isNull()).alias("n_null"),
        F.min("period").alias("first_period"), F.max("period").alias("last_period"))
    cov = coverage(keyed, ["series_key"], value).select("series_key", "coverage_start")
    return stats.join(cov, "series_key", "left").select(
        F.lit(source).alias("source"), "series_key", "n_rows", "n_null", "first_period", "last_period",
        "coverage_start")


def profile_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every indicator series and every instrument's monthly bars."""
    from comove.operators.resample import resample
    readings = table_profile(inputs.readings(spark, data_dir), "readings", F.col("series_id"), "value")
    months = resample(inputs.bars(spark, data_dir))
    bars = table_profile(months, "bars", F.concat_ws(":", "exchange_code", "symbol"), "close")
    return readings.unionByName(bars)


# --------------------------------------------------------------------------- seasonal adjustment

def adjust_seasonally(readings: DataFrame) -> DataFrame:
    """Split each series' values (series_id, period, value) into trend, yearly pattern and the rest.

    ``trend`` is the average over a year centred on the month, with the two
    outer months counting half; ``seasonal_effect`` is how far a calendar
    month usually lies from it, the twelve effects of a series adding up to 0.
    Missing months are not bridged.
    """
    number = F.year("period") * 12 + F.month("period")
    rows = readings.select("series_id", "period", "value", number.alias("_n"))
    near = Window.partitionBy("series_id").orderBy("_n")
    inner, outer = near.rangeBetween(-5, 5), near.rangeBetween(-6, 6)
    total = (F.sum("value").over(inner) + F.sum("value").over(outer)) / 24
    rows = rows.withColumn("trend", F.when(F.count("value").over(outer) == 13, total)).withColumn("_month", F.month("period"))
    effects = (rows.groupBy("series_id", "_month").agg(F.avg(F.col("value") - F.col("trend")).alias("_raw"))
               .withColumn("_mean", F.avg("_raw").over(Window.partitionBy("series_id")))
               .withColumn("_known", F.count("_raw").over(Window.partitionBy("series_id"))))
    effect = F.when(F.col("_known") == 12, F.col("_raw") - F.col("_mean"))
    return (rows.join(effects, ["series_id", "_month"]).withColumn("seasonal_effect", effect)
            .select("series_id", "period", "value", "trend", "seasonal_effect",
                    (F.col("value") - F.col("seasonal_effect")).alias("adjusted")))


def seasonally_adjust_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of all series that are published unadjusted, with their yearly pattern removed."""
    unadjusted = read_table(spark, data_dir, "indicator_series").where("seasonal = 'NSA'").select("series_id")
    return adjust_seasonally(inputs.readings(spark, data_dir).join(unadjusted, "series_id", "left_semi"))
