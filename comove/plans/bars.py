"""Per-instrument jobs over curated daily bars: resampling and reports.

Monthly, quarterly and yearly bars share one implementation
(``operators.resample``): a map-side-combined aggregate, then one window pass
per instrument that fills empty periods and computes returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comove.functions.exprs import pct_change
from comove.operators import curate
from comove.operators import resample as rs
from comove.operators import stats
from comove.plans import inputs
from comove.session import new_run_path
from comove.sources import store
from comove.sources.tables import read_table
from comove.sources.wide import flatten_wide

INST = list(rs.INSTRUMENT)
PERIOD_COLUMNS = [*INST, "period", "period_end", *rs.MEASURES, "n_days"]


def resample_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each instrument's daily bars rolled up to calendar months, empty months included."""
    return rs.resample(inputs.bars(spark, data_dir), INST, "month").select(*PERIOD_COLUMNS)


def _periods_with_return(spark: SparkSession, data_dir: str, unit: str) -> DataFrame:
    return rs.resample(inputs.bars(spark, data_dir), INST, unit, with_return=True)


def monthly_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month percent change of each instrument's monthly close."""
    return _periods_with_return(spark, data_dir, "month").select(*INST, "period", "return_pct")


def range_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each instrument month's price range as a percentage of its low."""
    return rs.with_range_pct(resample_monthly(spark, data_dir)).select(*INST, "period", "range_pct")


def quarterly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-quarter bars with the quarter-over-quarter return."""
    return _periods_with_return(spark, data_dir, "quarter").select(*PERIOD_COLUMNS, "return_pct")


def yearly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-year bars with the year-over-year return."""
    return _periods_with_return(spark, data_dir, "year").select(*PERIOD_COLUMNS, "return_pct")


def monthly_bars_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument: months, empty months, months without close, longest empty run."""
    months = resample_monthly(spark, data_dir)
    w = Window.partitionBy(*INST).orderBy("period")
    empty = F.col("n_days") == 0
    # Runs of empty months: a running count of non-empty months labels each run.
    runs = months.withColumn("_run", F.sum(F.when(empty, 0).otherwise(1)).over(w))
    run_len = runs.where(empty).groupBy(*INST, "_run").agg(F.count(F.lit(1)).alias("_len"))
    longest = run_len.groupBy(*INST).agg(F.max("_len").alias("longest_gap"))
    per_inst = months.groupBy(*INST).agg(
        F.count(F.lit(1)).alias("n_months"), F.count_if(empty).alias("n_empty"),
        F.count_if(F.col("close").isNull()).alias("n_null_close"),
        F.min(F.when(empty, F.col("period"))).alias("first_gap"))
    return per_inst.join(longest, INST, "left").select(
        *INST, "n_months", "n_empty", "n_null_close",
        F.coalesce("longest_gap", F.lit(0)).cast("bigint").alias("longest_gap"), "first_gap")


def exchange_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exchange and month: instruments, bars, volume and mean monthly return.

    One pass reduces the bars per instrument and month (combined map-side), so
    a venue holding a large share of all bars is summed from few rows.  The
    return needs only the previous row, as months without bars have none.
    """
    months = rs.aggregate_bars(inputs.bars(spark, data_dir), INST, "month", totals=["volume"])
    before = Window.partitionBy(*INST).orderBy("period")
    follows = F.lag("period").over(before) == F.add_months("period", -1)
    change = F.when(follows, pct_change("close", F.lag("close").over(before)))
    return months.withColumn("return_pct", change).groupBy("exchange_code", "period").agg(
        F.count(F.lit(1)).alias("n_instruments"), F.sum("n_days").alias("n_bars"),
        F.sum("total_volume").alias("total_volume"), F.count("return_pct").alias("n_returns"),
        F.avg("return_pct").alias("mean_return_pct"))


def return_volatility_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument: distribution of monthly returns and the mean monthly range."""
    months = rs.with_range_pct(_periods_with_return(spark, data_dir, "month"))
    return months.groupBy(*INST).agg(
        F.count("return_pct").alias("n_returns"), F.avg("return_pct").alias("mean_return"),
        F.stddev_samp("return_pct").alias("std_return"), F.min("return_pct").alias("min_return"),
        F.max("return_pct").alias("max_return"), F.avg("range_pct").alias("mean_range_pct"))


def approx_return_quantiles(spark: SparkSession, data_dir: str,
                            qs=(0.01, 0.25, 0.5, 0.75, 0.99)) -> DataFrame:
    """Approximate percentiles of monthly returns per exchange (bounded sketches)."""
    returns = _periods_with_return(spark, data_dir, "month")
    return stats.approx_quantiles(returns, ["exchange_code"], "return_pct", qs)


def approx_distinct_instruments(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct instruments trading each month (HyperLogLog++), exact bar count."""
    bars = inputs.bars(spark, data_dir)
    return bars.groupBy(F.trunc("trade_date", "month").alias("period")).agg(
        F.approx_count_distinct(F.concat_ws("\u0001", "exchange_code", "symbol"), rsd).alias("n_instruments_approx"),
        F.count(F.lit(1)).alias("n_bars"))


# --------------------------------------------------------------------------- wide download

def flatten_wide_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide index download as long daily bars, one row per ticker and day."""
    return flatten_wide(spark.read.parquet(f"{data_dir.rstrip('/')}/wide_downloads.parquet"))


def wide_long_reconciliation(spark: SparkSession, data_dir: str, exchange_code: str = "XIDX") -> DataFrame:
    """Day-by-day comparison of the flattened download with the curated index bars."""
    wide = flatten_wide_download(spark, data_dir)
    # The download's first day is one scalar; as a literal it reaches the scan.
    first_day = wide.agg(F.min("trade_date")).first()[0]
    symbols = wide.select("symbol").distinct()
    raw = read_table(spark, data_dir, "daily_bars").where(F.col("exchange_code") == exchange_code)
    if first_day is not None:
        raw = raw.where(F.col("trade_date") >= F.lit(first_day))
    # The download names a handful of index tickers (a fixed-size set).
    bars = (curate.curate_bars(raw).join(F.broadcast(symbols), "symbol", "left_semi")
            .select("symbol", "trade_date", "open", "high", "low", "close", "volume"))
    fields = ["open", "high", "low", "close", "volume"]
    w = wide.select("symbol", "trade_date", F.struct(*fields).alias("_w"))
    b = bars.select("symbol", "trade_date", F.struct(*fields).alias("_b"))
    j = w.join(b, ["symbol", "trade_date"], "full")
    diffs = sum((F.when(F.col(f"_w.{f}").eqNullSafe(F.col(f"_b.{f}")), 0).otherwise(1) for f in fields),
                F.lit(0))
    status = (F.when(F.col("_b").isNull(), "wide_only").when(F.col("_w").isNull(), "bars_only")
              .when(diffs == 0, "equal").otherwise("different"))
    return j.select("symbol", "trade_date", status.alias("status"),
                    F.when(status == "different", diffs).otherwise(0).cast("int").alias("n_diff_fields"))


# --------------------------------------------------------------------------- incremental monthly bars

def merge_monthly_batch(batch_raw: DataFrame, bars_path: str, months_path: str) -> DataFrame:
    """Merge one batch of deliveries into stored curated bars and monthly bars.

    Only the instrument months the batch touches are recomputed (from the
    curated bars of those months); months that fall between an instrument's
    old and new first or last month are added as empty months.  Stored
    monthly rows are partitioned by year and only touched years are
    rewritten.  Re-running a batch gives the same table.
    """
    from comove.plans.curation import stored_bars, upsert_bars

    spark = batch_raw.sparkSession
    upsert_bars(batch_raw, bars_path)
    touched = store.stored(curate.normalize_bars(batch_raw).select(
        *INST, F.trunc("trade_date", "month").alias("period")).distinct(), "touched_months")
    years = [str(r[0]) for r in touched.select(F.year("period")).distinct().collect()]
    in_touched = stored_bars(spark, bars_path, years).withColumn("period", F.trunc("trade_date", "month")).join(
        touched, [*INST, "period"], "left_semi")
    # Used twice below, and far smaller than the bars it comes from.
    recomputed = store.stored(rs.aggregate_bars(in_touched, INST, "month"), "recomputed_months")

    stored = store.read_partitioned(spark, months_path)
    spans = recomputed.select(*INST, "period")
    if stored is not None:
        spans = spans.unionByName(stored.where(F.col("n_days") > 0).join(
            touched.select(*INST).distinct(), INST, "left_semi").select(*INST, "period"))
    span = spans.groupBy(*INST).agg(F.min("period").alias("_lo"), F.max("period").alias("_hi"))
    calendar = span.select(*INST, F.explode(F.sequence("_lo", "_hi", F.expr("make_ym_interval(0, 1)"))).alias("period"))
    if stored is not None:
        # Stored months that the batch does not touch stay as they are.
        calendar = calendar.join(stored.select(*INST, "period"), [*INST, "period"], "left_anti")
    empty = calendar.select(
        *INST, "period", *[F.lit(None).cast("double").alias(c) for c in rs.MEASURES],
        F.lit(0).cast("bigint").alias("n_days"), F.lit(0).alias("_priority"))
    changes = recomputed.select(*INST, "period", *rs.MEASURES, "n_days", F.lit(1).alias("_priority")) \
        .unionByName(empty)
    cols = [*rs.MEASURES, "n_days"]
    best = changes.groupBy(*INST, "period").agg(F.max(F.struct("_priority", *cols)).alias("_r"))
    rows = best.select(*INST, "period", F.date_sub(F.add_months("period", 1), 1).alias("period_end"),
                       *[F.col(f"_r.{c}").alias(c) for c in cols])
    # Rows of other instruments in the rewritten periods come back from the
    # store inside upsert_partitions; the newest row per key wins there.
    rows = rows.withColumn("_v", F.lit(1)).withColumn("_year", F.year("period"))

    def merge(r: DataFrame) -> DataFrame:
        latest = r.groupBy(*INST, "period").agg(F.max(F.struct("_v", "period_end", *cols)).alias("_m"))
        return latest.select(*INST, "period", F.col("_m.period_end").alias("period_end"),
                             *[F.col(f"_m.{c}").alias(c) for c in cols], F.lit(0).alias("_v"),
                             F.year("period").alias("_year"))

    # The changed months are few and their plan is long: it runs once.
    changed = store.stored(rows.select(*INST, "period", "period_end", *cols, "_v", "_year"), "changed_months")
    table = store.upsert_partitions(changed, months_path, "_year", merge)
    return table.select(*PERIOD_COLUMNS)


def split_by_received(raw: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split deliveries into ``n_batches`` by received_at (approximate quantiles)."""
    ts = F.unix_micros(F.col("received_at").cast("timestamp"))
    cuts = raw.select(ts.alias("_t")).approxQuantile("_t", [i / n_batches for i in range(1, n_batches)], 0.001)
    bounds = [None, *cuts, None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (ts > F.lit(int(lo)))
        if hi is not None:
            cond = cond & (ts <= F.lit(int(hi)))
        out.append(raw.where(cond))
    return out


def upsert_monthly_bars(spark: SparkSession, data_dir: str, n_batches: int = 3) -> DataFrame:
    """Build monthly bars by merging delivery batches split by received_at.

    Batches are merged newest first, the least favourable order, to show
    that the stored table converges to the one-pass result whatever the
    order.
    """
    base = new_run_path(spark, "monthly_bars_upsert")
    raw = read_table(spark, data_dir, "daily_bars")
    table = None
    for batch in reversed(split_by_received(raw, n_batches)):
        table = merge_monthly_batch(batch, f"{base}/bars", f"{base}/months")
    return table


# --------------------------------------------------------------------------- single monthly measures

def _monthly_measure(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return resample_monthly(spark, data_dir).select(*INST, "period", *cols)


def period_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each instrument month's first non-missing open."""
    return _monthly_measure(spark, data_dir, "open")


def period_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each instrument month's highest high."""
    return _monthly_measure(spark, data_dir, "high")


def period_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each instrument month's lowest low."""
    return _monthly_measure(spark, data_dir, "low")


def period_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each instrument month's last non-missing close."""
    return _monthly_measure(spark, data_dir, "close")


def period_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each instrument month's unweighted mean close and mean volume."""
    return _monthly_measure(spark, data_dir, "avg_close", "avg_volume")


# --------------------------------------------------------------------------- calendar labels of bars

def _bar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.bars(spark, data_dir).select(*INST, "trade_date")


def month_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each curated bar's calendar month (its first day)."""
    return _bar_days(spark, data_dir).withColumn("period", F.trunc("trade_date", "month"))


def month_end_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each curated bar's calendar month end, the label of its monthly bucket."""
    return _bar_days(spark, data_dir).withColumn("period_end", F.last_day("trade_date"))


def period_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each curated bar's month as ``yyyy-MM`` text."""
    return _bar_days(spark, data_dir).withColumn("label", F.date_format("trade_date", "yyyy-MM"))
