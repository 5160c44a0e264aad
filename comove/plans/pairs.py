"""Per-pairing analyses over the aligned rows and the finished feature table.

Every job reads the input tables from ``data_dir``, builds what it needs
lazily and returns one DataFrame.  Windows are partitioned by ``pair_id``
(a pairing has at most one row per month, so no partition is large) and the
per-series rankings use a top-k window that Spark limits map-side.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comove.functions.exprs import fixed_text, grouped_text, pct_change, period_label
from comove.operators import curate
from comove.operators import features as feat
from comove.operators import series as ser
from comove.operators import stats
from comove.plans import inputs
from comove.plans.features import features

VALUE_COLS = feat.FEATURE_VALUES


def _by_pair() -> Window:
    return Window.partitionBy("pair_id").orderBy("period")


def aligned(spark: SparkSession, data_dir: str, with_pad_return: bool = False) -> DataFrame:
    return feat.align(inputs.pairings(spark, data_dir), inputs.readings(spark, data_dir),
                      inputs.bars(spark, data_dir), with_pad_return=with_pad_return)


# --------------------------------------------------------------------------- alignment and features

def align_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pairing's indicator months joined with the same months' bars (unrounded)."""
    return aligned(spark, data_dir).select("pair_id", "period", *feat.ALIGNED_VALUES)


def series_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of indicator and close over each pairing's joined months."""
    return stats.moments(aligned(spark, data_dir), ["pair_id"], {"indicator": "indicator", "close": "close"})


def zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator and close standardised against each pairing's whole joined history."""
    return aligned(spark, data_dir).select(
        "pair_id", "period",
        feat.zscore("indicator").alias("indicator_z"), feat.zscore("close").alias("close_z"))


def indicator_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator percent change against the previous joined row."""
    return aligned(spark, data_dir).select(
        "pair_id", "period", feat.lag_pct_change("indicator").alias("indicator_pct_change"))


def pct_change_pad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent changes on forward-filled values: close before the join, indicator after."""
    rows = aligned(spark, data_dir, with_pad_return=True)
    filled = F.last("indicator", ignorenulls=True).over(_by_pair().rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("_ind", filled)
    return rows.select(
        "pair_id", "period", "return_pct_pad",
        pct_change("_ind", F.lag("_ind").over(_by_pair())).alias("indicator_pct_change_pad"))


def rolling_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 12-row correlation of indicator level and close (unrounded)."""
    return aligned(spark, data_dir).select(
        "pair_id", "period", feat.rolling_corr("indicator", "close").alias("rolling_corr"))


DEFAULT_CORR_WINDOWS = ((6, 3), (12, 6), (24, 12), (36, 18))


def rolling_corr_windows(spark: SparkSession, data_dir: str,
                         windows: Sequence[tuple[int, int]] = DEFAULT_CORR_WINDOWS) -> DataFrame:
    """Rolling correlation for several (window, minimum pairs) at once.

    All frames share one partitioning and ordering, so Spark computes them
    in one sorted pass; the rows are then turned long.
    """
    rows = aligned(spark, data_dir)
    cols = [feat.rolling_corr("indicator", "close", w, m).alias(f"_c{w}_{m}") for w, m in windows]
    wide = rows.select("pair_id", "period", *cols)
    structs = [F.struct(F.lit(w).alias("window"), F.lit(m).alias("min_pairs"),
                        F.col(f"_c{w}_{m}").alias("rolling_corr")) for w, m in windows]
    return wide.select("pair_id", "period", F.inline(F.array(*structs)))


def stable_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature rows with every value rounded once, at the end."""
    return features(spark, data_dir)


# --------------------------------------------------------------------------- profiles of the feature table

def null_counts(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Missing values per feature column and pairing, optionally from a month on."""
    rows = ser.period_range(features(spark, data_dir), since, None)
    counts = rows.groupBy("pair_id").agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in VALUE_COLS])
    return counts.unpivot(["pair_id"], VALUE_COLS, "column", "n_null")


def _shape(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.array(*[F.lit(c) for c in df.columns]).alias("column_names"))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and names of the raw inputs and the feature table."""
    parts = [_shape(inputs.raw(spark, data_dir, t), t) for t in ("daily_bars", "indicator_readings", "pairings")]
    parts.append(_shape(features(spark, data_dir), "features"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def period_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months available per pairing, with the first and last, for range pickers."""
    return features(spark, data_dir).groupBy("pair_id").agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period"),
        F.count(F.lit(1)).alias("n_periods"),
        # A pairing has at most one row per calendar month, so the list is small.
        F.sort_array(F.collect_list(period_label("period"))).alias("periods"))


# --------------------------------------------------------------------------- latest rows and previews

def latest_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest minus previous value of the indicator and of its percent change."""
    rows = ser.latest_delta(features(spark, data_dir),
                            {"indicator": "indicator_delta", "indicator_pct_change": "pct_change_delta"})
    return rows.select("pair_id", "period", "indicator_delta", "pct_change_delta")


def head_n(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The earliest ``n`` feature rows of each pairing."""
    return ser.head_n(features(spark, data_dir), n)


def tail_n(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The latest ``n`` feature rows of each pairing, rank 1 the oldest of them."""
    return ser.tail_n(features(spark, data_dir), n)


def nth_latest(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """The ``n``-th latest feature row of each pairing (1 = latest)."""
    return ser.nth_latest(features(spark, data_dir), n)


def recent_rows(spark: SparkSession, data_dir: str, n: int = 20, start=None, end=None) -> DataFrame:
    """The latest ``n`` rows per pairing within the optional global range."""
    return ser.tail_n(ser.period_range(features(spark, data_dir), start, end), n)


def filter_period_range(spark: SparkSession, data_dir: str, start=_dt.date(1990, 1, 1),
                        end=_dt.date(1999, 12, 1)) -> DataFrame:
    """Feature rows within a month range, both ends included, values unchanged."""
    return ser.period_range(features(spark, data_dir), start, end)


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table in long form: one row per pairing, month and measure."""
    return ser.to_long(features(spark, data_dir), ["pair_id", "period"], VALUE_COLS)


def zscore_view(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return ser.period_range(features(spark, data_dir), start, end).select(
        "pair_id", "period", "indicator_z", "close_z")


def correlation_view(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return ser.period_range(features(spark, data_dir), start, end).select(
        "pair_id", "period", "rolling_corr")


def change_view(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return ser.period_range(features(spark, data_dir), start, end).select(
        "pair_id", "period", "return_pct", "indicator_pct_change")


# --------------------------------------------------------------------------- display text

def _texts() -> dict[str, object]:
    return {
        "indicator_text": fixed_text("indicator", 1),
        "close_text": grouped_text("close", 0),
        "corr_text": fixed_text("rolling_corr", 2),
        "return_text": fixed_text("return_pct", 1, "%"),
        "pct_change_text": fixed_text("indicator_pct_change", 1, "%"),
    }


def format_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature values as display text (fixed decimals, separators, suffixes)."""
    return features(spark, data_dir).select(
        "pair_id", "period", *[c.alias(n) for n, c in _texts().items()])


def kpi_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of each pairing's latest month, as numbers and text."""
    return headline_figures(features(spark, data_dir))


def headline_figures(table: DataFrame) -> DataFrame:
    """Headline figures from a finished feature table."""
    latest = ser.latest_delta(table,
                              {"indicator": "indicator_delta", "indicator_pct_change": "pct_change_delta"})
    t = _texts()
    return latest.select(
        "pair_id", "period", "indicator", "indicator_delta", "close", "return_pct", "rolling_corr",
        "indicator_pct_change", "pct_change_delta",
        t["indicator_text"].alias("indicator_text"),
        fixed_text("indicator_delta", 1, " vs last month").alias("delta_text"),
        t["close_text"].alias("close_text"),
        fixed_text("return_pct", 1, "% this month").alias("return_text"),
        t["corr_text"].alias("corr_text"),
        t["pct_change_text"].alias("pct_change_text"),
        fixed_text("pct_change_delta", 1, " vs last month").alias("pct_delta_text"),
    )


# --------------------------------------------------------------------------- correlation analyses

def _latest_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = ser.nth_latest(features(spark, data_dir), 1)
    return latest.where(F.col("rolling_corr").isNotNull())


def pair_correlation_ranking(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per series, the ``k`` pairings with the highest latest rolling correlation."""
    w = Window.partitionBy("series_id").orderBy(F.desc("rolling_corr"), F.asc("pair_id"))
    ranked = _latest_corr(spark, data_dir).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "series_id", "rank", "pair_id", "exchange_code", "symbol", "period", "rolling_corr")


def approx_corr_quantiles(spark: SparkSession, data_dir: str, qs=(0.25, 0.5, 0.75)) -> DataFrame:
    """Approximate quartiles of the latest rolling correlation across each series' pairings."""
    q = stats.approx_quantiles(_latest_corr(spark, data_dir), ["series_id"], "rolling_corr", qs)
    return q.withColumnRenamed("n_values", "n_pairings")


def full_history_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One correlation per pairing over its whole history, of levels and of changes."""
    return features(spark, data_dir).groupBy("pair_id").agg(
        stats.pair_count("indicator", "close").alias("n_level_pairs"),
        stats.pearson("indicator", "close").alias("corr_levels"),
        stats.pair_count("indicator_pct_change", "return_pct").alias("n_change_pairs"),
        stats.pearson("indicator_pct_change", "return_pct").alias("corr_changes"))


def lead_lag_correlation(spark: SparkSession, data_dir: str, lags: Sequence[int] = range(-6, 7)) -> DataFrame:
    """Correlation of indicator change at row t with market return at row t + lag.

    All shifted returns are computed in one window pass; the aggregate then
    reuses the ``pair_id`` partitioning, so the job has a single shuffle.
    """
    rows = features(spark, data_dir)

    def shifted(k: int):
        if k > 0:
            return F.lead("return_pct", k).over(_by_pair())
        if k < 0:
            return F.lag("return_pct", -k).over(_by_pair())
        return F.col("return_pct")

    pairs = F.array(*[F.struct(F.lit(k).cast("int").alias("lag"),
                               F.col("indicator_pct_change").alias("x"), shifted(k).alias("y")) for k in lags])
    long = rows.select("pair_id", "indicator_pct_change", "return_pct", "period", pairs.alias("_p")) \
        .select("pair_id", F.inline("_p"))
    return long.groupBy("pair_id", "lag").agg(
        stats.pair_count("x", "y").alias("n_pairs"), stats.pearson("x", "y").alias("corr"))


def zscore_extremes(spark: SparkSession, data_dir: str, threshold: float = 2.0) -> DataFrame:
    """Months where the indicator or the close is at least ``threshold`` deviations out."""
    t = F.lit(float(threshold))
    ind = F.coalesce(F.abs("indicator_z") >= t, F.lit(False))
    cls = F.coalesce(F.abs("close_z") >= t, F.lit(False))
    return features(spark, data_dir).select(
        "pair_id", "period", "indicator_z", "close_z",
        ind.alias("indicator_extreme"), cls.alias("close_extreme"),
    ).where(F.col("indicator_extreme") | F.col("close_extreme"))


def correlation_regime_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months where the rolling correlation changes sign against its previous known value."""
    known = features(spark, data_dir).where(
        F.col("rolling_corr").isNotNull() & (F.col("rolling_corr") != 0)).select("pair_id", "period", "rolling_corr")
    prev = known.select("*", F.lag("period").over(_by_pair()).alias("prev_period"),
                        F.lag("rolling_corr").over(_by_pair()).alias("prev_corr"))
    flip = F.signum("rolling_corr") != F.signum("prev_corr")
    return prev.where(F.col("prev_corr").isNotNull() & flip).select(
        "pair_id", "period", "rolling_corr", "prev_period", "prev_corr",
        F.when(F.col("rolling_corr") < 0, "to_negative").otherwise("to_positive").alias("direction"))


def return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of market return on indicator percent change, per pairing."""
    fit = stats.least_squares("indicator_pct_change", "return_pct", min_obs=12)
    return features(spark, data_dir).groupBy("pair_id").agg(
        stats.pair_count("indicator_pct_change", "return_pct").alias("n"),
        fit["slope"].alias("slope"), fit["intercept"].alias("intercept"), fit["r2"].alias("r2"))


def rolling_beta(spark: SparkSession, data_dir: str, window: int = 12, min_pairs: int = 6) -> DataFrame:
    """Trailing sensitivity of market return to indicator percent change."""
    frame = _by_pair().rowsBetween(-(window - 1), 0)
    xm, ym = stats.masked("indicator_pct_change", "return_pct")
    n = F.count(xm).over(frame)
    beta = F.try_divide(F.covar_samp(ym, xm).over(frame), F.var_samp(xm).over(frame))
    return features(spark, data_dir).select(
        "pair_id", "period", n.alias("n_pairs"), F.when(n >= min_pairs, beta).alias("beta"))


DEFAULT_SHARE_WINDOWS = ((12, 6), (24, 12), (36, 18))


def explained_shares(table: DataFrame, windows: Sequence[tuple[int, int]] = DEFAULT_SHARE_WINDOWS) -> DataFrame:
    """Per feature row and (rows, minimum pairs): how much of the returns' variance the indicator explains."""
    structs = []
    for window, least in windows:
        n = stats.pair_count("indicator_pct_change", "return_pct").over(_by_pair().rowsBetween(-(window - 1), 0))
        r = feat.rolling_corr("indicator_pct_change", "return_pct", window, least)
        structs.append(F.struct(F.lit(window).alias("window"), n.alias("n_pairs"),
                                F.when(r.isNotNull(), F.least(r * r, F.lit(1.0))).alias("explained_share")))
    return table.select("pair_id", "period", F.array(*structs).alias("_w")).select("pair_id", "period", F.inline("_w"))


def pair_return_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of the variance of market returns that the indicator's change explains, over rolling windows."""
    return explained_shares(features(spark, data_dir))


# --------------------------------------------------------------------------- publication events

EVENT_DAYS = range(-5, 6)


def publication_events(releases: DataFrame) -> DataFrame:
    """(series_id, period, release_date, direction): how each month's first published value compares
    with that of the month before; months where either is missing have no row."""
    first = releases.groupBy("series_id", "period").agg(F.min(F.struct("released_at", "obs_date", "value")).alias("_f"))
    w = Window.partitionBy("series_id").orderBy("period")
    before = F.when(F.lag("period").over(w) == F.add_months("period", -1), F.lag("_f.value").over(w))
    change = F.col("_f.value") - before
    return first.select("series_id", "period", F.col("_f.released_at").cast("date").alias("release_date"),
                        F.when(change > 0, "up").when(change < 0, "down").when(change == 0, "same").alias("direction")
                        ).where("direction is not null")


def release_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean returns on the trading days around the publication of the paired indicator, by its direction.

    Every bar carries the returns of the days around it, so an event needs
    only the bar of its day 0: the first trading day within a week of the release.
    """
    events = publication_events(curate.reading_releases(inputs.raw(spark, data_dir, "indicator_readings")))
    pairings = feat.pairing_cutoffs(inputs.pairings(spark, data_dir)).select(
        "pair_id", "series_id", "exchange_code", F.col("_symbol_key").alias("symbol"), "cutoff")
    w = Window.partitionBy("exchange_code", "symbol").orderBy("trade_date")
    around = F.array(*[F.lag("_return", -day).over(w) for day in EVENT_DAYS])
    days = (inputs.bars(spark, data_dir).where("close is not null")
            .join(pairings.select("exchange_code", "symbol").distinct(), ["exchange_code", "symbol"], "left_semi")
            .withColumn("_return", pct_change("close", F.lag("close").over(w)))
            .select("exchange_code", "symbol", "trade_date", around.alias("_around")))
    nearby = F.explode(F.sequence("release_date", F.date_add("release_date", 6))).alias("trade_date")
    at_day_0 = (pairings.join(events, "series_id").where("period >= cutoff")
                .select("pair_id", "exchange_code", "symbol", "period", "direction", nearby)
                .join(days, ["exchange_code", "symbol", "trade_date"])
                .groupBy("pair_id", "period", "direction").agg(F.min_by("_around", "trade_date").alias("_around")))
    returns = at_day_0.select("pair_id", "direction", F.posexplode("_around").alias("_at", "_return"))
    return (returns.where("_return is not null").groupBy("pair_id", "direction", "_at")
            .agg(F.count("*").alias("n_events"), F.avg("_return").alias("mean_return_pct"))
            .select("pair_id", "direction", (F.col("_at") + EVENT_DAYS[0]).cast("int").alias("day"),
                    "n_events", "mean_return_pct"))


# --------------------------------------------------------------------------- slumps

def slumps(table: DataFrame, depth: float = 0.2) -> DataFrame:
    """Every fall of the close by at least ``depth`` from a peak, up to its recovery, with the indicator's low.

    A row at or above all earlier closes starts a new stretch, so a stretch is
    a peak and the slump after it, and the next one starts with the recovery.
    """
    w = Window.partitionBy("pair_id").orderBy("period")
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    rows = (table.where("close > 0").withColumn("_record", F.col("close") == F.max("close").over(so_far))
            .withColumn("_stretch", F.count_if("_record").over(so_far)))
    low = F.min(F.struct("close", "period", "indicator"))
    stretches = rows.groupBy("pair_id", "_stretch").agg(
        F.min(F.struct("period", "close", "indicator")).alias("_peak"), low.alias("_trough"),
        F.min(F.when(F.col("indicator").isNotNull(), F.struct("indicator", "period"))).alias("_low"))
    following = Window.partitionBy("pair_id").orderBy("_stretch")
    share = F.col("_trough.close") / F.col("_peak.close")
    return stretches.withColumn("recovery_period", F.lead("_peak.period").over(following)).where(share <= 1 - depth).select(
        "pair_id", F.col("_peak.period").alias("peak_period"), F.col("_trough.period").alias("trough_period"),
        "recovery_period", ((share - 1) * 100).alias("depth_pct"), F.col("_low.period").alias("indicator_low_period"),
        (F.col("_trough.indicator") - F.col("_peak.indicator")).alias("indicator_change"))


def market_slumps_with_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market slumps of at least 20% per pairing, and when the indicator bottomed."""
    return slumps(features(spark, data_dir))


# --------------------------------------------------------------------------- coverage and validation

def pair_coverage_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pairing: months on each side from the cutoff and how many survive the join.

    Reading and bar month counts are computed once per distinct (series,
    cutoff) and (instrument, cutoff), never by expanding a shared series or
    instrument for every pairing that uses it.
    """
    pairings = inputs.pairings(spark, data_dir)
    readings = inputs.readings(spark, data_dir)
    bars = inputs.bars(spark, data_dir)
    per_pair = feat.pair_months_span(pairings, bars)
    series_cuts = per_pair.select("series_id", "cutoff").distinct()
    reading_months = (series_cuts.join(readings.select("series_id", "period"), "series_id")
                      .where(F.col("period") >= F.col("cutoff"))
                      .groupBy("series_id", "cutoff").agg(F.count(F.lit(1)).alias("n_reading_months")))
    joined = feat.align(pairings, readings, bars).groupBy("pair_id").agg(
        F.count(F.lit(1)).alias("n_joined"), F.min("period").alias("first_joined"),
        F.max("period").alias("last_joined"))
    out = (per_pair.join(reading_months, ["series_id", "cutoff"], "left")
           .join(joined, "pair_id", "left"))
    z = F.lit(0).cast("bigint")
    nr, nb, nj = (F.coalesce(F.col(c), z) for c in ("n_reading_months", "n_bar_months", "n_joined"))
    return out.select("pair_id", nr.alias("n_reading_months"), nb.alias("n_bar_months"), nj.alias("n_joined"),
                      (nr - nj).alias("n_readings_only"), (nb - nj).alias("n_bars_only"),
                      "first_joined", "last_joined")


def pairing_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairings that name an unknown series or instrument, or never join a month."""
    pairings = inputs.pairings(spark, data_dir)
    series = inputs.raw(spark, data_dir, "indicator_series").select("series_id")
    instruments = inputs.raw(spark, data_dir, "instruments").select(
        "exchange_code", F.upper(F.trim("symbol")).alias("_sym"))
    p = pairings.select("pair_id", "series_id", "exchange_code", F.upper(F.trim("symbol")).alias("_sym"))
    unknown_series = p.join(series, "series_id", "left_anti").select("pair_id", F.lit("unknown_series").alias("check_name"))
    unknown_inst = p.join(instruments, ["exchange_code", "_sym"], "left_anti").select(
        "pair_id", F.lit("unknown_instrument").alias("check_name"))
    joined = feat.align(pairings, inputs.readings(spark, data_dir), inputs.bars(spark, data_dir)).select("pair_id").distinct()
    never = p.join(joined, "pair_id", "left_anti").select("pair_id", F.lit("no_joined_month").alias("check_name"))
    return unknown_series.unionByName(unknown_inst).unionByName(never)
