"""Alignment of indicator readings with monthly bars, and the derived features.

For every pairing of an indicator series with an instrument:

1. monthly bars are built from the instrument's bars on or after the
   pairing's cutoff (empty months included), with the monthly return and
   price range computed *before* the join;
2. the series' readings from the cutoff on are inner-joined on the month;
3. over the pairing's joined rows only: z-scores against the whole joined
   history, the indicator's percent change against the previous joined row,
   and the trailing rolling correlation of the two levels;
4. every value is rounded once, at the end.

Scale notes.  Monthly aggregates are computed once per instrument, whatever
the number of pairings, and only re-derived per distinct (instrument, cutoff).
A pairing is expanded to its months *before* it meets the bars, so the join
key is (instrument, cutoff, month): an instrument or series shared by a large
share of pairings is spread over all its months instead of one join key.
All per-pairing windows share one partitioning (``pair_id``), so z-scores,
percent change and correlation cost one shuffle and one sort.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comove.functions.exprs import normalize_symbol, pct_change, range_pct, stable_round
from comove.operators.resample import aggregate_bars, fill_periods, forward_filled_return

DEFAULT_CUTOFF = _dt.date(1978, 1, 1)
PAIR = "pair_id"
PAIR_COLS = ["pair_id", "series_id", "exchange_code", "symbol"]
BAR_FEATURES = ["open", "high", "low", "close", "avg_close", "avg_volume", "return_pct", "range_pct"]
FEATURE_VALUES = ["indicator", *BAR_FEATURES, "indicator_z", "close_z", "indicator_pct_change", "rolling_corr"]
FEATURE_COLUMNS = [*PAIR_COLS, "period", *FEATURE_VALUES]
ALIGNED_VALUES = ["indicator", *BAR_FEATURES]
# Rolling correlation window (rows) and the complete pairs it needs.
CORR_WINDOW = 12
CORR_MIN_PAIRS = 6

_INST_CUT = ["exchange_code", "_symbol_key", "cutoff"]


def pairing_cutoffs(pairings: DataFrame, default_cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Pairings with their effective cutoff and a normalised symbol key."""
    return pairings.select(
        *PAIR_COLS,
        normalize_symbol("symbol").alias("_symbol_key"),
        F.coalesce(F.col("since_date"), F.lit(default_cutoff)).alias("cutoff"),
    )


def bar_months_from_cutoffs(
    curated_bars: DataFrame,
    inst_cutoffs: DataFrame,
    mid_month_cutoffs: bool | None = None,
) -> DataFrame:
    """Monthly bars per (instrument, cutoff), built from bars on or after the cutoff.

    ``inst_cutoffs`` has columns exchange_code, _symbol_key, cutoff.  Months
    whose first day is on or after the cutoff are taken from the one
    per-instrument monthly aggregate; only a cutoff inside a month needs that
    month re-aggregated from its daily bars.  Pass ``mid_month_cutoffs=False``
    when the caller knows every cutoff is a month start; ``None`` checks.
    Result: gap-filled months with return_pct and range_pct.
    """
    bars = curated_bars.withColumnRenamed("symbol", "_symbol_key")
    inst = ["exchange_code", "_symbol_key"]
    cuts = inst_cutoffs.select(*_INST_CUT).distinct()
    # The filter reaches the raw bars, so instruments without a pairing are dropped before curation.
    bars = bars.join(cuts.select(*inst).distinct(), inst, "left_semi")
    monthly = aggregate_bars(bars, inst)
    whole = monthly.join(cuts, inst).where(F.col("period") >= F.col("cutoff"))
    partial_cuts = cuts.where(F.dayofmonth("cutoff") != 1)
    if mid_month_cutoffs is None:
        mid_month_cutoffs = not partial_cuts.isEmpty()
    if mid_month_cutoffs:
        in_cut_month = bars.join(partial_cuts, inst).where(
            (F.col("trade_date") >= F.col("cutoff"))
            & (F.col("trade_date") <= F.last_day("cutoff"))
        )
        whole = whole.unionByName(aggregate_bars(in_cut_month, [*inst, "cutoff"]))
    filled = fill_periods(whole, _INST_CUT, "month", with_return=True)
    return filled.withColumn("range_pct", range_pct("high", "low"))


def align(
    pairings: DataFrame,
    curated_readings: DataFrame,
    curated_bars: DataFrame,
    default_cutoff=DEFAULT_CUTOFF,
    mid_month_cutoffs: bool | None = None,
    with_pad_return: bool = False,
) -> DataFrame:
    """Joined rows: one per pairing and month present on both sides.

    Columns: pair_id, series_id, exchange_code, symbol, period, indicator and
    the bar measures with return_pct and range_pct (not rounded).  With
    ``with_pad_return`` also ``return_pct_pad``, the return on
    forward-filled monthly closes, computed before the join.
    """
    pairs = pairing_cutoffs(pairings, default_cutoff)
    months = bar_months_from_cutoffs(curated_bars, pairs, mid_month_cutoffs)
    extra_bar_columns = []
    if with_pad_return:
        months = forward_filled_return(months, _INST_CUT)
        extra_bar_columns = ["return_pct_pad"]
    span = months.groupBy(*_INST_CUT).agg(F.min("period").alias("_lo"), F.max("period").alias("_hi"))
    # One row per pairing and candidate month; spread by pairing before the
    # expansion so a heavily shared instrument is not expanded in one task.
    pair_months = (
        pairs.join(span, _INST_CUT)
        .repartition(PAIR)
        .select(*PAIR_COLS, *_INST_CUT,
                F.explode(F.sequence("_lo", "_hi", F.expr("make_ym_interval(0, 1)"))).alias("period"))
    )
    readings = curated_readings.select(
        "series_id", "period", F.col("value").alias("indicator"))
    joined = (
        pair_months.join(months, [*_INST_CUT, "period"])
        .join(readings, ["series_id", "period"])
        .where(F.col("period") >= F.col("cutoff"))
    )
    return joined.select(*PAIR_COLS, "period", *ALIGNED_VALUES, *extra_bar_columns)


def pair_months_span(pairings: DataFrame, curated_bars: DataFrame,
                     default_cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Per pairing: its cutoff and its monthly bar rows from the cutoff (count)."""
    pairs = pairing_cutoffs(pairings, default_cutoff)
    months = bar_months_from_cutoffs(curated_bars, pairs)
    per_inst = months.groupBy(*_INST_CUT).agg(F.count(F.lit(1)).alias("n_bar_months"))
    return pairs.join(per_inst, _INST_CUT, "left")


def _pair_window(keys: Sequence[str] = (PAIR,)) -> Window:
    return Window.partitionBy(*keys).orderBy("period")


def zscore(c: str, keys: Sequence[str] = (PAIR,)) -> Column:
    """``(x - mean) / sample deviation`` over the key's whole history."""
    whole = Window.partitionBy(*keys)
    return F.try_divide(F.col(c) - F.avg(c).over(whole), F.stddev_samp(c).over(whole))


def lag_pct_change(c: str, keys: Sequence[str] = (PAIR,)) -> Column:
    """Percent change against the previous row (rows, not calendar months)."""
    return pct_change(c, F.lag(c).over(_pair_window(keys)))


def rolling_corr(
    x: str, y: str, window: int = CORR_WINDOW, min_pairs: int = CORR_MIN_PAIRS,
    keys: Sequence[str] = (PAIR,),
) -> Column:
    """Trailing Pearson correlation over ``window`` rows with ``min_pairs`` complete pairs.

    A row missing either side still occupies a slot.  Both inputs are masked
    to complete pairs so that covariance and deviations cover the same rows;
    ``covar_samp / (stddev_samp * stddev_samp)`` with ``try_divide`` gives
    NULL on a constant window where ``corr`` would fail under ANSI mode.
    """
    frame = _pair_window(keys).rowsBetween(-(window - 1), 0)
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xm, ym = F.when(both, F.col(x)), F.when(both, F.col(y))
    n = F.count(xm).over(frame)
    r = F.try_divide(F.covar_samp(xm, ym).over(frame),
                     F.stddev_samp(xm).over(frame) * F.stddev_samp(ym).over(frame))
    return F.when(n >= min_pairs, r)


def add_features(aligned: DataFrame, keys: Sequence[str] = (PAIR,)) -> DataFrame:
    """z-scores, indicator percent change and rolling correlation, unrounded."""
    return aligned.select(
        *aligned.columns,
        zscore("indicator", keys).alias("indicator_z"),
        zscore("close", keys).alias("close_z"),
        lag_pct_change("indicator", keys).alias("indicator_pct_change"),
        rolling_corr("indicator", "close", keys=keys).alias("rolling_corr"),
    )


def round_values(df: DataFrame, columns: Sequence[str] = FEATURE_VALUES) -> DataFrame:
    """Round the given value columns as published (see ``stable_round``)."""
    cols = set(columns)
    return df.select(*[stable_round(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def feature_table(
    pairings: DataFrame,
    curated_readings: DataFrame,
    curated_bars: DataFrame,
    default_cutoff=DEFAULT_CUTOFF,
    mid_month_cutoffs: bool | None = None,
) -> DataFrame:
    """The published feature table: key columns, period and 13 rounded values."""
    aligned = align(pairings, curated_readings, curated_bars, default_cutoff, mid_month_cutoffs)
    return round_values(add_features(aligned)).select(*FEATURE_COLUMNS)
