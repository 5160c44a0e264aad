"""Calendar resampling of daily bars: months, quarters or years.

``aggregate_bars`` is one ``groupBy`` whose partial aggregates run map-side,
so the shuffle carries at most one row per instrument, period and input
task.  ``fill_periods`` then walks each instrument's periods with one window
and inserts the empty periods between two bars by generating them from the
gap itself (``lead`` + ``sequence``), so no calendar table or extra join is
needed, and computes the period-over-period return in the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comove.functions.exprs import pct_change, range_pct

INSTRUMENT = ("exchange_code", "symbol")
MEASURES = ["open", "high", "low", "close", "avg_close", "avg_volume"]
_UNIT_MONTHS = {"month": 1, "quarter": 3, "year": 12}


def period_start(date_col: str, unit: str = "month"):
    return F.trunc(F.col(date_col), unit)


def aggregate_bars(
    bars: DataFrame,
    keys: Sequence[str] = INSTRUMENT,
    unit: str = "month",
    date_col: str = "trade_date",
    totals: Sequence[str] = (),
) -> DataFrame:
    """Per key and calendar period: OHLC, mean close, mean volume, bar count.

    ``totals`` names columns whose sums are added as ``total_<name>``.

    open is the earliest non-NULL open and close the latest non-NULL close:
    masking the ordering column makes ``min_by``/``max_by`` skip missing
    values instead of returning the earliest row's NULL.  Periods without bars
    are not produced here (see ``fill_periods``).
    """
    d = F.col(date_col)
    return bars.groupBy(*keys, period_start(date_col, unit).alias("period")).agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), d)).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), d)).alias("close"),
        F.avg("close").alias("avg_close"),
        F.avg("volume").cast("double").alias("avg_volume"),
        F.count(F.lit(1)).alias("n_days"),
        *[F.sum(c).alias(f"total_{c}") for c in totals],
    )


def fill_periods(
    periods: DataFrame,
    keys: Sequence[str] = INSTRUMENT,
    unit: str = "month",
    with_return: bool = True,
) -> DataFrame:
    """Insert empty periods between a key's first and last, add returns.

    Empty periods carry NULL measures and ``n_days`` 0.  ``return_pct``
    compares a period's close with the previous *calendar* period's close, so
    the period after an empty one has a NULL return (values are not filled).
    ``period_end`` is the last calendar day of the period.
    """
    step = _UNIT_MONTHS[unit]
    w = Window.partitionBy(*keys).orderBy("period")
    prev_close = F.lag("close").over(w)
    ret = F.when(F.lag("period").over(w) == F.add_months("period", -step), pct_change("close", prev_close))
    walked = periods.select(
        *keys, "period", *MEASURES, "n_days",
        F.lead("period").over(w).alias("_next"),
        *([ret.alias("return_pct")] if with_return else []),
    )
    nxt = F.col("_next")
    gap = F.when(
        nxt > F.add_months("period", step),
        F.sequence(F.add_months("period", step), F.add_months(nxt, -step),
                   F.expr(f"make_ym_interval(0, {step})")),
    ).otherwise(F.array().cast("array<date>"))

    value_cols = MEASURES + ["n_days"] + (["return_pct"] if with_return else [])
    here = F.struct(*[F.col(c).alias(c) for c in ["period", *value_cols]])
    empty_fields = [F.lit(None).cast("double").alias(c) for c in MEASURES]
    empty_fields.append(F.lit(0).cast("bigint").alias("n_days"))
    if with_return:
        empty_fields.append(F.lit(None).cast("double").alias("return_pct"))

    rows = F.concat(F.array(here), F.transform(gap, lambda m: F.struct(m.alias("period"), *empty_fields)))
    out = walked.select(*keys, F.inline(rows))
    return out.select(
        *keys, "period",
        F.date_sub(F.add_months("period", step), 1).alias("period_end"),
        *value_cols,
    )


def resample(
    bars: DataFrame,
    keys: Sequence[str] = INSTRUMENT,
    unit: str = "month",
    with_return: bool = False,
) -> DataFrame:
    """Curated bars rolled up to calendar periods, empty periods included."""
    return fill_periods(aggregate_bars(bars, keys, unit), keys, unit, with_return)


def with_range_pct(df: DataFrame) -> DataFrame:
    return df.withColumn("range_pct", range_pct("high", "low"))


def forward_filled_return(bar_periods: DataFrame, keys: Sequence[str], step: int = 1) -> DataFrame:
    """Return on forward-filled closes: a NULL close repeats the last known one.

    Rows must be gap-filled (one per calendar period).  Adds ``return_pct_pad``.
    """
    w = Window.partitionBy(*keys).orderBy("period")
    filled = F.last("close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    df = bar_periods.withColumn("_close_filled", filled)
    prev = F.lag("_close_filled").over(w)
    return df.withColumn("return_pct_pad", pct_change("_close_filled", prev)).drop("_close_filled")
