"""What indicators said at the time: backtests on published values, and regional indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comove.operators import curate
from comove.operators import features as feat
from comove.operators.resample import resample
from comove.plans import inputs
from comove.plans.features import HEADLINE_PAIR, single_pairing
from comove.sources.tables import read_table

_MONTHLY = "make_ym_interval(0, 1)"


# --------------------------------------------------------------------------- backtest

def known_changes(releases: DataFrame, last_month) -> DataFrame:
    """(series_id, month, earlier_period, rose): how the newest two values known before a month compare.

    ``releases`` are distinct releases (``curate.reading_releases``).  A value
    is known in the months that start after its release, until a later release
    for the same period replaces it; a missing value makes the period unknown.
    Months up to ``last_month`` are returned in which two periods are known.

    A period stops mattering once two later periods are known for good.  Each
    is expanded only to the months before that, usually one or two, so the work
    grows with the number of releases and not with its square.
    """
    versions = (releases.withColumn("_from", F.add_months(F.trunc("released_at", "month"), 1))
                .groupBy("series_id", "period", "_from")
                .agg(F.max(F.struct("released_at", "obs_date", "value")).alias("_v"))
                .select("series_id", "period", "_from", F.col("_v.value").alias("value")))
    in_time = Window.partitionBy("series_id", "period").orderBy("_from")
    versions = versions.withColumn("_until", F.lead("_from").over(in_time))

    # The month from which a period stays known: after its last missing value, if any value follows.
    settled = (versions.groupBy("series_id", "period")
               .agg(F.max(F.when(F.col("value").isNull(), F.col("_from"))).alias("_gap"),
                    F.collect_list(F.when(F.col("value").isNotNull(), F.col("_from"))).alias("_known"))
               .select("series_id", "period", F.array_min(F.filter(
                   "_known", lambda m: F.col("_gap").isNull() | (m > F.col("_gap")))).alias("_settled")))
    later = Window.partitionBy("series_id").orderBy("period").rowsBetween(1, Window.unboundedFollowing)
    settled = settled.withColumn("_one", F.min("_settled").over(later))
    both = F.when(F.col("_settled").isNotNull() & F.col("_one").isNotNull(), F.greatest("_settled", "_one"))
    settled = settled.withColumn("_two", F.min(both).over(later)).select("series_id", "period", "_two")

    # least() skips nulls: an open end leaves the other bounds.
    end = F.least(F.add_months("_until", -1), F.add_months("_two", -1), F.trunc(F.lit(last_month), "month"))
    months = (versions.where("value is not null").join(settled, ["series_id", "period"])
              .withColumn("_end", end).where("_from <= _end")
              .select("series_id", "period", "value", F.explode(F.sequence("_from", "_end", F.expr(_MONTHLY))).alias("month")))
    newest = F.slice(F.sort_array(F.collect_list(F.struct("period", "value")), asc=False), 1, 2)
    return (months.groupBy("series_id", "month").agg(newest.alias("_n")).where(F.size("_n") == 2)
            .select("series_id", "month", F.col("_n")[1]["period"].alias("earlier_period"),
                    (F.col("_n")[0]["value"] > F.col("_n")[1]["value"]).alias("rose")))


def backtest(pairings: DataFrame, changes: DataFrame, months: DataFrame) -> DataFrame:
    """Compound returns of always holding, and of holding in months before which the indicator rose.

    ``months`` are the instruments' monthly returns.  A pairing is expanded to
    its months before it meets them, so that an instrument or series that many
    pairings share is spread over its months.
    """
    returns = months.where("return_pct is not null").select(
        "exchange_code", F.col("symbol").alias("_symbol_key"), F.col("period").alias("month"), "return_pct")
    span = returns.groupBy("exchange_code", "_symbol_key").agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
    first = F.greatest("_lo", F.trunc(F.date_add(F.add_months("cutoff", 1), -1), "month"))
    tested = (feat.pairing_cutoffs(pairings).join(span, ["exchange_code", "_symbol_key"])
              .withColumn("_lo", first).where("_lo <= _hi").repartition("pair_id")
              .select("pair_id", "series_id", "exchange_code", "_symbol_key", "cutoff",
                      F.explode(F.sequence("_lo", "_hi", F.expr(_MONTHLY))).alias("month"))
              .join(returns, ["exchange_code", "_symbol_key", "month"])
              .join(changes, ["series_id", "month"])
              .where("month >= cutoff and earlier_period >= cutoff"))
    growth = 1 + F.col("return_pct") / 100
    return tested.groupBy("pair_id").agg(
        F.count("*").alias("n_months"), F.count_if("rose").alias("n_held"),
        ((F.coalesce(F.product(F.when(F.col("rose"), growth)), F.lit(1.0)) - 1) * 100).alias("strategy_return_pct"),
        ((F.product(growth) - 1) * 100).alias("buy_hold_return_pct"))


def indicator_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether holding an instrument only after its indicator rose would have beaten always holding it.

    A month's decision uses only values published before the month began.
    """
    last = inputs.raw(spark, data_dir, "daily_bars").agg(F.max("trade_date")).first()[0]
    changes = known_changes(curate.reading_releases(inputs.raw(spark, data_dir, "indicator_readings")), last)
    months = resample(inputs.bars(spark, data_dir), with_return=True)
    return backtest(inputs.pairings(spark, data_dir), changes, months)


# --------------------------------------------------------------------------- regional indices

def regional_composite(series: DataFrame, readings: DataFrame, since=feat.DEFAULT_CUTOFF) -> DataFrame:
    """(region, period, n_series, composite): the mean score of a region's series in each month.

    A score is a value's distance from its series' mean in sample deviations,
    so the scale of a series does not matter.  Constant series have no scores.
    """
    known = readings.where((F.col("period") >= F.lit(since)) & F.col("value").isNotNull()).select("series_id", "period", "value")
    moments = known.groupBy("series_id").agg(
        F.avg("value").alias("_mean"), F.stddev_samp("value").alias("_deviation"),
        F.min("value").alias("_least"), F.max("value").alias("_most")).where("_least < _most")
    score = (F.col("value") - F.col("_mean")) / F.col("_deviation")
    return (known.join(moments, "series_id").join(series.select("series_id", "region").distinct(), "series_id")
            .groupBy("region", "period").agg(F.count("*").alias("n_series"), F.avg(score).alias("composite")))


def regional_indicator_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One index per region from all its surveys, beside the main market index and their rolling correlation."""
    market = single_pairing(spark, **HEADLINE_PAIR)
    bars = curate.curate_bars(inputs.raw(spark, data_dir, "daily_bars").where(
        (F.col("exchange_code") == HEADLINE_PAIR["exchange_code"])
        & (F.upper(F.trim("symbol")) == HEADLINE_PAIR["symbol"]) & (F.col("trade_date") >= F.lit(HEADLINE_PAIR["cutoff"]))))
    months = feat.bar_months_from_cutoffs(bars, feat.pairing_cutoffs(market), mid_month_cutoffs=False)
    composite = regional_composite(read_table(spark, data_dir, "indicator_series"), inputs.readings(spark, data_dir))
    rows = composite.join(months.select("period", "close", "return_pct"), "period")
    return rows.select("region", "period", "n_series", "composite", "close", "return_pct",
                       feat.rolling_corr("composite", "close", keys=["region"]).alias("rolling_corr"))
