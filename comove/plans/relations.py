"""How strongly markets follow indicators: breaks in the relation, effects over several months, steadied estimates."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comove.operators import stats
from comove.plans.features import features


# --------------------------------------------------------------------------- breaks

MIN_SEGMENT_ROWS, BREAK_PENALTY = 12, 3.0


class _Lines:
    """Squared residuals of the least-squares lines through any stretch of rows."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        x, y = x - x.mean(), y - y.mean()
        sums = [np.append(0.0, np.cumsum(v)) for v in (x, y, x * x, x * y, y * y)]
        self.x, self.y, self.xx, self.xy, self.yy = sums
        # constant_from[j]: the first row from which x is the same up to row j - 1.
        change = np.append(True, x[1:] != x[:-1])
        self.constant_from = np.append(0, np.maximum.accumulate(np.where(change, np.arange(len(x)), 0)))

    def residuals(self, start: np.ndarray, end: int) -> np.ndarray:
        n = end - start
        x, y = self.x[end] - self.x[start], self.y[end] - self.y[start]
        xx = self.xx[end] - self.xx[start] - x * x / n
        xy = self.xy[end] - self.xy[start] - x * y / n
        yy = self.yy[end] - self.yy[start] - y * y / n
        varies = start < self.constant_from[end]
        return np.maximum(yy - np.where(varies, xy * xy / np.where(varies, xx, 1.0), 0.0), 0.0)


def segment_starts(x: np.ndarray, y: np.ndarray) -> list[int]:
    """Where the segments of the cheapest cut begin, by trying the last segment of every beginning.

    A cut costs the squared residuals of its segments' lines and a penalty per
    break.  Of equally cheap cuts the one with the fewest segments is taken.
    """
    n, rows = len(x), MIN_SEGMENT_ROWS
    if n < 2 * rows:
        return [0]
    lines = _Lines(x, y)
    whole = lines.residuals(np.array([0]), n)[0]
    noise = 1e-12 * max(lines.yy[n], 1e-300)
    if whole <= noise:
        return [0]
    penalty = BREAK_PENALTY * math.log(n) * whole / n
    cost, segments, last = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    cost[0] = -penalty
    for end in range(rows, n + 1):
        starts = np.append(0, np.arange(rows, end - rows + 1))
        costs = cost[starts] + penalty + lines.residuals(starts, end)
        cheapest = np.flatnonzero(costs <= costs.min() + noise)
        best = cheapest[np.argmin(segments[starts[cheapest]])]
        cost[end], last[end], segments[end] = costs[best], starts[best], segments[starts[best]] + 1
    found, end = [], n
    while end:
        end = int(last[end])
        found.append(end)
    return found[::-1]


def _line(x: np.ndarray, y: np.ndarray) -> tuple[float | None, float | None]:
    """Slope and correlation, None where a constant side leaves them undefined."""
    if x.min() == x.max():
        return None, None
    x, y, moves = x - x.mean(), y - y.mean(), y.min() != y.max()
    return float(x @ y / (x @ x)), float(x @ y / math.sqrt((x @ x) * (y @ y))) if moves else None


def segments_of(table: DataFrame) -> DataFrame:
    """The stretches of each pairing's rows between which its relation to the indicator changed.

    A pairing has one row per month, so its rows fit into one task.
    """

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("period")
        x, y = rows["indicator_pct_change"].to_numpy(float), rows["return_pct"].to_numpy(float)
        starts = segment_starts(x, y)
        return pd.DataFrame([(rows["pair_id"].iloc[0], i, rows["period"].iloc[a], rows["period"].iloc[b - 1], b - a, *_line(x[a:b], y[a:b]))
                             for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(x)]), 1)],
                            columns=["pair_id", "segment", "first_period", "last_period", "n_rows", "slope", "corr"])

    complete = table.where("return_pct is not null and indicator_pct_change is not null")
    return (complete.select("pair_id", "period", "return_pct", "indicator_pct_change").groupBy("pair_id").applyInPandas(
        cut, "pair_id long, segment int, first_period date, last_period date, n_rows long, slope double, corr double"))


def comovement_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The months in which a pairing's relation between indicator and market changed for good."""
    return segments_of(features(spark, data_dir))


# --------------------------------------------------------------------------- several lags together

def lagged_effects(table: DataFrame, lags: Sequence[int] = range(4), least: int = 12) -> DataFrame:
    """Least-squares fit of returns on the indicator's changes of this and earlier rows at once.

    Spark reduces each pairing to the covariances of its inputs; only these small matrices are solved in Python.
    """
    names, in_order = [f"x{lag}" for lag in lags], Window.partitionBy("pair_id").orderBy("period")
    rows = table.select("pair_id", F.col("return_pct").alias("y"),
                        *[F.lag("indicator_pct_change", lag).over(in_order).alias(x) for lag, x in zip(lags, names)])
    complete = F.lit(True)
    for c in ("y", *names):
        complete = complete & F.col(c).isNotNull()
    values = [F.when(complete, F.col(c)) for c in (*names, "y")]
    sums = rows.groupBy("pair_id").agg(
        F.count_if(complete).alias("n"), F.array(*[F.covar_samp(a, b) for a in values for b in values]).alias("covariances"))

    @F.pandas_udf("coefficients array<double>, r2 double")
    def solve(n: pd.Series, covariances: pd.Series) -> pd.DataFrame:
        found = []
        for count, flat in zip(n, covariances):
            coefficients, r2 = [None] * len(names), None
            if count >= least:
                matrix = np.array(flat, float).reshape(len(names) + 1, -1)
                inputs, effect, total = matrix[:-1, :-1], matrix[:-1, -1], matrix[-1, -1]
                spread = np.sqrt(np.diag(inputs))
                # Correlations have one scale, so their rank tells whether the inputs are independent.
                if (spread > 0).all() and np.linalg.matrix_rank(inputs / np.outer(spread, spread), tol=1e-9) == len(names):
                    solved = np.linalg.solve(inputs / np.outer(spread, spread), effect / spread) / spread
                    coefficients, r2 = solved.tolist(), float(solved @ effect / total) if total > 0 else None
            found.append((coefficients, r2))
        return pd.DataFrame(found, columns=["coefficients", "r2"])

    return (sums.select("pair_id", "n", solve("n", "covariances").alias("_fit"))
            .select("pair_id", "n", "_fit.r2", F.posexplode("_fit.coefficients").alias("_at", "coefficient"))
            .select("pair_id", F.get(F.array(*[F.lit(lag).cast("int") for lag in lags]), F.col("_at")).alias("lag"),
                    "n", "coefficient", "r2"))


def distributed_lag_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long an indicator's change keeps moving the market: effects of four months estimated together."""
    return lagged_effects(features(spark, data_dir))


# --------------------------------------------------------------------------- steadied estimates

def pooled_slopes(table: DataFrame) -> DataFrame:
    """Each pairing's slope of returns on indicator changes, drawn to the mean of its exchange.

    The less certain a slope is, compared with how much the slopes of the
    exchange differ, the further it is drawn.
    """
    x, y = stats.masked("indicator_pct_change", "return_pct")
    slope = stats.least_squares("indicator_pct_change", "return_pct", min_obs=12)["slope"]
    lines = (table.groupBy("pair_id", "exchange_code")
             .agg(F.count(x).alias("n"), slope.alias("slope"), F.try_divide(F.var_samp(y), F.var_samp(x)).alias("_ratio"))
             .where("slope is not null")
             .withColumn("slope_error", F.sqrt(F.greatest(F.col("_ratio") - F.col("slope") * F.col("slope"), F.lit(0.0)) / (F.col("n") - 2))))
    of_exchange = lines.groupBy("exchange_code").agg(F.avg("slope").alias("exchange_mean"), F.var_samp("slope").alias("_spread"))
    error = F.col("slope_error") * F.col("slope_error")
    weight = F.when(F.col("_spread").isNull() | (error == 0), 1.0).otherwise(F.col("_spread") / (F.col("_spread") + error))
    pooled = F.col("weight") * F.col("slope") + (1 - F.col("weight")) * F.col("exchange_mean")
    return (lines.join(of_exchange, "exchange_code").withColumn("weight", weight)
            .select("pair_id", "exchange_code", "n", "slope", "slope_error", "exchange_mean", "weight", pooled.alias("pooled_slope")))


def pooled_sensitivities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensitivities of returns to the indicator that stay steady for pairings with short histories."""
    return pooled_slopes(features(spark, data_dir))
