"""Statistical aggregates over paired columns.

Pairs are the rows where both inputs are present; both columns are masked
to those rows so that covariance and deviations cover the same
observations.  Divisions use ``try_divide``: a zero deviation gives NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def masked(x: str, y: str) -> tuple[Column, Column]:
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    return F.when(both, F.col(x)), F.when(both, F.col(y))


def pair_count(x: str, y: str) -> Column:
    xm, _ = masked(x, y)
    return F.count(xm)


def pearson(x: str, y: str, min_pairs: int = 6) -> Column:
    """Sample correlation of complete pairs; NULL below ``min_pairs`` or on zero deviation."""
    xm, ym = masked(x, y)
    r = F.try_divide(F.covar_samp(xm, ym), F.stddev_samp(xm) * F.stddev_samp(ym))
    return F.when(F.count(xm) >= min_pairs, r)


def least_squares(x: str, y: str, min_obs: int = 12) -> dict[str, Column]:
    """Slope, intercept and r2 of ``y = intercept + slope * x`` over complete pairs."""
    xm, ym = masked(x, y)
    ok = (F.count(xm) >= min_obs) & (F.var_samp(xm) != 0)
    slope = F.try_divide(F.covar_samp(xm, ym), F.var_samp(xm))
    intercept = F.avg(ym) - slope * F.avg(xm)
    r2 = F.try_divide(F.covar_samp(xm, ym) * F.covar_samp(xm, ym), F.var_samp(xm) * F.var_samp(ym))
    return {"slope": F.when(ok, slope), "intercept": F.when(ok, intercept), "r2": F.when(ok, r2)}


def moments(df: DataFrame, keys: Sequence[str], columns: dict[str, str]) -> DataFrame:
    """Count, mean and sample deviation of each column (NULLs skipped).

    ``columns`` maps a column to the suffix of its output names
    (``n_<s>``, ``mean_<s>``, ``std_<s>``).
    """
    aggs = []
    for c, s in columns.items():
        aggs += [F.count(c).alias(f"n_{s}"), F.avg(c).alias(f"mean_{s}"), F.stddev_samp(c).alias(f"std_{s}")]
    return df.groupBy(*keys).agg(*aggs)


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per key, one row per quantile, with the exact count.

    ``percentile_approx`` keeps a bounded sketch per key and merges sketches
    map-side, so a key holding a large share of the rows never gathers its
    values in one place.  Relative rank error is at most ``1 / accuracy``.
    """
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(value).alias("_n"),
        F.percentile_approx(value, list(qs), accuracy).alias("_values"),
    )
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return agg.select(
        *keys, F.posexplode(qarr).alias("_i", "q"), "_n", "_values"
    ).select(*keys, "q", F.col("_n").alias("n_values"), F.element_at("_values", F.col("_i") + 1).alias("value"))
