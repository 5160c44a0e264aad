"""Per-key time-order operators: first/last rows, n-th latest, deltas, ranges.

Rows are ordered by an explicit time column (``period``); nothing relies on
file or arrival order.  ``row_number() <= n`` filters are planned by Spark
as a window group limit, so each task keeps at most ``n`` rows per key
before the final window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comove.functions.exprs import stable_round

KEY = ("pair_id",)


def _ordered(keys: Sequence[str], order: str, descending: bool) -> Window:
    o = F.col(order).desc() if descending else F.col(order).asc()
    return Window.partitionBy(*keys).orderBy(o)


def head_n(df: DataFrame, n: int = 5, keys: Sequence[str] = KEY, order: str = "period") -> DataFrame:
    """Each key's ``n`` earliest rows (all if fewer)."""
    rn = F.row_number().over(_ordered(keys, order, False))
    return df.withColumn("_rn", rn).where(F.col("_rn") <= n).drop("_rn")


def tail_n(df: DataFrame, n: int = 5, keys: Sequence[str] = KEY, order: str = "period") -> DataFrame:
    """Each key's ``n`` latest rows with ``rank`` 1 for the oldest of them."""
    rn = F.row_number().over(_ordered(keys, order, True))
    kept = df.withColumn("_rn", rn).where(F.col("_rn") <= n)
    rank = F.row_number().over(_ordered(keys, order, False))
    return kept.drop("_rn").withColumn("rank", rank.cast("int"))


def nth_latest(df: DataFrame, n: int = 1, keys: Sequence[str] = KEY, order: str = "period") -> DataFrame:
    """Each key's row with the ``n``-th greatest ``order`` value (1 = latest)."""
    rn = F.row_number().over(_ordered(keys, order, True))
    return df.withColumn("_rn", rn).where(F.col("_rn") == n).drop("_rn")


def previous(c: str, keys: Sequence[str] = KEY, order: str = "period") -> Column:
    return F.lag(c).over(_ordered(keys, order, False))


def latest_delta(df: DataFrame, columns: dict[str, str], keys: Sequence[str] = KEY,
                 order: str = "period") -> DataFrame:
    """Latest row per key plus ``latest - previous`` deltas, rounded.

    ``columns`` maps a value column to the name of its delta column.  A key
    with one row gets NULL deltas.
    """
    deltas = [stable_round(F.col(c) - previous(c, keys, order)).alias(name) for c, name in columns.items()]
    return nth_latest(df.select(*df.columns, *deltas), 1, keys, order)


def period_range(df: DataFrame, start=None, end=None, column: str = "period") -> DataFrame:
    """Rows with ``start <= column <= end``; an absent bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(column) <= F.lit(end).cast("date"))
    return df.where(cond)


def to_long(df: DataFrame, ids: Sequence[str], values: Sequence[str],
            name: str = "series", value: str = "value") -> DataFrame:
    """One row per id tuple and value column (``unpivot``), NULLs kept."""
    return df.select(*ids, *[F.col(v).cast("double").alias(v) for v in values]).unpivot(
        list(ids), list(values), name, value)
