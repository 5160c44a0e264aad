"""Small builders of invented input rows for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from comove.sources.tables import SCHEMAS

D = dt.date
TS = dt.datetime


def bars(spark: SparkSession, rows: list[tuple], symbol: str = "TEST", exchange: str = "XTST") -> DataFrame:
    """Daily bars from (date, open, high, low, close, volume[, received_at]) tuples."""
    out = []
    for r in rows:
        d, o, h, l, c, v = r[:6]
        received = r[6] if len(r) > 6 else TS(d.year, d.month, d.day, 20, 0)
        out.append((symbol, exchange, d, o, h, l, c, v, "vendor_a", received))
    return spark.createDataFrame(out, SCHEMAS["daily_bars"])


def readings(spark: SparkSession, rows: list[tuple], series: str = "S1") -> DataFrame:
    """Readings from (obs_date, value[, released_at]) tuples."""
    out = []
    for r in rows:
        d, v = r[:2]
        released = r[2] if len(r) > 2 else TS(d.year, d.month, 20, 12, 0)
        out.append((series, d, v, released, "final", None))
    return spark.createDataFrame(out, SCHEMAS["indicator_readings"])


def pairings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Pairings from (pair_id, series_id, exchange_code, symbol, since_date) tuples."""
    return spark.createDataFrame([(*r, TS(2020, 1, 1)) for r in rows], SCHEMAS["pairings"])


def months(start: dt.date, n: int) -> list[dt.date]:
    out, y, m = [], start.year, start.month
    for _ in range(n):
        out.append(D(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def by_key(rows, key="period") -> dict:
    return {r[key]: r for r in rows}
