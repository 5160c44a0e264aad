"""Flattening a wide per-ticker download into long daily bars.

The download has one row per trading day and columns ``<field>__<ticker>``.
Tickers are discovered from the column names; one ``inline`` over an array
of per-ticker structs turns every day into one row per ticker without a
shuffle (a narrow transformation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comove.functions.exprs import nan_to_null

WIDE_FIELDS = ("open", "high", "low", "close", "volume")


def wide_tickers(columns: list[str], date_col: str = "trade_date") -> list[str]:
    """Tickers named by ``<field>__<ticker>`` columns, in first-seen order."""
    seen: list[str] = []
    for c in columns:
        if c == date_col or "__" not in c:
            continue
        field, ticker = c.split("__", 1)
        if field.lower() in WIDE_FIELDS and ticker not in seen:
            seen.append(ticker)
    return seen


def flatten_wide(wide: DataFrame, date_col: str = "trade_date", symbol_prefix: str = "^") -> DataFrame:
    """One row per day and ticker: symbol, trade_date, open..close, volume.

    The symbol is ``symbol_prefix`` plus the upper-cased ticker.  A day
    yields a row for every ticker even when all its values are missing.
    """
    names = {c.lower(): c for c in wide.columns}

    def field(f: str, ticker: str):
        src = names.get(f"{f}__{ticker}".lower())
        dtype = "bigint" if f == "volume" else "double"
        value = F.col(src).cast(dtype) if src else F.lit(None).cast(dtype)
        return (value if f == "volume" else nan_to_null(value)).alias(f)

    structs = [F.struct(F.lit(symbol_prefix + t.upper()).alias("symbol"), *[field(f, t) for f in WIDE_FIELDS])
               for t in wide_tickers(wide.columns, date_col)]
    return wide.select(F.col(date_col).alias("trade_date"), F.inline(F.array(*structs))).select(
        "symbol", "trade_date", *WIDE_FIELDS)
