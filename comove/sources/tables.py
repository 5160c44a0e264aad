"""Declared schemas of the input tables and a reader that never infers types.

Every table is stored as ``<data_dir>/<name>.parquet``.  Reading with the
declared schema keeps types stable whatever the files say, and lets Parquet
prune columns and push filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _F, _L = T.StringType(), T.DateType(), T.DoubleType(), T.LongType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "exchanges": _schema(
        ("exchange_code", _S), ("exchange_name", _S), ("country", _S),
        ("tz_name", _S), ("currency", _S), ("opened_on", _D)),
    "instruments": _schema(
        ("instrument_id", _L), ("exchange_code", _S), ("symbol", _S),
        ("long_name", _S), ("kind", _S), ("currency", _S),
        ("listed_on", _D), ("delisted_on", _D), ("updated_at", _TS)),
    "daily_bars": _schema(
        ("symbol", _S), ("exchange_code", _S), ("trade_date", _D),
        ("open", _F), ("high", _F), ("low", _F), ("close", _F),
        ("volume", _L), ("vendor", _S), ("received_at", _TS)),
    "indicator_series": _schema(
        ("series_id", _S), ("title", _S), ("region", _S), ("units", _S),
        ("frequency", _S), ("seasonal", _S), ("source_name", _S),
        ("first_month", _D)),
    "indicator_readings": _schema(
        ("series_id", _S), ("obs_date", _D), ("value", _F),
        ("released_at", _TS), ("status", _S), ("note", _S)),
    "pairings": _schema(
        ("pair_id", _L), ("series_id", _S), ("exchange_code", _S),
        ("symbol", _S), ("since_date", _D), ("created_at", _TS)),
    "view_ranges": _schema(
        ("dashboard_id", _L), ("view_name", _S), ("range_start", _D),
        ("range_end", _D), ("sync_all", T.BooleanType())),
}

def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_path(data_dir: str, name: str) -> str:
    """Where a stream finds the files of table ``name``.

    A file stream wants a folder.  The pattern, which only this table fits,
    works for a table that is one file and for one that is a folder of files.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"
