"""Curated inputs shared by the jobs, read from one data folder.

Each function is lazy: it returns a DataFrame whose plan starts at the
Parquet scans, so Catalyst prunes columns and pushes filters to the files.
An ``as_of`` timestamp restricts the landed rows to what had been published
and delivered by then, before curation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comove.operators import curate
from comove.sources.tables import read_table


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def readings(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Curated readings: one current value per series and month."""
    landed = raw(spark, data_dir, "indicator_readings")
    if as_of is not None:
        landed = curate.readings_known_at(landed, as_of)
    return curate.curate_readings(curate.reading_releases(landed))


def bars(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Curated daily bars: the latest delivery per instrument and day."""
    landed = raw(spark, data_dir, "daily_bars")
    if as_of is not None:
        landed = curate.bars_known_at(landed, as_of)
    return curate.curate_bars(landed)


def pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw(spark, data_dir, "pairings")
