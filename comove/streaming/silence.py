"""Alerts for indicator series that stop reporting, kept right while readings arrive as a stream.

Micro-batches are merged into a ledger of distinct releases.  A silence is
known by the report that it follows, so it has one row however often a batch is
replayed, and a report that arrives late withdraws the alert it disproves.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comove.session import input_state_path
from comove.sources import store
from comove.sources.tables import stream_path
from comove.streaming.series_latest import merge_readings

DEFAULT_NOW = _dt.datetime(2026, 6, 30)
LIMIT = _dt.timedelta(days=60)


def silences(releases: DataFrame, now: _dt.datetime = DEFAULT_NOW, limit: _dt.timedelta = LIMIT) -> DataFrame:
    """(series_id, last_report, alert_at): reports that no other of the series follows within ``limit`` and before ``now``."""
    until = F.lit(str(now)).cast("timestamp_ntz")
    reports = (releases.where(F.col("value").isNotNull() & (F.col("released_at") <= until))
               .select("series_id", F.col("released_at").alias("last_report")).distinct())
    following = F.lead("last_report").over(Window.partitionBy("series_id").orderBy("last_report"))
    return (reports.select("series_id", "last_report", (F.col("last_report") + F.lit(limit)).alias("alert_at"), following.alias("_next"))
            .where(F.col("alert_at") < F.coalesce("_next", until)).drop("_next"))


def run_silence_alerts(spark: SparkSession, folder: str, state_dir: str, now: _dt.datetime = DEFAULT_NOW,
                       limit: _dt.timedelta = LIMIT, files_per_trigger: int | None = None) -> DataFrame:
    """Take up the files that are new in ``folder`` and return all alerts as of ``now``."""
    return silences(merge_readings(spark, folder, state_dir, files_per_trigger), now, limit)


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert for each time an indicator series stopped reporting for over 60 days."""
    source = stream_path(data_dir, "indicator_readings")
    state = store.state_folder(spark, input_state_path(spark, "stream_silence_alerts", data_dir), [source], may_grow=True)
    return run_silence_alerts(spark, source, state)
