"""The history of feature rows against tables built as of many moments; all rows are made up for the tests."""

from __future__ import annotations

import cProfile
import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from comove.operators import history
from comove.plans import features
from comove.sources.tables import SCHEMAS


def day(n: int) -> dt.datetime:
    return dt.datetime(2020, 1, 1, 20) + dt.timedelta(n)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two years of late, corrected, repeated and missing rows for two instruments and two series."""
    draw, base = random.Random(3), str(tmp_path_factory.mktemp("history"))
    bars, readings = [], []
    for symbol in ("A", "B"):
        for n in range(0, 700, 6):
            if 200 < n < 300 and symbol == "A" or n == 0:
                continue  # months without bars
            for _ in range(draw.choice((1, 1, 1, 2))):
                low = draw.choice((None, 0.0, 8.0, 9.0, 9.5))
                prices = [draw.choice((None, 10.0, 10.5)), 12.0, low, draw.choice((None, 10.0, 11.0, 11.5))]
                at = day(n + draw.choice((0, 0, 0, 0, 30, 250)))
                bars += [(symbol, "X", day(n).date(), *prices, draw.choice((None, 5, 7)), "v", at)] * draw.choice((1, 1, 2))
    for series in ("S", "T"):
        for m in range(24):
            for _ in range(draw.choice((0, 1, 1, 1, 2)) if m else 1):
                month = dt.date(2020 + m // 12, m % 12 + 1, 1)
                readings.append((series, month, draw.choice((None, 50.0, 51.0, 55.5, 60.0)), day(30 * m + draw.randint(10, 90)), "final", None))
    pairings = [(1, "S", "X", "A", None, day(0)), (2, "T", "X", " b", dt.date(2020, 5, 1), day(0)),
                (3, "S", "X", "B", dt.date(2020, 3, 14), day(0)), (4, "none", "X", "A", None, day(0))]
    for name, rows in (("daily_bars", bars), ("indicator_readings", readings), ("pairings", pairings)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")
    return base


def test_the_history_answers_every_moment(spark, folder):
    found = features.feature_history(spark, folder)
    assert found.columns == history.HISTORY_COLUMNS
    assert found.groupBy("pair_id", "period", "valid_from").count().where("count > 1").isEmpty()
    columns = [c for c in found.columns if c not in ("valid_from", "valid_to")]
    as_text = lambda df: sorted(map(str, df.select(*columns).collect()))
    for moment in (day(75), day(200).replace(hour=19), day(340), day(520), day(2000)):
        rows = as_text(history.valid_at(found, moment))
        assert rows == as_text(features.features_as_of(spark, folder, moment)) and rows
    assert as_text(found.where("valid_to is null")) == as_text(features.features(spark, folder))


def test_neighbouring_versions_differ(spark, folder):
    rows = features.feature_history(spark, folder).orderBy("pair_id", "period", "valid_from").collect()
    assert len(rows) > 100
    for old, new in zip(rows, rows[1:]):
        if (old.pair_id, old.period) == (new.pair_id, new.period):
            assert old.valid_to == new.valid_from and old[7:] != new[7:]
        else:
            assert old.valid_to is None


def test_no_pairings_have_no_history(spark, folder):
    raw = {n: spark.read.schema(s).parquet(f"{folder}/{n}.parquet") for n, s in SCHEMAS.items() if n in ("pairings",)}
    from comove.operators import curate
    from comove.plans import inputs

    empty = history.feature_history(raw["pairings"].where(F.lit(False)),
                                    curate.reading_releases(inputs.raw(spark, folder, "indicator_readings")),
                                    curate.normalize_bars(inputs.raw(spark, folder, "daily_bars")))
    assert empty.count() == 0


def test_the_steps_of_a_replay_do_not_grow_with_the_deliveries():
    def steps(months: int) -> int:
        month = 24000 + np.arange(months).repeat(20)
        table = pd.DataFrame({"valid_from": np.datetime64("2000-01-01", "us") + np.arange(len(month)).astype("timedelta64[D]"), "month": month,
                              "is_bar": np.arange(len(month)) % 20 > 0, "indicator": np.arange(len(month)) % 7.0})
        profile = cProfile.Profile()
        found = profile.runcall(history.replay, table.assign(**{c: table.index % 11 + 1.0 for c in history.MEASURES}))
        assert len(found) > 15 * months
        return sum(entry.callcount for entry in profile.getstats())

    assert steps(300) < 2 * steps(30)
