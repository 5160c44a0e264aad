"""Every version of a pairing's feature rows, from one replay of its deliveries.

Readings and bars arrive over time, are corrected and arrive late.  A feature
row depends on its own month, the month before and the eleven joined rows
before it, so a delivery changes few rows.  Spark works out each month's
measures after every delivery; from a pairing's deliveries, bounded by its own
history, follow the moments at which each row may change.  The values at all
these moments are worked out together, and a row gets a new version where they
change.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comove.functions.exprs import DECIMALS
from comove.operators import features as feat
from comove.operators.resample import MEASURES, aggregate_bars

# Z-scores are left out: every new month changes all of them.
HISTORY_VALUES = [c for c in feat.FEATURE_VALUES if c not in ("indicator_z", "close_z")]
HISTORY_COLUMNS = [*feat.PAIR_COLS, "period", "valid_from", "valid_to", *HISTORY_VALUES]

_VERSIONS = ("pair_id long, series_id string, exchange_code string, symbol string, period date, "
             "valid_from timestamp_ntz, valid_to timestamp_ntz, " + ", ".join(f"{c} double" for c in HISTORY_VALUES))
_INST = ["exchange_code", "_symbol_key"]
# Values that differ by less than this share are equal but for rounding errors.
_NOISE = 1e-10


def month_versions(deliveries: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, period, valid_from, measures): each month's measures after every delivery for it.

    ``deliveries`` are normalised bars.  A delivery holds for its day until the next one for that day.
    """
    values = ["open", "high", "low", "close", "volume"]
    of_day = Window.partitionBy(*keys, "trade_date").orderBy("received_at")
    held = (deliveries.groupBy(*keys, "trade_date", "received_at").agg(F.max(F.struct("vendor", *values)).alias("_d"))
            .select(*keys, "trade_date", "received_at", F.trunc("trade_date", "month").alias("_month"),
                    *[F.col(f"_d.{c}").alias(c) for c in values])
            .withColumn("_until", F.lead("received_at").over(of_day)))
    moments = held.select(*keys, "_month", F.col("received_at").alias("valid_from")).distinct()
    known = held.join(moments, [*keys, "_month"]).where(
        "received_at <= valid_from and (_until is null or _until > valid_from)")
    return aggregate_bars(known, [*keys, "valid_from"]).select(*keys, "period", "valid_from", *MEASURES)


def _percent(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.where(b == 0, np.nan, (a / np.where(b == 0, 1, b) - 1) * 100)


class _Known:
    """Values delivered for months, to be looked up as known at a moment; moments are numbered."""

    def __init__(self, month: np.ndarray, moment: np.ndarray, values: np.ndarray, moments: int):
        keys = month * moments + moment
        order = np.argsort(keys, kind="stable")
        self.keys, self.values, self.moments = keys[order], values[order], moments

    def at(self, month: np.ndarray, moment: np.ndarray) -> np.ndarray:
        """The last values delivered for each month by each moment, NaN where there are none."""
        place = np.searchsorted(self.keys, month * self.moments + moment, side="right") - 1
        found = (place >= 0) & (self.keys[place] // self.moments == month)
        return np.where(found.reshape(found.shape + (1,) * (self.values.ndim - 1)), self.values[place], np.nan)


def _joined_since(month: np.ndarray, moment: np.ndarray, is_bar: np.ndarray, months: int, moments: int) -> np.ndarray:
    """The moment from which each month is a joined row; ``moments`` if it never is."""
    reading, bar = first = np.full((2, months), moments)
    np.minimum.at(first, (is_bar.astype(int), month), moment)
    # A month without bars of its own counts once there are bars before and after it.
    return np.maximum(reading, np.maximum(np.minimum.accumulate(bar), np.minimum.accumulate(bar[::-1])[::-1]))


def _next_joined(since: np.ndarray, place: np.ndarray, moment: np.ndarray, k: int) -> np.ndarray:
    """From each place on, the first ``k`` places joined by a moment; -1 where there are fewer."""
    found, count, place = np.full((len(place), k), -1), np.zeros(len(place), int), place.copy()
    # Nothing from a place on is joined before this moment.
    soonest = np.append(np.minimum.accumulate(since[::-1])[::-1], np.iinfo(int).max)
    going = np.arange(len(place))
    while len(going):
        here = going[since[place[going]] <= moment[going]]
        found[here, count[here]] = place[here]
        count[here] += 1
        place[going] += 1
        going = going[(count[going] < k) & (soonest[place[going]] <= moment[going])]
    return found


def _correlations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The correlation of each line's complete pairs; NaN for too few of them and for constants."""
    both = ~(np.isnan(x) | np.isnan(y))
    n = both.sum(axis=1)
    enough = n >= feat.CORR_MIN_PAIRS
    centred = []
    for side in (x, y):
        enough &= np.where(both, side, np.inf).min(axis=1) < np.where(both, side, -np.inf).max(axis=1)
        mean = np.where(both, side, 0).sum(axis=1) / np.maximum(n, 1)
        centred.append(np.where(both, side - mean[:, None], 0))
    x, y = centred
    spread = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    return np.where(enough, (x * y).sum(axis=1) / np.where(enough, spread, 1), np.nan)


def _rounded(values: np.ndarray) -> np.ndarray:
    scale = 10.0**DECIMALS
    return np.rint(values * scale) / scale + 0.0


def _without_noise(values: np.ndarray, same_row: np.ndarray) -> np.ndarray:
    """Published values, where one that differs from the version before by rounding errors alone stays as it was.

    ``same_row`` tells which versions follow one of the same row.
    """

    def noisy(new: np.ndarray, old: np.ndarray) -> np.ndarray:
        return (_rounded(new) != _rounded(old)) & (np.abs(new - old) <= _NOISE * np.abs(new))

    for at in (np.flatnonzero(same_row & noisy(values[1:], values[:-1]).any(axis=1)) + 1).tolist():
        # The next version may equal the value that is replaced here.
        while at < len(values) and same_row[at - 1] and (noise := noisy(values[at], values[at - 1])).any():
            values[at, noise] = values[at - 1, noise]
            at += 1
    return _rounded(values)


def replay(deliveries: pd.DataFrame) -> pd.DataFrame:
    """All versions of one pairing's rows, from its deliveries (``valid_from``, ``month``, ``is_bar``, values).

    First come the moments at which each row may change, then its values at
    all of these together.
    """
    deliveries = deliveries.sort_values("valid_from", kind="stable")
    base = int(deliveries["month"].min())
    month, is_bar = deliveries["month"].to_numpy(int) - base, deliveries["is_bar"].to_numpy(bool)
    times = deliveries["valid_from"].to_numpy()
    moment = np.append(0, np.cumsum(times[1:] != times[:-1]))
    moments = int(moment[-1]) + 1
    since = _joined_since(month, moment, is_bar, int(month.max()) + 1, moments)
    joined = np.flatnonzero(since < moments)
    if not len(joined):
        return pd.DataFrame(columns=["period", "valid_from", "valid_to", *HISTORY_VALUES])

    # A month that is delivered or joined changes its own row, the eleven joined rows after it and the next month's.
    changed, when = np.divmod(np.unique(np.append(month * moments + moment, joined * moments + since[joined])), moments)
    own, following = (np.append(since, moments)[changed + i] <= when for i in (0, 1))
    after = _next_joined(since[joined], np.searchsorted(joined, changed[own]), when[own], feat.CORR_WINDOW)
    reached = (after * moments + when[own][:, None])[after >= 0]
    place, when = np.divmod(np.unique(np.append(
        reached, np.searchsorted(joined, changed[following] + 1) * moments + when[following])), moments)

    # The last joined rows up to each row as known at the moment, the latest first.
    window = _next_joined(since[joined][::-1], len(joined) - 1 - place, when, feat.CORR_WINDOW)
    months = np.where(window < 0, -1, joined[::-1][window])
    measures = deliveries[MEASURES].to_numpy(float)[is_bar]
    opening, high, low, close, avg_close, avg_volume = _Known(month[is_bar], moment[is_bar], measures, moments).at(joined[place], when).T
    closes = _Known(month[is_bar], moment[is_bar], measures[:, MEASURES.index("close")], moments)
    indicator = _Known(month[~is_bar], moment[~is_bar], deliveries["indicator"].to_numpy(float)[~is_bar], moments).at(months, when[:, None])
    span = np.where(low == 0, np.nan, (high - low) / np.where(low == 0, 1, low) * 100)
    values = np.stack([
        indicator[:, 0], opening, high, low, close, avg_close, avg_volume, _percent(close, closes.at(joined[place] - 1, when)), span,
        _percent(indicator[:, 0], indicator[:, 1]), _correlations(indicator, closes.at(months, when[:, None]))], axis=1)

    values = _without_noise(values, place[1:] == place[:-1])
    same = (values[1:] == values[:-1]) | (np.isnan(values[1:]) & np.isnan(values[:-1]))
    kept = np.append(True, (place[1:] != place[:-1]) | ~same.all(axis=1))
    place, valid_from = place[kept], times[np.searchsorted(moment, when[kept])]
    valid_to = np.full_like(valid_from, "NaT")
    valid_to[:-1] = np.where(place[1:] == place[:-1], valid_from[1:], valid_to[:-1])
    table = pd.DataFrame(values[kept], columns=HISTORY_VALUES)
    table.insert(0, "period", (joined[place] + base - 1970 * 12).astype("datetime64[M]").astype("datetime64[s]"))
    table.insert(1, "valid_from", valid_from)
    table.insert(2, "valid_to", valid_to)
    return table


def feature_history(pairings: DataFrame, releases: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per pairing, month and version, with the time in which it was valid.

    ``releases`` are distinct releases of readings and ``deliveries`` normalised
    bars.  The rows valid at a moment are the feature table built from what had
    arrived by then, without its z-scores.
    """
    pairs = feat.pairing_cutoffs(pairings)
    cuts = pairs.select(*_INST, "cutoff").distinct()
    bars = deliveries.withColumnRenamed("symbol", "_symbol_key").join(cuts.select(*_INST).distinct(), _INST, "left_semi")
    months = month_versions(bars, _INST).join(cuts, _INST).where("period >= cutoff")
    inside = cuts.where(F.dayofmonth("cutoff") != 1)
    if not inside.isEmpty():
        first_month = bars.join(inside, _INST).where("trade_date >= cutoff and trade_date <= last_day(cutoff)")
        months = months.unionByName(month_versions(first_month, [*_INST, "cutoff"]))
    readings = (releases.groupBy("series_id", "period", "released_at").agg(F.max(F.struct("obs_date", "value")).alias("_v"))
                .select("series_id", "period", F.col("released_at").alias("valid_from"), F.col("_v.value").alias("indicator")))

    number = (F.year("period") * 12 + F.month("period") - 1).alias("month")
    no_measures = [F.lit(None).cast("double").alias(c) for c in MEASURES]
    # Only readings name their pairing: bars are many more, and without readings there are no rows.
    no_names = [F.lit(None).cast("string").alias(c) for c in feat.PAIR_COLS[1:]]
    events = (pairs.select("pair_id", *_INST, "cutoff").join(months, [*_INST, "cutoff"])
              .select("pair_id", *no_names, "valid_from", number, F.lit(True).alias("is_bar"), F.lit(None).cast("double").alias("indicator"), *MEASURES)
              .unionByName(pairs.join(readings, "series_id").where("period >= cutoff").select(
                  *feat.PAIR_COLS, "valid_from", number, F.lit(False).alias("is_bar"), "indicator", *no_measures)))

    def versions(group: pd.DataFrame) -> pd.DataFrame:
        table, names = replay(group), group[~group["is_bar"]]
        for place, column in enumerate(feat.PAIR_COLS):
            table.insert(place, column, names[column].iloc[0] if len(names) else None)
        return table

    return events.groupBy("pair_id").applyInPandas(versions, _VERSIONS)


def valid_at(history: DataFrame, moment) -> DataFrame:
    """The rows of a history that were valid at a moment."""
    at = F.lit(str(moment)).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
