"""Curation of landed deliveries into one current row per key.

Readings: one value per (series, month); the newest release wins, exact
repeats count once.  Bars: one bar per (exchange, symbol, day); the latest
delivery wins and replaces every value, NULLs included.

Both reductions are associative and commutative (a maximum over a total
order), so merging batches in any order, or re-running a batch, yields the
same table as one pass over all rows.  The aggregates combine map-side
before the shuffle, so a key that is delivered millions of times is reduced
inside each input task instead of landing whole in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comove.functions.exprs import month_start, nan_to_null, normalize_symbol

BAR_KEY = ["exchange_code", "symbol", "trade_date"]
BAR_VALUES = ["open", "high", "low", "close", "volume", "vendor", "received_at"]
READING_KEY = ["series_id", "period"]


# --------------------------------------------------------------------------- readings

def reading_releases(raw: DataFrame) -> DataFrame:
    """Normalise landed readings to distinct releases.

    Columns: series_id, period (month of obs_date), obs_date, value (NaN as
    NULL), released_at.  Exact repeats collapse here.
    """
    return raw.select(
        "series_id",
        month_start("obs_date").alias("period"),
        "obs_date",
        nan_to_null("value").alias("value"),
        "released_at",
    ).distinct()


def curate_readings(releases: DataFrame) -> DataFrame:
    """One current reading per (series_id, period) from distinct releases.

    value and released_at come from the latest release (ties on released_at,
    possible only between two observation dates of one month, go to the later
    obs_date); first_released_at is the earliest release and n_releases the
    number of distinct release times.  A NULL latest value stays NULL.
    """
    latest = F.max(F.struct("released_at", "obs_date", "value"))
    return (
        releases.groupBy(*READING_KEY)
        .agg(
            latest.alias("_latest"),
            F.min("released_at").alias("first_released_at"),
            F.count_distinct("released_at").alias("n_releases"),
        )
        .select(
            *READING_KEY,
            F.col("_latest.value").alias("value"),
            F.col("_latest.released_at").alias("released_at"),
            "first_released_at",
            "n_releases",
        )
    )


def _moment(as_of) -> Column:
    """A moment without time zone; passed as text, so the machine's zone cannot shift it."""
    return F.lit(str(as_of)).cast("timestamp_ntz")


def readings_known_at(raw: DataFrame, as_of) -> DataFrame:
    """Landed readings published at or before ``as_of``."""
    return raw.where(F.col("released_at") <= _moment(as_of))


# --------------------------------------------------------------------------- bars

def normalize_bars(raw: DataFrame) -> DataFrame:
    """Trim and upper-case symbols and turn NaN prices into NULL."""
    return raw.select(
        "exchange_code",
        normalize_symbol("symbol").alias("symbol"),
        "trade_date",
        *[nan_to_null(c).alias(c) for c in ("open", "high", "low", "close")],
        "volume",
        "vendor",
        "received_at",
    )


def _latest_delivery() -> Column:
    # Ordered by received_at; the remaining fields only break exact ties so
    # that the survivor does not depend on arrival order.
    return F.max(F.struct("received_at", "vendor", "open", "high", "low", "close", "volume"))


def latest_bars(bars: DataFrame) -> DataFrame:
    """One row per (exchange_code, symbol, trade_date): the latest delivery.

    Input must already be normalised (``normalize_bars``) or be a previous
    output of this function; the reduction is idempotent.
    """
    return (
        bars.groupBy(*BAR_KEY)
        .agg(_latest_delivery().alias("_d"))
        .select(*BAR_KEY, *[F.col(f"_d.{c}").alias(c) for c in BAR_VALUES])
    )


def curate_bars(raw: DataFrame) -> DataFrame:
    """Curated daily bars from raw deliveries."""
    return latest_bars(normalize_bars(raw))


def bars_known_at(raw: DataFrame, as_of) -> DataFrame:
    """Raw deliveries received at or before ``as_of``."""
    return raw.where(F.col("received_at") <= _moment(as_of))


# Sanity checks applied to surviving bars before they feed features.  Each
# maps a reason to a predicate that is true when the row fails.
def quarantine_checks() -> dict[str, Column]:
    o, h, l, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))

    def outside(x: Column) -> Column:
        return x.isNotNull() & ((x < l) | (x > h))

    return {
        "close_missing": c.isNull(),
        "low_missing_or_not_positive": l.isNull() | (l <= 0),
        "high_below_low": h < l,
        "outside_range": outside(o) | outside(c),
        "volume_negative": v < 0,
    }


def quarantine_bars(curated: DataFrame) -> DataFrame:
    """Curated bars that fail a check, one row per failed check (``reason``)."""
    checks = quarantine_checks()
    reasons = F.filter(
        F.array(*[F.when(pred, F.lit(name)) for name, pred in checks.items()]),
        lambda r: r.isNotNull(),
    )
    return curated.withColumn("reason", F.explode(reasons))
