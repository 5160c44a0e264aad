"""Column expressions used across the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen.  Division goes through ``try_divide`` so that a zero divisor gives
NULL instead of an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places kept in published feature values.
DECIMALS = 4

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL, so that aggregates skip it as missing."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def stable_round(c: ColumnOrName, places: int = DECIMALS) -> Column:
    """Round half to even at ``places`` decimals; ``-0.0`` becomes ``0.0``.

    The value is scaled as a double, rounded with ``rint`` (ties to even) and
    scaled back, which is how array libraries round floats.  Adding ``0.0``
    folds negative zero into positive zero so text and hashes stay stable.
    """
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def pct_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """``(current / previous - 1) * 100``; NULL on a NULL operand or zero divisor."""
    return (F.try_divide(_col(current), _col(previous)) - F.lit(1.0)) * F.lit(100.0)


def range_pct(high: ColumnOrName = "high", low: ColumnOrName = "low") -> Column:
    """The period's price range as a percentage of its low."""
    return F.try_divide(_col(high) - _col(low), _col(low)) * F.lit(100.0)


def period_label(c: ColumnOrName = "period") -> Column:
    """A month as ``yyyy-MM`` text."""
    return F.date_format(_col(c), "yyyy-MM")


def month_start(c: ColumnOrName) -> Column:
    """First day of the calendar month of a date or timestamp, as a date."""
    return F.trunc(_col(c).cast("date"), "month")


def normalize_symbol(c: ColumnOrName = "symbol") -> Column:
    """Ticker with surrounding white space removed and upper-cased."""
    return F.upper(F.trim(_col(c)))


def fixed_text(c: ColumnOrName, decimals: int, suffix: str = "") -> Column:
    """Fixed-point text without grouping, e.g. ``96.0``; NULL stays NULL.

    ``format_number`` with a pattern rounds the exact binary value half to
    even, which matches Python's ``format(x, '.1f')``.
    """
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    text = F.call_function("format_number", _col(c), F.lit(pattern))
    return F.concat(text, F.lit(suffix)) if suffix else text


def grouped_text(c: ColumnOrName, decimals: int = 0) -> Column:
    """Text with a comma every three digits, e.g. ``5,000``."""
    return F.format_number(_col(c), decimals)
