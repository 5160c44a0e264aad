"""DuckDB statements restating what the jobs compute, as independent tests.

Each ``<name>.sql`` file is one statement over the input tables registered
as views under their names.  ``${name}`` inside a file includes another
file as a subquery; ``${param}`` placeholders take the values given to
``render`` (defaults below).  The statements are written from the
definitions of the results, not from the Spark plans.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_DIR = Path(__file__).parent
DEFAULTS = {
    "readings_filter": "TRUE",
    "bars_filter": "TRUE",
    "pairings": "SELECT pair_id, series_id, exchange_code, symbol, since_date FROM pairings",
    "unit": "month",
    "step": "1",
}


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def render(name: str, **params: str) -> str:
    """The statement of ``name`` with includes expanded and parameters filled."""
    values = {**DEFAULTS, **{k: str(v) for k, v in params.items()}}
    text = (_DIR / f"{name}.sql").read_text()
    known = set(names())

    class _Includes(dict):
        def __missing__(self, key):
            if key in known:
                return "(" + render(key, **params) + ")"
            raise KeyError(key)

    return Template(text).substitute(_Includes(values)).strip().rstrip(";")


AS_OF_FILTERS = {
    "readings_filter": "released_at <= TIMESTAMP '2026-06-01 00:00:00'",
    "bars_filter": "received_at <= TIMESTAMP '2026-06-01 00:00:00'",
}
HEADLINE_PAIRING = ("SELECT CAST(0 AS BIGINT) AS pair_id, 'CNFX_MAIN' AS series_id, 'XIDX' AS exchange_code, "
                     "'^QX500' AS symbol, DATE '1978-01-01' AS since_date")


def feature_changes() -> str:
    return render("feature_changes",
                  old_features="(" + render("feature_table", **AS_OF_FILTERS) + ")",
                  new_features="(" + render("feature_table") + ")")
