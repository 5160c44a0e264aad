"""Dashboard data: effective month ranges and the chart series they select.

Saved settings hold one row per dashboard and view; a dashboard's ``global``
row overrides the others when its ``sync_all`` flag is set.  Ranges only
filter finished features, so narrowing a range never re-bases a z-score or
restarts a rolling window.  The settings table has a fixed, small size and
is broadcast; the range condition then runs inside a hash join on the view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.functions.exprs import period_label
from comove.operators import series as ser
from comove.operators.features import FEATURE_VALUES
from comove.plans.features import features, headline_pair_features
from comove.plans.pairs import headline_figures
from comove.session import input_state_path
from comove.sources import store
from comove.sources.tables import read_table, table_path

CHART_VIEWS = ("zscore", "correlation", "change")
VIEW_SERIES = {
    "zscore": ("indicator_z", "close_z"),
    "correlation": ("rolling_corr",),
    "change": ("return_pct", "indicator_pct_change"),
}


def resolve_ranges(settings: DataFrame) -> DataFrame:
    """Effective (range_start, range_end) per dashboard and chart view.

    NULL bounds stay NULL (open); callers decide what an open end means.
    """
    s = settings.dropDuplicates(["dashboard_id", "view_name"])
    glob = s.where(F.col("view_name") == "global").select(
        "dashboard_id", F.col("range_start").alias("_gs"), F.col("range_end").alias("_ge"),
        F.col("sync_all").alias("_sync"))
    views = F.array(*[F.lit(v) for v in CHART_VIEWS])
    grid = s.select("dashboard_id").distinct().select("dashboard_id", F.explode(views).alias("view_name"))
    own = s.where(F.col("view_name") != "global").select("dashboard_id", "view_name", "range_start", "range_end")
    j = grid.join(own, ["dashboard_id", "view_name"], "left").join(glob, "dashboard_id", "left")
    sync = F.coalesce(F.col("_sync"), F.lit(False))
    return j.select(
        "dashboard_id", "view_name",
        F.when(sync, F.col("_gs")).otherwise(F.col("range_start")).alias("range_start"),
        F.when(sync, F.col("_ge")).otherwise(F.col("range_end")).alias("range_end"))


def view_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective range of every dashboard view; open ends become the data's first/last month."""
    # The data's first and last month are two scalars, fetched once.
    first, last = headline_pair_features(spark, data_dir).agg(F.min("period"), F.max("period")).first()
    r = resolve_ranges(read_table(spark, data_dir, "view_ranges"))
    start = F.coalesce(F.col("range_start"), F.lit(first).cast("date"))
    end = F.coalesce(F.col("range_end"), F.lit(last).cast("date"))
    return r.select("dashboard_id", "view_name", start.alias("range_start"), end.alias("range_end"),
                    (start > end).alias("is_empty"))

def chart_series(features: DataFrame) -> DataFrame:
    """Feature rows in long form, one row per chart view, period and series."""
    structs = [F.struct(F.lit(view).alias("view_name"), F.lit(s).alias("series"), F.col(s).alias("value"))
               for view, cols in VIEW_SERIES.items() for s in cols]
    return features.select("period", F.inline(F.array(*structs)))


def dashboard_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved dashboard's three chart views of the headline comparison."""
    ranges = resolve_ranges(read_table(spark, data_dir, "view_ranges"))
    series = chart_series(headline_pair_features(spark, data_dir))
    in_range = ((F.col("range_start").isNull() | (F.col("period") >= F.col("range_start")))
                & (F.col("range_end").isNull() | (F.col("period") <= F.col("range_end"))))
    j = series.join(F.broadcast(ranges), "view_name").where(in_range)
    return j.select("dashboard_id", "view_name", "period", period_label("period").alias("label"),
                    "series", "value")


# --------------------------------------------------------------------------- whole pages

# Each metric card: its series, and the texts of the headline figures it shows.
CARDS = {
    "indicator": ("indicator_text", "delta_text"),
    "close": ("close_text", "return_text"),
    "rolling_corr": ("corr_text", None),
    "indicator_pct_change": ("pct_change_text", "pct_delta_text"),
}


def dashboard_pages(table: DataFrame, recent: int = 20) -> DataFrame:
    """Metric cards, chart series and recent rows of every pairing, from a finished feature table."""
    def row(panel, series, text=None, delta=None):
        return F.struct(F.lit(panel).alias("panel"), F.lit(series).alias("series"), F.col(series).alias("value"),
                        (F.col(text) if text else F.lit(None).cast("string")).alias("text"),
                        (F.col(delta) if delta else F.lit(None).cast("string")).alias("delta_text"))

    panels = [
        (headline_figures(table), [row("metric", s, *texts) for s, texts in CARDS.items()]),
        (table, [row(view, s) for view, series in VIEW_SERIES.items() for s in series]),
        (ser.tail_n(table, recent), [row("recent", s) for s in FEATURE_VALUES]),
    ]
    pages = None
    for rows, structs in panels:
        part = rows.select("pair_id", "period", F.inline(F.array(*structs)))
        pages = part if pages is None else pages.unionByName(part)
    return pages.select("pair_id", "panel", "period", "series", "value", "text", "delta_text")


def serve_dashboard_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pairing's page from the published feature table of these inputs.

    The table is built and published once; while the input files stay as they
    are, later calls only read it.
    """
    state = store.state_folder(spark, input_state_path(spark, "dashboard_pages", data_dir),
                               [table_path(data_dir, t) for t in ("pairings", "indicator_readings", "daily_bars")],
                               may_grow=False)
    path = store.latest_path(spark, state) or store.write_snapshot(features(spark, data_dir), state)
    return dashboard_pages(spark.read.parquet(path))
