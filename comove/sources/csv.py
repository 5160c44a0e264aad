"""Publishing the feature table as CSV and reading it back for serving.

CSV is the hand-off format of the original dashboard: a header line, the
period first as ``yyyy-MM`` text, empty fields for missing values.  Spark
writes a folder of part files; readers always pass a schema, because type
inference would turn ``2020-01`` into a timestamp and a blank header into
``_c0``.  The period is taken from column 0 whatever its header says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comove.functions.exprs import period_label
from comove.operators.features import FEATURE_VALUES

CSV_COLUMNS = ["period", "pair_id", *FEATURE_VALUES]


def to_csv_layout(features: DataFrame) -> DataFrame:
    """Feature rows in the published column order, period as text."""
    return features.select(period_label("period").alias("period"), "pair_id", *FEATURE_VALUES)


def write_feature_csv(features: DataFrame, path: str) -> str:
    """Write the CSV folder at ``path`` (a new folder); NULL is an empty field."""
    (to_csv_layout(features).write.mode("errorifexists")
     .option("header", True).option("nullValue", "").option("emptyValue", "")
     .csv(path))
    return path


def _header(spark: SparkSession, path: str) -> list[str]:
    # The first line of any part file that has data: the header is written to
    # every part, so one line of text is enough to map names to positions.
    first = spark.read.text(path).limit(1).collect()
    if not first:
        return []
    return [h.strip().strip('"') for h in first[0]["value"].split(",")]


def read_feature_csv(spark: SparkSession, path: str, header: list[str] | None = None) -> DataFrame:
    """Read published feature CSV: column 0 is the period, others by name.

    Every field is read as text with a declared schema (no inference), then
    cast: pair_id to long, the values to double, an empty field to NULL.
    """
    names = header if header is not None else _header(spark, path)
    if not names:
        names = CSV_COLUMNS
    positional = [f"_c{i}" for i in range(len(names))]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in positional])
    text = (spark.read.schema(schema).option("header", True)
            .option("nullValue", "").option("emptyValue", "").csv(path))
    by_name = {n: positional[i] for i, n in enumerate(names) if i > 0}

    def value(name: str, dtype: str):
        src = by_name.get(name)
        return (F.col(src).cast(dtype) if src else F.lit(None).cast(dtype)).alias(name)

    return text.select(
        F.to_date(F.col(positional[0]), "yyyy-MM").alias("period"),
        value("pair_id", "bigint"),
        *[value(c, "double") for c in FEATURE_VALUES],
    )
