"""Learned models on the feature table, trained with Spark ML (distributed).

* ``direction_classifier``: logistic regression predicting whether next
  month's market return is positive from what the market and the indicator
  did up to the current month, trained on earlier months and tested on later ones.
* ``instrument_return_clusters``: k-means over the whole monthly return
  history of every instrument.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comove.operators import resample as rs
from comove.plans import inputs
from comove.plans.features import features
from comove.session import new_run_path

CLASSIFIER_FEATURES = ["indicator_z", "close_z", "indicator_pct_change", "return_pct", "range_pct", "rolling_corr"]


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once, so that fitting and scoring read the same files."""
    path = new_run_path(df.sparkSession, "learning", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def direction_examples(table: DataFrame) -> DataFrame:
    """One example per feature row: what was known that month, and whether the next month rose.

    The z-scores compare a month with the pairing's earlier months only.  The
    label is that of the next calendar month; it is null when that month is
    not in the table or has no return, as for the latest month.
    """
    w = Window.partitionBy("pair_id").orderBy("period")
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)

    def z(c: str) -> Column:
        return F.try_divide(F.col(c) - F.avg(c).over(so_far), F.stddev_samp(c).over(so_far))

    known = {"indicator_z": z("indicator"), "close_z": z("close")}
    follows = F.lead("period").over(w) == F.add_months("period", 1)
    rose = F.when(follows, F.lead("return_pct").over(w)) > 0
    # A missing feature counts as no news.
    return table.select(
        "pair_id", "period", *[F.coalesce(known.get(c, F.col(c)), F.lit(0.0)).alias(c) for c in CLASSIFIER_FEATURES],
        rose.cast("double").alias("label"))


def direction_classifier(spark: SparkSession, data_dir: str, train_share: float = 0.7,
                         reg_param: float = 0.01) -> DataFrame:
    """Per feature row: the direction of the next month, predicted and, where known, actual.

    The earliest labelled months, about ``train_share`` of the examples, train
    the model.  ``split`` is train, test, or latest for rows without a label.
    """
    examples = _stored(direction_examples(features(spark, data_dir)), "direction_examples")
    last = examples.where("label is not null").agg(
        F.percentile_approx(F.datediff("period", F.lit("1900-01-01").cast("date")), train_share)).first()[0]
    split = (F.when(F.col("label").isNull(), "latest")
             .when(F.datediff("period", F.lit("1900-01-01").cast("date")) <= F.lit(last), "train").otherwise("test"))
    return fit_direction_model(examples.withColumn("split", split), reg_param)


def fit_direction_model(examples: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Fit on rows with ``split == 'train'`` and score every row.

    Features are standardised with statistics of the training rows only.
    """
    assembler = VectorAssembler(inputCols=CLASSIFIER_FEATURES, outputCol="_raw")
    data = assembler.transform(examples)
    train = data.where(F.col("split") == "train")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(train)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                               maxIter=50).fit(scaler.transform(train))
    scored = model.transform(scaler.transform(data))
    return scored.select(
        "pair_id", "period", "split", F.col("label").cast("int").alias("actual_up"),
        F.col("prediction").cast("int").alias("predicted_up"),
        vector_to_array("probability")[1].alias("probability_up"))


def return_histories(bars: DataFrame) -> DataFrame:
    """Every instrument that has a return: ``n_returns`` and its history as a vector of unit length.

    There is one place per calendar month of the whole table.  Returns are
    standardised per instrument, so a month without one, 0, is neutral, and
    calm and lively instruments with the same ups and downs are alike.
    """
    month = F.year("period") * 12 + F.month("period")
    returns = _stored(
        rs.resample(bars, list(rs.INSTRUMENT), "month", with_return=True).where("return_pct is not null")
        .select(*rs.INSTRUMENT, month.alias("month"), "return_pct"), "monthly_returns")
    first, last = returns.agg(F.min("month"), F.max("month")).first()
    own = Window.partitionBy(*rs.INSTRUMENT)
    scaled = F.try_divide(F.col("return_pct") - F.avg("return_pct").over(own), F.stddev_pop("return_pct").over(own))
    known = returns.withColumn("z", F.coalesce(scaled, F.lit(0.0))).groupBy(*rs.INSTRUMENT).agg(
        F.count("*").alias("n_returns"), F.greatest(F.sqrt(F.sum(F.col("z") * F.col("z"))), F.lit(1e-9)).alias("norm"),
        F.map_from_entries(F.collect_list(F.struct("month", "z"))).alias("by_month"))
    places = F.sequence(F.lit(first or 0), F.lit(last or 0))
    history = F.transform(places, lambda m: F.coalesce(F.try_element_at("by_month", m), F.lit(0.0)) / F.col("norm"))
    return known.select(*rs.INSTRUMENT, "n_returns", array_to_vector(history).alias("features"))


def instrument_return_clusters(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster all instruments by their monthly return histories (k-means).

    With fewer different histories than ``k`` there are fewer clusters.
    """
    data = _stored(return_histories(inputs.bars(spark, data_dir)), "return_histories")
    columns = [*rs.INSTRUMENT, "cluster", "n_returns", "distance_to_center"]
    if data.isEmpty():
        return data.select(*rs.INSTRUMENT, F.lit(0).alias("cluster"), "n_returns", F.lit(0.0).alias("distance_to_center"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    # k centres of one value per month: a small literal, evaluated in the JVM.
    centers = F.array(*[F.lit([float(x) for x in c]) for c in model.clusterCenters()])
    sq = F.zip_with(vector_to_array("features"), F.element_at(centers, F.col("cluster") + 1),
                    lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(sq, F.lit(0.0), lambda total, x: total + x))
    return model.transform(data).withColumn("distance_to_center", distance).select(columns)
