"""Nearest vectors by inner product, found through a few stable projections.

Vectors are lifted onto a sphere, where the largest inner product is the
smallest distance, and projected onto a few normal directions.  The squared
projected distance of two vectors, divided by their squared distance, follows a
chi-square distribution.  A kd-tree over the projections gives out vectors from
near to far; each is verified by its true inner product.  The search ends when a
vector better than the worst one found would, with the given confidence, have
shown up by now.

The upper part of the tree cuts the table into cells, one task each.  A query is
answered in its own cell first; then it visits only the cells that the same test
does not rule out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comove.llm.corpus import read, stored
from comove.llm.vectors import usable

NEIGHBOURS = 20
DIRECTIONS = 8
# The chance that a vector among the nearest is given out before the search ends.
CONFIDENCE = 0.97

# Cells hold about this many vectors, or fewer where that would leave executors idle.
_CELL_VECTORS, _FEWEST_VECTORS = 32_768, 2_048
_LEAF_VECTORS = 128
# The upper tree is fitted on about this many vectors and has at most this many cells;
# larger tables deal the vectors of a cell into slices.
_SAMPLE_VECTORS, _MAX_CELLS = 65_536, 4_096
# Rounding errors of inner products and distances, as a share of the largest squared length.
_SLACK = 1e-9

_ANSWER = "query_id long, score double, vec_id long"


def chi_square_quantile(confidence: float, degrees: int) -> float:
    """The value that a chi-square variable of an even number of degrees stays below with this probability."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (x, high) if 1 - above < confidence else (low, x)
    return high


@dataclass(frozen=True)
class Lifting:
    """Maps vectors and queries to the projections of their places on a sphere of radius ``longest``."""

    longest: float
    directions: np.ndarray

    @classmethod
    def of(cls, longest: float, length: int) -> Lifting:
        return cls(longest, np.random.default_rng(1).normal(size=(length + 1, DIRECTIONS)))

    def vectors(self, rows: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (rows**2).sum(axis=1), 0))
        return rows @ self.directions[:-1] + rest[:, None] * self.directions[-1]

    def queries(self, rows: np.ndarray) -> np.ndarray:
        """Queries point somewhere; their own length does not change what is nearest."""
        return (rows @ self.directions[:-1]) * (self.longest / np.linalg.norm(rows, axis=1))[:, None]

    def reach(self, worst: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The squared projected distance at which a search may end that has found inner products down to ``worst``."""
        distance = 2 * self.longest * (self.longest - worst / lengths)
        return _QUANTILE * np.maximum(distance, 0) + _SLACK * self.longest**2


_QUANTILE = chi_square_quantile(CONFIDENCE, DIRECTIONS)


@dataclass(frozen=True)
class KdTree:
    """A complete tree of cuts; ``low`` and ``high`` bound its leaves."""

    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, depth: int) -> KdTree:
        axis, cut = np.zeros(1 << depth, np.int64), np.full(1 << depth, np.inf)
        low = np.full((2 << depth, points.shape[1]), -np.inf)
        high, members = -low, {1: points}
        for node in range(1, 1 << depth):
            own = members.pop(node)
            if len(own):
                axis[node] = np.argmax(own.max(axis=0) - own.min(axis=0))
                cut[node] = np.median(own[:, axis[node]])
            right = own[:, axis[node]] > cut[node]
            members[2 * node], members[2 * node + 1] = own[~right], own[right]
            for side in (2 * node, 2 * node + 1):
                low[side], high[side] = low[node], high[node]
            high[2 * node, axis[node]] = low[2 * node + 1, axis[node]] = cut[node]
        return cls(axis, cut, low[1 << depth:], high[1 << depth:])

    def leaves(self, points: np.ndarray) -> np.ndarray:
        node, rows = np.ones(len(points), np.int64), np.arange(len(points))
        while len(self.axis) > 1 and len(node) and node[0] < len(self.axis):
            node = 2 * node + (points[rows, self.axis[node]] > self.cut[node])
        return node - len(self.axis)


def least_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The squared distance from each point to each box."""
    total = np.zeros((len(points), len(low)))
    for i in range(points.shape[1]):
        p = points[:, i, None]
        total += np.maximum(np.maximum(low[:, i] - p, p - high[:, i]), 0) ** 2
    return total


class Cell:
    """The vectors of one cell, in the order of the leaves of their own tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lifting: Lifting):
        places = lifting.vectors(vectors)
        tree = KdTree.of(places, max(0, math.ceil(math.log2(len(ids) / _LEAF_VECTORS))))
        leaves = tree.leaves(places)
        order = np.argsort(leaves, kind="stable")
        self.ids, self.vectors, self.lifting = ids[order], vectors[order], lifting
        used, self.starts = np.unique(leaves[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(ids))
        self.low = np.minimum.reduceat(places[order], self.starts)
        self.high = np.maximum.reduceat(places[order], self.starts)

    def nearest(self, queries: np.ndarray, worst: np.ndarray, wanted: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the scores and ids of its nearest vectors, ``wanted`` at most, none clearly below ``worst``."""
        lengths = np.linalg.norm(queries, axis=1)
        bounds = least_distances(self.lifting.queries(queries), self.low, self.high)
        for query, length, bound, floor in zip(queries, lengths, bounds, worst):
            slack = _SLACK * length * self.lifting.longest
            scores, rows, reach = np.empty(0), np.empty(0, np.int64), self.lifting.reach(floor, length)
            for leaf in np.argsort(bound, kind="stable").tolist():
                if bound[leaf] > reach:
                    break
                start = self.starts[leaf]
                found = self.vectors[start:self.ends[leaf]] @ query
                near = np.flatnonzero(found >= floor - slack)
                if not len(near):
                    continue
                scores, rows = np.append(scores, found[near]), np.append(rows, near + start)
                if len(scores) >= wanted:
                    floor = max(floor, np.partition(scores, -wanted)[-wanted])
                    kept = scores >= floor - slack
                    scores, rows, reach = scores[kept], rows[kept], self.lifting.reach(floor, length)
            # Products summed row by row give equal vectors equal scores.
            exact, ids = (self.vectors[rows] * query).sum(axis=1), self.ids[rows]
            best = np.lexsort((ids, -exact))[:wanted]
            yield exact[best], ids[best]


def _searched(vectors: DataFrame, queries: DataFrame, lifting: Lifting, wanted: int, cells: int) -> DataFrame:
    """The nearest vectors of every query within the cell it visits.

    A cell's vectors come first and then its queries in batches, so that a task
    holds one cell however many queries visit it.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, cell, waiting = None, None, []
        for batch in batches:
            answers = []
            for (key, part), rows in batch.groupby(["cell", "slice"], sort=True):
                if number != (key, part):
                    number, cell, waiting = (key, part), None, []
                visits = rows["worst"].notna()
                if not visits.all():
                    waiting.append(rows.loc[~visits, ["id", "vector"]])
                if not visits.any() or not waiting and cell is None:
                    continue
                if cell is None:
                    held, waiting = pd.concat(waiting), []
                    cell = Cell(held["id"].to_numpy(np.int64), np.stack(held["vector"]).astype(float), lifting)
                visitors = rows[visits]
                found = cell.nearest(np.stack(visitors["vector"]).astype(float), visitors["worst"].to_numpy(), wanted)
                answers += [pd.DataFrame({"query_id": query, "score": s, "vec_id": i}) for query, (s, i) in zip(visitors["id"], found)]
            if answers:
                yield pd.concat(answers)

    both = vectors.withColumn("worst", F.lit(None).cast("double")).unionByName(queries)
    return (both.repartition(4 * cells, "cell", "slice").sortWithinPartitions("cell", "slice", F.col("worst").isNotNull())
            .mapInPandas(search, _ANSWER))


def _best(answers: DataFrame, wanted: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def nearest_neighbours(rows: DataFrame, queries: DataFrame, wanted: int = NEIGHBOURS, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """Return (query_id, rank, vec_id, score): for each row of ``queries`` its nearest rows, nearest first.

    Nearness is the inner product; ties go to the smaller key.  A row is no
    neighbour of its own key.  Rows without a key or a usable vector (finite,
    not zero, of the usual length) take no part, and repeated rows count once.

    Of equal vectors only the smallest keys can be among the nearest, so no more
    of them are searched, and equal queries are answered once.
    """
    spark, chosen = rows.sparkSession, [F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")]
    nonzero = F.exists("vector", lambda x: x != 0)
    whole = usable(rows.select(*chosen), "vector").where(nonzero & F.col("id").isNotNull())
    copies = Window.partitionBy("vector").orderBy("id")
    held = stored(whole.distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= wanted + 1)
                  .drop("copy"), "searched_vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n, longest, length = held.agg(F.count("*"), F.sqrt(F.max(squares)), F.max(F.size("vector"))).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    lifting = Lifting.of(longest, length)
    cells = max(n / _CELL_VECTORS, min(spark.sparkContext.defaultParallelism, n / _FEWEST_VECTORS))
    depth = max(0, math.ceil(math.log2(min(cells, _MAX_CELLS))))
    slices = math.ceil(n / _CELL_VECTORS / 2**depth)
    spread = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    sample = held.where(spread < _SAMPLE_VECTORS / n).select("vector").toPandas()["vector"]
    tree = KdTree.of(lifting.vectors(np.stack(sample)) if len(sample) else np.zeros((0, DIRECTIONS)), depth)

    @F.pandas_udf("int")
    def cell_of(vectors: pd.Series) -> pd.Series:
        return pd.Series(tree.leaves(lifting.vectors(np.stack(vectors))) if len(vectors) else [], dtype="int32")

    @F.pandas_udf("int")
    def home_of(vectors: pd.Series) -> pd.Series:
        return pd.Series(tree.leaves(lifting.queries(np.stack(vectors))) if len(vectors) else [], dtype="int32")

    @F.pandas_udf("array<int>")
    def others_of(vectors: pd.Series, worst: pd.Series, home: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        queries = np.stack(vectors)
        bounds = least_distances(lifting.queries(queries), tree.low, tree.high)
        near = bounds <= lifting.reach(worst.to_numpy(), np.linalg.norm(queries, axis=1))[:, None]
        near[np.arange(len(near)), home] = False
        return pd.Series([np.flatnonzero(row).astype(np.int32) for row in near])

    everywhere = F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice")
    vectors = held.select("id", "vector", cell_of("vector").alias("cell"), F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int").alias("slice"))
    asked = stored(queries.select(*chosen).join(held.select(F.size("vector").alias("n")).limit(1), F.size("vector") == F.col("n"))
                   .drop("n").where(nonzero & F.col("id").isNotNull() & F.forall("vector", lambda x: F.abs(x) < float("inf")))
                   .distinct(), "queries")
    heads = stored(asked.groupBy("vector").agg(F.min("id").alias("id")).withColumn("home", home_of("vector")), "distinct_queries")
    parts = 2**depth * slices
    lowest = F.lit(-float("inf")).alias("worst")
    first = _best(_searched(vectors, heads.select("id", "vector", F.col("home").alias("cell"), everywhere, lowest),
                            lifting, wanted + 1, parts), wanted + 1)
    first = stored(first.drop("rank"), "answers_at_home")
    # A query that found too few at home has no bound yet and visits every cell.
    found = first.groupBy(F.col("query_id").alias("id")).agg(F.count("*").alias("n"), F.min("score").alias("least"))
    worst = F.when(F.col("n") > wanted, F.col("least")).otherwise(-float("inf"))
    travelling = (heads.join(found, "id", "left").withColumn("worst", worst)
                  .withColumn("cell", F.explode(others_of("vector", "worst", "home")))
                  .select("id", "vector", "cell", everywhere, "worst"))
    answers = stored(_best(first.unionByName(_searched(vectors, travelling, lifting, wanted + 1, parts)), wanted + 1)
                     .select(F.col("query_id").alias("head"), "vec_id", "score"), "answers")

    of_each = asked.join(heads.select("vector", F.col("id").alias("head")), "vector").select(F.col("id").alias("query_id"), "head")
    ranked = _best(of_each.join(answers, "head").where("vec_id != query_id"), wanted)
    return ranked.select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    rows = read(spark, data_dir, "embeddings")
    return nearest_neighbours(rows, rows.where(F.col("vec_id") % 20 == 0))
