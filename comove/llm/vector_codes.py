"""Short codes for vectors: product quantisation with codebooks found by ball k-means.

Every vector is cut into parts, and each part is replaced by the index of the
nearest entry of its codebook.  The parts assigned to an entry lie in a ball
around it.  An entry can only win parts from the ball if it is at most two radii
away; those are the ball's neighbours.  Parts closer to their entry than half
the way to its nearest neighbour stay, and the others are compared just with the
neighbours whose half way they reach, ring by ring.  That finds the same
entries as comparing everything with everything.

Components are scaled to integers, so sums and distances are exact and the
result does not depend on the order of rows or the number of tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.llm.corpus import read, stored
from comove.llm.vectors import usable

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096
# Larger components count as this much, which keeps every sum of squares within 64 bits.
MAX_COMPONENT = 4096.0

Codebooks = list[np.ndarray]


def scaled(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of integers."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    return np.floor(np.clip(rows, -MAX_COMPONENT, MAX_COMPONENT) * SCALE).astype(np.int64)


def split(rows: np.ndarray) -> list[np.ndarray]:
    """The parts of all rows, of equal length if PARTS divides that of the vectors."""
    return np.array_split(rows, PARTS, axis=1)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=1)


def nearest_entries(parts: np.ndarray, entries: np.ndarray, assigned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of equally near ones, and its squared distance.

    ``assigned`` holds any entry for each part; the better the guess, the less is compared.
    """
    distance = _squares(parts, entries[assigned])
    found, least = assigned.copy(), distance.copy()
    between = ((entries[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)
    for i in range(len(entries)):
        ball = np.flatnonzero(assigned == i)
        if not len(ball):
            continue
        ball = ball[np.argsort(-distance[ball], kind="stable")]
        # An entry at distance D can be as near as entry i only from D / 2 on; distances are squared.
        reach = -4 * distance[ball]
        for j in np.argsort(between[i], kind="stable"):
            ring = ball[:np.searchsorted(reach, -between[i, j], side="right")]
            if not len(ring):
                break
            if j != i:
                other = _squares(parts[ring], entries[j])
                better = (other < least[ring]) | ((other == least[ring]) & (j < found[ring]))
                found[ring[better]], least[ring[better]] = j, other[better]
    return found, least


def assigned_codes(vector: Column | str, code: Column | str, codebooks: Codebooks) -> Column:
    """A struct of the new ``code``, one byte per part, and its squared ``error``, given an earlier code."""

    @F.pandas_udf("code binary, error long")
    def assign(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for vectors, codes in batches:
            if not len(vectors):
                yield pd.DataFrame({"code": [], "error": []})
                continue
            before = np.frombuffer(b"".join(codes), np.uint8).reshape(-1, PARTS).astype(np.int64)
            found = [nearest_entries(part, entries, before[:, p])
                     for p, (part, entries) in enumerate(zip(split(scaled(vectors)), codebooks))]
            after = np.stack([f for f, _ in found], axis=1).astype(np.uint8)
            yield pd.DataFrame({"code": [row.tobytes() for row in after], "error": sum(d for _, d in found)})

    return assign(vector, code)


def _means(rows: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Each entry replaced by the mean of its parts, rounded down; entries without parts stay."""

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = [np.zeros((len(e), e.shape[1] + 1), np.int64) for e in codebooks]
        for rows in batches:
            if len(rows):
                codes = np.frombuffer(b"".join(rows["code"]), np.uint8).reshape(-1, PARTS)
                for p, part in enumerate(split(scaled(rows["vector"]))):
                    np.add.at(totals[p], codes[:, p], np.column_stack([part, np.ones(len(part), np.int64)]))
        yield pd.DataFrame([(p, e, i, int(x)) for p, total in enumerate(totals) for e, row in enumerate(total)
                            for i, x in enumerate(row)], columns=["part", "entry", "place", "total"])

    # As many rows as the codebooks have numbers, however large the table.
    sums = (rows.select("vector", "code").mapInPandas(summed, "part int, entry int, place int, total long")
            .groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).collect())
    totals = [np.zeros((len(e), e.shape[1] + 1), np.int64) for e in codebooks]
    for part, entry, place, total in sums:
        totals[part][entry, place] = total
    return [np.where(t[:, -1:] > 0, t[:, :-1] // np.maximum(t[:, -1:], 1), e) for t, e in zip(totals, codebooks)]


def compress(rows: DataFrame, key: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, Codebooks]:
    """Return all usable rows with their ``code`` and ``error``, and the codebooks.

    Codebooks start with the vectors of the smallest keys (ties: the smaller
    vector) and are refined ROUNDS times.  Rows whose vector is null, holds null
    or non-finite components, or differs in length from most others are dropped;
    repeated rows and rows with a null key are coded like any other.  Without
    usable rows the result is empty.

    Each round is cached with the steps that lead to it, so that lost parts are
    made again from the input.
    """
    rows = usable(rows, vector).withColumnRenamed(vector, "vector")
    first = rows.orderBy(F.col(key).asc_nulls_last(), "vector").select("vector").limit(ENTRIES).toPandas()["vector"]
    codebooks = split(scaled(first)) if len(first) else []
    before = rows.withColumns({"code": F.lit(bytes(PARTS)), "error": F.lit(0).cast("long")})
    if not codebooks:
        return before.drop("vector"), codebooks

    def step(before: DataFrame) -> DataFrame:
        found = assigned_codes("vector", "code", codebooks).alias("_found")
        return before.select(*rows.columns, found).select(*rows.columns, "_found.*")

    for _ in range(ROUNDS):
        after = step(before).persist(StorageLevel.MEMORY_AND_DISK)
        codebooks = _means(after, codebooks)
        before.unpersist()
        before = after
    result = stored(step(before).drop("vector"), "vector_codes")
    before.unpersist()
    return result, codebooks


def digest(codebooks: Codebooks) -> str:
    """SHA-256 of all components of all entries as comma-separated decimal numbers."""
    return hashlib.sha256(",".join(str(x) for entries in codebooks for x in entries.ravel().tolist()).encode()).hexdigest()


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code and error of every embedding, the error of all with its label, and a digest of the codebooks."""
    rows, codebooks = compress(read(spark, data_dir, "embeddings").select("vec_id", "label", "embedding"))
    labels = stored(rows.groupBy("label").agg(F.sum("error").alias("label_error")), "label_errors")
    return (rows.join(labels.withColumnRenamed("label", "of"), F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.lit(digest(codebooks)).alias("codebooks_sha256")))
