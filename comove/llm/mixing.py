"""Mix sources to target weights by Pfair scheduling.

Training reads one block of text after another.  A source with weight w is due
one block in every 1/w slots: its i-th block may not come before slot
floor(i/w) and must have come by slot ceil((i+1)/w).  Of the blocks that may
come, the one due first is taken.  So at any point every source is less than
one block away from its weight.

Weights are whole parts of a period and the schedule repeats with it, so one
period is worked out and every block finds its own slot from its number.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.llm.corpus import read, running_start

BLOCK_BYTES = 256 << 10
# Sizes are raised to this power to give weights: below 1, small sources gain.
SMOOTHING = 0.7
MAX_SOURCES = 100_000


def parts(sizes: Mapping[str, float], smoothing: float = SMOOTHING) -> dict[str, int]:
    """Whole parts per source, at least one each, in proportion to the smoothed sizes."""
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"{len(sizes)} sources exceed {MAX_SOURCES}; group them first")
    weights = {s: max(size, 1) ** smoothing for s, size in sizes.items()}
    total, period = sum(weights.values()), max(1000, 20 * len(sizes))
    return {s: max(1, round(period * w / total)) for s, w in weights.items()}


def window(block: int, share: int, period: int) -> tuple[int, int]:
    """Release slot and deadline of a source's block, counted from 0."""
    return block * period // share, -(-(block + 1) * period // share)


def period_slots(shares: Mapping[str, int]) -> dict[str, list[int]]:
    """The slots of one period that each source gets, by earliest deadline first."""
    period = sum(shares.values())
    waiting = sorted(((*window(0, p, period), s, 0) for s, p in shares.items()), reverse=True)
    released: list[tuple[int, str, int]] = []
    later: list[tuple[int, int, str, int]] = []
    slots: dict[str, list[int]] = {s: [] for s in shares}
    for slot in range(period):
        while waiting and waiting[-1][0] <= slot:
            _, deadline, source, block = waiting.pop()
            heapq.heappush(released, (deadline, source, block))
        while later and later[0][0] <= slot:
            _, deadline, source, block = heapq.heappop(later)
            heapq.heappush(released, (deadline, source, block))
        _, source, block = heapq.heappop(released)
        slots[source].append(slot)
        if block + 1 < shares[source]:
            heapq.heappush(later, (*window(block + 1, shares[source], period), source, block + 1))
    return slots


def text_bytes(text: str) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def scheduled(docs: DataFrame, shares: Mapping[str, int] | None = None, block_bytes: int = BLOCK_BYTES,
              key: str = "doc_id", source: str = "source", size: Column | None = None) -> DataFrame:
    """Return (row, source, block, release, deadline, slot) for every row of ``docs``.

    ``row`` is the whole input row as a struct, so no name can clash.  Rows of a
    source follow each other in an arbitrary, repeatable order; a row belongs
    to the block in which it starts.  When a source ends, its slots stay empty
    and the others keep their proportions.  ``shares`` gives whole parts per
    source and defaults to smoothed sizes; a null source is the source ''.  It must
    name every source, as no row is left out: others raise a ValueError.
    """
    size = text_bytes("text") if size is None else size
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(source, F.lit("")).alias("source"),
                       F.col(key).alias("key"), size.alias("size"))
    if shares is None:
        shares = parts({r[0]: r[1] for r in rows.groupBy("source").agg(F.sum("size")).collect()})
    elif unlisted := [r[0] for r in rows.where(~F.col("source").isin(list(shares))).select("source").distinct().limit(5).collect()]:
        raise ValueError(f"shares do not name the sources {unlisted}")
    period = sum(shares.values())
    pattern = docs.sparkSession.createDataFrame(
        [(s, shares[s], slots) for s, slots in period_slots(shares).items()], "source string, share long, slots array<long>")
    block, share = F.col("block"), F.col("share")
    # The pattern has one number per slot of a period, whatever the corpus holds.
    return (running_start(rows, "source", "key", "size", "start").join(F.broadcast(pattern), "source")
            .withColumn("block", F.floor(F.col("start") / block_bytes))
            .select("row", "source", "block", F.floor(block * period / share).alias("release"),
                    F.ceil((block + 1) * period / share).alias("deadline"),
                    (F.floor(block / share) * period + F.get("slots", (block % share).cast("int"))).alias("slot")))


def schedule_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """When training should read each document: the slot of its block, with its release and deadline."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", text_bytes("text").alias("size"))
    return (scheduled(docs, size=F.col("size"))
            .select("row.doc_id", "source", F.col("row.size").alias("size"), "block", "release", "deadline", "slot"))
