"""Sharding by fixed virtual slots.

Every record hashes to one of a fixed number of slots, and a small map says
which shard holds each slot.  Balancing shards means editing that map, never
rehashing records: the bytes of every slot are summed, and slots move from the
fullest to the emptiest shard.  Each edit makes a new version of the map,
stored beside the shards, so a reader can tell which map placed a record.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comove.llm.corpus import read
from comove.session import new_run_path

SLOTS = 4096
# Each slot is cut into this many parts, the smallest unit that one task must hold.
SLOT_PARTS = 64


@dataclass(frozen=True)
class SlotMap:
    """Which shard holds each slot; ``version`` counts the edits."""

    shard_of: tuple[int, ...]
    shards: int
    version: int = 1

    @classmethod
    def even(cls, shards: int, slots: int = SLOTS) -> SlotMap:
        """The first map: slots dealt to shards in turn."""
        if not 0 < shards <= slots:
            raise ValueError(f"cannot deal {slots} slots to {shards} shards")
        return cls(tuple(slot % shards for slot in range(slots)), shards)

    def loads(self, slot_bytes: Mapping[int, int]) -> list[int]:
        loads = [0] * self.shards
        for slot, size in slot_bytes.items():
            loads[self.shard_of[slot]] += size
        return loads

    def rebalanced(self, slot_bytes: Mapping[int, int]) -> SlotMap:
        """The next version: slots leave the fullest shard while that narrows the gap.

        The slot that moves is the one closest to half the gap, so few slots
        move.  It ends when the fullest shard holds no slot smaller than the gap.
        """
        shard_of, loads = list(self.shard_of), self.loads(slot_bytes)
        members: list[set[int]] = [set() for _ in loads]
        for slot, size in slot_bytes.items():
            if size > 0:
                members[shard_of[slot]].add(slot)
        while True:
            full, empty = loads.index(max(loads)), loads.index(min(loads))
            gap = loads[full] - loads[empty]
            movable = [slot for slot in members[full] if slot_bytes[slot] < gap]
            if not movable:
                return SlotMap(tuple(shard_of), self.shards, self.version + 1)
            slot = min(movable, key=lambda s: (abs(2 * slot_bytes[s] - gap), s))
            members[full].remove(slot)
            members[empty].add(slot)
            shard_of[slot] = empty
            loads[full] -= slot_bytes[slot]
            loads[empty] += slot_bytes[slot]

    def grown(self, slot_bytes: Mapping[int, int]) -> SlotMap:
        """The next version with one more shard, which takes slots from the others
        until it holds its share; no slot moves between the old shards."""
        shard_of, loads, new = list(self.shard_of), self.loads(slot_bytes), self.shards
        share, taken = sum(loads) / (new + 1), 0
        for slot in sorted(slot_bytes, key=lambda s: (-slot_bytes[s], s)):
            size, old = slot_bytes[slot], shard_of[slot]
            if size > 0 and taken + size <= share and loads[old] - size >= share * 0.99:
                shard_of[slot] = new
                loads[old] -= size
                taken += size
        return SlotMap(tuple(shard_of), new + 1, self.version + 1)

    def rows(self, spark: SparkSession) -> DataFrame:
        """The map as a table: version, virtual_slot, shard."""
        listed = F.split(F.lit(",".join(map(str, self.shard_of))), ",")
        slot = F.col("id").cast("int")
        return spark.range(len(self.shard_of)).select(
            F.lit(self.version).alias("version"), slot.alias("virtual_slot"),
            F.get(listed, slot).cast("int").alias("shard"))


def _slot(key: str, slots: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def _slot_part(key: str) -> Column:
    return F.pmod(F.xxhash64(F.lit("part"), key), F.lit(SLOT_PARTS)).cast("int")


def record_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text and its terminator; a null text has no bytes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def write_shards(docs: DataFrame, folder: str, shards: int, slots: int = SLOTS, key: str = "doc_id",
                 text: str = "text", file_bytes: int = 32 << 20) -> SlotMap:
    """Write ``docs`` below ``folder/shards`` with shards of near equal bytes.

    Adds ``shard``, ``slot`` (the row's place in its shard, from 0 without
    gaps) and ``virtual_slot``; input columns of these names are replaced.
    Both map versions go to ``folder/slot_map``.  A null key is a key like any
    other; repeated rows are all written; an empty table gives no rows.

    Only one sum per slot reaches the driver.  A shard is cut into files of
    about ``file_bytes`` before its rows are numbered, so neither a shard nor
    a slot must fit one task.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot", "virtual_slot")
    place = [_slot(key, slots).alias("virtual_slot"), _slot_part(key).alias("_slot_part")]
    parts = (docs.select(*place, record_bytes(F.col(text)).alias("_bytes"))
             .groupBy("virtual_slot", "_slot_part").agg(F.sum("_bytes").alias("_bytes"), F.count("*").alias("_rows")))
    parts.write.parquet(f"{folder}/slot_parts")
    parts = spark.read.schema(parts.schema).parquet(f"{folder}/slot_parts")

    slot_bytes = {r[0]: r[1] for r in parts.groupBy("virtual_slot").agg(F.sum("_bytes")).collect()}
    first = SlotMap.even(shards, slots)
    current = first.rebalanced(slot_bytes)
    first.rows(spark).unionByName(current.rows(spark)).write.parquet(f"{folder}/slot_map")
    slot_map = (spark.read.parquet(f"{folder}/slot_map")
                .where(F.col("version") == current.version).drop("version"))

    before = Window.partitionBy("shard").orderBy("virtual_slot", "_slot_part").rowsBetween(
        Window.unboundedPreceding, -1)
    layout = (parts.join(F.broadcast(slot_map), "virtual_slot")
              .withColumn("_file", F.floor(F.coalesce(F.sum("_bytes").over(before), F.lit(0)) / file_bytes))
              .withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
              .withColumn("_start", F.min("_start").over(Window.partitionBy("shard", "_file")))
              .select("virtual_slot", "_slot_part", "shard", "_file", "_start"))
    inside = Window.partitionBy("shard", "_file").orderBy(key)
    # The layout has at most slots * SLOT_PARTS narrow rows, whatever the corpus holds.
    placed = (docs.select("*", *place).join(F.broadcast(layout), ["virtual_slot", "_slot_part"])
              .withColumn("slot", F.col("_start") + F.row_number().over(inside) - 1)
              .drop("_slot_part", "_file", "_start"))
    placed.write.partitionBy("shard").parquet(f"{folder}/shards")
    # Shards without rows have no files to tell the columns; the partition column comes last.
    columns = placed.select(*[c for c in placed.columns if c != "shard"], "shard").schema
    spark.createDataFrame([], columns).write.parquet(f"{folder}/columns")
    return current


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All rows that ``write_shards`` wrote to ``folder``."""
    return spark.read.schema(spark.read.parquet(f"{folder}/columns").schema).parquet(f"{folder}/shards")


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Shard all documents by bytes and describe every row as its shard's files hold it."""
    folder = new_run_path(spark, "llm", "document_shards")
    write_shards(read(spark, data_dir, "documents").select("doc_id", "text"), folder, shards)
    text = F.coalesce("text", F.lit(""))
    return read_shards(spark, folder).select(
        "doc_id", record_bytes(F.col("text")).alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
