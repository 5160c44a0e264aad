"""Near-duplicate documents by ProbMinHash.

A document is a set of five-word shingles.  Every shingle starts a Poisson
process whose rate is its weight; each arrival picks a register, and a
register keeps the shingle that reached it first.  Two documents agree in a
register with the probability Jaccard similarity of their weights.  All
shingles weigh the same, however often a text repeats them, which makes that
the Jaccard similarity of the sets.  Arrivals later than every register's
first cannot matter, so processes stop early.

Registers are grouped into bands; documents that agree in a whole band are
candidates, and candidates are verified on their shingles.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.llm.corpus import joined_by_copy, read, release_memory, stored
from comove.llm.graphs import components

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# A pair at similarity 0.8 shares at least one band with probability 0.9987, one at 0.85 with 0.99999.
# Shorter bands would fill with documents that share no more than a common passage.
BANDS, BAND_REGISTERS = 36, 8
_REGISTERS = BANDS * BAND_REGISTERS

_WORD = re.compile(r"\w+")
# Texts are sketched together up to this many characters, which bounds a task's memory.
_CHUNK_CHARS = 400_000
# Texts of one bucket are compared with each other in blocks of about this many texts and characters at most.
_BLOCK_TEXTS, _BLOCK_CHARS = 256, 4_000_000


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def weighted_shingles(texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text index, shingle hash, weight) of the distinct shingles of each list of words.

    Every weight is 1, so that candidates follow the similarity that verifies them.
    """
    lengths = np.array([len(w) for w in texts])
    total = int(lengths.sum())
    if total == 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0)
    flat = np.empty(total, dtype=object)
    flat[:] = [x for w in texts for x in w]
    hashes = pd.util.hash_array(flat, categorize=True)
    owner = np.repeat(np.arange(len(texts)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(total)
    rolled = np.zeros(total, np.uint64)
    for i in range(SHINGLE_WORDS):
        # Texts shorter than a shingle end early and count as one shingle.
        inside = left[:total - i] > i
        rolled[:total - i] = np.where(inside, _mixed(rolled[:total - i] + hashes[i:]), rolled[:total - i])
    first = np.repeat(np.cumsum(lengths) - lengths, lengths) == np.arange(total)
    whole = (left >= SHINGLE_WORDS) | (first & (np.repeat(lengths, lengths) < SHINGLE_WORDS))
    owner, rolled = owner[whole], rolled[whole]
    _, index = np.unique(_mixed(rolled ^ _mixed(owner.astype(np.uint64) + np.uint64(1))), return_index=True)
    return owner[index], rolled[index], np.ones(len(index))


def registers(owner: np.ndarray, elements: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """The shingle that first reaches each register, per text."""
    first_time = np.full(texts * _REGISTERS, np.inf)
    first_element = np.zeros(texts * _REGISTERS, np.uint64)
    latest = np.full(texts, np.inf)
    time = np.zeros(len(elements))
    for arrival in count(1):
        draw = _mixed(elements + np.uint64(arrival * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / weights
        register = owner * _REGISTERS + (_mixed(draw) % np.uint64(_REGISTERS)).astype(np.int64)
        np.minimum.at(first_time, register, time)
        won = first_time[register] == time
        first_element[register[won]] = elements[won]
        waiting = np.flatnonzero(np.bincount(owner, minlength=texts))
        latest[waiting] = first_time.reshape(texts, _REGISTERS)[waiting].max(axis=1)
        running = time < latest[owner]
        if not running.any():
            return first_element.reshape(texts, _REGISTERS)
        owner, elements, weights, time = owner[running], elements[running], weights[running], time[running]


def band_values(texts: list[list[str]]) -> list[list[int]]:
    """One value per band for each text; none for a text without words."""
    found = registers(*weighted_shingles(texts), len(texts)).reshape(len(texts), BANDS, BAND_REGISTERS)
    value = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(texts), BANDS))
    for i in range(BAND_REGISTERS):
        value = _mixed(value + found[:, :, i])
    return [v if w else [] for v, w in zip(value.view(np.int64).tolist(), texts)]


def hashed_shingles(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as sorted hashes: all runs of five words.

    A shorter text is one shingle, a text without words has none.
    """
    for chunk in _chunks(texts):
        owner, shingles, _ = weighted_shingles([words(t) for t in chunk])
        order = np.lexsort((shingles, owner))
        yield from np.split(shingles[order], np.searchsorted(owner[order], np.arange(1, len(chunk))))


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether the Jaccard similarity of two sets of hashed shingles reaches MIN_SIMILARITY."""
    if min(len(a), len(b)) < MIN_SIMILARITY * max(len(a), len(b), 1):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared >= MIN_SIMILARITY * (len(a) + len(b) - shared)


def _one_by_one(texts: pa.Array) -> Iterator[str | None]:
    """The texts of a batch, of which only those in use take memory as strings."""
    return (t.as_py() for t in texts)


def _chunks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append(text or "")
        size += len(chunk[-1])
        if size >= _CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def sketched(text: Column | str) -> Column:
    """A struct of ``copy``, equal for texts with the same words, and the values ``bands``."""

    @F.arrow_udf("copy binary, bands array<long>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            copies, bands = [], []
            for chunk in _chunks(_one_by_one(texts)):
                listed = [words(t) for t in chunk]
                copies += [xxhash.xxh3_128_digest(" ".join(w) if w else f"\n{t}") for w, t in zip(listed, chunk)]
                bands.append(pa.array(band_values(listed), pa.list_(pa.int64())))
            bands = pa.concat_arrays(bands) if bands else pa.array([], pa.list_(pa.int64()))
            yield pa.StructArray.from_arrays([pa.array(copies, pa.binary()), bands], ["copy", "bands"])
        release_memory()

    return sketch(text)


def _texts_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts of some ids.  The ids are stored, so that Spark sees their size
    and reads all other texts without sending them anywhere when the ids are few."""
    return texts.join(stored(ids.distinct(), "wanted_ids"), "id", "left_semi")


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""

    @F.arrow_udf("boolean")
    def verify(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for text_a, text_b in batches:
            shingles = zip(hashed_shingles(_one_by_one(text_a)), hashed_shingles(_one_by_one(text_b)))
            yield pa.array([similar(x, y) for x, y in shingles], pa.bool_())
        release_memory()

    texts = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("id")), texts)
    return (pairs.join(texts.withColumnsRenamed({"id": "a", "text": "text_a"}), "a")
            .join(texts.withColumnsRenamed({"id": "b", "text": "text_b"}), "b")
            .where(verify("text_a", "text_b")).select("a", "b"))


def _with_components(shared: DataFrame, links: DataFrame) -> DataFrame:
    """The texts of each bucket with their components so far."""
    component = components(links).withColumnRenamed("node", "id")
    return stored(shared.join(component, "id", "left").withColumn("component", F.coalesce("component", "id")), "members")


def _centres_apart(members: DataFrame) -> DataFrame:
    """Pairs of a text and its bucket's centre that are in different components."""
    centres = members.where("id = centre").select("bucket", F.col("component").alias("centre_component"))
    return (members.join(centres, "bucket").where("component != centre_component")
            .select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct())


def _similar_apart(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Similar texts (a, b) of one bucket that are in different components.

    Only texts outside their centre's component have to be compared with the
    rest of the bucket.  Both sides are dealt into blocks, and each pair of
    blocks is one small group that returns nothing but the links it finds.
    """
    centres = members.where("id = centre").select("bucket", F.col("component").alias("main"))
    rows = members.where("id != centre").join(centres, "bucket").withColumn("outside", F.col("component") != F.col("main"))
    # A text counts as a share of a full block by its number or by its characters, whichever is more.
    share = F.greatest(F.lit(1 / _BLOCK_TEXTS), F.col("chars") / _BLOCK_CHARS)
    blocks = (rows.groupBy("bucket").agg(F.sum(F.when(F.col("outside"), share)).alias("i"), F.sum(share).alias("j")).where("i > 0")
              .select("bucket", *[F.ceil(c).cast("int").alias(f"{c}s") for c in ("i", "j")]))
    rows = stored(rows.join(blocks, "bucket"), "buckets_apart")
    own, every = "cast(pmod(xxhash64(id), {0}) as int) {1}", "explode(sequence(0, {0} - 1)) {1}"
    pieces = [rows.where(condition).selectExpr("id", "component", "bucket", f"{side} side", i.format("is", "i"), "js")
              .selectExpr("id", "component", "bucket", "side", "i", j.format("js", "j"))
              for condition, side, i, j in (("outside", "true", own, every), ("true", "false", every, own))]

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        known = dict(zip(group["id"], hashed_shingles(group["text"])))
        sides = [list(part[["id", "component"]].itertuples(index=False)) for part in (group[group.side], group[~group.side])]
        found = [(a, b) for a, x in sides[0] for b, y in sides[1]
                 if x != y and similar(known[a], known[b])]
        return pd.DataFrame(found, columns=["a", "b"])

    kind = members.schema["id"].dataType.simpleString()
    return (pieces[0].unionByName(pieces[1]).join(_texts_of(rows.select("id"), texts), "id")
            .groupBy("bucket", "i", "j").applyInPandas(compare, f"a {kind}, b {kind}").distinct())


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (key, class_id) for every row: documents linked by similar pairs share a class.

    ``class_id`` is the smallest key of the class, so one document per class
    has ``key = class_id``.  Texts with the same words are copies; texts
    without words, null as empty, are copies only when equal.

    Copies are merged first.  Every text is compared with the smallest key it
    shares a bucket with, which joins most large groups.  Then texts are
    compared with the centre of every bucket whose component is another, and
    last with all texts of their buckets that are still in other components.
    So no link is missed, and no group of duplicates is expanded into pairs.
    """
    texts = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    marks = stored(texts.select("id", F.char_length("text").alias("chars"), sketched("text").alias("s"))
                   .select("id", "chars", "s.*"), "sketches")
    distinct_texts = stored(
        marks.groupBy("copy").agg(F.min(F.struct("id", "chars", "bands")).alias("m")).select("m.*"), "distinct_texts")
    rows = distinct_texts.select("id", "chars", F.explode("bands").alias("bucket"))
    centres = rows.groupBy("bucket").agg(F.min("id").alias("centre"), F.max("id").alias("last")).where("centre < last")
    shared = stored(rows.join(centres.drop("last"), "bucket"), "shared_buckets")

    with_centre = shared.where("id != centre").select(F.col("id").alias("a"), F.col("centre").alias("b"))
    links = stored(_verified(with_centre.groupBy("a").agg(F.min("b").alias("b")), texts), "similar_pairs")
    members = _with_components(shared, links)
    found = _verified(stored(_centres_apart(members), "candidates"), texts)
    links = stored(links.unionByName(found), "similar_pairs")
    links = links.unionByName(_similar_apart(_with_components(shared, links), texts))
    classes = components(links).withColumnRenamed("node", "first")
    of_copies = stored(marks.groupBy("copy").agg(F.min("id").alias("first")).join(classes, "first", "left")
                       .select("copy", F.coalesce("component", "first").alias("class_id")), "classes_of_copies")
    return joined_by_copy(marks.select("id", "copy"), of_copies, "copy").select(F.col("id").alias(key), "class_id")


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read(spark, data_dir, "documents"))
