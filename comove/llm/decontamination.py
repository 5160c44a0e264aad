"""Find benchmark items in documents, paraphrased ones included.

Documents are cut into overlapping passages, weighted by TF-IDF.  A randomised
singular value decomposition of the passages gives a latent space in which
words that occur together are close; passages near a benchmark item there are
candidates.  A candidate holds the item when enough of the item's words follow
in the same order, or fewer words but also the answer: its last sentence, or
the last words of an item that is a single sentence.

Documents are read once and kept as numbers of benchmark words, which is all
that the later steps need.  Items are searched block by block, so a task holds
the latent space of one block however long the benchmark is.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.llm.corpus import read, release_memory, stored
from comove.llm.near_duplicates import words

PASSAGE_WORDS, STRIDE = 64, 32
# Items are searched in blocks of this many, each with a latent space of its own.
BLOCK_ITEMS = 256
# Directions of the latent space beyond those that the items span.
EXTRA_DIRECTIONS = 32
MIN_COSINE = 0.4
# Shares of an item's word weight found in order: enough alone, and enough together with the answer.
SURE_SHARE, PARAPHRASE_SHARE = 0.8, 0.6
# The last words of an item of one sentence, as a share of them all, that serve as its answer.
ANSWER_PART = 0.25
# Share of an item's weight whose terms, the rarest, decide which passages are looked at.
RARE_PART = 0.6

MAX_BENCHMARK_CHARS = 256 << 20
_SENTENCE_END = re.compile(r"(?<=[.!?\n])\s+(?=\S)")


@dataclass(frozen=True)
class Item:
    item_id: int
    terms: np.ndarray
    answer: np.ndarray


@dataclass(frozen=True)
class Block:
    """Items and their latent space: ``directions`` has one row per term."""

    items: list[Item]
    rare: np.ndarray
    directions: np.ndarray
    latent: np.ndarray


def benchmark_items(benchmark: DataFrame, key: str, text: str) -> tuple[list[Item], dict[str, int]]:
    """The items that have words, and the number of every benchmark word, from 1."""
    rows = benchmark.select(key, text).dropna().distinct()
    size = rows.agg(F.sum(F.char_length(text))).first()[0] or 0
    if size > MAX_BENCHMARK_CHARS:
        raise ValueError(f"a benchmark of {size} characters exceeds {MAX_BENCHMARK_CHARS}; search it in parts")
    numbers: dict[str, int] = {}
    items = []
    for item_id, content in sorted(map(tuple, rows.collect())):
        number = lambda t: np.array([numbers.setdefault(w, len(numbers) + 1) for w in words(t)], np.int32)
        if len(terms := number(content)):
            answer = number(_SENTENCE_END.split(content.strip())[-1])
            if len(answer) in (0, len(terms)):
                answer = terms[-math.ceil(ANSWER_PART * len(terms)):]
            items.append(Item(item_id, terms, answer))
    return items, numbers


def passages(terms: np.ndarray) -> np.ndarray:
    """Overlapping passages as rows of term numbers, padded with 0; the last one reaches the end."""
    count = max(1, -(-(len(terms) - PASSAGE_WORDS) // STRIDE) + 1)
    padded = np.zeros((count - 1) * STRIDE + PASSAGE_WORDS, np.int32)
    padded[:len(terms)] = terms
    return np.lib.stride_tricks.sliding_window_view(padded, PASSAGE_WORDS)[::STRIDE]


def in_order_share(item: np.ndarray, stretch: np.ndarray, weights: np.ndarray) -> float:
    """The heaviest common subsequence's share of the item's weight."""
    total = weights[item].sum()
    best = np.zeros(len(stretch) + 1)
    for term in item:
        best[1:] = np.maximum(best[1:], best[:-1] + weights[term] * (stretch == term))
        np.maximum.accumulate(best, out=best)
    return float(best[-1] / total) if total > 0 else 0.0


def rare_weights(items: list[Item], weights: np.ndarray) -> np.ndarray:
    """What each term can add to an item's share, counting only the item's rarest terms.

    The rarest terms holding RARE_PART of an item's weight are enough to tell
    where it may stand: a stretch that shows PARAPHRASE_SHARE of the item
    shows at least PARAPHRASE_SHARE + RARE_PART - 1 of it in these terms.
    Items longer than a passage may be spread over several.
    """
    rare = np.zeros(len(weights), np.float32)
    for item in items:
        terms, times = np.unique(item.terms, return_counts=True)
        order = np.argsort(-weights[terms], kind="stable")
        terms, share = terms[order], (weights[terms] * times)[order] / weights[item.terms].sum()
        terms = terms[:np.searchsorted(np.cumsum(share), RARE_PART) + 1]
        spread = -(-len(item.terms) // PASSAGE_WORDS)
        rare[terms] = np.maximum(rare[terms], weights[terms] / weights[item.terms].sum() * spread)
    return rare


def rich_passages(terms: np.ndarray, rare: np.ndarray) -> np.ndarray:
    """Numbers of the passages that may hold half of an item, all of it being near."""
    needed = PARAPHRASE_SHARE + RARE_PART - 1 - 1e-4
    total = np.concatenate([[0.0], np.cumsum(rare[terms], dtype=float)])
    start = np.arange(max(1, -(-(len(terms) - PASSAGE_WORDS) // STRIDE) + 1)) * STRIDE
    upto = lambda at: total[np.clip(at, 0, len(terms))]
    return np.flatnonzero((upto(start + PASSAGE_WORDS) - upto(start) >= needed / 2)
                          & (upto(start + PASSAGE_WORDS + STRIDE) - upto(start - STRIDE) >= needed))


def _in_chunks(contents: pd.Series, rare: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row of the text, passage number, terms) of the rich passages, a few hundred at a time."""
    chunk, size = [], 0
    for row, content in enumerate(contents):
        terms = np.frombuffer(content, np.int32)
        if len(rich := rich_passages(terms, rare)):
            chunk.append((np.full(len(rich), row), rich, passages(terms)[rich]))
            size += len(rich)
        if size >= 512:
            yield tuple(map(np.concatenate, zip(*chunk)))
            chunk, size = [], 0
    if chunk:
        yield tuple(map(np.concatenate, zip(*chunk)))


def _matrix(rows: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The terms that occur, and the passages as unit vectors over them."""
    terms, column = np.unique(rows, return_inverse=True)
    matrix = np.zeros((len(rows), len(terms)), np.float32)
    np.add.at(matrix, (np.arange(len(rows))[:, None], column.reshape(rows.shape)), weights[rows])
    return terms, matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)


def term_weights(numbered: DataFrame, terms: int) -> np.ndarray:
    """Inverse document frequencies of the benchmark words over all documents; 0 for other words."""

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, rows = np.zeros(terms + 1, np.int64), 0
        for batch in batches:
            for content in batch["terms"]:
                found[np.unique(np.frombuffer(content, np.int32))] += 1
            rows += len(batch)
        found[0] = rows
        yield pd.DataFrame({"term": np.flatnonzero(found), "documents": found[found > 0]})

    documents = np.zeros(terms + 1)
    for term, n in (numbered.select("terms").mapInPandas(counts, "term int, documents long")
                    .groupBy("term").agg(F.sum("documents")).collect()):
        documents[term] = n
    weights = np.log((documents[0] + 1) / (documents + 1)) + 1e-3
    weights[0] = 0.0
    return weights.astype(np.float32)


def latent_block(numbered: DataFrame, items: list[Item], weights: np.ndarray, seed: int = 7) -> Block:
    """Decompose the passages rich in benchmark words, with the items among them.

    With A the weighted passages and S a start matrix of the items and random
    directions, one pass gives A'AS, from which the leading right singular
    vectors of A follow.  Each task adds up its own passages; Spark adds the tasks.
    """
    size = len(weights)
    vectors = np.zeros((len(items), size), np.float32)
    for row, item in zip(vectors, items):
        np.add.at(row, item.terms, weights[item.terms])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    random = np.random.default_rng(seed).standard_normal((size, EXTRA_DIRECTIONS)).astype(np.float32) / np.sqrt(size)
    start = np.hstack([vectors.T, random])
    rare = rare_weights(items, weights)

    def multiplied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(start.shape)
        for batch in batches:
            for _, _, rows in _in_chunks(batch["terms"], rare):
                terms, matrix = _matrix(rows, weights)
                total[terms] += matrix.T @ (matrix @ start[terms])
        used = np.flatnonzero(total.any(axis=1))
        yield pd.DataFrame({"term": used, "image": pd.Series(list(total[used]), dtype=object)})

    summed = (numbered.select("terms").mapInPandas(multiplied, "term int, image array<double>")
              .groupBy("term").agg(vector_to_array(Summarizer.sum(array_to_vector("image"))).alias("image")))
    image = np.zeros(start.shape)
    for term, values in summed.collect():
        image[term] = values
    # The items weigh as much as all passages together, so their directions are among the leading ones.
    heavy = max(1.0, np.linalg.norm(image))
    image += heavy * (vectors.T @ (vectors @ start))
    values, turned = np.linalg.eigh(start.T @ image)
    kept = values > values.max() * 1e-7
    directions, _, _ = np.linalg.svd(image @ (turned[:, kept] / np.sqrt(values[kept])), full_matrices=False)
    latent = vectors @ directions
    return Block(items, rare, directions.astype(np.float32),
                 (latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)).astype(np.float32))


def search(contents: pd.Series, block: Block, weights: np.ndarray) -> Iterator[tuple[int, int, float, int]]:
    """(row of the text, item_id, share, first word of the passage) for every item that a text holds."""
    best: dict[tuple[int, int], tuple[float, int]] = {}
    for owners, numbers, rows in _in_chunks(contents, block.rare):
        terms, matrix = _matrix(rows, weights)
        latent = matrix @ block.directions[terms]
        cosine = latent @ block.latent.T / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
        for passage, at in np.argwhere(cosine >= MIN_COSINE):
            item, first, place = block.items[at], int(numbers[passage]) * STRIDE, (int(owners[passage]), int(at))
            if best.get(place, (0.0, 0))[0] >= SURE_SHARE:
                continue
            text = np.frombuffer(contents.iloc[place[0]], np.int32)
            stretch = text[max(0, first - len(item.terms)):first + PASSAGE_WORDS + len(item.terms)]
            share = in_order_share(item.terms, stretch, weights)
            if share >= SURE_SHARE or (share >= PARAPHRASE_SHARE
                                       and in_order_share(item.answer, stretch, weights) >= SURE_SHARE):
                best[place] = max(best.get(place, (0.0, 0)), (share, first))
    for (row, at), (share, first) in best.items():
        yield row, block.items[at].item_id, share, first


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                         item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Return (key, item_id, share, first_word) for every document and item it holds.

    Documents without an item have no row.  Null and empty texts hold nothing,
    and items without words are never found; an empty benchmark gives no rows.
    """
    items, numbers = benchmark_items(benchmark, item_key, item_text)

    @F.pandas_udf("binary")
    def numbered_terms(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([np.array([numbers.get(w, 0) for w in words(t)], np.int32).tobytes() for t in texts])
        release_memory()

    schema = f"key {docs.schema[key].dataType.simpleString()}, item_id long, share double, first_word int"
    if not items:
        return docs.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)
    numbered = stored(docs.select(F.col(key).alias("key"), numbered_terms(F.col(text)).alias("terms")), "benchmark_terms")
    weights = term_weights(numbered, len(numbers))

    def found_in(block: Block) -> DataFrame:
        def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                hits = [(batch["key"].iloc[row], *hit) for row, *hit in search(batch["terms"], block, weights)]
                yield pd.DataFrame(hits, columns=["key", "item_id", "share", "first_word"])
            release_memory()

        return stored(numbered.mapInPandas(found, schema), "benchmark_hits")

    hits = [found_in(latent_block(numbered, items[i:i + BLOCK_ITEMS], weights)) for i in range(0, len(items), BLOCK_ITEMS)]
    return reduce(DataFrame.unionByName, hits).withColumnRenamed("key", key)


def find_contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_benchmark_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
