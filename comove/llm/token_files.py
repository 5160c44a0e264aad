"""Token files: the ids of a whole corpus, in order, coded in independent batches.

The corpus is a table with one row per batch of whole documents: where the
batch stands, which documents it holds with their numbers of ids, and the
coded ids.  Spark writes and reads it, so it can live in any store, and a
batch lost with an executor is simply coded again.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comove.llm.corpus import read, release_memory, write
from comove.llm.token_coding import decode, encode
from comove.session import new_run_path

END_ID = 2
# A batch closes once its texts have this many characters, which bounds a task's memory.
BATCH_CHARS = 5_000_000
# Words whose ids are kept for the next batches, about 20 MB.
_KNOWN_WORDS = 500_000
# New words are encoded this many at a time, with line feeds between them.
_JOINED_WORDS = 256
# So many of these are encoded at once, as the tokenizer's answers are far larger than the ids.
_JOINED_TEXTS = 16
_PLAIN_WORD = re.compile("[a-z]+")
# Brackets and bars are left where they are, as names such as <|end|> are tokens of their own.
_WORD_AND_MARK = r"""([A-Za-z])([!"'),.:;?])"""


def default_tokenizer() -> str:
    """The vocabulary file that queries use, from the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _words(texts: pa.StringArray) -> pa.ListArray:
    """Each text cut at spaces, line feeds and before the marks that end a word, which makes far fewer distinct words."""
    apart = pc.replace_substring_regex(pc.replace_substring(texts, "\n", " "), _WORD_AND_MARK, r"\1 \2")
    return pc.split_pattern(apart, " ")


class Encoder:
    """A tokenizer that remembers words, as most words of a text have been seen before.

    This takes a vocabulary whose rules look neither across a space nor from a
    letter to a mark after it, so that a text's ids are those of its words and
    marks, in order.  Any other vocabulary is refused with a ValueError.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import AddedToken, Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        own = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        for text in ("to be or not", "to  be", " to", "to ", "1 2 . , !", "Isn't it (to be), or...", "it's. 'Tis", *own):
            if ids(text) != list(chain.from_iterable(map(ids, _words(pa.array([text]))[0].as_py()))):
                raise ValueError(f"the vocabulary reads {text!r} differently from its words")
        # Where the rules leave plain words as they are, the model alone gives their ids in half the time.
        self.plain = all(ids(w) == [t.id for t in self.tokenizer.model.tokenize(w)] for w in ("a", "word", "unforeseeably", "zqxjkv"))
        # Words hold no line feed, so as a token of its own it shows where each of several joined words ends.
        self.tokenizer.add_special_tokens([AddedToken("\n", normalized=False, special=True)])
        self.word_end = self.tokenizer.token_to_id("\n")
        # The ids of all known words follow each other; word i has sizes[i] of them and last occurred in batch used[i].
        self.words, self.ids = pa.array([], pa.string()), np.empty(0, np.int32)
        self.sizes, self.used, self.batches = np.empty(0, np.int32), np.empty(0, np.int32), 0

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word, as little-endian int32."""
        plain = [self.plain and _PLAIN_WORD.fullmatch(w) is not None for w in words]
        others = self._encode_joined([w for w, p in zip(words, plain) if not p])
        model = self.tokenizer.model
        for word, is_plain in zip(words, plain):
            yield array("i", [t.id for t in model.tokenize(word)]).tobytes() if is_plain else next(others)

    def _encode_joined(self, words: list[str]) -> Iterator[bytes]:
        joined = ["\n".join([*words[i:i + _JOINED_WORDS], ""]) for i in range(0, len(words), _JOINED_WORDS)]
        answers = (self.tokenizer.encode_batch_fast(joined[i:i + _JOINED_TEXTS], add_special_tokens=False)
                   for i in range(0, len(joined), _JOINED_TEXTS))
        for found in chain.from_iterable(answers):
            ids = np.array(found.ids, np.int32)
            ends = 4 * np.flatnonzero(ids == self.word_end)
            content, start = ids.tobytes(), 0
            for end in ends.tolist():
                yield content[start:end]
                start = end + 4

    def _places(self, words: pa.StringArray) -> np.ndarray:
        """Where each of some distinct words stands among the known ones; new words are encoded and added."""
        place = pc.index_in(words, value_set=self.words)
        new = words.filter(place.is_null())
        coded = list(self.encode_words(new.to_pylist()))
        places = place.fill_null(-1).to_numpy(zero_copy_only=False).copy()
        places[places < 0] = len(self.words) + np.arange(len(new))
        self.words = pa.concat_arrays([self.words, new])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(coded), np.int32)])
        self.sizes = np.concatenate([self.sizes, np.array([len(c) // 4 for c in coded], np.int32)])
        self.batches += 1
        self.used = np.concatenate([self.used, np.zeros(len(new), np.int32)])
        self.used[places] = self.batches
        return places

    def _forget(self) -> None:
        """Keep the half of the words that occurred last."""
        kept = np.zeros(len(self.words), bool)
        kept[np.argsort(-self.used, kind="stable")[:_KNOWN_WORDS // 2]] = True
        self.ids = self.ids[np.repeat(kept, self.sizes)]
        self.words, self.sizes, self.used = self.words.filter(pa.array(kept)), self.sizes[kept], self.used[kept]

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by END_ID, and the number of ids per text."""
        words = _words(texts)
        text_ends = np.cumsum(pc.list_value_length(words).to_numpy())
        words = words.flatten().dictionary_encode()
        place = self._places(words.dictionary)[words.indices.to_numpy()]
        del words
        # One entry more than there are words stands for the end of a text.
        place = np.insert(place, text_ends, len(self.words))
        sizes, ids = np.append(self.sizes, np.int32(1)), np.append(self.ids, np.int32(END_ID))
        taken = sizes[place]
        before = np.cumsum(taken) - taken
        shift = (np.cumsum(sizes) - sizes)[place] - before
        found = ids[np.arange(taken.sum(), dtype=np.int32) + np.repeat(shift.astype(np.int32), taken)]
        ends = before[text_ends + np.arange(len(texts))] + 1
        if len(self.words) > _KNOWN_WORDS:
            self._forget()
        return found, np.diff(ends, prepend=0)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """The encoder of this process, so that tasks that follow each other share its words."""
    return Encoder(definition)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, order: list[str | Column], key: str = "doc_id",
                 text: str = "text") -> None:
    """Encode every text and write the ids to ``folder`` in the given order of documents.

    A null text is empty and leaves only END_ID; repeated rows are all written.
    ``order`` should tell rows apart, or equal ones follow each other arbitrarily.
    The vocabulary must be one that Encoder takes.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    Encoder(definition)
    shared = spark.sparkContext.broadcast(definition)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = _encoder(shared.value), 0
        held, size = [], 0

        def row() -> pa.RecordBatch:
            keys, texts = (pa.concat_arrays([h.column(i) for h in held]) for i in range(2))
            ids, counts = encoder.encode(texts)
            # The words of a batch took far more memory than its ids need.
            release_memory()
            return pa.RecordBatch.from_pydict({
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "number": pa.array([number], pa.int32()),
                "ids": pa.array([len(ids)], pa.int64()), "keys": pa.ListArray.from_arrays([0, len(keys)], keys),
                "counts": pa.ListArray.from_arrays([0, len(counts)], pa.array(counts, pa.int64())),
                "content": pa.array([encode(ids)], pa.binary())})

        for batch in batches:
            while len(batch):
                sizes = size + np.cumsum(pc.utf8_length(batch.column(1)).to_numpy())
                taken = int(np.searchsorted(sizes, BATCH_CHARS)) + 1
                held.append(batch.slice(0, taken))
                size, batch = sizes[:taken][-1], batch.slice(taken)
                if size >= BATCH_CHARS:
                    yield row()
                    held, size, number = [], 0, number + 1
        if held:
            yield row()
            held.clear()
        release_memory()

    kind = docs.schema[key].dataType.simpleString()
    places = [F.col(o).alias(f"o{i}") if isinstance(o, str) else o.alias(f"o{i}") for i, o in enumerate(order)]
    names = [f"o{i}" for i in range(len(order))]
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), *places)
    write(rows.repartitionByRange(*names).sortWithinPartitions(*names).select("key", "text")
          .mapInArrow(coded, f"part int, number int, ids long, keys array<{kind}>, counts array<long>, content binary"), folder)


def read_tokens(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """(key, start, ids) per document: the number of ids before it, and its own as little-endian uint32."""
    batches = spark.read.parquet(folder)
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    parts = batches.groupBy("part").agg(F.sum("ids").alias("ids")).select(
        "part", F.coalesce(F.sum("ids").over(earlier(Window.orderBy("part"))), F.lit(0)).alias("part_start"))
    starts = (batches.select("part", "number", "ids").join(parts, "part")
              .select("part", "number", (F.col("part_start") + F.coalesce(F.sum("ids").over(
                  earlier(Window.partitionBy("part").orderBy("number"))), F.lit(0))).alias("start")))

    def decoded(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rows:
            for keys, counts, content, start in batch.itertuples(index=False):
                ids, ends = decode(content).astype("<u4"), np.cumsum(counts)
                yield pd.DataFrame({"key": keys, "start": start + ends - counts,
                                    "ids": [ids[e - n:e].tobytes() for e, n in zip(ends, counts)]})
        release_memory()

    kind = batches.schema["keys"].dataType.elementType.simpleString()
    return (batches.join(starts, ["part", "number"]).select("keys", "counts", "content", "start")
            .mapInPandas(decoded, f"key {kind}, start long, ids binary").withColumnRenamed("key", key))


def described(tokens: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, start, n_tokens, ids_crc32) of what read_tokens returns."""
    return tokens.select(key, "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.crc32("ids").alias("ids_crc32"))


def encode_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all documents in order of doc_id and describe what the files hold."""
    folder = new_run_path(spark, "llm", "document_tokens")
    write_tokens(read(spark, data_dir, "documents"), folder, tokenizer or default_tokenizer(), ["doc_id"])
    return described(read_tokens(spark, folder))
