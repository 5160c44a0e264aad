"""Language identification by compression.

A text compresses best with a dictionary of its own language.  For every
learned language a zstandard raw-content dictionary is cut from sample texts;
a text gets the language whose dictionary makes it smallest, and is rejected
when the runner-up comes too close.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.llm.corpus import read

UNDETERMINED = "und"

DICTIONARY_BYTES = 64 << 10
# About this many distinct texts per language are read for its dictionary, a stretch of up to this many characters of each.
SAMPLE_TEXTS, SAMPLE_CHARS = 160, 1000
# Texts are rejected when the best dictionary saves less than this share over the second best.
MIN_MARGIN = 0.005

_LEVEL = 5
_NO_LETTERS = re.compile(r"[\W\d_]+")
# Zstandard stores a block as it is unless compression gains a few bytes.  A
# constant run that always gains them lets very short texts show differences.
_PADDING = b"0123456789" * 20
# A dictionary saves only so many bytes, however long the text.  Long texts are
# compressed in pieces of this many bytes, each with the dictionary anew.
_PIECE_BYTES = DICTIONARY_BYTES


def letters(text: str | None) -> str:
    """The text's words in lower case, without digits, marks and punctuation."""
    return _NO_LETTERS.sub(" ", (text or "").lower())


def fit_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """One dictionary per non-null language, most frequent language first.

    The sample per language is bounded by SAMPLE_TEXTS (on average) and
    SAMPLE_CHARS; copies of a text count once.  The hash of a text decides
    whether it is chosen, which stretch of it is read, and its place in the
    dictionary, so the same table gives the same dictionaries.  Languages
    whose texts have no letters are left out.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("hash")).dropna()
    counts = {r.lang: (r.rows, max(1, r.texts)) for r in rows.groupBy("lang").agg(
        F.count("*").alias("rows"), F.approx_count_distinct("hash").alias("texts")).collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for l, (_, n) in counts.items() for x in (l, min(1.0, SAMPLE_TEXTS / n))])
    spread = F.pmod("hash", F.lit(1 << 20)) / float(1 << 20)
    start = F.pmod(F.xxhash64("hash"), F.greatest(F.char_length("text") - SAMPLE_CHARS + 1, F.lit(1))).cast("int") + 1
    sample = (rows.where(spread < F.element_at(share, F.col("lang")))
              .select("lang", "hash", F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("text")).distinct().collect())
    found = {}
    for language in sorted(counts, key=lambda l: (-counts[l][0], l)):
        content = "\n".join(letters(r.text) for r in sorted(sample, key=lambda r: r.hash) if r.lang == language)
        if any(map(str.isalpha, content)):
            found[language] = content.encode()[:DICTIONARY_BYTES]
    return found


class Languages:
    """Compressors loaded with one dictionary each."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self.compressors = {}
        for language, content in dictionaries.items():
            loaded = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            loaded.precompute_compress(level=_LEVEL)
            self.compressors[language] = zstandard.ZstdCompressor(
                level=_LEVEL, dict_data=loaded, write_content_size=False, write_dict_id=False, write_checksum=False)

    def identify(self, text: str | None) -> tuple[str, float]:
        """The language and the share of bytes it saves over the runner-up."""
        words = letters(text)
        if not self.compressors or not any(map(str.isalpha, words)):
            return UNDETERMINED, 0.0
        content = words.encode("utf-8", "replace")
        pieces = [_PADDING + content[i:i + _PIECE_BYTES] for i in range(0, len(content), _PIECE_BYTES)]
        # Equal sizes keep the order of the dictionaries: the more frequent language wins.
        sizes = sorted(((sum(len(c.compress(p)) for p in pieces), i, language)
                        for i, (language, c) in enumerate(self.compressors.items())))
        return sizes[0][2], 1.0 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0


def identified(text: Column | str, dictionaries: Mapping[str, bytes]) -> Column:
    """A struct of ``lang_pred`` (``und`` for null and for texts without letters),
    ``score`` (0 to 1, the margin) and ``accepted`` for each text."""

    @F.arrow_udf("lang_pred string, score double, accepted boolean")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages = Languages(dictionaries)
        for texts in batches:
            # One text at a time becomes a string, so that a batch is held only once.
            found = pd.DataFrame([languages.identify(t.as_py()) for t in texts], columns=["lang_pred", "score"])
            accepted = (found.lang_pred != UNDETERMINED) & (found.score >= MIN_MARGIN)
            yield pa.StructArray.from_arrays([pa.array(found.lang_pred, pa.string()), pa.array(found.score, pa.float64()),
                                              pa.array(accepted, pa.bool_())], ["lang_pred", "score", "accepted"])

    return identify(text)


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them.

    Returns doc_id, held_out (not learned from), lang_pred, score and accepted.
    """
    docs = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    dictionaries = fit_dictionaries(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), identified("text", dictionaries).alias("_found"))
            .select("doc_id", "held_out", "_found.*"))
