"""Personal data: find identifiers, and the terms in their documents that give them away.

Masking an e-mail address is little help when other words of its text appear
nowhere else: whoever knows the words can look the address up.  The corpus
tells how strongly a term reveals an entity.  Their pointwise mutual
information, as a share of the entity's own information, is 1 when the term
occurs only with the entity and about 0 for ordinary words.  Terms above one
threshold are generalised to their kind, above a higher one removed.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.llm.corpus import joined_by_copy, read, stored

# Identifiers first, in the order that sorts spans with equal starts.
KINDS = ("email", "ip", "card", "phone", "removed", "generalised")
IDENTIFIERS = KINDS[:4]

GENERALISE_AT, REMOVE_AT = 0.85, 0.95

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
# Three characters or more without white space and ASCII punctuation; Java and Python read this alike.
_TERM = "[^\\x00-/:-@\\[-`{-\\x7f\\u00a0]{3,}"
_TERMS = re.compile(_TERM)

_SPANS = "array<struct<start int, kind int, end int>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses found from their ``@``, so a long run of letters is read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        local = len(before) - len(before.rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield at - local, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _passes_luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every identifier, sorted; kinds may overlap each other."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in match[0].split(".")):
            spans.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", match[0])
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGITS.sub("", match[0])) <= 15:
            spans.append((match.start(), 3, match.end()))
    return sorted(spans)


def entity(text: str, span: tuple[int, int, int]) -> str:
    """The name of an identifier, equal for those with the same letters and digits."""
    start, kind, end = span
    value = text[start:end]
    return f"{KINDS[kind]} {value.lower() if kind < 2 else _NOT_DIGITS.sub('', value)}"


def free_terms(text: str, spans: list[tuple[int, int, int]]) -> Iterator[re.Match]:
    """Every occurrence of a term that no identifier overlaps."""
    return (m for m in _TERMS.finditer(text)
            if not any(m.start() < e and s < m.end() for s, _, e in _around(spans, m)))


def _around(spans: list[tuple[int, int, int]], match: re.Match) -> list[tuple[int, int, int]]:
    at = bisect_left(spans, (match.start(), 0, 0))
    return spans[max(0, at - len(IDENTIFIERS)):at + len(IDENTIFIERS) + 1]


def _found(text: Column | str) -> Column:
    """The identifiers of each text and, if it has any, its distinct entities and terms."""

    @F.pandas_udf(f"spans {_SPANS}, entities array<string>, terms array<string>")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            spans = identifiers(value)
            rows.append(([dict(zip(("start", "kind", "end"), s)) for s in spans],
                         sorted({entity(value, s) for s in spans}),
                         sorted({m[0] for m in free_terms(value, spans)}) if spans else []))
        return pd.DataFrame(rows, columns=["spans", "entities", "terms"])

    return find(text)


def _marked(text: Column | str, spans: Column | str, removed: Column | str, generalised: Column | str) -> Column:
    """Spans of every occurrence of the terms to remove or generalise."""

    @F.pandas_udf(_SPANS)
    def mark(texts: pd.Series, found: pd.Series, *terms: pd.Series) -> pd.Series:
        rows = []
        for value, known, *listed in zip(texts, found, *terms):
            kinds = {t: KINDS.index(k) for k, part in zip(("removed", "generalised"), listed) for t in _as_list(part)}
            free = free_terms(value, [(s["start"], s["kind"], s["end"]) for s in known]) if kinds else ()
            rows.append([{"start": m.start(), "kind": kinds[m[0]], "end": m.end()} for m in free if m[0] in kinds])
        return pd.Series(rows, dtype=object)

    return mark(text, spans, removed, generalised)


def revealing_terms(found: DataFrame, texts: DataFrame) -> DataFrame:
    """(text_id, term, disclosure) for the terms above GENERALISE_AT of every distinct text with entities.

    ``found`` has ``text_id``, ``entities`` and ``terms`` of every row of
    ``texts``, in which terms are counted.  Copies of a text count once.
    Entities of exactly the same texts are revealed by the same terms, so they
    are weighed as one, and a long list of addresses costs no more than one.
    """
    mentions = stored(found.select("text_id", F.explode("entities").alias("entity")).distinct(), "mentions")
    same_texts = stored(mentions.groupBy("entity").agg(
        F.count("*").alias("n"), F.bit_xor("text_id").alias("x"), F.bit_xor(F.xxhash64("text_id", F.lit(1))).alias("y"))
        .select("entity", F.struct("n", "x", "y").alias("group")), "entities")
    groups = mentions.join(same_texts, "entity").select("text_id", "group").distinct()
    terms = found.select("text_id", F.explode("terms").alias("term")).distinct()
    near = stored(groups.join(terms, "text_id"), "text_terms")
    pairs = stored(near.groupBy("group", "term").agg(F.count("*").alias("together")), "term_pairs")
    ids = found.select("text_id")
    information = F.log2(F.lit(float(ids.distinct().count() + 1)) / F.col("group.n"))
    given_term = F.log2(F.least(F.col("together") / F.col("term_texts"), F.lit(1.0)))
    revealing = stored(pairs.join(_term_texts(texts, ids), "term")
                       .select("group", "term", (1 + given_term / information).alias("disclosure"))
                       .where(F.col("disclosure") >= GENERALISE_AT), "revealing_terms")
    return near.join(revealing, ["group", "term"]).groupBy("text_id", "term").agg(F.max("disclosure").alias("disclosure"))


def _term_texts(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """How many distinct texts hold each term: every copy adds its share of one."""
    copies = stored(ids.groupBy("text_id").agg(F.count("*").alias("copies")).where("copies > 1"), "copied_texts")
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(f"({_TERM})"), 1))
    return (joined_by_copy(texts.withColumn("text_id", F.xxhash64("text")), copies, "text_id", "left", keys=ids)
            .select(F.explode(words).alias("term"), (1.0 / F.coalesce("copies", F.lit(1))).alias("share"))
            .groupBy("term").agg(F.round(F.sum("share")).alias("term_texts")))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``key`` and ``spans`` (start, kind, end; kind indexes KINDS) for every row.

    Offsets are code points, ends exclusive; spans are sorted by start, then
    kind.  Null texts are empty and have no spans.  Rows that repeat key and
    text each get the same spans.
    """
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = stored(texts.select("key", "text", F.xxhash64("text").alias("text_id"), _found("text").alias("found"))
                   .select("key", "text_id", "found.*", F.when(F.size("found.spans") > 0, F.col("text")).alias("text")),
                   "identifiers")
    remove = F.col("disclosure") >= REMOVE_AT
    revealing = stored(revealing_terms(found, texts).groupBy("text_id").agg(
        F.collect_list(F.when(remove, F.col("term"))).alias("removed"),
        F.collect_list(F.when(~remove, F.col("term"))).alias("generalised")), "terms_to_mark")
    added = _marked("text", "spans", "removed", "generalised")
    return joined_by_copy(found, revealing, "text_id", "left").select(
        F.col("key").alias(key), F.array_sort(F.concat("spans", added)).alias("spans"))


def sanitise(text: str | None, spans: list | None) -> str | None:
    """Replace every span (start, kind, end) by a mark; overlapping spans share the first one's mark."""
    if text is None:
        return None
    parts, at = [], 0
    for start, kind, end in spans or ():
        if start >= at:
            mark = KINDS[kind]
            if mark == "generalised":
                mark = "number" if text[start:end].isdigit() else "name" if text[start].isupper() else "word"
            parts += [text[at:start], f"<{mark}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def sanitised(text: Column | str, spans: Column | str) -> Column:
    """The text without its personal data, from the ``spans`` that find_personal_data returns."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([sanitise(t, f and [(s["start"], s["kind"], s["end"]) for s in f])
                          for t, f in zip(texts, map(_as_list, found))], dtype=object)

    return clean(text, spans)


def _as_list(values) -> list:
    return [] if values is None else list(values)


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = find_personal_data(read(spark, data_dir, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(IDENTIFIERS)]
    base = F.filter("spans", lambda s: s["kind"] < len(IDENTIFIERS))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
