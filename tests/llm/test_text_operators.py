"""The text operators on small invented rows, against brute force, exact round trips and held-out labels."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from comove.llm import (corpus, decontamination, fingerprints, graphs, languages, mixing, near_duplicates, privacy,
                        quality, sharding, token_coding, token_files, urls)

DOCS = "doc_id long, text string, lang string, source string, slot string, shard int"


def docs_of(spark, texts, source="web"):
    return spark.createDataFrame([(i, t, "en", source, "x", 7) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, wordless, very long and repeated texts, and columns named like results."""
    return docs_of(spark, [None, "", "!!! ???", "one", "one", "long " * 60_000, "tab\tand  spaces", "𝒳 😀 é"])


# ------------------------------------------------------------------ stored results

def test_python_functions_get_long_texts_in_small_batches(spark):
    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts), pa.int64())

    texts = spark.range(10, 60, numPartitions=1).select(F.repeat(F.col("id").cast("string"), 500_000).alias("text"))
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    sizes = corpus.stored(texts.select(batch_bytes("text").alias("bytes")), "batch_sizes")
    assert sizes.count() == 50
    assert sizes.agg(F.max("bytes")).first()[0] < 10_000_000
    assert spark.conf.get(setting) == before


# ------------------------------------------------------------------ urls

def test_url_rules_longest_place_wins(spark):
    rows = [(1, "https://a.example.org/es/x"), (2, "http://EXAMPLE.org/en/17?q#f"), (3, "https://b.org/"),
            (4, "https://x.com/fr/1"), (5, "https://x.com/de/1"), (6, "https://cheap-pills.net/a"), (7, None),
            (8, "no scheme"), (9, "https://notexample.org/es/"), (10, "https://b.org")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in urls.judge_urls(pages, urls.compile_rules()).collect()}
    assert found == {
        1: ("example.org/es/", "block"), 2: ("example.org/en/1", "block"), 3: ("org/", "allow"),
        4: ("com/fr/", "allow"), 5: ("com/de/", "block"), 6: (None, "block"), 7: (None, "allow"),
        8: (None, "allow"), 9: ("org/", "allow"), 10: (None, "allow")}


def test_token_index_finds_what_all_rules_find():
    rules = urls.compile_rules(patterns=[*urls.PATTERNS, "spam", "*bad*.html", "^a^b^"])
    index = urls.RuleIndex(rules, {"org": 100, "com": 80})
    every = urls.RuleIndex([urls.Rule(r.name, r.verdict, r.regex, (), r.rank, r.is_place) for r in rules], {})
    draw = random.Random(1)
    for _ in range(3000):
        host = ".".join(draw.choices(["example", "org", "com", "a", "pills", "xspam"], k=draw.randint(0, 4)))
        path = "".join(draw.choices(["/", "es", "en", "1", "a", "b", "-", "bad", ".html", "wiki"], k=draw.randint(0, 6)))
        assert index.judge(host, path) == every.judge(host, path)


@pytest.mark.parametrize("line, fitting, other", [
    ("||ads.example^", ["ads.example/", "a.ads.example/x", "ads.example"], ["ads.example.org/", "bads.example/", "x.org/ads.example"]),
    ("||x.org/promo/", ["www.x.org/promo/1"], ["x.org/a/promo/"]),
    ("|https://x.org/a", ["x.org/ab"], ["www.x.org/a"]),
    (".exe|", ["x.org/setup.exe"], ["x.org/setup.exe/about"]),
    ("/banner/*/img^", ["x.org/banner/7/img", "x.org/banner/a/b/img/1"], ["x.org/banner/img", "x.org/banner/7/img_1"]),
    ("||whole.org^$document", ["whole.org/"], ["part.org/"]),
])
def test_filter_list_lines(line, fitting, other):
    index = urls.RuleIndex([urls.filter_list_rule(line)], {})
    judged = lambda url: index.judge(*re.fullmatch("([^/]*)(.*)", url).groups())[1]
    assert [judged(u) for u in fitting + other] == ["block"] * len(fitting) + ["allow"] * len(other)


def test_filter_list_file_judges_pages(spark, scratch):
    lines = ["! comment", "[Adblock Plus 2.0]", "", "x.org##.banner", "||part.org^$third-party", "/ads[0-9]/",
             "||x.org^", "||x.org^", "@@||good.x.org^"]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{scratch}/list")
    pages = [(1, "https://x.org/1"), (2, "https://good.x.org/1"), (3, "https://part.net/"), (4, "https://b.x.org/es/")]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    assert [r.name for r in urls.read_filter_list(spark, f"{scratch}/list")] == ["@@||good.x.org^", "||x.org^"]
    # A place rule goes before all patterns: org/ allows every page of x.org.
    found = urls.judge_pages(spark, scratch, f"{scratch}/list").collect()
    assert {r.page_id: (r.verdict, r.rule) for r in found} == {
        1: ("allow", "org/"), 2: ("allow", "org/"), 3: ("allow", None), 4: ("allow", "org/")}
    rules = urls.read_filter_list(spark, f"{scratch}/list")
    found = urls.judge_urls(corpus.read(spark, scratch, "pages"), rules).collect()
    assert {r.page_id: (r.verdict, r.pattern) for r in found} == {
        1: ("block", "||x.org^"), 2: ("allow", "@@||good.x.org^"), 3: ("allow", None), 4: ("block", "||x.org^")}


# ------------------------------------------------------------------ joins with copies

@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_with_frequent_keys_equals_plain_join(spark, how):
    rows = spark.createDataFrame([(i, 1 if i % 3 else i) for i in range(900)], "id long, k long")
    values = spark.createDataFrame([(k, str(k)) for k in range(0, 900, 2)] + ([(1, "one")] if how == "inner" else []), "k long, v string")
    found = corpus.joined_by_copy(rows, values, "k", how)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, rows.join(values, "k", how).collect()), key=str)


# ------------------------------------------------------------------ personal data

BASE_PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                 r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_identifiers(text):
    found = []
    for kind, pattern in enumerate(BASE_PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            if (kind == 0 or (kind == 1 and all(int(p) < 256 for p in m[0].split(".")))
                    or (kind == 2 and 14 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0)
                    or (kind == 3 and 10 <= len(digits) <= 15)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_identifiers_equal_plain_patterns():
    draw = random.Random(2)
    # Made-up fragments of addresses and numbers.
    pieces = ["@", ".", "a", "b-", "_", "1", "23", " ", "+", "-", "(", ")", "4111 1111 1111 1111", "255", ".com", "300", "é", "0"]
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randint(0, 25)))
        assert privacy.identifiers(text) == plain_identifiers(text)


def test_terms_that_reveal_an_address_are_marked(spark):
    # Made-up people and addresses.
    texts = [f"{a} wrote to Zorblatt at z@example.com {b}" for a, b in (("someone", "today"), ("nobody", "again"))]
    texts += ["someone wrote to nobody today and again at noon"] * 30
    found = privacy.find_personal_data(docs_of(spark, texts))
    assert found.columns == ["doc_id", "spans"]
    clean = {r.doc_id: r.text for r in docs_of(spark, texts).join(found, "doc_id")
             .select("doc_id", privacy.sanitised("text", "spans").alias("text")).collect()}
    assert clean[0] == "someone wrote to <removed> at <email> today"
    assert clean[5] == texts[5]


def test_an_address_of_one_text_is_protected_and_copies_add_no_evidence(spark):
    # Made-up people and addresses.
    texts = ["someone wrote to Zorblatt at z@example.com today"] * 3
    texts += [f"someone wrote to nobody today and again at noon {i}" for i in range(30)]
    docs = docs_of(spark, texts)
    clean = {r.doc_id: r.text for r in docs.join(privacy.find_personal_data(docs), "doc_id")
             .select("doc_id", privacy.sanitised("text", "spans").alias("text")).collect()}
    assert [clean[i] for i in range(3)] == ["someone wrote to <removed> at <email> today"] * 3
    assert clean[5] == texts[5]


def test_revealing_terms_are_marked_in_the_whole_document(spark):
    # Made-up people and addresses.
    filler = "someone wrote to nobody today and again at noon " * 20
    texts = [f"Zorblatt {filler}z@example.com {filler}Zorblatt", *[f"{filler}{i}" for i in range(30)]]
    docs = docs_of(spark, texts)
    clean = {r.doc_id: r.text for r in docs.join(privacy.find_personal_data(docs), "doc_id")
             .select("doc_id", privacy.sanitised("text", "spans").alias("text")).collect()}
    assert clean == {**dict(enumerate(texts)), 0: f"<removed> {filler}<email> {filler}<removed>"}


def test_personal_data_of_odd_rows(odd_docs):
    assert {r.doc_id: r.spans for r in privacy.find_personal_data(odd_docs).collect()} == {i: [] for i in range(8)}


# ------------------------------------------------------------------ fingerprints

def plain_marks(grams, window):
    kept = []
    for start in range(max(1, len(grams) - window + 1)):
        part = grams[start:start + window]
        place = max(i for i, g in enumerate(part) if g == min(part))
        if (start + place, part[place]) not in kept:
            kept.append((start + place, part[place]))
    return kept


def test_fingerprint_keeps_rightmost_window_minima(spark):
    draw = random.Random(3)
    texts = [" ".join(draw.choices("abc", k=n)) for n in (1, 3, 4, 5, 11, 12, 40, 200)]
    marks = fingerprints.fingerprint(F.col("text"))
    rows = docs_of(spark, texts).select("text", F.transform(marks, lambda m: F.struct(
        fingerprints.mark_position(m), fingerprints.mark_hash(m))).alias("m"))
    gram = fingerprints.fingerprint(F.col("text"), window=1)
    hashes = {r.text: r.h for r in docs_of(spark, texts).select(
        "text", F.transform(gram, fingerprints.mark_hash).alias("h")).collect()}
    for row in rows.collect():
        assert [tuple(m) for m in row.m] == plain_marks(hashes[row.text], fingerprints.WINDOW)


def test_fingerprints_of_odd_rows(odd_docs):
    marks = fingerprints.fingerprint(F.coalesce("text", F.lit("")))
    sizes = {r[0]: r[1] for r in odd_docs.select("doc_id", F.size(marks)).collect()}
    assert sizes[0] == sizes[1] == 0 and all(sizes[i] > 0 for i in range(2, 8))


# ------------------------------------------------------------------ languages and quality

def test_languages_of_held_out_documents(spark, medium_dir):
    rows = corpus.read(spark, medium_dir, "documents").join(
        languages.identify_documents(spark, medium_dir), "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert np.mean([r.accepted for r in rows]) > 0.97


def test_languages_of_odd_rows(spark, odd_docs):
    found = odd_docs.select("doc_id", languages.identified("text", {"en": b"one long tab", "de": b"ein"}).alias("f"))
    predicted = {r.doc_id: r.f for r in found.collect()}
    assert [predicted[i].lang_pred for i in range(3)] == ["und"] * 3 and not predicted[0].accepted
    assert languages.fit_dictionaries(odd_docs.limit(0)) == {}
    assert languages.Languages({}).identify("text") == ("und", 0.0)


def test_very_long_texts_keep_their_margin():
    draw = random.Random(10)
    words = {l: ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 9))) for _ in range(2000)] for l in ("en", "de")}
    found = languages.Languages({l: " ".join(draw.choices(w, k=8000)).encode() for l, w in words.items()})
    for size in (300, 1_000_000):
        language, margin = found.identify(" ".join(draw.choices(words["de"], k=size)))
        assert language == "de" and margin >= languages.MIN_MARGIN


def test_quality_of_held_out_documents(spark, medium_dir):
    rows = corpus.read(spark, medium_dir, "labels").join(
        quality.score_documents(spark, medium_dir), "doc_id").where("held_out").collect()
    assert np.mean([r.quality == r.predicted for r in rows]) > 0.95


def test_density_difference_equals_the_formula():
    draw = np.random.default_rng(4)
    rows, covariance = draw.normal(size=(5, 3)), np.cov(draw.normal(size=(3, 50)))
    density = quality.ClassDensity.of(np.ones(3), covariance, 0.25)
    centred = rows - 1
    expected = (np.log(0.25) - 0.5 * np.log(np.linalg.det(covariance))
                - 0.5 * np.einsum("ni,ij,nj->n", centred, np.linalg.inv(covariance), centred))
    assert np.allclose(density.log_density(rows), expected)


def test_quality_without_labels_is_undecided(odd_docs):
    rows = odd_docs.select("doc_id", quality.statistics_of("text").alias("s")).select("doc_id", "s.*")
    model = quality.fit_quality(rows.withColumn("quality", F.lit(1)))
    assert {r[0] for r in rows.select(quality.quality_score(model)).collect()} == {0.5}


# ------------------------------------------------------------------ near duplicates

def plain_shingles(text):
    w = near_duplicates.words(text)
    return set(zip(*(w[i:] for i in range(5)))) if len(w) >= 5 else {tuple(w)} - {()}


def plain_similarity(a, b):
    return len(a & b) / len(a | b) if a & b else 0.0


def test_hashed_shingles_equal_sets():
    draw = random.Random(15)
    texts = [" ".join(draw.choices("abc", k=draw.randint(0, 30))) for _ in range(300)] + [None, "x " * 40]
    hashed = list(near_duplicates.hashed_shingles(texts))
    assert len(hashed) == len(texts)
    for (a, x), (b, y) in zip(zip(texts, hashed), zip(texts[1:], hashed[1:])):
        assert len(x) == len(plain_shingles(a)) and len(np.intersect1d(x, y)) == len(plain_shingles(a) & plain_shingles(b))
        assert near_duplicates.similar(x, y) == (plain_similarity(plain_shingles(a), plain_shingles(b)) >= 0.8)


def test_shingles_take_memory_for_a_few_texts_at_a_time():
    texts = [" ".join(f"w{i * j % 9973}" for j in range(400)) for i in range(1000)]
    tracemalloc.start()
    assert sum(1 for _ in near_duplicates.hashed_shingles(texts)) == len(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 25_000_000


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(5)
    texts = []
    for size in (30, 60, 120, 200):
        base = [f"w{draw.randint(0, 5000)}" for _ in range(size)]
        for _ in range(12):
            edited = list(base)
            for at in draw.sample(range(size), draw.choice((0, 1, size // 40, size // 15))):
                edited[at] = f"w{draw.randint(0, 5000)}"
            texts.append(" ".join(edited))
    for _ in range(12):
        # One text of each pair repeats a passage that the other holds once or not at all.
        base = [f"w{draw.randint(0, 5000)}" for _ in range(120)]
        texts += [" ".join(base), " ".join(base + base[-24:] * 50), " ".join(base + [f"w{draw.randint(0, 5000)}" for _ in range(12)] * 50)]
    texts += [None, "", "?", "?", "A b", "a  B!"]
    known = [plain_shingles(t) for t in texts]
    parent = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            same = not known[a] and (texts[a] or "") == (texts[b] or "")
            if same or plain_similarity(known[a], known[b]) >= 0.8:
                old, new = max(parent[a], parent[b]), min(parent[a], parent[b])
                parent = [new if p == old else p for p in parent]
    found = near_duplicates.near_duplicate_classes(docs_of(spark, texts))
    assert {r.doc_id: r.class_id for r in found.collect()} == dict(enumerate(parent))


def test_registers_estimate_probability_jaccard():
    texts = [["a", "b", "c", "d", "e"] + [f"x{i}" for i in range(300)], [f"x{i}" for i in range(300)] + [f"y{i}" for i in range(100)]]
    found = near_duplicates.registers(*near_duplicates.weighted_shingles(texts), 2)
    exact = 296 / (301 + 396 - 296)
    weighted = sum(1 / max(1, 396 / 301) for _ in range(296)) / 301  # equal weights: the longer text dilutes each
    assert min(exact, weighted) - 0.12 < np.mean(found[0] == found[1]) < max(exact, weighted) + 0.12


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (200, 200)]
    found = dict(map(tuple, graphs.components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


# ------------------------------------------------------------------ decontamination

ITEM = "Which river runs past the old granary of Velmora before it joins the northern lake? The river Quenth."


def test_benchmark_items_are_found_and_clean_texts_left(spark):
    draw = random.Random(6)
    plain = lambda n: " ".join(draw.choices([f"word{i}" for i in range(400)] + ["the", "of", "it"] * 40, k=n))
    paraphrase = ITEM.replace("runs past", "flows by").replace("before it joins", "and joins")
    texts = [plain(200), f"{plain(150)} {ITEM.upper()} {plain(90)}", f"{plain(40)} {paraphrase}", ITEM, None, "",
             f"{plain(100)} the old river joins it", *[plain(150) for _ in range(20)]]
    benchmark = spark.createDataFrame([(1, ITEM), (2, None), (3, ""), (4, plain(30))], "item_id long, text string")
    found = decontamination.find_benchmark_items(docs_of(spark, texts), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 1), (2, 1), (3, 1)]
    assert decontamination.find_benchmark_items(docs_of(spark, texts), benchmark.limit(0)).count() == 0


def test_paraphrased_items_of_one_sentence_are_found_by_their_last_words(spark):
    draw = random.Random(16)
    plain = lambda n: " ".join(draw.choices([f"word{i}" for i in range(400)], k=n))
    item = "Seven lanterns guard the northern gate of Velmora while the river Quenth freezes below"
    paraphrase = item.replace("guard", "watch").replace("northern", "upper").replace("while", "as")
    end_changed = item.replace("Quenth freezes below", "slowly turns hard")
    texts = [f"{plain(50)} {paraphrase} {plain(30)}", f"{plain(50)} {end_changed} {plain(30)}", *[plain(100) for _ in range(20)]]
    found = decontamination.find_benchmark_items(docs_of(spark, texts), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert [r.doc_id for r in found.collect()] == [0]


def test_benchmark_searched_in_several_blocks(spark, small_dir, monkeypatch):
    found = lambda: sorted((r.doc_id, r.item_id) for r in decontamination.find_contaminated_documents(spark, small_dir).collect())
    whole = found()
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", 50)
    assert whole and found() == whole


def test_in_order_share_is_a_weighted_subsequence():
    weights = np.array([0, 1, 2, 3], np.float32)
    assert decontamination.in_order_share(np.array([1, 2, 3]), np.array([3, 1, 0, 3]), weights) == pytest.approx(4 / 6)


# ------------------------------------------------------------------ mixing and sharding

def test_every_block_keeps_its_window_and_share():
    draw = random.Random(7)
    for _ in range(40):
        shares = {f"s{i}": draw.choice((1, 2, 3, 10, 50)) for i in range(draw.randint(1, 9))}
        period, slots = sum(shares.values()), mixing.period_slots(shares)
        assert sorted(s for v in slots.values() for s in v) == list(range(period))
        for source, taken in slots.items():
            for block, slot in enumerate(taken):
                release, deadline = mixing.window(block, shares[source], period)
                assert release <= slot < deadline
            for upto in range(period + 1):
                assert abs(sum(s < upto for s in taken) - upto * shares[source] / period) < 1


def test_mixing_keeps_every_row(spark, odd_docs):
    docs = odd_docs.unionByName(docs_of(spark, ["a" * 50] * 40, source=None))
    found = mixing.scheduled(docs, block_bytes=500)
    assert found.where("slot < release or slot >= deadline").count() == 0
    assert found.select("row.*").exceptAll(docs).count() == 0 and found.count() == docs.count()
    assert mixing.scheduled(docs.limit(0), shares={"web": 1}).count() == 0
    assert mixing.scheduled(docs, shares={"web": 3, "": 1}).count() == docs.count()
    with pytest.raises(ValueError, match="do not name"):
        mixing.scheduled(docs, shares={"web": 1})


def test_shards_are_even_and_numbered_without_gaps(spark, medium_dir, scratch):
    sharding.write_shards(corpus.read(spark, medium_dir, "documents"), f"{scratch}/s", 8, file_bytes=50_000)
    rows = sharding.read_shards(spark, f"{scratch}/s").select("shard", "slot", "doc_id", F.octet_length("text").alias("n")).collect()
    for shard in range(8):
        places = sorted(r.slot for r in rows if r.shard == shard)
        assert places == list(range(len(places)))
    loads = [sum(r.n + 1 for r in rows if r.shard == s) for s in range(8)]
    assert max(loads) - min(loads) < 0.02 * max(loads) and len({r.doc_id for r in rows}) == len(rows) == 1000


def test_shards_of_odd_rows(spark, odd_docs, scratch):
    sharding.write_shards(odd_docs.unionByName(odd_docs), f"{scratch}/odd", 3)
    assert sharding.read_shards(spark, f"{scratch}/odd").count() == 16
    sharding.write_shards(odd_docs.limit(0), f"{scratch}/none", 3)
    assert sharding.read_shards(spark, f"{scratch}/none").columns == sharding.read_shards(spark, f"{scratch}/odd").columns
    assert sharding.read_shards(spark, f"{scratch}/none").count() == 0


def test_growing_moves_slots_only_to_the_new_shard():
    draw = random.Random(8)
    sizes = {slot: draw.randint(1, 100) for slot in range(500)}
    before = sharding.SlotMap.even(5, 500).rebalanced(sizes)
    after = before.grown(sizes)
    moved = [new for old, new in zip(before.shard_of, after.shard_of) if old != new]
    assert set(moved) == {5} and after.version == before.version + 1
    assert max(after.loads(sizes)) - min(after.loads(sizes)) < 0.05 * max(after.loads(sizes))


# ------------------------------------------------------------------ token files

def test_coded_ids_come_back():
    draw = np.random.default_rng(9)
    for ids in ([], [5], [5] * 3000, draw.integers(0, 65536, 5000), [1, 2, 3] * 2000):
        assert token_coding.decode(token_coding.encode(np.array(ids, int))).tolist() == list(ids)


def test_blocks_are_read_alone_and_damage_is_noticed():
    ids = np.arange(5000) % 700
    content = token_coding.encode(ids, block_ids=1000)
    assert token_coding.decode(content, [3]).tolist() == ids[3000:4000].tolist()
    damaged = bytearray(content)
    damaged[-500] ^= 255
    assert token_coding.decode(bytes(damaged), [0]).tolist() == ids[:1000].tolist()
    with pytest.raises(ValueError, match="damaged"):
        token_coding.decode(bytes(damaged))


def test_joined_words_get_the_ids_of_single_words():
    from tokenizers import Tokenizer

    with open(token_files.default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    draw = random.Random(17)
    # Made-up words, special marks and white space other than blanks among them.
    pieces = ["a", "'s", "É", "e\u0301", "7", "<|endoftext|>", "\t", "\r", "\u2028", "!?", "\u0130", "中", "\0"]
    words = ["", *{"".join(draw.choices(pieces, k=draw.randint(1, 5))) for _ in range(2000)}]
    single = [e.ids for e in Tokenizer.from_str(definition).encode_batch(words, add_special_tokens=False)]
    joined = token_files.Encoder(definition).encode_words(words)
    assert [np.frombuffer(i, np.int32).tolist() for i in joined] == single


def test_known_words_are_not_tokenised_again(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "_KNOWN_WORDS", 12)
    with open(token_files.default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    encoder, tokenizer, asked = token_files.Encoder(definition), Tokenizer.from_str(definition), []
    encode_words = encoder.encode_words
    monkeypatch.setattr(encoder, "encode_words", lambda words: encode_words(asked.append(words) or words))
    for texts in (["red, green.", "", "blue"], ["blue, red. green"], ["a<|endoftext|>b it's (one), Two;three\nÉté. 12.5", "x y z!"],
                  ["red 'tis z", "blue"]):
        ids, counts = encoder.encode(pa.array(texts))
        expected = [tokenizer.encode(t, add_special_tokens=False).ids + [token_files.END_ID] for t in texts]
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == expected
    assert asked[1] == []


def test_token_files_hold_what_the_tokenizer_gives(spark, odd_docs, scratch):
    from tokenizers import Tokenizer

    path = token_files.default_tokenizer()
    docs = odd_docs.unionByName(spark.createDataFrame([(100, "it's <|endoftext|> x\n\ný", "", "", "", 0)], DOCS))
    token_files.write_tokens(docs, f"{scratch}/ids", path, ["doc_id"])
    found = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_tokens(spark, f"{scratch}/ids").collect()}
    start, tokenizer = 0, Tokenizer.from_file(path)
    for row in docs.orderBy("doc_id").collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert found[row.doc_id] == (start, ids)
        start += len(ids)


def test_pipeline_on_a_small_corpus(spark, small_dir):
    import corpus_pipeline

    docs = corpus.read(spark, small_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus.stored(stage(spark, docs, small_dir), "test_stage")
        assert kept.columns == docs.columns and 0.7 * docs.count() < kept.count() <= docs.count(), name
        docs = kept
    last = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert last.count() == docs.count()
