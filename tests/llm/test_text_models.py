"""Language, quality, personal data, fingerprints, mixing and sharding, on rows made up for the tests."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from statwarden.llm import fingerprints, language, mixing, personal_data, quality, sharding

WORDS = {"xx": "ba be bi bo bu", "yy": "kra kre kri kro kru"}


def _text(rng, lang, words=40):
    return " ".join("".join(rng.choices(WORDS[lang].split(), k=3)) for _ in range(words))


def test_language_of_new_texts(spark):
    rng = random.Random(1)
    known = [(_text(rng, lang), lang) for lang in WORDS for _ in range(40)] + [(None, "xx"), ("123", "yy"), ("abc", None)]
    model = language.fit_language_model(spark.createDataFrame(known, "text string, label string"), 30, 3)
    new = [(_text(rng, lang), lang) for lang in WORDS for _ in range(20)]
    assert all(model.classify(t)[0] == lang for t, lang in new)
    assert [model.classify(t) for t in (None, "", "12 !")] == [("und", 0.0, True)] * 3
    assert model.classify("ωψξ ωψξζ ψωξ")[2]
    nothing = language.fit_language_model(spark.createDataFrame([], "text string, label string"))
    assert nothing.classify("abc") == ("und", 0.0, True)


def test_quality_of_new_texts(spark):
    rng = random.Random(2)
    bad = lambda: " ".join(w + "$$$" for w in _text(rng, "xx").split())
    known = [(_text(rng, "xx"), 1) for _ in range(60)] + [(bad(), 0) for _ in range(60)]
    model = quality.fit_quality_model(spark.createDataFrame(known, "text string, label int"), steps=150)
    texts = spark.createDataFrame([(_text(rng, "xx"), 1) for _ in range(15)] + [(bad(), 0) for _ in range(15)], "text string, label int")
    scored = texts.select("label", quality.quality_of(spark, model, F.col("text")).alias("score")).collect()
    assert all((r.score > 0.5) == (r.label == 1) for r in scored)
    odd = spark.createDataFrame([(None,), ("",)], "text string").select(quality.quality_of(spark, model, F.col("text")).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in odd)
    assert quality.fit_quality_model(spark.createDataFrame([], "text string, label int")) is None


def test_personal_data_in_source_positions():
    text = "é a.b@c.de, 10.0.0.255, 10.0.0.256, 4111 1111 1111 1111, 4111 1111 1111 1112, +49 (30) 123456"
    base, spans = personal_data.find_identifiers(text)
    assert base == spans
    assert [(k, text[a:b]) for k, a, b in base] == [
        ("email", "a.b@c.de"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 123456")
    ]
    disguised = {"so joe [at] mail (dot) org": "joe [at] mail (dot) org", "x pаul@exаmple.com": "pаul@exаmple.com", "+49 one two three 45678": "+49 one two three 45678"}
    for text, found in disguised.items():
        base, spans = personal_data.find_identifiers(text)
        assert not base and [text[a:b] for _, a, b in spans] == [found]
    assert personal_data.find_identifiers("we met at the dot one two")[1] == []
    assert personal_data.find_identifiers(None) == ([], [])


def test_disguises_that_leave_a_plain_fragment():
    """Identifiers made up for the test; the first letter of one address and an ending hold a Cyrillic letter."""
    cases = {
        "to \u0430lice@example.com": ["\u0430lice@example.com", "lice@example.com"],
        "to alice@example.c\u043em": ["alice@example.c", "alice@example.c\u043em"],
        "+49 170 5551 two three four": ["+49 170 5551", "+49 170 5551 two three four"],
    }
    for text, found in cases.items():
        assert [text[a:b] for _, a, b in personal_data.find_identifiers(text)[1]] == found


def test_worded_signs_of_addresses():
    """Addresses made up for the test."""
    whole = ["jane [dot] doe [at] example [dot] com", "jane dot m dot doe at example dot com", "anna at firma dot pl", "jane @ example.com", "jo @firma.ch", "anna (at) firma.it"]
    for address in whole:
        text = f"Ask {address}, or look at jane."
        assert [text[a:b] for _, a, b in personal_data.find_identifiers(text)[1]] == [address]
    text = "look at jane dot doe at firma dot nl dot Or at joe at mail dot com"
    assert [text[a:b] for _, a, b in personal_data.find_identifiers(text)[1]] == ["jane dot doe at firma dot nl", "joe at mail dot com"]
    for prose in ("look at the dot in the middle", "two @ 1.50 each", "meet us at example.com", "a @ b"):
        assert personal_data.find_identifiers(prose)[1] == []


def test_long_runs_without_breaks_are_read_once():
    """Quadratic searches would take hours on these made-up texts."""
    assert personal_data.find_identifiers("7" * 500_000) == ([], [])
    found = [("email", 500_001, 500_007)]
    assert personal_data.find_identifiers("a" * 500_000 + ",x@y.de") == (found, found)
    assert personal_data.find_identifiers("a dot " * 100_000 + "\t" * 100_000 + "b @ c") == ([], [])


def test_fingerprints_estimate_likeness(spark):
    rng = random.Random(3)
    texts = {i: _text(rng, "xx", 300) for i in range(1, 9)} | {9: "", 10: None, 11: "one two"}
    texts[7] = texts[8]
    rows = {r.doc_id: r for r in fingerprints.compare_fingerprints(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert len(rows) == len(texts)
    for i, row in rows.items():
        text, following = texts[i] or "", texts[i - 1 if i > 1 else 11] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert rows[8].near_next == 1 and rows[8].fingerprint == rows[7].fingerprint and rows[9].fingerprint == rows[10].fingerprint
    assert all(rows[i].near_next < 0.2 and 0.25 < rows[i].near_edited < 0.8 for i in (2, 3, 4, 5, 6))


def test_repeated_shingles_weigh_in_fingerprints(spark):
    """One shingle occurs 1,000 times in both texts; all others differ."""
    texts = ["same " * 1004 + " ".join(f"{name}{i}" for i in range(100)) for name in "ab"]
    signed = fingerprints.signatures(spark.createDataFrame([(1, *texts)], "id int, a string, b string"), ["id"], ["a", "b"])
    assert signed.select(fingerprints.likeness(F.col("a"), F.col("b"))).first()[0] == pytest.approx(1000 / 1200, abs=0.15)


def test_fingerprints_equal_brute_force_likeness(spark):
    """Shingles that weigh differently in both texts, against the generalised Jaccard similarity."""
    rng, rows, exact = random.Random(5), [], []
    for pair in range(60):
        often = [(rng.randint(0, 12), rng.randint(0, 12)) for _ in range(20)]
        texts, counts = [], []
        for side in (0, 1):
            words = [w for k, n in enumerate(often) for w in [f"p{pair}w{k}"] * (n[side] + 4 if n[side] else 0)]
            texts.append(" ".join(words))
            counts.append(Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4)))
        rows.append((pair, *texts))
        exact.append((counts[0] & counts[1]).total() / (counts[0] | counts[1]).total())
    signed = fingerprints.signatures(spark.createDataFrame(rows, "id int, a string, b string"), ["id"], ["a", "b"])
    found = dict(signed.select("id", fingerprints.likeness(F.col("a"), F.col("b"))).collect())
    errors = [found[i] - exact[i] for i in range(60)]
    assert abs(sum(errors) / 60) < 0.03 and max(map(abs, errors)) < 0.25


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 300), f"s{i % 4}" if i % 5 else None) for i in range(400)] + [(1000, "a b", "tiny"), (1001, None, "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = (sorted(map(tuple, mixing.words_taken(docs).collect())) for _ in range(2))
    assert first == again and len(first) == len(rows)
    source = {r[0]: r[2] for r in rows}
    total, target = {}, {}
    for doc_id, size, source_size, wanted, taken, _ in first:
        assert taken <= 3 * size and wanted <= 3 * source_size
        total[source[doc_id]] = total.get(source[doc_id], 0) + taken
        target[source[doc_id]] = wanted
    assert sum(target.values()) == pytest.approx(sum(r[1] for r in first))
    assert all(abs(total[s] - target[s]) <= max(4, 0.01 * target[s]) for s in target)
    assert mixing.words_taken(docs.limit(0)).count() == 0


def test_sources_smaller_than_a_block_meet_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLOTS", 20)
    sizes = {"big": 40_000} | {f"s{i}": 100 + 37 * i for i in range(30)} | {None: 3500}
    rows = [(k, "w " * (n // 10), source) for source, n in sizes.items() for k in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix, documents = mixing.mix_sources(docs)
    taken = mix.join(documents, "row").groupBy("source", "target").agg(F.sum("words").alias("words")).collect()
    assert {r.source for r in taken} == set(sizes)
    assert all(abs(r.words - r.target) <= 0.5 for r in taken)
    slots = [r.slot for r in mix.select("slot").distinct().orderBy("slot").collect()]
    assert slots == list(range(len(slots)))


def test_documents_without_identifier_are_mixed_one_by_one(spark):
    rows = [(i, f"a{i} " * 10, "a") for i in range(100)] + [(1000 + i, f"b{i} " * 10, "b") for i in range(100)] + [(None, f"c{i} " * 10, "c") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_by_source(spark, docs, "")
    assert mixed.columns == docs.columns
    found = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(found[s] - 300 * weight / 8) <= 1 for s, weight in zip("abc", (5, 2, 1)))


def test_mixed_documents_follow_the_schedule(spark):
    """Any stretch of the mix is near the weights; columns named like those of the mix stay as they are."""
    docs = spark.createDataFrame([(i, "word " * 10, "ab"[i % 2], i, i, i) for i in range(800)], "doc_id long, text string, source string, row long, Slot long, _copy long")
    mixed = corpus_pipeline.mix_by_source(spark, docs, "")
    rows = mixed.collect()
    assert mixed.columns == docs.columns and all(r.doc_id == r.row == r.Slot == r._copy for r in rows)
    for begin in range(0, len(rows) - 70, 70):
        assert abs(sum(r.source == "a" for r in rows[begin : begin + 70]) - 50) <= 4
    first = {r.doc_id: r.first_slot for r in mixing.words_taken(docs).collect()}
    assert all((n is None) == (i not in {r.doc_id for r in rows}) for i, n in first.items())


def test_whole_pipeline(spark, data_dir):
    """Every piece lies at a place of its own, and only documents of the corpus are packed."""
    folder = f"{data_dir}/sf0.001"
    packed = corpus_pipeline.run(spark, folder)
    assert packed.join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "left_anti").isEmpty()
    places = packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), F.max(F.col("offset") + F.col("length")).alias("end"), F.count_distinct("offset").alias("places"), F.count("*").alias("pieces"))
    assert places.count() > 0 and places.where("length > 1024 OR length != end OR places != pieces").isEmpty()


def test_shards_fit_their_limit(spark):
    rows = [(i, "x" * (i % 50)) for i in range(500)] + [(7, "same")] * 300 + [(None, None), (9999, "y" * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sharding.assign_shards(docs, 1000).collect()
    assert len(found) == len(rows)
    shards = {}
    for r in found:
        shards.setdefault(r.shard, []).append(r.bytes)
    assert all(sum(b) <= 1000 or len(b) == 1 for b in shards.values())
    names = sorted(shards)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert {r.shard for r in sharding.assign_shards(docs).collect()} == {""}
