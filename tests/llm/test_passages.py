"""Repeated passages against a direct search, and words against the regular expression that defines them."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from statwarden.llm import words
from statwarden.llm.passage_dedup import likely_repeats, without_repeats


def direct(rows: list[tuple[int | None, str | None]], width: int) -> list[tuple]:
    """Compare every window with those of all documents of smaller identifiers."""
    split = [(d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in rows]
    out = []
    for d, own in split:
        earlier = {tuple(o[i : i + width]) for e, o in split if e is not None and (d is None or e < d) for i in range(len(o) - width + 1)}
        gone = {i + k for i in range(len(own) - width + 1) if tuple(own[i : i + width]) in earlier for k in range(width)}
        out.append((d, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    return sorted(out, key=str)


def test_words_are_those_of_the_pattern():
    random.seed(4)
    texts = ["a b  c\t d", "", None, "héllo wörld", "  z ", "\x0bq\x1c r\r\n", "é" * 10, "x" * 200_000, " y" * 3]
    texts += ["".join(random.choice("ab é\n") for _ in range(60)) for _ in range(40)]
    found = words.words_of(pa.array(texts).slice(1))
    expected = [(i, m) for i, t in enumerate(texts[1:]) for m in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
    assert [(int(r), bytes(found.data[a:b]).decode()) for r, a, b in zip(found.rows, found.starts, found.ends)] == expected
    by_word = {m: h for (_, m), h in zip(expected, found.hashes)}
    assert all(by_word[m] == h for (_, m), h in zip(expected, found.hashes)) and len(set(by_word.values())) == len(by_word)


def test_words_across_blocks(monkeypatch):
    text = "one two three four fünf sechs " * 40
    whole = words.words_of(pa.array([text, text[5:]]))
    monkeypatch.setattr(words, "BLOCK_BYTES", 7)
    assert (words.words_of(pa.array([text, text[5:]])).hashes == whole.hashes).all()


def test_repeated_passages_equal_a_direct_search(spark):
    random.seed(9)
    passages = [" ".join(random.choice(["ab", "c", "dé", "E", "f,"]) for _ in range(12)) for _ in range(6)]
    texts = [" ".join(random.choice([*passages, "new word", "other\tone", "x"]) for _ in range(random.randint(0, 12))) for _ in range(60)]
    rows = [*((random.randint(0, 50), t) for t in texts), (3, None), (None, passages[0]), (None, "alone " * 4), (7, ""), (7, texts[0]), (7, texts[0])]
    frame = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, windows string").repartition(5)
    for size in (1 << 20, 1):
        found = without_repeats(frame, 5, sketch_bytes=size).collect()
        assert sorted(map(tuple, found), key=str) == direct(rows, 5)


def test_no_documents_and_a_long_one(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    long_text = " ".join(map(str, range(300_000)))
    found = without_repeats(spark.createDataFrame([(1, long_text), (2, "0 " + long_text)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_removed) for r in found] == [(300_000, 0), (300_001, 300_000)] and found[1].kept_text == "0"


def test_windows_of_long_batches_take_little_memory():
    docs = pa.RecordBatch.from_pydict({"text": ["some words " * 50_000] * 24, "place": list(range(24))})
    nothing_repeated = np.zeros((2, 1024), np.uint8)
    tracemalloc.start()
    found = likely_repeats(nothing_repeated, docs, 13)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [len(x) for x in found] == [0, 0, 0] and peak < 150 << 20
