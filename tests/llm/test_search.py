"""Ranked search against a plain computation of all scores."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from statwarden.llm.ranked_search import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def direct(docs, items, k):
    counted = [(d, terms(t)) for d, t in docs]
    n, length = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    out = []
    for item, own in wanted.items():
        scores = []
        for d, c in counted:
            m = 100 - 50 + (50 * sum(c.values()) * n) // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * ((1_000_000_000 * c[t]) // (1000 * c[t] + 20 * m)) for t in own if c[t])
            if score > 0:
                scores.append((-score, d is None, d))
        out += [(item, rank, d, -s) for rank, (s, _, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def test_search_equals_a_plain_computation(spark):
    random.seed(11)
    words = [f"w{int(random.paretovariate(0.6)) % 900}" for _ in range(4000)] + ["Éa", "éa", "A1", "a1", "x-y", "日本"]
    docs = [(i, " ".join(random.choices(words, k=random.choice([0, 3, 20, 60])))) for i in range(1500)]
    docs += [(None, docs[3][1]), (None, docs[3][1]), (5, docs[9][1]), (5, None), (2000, " ".join(words) * 3)]
    items = [(i, " ".join(random.choices(words, k=random.choice([1, 4, 30])))) for i in range(25)] + [(90, None), (91, "!!"), (None, docs[40][1]), (3, "w7 w8")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, slice int").repartition(6)
    for k in (3, 40):
        found = ranked_search(frame, spark.createDataFrame(items, "item_id long, text string"), k).collect()
        assert sorted(map(tuple, found), key=str) == direct(docs, items, k)


def test_nothing_to_search(spark):
    docs, items = (spark.createDataFrame([], f"{name} long, text string") for name in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search(docs, some).collect() == ranked_search(some.withColumnRenamed("item_id", "doc_id"), items).collect() == []
