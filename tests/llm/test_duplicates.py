"""Exact and near duplicates against brute force, on small texts made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from statwarden.llm import exact_dedup, simhash
from statwarden.llm.components import connected_components

DOCS = "doc_id long, text string, chars string, recipe string"


def _docs(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS)


def _long_text(seed, words=4000):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(words))


def _expected_copies(rows):
    groups = {}
    for k, (doc_id, text) in enumerate(rows):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0, k))
    out = []
    for k, (doc_id, text) in enumerate(rows):
        key = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        best = min(groups[key])
        out.append((doc_id, rows[best[3]][0], len(groups[key]), hashlib.sha256(key.encode()).hexdigest()))
    return out, len(groups)


@pytest.mark.parametrize("bits", [64, 3])
def test_exact_duplicates_equal_brute_force(spark, bits):
    long = _long_text(1)
    rows = [
        (5, "a b"), (3, "ab"), (9, "a  b"), (2, "a b"), (1, None), (4, ""), (6, " \n"), (7, long), (8, long.replace(" ", "\n")),
        (10, long[:-1]), (11, "é à"), (12, "éà "), (12, "éà "), (None, "lone"), (None, "ab"), (13, "a" * 50_000), (14, "a" * 50_000 + " "), (15, "a" * 49_999),
    ]
    rows += [(100 + i, _long_text(i % 7, 300)) for i in range(20)]
    got = exact_dedup.exact_duplicates(_docs(spark, rows), bits).collect()
    expected, groups = _expected_copies(rows)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == sorted(expected, key=str)
    assert sum(r.kept for r in got) == groups
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_chunks_follow_content():
    text = _long_text(3).encode()
    assert b"".join(exact_dedup.chunks(text)) == text
    moved = {*exact_dedup.chunks(b"something in front " + text)} & {*exact_dedup.chunks(text)}
    assert len(moved) > 0.7 * len(exact_dedup.chunks(text))
    assert max(map(len, exact_dedup.chunks(bytes(100_000)))) <= exact_dedup.LARGEST


def _plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_equals_definition(spark, monkeypatch):
    texts = [None, "", "One", "one  TWO\nthree", "a b c d", "Ä B c d e f g É", _long_text(5, 700), "w " * 900]
    assert [simhash.simhash(t) for t in texts] == [_plain_simhash(t) for t in texts]
    runs = simhash._word_runs
    monkeypatch.setattr(simhash, "_word_runs", lambda data, keep: runs(data, keep, 50))
    assert [simhash.simhash(t) for t in texts] == [_plain_simhash(t) for t in texts]


def _groups(nodes, values, radius):
    label = dict(zip(nodes, nodes))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(nodes):
            for j in range(i):
                b = nodes[j]
                if bin(values[i] ^ values[j]).count("1") <= radius and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def _scattered(rng, centres, n):
    """Fingerprints made up around a few centres, at 0 to 9 bits from them."""
    out = []
    for _ in range(n):
        value = rng.choice(centres)
        for bit in rng.sample(range(64), rng.randint(0, 9)):
            value ^= 1 << bit
        out.append(value)
    return out


@pytest.mark.parametrize("members", [20_000, 40])
def test_near_links_lose_no_pair(spark, members, monkeypatch):
    monkeypatch.setattr(simhash, "LEAF", 8)
    rng = random.Random(4)
    values = sorted({*_scattered(rng, [rng.getrandbits(64) for _ in range(5)], 400)})
    nodes = list(range(10, 10 + len(values)))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame(list(zip(nodes, signed)), "node long, fingerprint long"), 4, shard_members=members)
    by = dict(zip(nodes, values))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {n: found.get(n, n) for n in nodes} == _groups(nodes, values, 4)
    assert len(by) == len(values)


def test_near_duplicates_of_odd_rows(spark):
    base = _long_text(8, 400)
    rows = [(7, base), (3, base.replace(" ", "  ")), (5, base + " more"), (4, None), (9, ""), (None, base), (None, "only here"), (1, _long_text(9, 400))]
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(_docs(spark, rows)).collect()}
    assert {(7, 3), (3, 3), (5, 3), (None, 3), (4, 4), (9, 4), (1, 1), (None, None)} == got
    assert simhash.near_duplicates(_docs(spark, rows).limit(0)).count() == 0
    assert exact_dedup.exact_duplicates(_docs(spark, rows).limit(0)).count() == 0


def test_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99), (99, 99), (None, 5)], "x long, y long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {99: 99, 100: 99}
