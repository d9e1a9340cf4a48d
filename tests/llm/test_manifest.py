"""The manifest against a plain recursive computation."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from statwarden.llm.merkle_manifest import build_log, checked_documents, height_of, position

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    doc_id, _, lang, source, n_chars, _ = row
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def fold(nodes):
    """The root over some nodes, and for each of them its runs on the way up, with its place in them."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            paths[i].append((nodes[k // 16 * 16 : k // 16 * 16 + 16], k % 16))
        nodes, at = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)], [k // 16 for k in at]
    return nodes[0], paths


def direct(rows, received):
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in sources:
        own = sorted(((r[0] if r[0] is not None else -1, leaf(r, r[1]), leaf(r, received(r))) for r in rows if r[3] == s))
        trees[s] = own, *fold([o[1] for o in own])
    root, upper = fold([trees[s][1] for s in sources])
    out = []
    for s, above in zip(sources, upper):
        own, subroot, paths = trees[s]
        for (doc_id, node, got), path in zip(own, paths):
            path = path + above
            proof = digest(*(d for run, k in path for i, d in enumerate(run) if i != k))
            for run, k in path:
                got = digest(*run[:k], got, *run[k + 1 :])
            out.append((None if doc_id == -1 else doc_id, node, subroot, root, proof, got, got == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("nodes", [1, 2, 16, 17, 255, 256, 257, 4095])
def test_logs_hold_nodes_in_the_order_of_completion(nodes):
    for top in (True, False):
        height = height_of(nodes, top)
        places = [(int(position(k, i, nodes, height)), k, i) for k in range(height + 1) for i in range(-(-nodes // 16**k))]
        done = []
        for i in range(nodes):
            done.append((0, i))
            done += [(k, i // 16**k) for k in range(1, height + 1) if (i + 1) % 16**k == 0 or i + 1 == nodes]
        assert [p[1:] for p in sorted(places)] == done and [p[0] for p in sorted(places)] == list(range(len(done)))
        assert len(build_log([digest(str(i)) for i in range(nodes)], top)) == 32 * len(done)


def test_manifest_equals_a_plain_computation(spark):
    random = np.random.default_rng(3)
    names = [f"site {k}" for k in range(19)]
    rows = [(i, f"Text {i} É", "en", "large", i * 7, "x") for i in range(4500)]
    rows += [(10_000 + i, f"words {i}", None, names[int(random.integers(19))], None, "x") for i in range(200)]
    rows += [(1, None, None, None, None, "x"), (1, None, None, None, None, "x"), (None, "", "de", None, 0, "x"), (None, "A", "de", "émile", 1, "x")]

    def received(row):
        return row[1].lower() if row[1] and (row[0] or 0) % 3 == 0 else row[1]

    frame = spark.createDataFrame(rows, SCHEMA).repartition(7)
    lowered = F.when(F.coalesce("doc_id", F.lit(0)) % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    path = f"{spark.conf.get('spark.checkpoint.dir')}/manifest-test"
    found = checked_documents(frame, lowered, path).collect()
    assert sorted(map(tuple, found), key=str) == direct(rows, received)


def test_small_manifests(spark):
    base = f"{spark.conf.get('spark.checkpoint.dir')}/manifest-small"
    one = (5, "A", "en", "s", 1, "x")
    for n, rows in enumerate([[], [one], [one, one]]):
        found = checked_documents(spark.createDataFrame(rows, SCHEMA), F.col("text"), f"{base}-{n}").collect()
        assert sorted(map(tuple, found), key=str) == (direct(rows, lambda r: r[1]) if rows else [])
