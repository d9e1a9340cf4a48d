"""Token identifiers, packing and token files against the tokenizers library, on texts made up for the tests."""

import os
import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from statwarden.llm import packing, token_files
from statwarden.llm.token_ids import WordEncoder

TEXTS = [
    None, "", " ", "One two", "  two  spaces \n\n and\tlines\n", "don't we'll 'tis", "end ", "café É ﬁ Σας ΣΑΣ x̀ ́y", "数字 123456 ½", "a<|endoftext|> b <|startoftext|>c",
    "odd\x1cseparator \x85 next", "wide　space here", "👩‍👩‍👧 ok!!!   ", "word " * 3000,
]
FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def _docs(spark):
    random.seed(3)
    rows = [(i * 7 - 20, t, "x", 1) for i, t in enumerate(TEXTS)]
    rows += [(None, "no id", "x", 1), (1, "again", "x", 1), (1, "again", "x", 1)]
    rows += [(1000 - i, "w%d " % i * random.randint(1, 900), "x", 1) for i in range(60)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, ids string, start long")


@pytest.mark.parametrize("name", FILES)
def test_words_encode_as_whole_texts(name):
    library, words = Tokenizer.from_file(_path(name)), WordEncoder(_path(name))
    got = words.encode(pa.array(TEXTS))
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [_ids(library, t)[:-1] for t in TEXTS]
    random.seed(1)
    mixed = ["".join(random.choices("ab'sé1 \n\t.-Σ　\x1c", k=40)) for _ in range(400)]
    assert [np.frombuffer(g, "<u4").tolist() for g in words.encode(pa.array(mixed))] == [_ids(library, t)[:-1] for t in mixed]


def test_a_word_is_encoded_once_whatever_stands_around_it():
    words = WordEncoder(_path("word_bpe_49k.json"))
    words.encode(pa.array([" alphabetagamma , .;"]))
    known = words.used
    words.encode(pa.array([" AlphaBetaGamma, alphabetagamma.", " ALPHABETAGAMMA;"]))
    assert words.used - known <= 3


def test_packing_places_every_token_once(spark):
    rows, docs = _docs(spark)
    library = Tokenizer.from_file(_path(FILES[0]))
    placed = packing.pack_documents(docs, _path(FILES[0]), limit=128).collect()
    expected = []
    for doc_id, text, *_ in rows:
        ids = _ids(library, text)
        points = packing.cut_points(len(ids), 128)
        expected += [(doc_id, k, a, b - a, crc32(np.array(ids[a:b], "<u4").tobytes())) for k, (a, b) in enumerate(zip(points, points[1:]))]
    assert sorted(((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in placed), key=str) == sorted(expected, key=str)
    sequences = {}
    for r in placed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 128
    assert len(sequences) <= sum(r.length for r in placed) / 128 * 1.05 + 1


def test_search_empties_sequences():
    lengths = [6, 4, 6, 4, 5, 5]
    sequences = packing.Sequences(lengths, 10)
    for pair in ((0, 4), (2,), (1, 5), (3,)):
        if sum(lengths[p] for p in pair) > 10:
            pair, rest = pair[:1], pair[1:]
            sequences.put(rest[0], sequences.open())
        new = sequences.open()
        for piece in pair:
            sequences.put(piece, new)
    sequences.search()
    assert sum(1 for m in sequences.members if m) == 3
    random.seed(2)
    lengths = [random.randint(100, 900) for _ in range(3000)]
    packed = packing.pack(lengths, 1024)
    assert sorted(i for m in packed for i in m) == list(range(3000))
    assert len(packed) <= 1.01 * sum(lengths) / 1024 + 1


def test_search_goes_on_beyond_sequences_that_cannot_take():
    """300 sequences have as much room as the only one that can exchange with the last, which then is emptied."""
    lengths = [9] * 300 + [8, 1, 2]
    sequences = packing.Sequences(lengths, 10)
    for pieces in [*([i] for i in range(300)), [300, 301], [302]]:
        new = sequences.open()
        for piece in pieces:
            sequences.put(piece, new)
    sequences.search()
    assert sum(1 for m in sequences.members if m) == 301


def test_token_files_round_trip(spark, tmp_path):
    rows, docs = _docs(spark)
    library, path = Tokenizer.from_file(_path(FILES[1])), str(tmp_path / "files")
    token_files.write_token_files(docs, _path(FILES[1]), path, block_bytes=2000)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    ordered = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))
    start, expected = 0, []
    for doc_id, text, *_ in ordered:
        ids = _ids(library, text)
        expected.append((doc_id, start, len(ids), crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == expected
    wanted = {1: 3, -20: 1, 999: 1, 5555: 0}
    found = token_files.look_up(spark, path, list(wanted)).collect()
    assert {k: sum(r.doc_id == k for r in found) for k in wanted} == wanted
    assert next(r.ids for r in found if r.doc_id == 999) == _ids(library, dict((r[0], r[1]) for r in rows)[999])


def test_key_index_is_minimal_and_perfect():
    for n in (1, 2, 7, 5000):
        keys = np.random.default_rng(n).integers(-(1 << 62), 1 << 62, n)
        index = token_files.KeyIndex.build(keys)
        assert index.find(keys).tolist() == list(range(n))
        assert (index.find(keys + 1) >= 0).sum() == 0


def test_empty_tables(spark, tmp_path):
    _, docs = _docs(spark)
    assert packing.pack_documents(docs.limit(0), _path(FILES[0])).count() == 0
    token_files.write_token_files(docs.limit(0), _path(FILES[1]), str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
