"""Token identifiers of whole texts, with each different word encoded once."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from statwarden.llm.words import NOT_SPACE, joined, run_hashes, slices

END_OF_DOCUMENT = 2
SLOT_BITS = 21
POOL_IDS = 12 << 20
SLICE_BYTES = 4 << 20
#: Characters beyond ASCII that are white space, and ASCII ones that only some programs take for it.
RARE_SPACES = [*range(0x1C, 0x20), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_LETTERS = [*range(65, 91), *range(97, 123)]
#: Kinds of ASCII characters that never share a token; 0 for all that may, and for white space.
KIND = np.array([0 if b < 33 or b > 126 else 1 if b in _LETTERS else 2 if 48 <= b < 58 else 3 for b in range(256)], np.uint8)
#: The same for the character before: an apostrophe may begin a token with letters.
KIND_BEFORE = np.where(np.arange(256) == ord("'"), 0, KIND).astype(np.uint8)
LOWER = np.array([b + 32 if 65 <= b < 91 else b for b in range(256)], np.uint8)


def default_tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where a tokenizer splits joined texts: at words, each with the space before it, and at white space between.

    Within a word, it splits between ASCII letters, digits and other characters.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    word, first = NOT_SPACE[data], np.zeros(len(data) + 1, bool)
    first[bounds] = True
    last = first[1:]
    before_word = np.zeros(len(data), bool)
    before_word[:-1] = ~word[:-1] & word[1:] & ~last[:-1]
    after_space = np.zeros(len(data), bool)
    after_space[1:] = (data[:-1] == 32) & ~first[1:-1]
    begins = before_word | (word & ~after_space)
    begins[1:] &= ~(word[1:] & word[:-1])
    begins[1:] |= ~word[1:] & word[:-1]
    kind, before = KIND[data[1:]], KIND_BEFORE[data[:-1]]
    begins[1:] |= (kind != before) & (kind != 0) & (before != 0)
    return np.flatnonzero(begins | first[:-1])


class WordEncoder:
    """Encodes texts as the tokenizers library does, but each different word once, as long as it is remembered.

    Both kinds of tokenizer split texts before they merge, so a text's
    identifiers are those of its words in order. Words of ASCII letters, which
    are most, go straight to the library's merging model. Words are known by their
    hashes, in a table of fixed size where new ones replace old ones. Texts in
    which the library sees more than words (special tokens, rare white space)
    are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        normalizer, sample = self.tokenizer.normalizer, " Word"
        [(split, _)] = self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(sample) if normalizer else sample)
        self.space, self.lowers = split[:-4], split.endswith("word")
        self.whole = [x.encode() for x in (*special, *map(chr, RARE_SPACES))]
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.places = np.zeros(1 << SLOT_BITS, np.uint64), np.full((1 << SLOT_BITS, 2), -1, np.int32)
        self.pool, self.used = np.zeros(POOL_IDS, "<u4"), 0

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Encode some words; returns where the identifiers of each stand in the pool, and their number."""
        words = [data[a:b].tobytes().decode() for a, b in zip(starts, ends)]
        merge = self.tokenizer.model.tokenize
        found = [[t.id for t in merge(self.space + w[1:] if w[0] == " " else w)] if w.isascii() and w.lstrip(" ").isalpha() else None for w in words]
        others = [k for k, ids in enumerate(found) if ids is None]
        for k, e in zip(others, self.tokenizer.encode_batch_fast([words[k] for k in others], add_special_tokens=False)):
            found[k] = e.ids
        counts = np.array([len(x) for x in found], np.int64)
        ids = np.fromiter((i for x in found for i in x), "<u4", int(counts.sum()))
        if self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool[: self.used], ids])
        self.pool[self.used : self.used + len(ids)] = ids
        places = np.stack([self.used + np.cumsum(counts) - counts, counts], axis=1)
        self.used += len(ids)
        return places

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The identifiers of each text as little-endian unsigned 32-bit numbers; null is empty."""
        if self.used > POOL_IDS // 2:
            self._forget()
        data, bounds = joined(texts)
        raw, data = data, LOWER[data] if self.lowers else data
        starts = piece_starts(data, bounds)
        hashes, ends = run_hashes(data, starts), np.append(starts[1:], len(data))
        slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        places = self.places[slots]
        missing = np.flatnonzero((self.hashes[slots] != hashes) | (places[:, 0] < 0))
        if len(missing):
            new, first, number = np.unique(hashes[missing], return_index=True, return_inverse=True)
            learned = self._learn(data, starts[missing[first]], ends[missing[first]])
            places[missing] = learned[number]
            slots = (new >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
            self.hashes[slots], self.places[slots] = new, learned
        counts = places[:, 1].astype(np.int64)
        upto = np.concatenate([[0], np.cumsum(counts)])
        ids = self.pool[np.arange(upto[-1]) + np.repeat(places[:, 0] - upto[:-1], counts)].tobytes()
        at = 4 * upto[np.searchsorted(starts, bounds)]
        out = [ids[a:b] for a, b in zip(at, at[1:])]
        for row in self._rows_to_encode_whole(raw.tobytes(), bounds):
            out[row] = np.array(self.tokenizer.encode(texts[row].as_py(), add_special_tokens=False).ids, "<u4").tobytes()
        return out

    def _rows_to_encode_whole(self, data: bytes, bounds: np.ndarray) -> set[int]:
        rows = set()
        for pattern in self.whole:
            at = data.find(pattern)
            while at >= 0:
                rows.add(int(np.searchsorted(bounds, at, "right")) - 1)
                at = data.find(pattern, int(bounds[np.searchsorted(bounds, at, "right")]))
        return rows


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder for each file and Python worker."""
    return WordEncoder(path)


def encoded(path: str, batch: pa.RecordBatch) -> Iterator[tuple[int | None, bytes]]:
    """``doc_id`` and the identifiers of ``text`` for each row, a few megabytes of text at a time."""
    for part in slices(batch, size=SLICE_BYTES):
        yield from zip(part.column("doc_id").to_pylist(), encoder(path).encode(part.column("text")))
