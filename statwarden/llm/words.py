"""The words of many texts at once, as 64-bit hashes in numpy arrays.

Words are found and hashed on the UTF-8 bytes of an Arrow column, so no word
becomes a Python object. A word is a longest run of bytes of a given set; all
sets used here hold every byte above 127, so letters are never split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_random = np.random.default_rng(20240611)
_letters = _random.integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_near = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15 | 3, np.uint64))
_far = np.cumprod(np.full(1 << 16, _near[-1], np.uint64))

#: Bytes that are not one of space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])


@dataclass
class Words:
    """The words of some rows, in order: the hash, the row, and where it begins and ends in the rows' joined bytes."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.hashes)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers, so that close ones end far apart."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(data: np.ndarray, starts: np.ndarray, letters: np.ndarray = _letters) -> np.ndarray:
    """A hash of each run of bytes, from its start to the next one's."""
    hashes, ends, done = np.empty(len(starts), np.uint64), np.append(starts[1:], len(data)), 0
    while done < len(starts):
        upto = max(done + 1, int(np.searchsorted(ends, starts[done] + BLOCK_BYTES, "right")))
        first, lengths = starts[done:upto] - starts[done], ends[done:upto] - starts[done:upto]
        place = np.arange(ends[upto - 1] - starts[done]) - np.repeat(first, lengths)
        values = letters[data[starts[done] : ends[upto - 1]]] * _near[place & 0xFFFF]
        if lengths.max() > 1 << 16:
            values *= np.where(place >> 16, _far[place >> 16], np.uint64(1))
        hashes[done:upto] = mixed(np.add.reduceat(values, first) + lengths.astype(np.uint64))
        done = upto
    return hashes


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column of texts, one after another, and where each text begins, with the end; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def _block_words(data: np.ndarray, first: np.ndarray, inside: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and lengths of one block's words; ``first`` marks the first byte of each text."""
    within = inside[data]
    begins = within.copy()
    begins[1:] &= ~within[:-1] | first[1:]
    at = np.flatnonzero(within)
    starts = np.flatnonzero(begins[at])
    return run_hashes(data[at], starts, letters), at[starts], np.diff(starts, append=len(at))


def words_of(texts: pa.Array, inside: np.ndarray = NOT_SPACE, fold_case: bool = False) -> Words:
    """All words of a column of texts; a null text has none. ``fold_case`` hashes A-Z as a-z."""
    data, bounds = joined(texts)
    letters = _letters.copy()
    if fold_case:
        letters[65:91] = letters[97:123]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    found, begin = [], 0
    while begin < len(data):
        end = begin + BLOCK_BYTES
        while end < len(data) and inside[data[end - 1]] and inside[data[end]] and not first[end]:
            later = np.flatnonzero(~inside[data[end : end + BLOCK_BYTES]] | first[end : end + BLOCK_BYTES][: len(data) - end])
            end += int(later[0]) if len(later) else BLOCK_BYTES
        end = min(end, len(data))
        hashes, starts, lengths = _block_words(data[begin:end], first[begin:end], inside, letters)
        found.append((hashes, starts + begin, starts + begin + lengths))
        begin = end
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.uint64), *np.zeros((2, 0), np.int64))
    return Words(hashes, np.searchsorted(bounds, starts, "right") - 1, starts, ends, data)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """A batch in slices whose texts have about ``size`` bytes together; a longer text has its own slice."""
    _, bounds = joined(batch.column(column))
    begin = 0
    while begin < len(batch):
        end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + size, "right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end
