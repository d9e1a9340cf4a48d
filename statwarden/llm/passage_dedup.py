"""Removal of passages that an earlier document already holds.

A passage is a window of consecutive words. Most windows occur once, so a first
pass counts them all in a count-min sketch: each task fills its own, and the
sketches are merged. The sketch never counts too low. A second pass therefore
groups exactly only the windows that it takes for repeated, and loses none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statwarden.llm.common import read_documents
from statwarden.llm.words import Words, mixed, slices, words_of

WINDOW_WORDS = 13
CELLS_A_BYTE_OF_TEXT = 0.45
SKETCH_BYTES = 96 << 20
PART_BYTES = 1 << 20
TEXT_BYTES = 4 << 20
WITHOUT_ID = 1 << 62


def windows_of(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each window's 64-bit hash and 32-bit check, and the word it starts with; no window spans two rows."""
    n = max(0, len(words) - width + 1)
    starts = np.flatnonzero(words.rows[:n] == words.rows[len(words) - n :])
    hashes, checks = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
    for k in range(width):
        word = words.hashes[k : k + n]
        hashes = hashes * np.uint64(0xD6E8FEB86659FD93) + word
        checks = checks * np.uint64(0xA0761D6478BD642F) + (word >> np.uint64(7))
    return mixed(hashes[starts]), (mixed(checks[starts]) >> np.uint64(32)).astype(np.int32), starts


def _cells(hashes: np.ndarray, width: int) -> list[np.ndarray]:
    """The cell of each hash in the sketch's two rows of ``width`` cells."""
    halves = hashes >> np.uint64(32), hashes & np.uint64(0xFFFFFFFF)
    return [(half * np.uint64(width)) >> np.uint64(32) for half in halves]


def _bits(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (cells >> np.uint64(3)).astype(np.int64), np.uint8(1) << (cells & np.uint64(7)).astype(np.uint8)


class Sketch:
    """Count-min counters that stop at two: one bit says counted, another counted again."""

    def __init__(self, width: int):
        self.width = width
        self.counted, self.again = np.zeros((2, 2, width // 8), np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        for row, cells in enumerate(_cells(hashes, self.width)):
            cells.sort()
            byte, bit = _bits(cells)
            known = (self.counted[row][byte] & bit) != 0
            known[1:] |= cells[1:] == cells[:-1]
            np.bitwise_or.at(self.again[row], byte[known], bit[known])
            np.bitwise_or.at(self.counted[row], byte, bit)


def repeated_in(again: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may have been counted twice: all that were, and a few others."""
    found = np.full(len(hashes), True)
    for row, cells in zip(again, _cells(hashes, again.shape[1] * 8)):
        byte, bit = _bits(cells)
        found &= (row[byte] & bit) != 0
    return found


def likely_repeats(again: np.ndarray, docs: pa.RecordBatch, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, check and place of the windows that may be repeated. Holds all windows of a few megabytes of text only."""
    kept = []
    for part in slices(docs, size=TEXT_BYTES):
        found = words_of(part.column("text"))
        hashes, checks, starts = windows_of(found, words)
        likely = repeated_in(again, hashes)
        places = part.column("place").to_numpy()[found.rows[starts[likely]]]
        kept.append((hashes[likely].view(np.int64), checks[likely], places))
    hashes, checks, places = (np.concatenate(x) for x in zip(*kept))
    return hashes, checks, places


def _packed(bits: np.ndarray) -> bytes:
    return pa.compress(bits.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, size, "zstd", asbytes=True), np.uint8)


def counted_again(parts: dict[int, bytes], width: int) -> np.ndarray:
    """The bits of the cells that were counted again, out of the merged parts of a sketch."""
    again = np.zeros(2 * (width // 8), np.uint8)
    for part, packed in parts.items():
        own = again[part * PART_BYTES : (part + 1) * PART_BYTES]
        own[:] = _unpacked(packed, len(own))
    return again.reshape(2, -1)


def sketch_windows(docs: DataFrame, width: int, words: int) -> dict[int, bytes]:
    """Count the windows of all texts; ``width`` cells a row. Returns which cells were counted again, in packed parts.

    There are as many sketches as the cluster has cores, each of a fixed size,
    and they are merged in parts, so memory and traffic do not grow with the texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = Sketch(width)
        for batch in batches:
            for part in slices(batch, size=TEXT_BYTES):
                sketch.add(windows_of(words_of(part.column("text")), words)[0])
        counted, again = sketch.counted.reshape(-1), sketch.again.reshape(-1)
        for k, begin in enumerate(range(0, len(counted), PART_BYTES)):
            packed = [_packed(x[begin : begin + PART_BYTES]) for x in (counted, again)]
            yield pa.RecordBatch.from_pydict({"part": pa.array([k], pa.int32()), "counted": [packed[0]], "again": [packed[1]]})

    total = 2 * (width // 8)

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        size = min(PART_BYTES, total - key[0] * PART_BYTES)
        counted, again = np.zeros((2, size), np.uint8)
        for one, more in zip(rows.counted, rows.again):
            one, more = _unpacked(one, size), _unpacked(more, size)
            again |= more | (counted & one)
            counted |= one
        return pd.DataFrame({"part": [key[0]], "again": [_packed(again)]})

    tasks = docs.sparkSession.sparkContext.defaultParallelism
    sketches = docs.select("text").coalesce(tasks).mapInArrow(count, "part int, counted binary, again binary")
    merged = sketches.groupBy("part").applyInPandas(merge, "part int, again binary")
    return {row.part: bytes(row.again) for row in merged.toLocalIterator()}


def repeated_windows(docs: DataFrame, words: int, sketch_bytes: int) -> DataFrame:
    """``place`` and ``window`` of every window that also starts at a smaller place; ``docs`` has ``place`` and ``text``.

    A task sends each window once for a few megabytes of text, with its smallest
    place there, and knows its larger places there to be repeats, which it sends
    without a check. So a window that every document holds makes no large group.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    width = min(int(size * CELLS_A_BYTE_OF_TEXT), sketch_bytes * 4) // 8 * 8 + 64
    sketch = docs.sparkSession.sparkContext.broadcast(sketch_windows(docs, width, words))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        again = counted_again(sketch.value, width)
        for batch in batches:
            for part in slices(batch, size=4 * TEXT_BYTES):
                hashes, checks, places = likely_repeats(again, part, words)
                order = np.lexsort((places, checks, hashes))
                hashes, checks, places = hashes[order], checks[order], places[order]
                new = np.full(len(order), True)
                new[1:] = (hashes[1:] != hashes[:-1]) | (checks[1:] != checks[:-1])
                other = new.copy()
                other[1:] |= places[1:] != places[:-1]
                made = [pa.array(hashes[other]), pa.array(checks[other], mask=~new[other]), pa.array(places[other])]
                yield pa.RecordBatch.from_arrays(made, ["window", "check", "place"])

    rows = docs.mapInArrow(candidates, "window long, check int, place long")
    known = F.isnull("check")
    spread = F.when(known, F.xxhash64("place")).otherwise(F.col("window"))
    first = F.min("place").over(Window.partitionBy(spread, "window", "check"))
    return rows.withColumn("first", first).where(known | (F.col("place") > F.col("first"))).select("place", "window")


def without_repeats(docs: DataFrame, words: int = WINDOW_WORDS, sketch_bytes: int = SKETCH_BYTES) -> DataFrame:
    """Remove every word that lies in a window of ``words`` words which also starts in a document of a smaller ``doc_id``.

    Words are separated by ASCII white space, and windows are those of the texts
    as given. Null texts count as empty; shorter texts than a window stay whole.
    Rows of one ``doc_id`` do not take words from each other. Documents without
    one come after all others, in an order of their own, and equal texts among
    them stay. Other columns are left out. One row per input row: ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept_text``, its words joined by one space.

    The sketch takes up to ``sketch_bytes`` for a row of cells. For more text
    than it suits, more windows are grouped exactly; the result is the same.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(WITHOUT_ID) + F.shiftrightunsigned(F.xxhash64("text"), 2))
    placed = docs.select(F.col("doc_id").cast("long"), "text", place.alias("place"))
    found = repeated_windows(placed.select("place", "text"), words, sketch_bytes)
    listed = found.groupBy("place").agg(F.collect_set("window").alias("windows"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=TEXT_BYTES):
                texts = part.column("text").cast(pa.large_binary())
                all_words = words_of(texts)
                hashes, _, starts = windows_of(all_words, words)
                bounds = np.searchsorted(all_words.rows, np.arange(len(part) + 1))
                at = np.searchsorted(starts, bounds)
                removed, kept = [], []
                for i, windows in enumerate(part.column("windows")):
                    own = (texts[i].as_py() or b"").split()
                    gone = np.zeros(len(own), bool)
                    if windows.is_valid:
                        hit = np.isin(hashes[at[i] : at[i + 1]].view(np.int64), windows.values.to_numpy())
                        edges = np.zeros(len(own) + 1, np.int64)
                        begins = starts[at[i] : at[i + 1]][hit] - bounds[i]
                        np.add.at(edges, begins, 1)
                        np.add.at(edges, begins + words, -1)
                        gone = np.cumsum(edges[:-1]) > 0
                    removed.append(int(gone.sum()))
                    kept.append(b" ".join(compress(own, ~gone) if removed[-1] else own))
                counts = np.diff(bounds)
                made = [part.column("doc_id"), pa.array(counts), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(made, ["doc_id", "n_words", "n_removed", "kept_text"])

    joined = placed.join(listed, "place", "left").select("doc_id", "text", "windows")
    return joined.mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept_text string")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256``."""
    kept = without_repeats(read_documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
