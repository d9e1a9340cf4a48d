"""Packing documents into sequences of a fixed number of tokens.

Documents are dealt into equal groups, each packed by one task: best fit in
falling length, then a local search. The search moves a document, or exchanges
one or two for another, between sequences with room left, always so that the
sum of squared fills grows. The room gathers in few sequences, which empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statwarden.llm.common import parts_for, read_documents, stored
from statwarden.llm.token_ids import END_OF_DOCUMENT, default_tokenizer, encoded

SEQUENCE_TOKENS = 1024
GROUP_PIECES = 40_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_points(tokens: int, limit: int) -> list[int]:
    """Where the pieces of a document begin, and its end; only the first piece may be short."""
    first = tokens % limit or limit
    return [0, *range(first, tokens + 1, limit)]


def token_pieces(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """The pieces of every document of at most ``limit`` tokens, its end token included."""
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, ids in encoded(tokenizer, batch):
                ids += end
                points = cut_points(len(ids) // 4, limit)
                rows += [(doc_id, k, a, b - a, crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(points, points[1:]))]
            types = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, (_, t) in enumerate(types)], [n for n, _ in types])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


class Sequences:
    """Sequences being filled: the pieces in each, and which have how much room."""

    def __init__(self, lengths: list[int], limit: int):
        self.lengths, self.limit = lengths, limit
        self.members: list[set[int]] = []
        self.room: list[int] = []
        self.by_room: list[set[int]] = [set() for _ in range(limit + 1)]
        self.rooms = 0
        self.sizes = np.array(lengths, np.int64)
        self.sequence_of = np.zeros(len(lengths), np.int64)
        self.room_of = np.zeros(len(lengths), np.int64)

    def _mark(self, sequence: int, room: int) -> None:
        old = self.room[sequence]
        self.by_room[old].discard(sequence)
        if not self.by_room[old]:
            self.rooms &= ~(1 << old)
        self.room[sequence] = self.room_of[sequence] = room
        self.by_room[room].add(sequence)
        self.rooms |= 1 << room

    def open(self) -> int:
        self.members.append(set())
        self.room.append(self.limit)
        return len(self.room) - 1

    def put(self, piece: int, sequence: int) -> None:
        self.members[sequence].add(piece)
        self.sequence_of[piece] = sequence
        self._mark(sequence, self.room[sequence] - self.lengths[piece])

    def take(self, piece: int, sequence: int) -> None:
        self.members[sequence].remove(piece)
        self._mark(sequence, self.room[sequence] + self.lengths[piece])

    def tightest(self, length: int) -> int | None:
        """A sequence with the least room that still holds ``length``."""
        fitting = self.rooms >> length << length
        if not fitting:
            return None
        return min(self.by_room[(fitting & -fitting).bit_length() - 1])

    def fill(self, pieces: list[int]) -> None:
        for piece in pieces:
            found = self.tightest(self.lengths[piece])
            self.put(piece, self.open() if found is None else found)

    def _improve(self, giver: int, taker: int) -> bool:
        """Make the fuller ``taker`` fuller out of ``giver``: by a move, one for one, or two for one."""
        room = self.room[taker]
        given = sorted((self.lengths[p], p) for p in self.members[giver])
        fits = [x for x in given if x[0] <= room]
        best = (fits[-1][0], (fits[-1][1],), ()) if fits else (0, (), ())
        pairs = [(a + b, (p, q)) for i, (a, p) in enumerate(given) for b, q in given[:i]]
        singles = [(a, (p,)) for a, p in given]
        for back in self.members[taker]:
            size = self.lengths[back]
            for length, chosen in singles + pairs:
                if best[0] < length - size <= room:
                    best = (length - size, chosen, (back,))
        for source, target, moved in ((giver, taker, best[1]), (taker, giver, best[2])):
            for piece in moved:
                self.take(piece, source)
        for target, moved in ((taker, best[1]), (giver, best[2])):
            for piece in moved:
                self.put(piece, target)
        return best[0] > 0

    def _takers(self, giver: int) -> list[int]:
        """All fuller sequences that an exchange with ``giver`` makes fuller, those with most room first."""
        given = self.sizes[list(self.members[giver])]
        a, b = np.triu_indices(len(given), 1)
        offers = np.concatenate([given, given[a] + given[b]])
        largest = np.zeros(self.limit + 1, np.int64)
        largest[offers[offers <= self.limit]] = offers[offers <= self.limit]
        largest = np.maximum.accumulate(largest)
        open_ones = (self.room_of > 0) & (self.room_of < self.room[giver])
        taking = open_ones & (largest[self.room_of] > 0)
        pieces = np.flatnonzero(open_ones[self.sequence_of])
        sizes, sequences = self.sizes[pieces], self.sequence_of[pieces]
        taking[sequences[largest[sizes + self.room_of[sequences]] > sizes]] = True
        found = np.flatnonzero(taking)
        return found[np.argsort(-self.room_of[found], kind="stable")].tolist()

    def search(self) -> None:
        """Empty the least filled sequences into the fuller ones, until no exchange makes a fuller one fuller."""
        improved = True
        while improved:
            improved = False
            for giver in sorted((s for s in range(len(self.room)) if self.room[s]), key=lambda s: -self.room[s]):
                while self.members[giver] and (takers := self._takers(giver)):
                    improved = True
                    for taker in takers:
                        if self.members[giver] and self.room[taker] < self.room[giver]:
                            self._improve(giver, taker)


def pack(lengths: list[int], limit: int) -> list[list[int]]:
    """Positions of ``lengths``, grouped into as few sums of at most ``limit`` as the search finds."""
    sequences = Sequences(lengths, limit)
    sequences.fill(sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)))
    sequences.search()
    return [sorted(m) for m in sequences.members if m]


def pack_documents(docs: DataFrame, tokenizer: str, limit: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every document's tokens in sequences of at most ``limit`` tokens.

    Each document ends with token 2 and is cut only if it is longer than a
    sequence. Null texts count as empty, repeated rows are packed each. One row
    per piece: ``doc_id``, ``piece``, ``start`` (in its document), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset`` (in the sequence).
    """
    pieces = stored(token_pieces(docs, tokenizer, limit), "pieces")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        batches = list(batches)
        if not batches:
            return
        group = pd.concat(batches, ignore_index=True)
        group = group.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=[False, True, True, True], ignore_index=True)
        packed = pack(group["length"].tolist(), limit)
        order = [i for members in packed for i in members]
        out = group.iloc[order].copy()
        out["sequence_id"] = [(TaskContext.get().partitionId() << 32) + k for k, members in enumerate(packed) for _ in members]
        out["offset"] = out.groupby("sequence_id")["length"].cumsum() - out["length"]
        yield out

    short = pieces.where(F.col("length") < limit)
    whole = pieces.where(F.col("length") == limit).select("*", (-F.monotonically_increasing_id() - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    dealt = short.repartition(parts_for(short.count(), group_pieces))
    return dealt.mapInPandas(place, f"{PIECES}, sequence_id long, offset long").union(whole)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus packed into training sequences of 1024 tokens."""
    return pack_documents(read_documents(spark, folder), default_tokenizer("byte_bpe_50k.json"))
