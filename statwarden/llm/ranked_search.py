"""Ranked search for many items at once, with the terms owned by successive stages.

The corpus is cut into slices of documents. A slice's bundle carries, for every
item, the sums its documents have collected so far. It passes one stage after
another; each stage owns some terms and adds what they contribute, all in whole
numbers. The rarest terms come first. After a stage, the best sums over all
slices tell which documents can no longer reach an item's list, whatever the
terms still to come add, and only these are left out. So the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statwarden.llm.common import parts_for, read_documents, stored
from statwarden.llm.words import slices, words_of

ITEMS_A_BLOCK = 500
SLICE_DOCUMENTS = 4096
STAGE_SHARES = (1 / 1000, 1 / 30)
NO_ID = (1 << 63) - 1
#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
IN_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

INDEX = "slice long, term int, documents binary, counts binary, n long, total long, most long"
BUNDLE = "slice long, doc_ids binary, lengths binary, items binary, documents binary, sums binary, best array<struct<item int, doc_id long, score long>>"


def index_slices(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """The documents of each slice that hold a term, term by term, with how often; ``vocabulary`` is sorted.

    A row with term -1 lists all documents of the slice and their lengths in terms.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        made = TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in slices(batch):
                for begin in range(0, len(piece), SLICE_DOCUMENTS):
                    part = piece.slice(begin, SLICE_DOCUMENTS)
                    words = words_of(part.column("text"), IN_TERM, fold_case=True)
                    lengths = np.bincount(words.rows, minlength=len(part))
                    rows = [(-1, part.column("doc_id").fill_null(NO_ID).to_numpy(), lengths, int((lengths > 0).sum()), len(words), 0)]
                    term = np.minimum(np.searchsorted(vocabulary, words.hashes), max(0, len(vocabulary) - 1))
                    known = vocabulary[term] == words.hashes if len(vocabulary) else np.zeros(len(words), bool)
                    pairs, counts = np.unique(term[known] * SLICE_DOCUMENTS + words.rows[known], return_counts=True)
                    terms, firsts = np.unique(pairs // SLICE_DOCUMENTS, return_index=True)
                    for t, a, b in zip(terms, firsts, [*firsts[1:], len(pairs)]):
                        rows.append((int(t), pairs[a:b] % SLICE_DOCUMENTS, counts[a:b], int(b - a), int(counts[a:b].sum()), int(counts[a:b].max())))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([made] * len(rows)), pa.array([r[0] for r in rows], pa.int32()),
                            pa.array([r[1].astype("<i8" if r[0] < 0 else "<i2").tobytes() for r in rows]),
                            pa.array([r[2].astype("<i4").tobytes() for r in rows]), *(pa.array([r[k] for r in rows], pa.int64()) for k in (3, 4, 5)),
                        ],
                        ["slice", "term", "documents", "counts", "n", "total", "most"],
                    )
                    made += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, INDEX)


def best_of(items: np.ndarray, doc_ids: np.ndarray, sums: np.ndarray, k: int) -> np.ndarray:
    """Where each item's ``k`` highest sums stand; of equal ones those with the smallest ``doc_id``."""
    order = np.lexsort((doc_ids, -sums, items))
    starts = np.searchsorted(items[order], items[order])
    return order[np.arange(len(order)) - starts < k]


def add_stage(bundles: DataFrame, postings: DataFrame, owned: pd.DataFrame, later: np.ndarray, needed: np.ndarray, average: tuple[int, int], k: int) -> DataFrame:
    """Send all bundles through one stage.

    ``owned`` lists the stage's terms by item, with their weights. By item,
    ``later`` is the most that the following stages can add, and ``needed`` the
    sum that the list's last document has already.
    """
    possible = later + owned.assign(most=owned.weight * owned.impact).groupby("item").most.sum().reindex(range(len(later)), fill_value=0).to_numpy()
    closed = possible < needed
    by_term = {t: (rows.item.to_numpy(), rows.weight.to_numpy()) for t, rows in owned.groupby("term")}
    documents, terms = average

    def add(key: tuple, bundle: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        bundle = bundle.iloc[0]
        doc_ids, lengths = np.frombuffer(bundle.doc_ids, "<i8"), np.frombuffer(bundle.lengths, "<i4")
        sums = np.zeros((len(later), len(doc_ids)), np.int64)
        carried = np.frombuffer(bundle["items"], "<i4"), np.frombuffer(bundle.documents, "<i2")
        sums[carried] = np.frombuffer(bundle.sums, "<i8")
        open_ones = ~closed[:, None] | (sums > 0)
        norm = np.array([50 + 50 * n * documents // terms for n in lengths.tolist()], np.int64) if terms else lengths
        for term, members, counts in zip(found.term, found.documents, found.counts):
            items, weights = by_term[term]
            members, tf = np.frombuffer(members, "<i2"), np.frombuffer(counts, "<i4").astype(np.int64)
            sums[np.ix_(items, members)] += weights[:, None] * ((1_000_000_000 * tf) // (1000 * tf + 20 * norm[members]))
        sums[~open_ones | (sums + later[:, None] < needed[:, None])] = 0
        items, members = np.nonzero(sums)
        sums = sums[items, members]
        top = best_of(items, doc_ids[members], sums, k)
        best = [{"item": i, "doc_id": d, "score": s} for i, d, s in zip(items[top].tolist(), doc_ids[members[top]].tolist(), sums[top].tolist())]
        row = (key[0], bundle.doc_ids, bundle.lengths, items.astype("<i4").tobytes(), members.astype("<i2").tobytes(), sums.astype("<i8").tobytes(), best)
        return pd.DataFrame([row], columns=["slice", "doc_ids", "lengths", "items", "documents", "sums", "best"])

    return bundles.groupBy("slice").cogroup(postings.groupBy("slice")).applyInPandas(add, BUNDLE)


def selected(bundles: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents of each item over all slices, with their ``rank``."""
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return bundles.select(F.inline("best")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, items: pd.DataFrame, k: int) -> DataFrame:
    """Search for a bounded number of items."""
    spark = docs.sparkSession
    names = list(dict.fromkeys(items.item_id))
    number = {name: i for i, name in enumerate(names)}
    words = words_of(pa.array(items.text, pa.string()), IN_TERM, fold_case=True)
    vocabulary, term = np.unique(words.hashes, return_inverse=True)
    wanted = pd.DataFrame({"item": [number[items.item_id.iloc[r]] for r in words.rows], "term": term}).drop_duplicates()

    index = stored(index_slices(docs, vocabulary), "search-index")
    sizes = {r.term: r for r in index.groupBy("term").agg(*(F.sum(c).alias(c) for c in ("n", "total")), F.max("most").alias("most")).collect()}
    documents, terms = (sizes[-1].n, sizes[-1].total) if sizes else (0, 0)
    wanted = wanted[wanted.term.isin(sizes.keys())]
    held, most = (np.array([sizes[t][c] for t in wanted.term], np.int64) for c in ("n", "most"))
    wanted["weight"] = np.array([floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    wanted["impact"] = 1_000_000_000 * most // (1000 * most + 1000)
    wanted["stage"] = sum((held > share * documents).astype(int) for share in STAGE_SHARES) if len(held) else 0
    possible = wanted.assign(most=wanted.weight * wanted.impact).pivot_table(index="item", columns="stage", values="most", aggfunc="sum", fill_value=0)
    possible = possible.reindex(index=range(len(names)), columns=range(len(STAGE_SHARES) + 1), fill_value=0).to_numpy().astype(np.int64)

    empty = [F.lit(b"").alias(c) for c in ("items", "documents", "sums")]
    none = F.array().cast("array<struct<item int, doc_id long, score long>>").alias("best")
    bundles = index.where("term = -1").select("slice", F.col("documents").alias("doc_ids"), F.col("counts").alias("lengths"), *empty, none)
    needed = np.zeros(len(names), np.int64)
    for stage in range(len(STAGE_SHARES) + 1):
        owned = wanted[wanted.stage == stage]
        owners = spark.createDataFrame([(int(t),) for t in owned.term.unique()], "term int")
        postings = index.join(owners, "term", "left_semi").select(F.col("slice").alias("slice"), "term", "documents", "counts")
        later = possible[:, stage + 1 :].sum(axis=1)
        bundles = stored(add_stage(bundles, postings, owned, later, needed, (documents, terms), k), "bundles")
        for row in selected(bundles, k).where(F.col("rank") == k).collect():
            needed[row.item] = row.score
    named = spark.createDataFrame([(i, None if pd.isna(n) else int(n)) for i, n in enumerate(names)], "item int, item_id long")
    doc_id = F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id")
    return selected(bundles, k).join(named, "item").select("item_id", "rank", doc_id, "score")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A document's score sums, over an item's different terms, the term's weight
    times its saturated number of occurrences, less in long documents. Equal
    scores are ranked by ``doc_id``, null last; repeated rows rank one after
    another. Null and empty texts match nothing. Rows with one ``item_id`` count
    as one item. Items are searched in blocks, so any number of them may come.
    """
    blocks = parts_for(items.count(), ITEMS_A_BLOCK)
    rows = items.select(F.col("item_id").cast("long"), "text", F.pmod(F.xxhash64("item_id"), F.lit(blocks)).alias("block"))
    found = None
    for block in range(blocks):
        own = rows.where(F.col("block") == block).select("item_id", "text").collect()
        frame = pd.DataFrame({"item_id": pd.array([r.item_id for r in own], "Int64"), "text": pd.Series([r.text for r in own], dtype=object)})
        part = _search_block(docs, frame, k)
        found = part if found is None else found.union(part)
    return found


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents of the corpus that are closest to each benchmark item by their terms."""
    return ranked_search(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
