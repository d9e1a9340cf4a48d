"""Language identification by nearest centroid.

A text becomes a TF-IDF vector of its letter n-grams (one to three letters,
hashed). Every language has several centroids, found by clustering a sample of
its texts, so that registers of one language need not share a mean. A text gets
the language of the centroid with the highest cosine; it counts as rejected
when it lies farther out than that centroid's own texts do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statwarden.llm.common import PIECE_CHARS, in_fold, read_documents, sample_by_label

UNKNOWN = "und"
DIMENSIONS = 1 << 15
RESULT = "lang string, score double, rejected boolean"
_letters: np.ndarray | None = None


def _letter_codes() -> np.ndarray:
    """Code point to itself for letters, to 0 for everything else."""
    global _letters
    if _letters is None:
        _letters = np.fromiter((c if chr(c).isalpha() else 0 for c in range(0x110000)), np.uint32, 0x110000)
    return _letters


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the hashed n-grams of a whole text; all zero without letters."""
    counts = np.zeros(DIMENSIONS, np.int64)
    for start in range(0, len(text), PIECE_CHARS):
        piece = text[start : start + PIECE_CHARS].lower().encode("utf-32-le", "surrogatepass")
        codes = _letter_codes()[np.frombuffer(piece, np.uint32)]
        padded = np.concatenate([[0], codes, [0]]).astype(np.uint64)
        codes = padded[np.concatenate([[True], (padded[1:] > 0) | (padded[:-1] > 0)])]
        if len(codes) < 3:
            continue
        pairs = codes[:-1] * np.uint64(0x9E3779B1) + codes[1:]
        triples = pairs[:-1] * np.uint64(0x85EBCA77) + codes[2:]
        grams = np.concatenate([codes[codes > 0], pairs, triples])
        slots = (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)
        counts += np.bincount(slots.astype(np.int64), minlength=DIMENSIONS)
    return counts


def _vector(text: str | None, idf: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Slots and normalised weights of a text's n-grams."""
    counts = ngram_counts(text or "")
    slots = np.flatnonzero(counts)
    weights = 1 + np.log(counts[slots])
    if idf is not None:
        weights = weights * idf[slots]
    return slots, weights / max(float(np.linalg.norm(weights)), 1e-12)


@dataclass
class LanguageModel:
    """Centroids of all languages (one row each), their languages and how near their texts lie."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    nearest_allowed: np.ndarray

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine with its nearest centroid, and whether that is too far away."""
        slots, weights = _vector(text, self.idf)
        if not len(slots) or not self.languages:
            return UNKNOWN, 0.0, True
        cosines = weights @ self.centroids[slots]
        best = int(np.argmax(cosines))
        score = min(max(float(cosines[best]), 0.0), 1.0)
        return self.languages[best], score, score < self.nearest_allowed[best]


def _cluster(vectors: np.ndarray, clusters: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from spread-out starts: unit centroids and each vector's cluster."""
    chosen = [0]
    nearest = vectors @ vectors[0]
    while len(chosen) < min(clusters, len(vectors)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    centroids = vectors[chosen]
    for _ in range(rounds):
        own = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.stack([vectors[own == k].sum(0) if (own == k).any() else centroids[k] for k in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids, np.argmax(vectors @ centroids.T, axis=1)


def fit_language_model(labelled: DataFrame, texts_per_language: int = 300, clusters: int = 4, tolerance: float = 4.0) -> LanguageModel:
    """Learn centroids from a table of ``text`` and ``label`` (the language).

    ``texts_per_language`` bounds the sample of each language. Texts without
    letters and rows without a language teach nothing; without any usable row
    the model answers ``und``. A text is rejected when its cosine is more than
    ``tolerance`` standard deviations below the mean of its centroid's texts.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(label, np.flatnonzero(c := ngram_counts(text)), c) for label, text in zip(batch.label, batch.text)]
            yield pd.DataFrame(
                {"label": [r[0] for r in rows], "slots": [r[1].astype("int32") for r in rows], "counts": [r[2][r[1]].astype("int32") for r in rows]}
            )

    sample = sample_by_label(labelled, texts_per_language)
    rows = [r for r in sample.mapInPandas(count, "label string, slots array<int>, counts array<int>").collect() if r.slots]
    rows.sort(key=lambda r: (r.label, r.slots, r.counts))
    seen = np.zeros(DIMENSIONS)
    for r in rows:
        seen[r.slots] += 1
    idf = np.log((1 + len(rows)) / (1 + seen)) + 1
    centroids, languages, allowed = [np.zeros((0, DIMENSIONS), np.float32)], [], []
    for language in sorted({r.label for r in rows}):
        own = [r for r in rows if r.label == language]
        vectors = np.zeros((len(own), DIMENSIONS), np.float32)
        for i, r in enumerate(own):
            vectors[i, r.slots] = (1 + np.log(r.counts)) * idf[r.slots]
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        centres, cluster = _cluster(vectors, clusters)
        cosines = (vectors * centres[cluster]).sum(1)
        centroids.append(centres)
        languages += [language] * len(centres)
        for k in range(len(centres)):
            near = cosines[cluster == k] if (cluster == k).any() else cosines
            allowed.append(max(0.0, float(near.mean() - tolerance * near.std())))
    return LanguageModel(idf, np.ascontiguousarray(np.concatenate(centroids).T), languages, np.array(allowed))


def language_of(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang``, ``score`` and ``rejected`` for each text.

    Null texts and texts without a letter are ``und`` with score 0, rejected.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(RESULT)
    def classify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.classify(t) for t in texts], columns=["lang", "score", "rejected"])

    return classify(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    One row per document: ``doc_id``, ``held_out`` (never learned from),
    ``lang_pred``, ``score`` (cosine) and ``rejected`` (unlike the texts of any
    known language, so the prediction should not be relied on).
    """
    docs = read_documents(spark, folder).select("doc_id", "text", F.col("lang").alias("label"))
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = fit_language_model(docs.where(~held_out).select("text", "label"))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
