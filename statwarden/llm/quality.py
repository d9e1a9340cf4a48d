"""Quality classifier on random-indexing word vectors.

Every word has a fixed sparse random index vector. Its word vector adds the
index vectors of its neighbours in a sample of texts, so words used alike point
the same way. A document is the mean of its words' vectors, with the length of
that mean and how varied the words are; a two-layer network turns this into a
probability, calibrated by a temperature on texts it was not fitted to.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statwarden.llm.common import in_fold, read_documents, sample_by_known_label, sample_by_label, text_pieces

WORDS = 1 << 15
SIZE = 48
THRESHOLD = 0.3
_word = re.compile(r"\w+|[^\w\s]+")


def index_entries() -> tuple[np.ndarray, np.ndarray]:
    """The fixed index vectors, as places and signs of each word slot's four entries."""
    random = np.random.default_rng(7)
    places = np.argsort(random.random((WORDS, SIZE)), axis=1)[:, :4]
    return places, random.choice(np.float32([-1, 1]), (WORDS, 4))


def add_contexts(total: np.ndarray, slots: np.ndarray, places: np.ndarray, signs: np.ndarray) -> None:
    """Add to each word of a text the index vectors of its two neighbours on either side."""
    for gap in (1, 2):
        for word, other in ((slots[:-gap], slots[gap:]), (slots[gap:], slots[:-gap])):
            np.add.at(total.reshape(-1), (word[:, None] * SIZE + places[other]).reshape(-1), signs[other].reshape(-1))


def word_slots(text: str) -> np.ndarray:
    """The slot of each word and each run of punctuation, in order."""
    return np.fromiter((crc32(w.encode("utf-8", "surrogatepass")) for w in _word.findall(text)), np.int64) % WORDS


def pool(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """The features of a whole text; all zero without words."""
    counts, repeated = np.zeros(WORDS, np.int64), 0
    for piece in text_pieces(text or ""):
        slots = word_slots(piece)
        counts += np.bincount(slots, minlength=WORDS)
        repeated += int((slots[1:] == slots[:-1]).sum())
    used = np.flatnonzero(counts)
    words = int(counts[used].sum())
    if not words:
        return np.zeros(SIZE + 4, np.float32)
    mean = (counts[used] / words).astype(np.float32) @ vectors[used]
    varied = [np.linalg.norm(mean), len(used) / words, repeated / words, np.log1p(words) / 10]
    return np.concatenate([mean, varied]).astype(np.float32)


@dataclass
class QualityModel:
    """Word vectors, the scaling of features, both layers and the temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((features - self.centre) / self.spread @ w1 + b1) @ w2 + b2[0]

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))


def _train(features: np.ndarray, labels: np.ndarray, hidden: int, steps: int) -> list[np.ndarray]:
    """Both layers, fitted by Adam on the cross-entropy with a little weight decay."""
    random = np.random.default_rng(11)
    n, d = features.shape
    layers = [random.normal(0, d**-0.5, (d, hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, steps + 1):
        w1, b1, w2, b2 = layers
        inner = np.tanh(features @ w1 + b1)
        error = (1 / (1 + np.exp(-np.clip(inner @ w2 + b2[0], -30, 30))) - labels) / n
        back = np.outer(error, w2) * (1 - inner**2)
        gradients = [features.T @ back + 1e-4 * w1, back.sum(0), inner.T @ error + 1e-4 * w2, np.array([error.sum()])]
        for w, g, m, v in zip(layers, gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return layers


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which held-back labels are likeliest."""

    def loss(t: float) -> float:
        z = logits / t
        return float(np.mean(np.logaddexp(0, z) - labels * z))

    return min(np.geomspace(0.5, 8, 60), key=loss)


def fit_quality_model(labelled: DataFrame, texts_per_label: int = 3000, hidden: int = 24, steps: int = 400) -> QualityModel | None:
    """Learn from a table of ``text`` and ``label`` (0 or 1); None without any usable row.

    ``texts_per_label`` bounds the sample of each label. With one label only,
    the network learns to give that label.
    """
    places, signs = index_entries()
    index = labelled.sparkSession.sparkContext.broadcast((places, signs))

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((WORDS, SIZE), np.float32)
        for batch in batches:
            for text in batch.text:
                for piece in text_pieces(text):
                    add_contexts(total, word_slots(piece), *index.value)
        used = np.flatnonzero(np.abs(total).sum(1))
        if len(used):
            yield pd.DataFrame({"slot": used, "context": list(total[used])})

    sample = sample_by_label(labelled, texts_per_label).repartition(4, "text").persist()
    context = np.zeros((WORDS, SIZE), np.float64)
    for row in sample.mapInPandas(contexts, "slot long, context array<float>").toLocalIterator():
        context[row.slot] += row.context
    vectors = context / np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-9) * 2
    np.put_along_axis(vectors, places, np.take_along_axis(vectors, places, 1) + signs, 1)
    shared = labelled.sparkSession.sparkContext.broadcast(vectors.astype(np.float32))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch.label, "features": [pool(t, shared.value) for t in batch.text]})

    rows = sorted(sample.mapInPandas(features, "label int, features array<float>").collect(), key=lambda r: r.features)
    sample.unpersist()
    if not rows:
        return None
    x, y = np.array([r.features for r in rows]), np.array([r.label for r in rows], float)
    centre, spread = x.mean(0), x.std(0) + 1e-3
    kept_back = np.random.default_rng(5).random(len(x)) < 0.2
    fitted = ~kept_back if 0 < kept_back.sum() < len(x) else np.full(len(x), True)
    model = QualityModel(shared.value, centre, spread, _train((x[fitted] - centre) / spread, y[fitted], hidden, steps))
    if not fitted.all():
        model.temperature = _temperature(model.logits(x[~fitted]), y[~fitted])
    return model


def quality_of(spark: SparkSession, model: QualityModel | None, text: Column) -> Column:
    """The probability that a text is good; null and empty texts are scored too, as texts without words.

    Without a model every text scores 0.5.
    """
    if model is None:
        return F.lit(0.5)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=float)
        return pd.Series(shared.value.score(np.stack([pool(t, shared.value.vectors) for t in texts])))

    return score(text)


def labelled_texts(docs: DataFrame, labels: DataFrame, texts_per_label: int = 3000) -> DataFrame:
    """``text`` and ``label`` of a sample of the documents that may be learned from: four fifths of the labelled ones."""
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
    return sample_by_known_label(docs.where(~in_fold(F.col("doc_id"), 5, 0)), known, texts_per_label)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document.

    One row per document: ``doc_id``, ``held_out`` (never learned from),
    ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.3 on).
    """
    docs = read_documents(spark, folder).select("doc_id", "text")
    model = fit_quality_model(labelled_texts(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    scored = docs.select("doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"), quality_of(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
