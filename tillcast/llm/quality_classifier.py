"""A quality classifier on word vectors made by random indexing."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.language_id import best_temperature, softmax
from tillcast.llm.text import WordCodes, coded_words, filled, labelled_sample

#: Rows of the table of word vectors, and their length.
FORMS, WIDTH = 1 << 17, 24


def word_form(word: str) -> int:
    """The row of a word's vector."""
    return zlib.crc32(word.encode("utf-8", "surrogatepass")) % FORMS


def _index_vectors() -> np.ndarray:
    """A fixed random vector for each form, with four entries of 1 or -1 and else zeros."""
    random = np.random.default_rng(5)
    out = np.zeros((FORMS, WIDTH), np.float32)
    at = random.permuted(np.tile(np.arange(WIDTH), (FORMS, 1)), axis=1)[:, :4]
    np.put_along_axis(out, at, random.choice([-1, 1], (FORMS, 4)).astype(np.float32), axis=1)
    return out


def word_vectors(texts: DataFrame) -> np.ndarray:
    """A vector for each word form: the sum of the index vectors of its neighbours over all texts, at length 1.

    Every task counts neighbours in its own texts and adds up their vectors;
    what is gathered has a fixed size however many texts there are.
    """

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, pairs = WordCodes(word_form), np.zeros((FORMS, WIDTH), np.float64)
        index = _index_vectors()
        cells = [(at, index[np.arange(FORMS), at]) for at in np.nonzero(index)[1].reshape(FORMS, 4).T]
        for batch in batches:
            for text in filled(batch["text"]):
                ids = coded_words(text, codes)
                if len(ids) > 1:
                    word = np.r_[ids[1:], ids[:-1]] * WIDTH
                    near = np.r_[ids[:-1], ids[1:]]
                    for at, sign in cells:
                        np.add.at(pairs.reshape(-1), word + at[near], sign[near])
        used = np.flatnonzero(np.abs(pairs).sum(axis=1))
        yield pd.DataFrame({"form": used, "vector": pd.Series(list(pairs[used]), dtype="object")})

    parts = texts.select("text").mapInPandas(add_up, "form bigint, vector array<double>")
    total = parts.groupBy("form").agg(*[F.sum(F.col("vector")[i]).alias(f"v{i}") for i in range(WIDTH)]).toPandas()
    out = np.zeros((FORMS, WIDTH), np.float32)
    out[total["form"].to_numpy(np.int64)] = total[[f"v{i}" for i in range(WIDTH)]].to_numpy()
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-6)


def pool(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """A text's features: the mean of its words' vectors and the mean change from one word to the next."""
    if not len(ids):
        return np.zeros(2 * WIDTH, np.float32)
    total, change = np.zeros(WIDTH), np.zeros(WIDTH)
    for start in range(0, len(ids), 4096):
        part = vectors[ids[start:start + 4097]]
        total += part[:4096].sum(axis=0)
        change += np.abs(np.diff(part, axis=0)).sum(axis=0)
    return np.r_[total / len(ids), change / max(1, len(ids) - 1)].astype(np.float32)


@dataclass
class QualityModel:
    """Word vectors, scaling of the pooled features, the two layers and the temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: tuple
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((features - self.mean) / self.spread @ w1 + b1, 0) @ w2 + b2


def _fit_layers(x: np.ndarray, y: np.ndarray, weight: np.ndarray, hidden: int, steps: int) -> tuple:
    """Two layers, trained by Adam on weighted cross-entropy over random batches."""
    random = np.random.default_rng(7)
    layers = [random.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden),
              random.normal(0, (1 / hidden) ** 0.5, (hidden, 2)), np.zeros(2)]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, steps + 1):
        rows = random.integers(0, len(x), min(256, len(x)))
        inner = np.maximum(x[rows] @ layers[0] + layers[1], 0)
        error = softmax(inner @ layers[2] + layers[3])
        error[np.arange(len(rows)), y[rows]] -= 1
        error *= weight[rows, None] / weight[rows].sum()
        back = error @ layers[2].T * (inner > 0)
        slopes = [x[rows].T @ back, back.sum(axis=0), inner.T @ error, error.sum(axis=0)]
        for p, m, v, slope in zip(layers, first, second, slopes):
            slope = slope + 1e-4 * p
            m += 0.1 * (slope - m)
            v += 0.001 * (slope**2 - v)
            p -= 0.005 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return tuple(layers)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          per_class: int = 4000, hidden: int = 32, steps: int = 3000) -> QualityModel:
    """Learns to tell good texts (label 1) from bad ones (0).

    Word vectors come from all texts of ``docs``; the network from a sample of
    about ``per_class`` labelled texts of each kind, weighted back to their
    shares, a fifth of which sets the temperature.  ``labels`` has the key and
    the label; rows without a label are left out.  Without labels every text
    scores 0.5.
    """
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    vectors = word_vectors(texts)
    marks = labels.filter(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in marks.groupBy("label").count().collect()}
    sample = labelled_sample(marks, "label", per_class, "_key")
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = WordCodes(word_form)
        for batch in batches:
            yield pd.DataFrame({"key": batch["key"].astype("string"), "label": batch["label"],
                                "x": [pool(coded_words(t, codes), shared.value).tolist() for t in batch["text"]]})

    rows = texts.join(F.broadcast(sample), texts["key"] == sample["_key"]).select("key", "label", "text")
    got = rows.mapInPandas(features, "key string, label int, x array<float>").toPandas()
    got = got.sort_values(["key", "label"], kind="stable").reset_index(drop=True)
    if got.empty:
        return QualityModel(vectors, np.zeros(2 * WIDTH), np.ones(2 * WIDTH),
                            (np.zeros((2 * WIDTH, 1)), np.zeros(1), np.zeros((1, 2)), np.zeros(2)))
    x, y = np.array(got["x"].tolist(), np.float64), got["label"].to_numpy()
    share = np.array([counts.get(c, 0) / max(1, (y == c).sum()) for c in (0, 1)])
    held = np.arange(len(y)) % 5 == 4
    mean, spread = x[~held].mean(axis=0), x[~held].std(axis=0) + 1e-3
    layers = _fit_layers((x[~held] - mean) / spread, y[~held], share[y[~held]], hidden, steps)
    model = QualityModel(vectors, mean, spread, layers)
    model.temperature = best_temperature(model.logits(x[held]), y[held])
    return model


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the calibrated probability that a text is good; null texts count as empty.

    An input column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codes, known = WordCodes(word_form), shared.value
        for texts in batches:
            x = [pool(coded_words(t, codes), known.vectors) for t in filled(texts)]
            logits = known.logits(np.array(x, np.float64).reshape(-1, 2 * WIDTH))
            yield pd.Series(softmax(logits / known.temperature)[:, 1])

    return docs.drop("score").withColumn("score", predict.asNondeterministic()(F.col(text)))
