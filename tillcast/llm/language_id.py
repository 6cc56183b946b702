"""Language identification by sparse logistic regression on character n-grams."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.text import filled, labelled_sample

#: Hash buckets of each n-gram length, and the longest n-gram.
BUCKETS, LONGEST = 1 << 15, 3
SIZE = BUCKETS * LONGEST
UNKNOWN = "und"
#: Feature values are shares of a text's n-grams times their rarity; this brings them near 1.
_SCALE = 30.0


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter and else a space."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(sys.maxunicode + 1)], np.uint32)


def ngram_buckets(text: str) -> np.ndarray:
    """The buckets of all n-grams of a lower-cased text, by rows of length 1 to 3; letters and single spaces count."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    points = _letters()[points]
    space = points == 32
    points = points[~(space & np.r_[False, space[:-1]])]
    out, key = [], np.zeros(len(points), np.uint32)
    for n in range(LONGEST):
        key = (key[: len(points) - n] ^ points[n:]) * np.uint32(0x9E3779B1)
        out.append((key >> np.uint32(17)).astype(np.int64) + n * BUCKETS)
    return np.concatenate(out)


@dataclass
class LanguageModel:
    """Rarities and weights of n-gram buckets, biases, and the temperature that calibrates the scores."""

    languages: list
    rarity: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray | None:
        """A value for each language, or None for a text without a letter."""
        found = ngram_buckets(text)
        if len(found) <= 3:  # one space alone
            return None
        return np.array([w[found].sum() for w in self._table]) * (_SCALE / len(found)) + self.bias

    def prepared(self) -> LanguageModel:
        self._table = np.ascontiguousarray((self.weights * self.rarity[:, None]).T.astype(np.float32))
        return self


def softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits that makes held-out labels likeliest, between 0.05 and 20."""
    if not len(labels):
        return 1.0
    options = np.geomspace(0.05, 20, 61)
    loss = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in options]
    return float(options[int(np.argmin(loss))])


def _document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many texts each bucket occurs; every task adds up its own texts first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, total = np.zeros(SIZE + 1, np.int64), 0
        for batch in batches:
            for text in filled(batch["text"]):
                seen[np.unique(ngram_buckets(text)) if len(text) < 2000 else _distinct(ngram_buckets(text))] += 1
                total += 1
        seen[SIZE] = total
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"bucket": used, "n": seen[used]})

    rows = texts.select("text").mapInPandas(count, "bucket bigint, n bigint").groupBy("bucket").agg(
        F.sum("n").alias("n")).toPandas()
    out = np.zeros(SIZE + 1, np.int64)
    out[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return out


def _distinct(buckets: np.ndarray) -> np.ndarray:
    flags = np.zeros(SIZE, bool)
    flags[buckets] = True
    return np.flatnonzero(flags)


def _follow_the_leader(rows: list, labels: np.ndarray, n_classes: int, passes: int, rate: float, l1: float,
                       l2: float) -> tuple[np.ndarray, np.ndarray]:
    """Weights by FTRL-proximal (McMahan et al., 2013) with elastic-net penalties, and an unpenalised bias."""
    z, n = np.zeros((SIZE + 1, n_classes)), np.zeros((SIZE + 1, n_classes))

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(np.asarray(at) < SIZE, l1, 0.0)[:, None], 0)
        return -shrunk / ((0.1 + np.sqrt(n[at])) / rate + l2)

    order = np.random.default_rng(3)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            w = weights(at)
            error = softmax(x @ w)
            error[labels[i]] -= 1
            slope = x[:, None] * error
            step = (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / rate
            z[at] += slope - step * w
            n[at] += slope**2
    every = weights(np.arange(SIZE + 1))
    return every[:SIZE], every[SIZE]


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang", per_language: int = 600,
          passes: int = 3, rate: float = 0.3, l1: float = 0.002, l2: float = 0.01) -> LanguageModel:
    """Learns languages from the rows of ``docs`` that have a label.

    The rarities (inverse document frequencies) come from all labelled rows,
    the weights from a sample of about ``per_language`` rows each, a fifth of
    which sets the temperature.  Without labelled rows the model knows no language.
    """
    rows = docs.filter(F.col(label).isNotNull()).select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                                                        F.col(label).cast("string").alias("label"))
    sample = labelled_sample(rows, "label", per_language, "key")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(ngram_buckets(t), return_counts=True) for t in batch["text"]]
            yield pd.DataFrame({"key": batch["key"].astype("string"), "label": batch["label"],
                                "at": [a.astype("<i4").tobytes() for a, _ in found],
                                "n": [n.astype("<i4").tobytes() for _, n in found]})

    got = sample.mapInPandas(count, "key string, label string, at binary, n binary").toPandas()
    got = got.sort_values(["key", "label", "at"]).reset_index(drop=True)
    seen = _document_frequencies(rows)
    rarity = np.log((1 + seen[SIZE]) / (1 + seen[:SIZE])) + 1
    languages = sorted(got["label"].unique())
    if not languages:
        return LanguageModel([], rarity, np.zeros((SIZE, 0)), np.zeros(0))
    data = []
    for at, n in zip(got["at"], got["n"]):
        at, n = np.frombuffer(at, "<i4"), np.frombuffer(n, "<i4")
        data.append((np.append(at, SIZE), np.append(n / n.sum() * rarity[at] * _SCALE, 1.0)))
    labels = got["label"].map({x: i for i, x in enumerate(languages)}).to_numpy()
    held = np.arange(len(data)) % 5 == 4
    weights, bias = _follow_the_leader([r for r, h in zip(data, held) if not h], labels[~held], len(languages), passes,
                                       rate, l1, l2)
    table = np.vstack([weights, bias])
    logits = np.array([x @ table[at] for (at, x), h in zip(data, held) if h]).reshape(-1, len(languages))
    return LanguageModel(languages, rarity, weights, bias, best_temperature(logits, labels[held]))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the calibrated probability of that language.

    Texts that are null or have no letter get ``und`` and 0, as do all texts
    if the model knows no language.  Input columns with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value.prepared()
        for texts in batches:
            out = []
            for value in filled(texts):
                logits = known.logits(value) if known.languages else None
                if logits is None:
                    out.append((UNKNOWN, 0.0))
                else:
                    chances = softmax(logits / known.temperature)
                    out.append((known.languages[int(chances.argmax())], float(chances.max())))
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    kept = docs.drop("lang_pred", "score")
    return kept.withColumn("_language", predict.asNondeterministic()(F.col(text))).select(*kept.columns, "_language.*")
