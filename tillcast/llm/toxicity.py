"""Toxicity scores: boosted trees over densities in a text, with isotonic calibration."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.text import WordCodes, coded_words, filled, labelled_sample, word_lists
from tillcast.session import cut_lineage

#: Words that address the reader, in English, French, German and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur tu toi te ton ta tes vous votre vos du dich dir dein deine ihr euch "
                          "euer sie ti tú tus usted ustedes vosotros".split())
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_DISGUISED = re.compile(r"[^\W\d_][\d@$*!#%+._-]+[^\W\d_]")
_MARKS = re.compile(r"[!?*#$%&@|<>]")
#: What a word's code says of it, as bits.
STRONG, WEAK, READER, CAPITALS, DISGUISED, MARKED = (1 << i for i in range(6))
#: Words on either side of an address to the reader that count as near it.
NEAR = 5


def stems(word: str) -> list:
    """What a lexicon may list of a word: itself, and its beginnings of 4 to 6 letters."""
    core = _EDGES.sub("", word.lower())
    return [core, *(core[:n] + "*" for n in (4, 5, 6) if len(core) >= n)] if core else []


def _support(rows: DataFrame) -> DataFrame:
    """For each stem the number of toxic and of clean sample texts that have it."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for text, label in zip(batch["text"], batch["label"]):
                seen[label].update({s for part in word_lists(text) for w in set(part) for s in stems(w)})
            every = list(seen[0].keys() | seen[1].keys())
            yield pd.DataFrame({"stem": every, "clean": [seen[0][s] for s in every], "toxic": [seen[1][s] for s in every]})

    parts = rows.select("text", "label").mapInPandas(count, "stem string, clean bigint, toxic bigint")
    return parts.groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def learn_lexicon(rows: DataFrame, most: int = 3000) -> dict:
    """Stems that mark toxic texts, each as ``STRONG`` or ``WEAK``.

    ``rows`` has ``text`` and ``label``.  A stem is strong if it is at least 50
    times as frequent among toxic texts and the likelihood ratio of that
    difference is above 25, and weak if five times and 12.
    """
    size = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    clean, toxic = float(size.get(0, 0)), float(size.get(1, 0))
    if not clean or not toxic:
        return {}
    both = F.col("clean") + F.col("toxic")

    def term(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    ratio = 2 * (term(F.col("toxic"), both * toxic / (clean + toxic)) + term(F.col("clean"), both * clean / (clean + toxic)))
    marked = _support(rows).filter(F.col("toxic") / toxic > 5 * F.col("clean") / clean).withColumn("ratio", ratio)
    marked = marked.withColumn("strong", (F.col("ratio") > 25) & (F.col("toxic") / toxic > 50 * F.col("clean") / clean))
    best = marked.filter("ratio > 12").orderBy(F.desc("strong"), F.desc("ratio"), "stem").limit(most).collect()
    return {r["stem"]: STRONG if r["strong"] else WEAK for r in best}


def word_code(word: str, lexicon: dict) -> int:
    found = stems(word)
    listed = {lexicon.get(s) for s in found}
    code = STRONG if STRONG in listed else WEAK if WEAK in listed else 0
    code |= READER * bool(found and found[0] in SECOND_PERSON) | CAPITALS * (len(word) > 1 and word.isupper())
    return code | DISGUISED * bool(_DISGUISED.search(word)) | MARKED * bool(_MARKS.search(word))


def densities(codes: np.ndarray) -> list:
    """A text's features: how many lexicon words, their share, their share near the reader, and shares of odd words."""
    n = max(1, len(codes))
    strong, weak, reader = (np.flatnonzero(codes & bit) for bit in (STRONG, WEAK, READER))
    near = 0
    if len(strong) and len(reader):
        after = np.searchsorted(reader, strong)
        gap = np.minimum(np.abs(reader[np.minimum(after, len(reader) - 1)] - strong),
                         np.abs(reader[np.maximum(after - 1, 0)] - strong))
        near = int((gap <= NEAR).sum())
    counts = [len(strong), len(strong) / n, len(weak), len(weak) / n, near / n, len(reader) / n]
    return [float(x) for x in [*counts, *((codes & bit).astype(bool).sum() / n for bit in (CAPITALS, MARKED, DISGUISED))]]


def with_densities(rows: DataFrame, lexicon: dict, text: str = "text") -> DataFrame:
    """``rows`` with the feature vector ``_features``."""

    @F.pandas_udf("array<double>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codes = WordCodes(lambda word: word_code(word, lexicon))
        for texts in batches:
            yield pd.Series([densities(coded_words(t, codes)) for t in filled(texts)], dtype="object")

    return rows.withColumn("_features", array_to_vector(measure.asNondeterministic()(F.col(text))))


@dataclass
class ToxicityModel:
    """The lexicon, the trees and the calibration; without trees every text gets the score ``prior``."""

    lexicon: dict
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    prior: float = 0.0


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          per_class: int = 3000, rounds: int = 20, depth: int = 4) -> ToxicityModel:
    """Learns toxic texts (label 1) from a sample of about ``per_class`` labelled texts of each kind.

    Three quarters of the sample train the trees and a quarter sets the
    calibration; weights bring both back to the shares of all labelled texts.
    """
    marks = labels.filter(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label"))
    total = {r["label"]: r["count"] for r in marks.groupBy("label").count().collect()}
    if len(total) < 2:
        return ToxicityModel({}, None, None, float(1 in total))
    sample = labelled_sample(marks, "label", per_class, "_key")
    rows = docs.join(F.broadcast(sample), docs[key] == sample["_key"]).select(
        F.coalesce(F.col(text), F.lit("")).alias("text"), "label",
        (F.pmod(F.xxhash64(F.lit(23), "_key"), F.lit(4)) == 0).alias("held"))
    rows = cut_lineage(rows)
    size = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(size) < 2:
        return ToxicityModel({}, None, None, float(1 in size))
    lexicon = learn_lexicon(rows)
    weight = F.when(F.col("label") == 1, total[1] / size[1]).otherwise(total[0] / size[0])
    data = with_densities(rows, lexicon).select("_features", F.col("label").cast("double").alias("label"), "held",
                                                weight.alias("weight"))
    data = cut_lineage(data.coalesce(4))
    trees = GBTClassifier(featuresCol="_features", labelCol="label", weightCol="weight", maxIter=rounds, maxDepth=depth,
                          stepSize=0.3, seed=9, predictionCol="_class")
    trees = trees.setProbabilityCol("_chance").setRawPredictionCol("_raw").fit(data.filter("not held"))
    held = trees.transform(data.filter("held")).select("label", "weight", vector_to_array("_chance")[1].alias("_first"))
    calibration = IsotonicRegression(featuresCol="_first", labelCol="label", weightCol="weight", predictionCol="_score")
    return ToxicityModel(lexicon, trees, calibration.fit(held) if held.select("label").distinct().count() == 2 else None)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the calibrated probability that a text is toxic; null texts count as empty.

    An input column named ``score`` is replaced.
    """
    docs = docs.drop("score")
    if model.trees is None:
        return docs.withColumn("score", F.lit(model.prior))
    # The input's columns travel in one, so that their names are free.
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.col(text).alias("_text"))
    scored = model.trees.transform(with_densities(rows, model.lexicon, "_text"))
    scored = scored.withColumn("_first", vector_to_array("_chance")[1])
    if model.calibration is not None:
        # The uncalibrated value breaks ties between texts that share a step of the calibration.
        scored = model.calibration.transform(scored).withColumn("_first", 0.98 * F.col("_score") + 0.02 * F.col("_first"))
    return scored.select("_row.*", F.col("_first").alias("score"))
