"""Whitening of embeddings: principal components with unit variance, to double precision."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.session import run_dir


def refine_eigenvectors(a: np.ndarray, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns.

    A float32 solution is corrected in extended precision by the iteration of
    Ogita and Aishima ("Iterative refinement for symmetric eigenvalue
    decomposition", 2018), which needs matrix products only and doubles the
    right digits with each step.  It can't tell eigenvectors apart whose values
    are closer than its own error; those of such a cluster are found by solving
    the matrix, shifted by their mean value, within the space that they span
    (part II, 2019).
    """
    scale = float(np.abs(a).max(initial=0.0)) or 1.0
    a = np.asarray(a, np.longdouble) / scale
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    one = np.eye(len(a), dtype=np.longdouble)
    for _ in range(steps):
        overlap = one - x.T @ x
        image = x.T @ (a @ x)
        values = np.diag(image) / (1 - np.diag(overlap))
        off = image - np.diag(np.diag(image))
        error = 2 * (np.linalg.norm(off.astype(float)) + np.linalg.norm(a.astype(float), 2) * np.linalg.norm(overlap.astype(float)))
        close = max(100 * error, 1e-14)  # below this, a step could do more harm than good
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > close
        step = np.where(apart, (image + values[None, :] * overlap) / np.where(apart, gap, 1), overlap / 2)
        x = x + x @ step
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        for cluster in np.split(np.arange(len(values)), np.flatnonzero(-np.diff(values) > close) + 1):
            if len(cluster) > 1:
                part = x[:, cluster]
                shifted = part.T @ (a @ part) - values[cluster].mean() * (part.T @ part)
                size = float(np.abs(shifted).max()) or 1.0
                turn = np.linalg.eigh((shifted / size + (shifted / size).T).astype(float) / 2)[1][:, ::-1]
                x[:, cluster] = part @ turn.astype(np.longdouble)
        if np.abs(step).max(initial=0) < 1e-16:
            break
    x = x + x @ (one - x.T @ x) / 2  # of unit length, and at right angles
    return ((x * (a @ x)).sum(axis=0) * scale).astype(float), x.astype(float)


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit_whitening` learned: sums of the distinct vectors, and the components."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n`` times each entry's distance from its mean, as exact integers."""
        return self.n * x - self.sums

    def apply(self, x: np.ndarray) -> np.ndarray:
        """The whitened components of integer vectors."""
        return (self.deviations(x) / self.n) @ (self.vectors / np.sqrt(self.values))


def integer_entries(vectors: DataFrame, vector: str = "embedding", scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """``vectors`` with ``x``, each entry c as floor(scale * c) + shift.

    Rows whose vector is null, or holds null or non-finite entries, are dropped.
    """
    entries = F.col(vector)
    usable = entries.isNotNull() & F.forall(entries, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    x = F.transform(entries, lambda v: F.floor(F.lit(float(scale)) * v.cast("double")) + F.lit(shift))
    return vectors.filter(usable).withColumn("x", x)


def _matrix(vectors: pd.Series, width: int, fill: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up."""
    out = np.full((len(vectors), width), fill, np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _summed_products(vectors: DataFrame, width: int, rows_of, size: int) -> np.ndarray:
    """The sum over all vectors of the outer product of ``rows_of`` them with itself; each task adds up its own first."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = rows_of(batch["x"])
            total += rows.T @ rows
        yield pd.DataFrame({"i": np.arange(size), "products": list(total)})

    sums = [F.sum(F.col("products")[j]).alias(str(j)) for j in range(size)]
    found = vectors.select("x").mapInPandas(products, "i int, products array<double>").groupBy("i").agg(*sums)
    return found.toPandas().set_index("i").reindex(range(size)).fillna(0.0).to_numpy()


def fit_whitening(vectors: DataFrame, components: int = 16, fill: int = 1_000_000) -> tuple[Whitening | None, float]:
    """Components of the distinct vectors ``x``, and how far their whitened covariance is from the identity.

    The covariance has divisor n.  Vectors are centred on the whole number next
    to their mean before they are multiplied, so products stay small and their
    sums exact; what is left of the mean is below one half.  Directions without
    variance are no components, so there may be fewer of them than asked for,
    and None without any.
    """
    spark, store = vectors.sparkSession, run_dir(vectors.sparkSession, "whitening")
    vectors.groupBy("x").count().select("x").write.parquet(store)
    distinct = spark.read.parquet(store)
    about = distinct.agg(F.count("*").alias("n"), F.max(F.size("x")).alias("width")).first()
    n, width = about["n"], about["width"] or 0
    if not n or not width:
        return None, 0.0
    entry = [F.sum(F.coalesce(F.get("x", F.lit(j)), F.lit(fill))).alias(str(j)) for j in range(width)]
    sums = np.array(distinct.agg(*entry).first(), np.int64)
    centre = (2 * sums + n) // (2 * n)
    rest = (sums - n * centre) / n
    products = _summed_products(distinct, width, lambda x: (_matrix(x, width, fill) - centre).astype(float), width)
    covariance = products / n - np.outer(rest, rest)
    values, found = refine_eigenvectors(covariance)
    trace = float(np.trace(covariance))
    kept = min(components, int((values > 1e-12 * trace).sum()))
    if not kept:
        return None, 0.0
    model = Whitening(n, sums, values[:kept], found[:, :kept], trace)
    whitened = _summed_products(distinct, width, lambda x: model.apply(_matrix(x, width, fill)), kept) / n
    return model, float(np.abs(whitened - np.eye(kept)).max())


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 16) -> DataFrame:
    """The whitened components of every usable vector, a row for each component.

    Returns ``key``, ``component`` (from 1, by falling variance), ``n`` (distinct
    vectors), ``deviation`` (the summed squares of n * x - S, with S the sums of
    the distinct vectors, as an exact integer), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error`` (see
    :func:`fit_whitening`).  Equal vectors count once in the fit; each row gets
    its own result.  Shorter vectors are filled up with the entry of 0.
    """
    fill = 1_000_000
    usable = integer_entries(vectors.select(F.col(key).alias("key"), F.col(vector).alias("_vector")), "_vector", shift=fill)
    model, error = fit_whitening(usable, components, fill)
    kind = vectors.schema[key].dataType.simpleString()
    schema = "key string, deviation bigint, whitened array<double>"
    if model is None:
        found = vectors.sparkSession.createDataFrame([], schema)
        n, shares = 0, [0.0]
    else:
        n, shares = model.n, (model.values / model.trace).tolist()

        def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                x = _matrix(batch["x"], len(model.sums), fill)
                far = model.deviations(x)
                if len(far) and (far.astype(float) ** 2).sum(axis=1).max() >= 2.0 ** 63:
                    raise OverflowError("the summed squares exceed 64 bits")
                yield pd.DataFrame({"key": batch["key"], "deviation": (far ** 2).sum(axis=1), "whitened": list(model.apply(x))})

        # Keys travel as text: pandas would round large numbers beside nulls.
        found = usable.select(F.col("key").cast("string").alias("key"), "x").mapInPandas(apply, schema)
    rows = found.select(F.col("key").cast(kind).alias(key), "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(key, (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                       F.element_at(F.array(*map(F.lit, shares)), F.col("at") + 1).alias("explained"),
                       F.lit(error).alias("identity_error"))
