"""Exact top-k search by inner product over all vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.session import cut_lineage

#: Components of the queries that are sent to all tasks at once (of 8 bytes each), and vectors that one task searches at least.
QUERY_BLOCK, VECTOR_BLOCK = 4_000_000, 2048


def integer_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``id`` and ``terms``: each component x as floor(scale * x).

    Vectors that are null, or hold a null or non-finite component, are left out.
    """
    x = F.col(vector)
    usable = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    terms = F.transform(x, lambda v: F.floor(F.lit(float(scale)) * v.cast("double")))
    return vectors.filter(usable).select(F.col(key).cast("long").alias("id"), terms.alias("terms"))


def _postings(vectors: list) -> tuple[list, int]:
    """For each term, the rows that have it and its weights there."""
    width = max(map(len, vectors), default=0)
    table = np.zeros((len(vectors), width), np.int64)
    for row, terms in zip(table, vectors):
        row[: len(terms)] = terms
    postings = []
    for weights in table.T:
        rows = np.flatnonzero(weights)
        postings.append((slice(None) if len(rows) == len(table) else rows, np.ascontiguousarray(weights[rows])))
    return postings, width


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, equal = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        room = k - len(above)
        if len(equal) > room:
            equal = equal[np.argpartition(ids[equal], room - 1)[:room]]
        at = np.r_[above, equal]
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query, itself left out.

    ``vectors`` has a bigint ``id`` and integer ``terms`` (see
    :func:`integer_vectors`); ``is_query`` marks the queries among them.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go
    to the smaller id, and rows are fewer if there are fewer candidates.  A
    query row that is repeated exactly is searched once.  Rows with a null id
    take no part.

    The vectors are dealt to tasks once and stay there.  Queries come to them
    in blocks of bounded size.  Each query goes through its non-zero terms and
    adds their weighted postings to an array with a score for each vector of a
    batch; the best are partitioned off.  Only the best ``k`` of each task
    are shuffled, to be merged.
    """
    spark = vectors.sparkSession
    vectors = vectors.filter("id is not null")
    sizes = vectors.agg(F.count("*").alias("n"), F.sum(F.when(is_query, F.size("terms"))).alias("q")).first()
    tasks = max(1, min(-(-sizes["n"] // VECTOR_BLOCK), max(spark.sparkContext.defaultParallelism, sizes["n"] // 200_000)))
    dealt = cut_lineage(vectors.repartition(tasks, "id"))
    n_blocks = max(1, -(-(sizes["q"] or 0) // QUERY_BLOCK))
    queries = dealt.filter(is_query).distinct().withColumn("block", F.pmod(F.xxhash64(F.lit(3), "id"), F.lit(n_blocks)))
    found = []
    for block in range(n_blocks):
        rows = queries.filter(F.col("block") == block).select("id", "terms").toArrow().to_pandas()
        best = dealt.mapInPandas(_searcher(spark.sparkContext.broadcast(_sparse(rows)), k), _FOUND)
        found.append(cut_lineage(_merged(best, k)) if n_blocks > 1 else _merged(best, k))
    return reduce(DataFrame.unionAll, found)


_FOUND = "query_id bigint, vec_id bigint, score bigint"


def _merged(best: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _sparse(queries: pd.DataFrame) -> list:
    """Each query as its id, the terms that it has and their weights."""
    rows = []
    for query, terms in zip(queries["id"], queries["terms"]):
        terms = np.asarray(terms, np.int64)
        at = np.flatnonzero(terms)
        rows.append((int(query), at, terms[at]))
    return rows


def _searcher(queries: Broadcast, k: int) -> Callable:
    """A function for ``mapInPandas`` that finds each query's best vectors among those of a task."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list = [None] * len(queries.value)
        for batch in batches:
            postings, width = _postings(list(batch["terms"]))
            ids = batch["id"].to_numpy()
            for i, (query, terms, weights) in enumerate(queries.value):
                scores = np.zeros(len(ids), np.int64)
                for term, weight in zip(terms[terms < width].tolist(), weights.tolist()):
                    rows, values = postings[term]
                    scores[rows] += weight * values
                others = np.flatnonzero(ids != query)
                at = others[_best(scores[others], ids[others], k)]
                found = ids[at], scores[at]
                if best[i] is not None:
                    found = tuple(map(np.concatenate, zip(best[i], found)))
                    at = _best(found[1], found[0], k)
                    found = found[0][at], found[1][at]
                best[i] = found
        for start in range(0, len(best), 10_000):
            part = [(query[0], *found) for query, found in zip(queries.value[start:start + 10_000], best[start:start + 10_000])
                    if found is not None]
            if part:
                yield pd.DataFrame({"query_id": np.repeat([query for query, _, _ in part], [len(ids) for _, ids, _ in part]),
                                    "vec_id": np.concatenate([ids for _, ids, _ in part]),
                                    "score": np.concatenate([scores for _, _, scores in part])})

    return search
