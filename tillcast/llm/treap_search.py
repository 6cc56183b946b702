"""Exact ranked search in texts, with a K2-treap over the grid of terms and documents.

A cell of the grid holds the impact of a term in a document.  Squares of cells
are halved both ways, level by level, down to single cells; empty squares are
not stored, and each of the others keeps the greatest impact inside (Brisaboa
et al., "Aggregated 2D range queries on clustered points", 2016).  Along the
rows of a query's terms these maxima bound what any range of documents can
score, so ranges are followed best first and most documents are never scored.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.text import WordCodes
from tillcast.session import run_dir

#: Letters and digits; all characters beyond ASCII count as letters.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CAPITALS = {c: c + 32 for c in range(65, 91)}
#: Documents of one treap, ranges that are followed at once, and items that are searched in one pass over the texts.
BLOCK_DOCS, RANGES, ITEMS = 8192, 256, 5000


def terms(text: str) -> list[str]:
    """The terms of a text in order, with A-Z in lower case."""
    return re.findall(TERM, text.translate(_CAPITALS))


class Treap:
    """The levels of a K2-treap, from the whole grid to single cells.

    Cell 0 of every level stands for all empty ones.  ``children`` has the
    next level's cell for each quarter: upper left, upper right, lower left and
    lower right, where rows are terms and columns are documents.
    """

    def __init__(self, row: np.ndarray, column: np.ndarray, impact: np.ndarray):
        self.bits = int(max(row.max(initial=0), column.max(initial=0), 1)).bit_length()
        code = np.zeros(len(row), np.int64)
        for bit in range(self.bits):
            code |= ((row >> bit & 1) << 2 * bit + 1) | ((column >> bit & 1) << 2 * bit)
        order = np.argsort(code)
        code, best = code[order], impact[order].astype(float)
        self.maxima, self.children = [np.r_[0.0, best]], []
        for _ in range(self.bits):
            parents = code >> 2
            begins = np.r_[True, parents[1:] != parents[:-1]][: len(code)]
            first = np.flatnonzero(begins)
            quarters = np.zeros((len(first) + 1, 4), np.int32)
            quarters[np.cumsum(begins), code & 3] = np.arange(1, len(code) + 1)
            code = parents[first]
            best = np.maximum.reduceat(best, first) if len(first) else best
            self.children.insert(0, quarters)
            self.maxima.insert(0, np.r_[0.0, best])


class Best:
    """The k best documents so far; equal scores go to the smaller key."""

    def __init__(self, k: int):
        self.k, self.scores, self.keys = k, np.zeros(0), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, keys: np.ndarray) -> None:
        scores, keys = np.r_[self.scores, scores], np.r_[self.keys, keys]
        order = np.lexsort((keys, -scores))[: self.k]
        self.scores, self.keys = scores[order], keys[order]

    def may_take(self, bounds: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Whether a document with at most this score, and at least this key, could still enter."""
        if len(self.keys) < self.k:
            return bounds > 0
        return (bounds > self.scores[-1]) | ((bounds == self.scores[-1]) & (keys < self.keys[-1]))


def search(treap: Treap, keys: np.ndarray, rows: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Adds to ``best`` the documents that score highest for the weighted terms ``rows``.

    ``keys`` are the documents' keys in ascending order.  Ranges of documents
    wait in a queue by the best of their bounds; those taken from it are
    halved, and all terms' cells move down with them.
    """
    start = np.ones((len(rows), 1), np.int32)
    queue = [(-float(weights @ treap.maxima[0][start[:, 0]]), 0, 0, np.zeros(1, np.int64), start,
              weights @ treap.maxima[0][start])]
    number = 0
    while queue:
        _, _, level, ranges, cells, bounds = heapq.heappop(queue)
        left = treap.bits - level
        alive = best.may_take(bounds, keys[ranges << left])
        if not alive.any():
            continue
        ranges, cells = ranges[alive], cells[:, alive]
        if not left:
            best.add(bounds[alive], keys[ranges])
            continue
        lower = (rows >> left - 1 & 1) * 2
        below = treap.children[level]
        cells = np.hstack([below[cells, lower[:, None]], below[cells, lower[:, None] + 1]])
        ranges = np.r_[2 * ranges, 2 * ranges + 1]
        bounds = weights @ treap.maxima[level + 1][cells]
        some = np.flatnonzero(bounds > 0)
        some = some[np.argsort(-bounds[some], kind="stable")]
        for part in range(0, len(some), RANGES):
            at = some[part:part + RANGES]
            number += 1
            heapq.heappush(queue, (-float(bounds[at[0]]), number, level + 1, ranges[at], cells[:, at], bounds[at]))


POSTINGS = pa.schema([("doc", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("tf", pa.list_(pa.int32()))])


def _count_terms(docs: DataFrame, vocabulary: dict[str, int]) -> DataFrame:
    """Each document's number of terms, and how often it has those of ``vocabulary``; documents without terms are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes(lambda term: vocabulary.get(term.translate(_CAPITALS), -1))
        find = re.compile(TERM).findall
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = []
                for doc, text in zip(part["doc"].to_pylist(), part["text"].to_pylist()):
                    all_terms = find(text)
                    if all_terms:
                        counts = Counter(codes(all_terms))
                        counts.pop(-1, None)
                        found.append((doc, len(all_terms), list(counts), list(counts.values())))
                columns = zip(*found) if found else [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, POSTINGS)], schema=POSTINGS)

    return docs.mapInArrow(count, "doc bigint, n bigint, terms array<int>, tf array<int>")


def _search_block(found: list[pd.DataFrame], queries: list, best: list[Best], n_docs: int, n_terms: int) -> None:
    block = pd.concat(found).sort_values("doc")
    sizes = block["terms"].map(len).to_numpy()
    tf = np.concatenate(block["tf"].to_list()).astype(np.int64)
    column, row = np.repeat(np.arange(len(block)), sizes), np.concatenate(block["terms"].to_list()).astype(np.int64)
    length = 50 + 50 * block["n"].to_numpy("int64") * n_docs // n_terms
    treap = Treap(row, column, 1_000_000_000 * tf // (1000 * tf + 20 * np.repeat(length, sizes)))
    # Ranges may begin behind the last document.
    keys = np.full(1 << treap.bits, np.iinfo(np.int64).max)
    keys[: len(block)] = block["doc"]
    for (rows, weights), top in zip(queries, best):
        search(treap, keys, rows, weights, top)


def top_documents(docs: DataFrame, items: DataFrame, k: int = 50, doc: str = "doc_id", item: str = "item_id",
                  text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest score for each item: ``item``, ``rank`` (from 1), ``doc`` and ``score``.

    A document's score is the sum, over the item's distinct terms, of the
    term's weight floor(1000 ln((2N + 2) / (2 df + 1))) times its impact
    10^9 tf div (1000 tf + 20 m), with m = 50 + 50 n N div L.  There tf counts the
    term in the document and df the documents that hold it, n is the document's
    length in terms, and N documents have L terms in all.  Scores are whole
    numbers, exact up to 2^53; equal ones are ranked by ascending ``doc``, a
    bigint.  Documents that score 0 are not returned, and those with a null
    text or key, or without terms, take no part.  Rows with the same item key
    are one item with the terms of all of them.  A repeated document row is a
    document of its own.

    Texts are read once; tasks then search their own documents, and only each
    task's best ones are shuffled.
    """
    spark = docs.sparkSession
    asked = items.filter(F.col(item).isNotNull() & F.col(text).isNotNull()).select(
        F.col(item).alias("item"), F.col(text).alias("text"))
    parts = max(1, -(-asked.count() // ITEMS))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("item"), F.lit(parts)))
    texts = docs.filter(F.col(doc).isNotNull() & F.col(text).isNotNull()).select(
        F.col(doc).cast("long").alias("doc"), F.col(text).alias("text"))
    found = None
    for part in range(parts):
        wanted: dict = {}
        for row in asked.filter(F.col("part") == part).select("item", "text").toLocalIterator():
            wanted.setdefault(row["item"], set()).update(terms(row["text"]))
        best = _best_of_tasks(texts, wanted, k, run_dir(spark, "postings"))
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(F.col("item").cast(items.schema[item].dataType).alias(item), "rank", F.col("doc").alias(doc), "score")


def _best_of_tasks(texts: DataFrame, wanted: dict, k: int, store: str) -> DataFrame:
    """Each task's ``k`` best documents for the items of ``wanted`` (their sets of terms)."""
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*wanted.values())))}
    _count_terms(texts, vocabulary).write.parquet(store)
    postings = texts.sparkSession.read.parquet(store)
    size = postings.agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    n_docs, n_terms = size["docs"], size["terms"]
    held = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas().itertuples(index=False))
    queries = []
    for words in wanted.values():
        rows = np.array(sorted(vocabulary[w] for w in words if vocabulary[w] in held), np.int64)
        weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[r] + 1))) for r in rows.tolist()]
        queries.append((rows, np.array(weights, float)))
    names = [str(name) for name in wanted]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best, waiting = [Best(k) for _ in queries], []
        for batch in batches:
            for start in range(0, len(batch), BLOCK_DOCS):
                waiting.append(batch[start:start + BLOCK_DOCS])
                if sum(map(len, waiting)) >= BLOCK_DOCS:
                    _search_block(waiting, queries, best, n_docs, n_terms)
                    waiting = []
        if sum(map(len, waiting)):
            _search_block(waiting, queries, best, n_docs, n_terms)
        for name, top in zip(names, best):
            yield pd.DataFrame({"item": name, "doc": top.keys, "score": top.scores.astype("int64")})

    return postings.mapInPandas(find, "item string, doc bigint, score bigint")
