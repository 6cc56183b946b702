"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.session import cut_lineage


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that every node of ``edges`` can reach.

    ``edges`` has two bigint columns ``a`` and ``b``; direction, repeats and
    loops do not matter.  Returns ``node`` and ``component``, a row for every
    node that has a link to another one.

    Alternates the large-star and small-star steps of Kiveris et al.
    ("Connected components in MapReduce and beyond", 2014): every step
    re-links neighbours to the smallest of them, so that each component
    shrinks to a star in a number of steps that grows with the logarithm of
    its size.  The edges stay on the executors; every step is written to the
    checkpoint folder.
    """
    edges = cut_lineage(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before, now = None, _fingerprint(edges)
    while now != before and now[0]:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
        large = both.join(low, both["a"] == low["hub"]).filter("b > a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        low = large.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
        linked = large.join(low, large["a"] == low["hub"]).filter("b <> low").select(
            F.col("b").alias("a"), F.col("low").alias("b"))
        edges = cut_lineage(linked.union(low.select("hub", "low")).distinct())
        before, now = now, _fingerprint(edges)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
