"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.text import broadcast_if_small, n_words
from tillcast.session import cut_lineage

#: A source's draws are counted in groups of about this many documents.
GROUP_ROWS = 500


def source_targets(sizes: DataFrame, weights: tuple = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """The number of words that each source gets.

    ``sizes`` has a row for each ``source`` (null is a source) with its
    ``source_size``.  In code-point order, null last, sources weigh
    ``weights``, repeated as needed, and share the sum of all sizes.  No target
    is above ``max_copies`` times its source's size; what is cut there is
    shared again by weight.  That gives source i the smaller of its limit and
    weight_i * x for one x, found by going through the sources in the order in
    which they reach their limits.  Adds ``target``.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    rated = sizes.withColumn("_w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
    rated = rated.withColumn("_cap", F.col("source_size") * float(max_copies))
    by_limit = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy(F.lit(1))
    total = F.sum("source_size").over(every)
    rated = rated.withColumn("_x", (total - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_w").over(after))
    # The first source that stays below its limit sets x for itself and all after it; later ones give less.
    rated = rated.withColumn("_x", F.max(F.when(F.col("_x") * F.col("_w") <= F.col("_cap"), F.col("_x"))).over(every))
    target = F.coalesce(F.least("_cap", F.col("_x") * F.col("_w")), F.col("_cap"))
    return rated.withColumn("target", target).drop("_w", "_cap", "_x")


def _fill(group: pd.DataFrame) -> pd.DataFrame:
    """Of draws in rank order, those that fit into the room of their source, and the room ``left``.

    A last row, marked ``over``, has the draw that would bring the source
    nearest to its target from there, or null.
    """
    group = group.sort_values(["rank", "draw"], kind="stable")
    room, chosen = float(group["room"].iloc[0]), []
    for i, size in enumerate(group["size"].to_numpy()):
        if size <= room:
            chosen.append(i)
            room -= size
    rest = group.drop(index=group.index[chosen])
    rest = rest[(rest["size"] - room).abs() < room]
    best = rest["draw"].loc[(rest["size"] - room).abs().idxmin()] if len(rest) else None
    draws = pd.array([*group["draw"].iloc[chosen], best], dtype="Int64")
    first = group.iloc[0]
    return pd.DataFrame({"source": first["source"], "draw": draws, "over": [False] * len(chosen) + [True], "left": room,
                         "last": first["last"], "average": first["average"]})


def _next_span(draws: DataFrame, rooms: DataFrame) -> DataFrame | None:
    """The groups after ``last`` whose fitting documents fill the room ``left`` of each source, or None if none fits."""
    rooms = cut_lineage(rooms)
    if rooms.isEmpty():
        return None
    rooms = broadcast_if_small(rooms)
    later = draws.join(rooms, draws["source"].eqNullSafe(rooms["of_source"]) & (draws["group"] > rooms["last"])
                       & (draws["size"] <= rooms["left"]) & (draws["size"] > 0))
    later = later.groupBy("of_source", "group", "left").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("of_source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    later = later.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0))).filter("before < left")
    span = cut_lineage(later.groupBy("of_source").agg(F.min("group").alias("first"), F.max("group").alias("last"),
                                                      F.first("left").alias("room")))
    return None if span.isEmpty() else broadcast_if_small(span)


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                weights: tuple = (1, 2, 3), max_copies: int = 3, short_words: int = 50, seed: int = 11) -> DataFrame:
    """How many copies of each document a mixture takes, so that every source gets its target of words.

    Returns ``docs`` with ``size`` (words of the text, 0 if null),
    ``source_size``, ``target`` (see :func:`source_targets`) and ``copies``;
    input columns with these names are replaced.

    Within a source a document is expected ``c`` times, and half as often if it
    has fewer than ``short_words`` words, but never more than ``max_copies``
    times; ``c`` is set so that the expected words are the target.  The whole
    part is taken for certain.  For the rest documents are ranked by Pareto
    order sampling (Rosén, 1997): the odds of a random number divided by the
    odds of inclusion, lowest first, until the target is reached.  The random
    number is a hash of the key and the text, so reruns agree and equal rows
    are treated alike.

    The ranks are not sorted: words are summed over groups of neighbouring
    ranks, and only the group in which a source reaches its target is looked
    at row by row, so a source may hold any share of all rows.  If a very long
    document there leaves more room than an average one needs, the next groups
    fill it, as many as their fitting documents take.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    draw = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    rows = docs.select("*", n_words(F.col(text)).alias("size"), draw.alias("_draw"))
    narrow = cut_lineage(rows.select(F.col(source).alias("source"), "size", F.col("_draw").alias("draw")))
    is_short = F.col("size") < short_words
    sizes = narrow.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"),
                                         F.coalesce(F.sum(F.when(is_short, F.col("size"))), F.lit(0)).alias("short"))
    long_size, short_size, top = F.col("source_size") - F.col("short"), F.col("short"), float(max_copies)
    by_all = F.try_divide(F.col("target"), long_size + short_size / 2)
    rate = F.when(by_all <= top, by_all).otherwise(
        F.try_divide(2 * (F.col("target") - top * long_size), short_size))
    plan = cut_lineage(source_targets(sizes, weights, max_copies).select(
        F.col("source").alias("of"), "source_size", "target", F.coalesce(rate, F.lit(0.0)).alias("rate"),
        (F.col("source_size") / F.col("n_docs")).alias("average"), F.ceil(F.col("n_docs") / GROUP_ROWS).alias("groups")))
    plan = broadcast_if_small(plan)

    def ranked(frame: DataFrame, source_col: str, number: Column) -> DataFrame:
        """Adds the certain copies and the rank, from 0 to 1, of the draw for one more."""
        u = (F.pmod(number, F.lit(1 << 40)) + 0.5) / float(1 << 40)
        frame = frame.join(plan, frame[source_col].eqNullSafe(plan["of"])).drop("of")
        expected = F.least(F.lit(top), F.col("rate") * F.when(is_short, 0.5).otherwise(1.0)) + 1e-12
        frame = frame.withColumn("whole", F.floor(expected)).withColumn("_p", expected - F.floor(expected))
        odds = (u / (1 - u)) / (F.col("_p") / (1 - F.col("_p")))
        return frame.withColumn("rank", F.when(F.col("_p") > 1e-9, odds / (1 + odds))).drop("_p")

    draws = ranked(narrow, "source", F.col("draw")).withColumn("group", F.floor(F.col("rank") * F.col("groups")))
    groups = draws.groupBy("source", "group").agg(
        F.sum("size").alias("words"), F.sum(F.col("whole") * F.col("size")).alias("certain"),
        F.first("target").alias("target"))
    by_source = Window.partitionBy("source")
    so_far = F.sum(F.when(F.col("group").isNotNull(), F.col("words"))).over(
        by_source.orderBy(F.col("group").asc_nulls_first()))
    groups = groups.withColumn("room", F.col("target") - F.sum("certain").over(by_source)).withColumn("end", so_far)
    edge = groups.filter("group is not null and end > room and end - words <= room").select(
        F.col("source").alias("of_source"), F.col("group").alias("edge"),
        (F.col("room") - F.col("end") + F.col("words")).alias("room"))
    edge = broadcast_if_small(cut_lineage(edge))
    kind = docs.schema[source].dataType.simpleString()
    span, extra = edge.select("of_source", F.col("edge").alias("first"), F.col("edge").alias("last"), "room"), None
    while span is not None:
        inside = draws.join(span, draws["source"].eqNullSafe(span["of_source"])
                            & draws["group"].between(span["first"], span["last"]))
        inside = inside.groupBy("source", "draw").agg(
            F.sum("size").alias("size"), *[F.first(c).alias(c) for c in ("rank", "room", "last", "average")])
        filled = cut_lineage(inside.groupBy("source").applyInPandas(
            _fill, f"source {kind}, draw bigint, over boolean, left double, last bigint, average double"))
        span = _next_span(draws, filled.filter("over and left > average").select(
            F.col("source").alias("of_source"), "last", "left"))
        if span is not None:
            filled = filled.join(span, filled["over"] & filled["source"].eqNullSafe(span["of_source"]), "left_anti")
        filled = filled.filter("draw is not null").select(F.col("draw").alias("extra_draw"),
                                                          F.col("source").alias("extra_source"))
        extra = filled if extra is None else extra.unionByName(filled)
    extra = broadcast_if_small(cut_lineage(extra))
    out = ranked(rows, source, F.col("_draw"))
    out = out.join(edge.select("of_source", "edge"), out[source].eqNullSafe(edge["of_source"]), "left")
    out = out.join(extra, (out["_draw"] == extra["extra_draw"]) & out[source].eqNullSafe(extra["extra_source"]), "left")
    # A source without an edge takes all of its draws: its target is not below their sum.
    more = F.col("rank").isNotNull() & (F.coalesce(F.floor(F.col("rank") * F.col("groups")) < F.col("edge"), F.lit(True))
                                        | F.col("extra_draw").isNotNull())
    return out.select(*docs.columns, "size", "source_size", "target",
                      (F.col("whole") + more.cast("int")).cast("int").alias("copies"))


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """A mixture as rows: each document as often as ``copies`` says, without the columns of the plan."""
    rows = mixed.filter("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return rows.drop("size", "source_size", "target", "copies")
