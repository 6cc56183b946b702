"""Exploratory profiles of the clean panel.

Every profile is one or two passes of partial aggregation.  Exact quartiles use
a distributed order-statistic plan (value counts, range partitioning, running
counts per partition), so no task ever holds a whole column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.schema import KEY, NUMERIC_COLUMNS
from tillcast.session import cut_lineage

QUARTILES = (0.25, 0.5, 0.75)


def table_profile(panel: DataFrame) -> DataFrame:
    """Per column: its type, non-NULL count, and the row count and date span of the table."""
    cols = panel.columns
    types = {f.name: f.dataType.simpleString() for f in panel.schema.fields}
    agg = panel.agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("dt").alias("_lo"),
        F.max("dt").alias("_hi"),
        *[F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(cols)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(types[c]).alias("data_type"),
                F.col(f"_c{i}").alias("non_null"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return agg.select(F.explode(entries).alias("e"), "_n", "_lo", "_hi").select(
        "e.column_name",
        "e.data_type",
        "e.non_null",
        F.col("_n").alias("n_rows"),
        F.col("_lo").alias("min_dt"),
        F.col("_hi").alias("max_dt"),
    )


def null_counts(panel: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` columns with the most NULL cells, ties by name, with their rank."""
    cols = panel.columns
    agg = panel.agg(*[F.count_if(F.col(c).isNull()).alias(f"_c{i}") for i, c in enumerate(cols)])
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").cast("bigint").alias("nulls")) for i, c in enumerate(cols)]
    )
    long = agg.select(F.explode(entries).alias("e")).select("e.*")
    w = Window.orderBy(F.col("nulls").desc(), F.col("column_name").asc())
    return long.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def _moments(panel: DataFrame, cols) -> DataFrame:
    """count, mean, sample std, min and max of each column, as long rows.

    Two passes: the first aggregates count, mean, min and max; the second sums
    squared deviations from the broadcast means.  One-pass variance loses
    precision on large values with a small spread (such as ids).
    """
    values = panel.select(*[F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(cols)])
    first = []
    for i in range(len(cols)):
        v = F.col(f"v{i}")
        first += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    stats = values.agg(*first)
    spread = values.crossJoin(F.broadcast(stats.select(*[f"mean{i}" for i in range(len(cols))]))).agg(
        *[F.sum(F.pow(F.col(f"v{i}") - F.col(f"mean{i}"), 2)).alias(f"ss{i}") for i in range(len(cols))]
    )
    wide = stats.crossJoin(spread)
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("ci"),
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("count"),
                F.col(f"mean{i}").alias("mean"),
                F.when(F.col(f"n{i}") >= 2, F.sqrt(F.col(f"ss{i}") / (F.col(f"n{i}") - 1))).alias("std"),
                F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.explode(entries).alias("e")).select("e.*")


def _long_values(panel: DataFrame, cols) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(i).alias("ci"), F.col(c).cast("double").alias("v")) for i, c in enumerate(cols)])
    return panel.select(F.explode(entries).alias("e")).select("e.*").filter(F.col("v").isNotNull())


def exact_quantiles(panel: DataFrame, cols, qs=QUARTILES, partitions: int | None = None) -> DataFrame:
    """Exact linear-interpolated quantiles of each column: (ci, q, value).

    pq is the value at position q(count - 1) of the ascending non-NULL values,
    interpolated between its neighbours.  Plan: count each distinct value per
    column (map-side combined, so a value held by a third of the rows is one
    row); range-partition the distinct values and sort them; running counts
    within each partition plus per-partition offsets give every value its rank
    interval; the needed ranks (at most two per quantile) join to it.
    """
    spark = panel.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Both branches below number the ranges, so they must read one and the same partitioning.
    counts = cut_lineage(
        _long_values(panel, cols)
        .groupBy("ci", "v")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .repartitionByRange(parts, "ci", "v")
        .sortWithinPartitions("ci", "v")
        .withColumn("pid", F.spark_partition_id())
    )
    within = Window.partitionBy("pid", "ci").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("before", F.coalesce(F.sum("cnt").over(within), F.lit(0)))
    totals = counts.groupBy("pid", "ci").agg(F.sum("cnt").alias("tot"))
    offsets = totals.select(
        "pid",
        "ci",
        F.coalesce(
            F.sum("tot").over(Window.partitionBy("ci").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("offset"),
        F.sum("tot").over(Window.partitionBy("ci")).alias("n"),
    )
    intervals = ranked.join(F.broadcast(offsets), ["pid", "ci"]).select(
        "ci", "v", (F.col("offset") + F.col("before")).alias("lo"), "cnt", "n"
    )
    # Per column and quantile, the two ranks around q(n - 1): a handful of rows per column.
    needed = (
        offsets.select("ci", "n")
        .distinct()
        .crossJoin(spark.createDataFrame([(float(q),) for q in qs], "q double"))
        .withColumn("pos", F.col("q") * (F.col("n") - 1))
        .select(
            F.col("ci").alias("qci"),
            "q",
            "pos",
            F.explode(F.array(F.floor("pos"), F.ceil("pos"))).alias("r"),
        )
        .distinct()
    )
    hits = intervals.join(
        F.broadcast(needed),
        (F.col("ci") == F.col("qci")) & (F.col("r") >= F.col("lo")) & (F.col("r") < F.col("lo") + F.col("cnt")),
    ).select("ci", "q", "pos", "r", "v")
    return hits.groupBy("ci", "q").agg(
        F.min(F.struct("r", "v")).alias("_a"), F.max(F.struct("r", "v")).alias("_b"), F.first("pos").alias("pos")
    ).select(
        "ci",
        "q",
        (F.col("_a.v") + (F.col("pos") - F.col("_a.r")) * (F.col("_b.v") - F.col("_a.v"))).alias("value"),
    )


def approx_quantiles(panel: DataFrame, cols, qs=QUARTILES, accuracy: int = 10000) -> DataFrame:
    """Quantiles within a rank error of count / ``accuracy``: (ci, q, value)."""
    aggs = [F.percentile_approx(F.col(c).cast("double"), list(qs), accuracy).alias(f"p{i}") for i, c in enumerate(cols)]
    wide = panel.agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(i).alias("ci"), F.lit(float(q)).alias("q"), F.col(f"p{i}")[j].alias("value"))
            for i in range(len(cols))
            for j, q in enumerate(qs)
        ]
    )
    return wide.select(F.explode(entries).alias("e")).select("e.*")


def day_sketches(panel: DataFrame, cols=NUMERIC_COLUMNS, size: int = 800) -> DataFrame:
    """A mergeable sketch of each column's values on each day: (dt, column_name, sketch).

    A KLL sketch (Karnin, Lang and Liberty, 2016) of this ``size`` answers
    quantiles with a rank error well below 0.01, also after merging, and takes
    a few kilobytes however many rows the day has.  Days without a value of a
    column have no sketch of it.
    """
    sketches = [F.kll_sketch_agg_double(F.col(c).cast("double"), F.lit(size)).alias(c) for c in cols]
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("sketch")) for c in cols])
    rows = panel.groupBy("dt").agg(*sketches).select("dt", F.explode(entries).alias("e")).select("dt", "e.*")
    return rows.filter(F.kll_sketch_get_n_double("sketch") > 0)


def quartiles_between(sketches: DataFrame, first=None, last=None) -> DataFrame:
    """(column_name, count, p25, p50, p75) over the days from ``first`` to ``last``, from their sketches alone."""
    if first is not None:
        sketches = sketches.filter(F.col("dt") >= F.lit(first))
    if last is not None:
        sketches = sketches.filter(F.col("dt") <= F.lit(last))
    merged = sketches.groupBy("column_name").agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    quartiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(f"p{int(100 * q)}") for q in QUARTILES]
    return merged.select("column_name", F.kll_sketch_get_n_double("sketch").alias("count"), *quartiles)


def numeric_summary(panel: DataFrame, cols=NUMERIC_COLUMNS, exact: bool = True) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of every numeric column."""
    cols = list(cols)
    moments = _moments(panel, cols)
    qs = exact_quantiles(panel, cols) if exact else approx_quantiles(panel, cols)
    wide_q = qs.groupBy("ci").pivot("q", [float(q) for q in QUARTILES]).agg(F.first("value"))
    names = {float(q): f"p{int(q * 100)}" for q in QUARTILES}
    wide_q = wide_q.select("ci", *[F.col(f"`{q}`").alias(n) for q, n in names.items()])
    return (
        moments.join(wide_q, "ci", "left")
        .orderBy("ci")
        .select(
            "column_name",
            F.col("count").cast("bigint").alias("count"),
            "mean",
            "std",
            "min",
            "p25",
            "p50",
            "p75",
            "max",
        )
    )


def top_categories(panel: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` first-level categories with the highest total sales, ties by smaller id."""
    sales = (
        panel.filter(F.col("first_category_id").isNotNull())
        .groupBy("first_category_id")
        .agg(F.coalesce(F.sum("sale_amount"), F.lit(0.0)).alias("sales"))
    )
    w = Window.orderBy(F.col("sales").desc(), F.col("first_category_id").asc())
    # The limit runs first (a top-k per partition), so the ranking window sees k rows.
    top = sales.orderBy(F.col("sales").desc(), F.col("first_category_id").asc()).limit(k)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def holiday_effect(panel: DataFrame) -> DataFrame:
    """Mean sales per record on holidays and other days, with the number of sales counted."""
    return (
        panel.filter(F.col("holiday_flag").isNotNull())
        .groupBy("holiday_flag")
        .agg(F.avg("sale_amount").alias("avg_sales"), F.count("sale_amount").alias("n_rows"))
    )


def explode_hours(panel: DataFrame) -> DataFrame:
    """One row per panel row and hourly position; NULL or empty arrays give hour 0, NULL sales."""
    return panel.select(*KEY, F.posexplode_outer("hours_sale").alias("_pos", "hours_sale")).select(
        *KEY, F.coalesce(F.col("_pos"), F.lit(0)).cast("int").alias("hour"), F.col("hours_sale").cast("double")
    )


def hourly_profile(panel: DataFrame) -> DataFrame:
    """Mean of the non-NULL hourly sales per hour position."""
    return explode_hours(panel).groupBy("hour").agg(F.avg("hours_sale").alias("avg_sales"))


def seeded_sample(df: DataFrame, n: int, seed: int = 42, key=KEY, bits: int = 16) -> DataFrame:
    """Exactly min(n, rows) distinct rows, uniformly without replacement, seeded.

    Each row gets a 64-bit hash of (seed, key); the sample is the n rows with
    the smallest (hash, key), a uniform draw that does not depend on
    partitioning.  The table is read twice: rows are counted by the first
    ``bits`` bits of their hash, which tells where the n-th row lies; then the
    rows up to there are stored, and only the last group of them is ordered.
    """
    rows = df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in key]))
    rows = rows.withColumn("_group", F.shiftright("_h", 64 - bits))
    counts = sorted((r["_group"], r["count"]) for r in rows.groupBy("_group").count().collect())
    below = 0
    for group, count in counts:
        if below + count >= n:
            break
        below += count
    else:
        return df
    kept = cut_lineage(rows.filter(F.col("_group") <= group))
    edge = kept.filter(F.col("_group") == group).orderBy("_h", *key).limit(n - below)
    return kept.filter(F.col("_group") < group).unionByName(edge).drop("_h", "_group")


def temperature_sales_sample(panel: DataFrame, n: int = 10000, seed: int = 42) -> DataFrame:
    """Up to ``n`` random panel rows as (key, avg_temperature, sale_amount) pairs."""
    return seeded_sample(panel.select(*KEY, "avg_temperature", "sale_amount"), n, seed)
