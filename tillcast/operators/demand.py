"""Demand behind the recorded sales: what stock-outs cost, and how sales respond to discounts."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.schema import KEY
from tillcast.session import cut_lineage

SERIES = ("store_id", "product_id")
#: Products whose stock-outs a task compares with all others of their category at a time.
PRODUCT_BLOCK = 256


def uncensored_demand(panel: DataFrame) -> DataFrame:
    """Sales of every panel row plus the sales missed in hours without stock.

    An hour counts where its sale and its stock status are both known.  An hour
    out of stock misses the usual sale of that hour, which is its mean over the
    days on which the same series had it in stock, less what it sold.
    Returns the key, ``sale_amount``, ``oos_hours``, ``lost_sales`` and
    ``demand`` (null if the sales are).

    A series' days, at most one per calendar day, are gathered in one row, and
    their hours stay in arrays.  So a panel dealt out by series is not shuffled
    again, and hours are neither sorted nor spilled.
    """
    hours = F.arrays_zip(F.col("hours_sale").alias("sale"), F.col("hours_stock_status").alias("status"))
    had = F.transform(hours, lambda h: F.when(h["status"] > 0, h["sale"]))
    lacked = F.transform(hours, lambda h: F.when(h["status"] <= 0, h["sale"]))
    day = F.struct("dt", "sale_amount", had.alias("had"), lacked.alias("lacked"))
    series = panel.groupBy(*SERIES).agg(F.collect_list(day).alias("_days"), F.max(F.size(hours)).alias("_hours"))

    def usual(hour):
        sales = F.filter(F.transform("_days", lambda d: F.get(d["had"], hour)), lambda sale: sale.isNotNull())
        return F.try_divide(F.aggregate(sales, F.lit(0.0), lambda total, sale: total + sale), F.size(sales))

    every = F.when(F.col("_hours") > 0, F.sequence(F.lit(0), F.col("_hours") - 1))
    rows = series.select(*SERIES, F.transform(every, usual).alias("_usual"), "_days")
    rows = rows.select(*SERIES, "_usual", F.explode("_days").alias("_day")).select(*SERIES, "_usual", "_day.*")
    missed = F.filter(F.zip_with("_usual", "lacked", lambda usual, sale: usual - sale), lambda sale: sale > 0)
    lost = F.coalesce(F.aggregate(missed, F.lit(0.0), lambda total, sale: total + sale), F.lit(0.0))
    out_of_stock = F.size(F.filter("lacked", lambda sale: sale.isNotNull()))
    return rows.select(*KEY, "sale_amount", F.greatest(F.coalesce(out_of_stock, F.lit(0)), F.lit(0)).alias("oos_hours"),
                       lost.alias("lost_sales")).withColumn("demand", F.col("sale_amount") + F.col("lost_sales"))


def discount_elasticity(panel: DataFrame, products: DataFrame) -> DataFrame:
    """How sales respond to the price factor in each first-level category.

    Over rows with positive sales and discount, the slope of the logarithm of
    sales on that of the discount, each less its mean in the same series, so a
    series is compared only with itself.  Null if no series of the category
    changed its discount.  Returns ``first_category_id``, ``n_rows``,
    ``n_series`` (series with two discounts or more) and ``elasticity``.

    Sums per series are merged first; no row is joined with a mean.
    """
    x, y = F.log("discount"), F.log("sale_amount")
    sold = panel.filter((F.col("sale_amount") > 0) & (F.col("discount") > 0))
    # Deviations are taken within a series, where rows are few, so that no digits are lost to cancellation.
    series = Window.partitionBy(*SERIES)
    rows = sold.select(*SERIES, "discount", (x - F.avg(x).over(series)).alias("x"), (y - F.avg(y).over(series)).alias("y"))
    sums = rows.groupBy(*SERIES).agg(F.count("*").alias("n"), (F.min("discount") < F.max("discount")).alias("changes"),
                                     F.sum(F.col("x") * F.col("y")).alias("xy"), F.sum(F.col("x") ** 2).alias("xx"))
    kinds = products.select("product_id", "first_category_id")
    changed = F.when(F.col("changes"), 1)
    return sums.join(kinds, "product_id").groupBy("first_category_id").agg(
        F.sum("n").alias("n_rows"), F.count(changed).alias("n_series"),
        F.try_divide(F.sum(F.when(F.col("changes"), F.col("xy"))), F.sum(F.when(F.col("changes"), F.col("xx")))).alias("elasticity"))


def stockout_substitution(panel: DataFrame, products: DataFrame) -> DataFrame:
    """Which products of the same third-level category sell more while another one is out of stock.

    Two products are compared in every store, day and hour known for both in
    which the substitute is in stock.  Its usual sale in an hour of the day is
    the mean over days on which the store had the other product too.  Returns
    for each ordered pair ``out_hours`` (hours without the product that have a
    usual sale), what the substitute ``sold`` in them, what was ``expected``,
    and ``lift``, their ratio (null unless something was expected).

    A task compares the products of one category in one store by matrix
    products over the days, so only one row per pair and store is shuffled.
    """
    kinds = products.filter("third_category_id is not null").select("product_id", "third_category_id")
    hours = F.arrays_zip(F.col("hours_sale").alias("sale"), F.col("hours_stock_status").alias("status"))
    known = F.transform(hours, lambda h: F.when(h["status"].isNotNull(), h["sale"]))
    stock = F.transform(hours, lambda h: F.when(h["status"] > 0, 1.0).otherwise(0.0))
    rows = panel.filter("hours_sale is not null and hours_stock_status is not null").select(
        *KEY, known.alias("sale"), stock.alias("stock")).join(kinds, "product_id")
    pairs = rows.groupBy("store_id", "third_category_id").applyInPandas(
        _compare_products, "product_id bigint, substitute_id bigint, out_hours bigint, sold double, expected double")
    out = pairs.groupBy("product_id", "substitute_id").agg(*[F.sum(c).alias(c) for c in ("out_hours", "sold", "expected")])
    return out.withColumn("lift", F.when(F.col("expected") > 0, F.col("sold") / F.col("expected")))


def _compare_products(rows: pd.DataFrame) -> pd.DataFrame:
    """The pairs of one store and category, for a block of products that run out at a time."""
    day, days = pd.factorize(rows["dt"])
    item, items = pd.factorize(rows["product_id"])
    sale = np.full((max(map(len, rows["sale"])), len(days), len(items)), np.nan)
    stock = np.zeros_like(sale)
    for d, i, sold, had in zip(day, item, rows["sale"], rows["stock"]):
        sale[: len(sold), d, i], stock[: len(had), d, i] = sold, had
    known = ~np.isnan(sale)
    had, missing = known & (stock > 0), known & (stock == 0)
    sold = np.where(had, sale, 0.0)
    short, found = np.flatnonzero(missing.any(axis=(0, 1))), []
    for start in range(0, len(short), PRODUCT_BLOCK):
        these = short[start:start + PRODUCT_BLOCK]
        sums = np.zeros((3, len(these), len(items)))
        for hour in range(len(sale)):
            out, both = missing[hour][:, these].T.astype(float), had[hour][:, these].T.astype(float)
            n_usual, n_out = both @ had[hour].astype(float), out @ had[hour].astype(float)
            scored = (n_usual > 0) & (n_out > 0)
            usual = np.divide(both @ sold[hour], n_usual, out=np.zeros_like(n_usual), where=scored)
            sums += np.where(scored, (n_out, out @ sold[hour], n_out * usual), 0.0)
        sums[0, np.arange(len(these)), these] = 0  # a product is no substitute for itself
        a, b = np.nonzero(sums[0])
        found.append(pd.DataFrame({"product_id": items[these[a]], "substitute_id": items[b], "out_hours": sums[0, a, b].astype("int64"),
                                   "sold": sums[1, a, b], "expected": sums[2, a, b]}))
    return pd.concat(found) if found else pd.DataFrame(
        {"product_id": [], "substitute_id": [], "out_hours": [], "sold": [], "expected": []})


def demand_forecast(panel: DataFrame, origin: date, days: int = 14) -> DataFrame:
    """What each series would sell on the ``days`` days after ``origin`` if never out of stock.

    Only panel rows up to ``origin`` are used, for missed sales too.  A linear
    model weighs the level of a series over its whole past, 30 days, 7 days and
    its newest day, and the day of the week.  It learns from forecasts that
    could have been made one to four weeks before the end of the past.  Levels
    of short series lean on that of all series, so every series gets a
    forecast, one without sales as well.  Without days to learn from, the level
    over 30 days is the forecast; without any sales there are no rows.
    """
    past = panel.filter(F.col("dt") <= F.lit(origin))
    known = cut_lineage(uncensored_demand(past).select(*KEY, "demand"))
    cuts = [origin - timedelta(days=back) for back in (0, 14, 21, 28)]
    levels = cut_lineage(_levels(known, cuts))
    first = levels.filter(F.col("cut") == F.lit(origin)).withColumn("days_ahead", F.explode(F.sequence(F.lit(1), F.lit(days))))
    wanted = _with_weekday(first.withColumn("dt", F.date_add("cut", F.col("days_ahead"))), known, cuts)
    # Levels, a few rows per series, meet the days that followed them, so no forecast is made only to find its day.
    followed = known.filter(F.col("demand").isNotNull() & (F.col("dt") > F.lit(min(cuts))))
    seen = levels.filter(F.col("cut") < F.lit(origin)).hint("merge").join(followed, list(SERIES)).withColumn(
        "days_ahead", F.datediff("dt", "cut")).filter(F.col("days_ahead").between(1, days))
    # The model adds rows up in a fixed order, so that a forecast can be repeated.
    seen = _with_weekday(seen, known, cuts).sortWithinPartitions("cut", *KEY)
    if seen.isEmpty():
        pred = F.col("level_30")
    else:
        x = ["level", "level_30", "level_7", "newest", "weekday"]
        assembler = VectorAssembler(inputCols=x, outputCol="_x")
        model = LinearRegression(featuresCol="_x", labelCol="demand", regParam=1e-6).fit(assembler.transform(seen))
        pred = F.lit(float(model.intercept)) + sum(F.lit(float(w)) * F.col(c) for w, c in zip(model.coefficients, x))
    return wanted.select(F.lit(origin).alias("origin"), *KEY, "days_ahead", F.greatest(F.lit(0.0), pred).alias("pred")).select(
        "origin", *KEY, "days_ahead", "pred")


def _levels(known: DataFrame, cuts: list[date], weight: float = 3.0) -> DataFrame:
    """Each series' mean demand before each of ``cuts``, where shorter periods lean on longer ones by ``weight`` days."""
    cut = F.explode(F.array(*[F.lit(c) for c in cuts]))
    rows = known.withColumn("cut", cut).filter("dt <= cut")

    def sums(days: int) -> list:
        recent = F.when(F.col("dt") > F.date_sub("cut", days), F.col("demand"))
        return [F.coalesce(F.sum(recent), F.lit(0.0)).alias(f"_sum_{days}"), F.count(recent).alias(f"_n_{days}")]

    found = rows.groupBy(*SERIES, "cut").agg(
        F.coalesce(F.sum("demand"), F.lit(0.0)).alias("_sum"), F.count("demand").alias("_n"), *sums(30), *sums(7),
        F.max_by("demand", F.when(F.col("demand").isNotNull(), F.col("dt"))).alias("newest"))
    overall = rows.groupBy("cut").agg(F.avg("demand").alias("_overall")).filter("_overall is not null")  # one row per cut
    found = found.join(F.broadcast(overall), "cut")
    for name, total, longer in (("level", "", "_overall"), ("level_30", "_30", "level"), ("level_7", "_7", "level_30")):
        found = found.withColumn(name, (F.col(f"_sum{total}") + weight * F.col(longer)) / (F.col(f"_n{total}") + weight))
    return found.select(*SERIES, "cut", "level", "level_30", "level_7", F.coalesce("newest", "level").alias("newest"))


def _with_weekday(ahead: DataFrame, known: DataFrame, cuts: list[date]) -> DataFrame:
    """Adds ``weekday``: the 30-day level times what its day of the week usually sells against the others."""
    rows = known.withColumn("cut", F.explode(F.array(*[F.lit(c) for c in cuts]))).filter("dt <= cut")
    usual = rows.groupBy("cut", F.weekday("dt").alias("_day")).agg(F.avg("demand").alias("_usual"))  # 7 rows per cut
    usual = usual.withColumn("_factor", F.try_divide("_usual", F.avg("_usual").over(Window.partitionBy("cut"))))
    ahead = ahead.withColumn("_day", F.weekday("dt")).join(F.broadcast(usual), ["cut", "_day"], "left")
    return ahead.withColumn("weekday", F.col("level_30") * F.coalesce("_factor", F.lit(1.0)))
