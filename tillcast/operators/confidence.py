"""How far issued forecasts can be trusted: ranges from past errors, and fair comparisons of models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.schema import KEY


def forecast_intervals(latest: DataFrame, panel: DataFrame) -> DataFrame:
    """Each current forecast with a range that should hold the actual sale in 80 percent of cases.

    The margin is the k-th smallest error of the same model on the same series
    over the days before the forecast was issued (UTC), with k the smallest
    whole number of at least 0.8 (n + 1) for n such errors; fewer than four
    errors give no margin.  A series has at most one error per calendar day,
    so the list of them that each row is given stays short.
    """
    issued = F.to_date(F.to_utc_timestamp("issued_at", F.current_timezone()))
    rows = latest.filter(F.col("pred").isNotNull()).select(
        "model", "store_id", "product_id", F.col("target_dt").alias("dt"), "pred", issued.alias("_issued"))
    rows = rows.join(panel.select(*KEY, "sale_amount"), list(KEY), "left")
    error = F.abs(F.col("pred") - F.col("sale_amount"))
    scored = F.when(F.col("sale_amount").isNotNull(), F.struct("dt", error.alias("error")))
    series = Window.partitionBy("model", "store_id", "product_id")
    past = F.filter(F.collect_list(scored).over(series), lambda e: e["dt"] < F.col("_issued"))
    rows = rows.withColumn("_errors", F.array_sort(F.transform(past, lambda e: e["error"])))
    n = F.size("_errors")
    place = F.ceil(4 * (n + 1) / F.lit(5)).cast("int")
    rows = rows.withColumns({"n_errors": n.cast("bigint"), "margin": F.get("_errors", place - 1)})
    return rows.select("model", *KEY, "pred", "n_errors", "margin", (F.col("pred") - F.col("margin")).alias("lower"),
                       (F.col("pred") + F.col("margin")).alias("upper"), (error <= F.col("margin") + 1e-9).alias("covered"))


def paired_comparison(scored: DataFrame) -> DataFrame:
    """Every two models compared on the series and days that both forecast.

    ``scored`` has the actual ``y`` and forecast ``p`` of each model, series and
    day.  A day's difference is the mean of the first model's absolute error
    less the second's; a model wins if the mean of the days is more than two
    standard errors away from zero.  Models are few, so the pairs of one series
    and day are made from a short list, without a join.
    """
    errors = F.sort_array(F.collect_list(F.struct("model", F.abs(F.col("p") - F.col("y")).alias("error"))))
    both = F.flatten(F.transform("_m", lambda a, i: F.transform(F.slice("_m", i + 2, F.size("_m")), lambda b: F.struct(
        a["model"].alias("model_a"), b["model"].alias("model_b"), a["error"].alias("a"), b["error"].alias("b")))))
    pairs = scored.groupBy(*KEY).agg(errors.alias("_m")).select("dt", F.explode(both).alias("pair")).select("dt", "pair.*")
    days = pairs.groupBy("model_a", "model_b", "dt").agg(
        F.count(F.lit(1)).alias("n"), F.sum("a").alias("a"), F.sum("b").alias("b"), F.avg(F.col("a") - F.col("b")).alias("diff"))
    found = days.groupBy("model_a", "model_b").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_days"), (F.sum("a") / F.sum("n")).alias("mae_a"),
        (F.sum("b") / F.sum("n")).alias("mae_b"), F.avg("diff").alias("diff"),
        (F.stddev_samp("diff") / F.sqrt(F.count(F.lit(1)))).alias("std_error"))
    chance = 2 * F.col("std_error") + 1e-9
    return found.withColumn("winner", F.when(F.col("diff") < -chance, F.col("model_a")).when(F.col("diff") > chance, F.col("model_b")))
