"""Scoring issued forecasts against the clean panel.

Issued forecasts are first reduced to the current one per model, series and
target day.  Scores are computed on rows (``error_metrics``) or on daily
totals (``daily_level_scores``, the leaderboard, running metrics).  Joins on
the full series-day key run as shuffle joins; everything after the daily
aggregation is one row per model and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import metrics
from tillcast.functions.arrays import nan_to_null
from tillcast.functions.dates import strip_ws
from tillcast.operators.baselines import BOARD_NAMES, baseline_predictions, model_names
from tillcast.operators.daily import date_range_filter, daily_totals
from tillcast.schema import SUBMISSIONS_SCHEMA, check_schema

SUBMISSION_KEY = ("model", "store_id", "product_id", "target_dt")


def normalize_model_name(c):
    """Model names compare without surrounding white space and case."""
    return F.lower(strip_ws(c))


def latest_submissions(subs: DataFrame, per_horizon: bool = False) -> DataFrame:
    """The current forecast per (model, store_id, product_id, target_dt).

    With ``per_horizon`` there is one for each ``horizon_days`` too, so that a
    forecast issued again replaces only the one with the same lead time.

    Latest ``issued_at`` wins, ties go to the larger ``submission_id``; re-sent
    copies collapse.  NaN predictions become NULL.  A hash aggregation of
    ``max(struct)`` keeps the reduction map-side combinable.
    """
    check_schema(subs, SUBMISSIONS_SCHEMA, "forecast_submissions")
    ranked = F.struct(
        F.col("issued_at").alias("issued_at"),
        F.col("submission_id").alias("submission_id"),
        nan_to_null(F.col("pred")).alias("pred"),
        F.col("horizon_days").alias("horizon_days"),
    )
    horizon = [F.col("horizon_days").alias("_horizon")] if per_horizon else []
    reduced = subs.withColumn("model", normalize_model_name(F.col("model_name"))).groupBy(
        *SUBMISSION_KEY, *horizon
    ).agg(F.max(ranked).alias("_s"))
    return reduced.select(
        *SUBMISSION_KEY,
        F.col("_s.pred").alias("pred"),
        F.col("_s.horizon_days").alias("horizon_days"),
        F.col("_s.issued_at").alias("issued_at"),
        F.col("_s.submission_id").alias("submission_id"),
    )


def scored_rows(latest: DataFrame, panel: DataFrame) -> DataFrame:
    """(model, store_id, product_id, dt, y, p) where both actual and forecast exist."""
    actual = panel.select("store_id", "product_id", "dt", F.col("sale_amount").alias("y")).filter(
        F.col("y").isNotNull()
    )
    fc = latest.select(
        "model", "store_id", "product_id", F.col("target_dt").alias("dt"), F.col("pred").alias("p")
    ).filter(F.col("p").isNotNull())
    return fc.join(actual, ["store_id", "product_id", "dt"], "inner")


def daily_actual_vs_pred(scored: DataFrame, start=None, end=None) -> DataFrame:
    """Per model and day: summed actuals, summed forecasts and scored row count."""
    if start is not None or end is not None:
        scored = date_range_filter(scored, start or "0001-01-01", end or "9999-12-31")
    return scored.groupBy("model", "dt").agg(
        F.sum("y").alias("y_true"), F.sum("p").alias("y_pred"), F.count(F.lit(1)).alias("n_rows")
    )


def forecast_daily_total(latest: DataFrame) -> DataFrame:
    """Per model and target day: summed non-NULL forecasts (0 if none) and their count."""
    return latest.groupBy("model", F.col("target_dt").alias("dt")).agg(
        F.coalesce(F.sum("pred"), F.lit(0.0)).alias("pred"),
        F.count("pred").alias("n_series"),
    )


def forecast_by_store(latest: DataFrame) -> DataFrame:
    """Per model, target day and store: summed non-NULL forecasts, 0 if none."""
    return latest.groupBy("model", F.col("target_dt").alias("dt"), "store_id").agg(
        F.coalesce(F.sum("pred"), F.lit(0.0)).alias("pred")
    )


def align_actual_pred(panel: DataFrame, latest: DataFrame) -> DataFrame:
    """Daily actual totals beside each model's daily forecast totals, days on both sides."""
    actual = daily_totals(panel).select("dt", F.col("actual").alias("y"))
    yhat = (
        latest.filter(F.col("pred").isNotNull())
        .groupBy("model", F.col("target_dt").alias("dt"))
        .agg(F.sum("pred").alias("yhat"))
    )
    return yhat.join(actual, "dt", "inner").select("model", "dt", "y", "yhat")


def error_metrics(scored: DataFrame) -> DataFrame:
    """Row-level scores per model: RMSE, both MAPEs and SMAPE."""
    y, p = F.col("y"), F.col("p")
    return scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        metrics.rmse(y, p).alias("rmse"),
        metrics.mape(y, p).alias("mape"),
        metrics.mape_safe(y, p).alias("mape_safe"),
        metrics.smape(y, p).alias("smape"),
    )


def daily_level_scores(daily: DataFrame, y: str = "y_true", p: str = "y_pred", by: str = "model") -> DataFrame:
    """Scores of daily totals per model: each day weighs the same."""
    yc, pc = F.col(y), F.col(p)
    return daily.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_days"),
        metrics.rmse(yc, pc).alias("rmse"),
        metrics.mape_safe(yc, pc).alias("mape"),
        metrics.smape(yc, pc).alias("smape"),
    )


def board_scores(daily: DataFrame, y: str, p: str) -> DataFrame:
    yc, pc = F.col(y), F.col(p)
    return daily.groupBy("model").agg(
        metrics.rmse(yc, pc).alias("RMSE"),
        metrics.mape_safe(yc, pc).alias("MAPE"),
        metrics.smape(yc, pc).alias("SMAPE"),
        F.count(F.lit(1)).alias("n_days"),
        F.avg(yc).alias("mean_actual"),
    )


def rank_board(board: DataFrame) -> DataFrame:
    """Adds ``rank``: 1 for the lowest RMSE, ties by name, unscored models last."""
    w = Window.orderBy(F.col("RMSE").asc_nulls_last(), F.col("Model").asc())
    return board.withColumn("rank", F.row_number().over(w).cast("int"))


def model_leaderboard(panel: DataFrame, latest: DataFrame) -> DataFrame:
    """Issued models scored on their daily totals, beside the three baselines.

    Baselines are scored on every day of history, models on the days they
    forecast: the populations differ, which ``n_days`` and ``mean_actual`` show.
    """
    per_day = daily_actual_vs_pred(scored_rows(latest, panel))
    models = latest.select("model").distinct()
    issued = models.join(board_scores(per_day, "y_true", "y_pred"), "model", "left")
    base = baseline_predictions(daily_totals(panel), BOARD_NAMES).filter(F.col("pred").isNotNull())
    labels = model_names(panel.sparkSession, BOARD_NAMES).select("model")
    baselines = labels.join(board_scores(base, "actual", "pred"), "model", "left")
    board = issued.unionByName(baselines).select(
        F.col("model").alias("Model"),
        "RMSE",
        "MAPE",
        "SMAPE",
        F.coalesce("n_days", F.lit(0)).cast("bigint").alias("n_days"),
        "mean_actual",
    )
    return rank_board(board)


def cumulative_metrics(daily: DataFrame, by: tuple[str, ...] = ("model",)) -> DataFrame:
    """Running RMSE and floored MAPE from each model's first day to every day.

    A running frame over days per model: linear in days, where recomputing the
    prefix each day would be quadratic.
    """
    w = Window.partitionBy(*by).orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    y, p = F.col("y_true"), F.col("y_pred")
    return daily.select(
        *by,
        "dt",
        "y_true",
        "y_pred",
        F.sqrt(F.avg(metrics.squared_error(y, p)).over(w)).alias("rmse_to_date"),
        F.avg(metrics.relative_error(y, p, metrics.SAFE_EPS)).over(w).alias("mape_to_date"),
    )


def metrics_as_of(log: DataFrame, start, end, by: tuple[str, ...] = ("model",)) -> DataFrame:
    """Each model's running metrics on its last logged day within [start, end].

    The range only picks the day; the running values still start at the first day.
    """
    rows = date_range_filter(log, start, end)
    pick = F.max_by(F.struct("dt", "rmse_to_date", "mape_to_date"), F.col("dt"))
    return rows.groupBy(*by).agg(pick.alias("_m")).select(
        *by, F.col("_m.dt").alias("dt"), F.col("_m.rmse_to_date").alias("rmse_to_date"),
        F.col("_m.mape_to_date").alias("mape_to_date"),
    )


def recent_steps(log: DataFrame, n: int = 10, by: tuple[str, ...] = ("model",)) -> DataFrame:
    """Each model's ``n`` latest logged days, with display column names."""
    w = Window.partitionBy(*by).orderBy(F.col("dt").desc())
    return (
        log.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") <= n)
        .select(
            *by,
            F.col("dt").alias("Date"),
            F.col("y_true").alias("Actual"),
            F.col("y_pred").alias("Predicted"),
            F.col("rmse_to_date").alias("RMSE_to_date"),
            F.col("mape_to_date").alias("MAPE_to_date"),
        )
    )


def append_history(panel: DataFrame, latest: DataFrame, model: str = "gbt_daily", days: int = 30) -> DataFrame:
    """Observed sales before max(dt) - ``days``, then one model's forecasts from that day on."""
    bound = F.broadcast(panel.agg(F.date_sub(F.max("dt"), days).alias("_cut")))
    observed = panel.crossJoin(bound).filter(F.col("dt") < F.col("_cut")).select(
        "store_id", "product_id", "dt", "sale_amount", F.lit("observed").alias("source")
    )
    predicted = (
        latest.filter(F.col("model") == model)
        .crossJoin(bound)
        .filter(F.col("target_dt") >= F.col("_cut"))
        .select(
            "store_id",
            "product_id",
            F.col("target_dt").alias("dt"),
            F.col("pred").alias("sale_amount"),
            F.lit("predicted").alias("source"),
        )
    )
    return observed.unionByName(predicted)


def forecast_bias_by_horizon(latest: DataFrame, panel: DataFrame) -> DataFrame:
    """Per model and lead time: scored rows, mean signed error and mean absolute error."""
    actual = panel.select("store_id", "product_id", "dt", F.col("sale_amount").alias("y")).filter(
        F.col("y").isNotNull()
    )
    fc = latest.filter(F.col("pred").isNotNull()).select(
        "model", "store_id", "product_id", F.col("target_dt").alias("dt"), "horizon_days", F.col("pred").alias("p")
    )
    scored = fc.join(actual, ["store_id", "product_id", "dt"])
    return scored.groupBy("model", "horizon_days").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("p") - F.col("y")).alias("bias"),
        F.avg(F.abs(F.col("p") - F.col("y"))).alias("mae"),
    )


def champion_forecast(latest: DataFrame, panel: DataFrame) -> DataFrame:
    """One forecast per series and day: that of the model with the lowest mean absolute error so far.

    Only days before the forecast day count, so later sales never change a
    row.  A model without a scored forecast comes last, and errors within 1e-9
    of the lowest are equal, in which case the first model name wins.  One
    shuffle by series serves the running errors and the choice.
    """
    issued = latest.filter(F.col("pred").isNotNull()).select(
        "store_id", "product_id", F.col("target_dt").alias("dt"), "model", "pred"
    )
    sales = panel.select("store_id", "product_id", "dt", "sale_amount")
    rows = issued.repartition("store_id", "product_id").join(sales, ["store_id", "product_id", "dt"], "left")
    earlier = Window.partitionBy("store_id", "product_id", "model").orderBy("dt").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("past_error", F.avg(F.abs(F.col("pred") - F.col("sale_amount"))).over(earlier))
    same_day = Window.partitionBy("store_id", "product_id", "dt")
    rows = rows.withColumn("_lowest", F.min("past_error").over(same_day))
    among_best = F.coalesce(F.col("past_error") <= F.col("_lowest") + 1e-9, F.col("_lowest").isNull())
    best = F.min(F.when(among_best, F.struct("model", "pred", "past_error")))
    return (
        rows.groupBy("store_id", "product_id", "dt")
        .agg(best.alias("_best"), F.count(F.lit(1)).cast("int").alias("n_models"))
        .select("store_id", "product_id", "dt", "_best.model", "_best.pred", "_best.past_error", "n_models")
    )


def daily_errors(issued: DataFrame, panel: DataFrame) -> DataFrame:
    """Per model, lead time and day: scored rows, summed errors (forecast minus sales) and summed absolute errors.

    Days that have forecasts but no scored row are kept with ``n_rows`` 0.
    """
    actual = panel.select("store_id", "product_id", "dt", "sale_amount")
    rows = issued.withColumnRenamed("target_dt", "dt").join(actual, ["store_id", "product_id", "dt"], "left")
    error = F.col("pred") - F.col("sale_amount")
    return rows.groupBy("model", "horizon_days", "dt").agg(
        F.count(error).alias("n_rows"), F.sum(error).alias("error"), F.sum(F.abs(error)).alias("abs_error")
    )


def forecast_drift(errors: DataFrame, recent_days: int = 7) -> DataFrame:
    """Running errors per model and lead time, with an alert where the bias leaves its earlier level.

    ``errors`` comes from :func:`daily_errors`.  The mean of the last
    ``recent_days`` daily biases is compared with the mean of all days before
    them; a difference above two standard errors is an alert, once there are
    two earlier days.  Only days with scored rows count, and later days never
    change a row.
    """
    group = Window.partitionBy("model", "horizon_days").orderBy("dt")
    so_far = group.rowsBetween(Window.unboundedPreceding, 0)
    recent = group.rowsBetween(1 - recent_days, 0)
    before = group.rowsBetween(Window.unboundedPreceding, -recent_days)
    bias = F.col("error") / F.col("n_rows")
    rows = errors.filter(F.col("n_rows") > 0).select(
        "model", "horizon_days", "dt", "n_rows",
        (F.sum("error").over(so_far) / F.sum("n_rows").over(so_far)).alias("bias_to_date"),
        (F.sum("abs_error").over(so_far) / F.sum("n_rows").over(so_far)).alias("mae_to_date"),
        F.avg(bias).over(recent).alias("recent_bias"),
        F.avg(bias).over(before).alias("prior_bias"),
        F.stddev_samp(bias).over(before).alias("_spread"),
    )
    limit = 2 * F.col("_spread") / F.sqrt(F.lit(float(recent_days))) + 1e-9
    moved = F.abs(F.col("recent_bias") - F.col("prior_bias")) > limit
    return rows.withColumn("alert", F.coalesce(moved, F.lit(False))).drop("_spread")


def store_explorer(forecasts: DataFrame, panel: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Daily actual and forecast sales with their error, in total and by city, store and category within a store.

    ``forecasts`` holds one forecast per store, product and day (see
    :func:`champion_forecast`).  Sales without a forecast count, as do
    forecasts without sales.  Columns: ``level`` (``total``, ``city``,
    ``store`` or ``category``), the group's ids (null above its level), ``dt``,
    ``actual`` and ``pred`` (null if there are none), ``n_scored`` (records with
    both) and ``abs_error`` over those.  Stores and products that are not in
    their tables have null cities and categories.

    Records are summed by store, category and day first; the levels add up these sums.
    """
    key = ["store_id", "product_id", "dt"]
    rows = panel.select(*key, "sale_amount").join(forecasts.select(*key, F.col("pred").alias("_pred")), key, "full")
    error = F.abs(F.col("_pred") - F.col("sale_amount"))
    sums = rows.join(products.select("product_id", "first_category_id"), "product_id", "left").groupBy(
        "store_id", "first_category_id", "dt").agg(
        F.sum("sale_amount").alias("actual"), F.sum("_pred").alias("pred"), F.count(error).alias("n_scored"),
        F.coalesce(F.sum(error), F.lit(0.0)).alias("abs_error"))
    sums = sums.join(stores.select("store_id", "city_id"), "store_id", "left")
    groups = ["city_id", "store_id", "first_category_id"]
    levels = F.array(*[F.struct(F.lit(level).alias("level"), *[
        (F.col(c) if c in shown else F.lit(None).cast("bigint")).alias(c) for c in groups])
        for level, shown in (("total", groups[:0]), ("city", groups[:1]), ("store", groups[:2]), ("category", groups))])
    sums = sums.select(F.explode(levels).alias("_group"), "dt", "actual", "pred", "n_scored", "abs_error")
    return sums.select("_group.*", "dt", "actual", "pred", "n_scored", "abs_error").groupBy("level", *groups, "dt").agg(
        *[F.sum(c).alias(c) for c in ("actual", "pred", "n_scored", "abs_error")])
