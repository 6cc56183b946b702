"""Queries scoring issued forecasts against the clean panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import confidence, evaluate
from tillcast.plans.common import SALES, clean_panel, latest_submissions as _latest
from tillcast.session import cut_lineage, run_dir
from tillcast.sources import reports, tables

AS_OF_START = "2025-03-10"
AS_OF_END = "2025-03-20"


def latest_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current issued forecast per model, series and target day."""
    return _latest(spark, tables_dir)


def forecast_daily_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's issued forecasts summed per target day."""
    return evaluate.forecast_daily_total(_latest(spark, tables_dir))


def forecast_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's issued forecasts summed per target day and store."""
    return evaluate.forecast_by_store(_latest(spark, tables_dir))


def _scored(spark, tables_dir):
    return evaluate.scored_rows(_latest(spark, tables_dir), clean_panel(spark, tables_dir, SALES))


def daily_actual_vs_pred(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Actual and forecast totals per model and day over the scored rows."""
    return evaluate.daily_actual_vs_pred(_scored(spark, tables_dir), start, end)


def align_actual_pred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily actual totals aligned with each model's daily forecast totals."""
    return evaluate.align_actual_pred(clean_panel(spark, tables_dir, SALES), _latest(spark, tables_dir))


def error_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-level RMSE, MAPEs and SMAPE per model."""
    return evaluate.error_metrics(_scored(spark, tables_dir))


def daily_level_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE, MAPE and SMAPE of daily totals per model."""
    return evaluate.daily_level_scores(evaluate.daily_actual_vs_pred(_scored(spark, tables_dir)))


def model_leaderboard(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Issued models and baselines ranked by RMSE of daily totals; also written as CSV."""
    board = evaluate.model_leaderboard(clean_panel(spark, tables_dir, SALES), _latest(spark, tables_dir))
    path = out_path or f"{run_dir(spark, 'reports')}/model_comparison.csv"
    reports.write_csv_report(board, path, order_by=["rank"])
    return board


def cumulative_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running RMSE and MAPE of daily totals per model."""
    return evaluate.cumulative_metrics(daily_actual_vs_pred(spark, tables_dir))


def metrics_as_of(spark: SparkSession, tables_dir: str, start=AS_OF_START, end=AS_OF_END) -> DataFrame:
    """Running metrics per model as of its last day in [start, end]."""
    return evaluate.metrics_as_of(cumulative_metrics(spark, tables_dir), start, end)


def recent_steps(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Each model's ten latest logged days with display names."""
    return evaluate.recent_steps(cumulative_metrics(spark, tables_dir), n)


def append_history(spark: SparkSession, tables_dir: str, model: str = "gbt_daily") -> DataFrame:
    """Observed history extended with one model's forecasts after the cutoff."""
    return evaluate.append_history(clean_panel(spark, tables_dir, SALES), _latest(spark, tables_dir), model)


def forecast_bias_by_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean signed and absolute error of issued forecasts per model and lead time."""
    return evaluate.forecast_bias_by_horizon(_latest(spark, tables_dir), clean_panel(spark, tables_dir, SALES))


def champion_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and day the forecast of the model that has been closest so far."""
    return evaluate.champion_forecast(_latest(spark, tables_dir), clean_panel(spark, tables_dir, SALES))


def forecast_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's running error per lead time, and the days on which its bias has drifted."""
    issued = evaluate.latest_submissions(tables.submissions(spark, tables_dir), per_horizon=True)
    return evaluate.forecast_drift(evaluate.daily_errors(issued, clean_panel(spark, tables_dir, SALES)))


def forecast_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current forecast with its 80 percent range; each model's share of covered sales goes to a report."""
    found = cut_lineage(confidence.forecast_intervals(_latest(spark, tables_dir), clean_panel(spark, tables_dir, SALES)))
    shares = found.groupBy("model").agg(F.count("covered").alias("n"), F.avg(F.col("covered").cast("int")).alias("covered"))
    reports.write_csv_report(shares, f"{run_dir(spark, 'intervals')}/coverage.csv", order_by=["model"])
    return found


def paired_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of every two forecasting models is better on the rows that both forecast, beyond day-to-day chance."""
    return confidence.paired_comparison(_scored(spark, tables_dir))


def store_explorer_extract(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Daily sales, forecasts and errors in total, by city, by store and by category in a store; also written as CSV."""
    panel = clean_panel(spark, tables_dir, SALES)
    extract = cut_lineage(evaluate.store_explorer(
        evaluate.champion_forecast(_latest(spark, tables_dir), panel), panel,
        tables.read_table(spark, tables_dir, "stores"), tables.read_table(spark, tables_dir, "products")))
    path = out_path or f"{run_dir(spark, 'explorer')}/store_explorer.csv"
    reports.write_csv_report(extract, path, order_by=["level", "city_id", "store_id", "first_category_id", "dt"])
    return extract
