"""Baseline queries and the baseline job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import baselines, daily
from tillcast.plans.common import SALES, clean_panel
from tillcast.session import cut_lineage, run_dir
from tillcast.sources import reports


def _daily(spark, tables_dir):
    return daily.daily_totals(clean_panel(spark, tables_dir, SALES))


def naive_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's total forecast as the previous present day's total."""
    return baselines.naive_baseline(_daily(spark, tables_dir))


def moving_average_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's total forecast as the mean of the previous 7 and 30 totals."""
    return baselines.moving_average_baseline(_daily(spark, tables_dir), (7, 30))


def baseline_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE and MAPE of the three baselines over the daily totals."""
    return baselines.baseline_scores(_daily(spark, tables_dir))


def baseline_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual totals beside the baseline forecasts for the last 30 days."""
    return baselines.baseline_comparison(_daily(spark, tables_dir))


def run_baselines(spark: SparkSession, panel: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The baseline job over a clean panel: scores and the last-30-days comparison.

    Daily totals are cut from lineage once (they are one row per day) and both
    outputs are also written as CSV reports under ``out_dir``.
    """
    totals = cut_lineage(daily.daily_totals(panel))
    scores = baselines.baseline_scores(totals)
    comparison = baselines.baseline_comparison(totals)
    reports.write_csv_report(scores, f"{out_dir}/baseline_scores.csv")
    reports.write_csv_report(comparison, f"{out_dir}/baseline_comparison.csv", order_by=["dt"])
    return scores, comparison


def baseline_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The baseline job; returns the scores, writes scores and comparison reports."""
    scores, _ = run_baselines(spark, clean_panel(spark, tables_dir, SALES), run_dir(spark, "baselines"))
    return scores
