"""Daily total queries and the daily history report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import daily
from tillcast.plans.common import SALES, clean_panel
from tillcast.schema import REGRESSORS
from tillcast.session import run_dir
from tillcast.sources import reports

RANGE_START = "2025-02-10"
RANGE_END = "2025-03-09"


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales of every day present in the clean panel."""
    return daily.daily_totals(clean_panel(spark, tables_dir, SALES))


def daily_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free daily calendar of total sales and mean regressors."""
    return daily.daily_resample(clean_panel(spark, tables_dir, REGRESSORS))


def trailing_days(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """The last ``days`` days of daily totals, the cutoff day included."""
    return daily.trailing_days(daily.daily_totals(clean_panel(spark, tables_dir, SALES)), days)


def date_range_filter(spark: SparkSession, tables_dir: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Panel rows (key and sales) with start <= dt <= end."""
    return daily.panel_in_range(clean_panel(spark, tables_dir, SALES), start, end)


def write_daily_history(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Writes the daily totals as the history report CSV at ``path``; returns the rows."""
    totals = daily.daily_totals(clean_panel(spark, tables_dir, SALES)).orderBy("dt")
    reports.write_csv_report(totals, path, order_by=["dt"])
    return totals


def daily_history_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals written as the history report (header dt,actual)."""
    return write_daily_history(spark, tables_dir, f"{run_dir(spark, 'reports')}/forecast_daily.csv")
