"""Inputs shared by the jobs: the clean panel, features and current forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import evaluate, features, ingest
from tillcast.sources import tables

# Column sets of queries that need only part of the panel.
SALES = ("sale_amount",)


def clean_panel(spark: SparkSession, tables_dir: str, columns=None, by_series: bool = False) -> DataFrame:
    """The clean panel derived from the raw sales records of ``tables_dir``.

    ``columns`` names the panel columns a query uses; the scan then skips the rest.
    """
    return ingest.clean_panel(tables.raw_sales(spark, tables_dir), columns, by_series)


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.feature_table(clean_panel(spark, tables_dir, by_series=True))


def series_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each panel row's sales with the lag and rolling features, read from the sales columns alone."""
    panel = clean_panel(spark, tables_dir, SALES, by_series=True)
    return features.with_rolling_means(features.with_lags(panel))


def latest_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.latest_submissions(tables.submissions(spark, tables_dir))
