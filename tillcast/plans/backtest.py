"""The walk-forward backtest job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import backtest, features, models
from tillcast.plans.common import feature_table
from tillcast.session import cut_lineage, run_dir
from tillcast.sources import reports


def walk_forward_backtest(spark: SparkSession, tables_dir: str, days: int = 30,
                          settings: models.BoostSettings = models.HISTGB_BACKTEST) -> DataFrame:
    """Daily refit-and-score log of the last 31 days, also written as a CSV report."""
    rows = features.feature_matrix(feature_table(spark, tables_dir)).persist()
    log = cut_lineage(backtest.walk_forward(rows, days, settings))
    rows.unpersist()
    reports.write_csv_report(log, f"{run_dir(spark, 'backtest')}/stream_results.csv", order_by=["dt"])
    return log
