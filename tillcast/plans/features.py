"""Feature queries over the clean panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import features, ingest
from tillcast.plans.common import SALES, clean_panel, feature_table as _feature_table, series_history
from tillcast.schema import KEY
from tillcast.sources import tables


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean panel row with all model features."""
    return _feature_table(spark, tables_dir)


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day of week (Monday 0), weekend flag and month of every panel row."""
    return features.with_calendar(clean_panel(spark, tables_dir, ())).select(*KEY, "dayofweek", "is_weekend", "month")


def hourly_sales_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, sum, mean and maximum of each day's hourly sales."""
    out = features.with_hourly_stats(clean_panel(spark, tables_dir, ("hours_sale",)))
    return out.select(*KEY, "hours_sale_len", "hours_sale_sum", "hours_sale_mean", "hours_sale_max")


def instock_fraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of hours in stock of each panel row."""
    return features.with_instock_fraction(clean_panel(spark, tables_dir, ("hours_stock_status",))).select(*KEY, "instock_frac")


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales one and seven rows earlier in each series."""
    return series_history(spark, tables_dir).select(*KEY, "lag_1", "lag_7")


def rolling_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sales over the last 7 and 30 rows of each series, current row included."""
    return series_history(spark, tables_dir).select(*KEY, "roll_7_mean", "roll_30_mean")


def incomplete_lag_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows, and those lacking a lag or rolling feature."""
    return features.incomplete_lag_count(series_history(spark, tables_dir))


def drop_incomplete_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trainable rows: target and all four lag features present."""
    return features.drop_incomplete_lags(series_history(spark, tables_dir))


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, 17 ordered model features and target of every trainable row."""
    return features.feature_matrix(_feature_table(spark, tables_dir))


def holdout_split(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Train/valid split of the trainable rows at max(dt) - ``days``."""
    return features.holdout_split(features.trainable(series_history(spark, tables_dir)), days)


def point_in_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every issued forecast with the sales features known at its issue, and the sale that came."""
    return features.point_in_time_features(tables.submissions(spark, tables_dir),
                                           ingest.valid_records(tables.raw_sales(spark, tables_dir), SALES))
