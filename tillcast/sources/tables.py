"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.schema import RAW_SALES_SCHEMA, SUBMISSIONS_SCHEMA, check_schema

SALES = "store_sales_daily"
SUBMISSIONS = "forecast_submissions"
REGISTRY = "model_registry"
SNAPSHOT_FILES = "snapshot_files"

_DECLARED = {SALES: RAW_SALES_SCHEMA, SUBMISSIONS: SUBMISSIONS_SCHEMA}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one Parquet table of ``tables_dir``; declared tables are schema-checked."""
    df = spark.read.parquet(table_path(tables_dir, name))
    if name in _DECLARED:
        check_schema(df, _DECLARED[name], name)
    return df


def raw_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SALES)


def submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SUBMISSIONS)


def registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REGISTRY)
