"""Exploratory profile queries and the exploratory job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import daily, dimensions, profile
from tillcast.plans.common import SALES, clean_panel
from tillcast.schema import NUMERIC_COLUMNS
from tillcast.session import cut_lineage, run_dir
from tillcast.sources import reports, tables


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and non-NULL count of every panel column, with row count and date span."""
    return profile.table_profile(clean_panel(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten panel columns with the most NULLs."""
    return profile.null_counts(clean_panel(spark, tables_dir))


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact descriptive statistics of every numeric panel column."""
    return profile.numeric_summary(clean_panel(spark, tables_dir, NUMERIC_COLUMNS), exact=True)


def numeric_summary_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptive statistics with approximate quartiles, for very large panels."""
    return profile.numeric_summary(clean_panel(spark, tables_dir, NUMERIC_COLUMNS), exact=False)


def recent_quartiles(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Approximate quartiles of every numeric panel column over the last ``days`` days.

    They come from stored sketches, one per day and column, which answer any
    other range of days as well without reading the panel again.
    """
    store = f"{run_dir(spark, 'sketches')}/days"
    profile.day_sketches(clean_panel(spark, tables_dir, NUMERIC_COLUMNS)).coalesce(1).write.parquet(store)
    sketches = spark.read.parquet(store)
    first = sketches.agg(F.date_sub(F.max("dt"), days - 1)).first()[0]
    return profile.quartiles_between(sketches, first)


def top_categories(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The fifteen first-level categories with the highest sales."""
    return profile.top_categories(clean_panel(spark, tables_dir, ("first_category_id",)), k)


def holiday_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sales per record on holidays and other days."""
    return profile.holiday_effect(clean_panel(spark, tables_dir, ("holiday_flag",)))


def explode_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per panel row and hour position."""
    return profile.explode_hours(clean_panel(spark, tables_dir, ("hours_sale",)))


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sales per hour of the day."""
    return profile.hourly_profile(clean_panel(spark, tables_dir, ("hours_sale",)))


def temperature_sales_sample(spark: SparkSession, tables_dir: str, n: int = 10000, seed: int = 42) -> DataFrame:
    """Up to 10,000 seeded random (temperature, sales) pairs."""
    return profile.temperature_sales_sample(clean_panel(spark, tables_dir, ("avg_temperature",)), n, seed)


def run_eda(spark: SparkSession, panel: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """The exploratory job over a clean panel; writes each profile as a CSV report.

    The panel is stored once so that all profiles share a single scan.
    """
    panel = cut_lineage(panel)
    outputs = {
        "table_profile": profile.table_profile(panel),
        "null_counts": profile.null_counts(panel),
        "numeric_summary": profile.numeric_summary(panel),
        "daily_totals": daily.daily_totals(panel),
        "top_categories": profile.top_categories(panel),
        "holiday_effect": profile.holiday_effect(panel),
        "hourly_profile": profile.hourly_profile(panel),
        "temperature_sales_sample": profile.temperature_sales_sample(panel),
    }
    for name, df in outputs.items():
        reports.write_csv_report(df, f"{out_dir}/{name}.csv")
    return outputs


def eda_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exploratory job; returns the shape and span profile, one row per panel column."""
    outputs = run_eda(spark, clean_panel(spark, tables_dir), run_dir(spark, "eda"))
    prof = outputs["table_profile"]
    nulls = outputs["null_counts"].select("column_name", F.col("nulls"), F.col("rank").alias("null_rank"))
    return prof.join(nulls, "column_name", "left")


def category_sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and record counts per category at levels 1 to 3, named from the category tree."""
    return dimensions.category_sales_rollup(
        clean_panel(spark, tables_dir, SALES), tables.read_table(spark, tables_dir, "products"),
        tables.read_table(spark, tables_dir, "categories"),
    )


def store_lifecycle_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel rows outside their store's open period."""
    return dimensions.store_lifecycle_check(
        clean_panel(spark, tables_dir, SALES), tables.read_table(spark, tables_dir, "stores")
    )
