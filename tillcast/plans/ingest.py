"""Ingestion jobs: normalise, quarantine, reduce and store the clean panel."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import ingest
from tillcast.schema import KEY, PANEL_COLUMNS, SERIES_KEY
from tillcast.session import run_dir
from tillcast.sources import reports, tables

PANEL_SCHEMA = ingest.PANEL_SCHEMA


@dataclass(frozen=True)
class PanelStore:
    """Locations of a stored clean panel and its quarantine table."""

    panel_path: str
    quarantine_path: str


def write_panel(panel: DataFrame, path: str) -> None:
    """Writes the clean panel partitioned by day, replacing the table at ``path``.

    Rows are gathered by day first, in partitions of even size, so the number of files follows the
    volume of data and not the number of tasks.
    """
    panel.select(*PANEL_COLUMNS).hint("rebalance", "dt").write.mode("overwrite").partitionBy("dt").parquet(path)


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Reads a stored clean panel back in panel column order."""
    return spark.read.schema(PANEL_SCHEMA).parquet(path).select(*PANEL_COLUMNS)


def write_series_table(panel: DataFrame, table: str, buckets: int = 64) -> None:
    """Stores the clean panel as the catalog table ``table``, bucketed by series and sorted by day within each.

    Features, and all else that is computed series by series, then need no
    shuffle.  Choose ``buckets`` so that one holds a few hundred megabytes.
    """
    by_series = panel.select(*PANEL_COLUMNS).repartition(buckets, *SERIES_KEY)
    by_series.write.mode("overwrite").bucketBy(buckets, *SERIES_KEY).sortBy(*KEY).saveAsTable(table)


def ingest_to(spark: SparkSession, raw: DataFrame, store: PanelStore) -> DataFrame:
    """Validates ``raw``, writes quarantine and clean panel to ``store``; returns the panel."""
    ingest.quarantine(raw).write.mode("overwrite").parquet(store.quarantine_path)
    write_panel(ingest.clean_panel(raw), store.panel_path)
    return read_panel(spark, store.panel_path)


def ingest_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads raw sales, quarantines unreadable days and writes the clean panel table."""
    root = run_dir(spark, "ingest")
    store = PanelStore(f"{root}/clean_panel", f"{root}/quarantine")
    return ingest_to(spark, tables.raw_sales(spark, tables_dir), store)


def normalize_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record with its day parsed and NaN as NULL."""
    return ingest.normalize_panel(tables.raw_sales(spark, tables_dir))


def sales_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw records rejected for an unreadable day, with the reason."""
    return ingest.quarantine(tables.raw_sales(spark, tables_dir))


def head_preview(spark: SparkSession, tables_dir: str, n: int = 10, out_path: str | None = None) -> DataFrame:
    """The first ``n`` raw records in key order, also written as a CSV preview."""
    raw = tables.raw_sales(spark, tables_dir)
    first = raw.orderBy(
        F.col("store_id").asc_nulls_first(),
        F.col("product_id").asc_nulls_first(),
        F.col("dt").asc_nulls_first(),
        F.col("ingested_at").asc_nulls_first(),
    ).limit(n).select(*PANEL_COLUMNS)
    path = out_path or f"{run_dir(spark, 'preview')}/sample_head.csv"
    reports.write_csv_report(first, path, order_by=["store_id", "product_id", "dt", "ingested_at"])
    return first
