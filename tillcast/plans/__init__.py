"""Runnable jobs and queries: each takes a SparkSession and a tables folder.

A tables folder holds the input Parquet tables (store_sales_daily.parquet,
forecast_submissions.parquet, model_registry.parquet, snapshot_files.parquet).
Outputs written by a job go to a fresh folder under the shared folder named by
``spark.checkpoint.dir``.
"""
