"""Snapshot queries: the newest stored sample, and writing a new one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import profile
from tillcast.plans.common import clean_panel
from tillcast.session import run_dir
from tillcast.sources import snapshots, tables

SAMPLE_ROWS = 200_000
SAMPLE_SEED = 42


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest listed train_sample Parquet snapshot; fails if there is none."""
    files = tables.read_table(spark, tables_dir, tables.SNAPSHOT_FILES)
    return snapshots.latest_snapshot(files)


def sample_snapshot(spark: SparkSession, tables_dir: str, n: int = SAMPLE_ROWS, seed: int = SAMPLE_SEED,
                    root: str | None = None) -> DataFrame:
    """Seeded exact-size sample of the clean panel, saved as train_sample_<rows>.parquet."""
    sample = profile.seeded_sample(clean_panel(spark, tables_dir), n, seed)
    path = snapshots.write_snapshot(sample, root or run_dir(spark, "interim"))
    return spark.read.parquet(path)
