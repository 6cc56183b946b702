"""Registered models that load or not, permuted values, files of the stored panel, snapshots and the holdout test."""

import glob
import logging
import os
import shutil
import tempfile
from dataclasses import replace

import numpy as np
import pytest
from rows import frame, series
from tillcast.operators import ingest
from tillcast.plans import ingest as jobs
from tillcast.plans.common import feature_table
from tillcast.schema import FEATURES, KEY
from tillcast.sources import snapshots


def new_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def panel(spark):
    rng = np.random.default_rng(4)
    rows = [r for p in range(4) for r in series(1, p, [float(x) for x in rng.integers(0, 30, 40)])]
    return ingest.clean_panel(frame(spark, rows)).persist()


def test_stored_panel_has_few_files_per_day(spark, panel):
    path = new_dir() + "/panel"
    jobs.write_panel(panel.repartition(8), path)
    assert len(glob.glob(f"{path}/dt=*/*.parquet")) == panel.select("dt").distinct().count()
    assert jobs.read_panel(spark, path).exceptAll(panel.select(*jobs.PANEL_COLUMNS)).isEmpty()


def test_newest_matching_snapshot_is_read(spark):
    root = new_dir()
    for n in (9, 4):
        snapshots.write_snapshot(spark.range(n), f"{root}/data/interim")
    spark.range(2).write.parquet(f"{root}/data/interim/features_2.parquet")
    assert snapshots.read_latest_snapshot(spark, root).count() == 4
    with pytest.raises(snapshots.NoSnapshotError):
        snapshots.read_latest_snapshot(spark, root, "data/raw/*.parquet")


def test_a_snapshot_is_written_without_keeping_its_rows_in_memory(spark, monkeypatch):
    rows = spark.range(5)
    monkeypatch.setattr(type(rows), "persist", lambda *_: pytest.fail("rows are kept in memory"))
    path = snapshots.write_snapshot(rows, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert path.endswith("/train_sample_5.parquet") and spark.read.parquet(path).count() == 5
