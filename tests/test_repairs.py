"""Batches that differ in one row, quartiles of many values, short histories, and models cut to fewer rounds."""

import tempfile
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rows import frame, raw
from tillcast.operators import ingest, profile
from tillcast.plans.ingest import PanelStore, ingest_to
from tillcast.plans.panel_load import merge_landed
from tillcast.schema import FEATURES


def test_batches_that_share_most_rows_are_all_kept(spark):
    x, a, b = (raw(1, p, "2025-01-06", float(p)) for p in (1, 2, 3))
    for order in ([[x, a], [x, b]], [[x, b], [x, a]], [[x, a], [x, b], [x, a]]):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        store = PanelStore(f"{root}/t", f"{root}/q")
        ingest_to(spark, frame(spark, []), store)
        for batch in order:
            table = merge_landed(spark, store, frame(spark, batch))
        assert sorted(r["product_id"] for r in table.collect()) == [1, 2, 3]


@pytest.mark.parametrize("cached", [False, True])
def test_quartiles_of_many_distinct_values(spark, cached):
    values = spark.range(400_000).select((F.rand(5) * 1e6).alias("v"))
    values = values.persist() if cached else values
    got = {r["q"]: r["value"] for r in profile.exact_quantiles(values, ["v"]).collect()}
    expected = values.select(F.percentile("v", [0.25, 0.5, 0.75])).first()[0]
    assert [got[q] for q in (0.25, 0.5, 0.75)] == pytest.approx(expected, rel=1e-12)


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("by_series", [False, True])
def test_records_are_dealt_out_before_they_are_sorted(spark, by_series):
    records = frame(spark, [raw(1, 1, sale=1.0), raw(1, 1, sale=2.0), raw(1, 2)])
    panel = ingest.clean_panel(records, by_series=by_series)
    assert {r["product_id"]: r["sale_amount"] for r in panel.collect()} == {1: 2.0, 2: 1.0}
    before_shuffle = executed_plan(ingest.clean_panel(records, by_series=by_series)).split("Exchange")[-1]
    assert "Sort" not in before_shuffle and "Aggregate" not in before_shuffle


@pytest.mark.parametrize("by_series", [False, True])
def test_larger_tables_are_reduced_in_more_partitions(spark, monkeypatch, by_series):
    monkeypatch.setattr(ingest, "PARTITION_RECORDS", 3)
    records = frame(spark, [raw(1, p, sale=float(n)) for p in range(30) for n in (1, 2)])
    panel = ingest.clean_panel(records, by_series=by_series)
    assert panel.rdd.getNumPartitions() == 20
    assert {r["product_id"]: r["sale_amount"] for r in panel.collect()} == {p: 2.0 for p in range(30)}
