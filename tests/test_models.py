"""Models, forecasts and sampling: laws, planted signals and brute-force checks."""

import datetime as dt
import os
import tempfile
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rows import DAY0, frame, raw
from tillcast.operators import ingest, profile
from tillcast.schema import COVARIATES, FEATURES, KEY
from tillcast.sources import snapshots


def planted_rows(n_series=12, n_days=120, seed=7):
    """Sales = level + trend with one slope change + weekly wave + discount effect + noise.

    Made up for the tests; ``avg_wind_level`` is unrelated to sales.
    """
    rng = np.random.default_rng(seed)
    rows = []
    for s in range(n_series):
        level = 20 + 5 * s
        for d in range(n_days):
            day = DAY0 + dt.timedelta(days=d)
            trend = 0.05 * d if d < 60 else 3.0 + 0.15 * (d - 60)
            disc = float(rng.choice([1.0, 0.8, 0.6]))
            wave = 4.0 * np.sin(2 * np.pi * day.weekday() / 7)
            sale = level + trend + wave + 30.0 * (1.0 - disc) + rng.normal(0, 0.5)
            rows.append(raw(1 + s % 3, s, day.isoformat(), float(sale), hours_sale=None, discount=disc,
                            avg_wind_level=float(rng.uniform(1, 4))))
    return rows


@pytest.fixture(scope="module")
def planted(spark):
    panel = ingest.clean_panel(frame(spark, planted_rows())).persist()
    return panel


LINEAR = ("SELECT *, 0.5 * lag_1 + 0.2 * lag_7 + 0.2 * roll_7_mean + 0.1 * roll_30_mean + 0.3 * dayofweek "
          "+ 0.7 * is_weekend + 2 * discount AS prediction FROM __THIS__")


def brute_force_forecast(panel_pdf, horizon=14):
    """The recursion written out per series in plain Python."""
    out = []
    feats = panel_pdf.sort_values("dt")
    last_day = None
    tails = {}
    for key, g in feats.groupby(["store_id", "product_id"]):
        vals = g["sale_amount"].tolist()
        trainable = [i for i in range(len(vals)) if i >= 7 and vals[i] is not None]
        if not trainable:
            continue
        tails[key] = ([vals[i] for i in trainable][-30:], g.iloc[trainable[-1]])
        d = g.iloc[trainable[-1]]["dt"]
        last_day = d if last_day is None or d > last_day else last_day
    for key, (tail, row) in tails.items():
        tail = list(tail)
        for h in range(horizon):
            day = last_day + dt.timedelta(days=h + 1)
            lag1 = tail[-1]
            lag7 = tail[-7] if len(tail) >= 7 else tail[-1]
            r7, r30 = np.mean(tail[-7:]), np.mean(tail[-30:])
            dow = day.weekday()
            pred = 0.5 * lag1 + 0.2 * lag7 + 0.2 * r7 + 0.1 * r30 + 0.3 * dow + 0.7 * (dow >= 5) + 2 * row["discount"]
            out.append((key[0], key[1], day, pred))
            tail = (tail + [pred])[-30:]
    return sorted(out)


def test_exact_quartiles_with_a_hot_value(spark):
    rng = np.random.default_rng(5)
    vals = np.concatenate([np.full(700, 3.0), rng.normal(0, 10, 1400)])
    df = spark.createDataFrame([(float(v), float(v) * 2) for v in vals], "a double, b double")
    got = profile.exact_quantiles(df, ["a", "b"]).collect()
    for r in got:
        col = vals if r.ci == 0 else vals * 2
        assert r.value == pytest.approx(np.quantile(col, r.q), rel=1e-12)


def test_seeded_sample_is_exact_and_reproducible(spark):
    df = spark.range(5000).select(F.col("id").alias("store_id"), F.lit(1).alias("product_id"),
                                  F.lit(dt.date(2025, 1, 1)).alias("dt"))
    a = profile.seeded_sample(df, 700, 42)
    b = profile.seeded_sample(df.repartition(7), 700, 42)
    c = profile.seeded_sample(df, 700, 43)
    ids = lambda x: sorted(r.store_id for r in x.collect())
    assert len(ids(a)) == 700 and ids(a) == ids(b) and ids(a) != ids(c)
    narrowed = profile.seeded_sample(df, 700, 42, bits=2)
    assert ids(narrowed) == ids(a)
    assert profile.seeded_sample(df, 9000, 42).count() == 5000


def test_latest_snapshot_fails_without_a_match(spark):
    files = spark.createDataFrame([("data/raw/x.csv", dt.datetime(2025, 1, 1), 1)], "path string, modified_at timestamp, n_rows long")
    with pytest.raises(snapshots.NoSnapshotError):
        snapshots.latest_snapshot(files)
