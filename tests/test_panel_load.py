"""Loading landed records into the stored panel: at once, day by day, again, and after an interrupted run."""

import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from rows import frame, raw
from tillcast.operators import ingest
from tillcast.plans import panel_load
from tillcast.plans.ingest import PanelStore, ingest_to
from tillcast.sources import tables


def new_store(spark, first):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = PanelStore(f"{root}/panel", f"{root}/quarantine")
    ingest_to(spark, first, store)
    return store


def by_day(log):
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in log.orderBy("landed_on").collect()]


def test_loading_in_steps_or_at_once_gives_one_panel_and_log(spark):
    landed = tables.raw_sales(spark, data_dir("odd")).persist()
    middle = landed.select(F.percentile_approx(F.unix_date(F.to_date("ingested_at")), 0.5)).first()[0]
    early = landed.filter(F.unix_date(F.to_date("ingested_at")) <= middle)
    at_once, in_steps = new_store(spark, landed.limit(0)), new_store(spark, landed.limit(0))
    log = by_day(panel_load.load_landing_days(spark, at_once, landed))
    panel_load.load_landing_days(spark, in_steps, early)
    for _ in range(2):
        assert by_day(panel_load.load_landing_days(spark, in_steps, landed)) == log
    expected = ingest.clean_panel(landed)
    for store in (at_once, in_steps):
        panel = panel_load.read_panel(spark, store.panel_path)
        assert panel.count() == expected.count() and panel.exceptAll(expected.select(*panel.columns)).isEmpty()
        assert spark.read.parquet(store.quarantine_path).count() == ingest.quarantine(landed).count()
    assert all(n == rejected + inserted + corrected + repeated for _, n, rejected, inserted, corrected, repeated, _, _ in log)
    assert log[-1][6] == expected.count()
    assert log[-1][7] == pytest.approx(expected.agg(F.sum("sale_amount")).first()[0])


def test_a_failed_load_is_repaired_by_the_next(spark, monkeypatch):
    landed = frame(spark, [raw(1, 1, "2025-01-06", 1.0), raw(1, 2, "2025-01-06", 2.0), raw(1, 3, "2025-01-07", 3.0), raw(1, 4, "?")])
    store = new_store(spark, landed.limit(0))
    replace = panel_load._replace

    def broken(rows, key, path):
        if key == "landed_on":
            raise ConnectionError("made up for the test")
        replace(rows.filter("dt = '2025-01-06'"), key, path)  # one of the two days is missing

    with monkeypatch.context() as failing:
        failing.setattr(panel_load, "_replace", broken)
        with pytest.raises(ConnectionError):
            panel_load.load_landing_days(spark, store, landed)
    log = panel_load.load_landing_days(spark, store, landed).collect()
    assert [(r["n_inserted"], r["n_rejected"], r["panel_rows"]) for r in log] == [(3, 1, 3)]
    assert sorted(r["product_id"] for r in panel_load.read_panel(spark, store.panel_path).collect()) == [1, 2, 3]
    assert spark.read.parquet(store.quarantine_path).count() == 1


def test_merged_batches_leave_one_record_per_key(spark):
    store = new_store(spark, frame(spark, [raw(1, 1, "2025-01-06", 1.0), raw(1, 2, "2025-01-06", 2.0)]))
    batch = frame(spark, [raw(1, 2, "2025-01-06", 5.0), raw(1, 3, "2025-01-07", 3.0), raw(1, 4, "?")])
    for _ in range(2):
        panel = panel_load.merge_landed(spark, store, batch)
        assert sorted((r["product_id"], r["sale_amount"]) for r in panel.collect()) == [(1, 1.0), (2, 5.0), (3, 3.0)]
        assert spark.read.parquet(store.quarantine_path).count() == 1
