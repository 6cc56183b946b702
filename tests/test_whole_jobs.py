"""Model, forecast and profile jobs from the tables to their results and reports."""

import glob

import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from tillcast.plans import eda, models
from tillcast.plans.common import SALES, clean_panel
from tillcast.schema import KEY, NUMERIC_COLUMNS


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


def days_beat_the_last_sale(scored, rows):
    """Whether daily sums of ``pred`` come closer to those of ``y`` than yesterday's sales do."""
    days = scored.join(rows.select(*KEY, "lag_1"), list(KEY)).groupBy("dt").agg(*[F.sum(c).alias(c) for c in ("y", "pred", "lag_1")])
    errors = days.agg(*[F.avg(F.pow(F.col(c) - F.col("y"), 2)).alias(c) for c in ("pred", "lag_1")]).first()
    return errors["pred"] < errors["lag_1"]


def test_both_tree_models_beat_the_last_sale(spark, tables):
    rows = models.split_matrix(spark, tables).persist()
    n_valid = rows.filter("split = 'valid'").count()
    for job in (models.gbt_fit, models.gbt_fit_early_stop):
        scored = job(spark, tables)
        assert scored.count() == n_valid and days_beat_the_last_sale(scored, rows)
    rounds = {r["n_rounds"] for r in scored.select("n_rounds").distinct().collect()}
    assert len(rounds) == 1 and 1 <= rounds.pop() <= 400


def test_every_trainable_row_is_scored_the_same_way_each_time(spark, tables):
    first, again = (models.batch_predict(spark, tables) for _ in range(2))
    assert first.count() == models.split_matrix(spark, tables).count()
    assert first.exceptAll(again.repartition(7)).isEmpty()


def test_every_store_gets_its_own_additive_forecast(spark, tables):
    found = models.additive_forecast_per_store(spark, tables)
    last = clean_panel(spark, tables, SALES).agg(F.date_sub(F.max("dt"), 30)).first()[0]
    assert found.filter(F.col("ds") < F.lit(last)).isEmpty() and found.filter("yhat is null or isnan(yhat)").isEmpty()
    errors = found.agg(F.avg(F.abs(F.col("yhat") - F.col("y"))).alias("model"), F.stddev("y").alias("spread")).first()
    assert errors["model"] < errors["spread"]


def test_training_writes_its_reports_and_models(spark, tables):
    root = spark.conf.get("spark.checkpoint.dir") + "/runs"
    before = set(glob.glob(f"{root}/train-*"))
    board = {r["Model"]: r for r in models.train_compare_models(spark, tables).collect()}
    assert list(board) == ["XGBoost", "HistGB", "Prophet", "MA7", "MA30", "Naive"]
    assert all(0 <= r["SMAPE"] <= 200 and r["RMSE"] >= 0 and r["n_days"] > 0 for r in board.values())
    new, = set(glob.glob(f"{root}/train-*")) - before
    combo = spark.read.csv(f"{new}/history_forecast_combo.csv", header=True).groupBy("set").count().collect()
    n_days = clean_panel(spark, tables, SALES).select("dt").distinct().count()
    assert {r["set"]: r["count"] for r in combo} == {"History": n_days, "Forecast": 14}
    assert len(glob.glob(f"{new}/models/*/model")) == 2 and glob.glob(f"{new}/model_comparison.csv")


def test_approximate_summary_is_near_the_exact_one(spark, tables):
    exact, near = ({r["column_name"]: r for r in job(spark, tables).collect()} for job in (eda.numeric_summary, eda.numeric_summary_approx))
    assert list(near) == list(exact) == list(NUMERIC_COLUMNS)
    for name, row in near.items():
        assert (row["count"], row["min"], row["max"]) == tuple(exact[name][c] for c in ("count", "min", "max"))
        assert row["p50"] == pytest.approx(exact[name]["p50"], rel=0.05, abs=0.05)


def test_profile_report_has_rows(spark, tables):
    assert eda.eda_profile_report(spark, tables).count() > 0
