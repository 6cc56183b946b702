"""Model queries and the training job.

Fitted models are kept for the life of the Python process, per tables folder
and state of its sales files, so queries that share a model (predictions,
importances, the model store, the forecast) fit it once.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import additive, baselines, daily, evaluate, explain, features, forecast, model_store, models
from tillcast.plans.common import SALES, clean_panel, feature_table
from tillcast.schema import KEY
from tillcast.session import cut_lineage, run_dir
from tillcast.sources import reports, tables

_FITTED: dict[tuple, PipelineModel] = {}


def split_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature-matrix rows with ``split`` and ``cutoff`` of the holdout split."""
    return features.with_holdout_split(features.feature_matrix(feature_table(spark, tables_dir)))


def _memo(spark, tables_dir, kind, settings, fit):
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        tables.table_path(tables_dir, tables.SALES))
    state = files.agg(F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))).first()[0]
    key = (tables_dir, state, kind, settings)
    if key not in _FITTED:
        _FITTED[key] = fit()
    return _FITTED[key]


def histgb_model(spark: SparkSession, tables_dir: str, settings=models.HISTGB) -> PipelineModel:
    """The histogram-boosted model fitted on the train split."""
    rows = split_matrix(spark, tables_dir)
    return _memo(spark, tables_dir, "histgb", settings, lambda: models.fit_gbt(rows.filter("split = 'train'"), settings))


def histgb_model_all(spark: SparkSession, tables_dir: str, settings=models.HISTGB) -> PipelineModel:
    """The histogram-boosted model fitted on every trainable row (for forecasting)."""
    rows = features.feature_matrix(feature_table(spark, tables_dir))
    return _memo(spark, tables_dir, "histgb_all", settings, lambda: models.fit_gbt(rows, settings))


def early_stop_model(spark: SparkSession, tables_dir: str, settings=models.XGBOOST) -> PipelineModel:
    """The deeper model, early-stopped on the valid split."""
    rows = split_matrix(spark, tables_dir)
    return _memo(
        spark, tables_dir, "xgboost", settings,
        lambda: models.fit_gbt_early_stop(rows.filter("split = 'train'"), rows.filter("split = 'valid'"), settings),
    )


def _valid(spark, tables_dir):
    return split_matrix(spark, tables_dir).filter("split = 'valid'")


def gbt_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation rows scored by the histogram-boosted model: key, y, pred."""
    return models.predict(histgb_model(spark, tables_dir), _valid(spark, tables_dir))


def gbt_fit_early_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation rows scored by the early-stopped model, with the rounds kept."""
    model = early_stop_model(spark, tables_dir)
    return models.predict(model, _valid(spark, tables_dir)).withColumn(
        "n_rounds", F.lit(models.n_rounds(model)).cast("int")
    )


def choose_model(spark: SparkSession, tables_dir: str, models_root: str | None = None, train_rows: str = "train",
                 registry: DataFrame | None = None) -> tuple[str, str, PipelineModel]:
    """(type, 'load' or 'train', model): the preferred registered model that loads, else a fresh histgb model.

    ``registry`` lists the artifacts below ``models_root``; by default they are
    the registry table of the tables folder, and that folder.  ``train_rows`` picks what a fresh
    model is fitted on: the train split ('train', as for scoring) or every
    trainable row ('all', as for forecasting).
    """
    found = registry if registry is not None else tables.registry(spark, tables_dir)
    loaded = model_store.load_preferred(spark, found, models_root or tables_dir)
    if loaded is not None:
        return loaded[0], "load", loaded[1]
    fitted = histgb_model_all(spark, tables_dir) if train_rows == "all" else histgb_model(spark, tables_dir)
    return model_store.TRAIN_TYPE, "train", fitted


def batch_predict(spark: SparkSession, tables_dir: str, models_root: str | None = None) -> DataFrame:
    """Every trainable feature row scored by the active model: key and pred."""
    rows = features.feature_matrix(feature_table(spark, tables_dir))
    return models.predict(choose_model(spark, tables_dir, models_root)[2], rows, keep=KEY)


def resolve_active_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry entry to load, or a request to train."""
    return model_store.resolve_active_model(tables.registry(spark, tables_dir))


def gain_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean split gain of each of the 17 features in the early-stopped model."""
    return models.split_gain_importance(spark, early_stop_model(spark, tables_dir))


def top_features(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The fifteen features with the highest split gain."""
    return models.top_features(gain_importance(spark, tables_dir), k)


def permutation_importance(spark: SparkSession, tables_dir: str, repeats: int = 5, seed: int = 42) -> DataFrame:
    """Mean and spread of the validation R-squared drop when a feature is shuffled."""
    return explain.permutation_importance(histgb_model(spark, tables_dir), _valid(spark, tables_dir), repeats, seed)


def save_preferred_model(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Saves the early-stopped model with its sidecar under ``root``; returns the sidecar."""
    cutoff = split_matrix(spark, tables_dir).select("cutoff").first()["cutoff"]
    return model_store.save_model(
        spark, early_stop_model(spark, tables_dir), root, cutoff, model_store.EARLY_STOP_TYPE
    )


def model_store_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saves the preferred model and sidecar, loads it back and checks its predictions.

    Raises when the reloaded model scores any validation row differently.
    """
    root = run_dir(spark, "models")
    meta = save_preferred_model(spark, tables_dir, root)
    valid = _valid(spark, tables_dir)
    before = models.predict(early_stop_model(spark, tables_dir), valid, keep=KEY).withColumnRenamed("pred", "_a")
    after = models.predict(model_store.load_model(spark, root), valid, keep=KEY).withColumnRenamed("pred", "_b")
    differ = before.join(after, list(KEY), "full").filter(~F.col("_a").eqNullSafe(F.col("_b"))).limit(1)
    if not differ.isEmpty():
        raise AssertionError("reloaded model scores differently")
    return meta


def additive_forecast(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Holdout days of daily total sales with the additive model's forecast."""
    frame = daily.daily_resample(clean_panel(spark, tables_dir, additive.REGRESSORS)).dropna(subset=list(additive.REGRESSORS))
    cutoff = frame.agg(F.date_sub(F.max("ds"), days).alias("cutoff"))
    return additive.additive_forecast(frame, cutoff)


def additive_forecast_per_store(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Holdout days of each store's daily sales with its own additive model's forecast."""
    panel = clean_panel(spark, tables_dir, additive.REGRESSORS)
    cutoff = panel.agg(F.date_sub(F.max("dt"), days).alias("cutoff"))
    frame = daily.daily_resample(panel, keys=("store_id",))
    return additive.additive_forecast(frame, cutoff, keys=("store_id",))


def _daily_scores(frame: DataFrame, model: str, y: str, p: str) -> DataFrame:
    return frame.groupBy("dt").agg(F.sum(y).alias("y_true"), F.sum(p).alias("y_pred")).select(
        F.lit(model).alias("model"), "dt", "y_true", "y_pred"
    )


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-row holdout leaderboard: the two tree models, the additive model and three baselines.

    Trees are scored on the daily totals of their validation rows, the
    additive model on the holdout's daily totals, and the baselines on every
    day of history; ``n_days`` and ``mean_actual`` show each population.
    """
    trees = _daily_scores(gbt_fit_early_stop(spark, tables_dir), "XGBoost", "y", "pred").unionByName(
        _daily_scores(gbt_fit(spark, tables_dir), "HistGB", "y", "pred")
    )
    prophet = additive_forecast(spark, tables_dir).select(
        F.lit("Prophet").alias("model"), F.col("ds").alias("dt"), F.col("y").alias("y_true"),
        F.col("yhat").alias("y_pred"),
    )
    base = baselines.baseline_predictions(daily.daily_totals(clean_panel(spark, tables_dir, SALES)), baselines.BOARD_NAMES)
    base = base.filter(F.col("pred").isNotNull()).select(
        "model", "dt", F.col("actual").alias("y_true"), F.col("pred").alias("y_pred")
    )
    per_day = trees.unionByName(prophet).unionByName(base)
    order = ["XGBoost", "HistGB", "Prophet", "MA7", "MA30", "Naive"]
    labels = spark.createDataFrame([(m, i) for i, m in enumerate(order)], "model string, _o int")
    scores = evaluate.board_scores(per_day, "y_true", "y_pred")
    return (
        labels.join(scores, "model", "left")
        .select(
            F.col("model").alias("Model"), "RMSE", "MAPE", "SMAPE",
            F.coalesce("n_days", F.lit(0)).cast("bigint").alias("n_days"), "mean_actual", "_o",
        )
    )


def train_and_register(spark: SparkSession, tables_dir: str, models_root: str) -> None:
    """Fits both tree models, saves them below ``models_root`` and enters them in its registry."""
    cutoff = split_matrix(spark, tables_dir).select("cutoff").first()["cutoff"]
    for artifact, model, stored_type in (
        ("histgb", histgb_model(spark, tables_dir), model_store.HISTGB_TYPE),
        ("xgboost", early_stop_model(spark, tables_dir), model_store.EARLY_STOP_TYPE),
    ):
        path = f"{artifact}-{uuid.uuid4().hex[:12]}"
        model_store.save_model(spark, model, f"{models_root}/{path}", cutoff, stored_type)
        model_store.register_model(spark, models_root, path, artifact)


def train_compare_models(spark: SparkSession, tables_dir: str, models_root: str | None = None) -> DataFrame:
    """The training job: leaderboard, saved and registered models, and the reports.

    Both tree models go to ``models_root``, from where the forecast job loads
    them; by default that is the run's own folder.  The reports, written under
    a fresh run folder, are the leaderboard (by RMSE), the daily history, and
    the history followed by the preferred model's 14-day forecast.
    """
    root = run_dir(spark, "train")
    board = cut_lineage(compare_models(spark, tables_dir))
    train_and_register(spark, tables_dir, models_root or f"{root}/models")
    reports.write_csv_report(board.drop("_o"), f"{root}/model_comparison.csv", order_by=["RMSE"])
    totals = daily.daily_totals(clean_panel(spark, tables_dir, SALES))
    reports.write_csv_report(totals, f"{root}/forecast_daily.csv", order_by=["dt"])
    future = forecast.recursive_forecast(early_stop_model(spark, tables_dir), feature_table(spark, tables_dir))
    combo = forecast.history_forecast_combo(totals, forecast.daily_forecast_total(future))
    reports.write_csv_report(combo, f"{root}/history_forecast_combo.csv", order_by=["dt", "set"])
    return board.orderBy("_o").drop("_o")
