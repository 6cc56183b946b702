"""Streaming jobs over landed sales records and replayed panel days.

Every job is a ``readStream`` source, a ``foreachBatch`` step and a
checkpoint folder.  Each step writes only folders named by its micro-batch id
(or by day), replacing them whole, so a micro-batch replayed after a crash
rewrites the same rows and nothing is doubled or lost.  Derived tables hold
one version of a row per batch; readers keep each key's newest version.

Daily totals and running errors are kept by :mod:`tillcast.streaming.changes`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.operators import backtest, evaluate, features, models
from tillcast.schema import PANEL_COLUMNS, RAW_SALES_SCHEMA
from tillcast.streaming import sales_table

BATCH_COL = sales_table.BATCH_COL
ERRORS_SCHEMA = "model string, horizon_days int, dt date, n_rows bigint, error double, abs_error double"
DRIFT_SCHEMA = ("model string, horizon_days int, dt date, n_rows bigint, bias_to_date double, mae_to_date double, "
                "recent_bias double, prior_bias double, alert boolean")


def raw_sales_stream(spark: SparkSession, landing_glob: str, files_per_trigger: int = 10) -> DataFrame:
    """Raw sales records as a stream of landed Parquet files, oldest file first."""
    return (
        spark.readStream.schema(RAW_SALES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_glob)
        .select(*[f.name for f in RAW_SALES_SCHEMA.fields])
    )


def _start(stream: DataFrame, step, checkpoint_dir: str, name: str) -> StreamingQuery:
    return (
        stream.writeStream.queryName(name)
        .foreachBatch(step)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def _touched_days(current: DataFrame) -> list:
    """The days of a micro-batch: bounded by the calendar, not by the number of records."""
    return [r["dt"] for r in current.select("dt").distinct().collect()]


def start_sales_ingest(raw_stream: DataFrame, table_dir: str, quarantine_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Lands each micro-batch into the clean sales table, runs until the source is drained."""

    def step(batch: DataFrame, batch_id: int) -> None:
        sales_table.write_batch(batch, table_dir, quarantine_dir, sales_table.batch_name(batch_id))

    return _start(raw_stream, step, checkpoint_dir, "sales_ingest")


def start_forecast_monitor(raw_stream: DataFrame, forecasts: DataFrame, root: str) -> StreamingQuery:
    """Keeps each model's running errors and drift alerts up to date as sales arrive.

    ``forecasts`` holds the issued forecasts, one per model, lead time, series
    and day.  A micro-batch scores the days that it touched again, from their
    current records, and writes those to ``root/days``.  A correction changes
    all later running errors, so the whole log is then derived anew from the
    scored days: a row for each model, lead time and day.  It goes to
    ``root/log`` and its alerts to ``root/alerts``, under the batch's id.
    """
    spark = raw_stream.sparkSession

    def step(batch: DataFrame, batch_id: int) -> None:
        name = sales_table.batch_name(batch_id)
        current = sales_table.write_batch(batch, f"{root}/table", f"{root}/quarantine", name)
        days = _touched_days(current)
        if not days:
            return
        touched = forecasts.filter(F.col("target_dt").isin(days))
        errors = evaluate.daily_errors(touched, sales_table.read_current(spark, f"{root}/table", days))
        errors.write.mode("overwrite").parquet(f"{root}/days/{BATCH_COL}={name}")
        stored = spark.read.schema(f"{ERRORS_SCHEMA}, {BATCH_COL} string").parquet(f"{root}/days")
        log = evaluate.forecast_drift(_newest(stored, ["model", "horizon_days", "dt"]))
        log.write.mode("overwrite").parquet(f"{root}/log/{BATCH_COL}={name}")
        written = spark.read.schema(DRIFT_SCHEMA).parquet(f"{root}/log/{BATCH_COL}={name}")
        written.filter("alert").write.mode("overwrite").parquet(f"{root}/alerts/{BATCH_COL}={name}")

    return _start(raw_stream, step, f"{root}/checkpoint", "forecast_monitor")


def read_forecast_monitor(spark: SparkSession, root: str, table: str = "log") -> DataFrame:
    """The monitor's current ``log``, or its ``alerts``, as the last micro-batch left them."""
    stored = spark.read.schema(f"{DRIFT_SCHEMA}, {BATCH_COL} string").parquet(f"{root}/{table}")
    logged = spark.read.schema(f"{DRIFT_SCHEMA}, {BATCH_COL} string").parquet(f"{root}/log")
    last = logged.agg(F.max(BATCH_COL)).first()[0]
    return stored.filter(F.col(BATCH_COL) == last).drop(BATCH_COL)


def _newest(df: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's row from the newest batch folder."""
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COL).desc())
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", BATCH_COL)


def panel_day_stream(spark: SparkSession, days_glob: str, days_per_trigger: int = 8) -> DataFrame:
    """Clean panel rows as a stream of whole days, ``days_per_trigger`` day files per micro-batch."""
    return (
        spark.readStream.schema(sales_table.ingest.PANEL_SCHEMA)
        .option("maxFilesPerTrigger", days_per_trigger)
        .parquet(days_glob)
        .select(*PANEL_COLUMNS)
    )


def _replace_days(rows: DataFrame, path: str) -> None:
    """Writes each day of ``rows`` to its own folder of ``path``, in place of what it held."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(path)


def start_replay_backtest(day_stream: DataFrame, history_dir: str, log_dir: str, checkpoint_dir: str,
                          settings: models.BoostSettings = models.HISTGB_BACKTEST) -> StreamingQuery:
    """Scores each arriving day with a model of all earlier days, logs it, then adds it to history.

    ``history_dir`` holds panel rows partitioned by ``dt``.  A micro-batch
    may carry several days.  Features come from history rows before the
    batch's first day plus the batch's rows (features never look ahead); the
    model for day d is fitted on trainable rows before d, which include the
    batch's earlier days, and scores d's trainable rows.  The models of one batch
    are fitted in one job.  The log row goes to ``log_dir/dt=d`` and d's
    rows to ``history_dir/dt=d``, both replaced whole on a replay.
    """
    spark = day_stream.sparkSession

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        days = sorted(r["dt"] for r in batch.select("dt").distinct().collect())
        if not days:
            return
        earlier = spark.read.schema(sales_table.ingest.PANEL_SCHEMA).parquet(history_dir).filter(
            F.col("dt") < F.lit(days[0])
        ).select(*PANEL_COLUMNS)
        rows = features.feature_matrix(features.feature_table(earlier.unionByName(batch))).persist()

        scored = backtest.score_days(rows, days, settings)
        _replace_days(scored.coalesce(1), log_dir)
        rows.unpersist()
        _replace_days(batch.hint("rebalance", "dt"), history_dir)
        batch.unpersist()

    return _start(day_stream, step, checkpoint_dir, "replay_backtest")


def read_backtest_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The replayed backtest log with cumulative error (dt, y_true, y_pred, rmse_to_date, mape_to_date)."""
    stored = spark.read.schema("y_true double, y_pred double, dt date").parquet(log_dir)
    return evaluate.cumulative_metrics(stored, by=()).select(*backtest.LOG_COLUMNS)
