"""Bringing the stored clean panel up to date with newly landed records, and the log of landing days.

Only the days that new records touch are written again, each in place of its
old folder.  Merging records twice changes nothing, and the log, which tells
what has been loaded, is written last; so a run that fails is repaired by
running it again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import parse_day
from tillcast.operators import ingest
from tillcast.plans.ingest import PanelStore, ingest_to, read_panel
from tillcast.schema import KEY
from tillcast.session import cut_lineage, run_dir
from tillcast.sources import tables

LOG_SCHEMA = ("landed_on date, n_records bigint, n_rejected bigint, n_inserted bigint, n_corrected bigint, "
              "n_repeated bigint, panel_rows bigint, panel_sales double")


def read_load_log(spark: SparkSession, store: PanelStore) -> DataFrame:
    """One row per landing day that was loaded; none before the first load."""
    columns = [c.split()[0] for c in LOG_SCHEMA.split(", ")]
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{store.panel_path}_log").select(*columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def _replace(rows: DataFrame, key: str, path: str) -> None:
    """Writes the folders of ``path`` that ``rows`` belong to, in place of what they held."""
    writer = rows.hint("rebalance", key).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(key).parquet(path)


def _touched_days(raw: DataFrame) -> list:
    """The readable sales days of raw records: bounded by the calendar."""
    days = raw.select(parse_day(F.col("dt")).alias("dt")).filter("dt is not null").distinct()
    return [r["dt"] for r in days.collect()]


def _quarantine(spark: SparkSession, store: PanelStore, raw: DataFrame) -> None:
    """Adds the records with an unreadable day to the quarantine table, unless it holds them already."""
    rejected = ingest.quarantine(raw)
    landed = rejected.agg(F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last")).first()
    if landed["first"] is not None:
        held = spark.read.schema(rejected.schema).parquet(store.quarantine_path)
        held = held.filter(F.col("ingested_at").between(F.lit(landed["first"]), F.lit(landed["last"])))
        rejected.exceptAll(held.select(*rejected.columns)).write.mode("append").parquet(store.quarantine_path)


def merge_landed(spark: SparkSession, store: PanelStore, raw: DataFrame) -> DataFrame:
    """Merges a batch of raw records into the panel that :func:`ingest_to` wrote; returns the panel, one record per key.

    Batches may come in any order or twice.  If a run fails while days are
    being replaced, :func:`rebuild_days` restores them from the raw records.
    """
    _quarantine(spark, store, raw)
    stored = read_panel(spark, store.panel_path).filter(F.col("dt").isin(_touched_days(raw)))
    # The days are read and replaced, so their new rows are stored elsewhere first.
    _replace(cut_lineage(ingest.merge_current(stored, ingest.valid_records(raw))), "dt", store.panel_path)
    return read_panel(spark, store.panel_path)


def rebuild_days(store: PanelStore, raw: DataFrame, days: list) -> None:
    """Writes the panel's ``days`` anew from all raw records."""
    _replace(ingest.clean_panel(raw.filter(parse_day(F.col("dt")).isin(days))), "dt", store.panel_path)


def landing_log(raw: DataFrame) -> DataFrame:
    """What each landing day of ``raw`` (with ``landed_on``) changed in the panel, and the panel's size after it.

    The last record of a key on a landing day replaces the one the panel had,
    so each key needs only its own earlier landing days.
    """
    day = parse_day(F.col("dt"))
    counts = raw.groupBy("landed_on").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(day.isNull()).alias("n_rejected"))
    sale = F.nanvl("sale_amount", F.lit(None).cast("double"))
    landed = raw.withColumn("dt", day).filter(F.col("dt").isNotNull()).groupBy(*KEY, "landed_on").agg(
        F.coalesce(F.max(F.struct("ingested_at", sale.alias("sale")))["sale"], F.lit(0.0)).alias("sale"))
    history = Window.partitionBy(*KEY).orderBy("landed_on")
    changes = landed.withColumn("_was", F.lag("sale").over(history)).groupBy("landed_on").agg(
        F.count_if(F.col("_was").isNull()).alias("n_inserted"),
        F.count("_was").alias("n_corrected"),
        F.sum(F.col("sale") - F.coalesce("_was", F.lit(0.0))).alias("_sales"))
    out = counts.join(changes, "landed_on", "left").fillna(0)
    so_far = Window.orderBy("landed_on")  # one row per landing day
    return out.select(
        "landed_on", "n_records", "n_rejected", "n_inserted", "n_corrected",
        (F.col("n_records") - F.col("n_rejected") - F.col("n_inserted") - F.col("n_corrected")).alias("n_repeated"),
        F.sum("n_inserted").over(so_far).alias("panel_rows"), F.sum("_sales").over(so_far).alias("panel_sales"))


def load_landing_days(spark: SparkSession, store: PanelStore, raw: DataFrame) -> DataFrame:
    """Loads the complete landing days (UTC) that follow the last loaded one; returns the whole log.

    ``raw`` holds all records landed so far.  The days that new ones touch are
    built from all of their records, so nothing depends on what an earlier,
    failed run left behind.  A repeated load changes nothing.
    """
    last = read_load_log(spark, store).agg(F.max("landed_on")).first()[0]
    raw = raw.withColumn("landed_on", F.to_date(F.to_utc_timestamp("ingested_at", F.current_timezone())))
    new = raw.filter(F.col("landed_on") > F.lit(last)) if last else raw
    if not new.isEmpty():
        _quarantine(spark, store, new)
        rebuild_days(store, raw, _touched_days(new))
        log = landing_log(raw)
        _replace(log.filter(F.col("landed_on") > F.lit(last)) if last else log, "landed_on", f"{store.panel_path}_log")
    return read_load_log(spark, store)


def incremental_panel_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads all landed records into a new panel table; returns what each landing day changed."""
    root = run_dir(spark, "load")
    store = PanelStore(f"{root}/clean_panel", f"{root}/quarantine")
    raw = tables.raw_sales(spark, tables_dir)
    ingest_to(spark, raw.limit(0), store)
    return load_landing_days(spark, store, raw)
