"""The clean sales table as a log of merged batches.

Each landed batch is validated, reduced to one current record per store,
product and day, and written under ``batch_id=<id>/dt=<day>/`` of the table
folder; its invalid-day rows go to the quarantine folder under the same batch
id.  Reading the table reduces all batches with the same rule (latest
``ingested_at`` wins), which is associative, commutative and idempotent: a
batch replayed after a restart rewrites its own folder with the same rows,
and batches may be merged in any order.  Filters on ``dt`` prune day folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.operators import ingest
from tillcast.schema import PANEL_COLUMNS

BATCH_COL = "batch_id"
STORED_SCHEMA = T.StructType(list(ingest.PANEL_SCHEMA.fields) + [T.StructField(BATCH_COL, T.StringType())])


def batch_name(batch_id: int) -> str:
    """A micro-batch's id as text, zero-padded so that names sort like the ids."""
    return f"{int(batch_id):012d}"


def write_batch(raw: DataFrame, table_dir: str, quarantine_dir: str, batch_id: str) -> DataFrame:
    """Merges one batch of raw records into the table; returns the batch's current records."""
    batch_id = str(batch_id)
    ingest.quarantine(raw).write.mode("overwrite").parquet(f"{quarantine_dir}/{BATCH_COL}={batch_id}")
    folder = f"{table_dir}/{BATCH_COL}={batch_id}"
    ingest.clean_panel(raw).write.mode("overwrite").partitionBy("dt").parquet(folder)
    return raw.sparkSession.read.schema(ingest.PANEL_SCHEMA).parquet(folder)


def read_current(spark: SparkSession, table_dir: str, days=None) -> DataFrame:
    """The current record per store, product and day over every merged batch.

    ``days`` (dates) restricts the read to those day folders.
    """
    stored = spark.read.schema(STORED_SCHEMA).option("basePath", table_dir).parquet(table_dir)
    if days is not None:
        stored = stored.filter(F.col("dt").isin(list(days)))
    return ingest.current_records(stored.select(*PANEL_COLUMNS))
