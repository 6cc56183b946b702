"""Parquet snapshots of the panel: listing, picking the newest, writing a sample."""

from __future__ import annotations

import re
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_PATTERN = "data/interim/train_sample_*.parquet"


class NoSnapshotError(FileNotFoundError):
    """No stored file matches the snapshot pattern."""


def glob_to_regex(pattern: str) -> str:
    """Whole-path regex of a glob where ``*`` is any run of characters without '/'."""
    parts = [re.escape(p) for p in pattern.split("*")]
    return "^" + "[^/]*".join(parts) + "$"


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """A listing of the files below ``root``: (path, modified_at, size_bytes, n_rows).

    Uses the binary-file source with only its metadata columns selected, so no
    file content is read.  ``path`` is relative to ``root``; ``n_rows`` is the
    number in the file name after its last underscore, NULL if there is none.
    """
    base = urlparse(root).path.rstrip("/") + "/"
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "modificationTime", "length")
    )
    rel = F.regexp_replace(F.col("path"), "^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/]*)?" + re.escape(base), "")
    return listing.select(
        rel.alias("path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        F.regexp_extract(rel, r"_([0-9]+)\.[^/]*$", 1).try_cast("bigint").alias("n_rows"),
    )


def latest_snapshot(files: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """The newest file matching ``pattern`` (ties: greatest path); fails when none matches.

    ``files`` is a listing with path, modified_at and n_rows.  The match is
    case-sensitive against the whole path.
    """
    matching = files.filter(F.col("path").rlike(glob_to_regex(pattern)))
    newest = matching.orderBy(F.col("modified_at").desc(), F.col("path").desc()).limit(1)
    newest = newest.select("path", "modified_at", "n_rows")
    if newest.isEmpty():
        raise NoSnapshotError(f"no snapshot matches {pattern}")
    return newest


def list_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`list_files`, but a Parquet table stored as a folder of files is one entry.

    It counts as modified when its newest file was.
    """
    files = list_files(spark, root).withColumn("path", F.regexp_replace("path", r"\.parquet/.*$", ".parquet"))
    return files.groupBy("path").agg(
        F.max("modified_at").alias("modified_at"),
        F.sum("size_bytes").alias("size_bytes"),
        F.regexp_extract("path", r"_([0-9]+)\.[^/]*$", 1).try_cast("bigint").alias("n_rows"),
    )


def read_latest_snapshot(spark: SparkSession, root: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """All rows of the newest snapshot below ``root`` that matches ``pattern``; fails when none does."""
    newest = latest_snapshot(list_snapshots(spark, root), pattern).first()
    return spark.read.parquet(f"{root.rstrip('/')}/{newest['path']}")


def snapshot_path(root: str, n_rows: int) -> str:
    return f"{root.rstrip('/')}/train_sample_{n_rows}.parquet"


def write_snapshot(sample: DataFrame, root: str) -> str:
    """Writes ``sample`` as the snapshot ``train_sample_<rows>.parquet`` under ``root``.

    An existing snapshot of the same name is replaced.  Returns its path.
    Rows are counted before they are written, and not kept in memory between:
    decoded, they take many times the room of the files that they come from.
    """
    path = snapshot_path(root, sample.count())
    sample.write.mode("overwrite").parquet(path)
    return path
