"""Ingestion: validate raw sales records, quarantine bad days, keep current records.

A raw record is valid when its ``dt`` text is a readable calendar day.  Valid
records are normalised (``dt`` parsed, NaN turned into NULL) and reduced to one
current record per store, product and day: the latest ``ingested_at`` wins,
then the larger ``sale_amount`` (NULL last).  Re-deliveries are exact copies
and collapse to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.functions.arrays import nan_to_null, nan_to_null_array
from tillcast.functions.dates import parse_day, quarantine_reason
from tillcast.schema import KEY, PANEL_COLUMNS, RAW_SALES_SCHEMA, SERIES_KEY, check_schema

PARSED_DAY = "_day"

#: Records that one task reduces, about: sorted, with their hourly arrays, they take a few hundred MB.
PARTITION_RECORDS = 300_000

# Clean panel schema: the raw record with ``dt`` as a date, in panel column order.
PANEL_SCHEMA = T.StructType(
    [
        T.StructField(name, T.DateType() if name == "dt" else RAW_SALES_SCHEMA[name].dataType)
        for name in PANEL_COLUMNS
    ]
)


def _normalised_columns(columns=PANEL_COLUMNS, arrays: bool = True) -> list[Column]:
    cols = []
    for name in PANEL_COLUMNS:
        if name not in columns:
            continue
        field = RAW_SALES_SCHEMA[name]
        if name == "dt":
            cols.append(F.col(PARSED_DAY).alias("dt"))
        elif isinstance(field.dataType, T.DoubleType):
            cols.append(nan_to_null(F.col(name)).alias(name))
        elif name == "hours_sale" and arrays:
            cols.append(nan_to_null_array(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return cols


def _needed(columns) -> tuple[str, ...]:
    """The requested panel columns plus the key and the columns that pick the current record."""
    if columns is None:
        return PANEL_COLUMNS
    wanted = set(columns) | set(KEY) | {"ingested_at", "sale_amount"}
    return tuple(c for c in PANEL_COLUMNS if c in wanted)


def normalize_panel(raw: DataFrame) -> DataFrame:
    """Every raw record with ``dt`` parsed (NULL when unreadable) and NaN as NULL.

    Keeps all rows, repeats included.
    """
    check_schema(raw, RAW_SALES_SCHEMA, "store_sales_daily")
    return raw.withColumn(PARSED_DAY, parse_day(F.col("dt"))).select(*_normalised_columns())


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw records whose day cannot be read, unchanged, with a ``reason`` column."""
    check_schema(raw, RAW_SALES_SCHEMA, "store_sales_daily")
    return raw.filter(parse_day(F.col("dt")).isNull()).select(
        *[F.col(c) for c in PANEL_COLUMNS], quarantine_reason(F.col("dt")).alias("reason")
    )


def valid_records(raw: DataFrame, columns=None, arrays: bool = True) -> DataFrame:
    """Normalised records whose day is readable (before reduction to one per key).

    ``columns`` limits the output to the panel columns a caller needs (the key,
    ``ingested_at`` and ``sale_amount`` always come along), so the scan reads
    only those.  With ``arrays=False`` NaN elements of ``hours_sale`` are left
    for the caller to rewrite.
    """
    check_schema(raw, RAW_SALES_SCHEMA, "store_sales_daily")
    parsed = raw.withColumn(PARSED_DAY, parse_day(F.col("dt")))
    return parsed.filter(F.col(PARSED_DAY).isNotNull()).select(*_normalised_columns(_needed(columns), arrays))


def _dealt_out(records: DataFrame, by, count: int) -> DataFrame:
    """``count`` records, or fewer, dealt out by the columns ``by``.

    There are more partitions than the session's setting if these would hold
    over ``PARTITION_RECORDS`` each, so that a task's memory does not grow with
    the table.
    """
    wanted = -(-count // PARTITION_RECORDS)
    if wanted <= int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return records.repartition(*by)
    return records.repartition(wanted, *by)


def current_records(records: DataFrame, dealt_by=KEY, count: int | None = None) -> DataFrame:
    """One record per (store_id, product_id, dt): the current one.

    Order of preference: latest ``ingested_at``, then larger ``sale_amount``
    with NULL last, then the remaining columns (so the choice never depends on
    row order; records tied on the first two are copies).  An aggregation of
    ``max(struct)``, for which Spark sorts by key.

    Records are dealt out by ``dealt_by``, key columns, before they are sorted.
    So a sort holds one shuffle partition, and not all records of an input
    split, which take many times the split's size once they are decoded.  The
    number of partitions follows ``count``, a bound on the number of records;
    without it they are counted.
    """
    present = [c for c in PANEL_COLUMNS if c in records.columns]
    rest = [c for c in present if c not in KEY and c not in ("ingested_at", "sale_amount")]
    ranked = F.struct(
        F.col("ingested_at").alias("ingested_at"),
        F.col("sale_amount").alias("sale_amount"),
        *[F.col(c).alias(c) for c in rest],
    )
    dealt = _dealt_out(records, dealt_by, records.count() if count is None else count)
    reduced = dealt.groupBy(*KEY).agg(F.max(ranked).alias("_rec"))
    return reduced.select(*[F.col(c) if c in KEY else F.col(f"_rec.{c}").alias(c) for c in present])


def clean_panel(raw: DataFrame, columns=None, by_series: bool = False) -> DataFrame:
    """The clean panel: valid records reduced to the current one per key.

    With ``columns``, only those panel columns (plus the key, ``ingested_at``
    and ``sale_amount``) are read and returned.  NaN elements of the hourly
    array are rewritten after the reduction, on the shuffled (parallel)
    partitions; they cannot change which record wins, since records tied on
    ``ingested_at`` and ``sale_amount`` are copies.

    With ``by_series``, records are dealt out by store and product for the
    reduction, so that windows over a series need no further shuffle or sort.
    """
    records = valid_records(raw, columns, arrays=False)
    # Files know how many rows they have, so the raw records are counted without reading them.
    reduced = current_records(records, SERIES_KEY if by_series else KEY, raw.count())
    if "hours_sale" in reduced.columns:
        reduced = reduced.withColumn("hours_sale", nan_to_null_array(F.col("hours_sale")))
    return reduced


def merge_current(stored: DataFrame, batch_records: DataFrame) -> DataFrame:
    """Stored clean rows merged with newly landed valid records, by the same rule.

    Because the rule is a maximum, merging is associative, commutative and
    idempotent: batches may arrive in any order or twice.
    """
    return current_records(stored.select(*PANEL_COLUMNS).unionByName(batch_records.select(*PANEL_COLUMNS)))
