"""Daily totals and the gap-free daily calendar of the additive model."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.schema import KEY, REGRESSORS


def daily_totals(panel: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Total sales per day present (and per ``keys``); 0 when all sales are NULL."""
    return panel.groupBy(*keys, "dt").agg(
        F.coalesce(F.sum("sale_amount"), F.lit(0.0)).alias("actual")
    )


def daily_resample(panel: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per calendar day from the first to the last day (per ``keys``).

    ``y`` sums the day's sales (0 without rows); each regressor is the mean of
    its non-NULL values that day, NULL on days without any.  The calendar comes
    from ``sequence(min, max)`` per key: one row per day, never per record.
    """
    per_day = panel.groupBy(*keys, F.col("dt").alias("ds")).agg(
        F.coalesce(F.sum("sale_amount"), F.lit(0.0)).alias("y"),
        *[F.avg(F.col(c).cast("double")).alias(c) for c in REGRESSORS],
    )
    span = per_day.groupBy(*keys).agg(F.min("ds").alias("_lo"), F.max("ds").alias("_hi"))
    calendar = span.select(
        *keys, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("ds")
    )
    out = calendar.join(per_day, [*keys, "ds"], "left")
    return out.select(
        *keys, "ds", F.coalesce("y", F.lit(0.0)).alias("y"), *[F.col(c) for c in REGRESSORS]
    )


def trailing_days(daily: DataFrame, days: int = 30, date_col: str = "dt") -> DataFrame:
    """Rows with ``date_col`` >= max(date_col) - ``days``: the cutoff day counts."""
    bound = daily.agg(F.date_sub(F.max(date_col), days).alias("_cut"))
    return (
        daily.crossJoin(F.broadcast(bound))
        .filter(F.col(date_col) >= F.col("_cut"))
        .drop("_cut")
    )


def date_range_filter(df: DataFrame, start, end, date_col: str = "dt") -> DataFrame:
    """Rows whose day lies in [start, end], both ends included; none when start > end."""
    lo = F.lit(_as_date(start))
    hi = F.lit(_as_date(end))
    return df.filter(F.col(date_col).between(lo, hi))


def panel_in_range(panel: DataFrame, start, end) -> DataFrame:
    """Key and sales of the panel rows in a date range."""
    return date_range_filter(panel, start, end).select(*KEY, "sale_amount")


def _as_date(v):
    if isinstance(v, _dt.date):
        return v
    return _dt.date.fromisoformat(str(v))
