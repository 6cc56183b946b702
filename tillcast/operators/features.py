"""Model features of the clean panel.

A series is all rows of one (store_id, product_id) ordered by ``dt``.  Lags and
rolling windows count rows, not days: gaps are not filled.  All lag and rolling
features share one window specification, so the plan holds a single shuffle by
series key, one sort and one Window operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import arrays, dates
from tillcast.schema import FEATURES, KEY, LAG_FEATURES, SERIES_KEY

TARGET = "sale_amount"


def series_window(keys=SERIES_KEY, order="dt"):
    return Window.partitionBy(*keys).orderBy(order)


def with_calendar(df: DataFrame, date_col: str = "dt") -> DataFrame:
    """Adds ``dayofweek`` (Monday 0), ``is_weekend`` (0/1) and ``month``."""
    d = F.col(date_col)
    return df.withColumns(
        {
            "dayofweek": dates.day_of_week(d),
            "is_weekend": dates.is_weekend(d),
            "month": dates.month(d),
        }
    )


def with_hourly_stats(df: DataFrame, col: str = "hours_sale") -> DataFrame:
    """Adds length, and NULL-skipping sum, mean and maximum of the hourly sales."""
    c = F.col(col)
    return df.withColumns(
        {
            "hours_sale_len": arrays.hours_len(c),
            "hours_sale_sum": arrays.hours_sum(c),
            "hours_sale_mean": arrays.hours_mean(c),
            "hours_sale_max": arrays.hours_max(c),
        }
    )


def with_instock_fraction(df: DataFrame, col: str = "hours_stock_status", in_stock=lambda x: x > 0) -> DataFrame:
    """Adds ``instock_frac``, the share of hours in stock."""
    return df.withColumn("instock_frac", arrays.instock_fraction(F.col(col), in_stock))


def with_lags(df: DataFrame, target: str = TARGET, lags=(1, 7), keys=SERIES_KEY) -> DataFrame:
    """Adds ``lag_k``: the target k rows earlier in the series."""
    w = series_window(keys)
    return df.withColumns({f"lag_{k}": F.lag(target, k).over(w) for k in lags})


def with_rolling_means(df: DataFrame, target: str = TARGET, sizes=(7, 30), keys=SERIES_KEY) -> DataFrame:
    """Adds ``roll_k_mean``: mean of the non-NULL target over the current row and k - 1 before."""
    w = series_window(keys)
    return df.withColumns(
        {f"roll_{k}_mean": F.avg(target).over(w.rowsBetween(-(k - 1), 0)) for k in sizes}
    )


def feature_table(panel: DataFrame, leak_free: bool = False) -> DataFrame:
    """Every clean panel row with calendar, hourly, stock, lag and rolling features.

    With ``leak_free=True`` the rolling means and hourly statistics are shifted
    back one row, so no feature describes the day being predicted.
    """
    out = with_instock_fraction(with_hourly_stats(with_calendar(panel)))
    out = with_rolling_means(with_lags(out))
    if leak_free:
        w = series_window()
        shifted = ("roll_7_mean", "roll_30_mean", "hours_sale_mean", "hours_sale_max", "instock_frac")
        out = out.withColumns({c: F.lag(c, 1).over(w) for c in shifted})
    return out


def trainable(features: DataFrame) -> DataFrame:
    """Feature rows with a target and all four lag and rolling features."""
    cond = F.col(TARGET).isNotNull()
    for c in LAG_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return features.filter(cond)


def drop_incomplete_lags(features: DataFrame) -> DataFrame:
    """The key, target and four lag features of the trainable rows."""
    return trainable(features).select(*KEY, TARGET, *LAG_FEATURES)


def incomplete_lag_count(features: DataFrame) -> DataFrame:
    """One row: feature rows, and rows missing any lag or rolling feature."""
    missing = F.lit(False)
    for c in LAG_FEATURES:
        missing = missing | F.col(c).isNull()
    return features.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(missing).cast("bigint").alias("incomplete")
    )


def feature_matrix(features: DataFrame, keep_key: bool = True) -> DataFrame:
    """Key, the 17 model features in their fixed order and the target ``y``."""
    key = list(KEY) if keep_key else []
    return trainable(features).select(*key, *FEATURES, F.col(TARGET).alias("y"))


def with_holdout_split(rows: DataFrame, days: int = 30) -> DataFrame:
    """Adds ``cutoff`` = max(dt) - ``days`` and ``split`` ('train' before it, else 'valid').

    The maximum is a one-row aggregate joined back by broadcast, so no single
    partition sees the whole table.
    """
    bound = rows.agg(F.date_sub(F.max("dt"), days).alias("cutoff"))
    return rows.crossJoin(F.broadcast(bound)).withColumn(
        "split", F.when(F.col("dt") < F.col("cutoff"), "train").otherwise("valid")
    )


def holdout_split(rows: DataFrame, days: int = 30) -> DataFrame:
    """Key, split and cutoff of every trainable row."""
    return with_holdout_split(rows, days).select(*KEY, "split", "cutoff")


def point_in_time_features(submissions: DataFrame, records: DataFrame) -> DataFrame:
    """Each issued forecast with the sales features as they were known when it was issued.

    ``records`` are valid sales records before reduction to the current ones.
    Of each day before the target day, the record that was current at
    ``issued_at`` counts; days without sales in it do not.  With fewer than
    seven known sales ``lag_7`` is the newest.  ``y`` is the sale of the target
    day as known today.  Exact repeats of a forecast count once.

    A series' records, a few per calendar day, become one sorted array.  Every
    forecast reads its own past from it, so forecasts are not multiplied by days.
    """
    series = list(SERIES_KEY)
    record = F.struct("dt", "ingested_at", F.col(TARGET).alias("sale"))
    history = records.groupBy(*series).agg(F.sort_array(F.collect_set(record), asc=False).alias("_all"))
    issued = submissions.select("submission_id", *series, "target_dt", "issued_at").distinct()
    rows = issued.join(history, series, "left")

    def current(column: str):
        """The first record of each day, the one landed last; of those landed together, the one with the larger sale."""
        past = F.col(column)
        return F.filter(past, lambda r, i: (i == 0) | (F.get(past, i - 1)["dt"] != r["dt"]))

    rows = rows.withColumn("_past", F.filter("_all", lambda r: (r["dt"] < F.col("target_dt")) & (r["ingested_at"] <= F.col("issued_at"))))
    rows = rows.withColumn("_known", F.filter(current("_past"), lambda r: r["sale"].isNotNull()))
    days = F.coalesce(F.size("_known"), F.lit(0))

    def mean(n: int):
        newest = F.slice("_known", 1, n)
        return F.try_divide(F.aggregate(newest, F.lit(0.0), lambda total, r: total + r["sale"]), F.size(newest))

    newest = F.get("_known", F.lit(0))
    return rows.select(
        "submission_id", *series, "target_dt", "issued_at", F.greatest(days, F.lit(0)).cast("bigint").alias("known_days"),
        newest["dt"].alias("known_to"), newest["sale"].alias("lag_1"),
        F.when(days >= 7, F.get("_known", F.lit(6))["sale"]).otherwise(newest["sale"]).alias("lag_7"),
        mean(7).alias("roll_7_mean"), mean(30).alias("roll_30_mean"),
        F.get(F.filter("_all", lambda r: r["dt"] == F.col("target_dt")), F.lit(0))["sale"].alias("y"))
