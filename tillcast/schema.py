"""Declared schemas and column lists shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# Series key and row key of the clean panel.
SERIES_KEY = ("store_id", "product_id")
KEY = ("store_id", "product_id", "dt")

# The raw sales record as delivered by store systems.
RAW_SALES_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("city_id", T.LongType()),
        T.StructField("management_group_id", T.LongType()),
        T.StructField("first_category_id", T.LongType()),
        T.StructField("second_category_id", T.LongType()),
        T.StructField("third_category_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("dt", T.StringType()),
        T.StructField("sale_amount", T.DoubleType()),
        T.StructField("hours_sale", T.ArrayType(T.DoubleType())),
        T.StructField("stock_hour6_22_cnt", T.IntegerType()),
        T.StructField("hours_stock_status", T.ArrayType(T.IntegerType())),
        T.StructField("discount", T.DoubleType()),
        T.StructField("holiday_flag", T.IntegerType()),
        T.StructField("activity_flag", T.IntegerType()),
        T.StructField("precpt", T.DoubleType()),
        T.StructField("avg_temperature", T.DoubleType()),
        T.StructField("avg_humidity", T.DoubleType()),
        T.StructField("avg_wind_level", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# Column order of the clean panel: key first, then the record as delivered.
PANEL_COLUMNS = (
    "store_id",
    "product_id",
    "dt",
    "city_id",
    "management_group_id",
    "first_category_id",
    "second_category_id",
    "third_category_id",
    "sale_amount",
    "hours_sale",
    "stock_hour6_22_cnt",
    "hours_stock_status",
    "discount",
    "holiday_flag",
    "activity_flag",
    "precpt",
    "avg_temperature",
    "avg_humidity",
    "avg_wind_level",
    "ingested_at",
)

# Numeric panel columns described by the numeric summary, in report order.
NUMERIC_COLUMNS = (
    "store_id",
    "product_id",
    "city_id",
    "management_group_id",
    "first_category_id",
    "second_category_id",
    "third_category_id",
    "sale_amount",
    "stock_hour6_22_cnt",
    "discount",
    "holiday_flag",
    "activity_flag",
    "precpt",
    "avg_temperature",
    "avg_humidity",
    "avg_wind_level",
)

# The seven daily regressors of the additive model.
REGRESSORS = (
    "discount",
    "holiday_flag",
    "activity_flag",
    "precpt",
    "avg_temperature",
    "avg_humidity",
    "avg_wind_level",
)

# The ten covariates frozen over a recursive forecast.
COVARIATES = REGRESSORS + ("instock_frac", "hours_sale_mean", "hours_sale_max")

# The four lag and rolling features a trainable row must have.
LAG_FEATURES = ("lag_1", "lag_7", "roll_7_mean", "roll_30_mean")

# The 17 model features in the fixed order every model is trained and stored with.
FEATURES = (
    "dayofweek",
    "is_weekend",
    "month",
    "lag_1",
    "lag_7",
    "roll_7_mean",
    "roll_30_mean",
    "discount",
    "holiday_flag",
    "activity_flag",
    "precpt",
    "avg_temperature",
    "avg_humidity",
    "avg_wind_level",
    "instock_frac",
    "hours_sale_mean",
    "hours_sale_max",
)

# Latest-forecast schema of issued submissions.
SUBMISSIONS_SCHEMA = T.StructType(
    [
        T.StructField("submission_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("target_dt", T.DateType()),
        T.StructField("horizon_days", T.IntegerType()),
        T.StructField("pred", T.DoubleType()),
        T.StructField("issued_at", T.TimestampType()),
    ]
)


class SchemaError(ValueError):
    """Raised when an input table lacks a declared column or has the wrong type."""


def check_schema(df, declared: T.StructType, table: str) -> None:
    """Fail early when ``df`` misses a declared column or carries another type.

    Extra columns are allowed and pass through; only the declared ones are checked.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif not _same_type(actual[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaError(f"{table}: " + "; ".join(problems))


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return _same_type(a.elementType, b.elementType)
    return type(a) is type(b)
