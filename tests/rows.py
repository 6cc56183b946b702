"""Builders of small raw sales tables for tests.

All records here are made up for the tests.
"""

import datetime as dt

from tillcast.schema import PANEL_COLUMNS, RAW_SALES_SCHEMA

BASE_TIME = dt.datetime(2025, 4, 10, 8, 0, 0)
DAY0 = dt.date(2025, 1, 6)


def raw(store=1, product=1, day="2025-01-06", sale=1.0, ingested=BASE_TIME, **cols):
    """One raw record with neutral defaults; ``cols`` overrides any other column."""
    row = {
        "store_id": store,
        "city_id": 10,
        "management_group_id": 100,
        "first_category_id": 7,
        "second_category_id": 70,
        "third_category_id": 700,
        "product_id": product,
        "dt": day,
        "sale_amount": sale,
        "hours_sale": [sale] if sale is not None else None,
        "stock_hour6_22_cnt": 0,
        "hours_stock_status": [1],
        "discount": 1.0,
        "holiday_flag": 0,
        "activity_flag": 0,
        "precpt": 0.0,
        "avg_temperature": 10.0,
        "avg_humidity": 50.0,
        "avg_wind_level": 1.0,
        "ingested_at": ingested,
    }
    row.update(cols)
    return row


def frame(spark, rows):
    names = [f.name for f in RAW_SALES_SCHEMA.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], RAW_SALES_SCHEMA)


def series(store, product, sales, start=DAY0, step=1, **cols):
    """Raw records of one series: ``sales`` on every ``step``-th day from ``start``."""
    return [
        raw(store, product, (start + dt.timedelta(days=i * step)).isoformat(), s, **cols)
        for i, s in enumerate(sales)
    ]


def panel_columns():
    return list(PANEL_COLUMNS)
