"""Hand-worked cases for the semantics that are easy to get wrong."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from rows import BASE_TIME, frame, raw, series
from tillcast.operators import daily, evaluate, features, ingest

D = dt.date


def clean(spark, rows):
    return ingest.clean_panel(frame(spark, rows))


def one(df):
    got = df.collect()
    assert len(got) == 1
    return got[0]


def test_calendar_of_a_sunday(spark):
    panel = clean(spark, [raw(day="2025-03-02")])
    r = one(features.with_calendar(panel).select("dayofweek", "is_weekend", "month"))
    assert (r.dayofweek, r.is_weekend, r.month) == (6, 1, 3)


@pytest.mark.parametrize(
    "hours,expected",
    [
        ([1.0, float("nan"), 3.0], (3, 4.0, 2.0, 3.0)),
        ([float("nan"), float("nan")], (2, 0.0, None, None)),
        ([], (0, 0.0, None, None)),
        (None, (None, None, None, None)),
    ],
)
def test_hourly_statistics_skip_missing_hours(spark, hours, expected):
    panel = clean(spark, [raw(hours_sale=hours)])
    r = one(features.with_hourly_stats(panel).select(
        "hours_sale_len", "hours_sale_sum", "hours_sale_mean", "hours_sale_max"))
    assert tuple(r) == expected


@pytest.mark.parametrize("status,expected", [([1, 0, None, 2], 0.5), ([], None), (None, None)])
def test_instock_fraction_counts_null_hours_in_the_denominator(spark, status, expected):
    panel = clean(spark, [raw(hours_stock_status=status)])
    assert one(features.with_instock_fraction(panel).select("instock_frac"))[0] == expected


def gappy(spark):
    # Sales 1..9 on every second day.
    return features.feature_table(clean(spark, series(1, 1, [float(s) for s in range(1, 10)], step=2)))


def test_lags_and_windows_count_rows_not_days(spark):
    feats = gappy(spark)
    last = feats.orderBy(F.col("dt").desc()).first()
    assert (last.lag_1, last.lag_7, last.roll_7_mean, last.roll_30_mean) == (8.0, 2.0, 6.0, 5.0)
    assert features.trainable(feats).count() == 2


def test_holdout_has_31_valid_dates_on_90_days(spark):
    rows = features.feature_matrix(features.feature_table(clean(spark, series(1, 1, [1.0] * 97))))
    split = features.with_holdout_split(rows)
    got = {r.split: r.n for r in split.groupBy("split").agg(F.countDistinct("dt").alias("n")).collect()}
    assert got == {"train": 59, "valid": 31}


def totals(spark, values):
    return spark.createDataFrame(
        [(D(2025, 1, 1) + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)], "dt date, actual double"
    )


def test_missing_day_is_absent_from_totals_but_filled_in_the_calendar(spark):
    panel = clean(spark, [raw(day="2025-01-06", sale=2.0), raw(day="2025-01-08", sale=3.0)])
    assert daily.daily_totals(panel).count() == 2
    cal = daily.daily_resample(panel).orderBy("ds").collect()
    assert len(cal) == 3
    assert cal[1].y == 0.0 and cal[1].discount is None and cal[1].avg_wind_level is None


def test_running_error(spark):
    log = spark.createDataFrame(
        [("m", D(2025, 1, 1), 10.0, 13.0), ("m", D(2025, 1, 2), 20.0, 16.0)],
        "model string, dt date, y_true double, y_pred double",
    )
    got = evaluate.cumulative_metrics(log).orderBy("dt").collect()
    assert got[0].rmse_to_date == pytest.approx(3.0) and got[1].rmse_to_date == pytest.approx(math.sqrt(12.5))
    assert got[0].mape_to_date == pytest.approx(0.3) and got[1].mape_to_date == pytest.approx(0.25)


def test_current_record_rules(spark):
    later = BASE_TIME + dt.timedelta(days=2)
    rows = [
        raw(1, 1, "2025-01-06", 1.0),
        raw(1, 1, "2025-01-06", 1.0),  # exact re-delivery
        raw(1, 1, " 2025-01-06 00:00:00 ", 5.0, ingested=later),  # later correction, padded text
        raw(1, 2, "2025-01-06", None, ingested=later),
        raw(1, 2, "2025-01-06", 3.0, ingested=later),  # same time: larger sale wins, NULL last
        raw(1, 3, "2025-01-06", float("nan"), ingested=later),
        raw(1, 3, "2025-01-06", 2.0, ingested=later),  # NaN counts as NULL
    ]
    got = {r.product_id: (r.sale_amount, r.dt) for r in clean(spark, rows).collect()}
    assert got == {1: (5.0, D(2025, 1, 6)), 2: (3.0, D(2025, 1, 6)), 3: (2.0, D(2025, 1, 6))}


def test_unreadable_days_are_quarantined_with_a_reason(spark):
    bad = [None, "", "   ", "n/a", "2025-02-30", "06/01/2025", "2025-1-6", "2025-01-06T00:00:00"]
    rows = [raw(1, i, d) for i, d in enumerate(bad)] + [raw(1, 99, "2025-01-06")]
    df = frame(spark, rows)
    q = {r.product_id: r.reason for r in ingest.quarantine(df).collect()}
    assert q == {0: "missing_dt", 1: "missing_dt", 2: "missing_dt", **{i: "bad_dt" for i in range(3, 8)}}
    assert [r.product_id for r in ingest.clean_panel(df).collect()] == [99]
    assert ingest.normalize_panel(df).count() == len(rows)


def test_older_copy_changes_nothing(spark):
    rows = [raw(1, 1, "2025-01-06", 4.0, ingested=BASE_TIME + dt.timedelta(days=1))]
    once = clean(spark, rows).collect()
    again = clean(spark, rows + [raw(1, 1, "2025-01-06", 9.0)]).collect()
    assert once == again
