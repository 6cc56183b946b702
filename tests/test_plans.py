"""What the queries read, shuffle and gather, by their plans."""

import re
import uuid
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from tillcast.operators import features as operators, profile
from tillcast.plans import eda, features, ingest
from tillcast.plans.common import clean_panel


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query, unread", [
    (eda.numeric_summary, {"hours_sale", "hours_stock_status"}),
    (features.drop_incomplete_lags, {"hours_sale", "discount", "city_id"}),
    (features.holdout_split, {"hours_sale", "discount", "city_id"}),
])
def test_scans_read_only_what_is_needed(spark, query, unread):
    read = re.findall(r"ReadSchema: struct<(.*?)>\s*$|ReadSchema: struct<(.*)", plan(query(spark, data_dir("sf0.001"))), re.M)
    columns = {c.split(":")[0] for found in read for c in "".join(found).split(",")}
    assert "store_id" in columns and not columns & unread


def test_features_of_a_series_table_need_no_shuffle(spark):
    panel = clean_panel(spark, data_dir("sf0.001"))
    name = f"panel_{uuid.uuid4().hex[:8]}"
    ingest.write_series_table(panel, name, buckets=4)
    found = operators.feature_table(spark.table(name))
    assert "Exchange" not in plan(found)
    expected = operators.feature_table(panel)
    assert found.count() == expected.count() and found.exceptAll(expected.select(*found.columns)).isEmpty()


def test_sketches_answer_any_range_of_days(spark):
    panel = clean_panel(spark, data_dir("sf0.01"), ("discount", "avg_temperature")).persist()
    columns = ("sale_amount", "avg_temperature", "discount")
    sketches = profile.day_sketches(panel, columns).persist()
    for first, last in (("2025-01-10", "2025-01-10"), ("2025-01-20", "2025-03-15"), (None, None)):
        days = panel.filter(F.col("dt").between(first or "2000-01-01", last or "2100-01-01"))
        for row in profile.quartiles_between(sketches, first, last).collect():
            values = days.filter(F.col(row["column_name"]).isNotNull()).select(row["column_name"])
            values = sorted(r[0] for r in values.collect())
            assert row["count"] == len(values)
            for q in (25, 50, 75):
                # The rank of a value that occurs often is a range.
                low, high = (cut(values, row[f"p{q}"]) / len(values) for cut in (bisect_left, bisect_right))
                assert low - 0.01 <= q / 100 <= high + 0.01
