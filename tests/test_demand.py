"""Demand and discount jobs against plain Python over the small dirty tables, and worked examples."""

import math
from collections import defaultdict
from datetime import date, timedelta

import pytest

from oracle import data_dir
from rows import frame, raw
from tillcast.operators import demand, ingest
from tillcast.plans import demand as jobs
from tillcast.plans.common import clean_panel


def test_missed_sales_of_two_days(spark):
    days = [raw(1, 1, "2025-01-06", 6.0, hours_sale=[2.0, 4.0], hours_stock_status=[1, 1]),
            raw(1, 1, "2025-01-07", 3.0, hours_sale=[3.0, 0.0], hours_stock_status=[1, 0])]
    got = {str(r["dt"]): r for r in demand.uncensored_demand(ingest.clean_panel(frame(spark, days))).collect()}
    assert [(r["oos_hours"], r["lost_sales"], r["demand"]) for _, r in sorted(got.items())] == [(0, 0.0, 6.0), (1, 4.0, 7.0)]


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hours_of_unequal_or_missing_arrays(spark):
    days = [raw(1, None, "2025-01-06", 6.0, hours_sale=[2.0, 4.0, 8.0], hours_stock_status=[1, 1]),
            raw(1, None, "2025-01-07", 3.0, hours_sale=[1.0], hours_stock_status=[0, 0, 0]),
            raw(1, None, "2025-01-08", 5.0, hours_sale=None), raw(1, 2, "2025-01-06", None, hours_sale=None, hours_stock_status=None)]
    got = demand.uncensored_demand(ingest.clean_panel(frame(spark, days))).orderBy("product_id", "dt").collect()
    assert [(r["oos_hours"], r["lost_sales"], r["demand"]) for r in got] == [(0, 0.0, 6.0), (1, 1.0, 4.0), (0, 0.0, 5.0), (0, 0.0, None)]


def test_hours_are_not_sorted_by_series(spark):
    panel = ingest.clean_panel(frame(spark, [raw(1, 1), raw(1, 2)]), by_series=True)
    plan = executed_plan(demand.uncensored_demand(panel))
    assert plan.count("Exchange") == 1 and "Window" not in plan


def test_a_panel_dealt_out_by_key_is_shuffled_once_more(spark):
    plan = executed_plan(demand.uncensored_demand(ingest.clean_panel(frame(spark, [raw(1, 1), raw(1, 2)]))))
    assert plan.count("Exchange") == 2


def test_demand_equals_plain_python(spark):
    panel = clean_panel(spark, data_dir("odd")).collect()
    seen = defaultdict(list)
    for r in panel:
        for h, (sale, status) in enumerate(zip(r["hours_sale"] or [], r["hours_stock_status"] or [])):
            if sale is not None and status is not None and status > 0:
                seen[r["store_id"], r["product_id"], h].append(sale)
    got = {(r["store_id"], r["product_id"], r["dt"]): r for r in jobs.uncensored_demand(spark, data_dir("odd")).collect()}
    assert len(got) == len(panel)
    for r in panel:
        lost, hours = 0.0, 0
        for h, (sale, status) in enumerate(zip(r["hours_sale"] or [], r["hours_stock_status"] or [])):
            if sale is not None and status is not None and status <= 0:
                usual = seen.get((r["store_id"], r["product_id"], h))
                hours, lost = hours + 1, lost + (max(0.0, sum(usual) / len(usual) - sale) if usual else 0.0)
        mine = got[r["store_id"], r["product_id"], r["dt"]]
        assert mine["oos_hours"] == hours and mine["lost_sales"] == pytest.approx(lost, abs=1e-9)
        assert (mine["demand"] is None) == (r["sale_amount"] is None)


def test_elasticity_equals_plain_python(spark):
    kinds = {r["product_id"]: r["first_category_id"] for r in
             spark.read.parquet(f"{data_dir('odd')}/products.parquet").collect()}
    series = defaultdict(list)
    for r in clean_panel(spark, data_dir("odd")).collect():
        if (r["sale_amount"] or 0) > 0 and (r["discount"] or 0) > 0 and r["product_id"] in kinds:
            series[r["store_id"], r["product_id"]].append((math.log(r["discount"]), math.log(r["sale_amount"])))
    sums = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for (_, product), rows in series.items():
        mx, my = (sum(r[i] for r in rows) / len(rows) for i in (0, 1))
        total = sums[kinds[product]]
        total[0] += len(rows)
        total[1] += len({x for x, _ in rows}) > 1
        total[2] += sum((x - mx) * (y - my) for x, y in rows)
        total[3] += sum((x - mx) ** 2 for x, _ in rows)
    got = {r["first_category_id"]: r for r in jobs.discount_elasticity(spark, data_dir("odd")).collect()}
    assert set(got) == set(sums)
    for kind, (n, changing, xy, xx) in sums.items():
        assert (got[kind]["n_rows"], got[kind]["n_series"]) == (n, changing)
        assert got[kind]["elasticity"] == (pytest.approx(xy / xx, rel=1e-6) if changing else None)


def test_forecasts_use_only_the_past_and_cover_short_series(spark):
    rows = [raw(1, p, f"2025-01-{d:02}", float(p + d % 7)) for p in (1, 2) for d in range(6, 31)]
    rows += [raw(1, 3, "2025-01-20", 2.0), raw(1, 4, "2025-01-20", None), raw(1, 5, "2025-01-29", 9.0)]
    panel, origin = ingest.clean_panel(frame(spark, rows)), date(2025, 1, 24)
    got = demand.demand_forecast(panel, origin).collect()
    assert sorted((r["product_id"], r["days_ahead"]) for r in got) == [(p, k) for p in (1, 2, 3, 4) for k in range(1, 15)]
    assert all(r["pred"] >= 0 and r["dt"] == origin + timedelta(days=r["days_ahead"]) for r in got)
    assert set(got) == set(demand.demand_forecast(panel.filter("dt <= '2025-01-24'"), origin).collect())
    assert demand.demand_forecast(panel.filter("product_id = 4"), origin).collect() == []


def test_forecasts_beat_the_newest_day_and_the_mean(spark):
    tables = data_dir("sf0.001")
    got = jobs.demand_forecast(spark, tables).toPandas()
    panel = jobs.uncensored_demand(spark, tables).toPandas()
    origin = min(got["origin"])
    past = panel[panel["dt"] <= origin].dropna(subset="sale_amount").sort_values("dt").groupby(["store_id", "product_id"])
    known = past.agg(newest=("demand", "last"), mean=("sale_amount", lambda sales: sales.tail(30).mean())).reset_index()
    sold = panel[(panel["oos_hours"] == 0) & panel["sale_amount"].notna()]
    rows = got[got["origin"] == origin].merge(known).merge(sold, on=["store_id", "product_id", "dt"])
    error = {c: rows[c] - rows["sale_amount"] for c in ("pred", "newest", "mean")}
    assert (error["pred"] ** 2).mean() < (error["newest"] ** 2).mean()
    assert abs(error["pred"].mean()) < abs(error["mean"].mean())
