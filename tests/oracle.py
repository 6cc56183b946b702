"""Runs expected-result SQL in DuckDB over a folder of tables and compares it with a Spark result."""

import datetime as dt
import math
import os

import duckdb

TABLES = ("store_sales_daily", "forecast_submissions", "model_registry", "snapshot_files", "stores", "products",
          "categories")


def data_dir(name: str) -> str:
    """A folder of input tables below TEST_DATA_DIR: sf0.001, sf0.01, sf0.1 or odd."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, round(v, 6))
        if isinstance(v, (int,)):
            return (1, float(v))
        return (2, str(v))
    return tuple(k(v) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, folder: str, sql: str, rel: float = 1e-9):
    cols, expected = run_sql(folder, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for g, e in zip(got, exp):
        assert _close(g, e, rel), f"\n got {g}\n exp {e}"
