"""Expected results as SQL (DuckDB dialect) for the panel, profile, feature and baseline queries.

Each constant states in plain SQL what the matching query returns, over the
input tables registered as views under their table names.  Tests run both and
compare.  The shared common table expressions come first.
"""

from __future__ import annotations

from tillcast.operators.ingest import PANEL_SCHEMA
from tillcast.schema import NUMERIC_COLUMNS, PANEL_COLUMNS, REGRESSORS

_DOUBLES = [f.name for f in PANEL_SCHEMA.fields if f.dataType.simpleString() == "double"]


def _nan_free(c: str) -> str:
    if c in _DOUBLES:
        return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
    if c == "hours_sale":
        return "list_transform(hours_sale, lambda x: CASE WHEN isnan(x) THEN NULL ELSE x END) AS hours_sale"
    if c == "dt":
        return "day AS dt"
    return c


_TRIMMED = r"regexp_replace(dt, '^\s+|\s+$', '', 'g')"

# Raw records with the parsed day, normalised records, and the clean panel.
PANEL_CTES = f"""
raw_day AS (
  SELECT *, CASE WHEN regexp_full_match({_TRIMMED}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( 00:00:00)?')
                 THEN CAST(try_strptime(substr({_TRIMMED}, 1, 10), '%Y-%m-%d') AS DATE) END AS day
  FROM store_sales_daily
),
normalized AS (
  SELECT {", ".join(_nan_free(c) for c in PANEL_COLUMNS)} FROM raw_day
),
clean AS (
  SELECT * FROM normalized WHERE dt IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store_id, product_id, dt
                             ORDER BY ingested_at DESC, sale_amount DESC NULLS LAST) = 1
),
totals AS (
  SELECT dt, coalesce(sum(sale_amount), 0.0) AS actual FROM clean GROUP BY dt
)"""

INGEST_DAILY_SALES_SQL = f"WITH {PANEL_CTES} SELECT * FROM clean"

NORMALIZE_PANEL_SQL = f"WITH {PANEL_CTES} SELECT * FROM normalized"

SALES_QUARANTINE_SQL = f"""WITH {PANEL_CTES}
SELECT {", ".join(PANEL_COLUMNS)},
       CASE WHEN dt IS NULL OR {_TRIMMED} = '' THEN 'missing_dt' ELSE 'bad_dt' END AS reason
FROM raw_day WHERE day IS NULL"""

HEAD_PREVIEW_SQL = f"""SELECT {", ".join(PANEL_COLUMNS)} FROM store_sales_daily
ORDER BY store_id NULLS FIRST, product_id NULLS FIRST, dt NULLS FIRST, ingested_at NULLS FIRST LIMIT 10"""

DAILY_TOTALS_SQL = f"WITH {PANEL_CTES} SELECT dt, actual FROM totals"

DAILY_RESAMPLE_SQL = f"""WITH {PANEL_CTES},
days AS (
  SELECT CAST(unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY)) AS DATE) AS ds FROM clean
),
per_day AS (
  SELECT dt AS ds, coalesce(sum(sale_amount), 0.0) AS y,
         {", ".join(f"avg(CAST({c} AS DOUBLE)) AS {c}" for c in REGRESSORS)}
  FROM clean GROUP BY dt
)
SELECT days.ds, coalesce(per_day.y, 0.0) AS y, {", ".join(f"per_day.{c}" for c in REGRESSORS)}
FROM days LEFT JOIN per_day USING (ds)"""

TRAILING_DAYS_SQL = f"""WITH {PANEL_CTES}
SELECT dt, actual FROM totals WHERE dt >= (SELECT max(dt) FROM totals) - 30"""

DATE_RANGE_FILTER_SQL = f"""WITH {PANEL_CTES}
SELECT store_id, product_id, dt, sale_amount FROM clean
WHERE dt BETWEEN DATE '2025-02-10' AND DATE '2025-03-09'"""

TABLE_PROFILE_SQL = f"WITH {PANEL_CTES} " + " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"CAST(count({f.name}) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS n_rows, "
    f"min(dt) AS min_dt, max(dt) AS max_dt FROM clean"
    for f in PANEL_SCHEMA.fields
)

NULL_COUNTS_SQL = f"""WITH {PANEL_CTES},
counts AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS nulls FROM clean"
    for c in PANEL_COLUMNS)})
SELECT column_name, nulls, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY nulls DESC, column_name) AS rank FROM counts
) WHERE rank <= 10"""

NUMERIC_SUMMARY_SQL = f"WITH {PANEL_CTES} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN sqrt(sum(pow(CAST({c} AS DOUBLE) - "
    f"(SELECT avg(CAST({c} AS DOUBLE)) FROM clean), 2)) / (count({c}) - 1)) END AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.25) AS p25, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS p50, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM clean"
    for c in NUMERIC_COLUMNS
)

TOP_CATEGORIES_SQL = f"""WITH {PANEL_CTES}
SELECT first_category_id, sales, CAST(row_number() OVER (ORDER BY sales DESC, first_category_id) AS INTEGER) AS rank
FROM (SELECT first_category_id, coalesce(sum(sale_amount), 0.0) AS sales FROM clean
      WHERE first_category_id IS NOT NULL GROUP BY 1)
ORDER BY sales DESC, first_category_id LIMIT 15"""

HOLIDAY_EFFECT_SQL = f"""WITH {PANEL_CTES}
SELECT holiday_flag, avg(sale_amount) AS avg_sales, CAST(count(sale_amount) AS BIGINT) AS n_rows
FROM clean WHERE holiday_flag IS NOT NULL GROUP BY holiday_flag"""

_HOURS_CTE = """hours AS (
  SELECT store_id, product_id, dt, CAST(pos - 1 AS INTEGER) AS hour, CAST(hours_sale[pos] AS DOUBLE) AS hours_sale
  FROM (SELECT *, unnest(generate_series(1, len(hours_sale))) AS pos FROM clean WHERE len(hours_sale) > 0)
  UNION ALL
  SELECT store_id, product_id, dt, 0, CAST(NULL AS DOUBLE) FROM clean WHERE hours_sale IS NULL OR len(hours_sale) = 0
)"""

EXPLODE_HOURS_SQL = f"WITH {PANEL_CTES}, {_HOURS_CTE} SELECT * FROM hours"

HOURLY_PROFILE_SQL = f"WITH {PANEL_CTES}, {_HOURS_CTE} SELECT hour, avg(hours_sale) AS avg_sales FROM hours GROUP BY hour"

_CALENDAR = """CAST(isodow(dt) - 1 AS INTEGER) AS dayofweek,
  CAST(CASE WHEN isodow(dt) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
  CAST(month(dt) AS INTEGER) AS month"""

_HOURLY = """CAST(len(hours_sale) AS INTEGER) AS hours_sale_len,
  CASE WHEN hours_sale IS NOT NULL THEN coalesce(list_sum(list_filter(hours_sale, lambda x: x IS NOT NULL)), 0.0) END
    AS hours_sale_sum,
  list_avg(list_filter(hours_sale, lambda x: x IS NOT NULL)) AS hours_sale_mean,
  list_max(list_filter(hours_sale, lambda x: x IS NOT NULL)) AS hours_sale_max"""

_INSTOCK = """CASE WHEN len(hours_stock_status) > 0
       THEN len(list_filter(hours_stock_status, lambda x: x > 0)) / len(hours_stock_status) END AS instock_frac"""

_SERIES = "OVER (PARTITION BY store_id, product_id ORDER BY dt"

_LAGS = f"""lag(sale_amount, 1) {_SERIES}) AS lag_1, lag(sale_amount, 7) {_SERIES}) AS lag_7"""

_ROLLING = f"""avg(sale_amount) {_SERIES} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS roll_7_mean,
  avg(sale_amount) {_SERIES} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS roll_30_mean"""

# Feature rows, trainable rows, and the holdout split.
FEATURE_CTES = f"""{PANEL_CTES},
feats AS (
  SELECT *, {_CALENDAR}, {_HOURLY}, {_INSTOCK}, {_LAGS}, {_ROLLING} FROM clean
),
trainable AS (
  SELECT * FROM feats WHERE sale_amount IS NOT NULL AND lag_1 IS NOT NULL AND lag_7 IS NOT NULL
    AND roll_7_mean IS NOT NULL AND roll_30_mean IS NOT NULL
)"""

CALENDAR_FEATURES_SQL = f"WITH {PANEL_CTES} SELECT store_id, product_id, dt, {_CALENDAR} FROM clean"

HOURLY_SALES_STATS_SQL = f"WITH {PANEL_CTES} SELECT store_id, product_id, dt, {_HOURLY} FROM clean"

INSTOCK_FRACTION_SQL = f"WITH {PANEL_CTES} SELECT store_id, product_id, dt, {_INSTOCK} FROM clean"

LAG_FEATURES_SQL = f"WITH {PANEL_CTES} SELECT store_id, product_id, dt, {_LAGS} FROM clean"

ROLLING_FEATURES_SQL = f"WITH {PANEL_CTES} SELECT store_id, product_id, dt, {_ROLLING} FROM clean"

FEATURE_TABLE_SQL = f"WITH {FEATURE_CTES} SELECT * FROM feats"

INCOMPLETE_LAG_COUNT_SQL = f"""WITH {FEATURE_CTES}
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE lag_1 IS NULL OR lag_7 IS NULL OR roll_7_mean IS NULL OR roll_30_mean IS NULL)
            AS BIGINT) AS incomplete
FROM feats"""

DROP_INCOMPLETE_LAGS_SQL = f"""WITH {FEATURE_CTES}
SELECT store_id, product_id, dt, sale_amount, lag_1, lag_7, roll_7_mean, roll_30_mean FROM trainable"""

_FEATURE_LIST = (
    "dayofweek, is_weekend, month, lag_1, lag_7, roll_7_mean, roll_30_mean, discount, holiday_flag, "
    "activity_flag, precpt, avg_temperature, avg_humidity, avg_wind_level, instock_frac, hours_sale_mean, "
    "hours_sale_max"
)

FEATURE_MATRIX_SQL = f"""WITH {FEATURE_CTES}
SELECT store_id, product_id, dt, {_FEATURE_LIST}, sale_amount AS y FROM trainable"""

HOLDOUT_SPLIT_SQL = f"""WITH {FEATURE_CTES}
SELECT store_id, product_id, dt,
       CASE WHEN dt < (SELECT max(dt) FROM trainable) - 30 THEN 'train' ELSE 'valid' END AS split,
       CAST((SELECT max(dt) FROM trainable) - 30 AS DATE) AS cutoff
FROM trainable"""

# The three baselines over daily totals.
BASELINE_CTES = f"""{PANEL_CTES},
ordered AS (
  SELECT dt, actual, row_number() OVER (ORDER BY dt) AS rn,
         lag(actual, 1) OVER (ORDER BY dt) AS naive,
         avg(actual) OVER (ORDER BY dt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS ma7,
         avg(actual) OVER (ORDER BY dt ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS ma30
  FROM totals
),
naive AS (SELECT dt, actual, naive AS pred FROM ordered WHERE rn > 1),
moving AS (
  SELECT 7 AS k, dt, actual, ma7 AS pred FROM ordered WHERE rn > 7
  UNION ALL SELECT 30 AS k, dt, actual, ma30 AS pred FROM ordered WHERE rn > 30
),
base_preds AS (
  SELECT 'Naive' AS model, dt, actual, pred FROM naive
  UNION ALL SELECT CASE WHEN k = 7 THEN '7-Day MA' ELSE '30-Day MA' END, dt, actual, pred FROM moving
)"""

NAIVE_BASELINE_SQL = f"WITH {BASELINE_CTES} SELECT * FROM naive"

MOVING_AVERAGE_BASELINE_SQL = f"WITH {BASELINE_CTES} SELECT CAST(k AS INTEGER) AS k, dt, actual, pred FROM moving"

BASELINE_SCORES_SQL = f"""WITH {BASELINE_CTES},
labels AS (SELECT * FROM (VALUES ('Naive'), ('7-Day MA'), ('30-Day MA')) t(model))
SELECT labels.model AS Model, sqrt(avg(pow(pred - actual, 2))) AS RMSE,
       avg(abs(pred - actual) / greatest(abs(actual), 2.220446049250313e-16)) AS MAPE,
       CAST(count(pred) AS BIGINT) AS n_days
FROM labels LEFT JOIN base_preds USING (model) GROUP BY labels.model"""

BASELINE_COMPARISON_SQL = f"""WITH {BASELINE_CTES}
SELECT dt, actual AS Actual,
       CASE WHEN rn > 1 THEN naive END AS Naive, CASE WHEN rn > 7 THEN ma7 END AS MA7,
       CASE WHEN rn > 30 THEN ma30 END AS MA30
FROM ordered WHERE dt >= (SELECT max(dt) FROM totals) - 30"""

LATEST_SNAPSHOT_SQL = r"""SELECT path, modified_at, n_rows FROM snapshot_files
WHERE regexp_full_match(path, 'data/interim/train_sample_[^/]*\.parquet')
ORDER BY modified_at DESC, path DESC LIMIT 1"""

CATEGORY_SALES_ROLLUP_SQL = f"""WITH {PANEL_CTES},
per_product AS (
  SELECT product_id, coalesce(sum(sale_amount), 0.0) AS sales, count(*) AS n_rows FROM clean GROUP BY product_id
),
fanned AS (
  SELECT 1 AS level, p.first_category_id AS category_id, sales, n_rows FROM per_product JOIN products p USING (product_id)
  UNION ALL
  SELECT 2, p.second_category_id, sales, n_rows FROM per_product JOIN products p USING (product_id)
  UNION ALL
  SELECT 3, p.third_category_id, sales, n_rows FROM per_product JOIN products p USING (product_id)
)
SELECT CAST(f.level AS INTEGER) AS level, f.category_id, regexp_replace(c.category_name, '^\\s+|\\s+$', '', 'g') AS category_name,
       sum(sales) AS sales, CAST(sum(n_rows) AS BIGINT) AS n_rows
FROM fanned f LEFT JOIN categories c USING (category_id)
GROUP BY f.level, f.category_id, c.category_name"""

STORE_LIFECYCLE_CHECK_SQL = f"""WITH {PANEL_CTES}
SELECT c.store_id, c.product_id, c.dt, c.sale_amount, s.opened_on, s.closed_on,
       CASE WHEN c.dt < s.opened_on THEN 'before_open' ELSE 'after_close' END AS issue
FROM clean c JOIN stores s USING (store_id)
WHERE c.dt < s.opened_on OR (s.closed_on IS NOT NULL AND c.dt > s.closed_on)"""

# Hours known for both products with the substitute in stock; its usual sale comes from days with both in stock.
STOCKOUT_SUBSTITUTION_SQL = f"""WITH {PANEL_CTES},
hours AS (
  SELECT c.store_id, c.product_id, p.third_category_id AS kind, c.dt, h, c.hours_sale[h] AS sale, c.hours_stock_status[h] > 0 AS had
  FROM clean c JOIN products p USING (product_id), range(1, 25) AS r(h)
  WHERE c.hours_sale[h] IS NOT NULL AND c.hours_stock_status[h] IS NOT NULL
),
pairs AS (
  SELECT a.product_id, b.product_id AS substitute_id, a.had, b.sale,
         avg(b.sale) FILTER (a.had) OVER (PARTITION BY a.store_id, a.h, a.product_id, b.product_id) AS usual
  FROM hours a JOIN hours b USING (store_id, kind, dt, h) WHERE b.had AND a.product_id <> b.product_id
)
SELECT product_id, substitute_id, count(*) AS out_hours, sum(sale) AS sold, sum(usual) AS expected,
       CASE WHEN sum(usual) > 0 THEN sum(sale) / sum(usual) END AS lift
FROM pairs WHERE NOT had AND usual IS NOT NULL GROUP BY 1, 2"""

# Every forecast's past is worked out anew from the records landed by then.
POINT_IN_TIME_FEATURES_SQL = f"""WITH {PANEL_CTES},
issued AS (SELECT DISTINCT submission_id, store_id, product_id, target_dt, issued_at FROM forecast_submissions),
past AS (
  SELECT i.submission_id, n.dt, n.sale_amount AS sale
  FROM issued i JOIN normalized n ON n.store_id = i.store_id AND n.product_id = i.product_id
       AND n.dt < i.target_dt AND n.ingested_at <= i.issued_at
  QUALIFY row_number() OVER (PARTITION BY i.submission_id, n.dt ORDER BY n.ingested_at DESC, n.sale_amount DESC NULLS LAST) = 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY submission_id ORDER BY dt DESC) AS k FROM past WHERE sale IS NOT NULL
),
known AS (
  SELECT submission_id, count(*) AS known_days, max(dt) AS known_to, max(sale) FILTER (k = 1) AS lag_1,
         max(sale) FILTER (k = 7) AS seventh, avg(sale) FILTER (k <= 7) AS roll_7_mean, avg(sale) FILTER (k <= 30) AS roll_30_mean
  FROM ranked GROUP BY 1
)
SELECT i.*, coalesce(known_days, 0) AS known_days, known_to, lag_1, coalesce(seventh, lag_1) AS lag_7, roll_7_mean, roll_30_mean,
       c.sale_amount AS y
FROM issued i LEFT JOIN known USING (submission_id)
LEFT JOIN clean c ON c.store_id = i.store_id AND c.product_id = i.product_id AND c.dt = i.target_dt"""
