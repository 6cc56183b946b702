"""Expected results as SQL (DuckDB dialect) for scoring issued forecasts, forecast state and model choice."""

from __future__ import annotations

from tillcast.plans.panel_sql import BASELINE_CTES, FEATURE_CTES, PANEL_CTES
from tillcast.schema import COVARIATES, FEATURES

# Current issued forecast per model, series and target day; scored rows; per-day sums.
SUBMISSION_CTES = r"""
latest AS (
  SELECT lower(regexp_replace(model_name, '^\s+|\s+$', '', 'g')) AS model, store_id, product_id, target_dt,
         CASE WHEN isnan(pred) THEN NULL ELSE pred END AS pred, horizon_days, issued_at, submission_id
  FROM forecast_submissions
  QUALIFY row_number() OVER (PARTITION BY lower(regexp_replace(model_name, '^\s+|\s+$', '', 'g')),
                                          store_id, product_id, target_dt
                             ORDER BY issued_at DESC, submission_id DESC) = 1
),
scored AS (
  SELECT l.model, c.store_id, c.product_id, c.dt, c.sale_amount AS y, l.pred AS p
  FROM latest l JOIN clean c ON l.store_id = c.store_id AND l.product_id = c.product_id AND l.target_dt = c.dt
  WHERE c.sale_amount IS NOT NULL AND l.pred IS NOT NULL
),
per_day AS (
  SELECT model, dt, sum(y) AS y_true, sum(p) AS y_pred, CAST(count(*) AS BIGINT) AS n_rows
  FROM scored GROUP BY model, dt
),
running AS (
  SELECT model, dt, y_true, y_pred,
         sqrt(avg(pow(y_pred - y_true, 2)) OVER w) AS rmse_to_date,
         avg(abs(y_pred - y_true) / greatest(abs(y_true), 0.001)) OVER w AS mape_to_date
  FROM per_day
  WINDOW w AS (PARTITION BY model ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

_CTES = f"{PANEL_CTES},{SUBMISSION_CTES}"

LATEST_SUBMISSIONS_SQL = f"WITH {SUBMISSION_CTES} SELECT * FROM latest"

FORECAST_DAILY_TOTAL_SQL = f"""WITH {SUBMISSION_CTES}
SELECT model, target_dt AS dt, coalesce(sum(pred), 0.0) AS pred, CAST(count(pred) AS BIGINT) AS n_series
FROM latest GROUP BY model, target_dt"""

FORECAST_BY_STORE_SQL = f"""WITH {SUBMISSION_CTES}
SELECT model, target_dt AS dt, store_id, coalesce(sum(pred), 0.0) AS pred
FROM latest GROUP BY model, target_dt, store_id"""

DAILY_ACTUAL_VS_PRED_SQL = f"WITH {_CTES} SELECT * FROM per_day"

ALIGN_ACTUAL_PRED_SQL = f"""WITH {_CTES},
yhat AS (SELECT model, target_dt AS dt, sum(pred) AS yhat FROM latest WHERE pred IS NOT NULL GROUP BY 1, 2)
SELECT yhat.model, yhat.dt, totals.actual AS y, yhat.yhat FROM yhat JOIN totals USING (dt)"""

ERROR_METRICS_SQL = f"""WITH {_CTES}
SELECT model, CAST(count(*) AS BIGINT) AS n, sqrt(avg(pow(p - y, 2))) AS rmse,
       avg(abs(p - y) / greatest(abs(y), 2.220446049250313e-16)) AS mape,
       avg(abs(p - y) / greatest(abs(y), 0.001)) AS mape_safe,
       100 * avg(2 * abs(p - y) / (abs(y) + abs(p) + 0.000001)) AS smape
FROM scored GROUP BY model"""

DAILY_LEVEL_SCORES_SQL = f"""WITH {_CTES}
SELECT model, CAST(count(*) AS BIGINT) AS n_days, sqrt(avg(pow(y_pred - y_true, 2))) AS rmse,
       avg(abs(y_pred - y_true) / greatest(abs(y_true), 0.001)) AS mape,
       100 * avg(2 * abs(y_pred - y_true) / (abs(y_true) + abs(y_pred) + 0.000001)) AS smape
FROM per_day GROUP BY model"""

MODEL_LEADERBOARD_SQL = f"""WITH {BASELINE_CTES},{SUBMISSION_CTES},
board_days AS (
  SELECT model, y_true, y_pred FROM per_day
  UNION ALL
  SELECT CASE model WHEN 'Naive' THEN 'Naive' WHEN '7-Day MA' THEN 'MA7' ELSE 'MA30' END, actual, pred
  FROM base_preds WHERE pred IS NOT NULL
),
names AS (
  SELECT DISTINCT model FROM latest
  UNION ALL SELECT * FROM (VALUES ('Naive'), ('MA7'), ('MA30')) t(model)
),
scores AS (
  SELECT names.model AS Model, sqrt(avg(pow(y_pred - y_true, 2))) AS RMSE,
         avg(abs(y_pred - y_true) / greatest(abs(y_true), 0.001)) AS MAPE,
         100 * avg(2 * abs(y_pred - y_true) / (abs(y_true) + abs(y_pred) + 0.000001)) AS SMAPE,
         CAST(count(y_true) AS BIGINT) AS n_days, avg(y_true) AS mean_actual
  FROM names LEFT JOIN board_days USING (model) GROUP BY names.model
)
SELECT *, CAST(row_number() OVER (ORDER BY RMSE ASC NULLS LAST, Model) AS INTEGER) AS rank FROM scores"""

CUMULATIVE_METRICS_SQL = f"WITH {_CTES} SELECT * FROM running"

METRICS_AS_OF_SQL = f"""WITH {_CTES}
SELECT model, dt, rmse_to_date, mape_to_date FROM running
WHERE dt BETWEEN DATE '2025-03-10' AND DATE '2025-03-20'
QUALIFY row_number() OVER (PARTITION BY model ORDER BY dt DESC) = 1"""

RECENT_STEPS_SQL = f"""WITH {_CTES}
SELECT model, dt AS Date, y_true AS Actual, y_pred AS Predicted, rmse_to_date AS RMSE_to_date,
       mape_to_date AS MAPE_to_date
FROM running QUALIFY row_number() OVER (PARTITION BY model ORDER BY dt DESC) <= 10"""

APPEND_HISTORY_SQL = f"""WITH {_CTES}
SELECT store_id, product_id, dt, sale_amount, 'observed' AS source FROM clean
WHERE dt < (SELECT max(dt) FROM clean) - 30
UNION ALL
SELECT store_id, product_id, target_dt AS dt, pred AS sale_amount, 'predicted' AS source FROM latest
WHERE model = 'gbt_daily' AND target_dt >= (SELECT max(dt) FROM clean) - 30"""

_FEATURE_ARRAY = "[" + ", ".join(f"'{f}'" for f in FEATURES) + "]"

RESOLVE_ACTIVE_MODEL_SQL = rf"""WITH typed AS (
  SELECT *, lower(regexp_replace(model_type, '^\s+|\s+$', '', 'g')) AS mtype FROM model_registry
),
usable AS (
  SELECT model_id, mtype AS model_type, artifact_path, 'load' AS action, created_at,
         CASE mtype WHEN 'xgboost' THEN 0 ELSE 1 END AS prio
  FROM typed
  WHERE coalesce(artifact_ok, false) AND features IS NOT NULL AND features = {_FEATURE_ARRAY}
    AND mtype IN ('xgboost', 'histgb')
),
choice AS (
  SELECT * FROM usable
  UNION ALL SELECT NULL, 'histgb', NULL, 'train', NULL, 2
)
SELECT CAST(model_id AS BIGINT) AS model_id, model_type, artifact_path, action FROM choice
ORDER BY prio, created_at DESC NULLS LAST, model_id DESC NULLS LAST LIMIT 1"""

# Per series: its newest trainable row and its last 30 trainable sale values.
_STATE_CTES = f"""{FEATURE_CTES},
latest_row AS (
  SELECT store_id, product_id, dt, {", ".join(COVARIATES)} FROM trainable
  QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY dt DESC) = 1
),
ranked AS (
  SELECT store_id, product_id, sale_amount AS v,
         row_number() OVER (PARTITION BY store_id, product_id ORDER BY dt DESC) AS back
  FROM trainable
),
tail AS (
  SELECT store_id, product_id,
         max(v) FILTER (WHERE back = 1) AS last_value,
         coalesce(max(v) FILTER (WHERE back = 7), max(v) FILTER (WHERE back = 1)) AS lag7_value,
         avg(v) FILTER (WHERE back <= 7) AS tail_mean_7,
         avg(v) FILTER (WHERE back <= 30) AS tail_mean_30,
         CAST(count(*) AS BIGINT) AS n_rows
  FROM ranked GROUP BY store_id, product_id
)"""

LATEST_ROW_PER_SERIES_SQL = f"WITH {_STATE_CTES} SELECT * FROM latest_row"

SERIES_TAIL_STATE_SQL = f"WITH {_STATE_CTES} SELECT * FROM tail"

NEXT_DAY_FEATURES_SQL = f"""WITH {_STATE_CTES},
nxt AS (SELECT CAST(max(dt) + 1 AS DATE) AS dt FROM trainable)
SELECT l.store_id, l.product_id, nxt.dt,
       CAST(isodow(nxt.dt) - 1 AS INTEGER) AS dayofweek,
       CAST(CASE WHEN isodow(nxt.dt) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(month(nxt.dt) AS INTEGER) AS month,
       t.last_value AS lag_1, t.lag7_value AS lag_7, t.tail_mean_7 AS roll_7_mean, t.tail_mean_30 AS roll_30_mean,
       {", ".join(f"l.{c}" for c in COVARIATES)}
FROM latest_row l JOIN tail t USING (store_id, product_id) CROSS JOIN nxt"""

FORECAST_BIAS_BY_HORIZON_SQL = f"""WITH {PANEL_CTES},{SUBMISSION_CTES}
SELECT l.model, l.horizon_days, CAST(count(*) AS BIGINT) AS n, avg(l.pred - c.sale_amount) AS bias,
       avg(abs(l.pred - c.sale_amount)) AS mae
FROM latest l JOIN clean c ON l.store_id = c.store_id AND l.product_id = c.product_id AND l.target_dt = c.dt
WHERE c.sale_amount IS NOT NULL AND l.pred IS NOT NULL
GROUP BY l.model, l.horizon_days"""

# Of the models that forecast a series and day, the one with the lowest mean absolute error on earlier days.
CHAMPION_FORECAST_SQL = f"""WITH {_CTES},
issued AS (
  SELECT l.store_id, l.product_id, l.target_dt AS dt, l.model, l.pred FROM latest l WHERE l.pred IS NOT NULL
),
past AS (
  SELECT i.store_id, i.product_id, i.dt, i.model, i.pred,
         (SELECT avg(abs(s.p - s.y)) FROM scored s WHERE s.store_id = i.store_id AND s.product_id = i.product_id
            AND s.model = i.model AND s.dt < i.dt) AS past_error
  FROM issued i
),
ranked AS (
  SELECT *, min(past_error) OVER (PARTITION BY store_id, product_id, dt) AS lowest,
         CAST(count(*) OVER (PARTITION BY store_id, product_id, dt) AS INTEGER) AS n_models
  FROM past
)
SELECT store_id, product_id, dt, model, pred, past_error, n_models FROM ranked
WHERE lowest IS NULL OR past_error <= lowest + 1e-9
QUALIFY row_number() OVER (PARTITION BY store_id, product_id, dt ORDER BY model) = 1"""

# Daily biases per model and lead time; the last 7 days with rows against all before them.
FORECAST_DRIFT_SQL = rf"""WITH {PANEL_CTES},
issued AS (
  SELECT lower(regexp_replace(model_name, '^\s+|\s+$', '', 'g')) AS model, horizon_days, store_id, product_id, target_dt,
         CASE WHEN isnan(pred) THEN NULL ELSE pred END AS pred
  FROM forecast_submissions
  QUALIFY row_number() OVER (PARTITION BY lower(regexp_replace(model_name, '^\s+|\s+$', '', 'g')), horizon_days,
                                          store_id, product_id, target_dt
                             ORDER BY issued_at DESC, submission_id DESC) = 1
),
errors AS (
  SELECT i.model, i.horizon_days, c.dt, i.pred - c.sale_amount AS e
  FROM issued i JOIN clean c ON i.store_id = c.store_id AND i.product_id = c.product_id AND i.target_dt = c.dt
  WHERE i.pred IS NOT NULL AND c.sale_amount IS NOT NULL
),
day_sums AS (
  SELECT model, horizon_days, dt, CAST(count(*) AS BIGINT) AS n_rows, sum(e) AS total, sum(abs(e)) AS off
  FROM errors GROUP BY model, horizon_days, dt
),
days AS (
  SELECT model, horizon_days, dt, n_rows, total / n_rows AS bias, row_number() OVER w AS nr,
         sum(total) OVER w / sum(n_rows) OVER w AS bias_to_date, sum(off) OVER w / sum(n_rows) OVER w AS mae_to_date
  FROM day_sums WINDOW w AS (PARTITION BY model, horizon_days ORDER BY dt)
),
compared AS (
  SELECT d.model, d.horizon_days, d.dt, d.n_rows, d.bias_to_date, d.mae_to_date,
         avg(p.bias) FILTER (WHERE p.nr > d.nr - 7) AS recent_bias,
         avg(p.bias) FILTER (WHERE p.nr <= d.nr - 7) AS prior_bias,
         stddev_samp(p.bias) FILTER (WHERE p.nr <= d.nr - 7) AS s
  FROM days d JOIN days p ON p.model = d.model AND p.horizon_days IS NOT DISTINCT FROM d.horizon_days AND p.nr <= d.nr
  GROUP BY ALL
)
SELECT model, horizon_days, dt, n_rows, bias_to_date, mae_to_date, recent_bias, prior_bias,
       coalesce(abs(recent_bias - prior_bias) > 2 * s / sqrt(7) + 1e-9, false) AS alert
FROM compared"""

FORECAST_INTERVALS_SQL = f"""WITH {_CTES},
past AS (
  SELECT l.model, l.store_id, l.product_id, l.target_dt, list_sort(list(abs(s.p - s.y))) AS errors
  FROM latest l JOIN scored s ON l.model = s.model AND l.store_id = s.store_id AND l.product_id = s.product_id
                             AND s.dt < CAST(timezone('UTC', l.issued_at) AS DATE)
  GROUP BY ALL
),
ranges AS (
  SELECT l.model, l.store_id, l.product_id, l.target_dt AS dt, l.pred, CAST(coalesce(len(errors), 0) AS BIGINT) AS n_errors,
         CASE WHEN len(errors) >= 4 THEN errors[CAST(ceil(4 * (len(errors) + 1) / 5.0) AS INT)] END AS margin
  FROM latest l LEFT JOIN past p ON l.model = p.model AND l.store_id = p.store_id AND l.product_id = p.product_id
                                AND l.target_dt = p.target_dt
  WHERE l.pred IS NOT NULL
)
SELECT r.*, pred - margin AS lower, pred + margin AS upper, abs(pred - c.sale_amount) <= margin + 1e-9 AS covered
FROM ranges r LEFT JOIN clean c ON r.store_id = c.store_id AND r.product_id = c.product_id AND r.dt = c.dt"""

PAIRED_MODEL_COMPARISON_SQL = f"""WITH {_CTES},
pairs AS (
  SELECT a.model AS model_a, b.model AS model_b, a.dt, abs(a.p - a.y) AS ea, abs(b.p - b.y) AS eb
  FROM scored a JOIN scored b ON a.store_id = b.store_id AND a.product_id = b.product_id AND a.dt = b.dt AND a.model < b.model
),
days AS (SELECT model_a, model_b, dt, avg(ea - eb) AS diff FROM pairs GROUP BY ALL),
tests AS (
  SELECT model_a, model_b, count(*) AS n_days, avg(diff) AS diff, stddev_samp(diff) / sqrt(count(*)) AS std_error
  FROM days GROUP BY ALL
),
means AS (SELECT model_a, model_b, count(*) AS n_rows, avg(ea) AS mae_a, avg(eb) AS mae_b FROM pairs GROUP BY ALL)
SELECT model_a, model_b, n_rows, n_days, mae_a, mae_b, diff, std_error,
       CASE WHEN diff < -(2 * std_error + 1e-9) THEN model_a WHEN diff > 2 * std_error + 1e-9 THEN model_b END AS winner
FROM means JOIN tests USING (model_a, model_b)"""

STORE_EXPLORER_SQL = f"""WITH champion AS ({CHAMPION_FORECAST_SQL}),
panel AS (WITH {PANEL_CTES} SELECT * FROM clean),
records AS (
  SELECT store_id, product_id, dt, c.sale_amount AS y, f.pred AS p
  FROM panel c FULL JOIN champion f USING (store_id, product_id, dt)
),
placed AS (
  SELECT s.city_id, r.store_id, p.first_category_id, r.dt, r.y, r.p
  FROM records r LEFT JOIN stores s USING (store_id) LEFT JOIN products p USING (product_id)
),
levelled AS (
  SELECT 'total' AS level, NULL::BIGINT AS city_id, NULL::BIGINT AS store_id, NULL::BIGINT AS first_category_id, dt, y, p FROM placed
  UNION ALL SELECT 'city', city_id, NULL, NULL, dt, y, p FROM placed
  UNION ALL SELECT 'store', city_id, store_id, NULL, dt, y, p FROM placed
  UNION ALL SELECT 'category', city_id, store_id, first_category_id, dt, y, p FROM placed
)
SELECT level, city_id, store_id, first_category_id, dt, sum(y) AS actual, sum(p) AS pred, count(abs(p - y)) AS n_scored,
       coalesce(sum(abs(p - y)), 0.0) AS abs_error
FROM levelled GROUP BY level, city_id, store_id, first_category_id, dt"""
