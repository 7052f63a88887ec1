"""Reference SQL (DuckDB dialect) for the store-level and segment selection jobs, stating each result as a
plain query over the tables registered under their own names. Tests compare the Spark
jobs with these. Defaults match the jobs: as_of 2022-01-16, horizon 12, step 3,
min_train 128, max_splits 18."""

# Store series: each post_id once, calendar year after 2017, weeks before 2022-01-22.
_STORE_LINES = """
lines AS (SELECT DISTINCT ON (post_id) post_id, sale_date, site_num, amount FROM daily_sales),
store_series AS (
  SELECT l.site_num, c.week_end, CAST(SUM(l.amount) AS DOUBLE) AS sales
  FROM lines l JOIN fiscal_calendar c ON l.sale_date = c.cal_date
  WHERE c.cal_year > 2017 AND c.week_end < DATE '2022-01-22'
  GROUP BY l.site_num, c.week_end)"""

# From a weekly series keyed by site_num (CTE store_series) to the regular grid, masking,
# folds, per-fold straight-line fits, floored rolling forecasts and whole-series fits.
_SERIES_CHAIN = """
bounds AS (
  SELECT site_num, MIN(week_end) AS first_week, MAX(week_end) AS last_week
  FROM store_series GROUP BY site_num),
grid AS (
  SELECT b.site_num, CAST(g.week_end AS DATE) AS week_end, s.sales, s.site_num IS NULL AS is_gap
  FROM bounds b,
       LATERAL (SELECT UNNEST(generate_series(b.first_week, b.last_week, INTERVAL 7 DAY)) AS week_end) g
  LEFT JOIN store_series s ON s.site_num = b.site_num AND s.week_end = CAST(g.week_end AS DATE)),
mask_weeks AS (
  SELECT DISTINCT g.week_end FROM (SELECT DISTINCT week_end FROM grid) g
  JOIN anomaly_windows w ON g.week_end BETWEEN w.start_date AND w.end_date
  WHERE w.delta IS NULL AND (w.metric IS NULL OR w.metric = 'sales')),
masked AS (
  SELECT g.site_num, g.week_end, CASE WHEN m.week_end IS NULL THEN g.sales END AS y,
         m.week_end IS NOT NULL AS masked
  FROM grid g LEFT JOIN mask_weeks m ON g.week_end = m.week_end),
timed AS (
  SELECT m.*, date_diff('day', b.first_week, m.week_end) / 365.25 AS t,
         b.first_week, b.last_week,
         CAST(row_number() OVER (PARTITION BY m.site_num ORDER BY m.week_end) - 1 AS INTEGER) AS pos,
         COUNT(*) OVER (PARTITION BY m.site_num) AS n_weeks
  FROM masked m JOIN bounds b USING (site_num)),
fold_counts AS (
  SELECT site_num, first_week, n_weeks,
         CASE WHEN n_weeks - 140 < 0 THEN 0
              ELSE LEAST(18, CAST(FLOOR((n_weeks - 140) / 3) AS INTEGER) + 1) END AS n_folds
  FROM (SELECT site_num, MIN(first_week) AS first_week, MAX(n_weeks) AS n_weeks
        FROM timed GROUP BY site_num)),
folds AS (
  SELECT f.site_num, CAST(s.split_num AS INTEGER) AS split_num,
         CAST(f.n_weeks - 12 - 3 * (f.n_folds - 1 - s.split_num) AS INTEGER) AS n_train,
         f.first_week
  FROM fold_counts f, LATERAL (SELECT CAST(UNNEST(range(0, f.n_folds)) AS INTEGER) AS split_num) s),
fold_fits AS (
  SELECT f.site_num, f.split_num, f.first_week, f.n_train,
         regr_intercept(t.y, t.t) AS a, regr_slope(t.y, t.t) AS b, regr_count(t.y, t.t) AS n
  FROM folds f JOIN timed t ON t.site_num = f.site_num AND t.pos < f.n_train
  GROUP BY ALL),
trend_rolling AS (
  SELECT ff.site_num, 'poc_0' AS config_name, ff.split_num,
         CAST(ff.first_week + 7 * (ff.n_train - 1) AS DATE) AS train_end_date,
         CAST(s.step AS INTEGER) AS forecast_step,
         CAST(ff.first_week + 7 * (ff.n_train - 1 + s.step) AS DATE) AS ts,
         t.y AS actual,
         CASE WHEN ff.n >= 2 AND ff.b IS NOT NULL THEN GREATEST(0.0,
           ff.a + ff.b * date_diff('day', ff.first_week,
                                   CAST(ff.first_week + 7 * (ff.n_train - 1 + s.step) AS DATE)) / 365.25)
         END AS forecast
  FROM fold_fits ff, LATERAL (SELECT CAST(UNNEST(range(1, 13)) AS INTEGER) AS step) s
  LEFT JOIN timed t ON t.site_num = ff.site_num AND t.pos = ff.n_train - 1 + s.step),
trend_fits AS (
  SELECT site_num, regr_intercept(y, t) AS a, regr_slope(y, t) AS b,
         CAST(regr_count(y, t) AS INTEGER) AS n_train,
         CASE WHEN var_pop(y) > 0 AND var_pop(CASE WHEN y IS NOT NULL THEN t END) > 0
              THEN 1 - regr_syy(y, t) * (1 - power(corr(y, t), 2)) / regr_syy(y, t) END AS r2,
         MIN(first_week) AS first_week, MAX(last_week) AS last_week
  FROM timed GROUP BY site_num)
"""

_STORE_SERIES = _STORE_LINES + ",\n" + _SERIES_CHAIN

_FOLD_METRICS = """
fold_metrics AS (
  SELECT site_num, config_name, split_num,
    100 * AVG(CASE WHEN actual IS NOT NULL AND forecast IS NOT NULL AND actual <> 0
                   THEN ABS((actual - forecast) / actual) END) AS test_MAPE,
    100 * MEDIAN(CASE WHEN actual IS NOT NULL AND forecast IS NOT NULL AND actual <> 0
                   THEN ABS((actual - forecast) / actual) END) AS test_MedAPE,
    SQRT(AVG(CASE WHEN actual IS NOT NULL AND forecast IS NOT NULL
                  THEN (actual - forecast) * (actual - forecast) END)) AS test_RMSE,
    AVG(CASE WHEN actual IS NOT NULL AND forecast IS NOT NULL THEN ABS(actual - forecast) END) AS test_MAE,
    MEDIAN(CASE WHEN actual IS NOT NULL AND forecast IS NOT NULL THEN ABS(actual - forecast) END) AS test_MedAE,
    AVG(CASE WHEN actual IS NOT NULL AND forecast IS NOT NULL AND actual <> 0
             THEN CAST(ABS((actual - forecast) / actual) > 0.01 AS DOUBLE) END) AS test_outside_tol,
    CAST(COUNT(*) FILTER (WHERE actual IS NOT NULL AND forecast IS NOT NULL AND actual = 0) AS INTEGER) AS n_zero_actual,
    COUNT(forecast) = COUNT(*) AS complete
  FROM trend_rolling GROUP BY site_num, config_name, split_num),
mean_metrics AS (
  SELECT site_num, config_name, AVG(test_MAPE) AS test_MAPE, AVG(test_MedAPE) AS test_MedAPE,
         AVG(test_RMSE) AS test_RMSE, AVG(test_MAE) AS test_MAE, AVG(test_MedAE) AS test_MedAE,
         AVG(test_outside_tol) AS test_outside_tol, CAST(COUNT(*) AS INTEGER) AS n_folds,
         CAST(COUNT(*) FILTER (WHERE complete) AS INTEGER) AS n_complete
  FROM fold_metrics GROUP BY site_num, config_name),
winners AS (
  SELECT site_num, config_name, 'test_MAPE' AS metric, test_MAPE AS score,
         DATE '2022-01-16' AS selected_on
  FROM (SELECT *, row_number() OVER (PARTITION BY site_num ORDER BY test_MAPE, config_name) AS rk
        FROM mean_metrics
        WHERE n_folds > 0 AND n_complete = n_folds AND test_MAPE IS NOT NULL)
  WHERE rk = 1),
winner_rolling AS (
  SELECT r.* FROM trend_rolling r JOIN winners w USING (site_num, config_name)),
errors AS (
  SELECT site_num, split_num, train_end_date, forecast_step, actual, forecast,
         actual - forecast AS e,
         CASE WHEN actual <> 0 THEN (actual - forecast) / actual END AS pe
  FROM winner_rolling)
"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip().rstrip(",") for p in parts)


WEEKLY_SITE_SALES_SQL = _with(_STORE_SERIES) + "\nSELECT * FROM store_series"

REGULAR_WEEKLY_GRID_SQL = _with(_STORE_SERIES) + "\nSELECT * FROM grid"

ANOMALY_MASKING_SQL = _with(_STORE_SERIES) + "\nSELECT * FROM masked"

ANOMALY_ADJUSTMENT_SQL = _with(_STORE_SERIES) + """
SELECT g.site_num, g.week_end,
  CASE WHEN BOOL_OR(w.window_id IS NOT NULL AND w.delta IS NULL) THEN NULL
       ELSE ANY_VALUE(g.sales) + COALESCE(SUM(w.delta), 0) END AS y,
  CAST(COUNT(w.window_id) AS INTEGER) AS n_windows
FROM grid g LEFT JOIN anomaly_windows w
  ON g.week_end BETWEEN w.start_date AND w.end_date AND (w.metric IS NULL OR w.metric = 'sales')
GROUP BY g.site_num, g.week_end"""

SCALE_BY_SERIES_MAX_SQL = _with(_STORE_SERIES) + """
SELECT site_num, week_end,
  CASE WHEN MAX(sales) OVER (PARTITION BY site_num) <> 0
       THEN sales / MAX(sales) OVER (PARTITION BY site_num) END AS y_scaled,
  MAX(sales) OVER (PARTITION BY site_num) AS scale
FROM grid"""

FIXED_BUCKET_RESAMPLE_SQL = _with(_STORE_SERIES) + """
SELECT site_num, CAST(DATE '1970-01-03' + 7 * CAST(FLOOR(date_diff('day', DATE '1970-01-03', week_end) / 7) AS INTEGER) AS DATE) AS bucket_start,
       AVG(y) AS y_mean, COUNT(y) AS n_values
FROM masked GROUP BY ALL"""

_COVERAGE = """
SELECT m.site_num, MIN(m.week_end) AS first_week, MAX(m.week_end) AS last_week,
  CAST(COUNT(*) AS INTEGER) AS n_weeks, CAST(COUNT(*) FILTER (WHERE g.is_gap) AS INTEGER) AS n_gaps,
  CAST(COUNT(*) FILTER (WHERE m.masked) AS INTEGER) AS n_masked,
  CAST(COUNT(m.y) AS INTEGER) AS n_observed,
  CAST(CASE WHEN COUNT(*) < 140 THEN 0 ELSE LEAST(18, FLOOR((COUNT(*) - 140) / 3) + 1) END AS INTEGER) AS n_folds,
  CASE WHEN COUNT(*) < 140 THEN 'too_short'
       WHEN LEAST(18, FLOOR((COUNT(*) - 140) / 3) + 1) < 18 THEN 'partial' ELSE 'full' END AS status
FROM masked m JOIN grid g USING (site_num, week_end) GROUP BY m.site_num"""

SERIES_COVERAGE_STATUS_SQL = _with(_STORE_SERIES) + _COVERAGE

HOLDOUT_SPLIT_SQL = _with(_STORE_SERIES) + "\nSELECT site_num, week_end, 'train' AS role FROM grid"

ROLLING_ORIGIN_FOLDS_SQL = _with(_STORE_SERIES) + """
SELECT site_num, split_num, first_week AS train_start,
  CAST(first_week + 7 * (n_train - 1) AS DATE) AS train_end,
  CAST(first_week + 7 * n_train AS DATE) AS test_start,
  CAST(first_week + 7 * (n_train + 11) AS DATE) AS test_end
FROM folds"""

TREND_FIT_SQL = _with(_STORE_SERIES) + """
SELECT site_num,
  CASE WHEN n_train >= 2 AND b IS NOT NULL THEN a END AS intercept,
  CASE WHEN n_train >= 2 AND b IS NOT NULL THEN b END AS slope, n_train,
  CASE WHEN n_train >= 2 AND b IS NOT NULL THEN r2 END AS r2,
  CASE WHEN n_train >= 2 AND b IS NOT NULL THEN 'ok' ELSE 'too_few' END AS status
FROM trend_fits"""

DIRECT_FORECAST_SQL = _with(_STORE_SERIES) + """
SELECT site_num, CAST(s.step AS INTEGER) AS forecast_step,
  CAST(last_week + 7 * s.step AS DATE) AS ts,
  a + b * date_diff('day', first_week, CAST(last_week + 7 * s.step AS DATE)) / 365.25 AS forecast
FROM trend_fits, LATERAL (SELECT CAST(UNNEST(range(1, 13)) AS INTEGER) AS step) s
WHERE n_train >= 2 AND b IS NOT NULL"""

FORECAST_FLOOR_SQL = "SELECT site_num, forecast_step, ts, CASE WHEN forecast < 0 THEN 0.0 ELSE forecast END AS forecast, COALESCE(forecast < 0, FALSE) AS floored FROM (" + DIRECT_FORECAST_SQL + ")"

RESIDUAL_PREDICTION_INTERVALS_SQL = _with(_STORE_SERIES, """
resid AS (
  SELECT t.site_num, quantile_cont(t.y - (f.a + f.b * t.t), 0.025) AS q_lo,
         quantile_cont(t.y - (f.a + f.b * t.t), 0.975) AS q_hi
  FROM timed t JOIN trend_fits f USING (site_num) WHERE t.y IS NOT NULL GROUP BY t.site_num),
fc AS (
  SELECT site_num, CAST(s.step AS INTEGER) AS forecast_step, CAST(last_week + 7 * s.step AS DATE) AS ts,
    a + b * date_diff('day', first_week, CAST(last_week + 7 * s.step AS DATE)) / 365.25 AS forecast
  FROM trend_fits, LATERAL (SELECT CAST(UNNEST(range(1, 13)) AS INTEGER) AS step) s
  WHERE n_train >= 2 AND b IS NOT NULL)""") + """
SELECT fc.site_num, forecast_step, ts, GREATEST(forecast, 0.0) AS forecast,
  GREATEST(forecast + q_lo, 0.0) AS lower, GREATEST(forecast + q_hi, 0.0) AS upper
FROM fc JOIN resid USING (site_num)"""

COEFFICIENT_SUMMARY_SQL = _with(_STORE_SERIES, """
tr AS (
  SELECT t.site_num, regr_intercept(t.y, t.t) AS a, regr_slope(t.y, t.t) AS b,
    CAST(regr_count(t.y, t.t) AS BIGINT) AS n, regr_sxx(t.y, t.t) AS sxx, regr_syy(t.y, t.t) AS syy,
    regr_sxy(t.y, t.t) AS sxy, regr_avgx(t.y, t.t) AS mx,
    CASE WHEN var_pop(t.y) > 0 THEN power(corr(t.y, t.t), 2) END AS r2
  FROM folds f JOIN timed t ON t.site_num = f.site_num AND t.pos < f.n_train
  WHERE f.split_num = 12 GROUP BY t.site_num),
se AS (
  SELECT *, CASE WHEN n > 2 THEN SQRT(GREATEST(syy - sxy * sxy / sxx, 0) / (n - 2) / sxx) END AS se_b,
         CASE WHEN n > 2 THEN SQRT(GREATEST(syy - sxy * sxy / sxx, 0) / (n - 2) * (1.0 / n + mx * mx / sxx)) END AS se_a
  FROM tr)""") + """
SELECT site_num, 12 AS split_num, 'intercept' AS term, a AS estimate, se_a AS std_error,
       CASE WHEN se_a <> 0 THEN a / se_a END AS t_value, r2, CAST(n AS INTEGER) AS n_train FROM se
UNION ALL
SELECT site_num, 12, 't', b, se_b, CASE WHEN se_b <> 0 THEN b / se_b END, r2, CAST(n AS INTEGER) FROM se"""

ROLLING_FORECAST_TABLE_SQL = _with(_STORE_SERIES) + "\nSELECT * FROM trend_rolling"

FOLD_ERROR_METRICS_SQL = _with(_STORE_SERIES, _FOLD_METRICS) + """
SELECT site_num, config_name, split_num, test_MAPE, test_MedAPE, test_RMSE, test_MAE,
       test_MedAE, test_outside_tol, n_zero_actual FROM fold_metrics"""

MEAN_FOLD_METRICS_SQL = _with(_STORE_SERIES, _FOLD_METRICS) + "\nSELECT * FROM mean_metrics"

BEST_MODEL_CHOICE_SQL = _with(_STORE_SERIES, _FOLD_METRICS) + "\nSELECT * FROM winners"

WINNER_ROLLING_FORECASTS_SQL = _with(_STORE_SERIES, _FOLD_METRICS) + "\nSELECT * FROM winner_rolling"

FORECAST_ERRORS_SQL = _with(_STORE_SERIES, _FOLD_METRICS) + "\nSELECT * FROM errors"

WEEKLY_ERROR_PIVOT_SQL = _with(_STORE_SERIES, _FOLD_METRICS) + "\nSELECT site_num, train_end_date, split_num, " + ", ".join(
    [f"MAX(e) FILTER (WHERE forecast_step = {k}) AS e_{k}" for k in range(1, 13)]
    + [f"MAX(pe) FILTER (WHERE forecast_step = {k}) AS pe_{k}" for k in range(1, 13)]
) + "\nFROM errors GROUP BY site_num, train_end_date, split_num"

_PERIOD_SUMS = """
period_sums AS (
  SELECT site_num, train_end_date, split_num, (forecast_step - 1) // 4 + 1 AS period,
    SUM(actual) FILTER (WHERE actual IS NOT NULL AND forecast IS NOT NULL) AS a_sum,
    SUM(forecast) FILTER (WHERE actual IS NOT NULL AND forecast IS NOT NULL) AS f_sum,
    COUNT(*) FILTER (WHERE actual IS NOT NULL AND forecast IS NOT NULL) AS n
  FROM errors GROUP BY ALL)"""

PERIOD_ERRORS_SQL = _with(_STORE_SERIES, _FOLD_METRICS, _PERIOD_SUMS) + "\nSELECT site_num, train_end_date, split_num, " + ", ".join(
    [f"MAX(a_sum - f_sum) FILTER (WHERE period = {k}) AS e_{k}" for k in range(1, 4)]
    + [f"MAX(CASE WHEN n > 0 AND a_sum <> 0 THEN (a_sum - f_sum) / a_sum END) FILTER (WHERE period = {k}) AS pe_{k}" for k in range(1, 4)]
) + "\nFROM period_sums GROUP BY site_num, train_end_date, split_num"

HORIZON_ERRORS_SQL = _with(_STORE_SERIES, _FOLD_METRICS) + """
SELECT site_num, train_end_date, split_num, a_sum AS actual_sum, f_sum AS forecast_sum,
  CAST(n AS INTEGER) AS n_steps, a_sum - f_sum AS e,
  CASE WHEN n > 0 AND a_sum <> 0 THEN (a_sum - f_sum) / a_sum END AS pe
FROM (SELECT site_num, train_end_date, split_num,
        SUM(actual) FILTER (WHERE actual IS NOT NULL AND forecast IS NOT NULL) AS a_sum,
        SUM(forecast) FILTER (WHERE actual IS NOT NULL AND forecast IS NOT NULL) AS f_sum,
        COUNT(*) FILTER (WHERE actual IS NOT NULL AND forecast IS NOT NULL) AS n
      FROM errors GROUP BY ALL)"""

WEEKLY_SALES_AS_POSTED_SQL = """
WITH lines AS (SELECT DISTINCT ON (post_id) post_id, sale_date, site_num, amount FROM daily_sales
               WHERE posted_at < TIMESTAMP '2021-06-01 00:00:00')
SELECT l.site_num, c.week_end, CAST(SUM(l.amount) AS DOUBLE) AS sales
FROM lines l JOIN fiscal_calendar c ON l.sale_date = c.cal_date
WHERE c.cal_year > 2017 AND c.week_end < DATE '2021-06-05'
GROUP BY l.site_num, c.week_end"""

FISCAL_FRACTIONS_SQL = """
SELECT week_end, fiscal_year + fiscal_period / 13.0::DOUBLE AS year_period,
       fiscal_year + fiscal_quarter / 4.0::DOUBLE AS year_quarter, COUNT(*) AS n_days
FROM fiscal_calendar GROUP BY week_end, fiscal_year, fiscal_period, fiscal_quarter"""

CURRENT_WEEK_CUTOFF_SQL = """
SELECT cal_date,
  COALESCE(cal_year <> 2022 OR fiscal_week <> (SELECT fiscal_week FROM fiscal_calendar WHERE cal_date = DATE '2022-01-16'), FALSE) AS keep_literal,
  COALESCE(week_end < (SELECT week_end FROM fiscal_calendar WHERE cal_date = DATE '2022-01-16'), FALSE) AS keep_week_end
FROM fiscal_calendar"""

ACTIVE_ELIGIBLE_SITES_SQL = """
SELECT site_num, banner, profile_code, customer_group FROM sites
WHERE open_date < DATE '2022-01-16' AND (close_date IS NULL OR close_date > DATE '2022-01-16')
  AND ((banner IN ('Fresh Lane', 'Hometown Grocer', 'Green Basket') AND profile_code IN ('SP30'))
    OR (banner IN ('Corner Market', 'Thrift Cart', 'Pantry Depot', 'Stockroom Club', 'Prix Bas')
        AND profile_code IN ('SP20')))"""

SCAN_CODE_NORMALIZE_SQL = """
WITH codes AS (
  SELECT scan_code, COUNT(*) AS n_rows,
    CASE WHEN regexp_full_match(scan_code, '[0-9]{1,38}') THEN TRY_CAST(scan_code AS DECIMAL(38,0)) END AS code_value
  FROM daily_sales WHERE scan_code IS NOT NULL GROUP BY scan_code)
SELECT c.scan_code, c.code_value, c.n_rows, COUNT(a.scan_code) AS n_articles
FROM codes c LEFT JOIN articles a ON CAST(a.scan_code AS DECIMAL(38,0)) = c.code_value
GROUP BY c.scan_code, c.code_value, c.n_rows"""

_SEGMENT_LINES = """
sites_ok AS (
  SELECT site_num, customer_group FROM sites
  WHERE open_date < DATE '2022-01-16' AND (close_date IS NULL OR close_date > DATE '2022-01-16')
    AND ((banner IN ('Fresh Lane', 'Hometown Grocer', 'Green Basket') AND profile_code IN ('SP30'))
      OR (banner IN ('Corner Market', 'Thrift Cart', 'Pantry Depot', 'Stockroom Club', 'Prix Bas')
          AND profile_code IN ('SP20')))),
lines AS (SELECT DISTINCT ON (post_id) * FROM daily_sales),
seg AS (
  SELECT l.post_id, l.amount, c.week_end, c.fiscal_year, c.fiscal_period, c.fiscal_quarter,
         a.leaf_code, h.level2, h.level3, s.customer_group
  FROM lines l
  JOIN fiscal_calendar c ON l.sale_date = c.cal_date
  JOIN articles a ON regexp_full_match(l.scan_code, '[0-9]{1,38}')
                 AND CAST(a.scan_code AS DECIMAL(38,0)) = TRY_CAST(l.scan_code AS DECIMAL(38,0))
  JOIN merch_hierarchy h ON a.leaf_code = h.leaf_code
  JOIN sites_ok s ON l.site_num = s.site_num
  WHERE c.cal_year > 2017 AND c.week_end < DATE '2022-01-22')"""

WEEKLY_SALES_EXTRACT_SQL = _with(_SEGMENT_LINES) + """
SELECT week_end, CAST(SUM(amount) AS DOUBLE) AS sales,
  fiscal_year + fiscal_period / 13.0::DOUBLE AS year_period,
  fiscal_year + fiscal_quarter / 4.0::DOUBLE AS year_quarter
FROM seg WHERE level2 = 'Grocery' AND customer_group = 'Market'
GROUP BY week_end, fiscal_year, fiscal_period, fiscal_quarter"""

WEEKLY_SEGMENT_SERIES_SQL = _with(_SEGMENT_LINES) + """
SELECT level3, customer_group, week_end, CAST(SUM(amount) AS DOUBLE) AS sales
FROM seg WHERE level3 IS NOT NULL GROUP BY level3, customer_group, week_end"""

SALES_STAR_JOIN_SQL = """
SELECT d.post_id, d.sale_date, d.site_num, d.scan_code, d.amount, c.week_end, c.fiscal_year,
       a.leaf_code, h.level2, h.level3, s.banner, s.profile_code, s.customer_group
FROM daily_sales d
LEFT JOIN fiscal_calendar c ON d.sale_date = c.cal_date
LEFT JOIN articles a ON regexp_full_match(d.scan_code, '[0-9]{1,38}')
                    AND CAST(a.scan_code AS DECIMAL(38,0)) = TRY_CAST(d.scan_code AS DECIMAL(38,0))
LEFT JOIN merch_hierarchy h ON a.leaf_code = h.leaf_code
LEFT JOIN sites s ON d.site_num = s.site_num"""

LATE_POSTING_RESTATEMENTS_SQL = """
WITH lines AS (SELECT DISTINCT ON (post_id) post_id, sale_date, site_num, amount, posted_at FROM daily_sales)
SELECT l.site_num, c.week_end,
  CAST(SUM(l.amount) FILTER (WHERE l.posted_at < CAST(c.week_end + 3 AS TIMESTAMP)) AS DOUBLE) AS first_sales,
  CAST(SUM(l.amount) AS DOUBLE) AS final_sales,
  COUNT(*) FILTER (WHERE l.posted_at >= CAST(c.week_end + 3 AS TIMESTAMP)) AS n_late,
  MAX(l.posted_at) AS last_posted
FROM lines l JOIN fiscal_calendar c ON l.sale_date = c.cal_date
WHERE c.cal_year > 2017 AND c.week_end < DATE '2022-01-22'
GROUP BY l.site_num, c.week_end
HAVING COUNT(*) FILTER (WHERE l.posted_at >= CAST(c.week_end + 3 AS TIMESTAMP)) > 0"""


# Customer-group series: the extract's qualifying lines without its level2 and
# customer_group filters, summed per customer_group and week.
_GROUP_SERIES = """
store_series AS (
  SELECT customer_group, week_end, CAST(SUM(amount) AS DOUBLE) AS sales
  FROM seg GROUP BY customer_group, week_end)"""

TREND_BACKTEST_BY_GROUP_SQL = _with(
    _SEGMENT_LINES, _GROUP_SERIES,
    _SERIES_CHAIN.replace("site_num", "customer_group"),
    _FOLD_METRICS.replace("site_num", "customer_group"),
) + "\nSELECT customer_group, test_MAPE, test_RMSE, n_folds FROM mean_metrics"

# Segment series for the selection jobs, one per (level3, customer_group), carried through
# the series chain as one struct key.
_SEGMENT_KEYED = """
store_series AS (
  SELECT {'level3': level3, 'customer_group': customer_group} AS skey, week_end,
         CAST(SUM(amount) AS DOUBLE) AS sales
  FROM seg WHERE level3 IS NOT NULL GROUP BY level3, customer_group, week_end)"""

_SEGMENT_BACKTEST = (_SEGMENT_LINES, _SEGMENT_KEYED, _SERIES_CHAIN.replace("site_num", "skey"),
                     _FOLD_METRICS.replace("site_num", "skey"))

MODEL_SELECTION_RUN_SQL = _with(*_SEGMENT_BACKTEST) + """
SELECT skey.level3 AS level3, skey.customer_group AS customer_group, config_name, metric, score,
       selected_on FROM winners"""

REFIT_FORECAST_RUN_SQL = _with(*_SEGMENT_BACKTEST) + """
SELECT f.skey.level3 AS level3, f.skey.customer_group AS customer_group, w.config_name,
  DATE '2022-01-16' AS run_date, CAST(s.step AS INTEGER) AS forecast_step,
  CAST(f.last_week + 7 * s.step AS DATE) AS ts,
  GREATEST(0.0, f.a + f.b * date_diff('day', f.first_week, CAST(f.last_week + 7 * s.step AS DATE)) / 365.25) AS forecast
FROM trend_fits f JOIN winners w USING (skey),
     LATERAL (SELECT CAST(UNNEST(range(1, 13)) AS INTEGER) AS step) s
WHERE f.n_train >= 2 AND f.b IS NOT NULL"""

WINNER_ERROR_REPORTS_SQL = _with(*_SEGMENT_BACKTEST, _PERIOD_SUMS.replace("site_num", "skey")) + """,
horizon AS (
  SELECT skey, split_num,
    SUM(actual) FILTER (WHERE actual IS NOT NULL AND forecast IS NOT NULL) AS a_sum,
    SUM(forecast) FILTER (WHERE actual IS NOT NULL AND forecast IS NOT NULL) AS f_sum,
    COUNT(*) FILTER (WHERE actual IS NOT NULL AND forecast IS NOT NULL) AS n
  FROM errors GROUP BY ALL),
periods AS (
  SELECT skey, train_end_date, split_num, """ + ", ".join(
    [f"MAX(a_sum - f_sum) FILTER (WHERE period = {k}) AS e_{k}" for k in range(1, 4)]
    + [f"MAX(CASE WHEN n > 0 AND a_sum <> 0 THEN (a_sum - f_sum) / a_sum END) FILTER (WHERE period = {k}) AS pe_{k}" for k in range(1, 4)]
) + """
  FROM period_sums GROUP BY skey, train_end_date, split_num)
SELECT p.skey.level3 AS level3, p.skey.customer_group AS customer_group, p.split_num,
  p.train_end_date, e_1, e_2, e_3, pe_1, pe_2, pe_3, h.a_sum - h.f_sum AS e,
  CASE WHEN h.n > 0 AND h.a_sum <> 0 THEN (h.a_sum - h.f_sum) / h.a_sum END AS pe
FROM periods p JOIN horizon h USING (skey, split_num)"""

FORECAST_BIAS_BY_STEP_SQL = _with(*_SEGMENT_BACKTEST) + """
SELECT w.skey.level3 AS level3, w.skey.customer_group AS customer_group, w.config_name,
  e.forecast_step, AVG(e.pe) AS bias, CAST(COUNT(e.pe) AS INTEGER) AS n_folds
FROM winners w JOIN errors e USING (skey) GROUP BY w.skey, w.config_name, e.forecast_step"""

SEGMENT_COVERAGE_STATUS_SQL = _with(*_SEGMENT_BACKTEST) + _COVERAGE.replace(
    "m.site_num,", "m.skey.level3 AS level3, m.skey.customer_group AS customer_group,").replace("site_num", "skey")


def _segment_backtest_at(as_of: str, week_cut: str, select: str) -> str:
    """A subquery over the segment backtest at another selection date: ``as_of`` decides
    eligible sites and selected_on, ``week_cut`` ends as_of's fiscal week (weeks before it
    count). Its CTEs are scoped inside the subquery, so several dates can share a statement."""
    parts = [p.replace("DATE '2022-01-16'", f"DATE '{as_of}'").replace(
        "DATE '2022-01-22'", f"DATE '{week_cut}'") for p in _SEGMENT_BACKTEST]
    return "(" + _with(*parts) + "\n" + select + ")"


# Monitoring inputs: winners selected on 2021-01-17 (weeks to 2021-01-16), refit on the whole
# series then, forecasts for twelve weeks, and the segment's weekly sales known by 2022-01-16.
_MONITOR = """
sel_old AS """ + _segment_backtest_at("2021-01-17", "2021-01-23", "SELECT * FROM winners") + """,
fits_old AS """ + _segment_backtest_at("2021-01-17", "2021-01-23", "SELECT * FROM trend_fits") + """,
published AS (
  SELECT f.skey, CAST(f.last_week + 7 * s.step AS DATE) AS ts,
    GREATEST(0.0, f.a + f.b * date_diff('day', f.first_week, CAST(f.last_week + 7 * s.step AS DATE)) / 365.25) AS forecast
  FROM fits_old f JOIN sel_old w USING (skey),
       LATERAL (SELECT CAST(UNNEST(range(1, 13)) AS INTEGER) AS step) s
  WHERE f.n_train >= 2 AND f.b IS NOT NULL),
actuals AS (""" + _with(_SEGMENT_LINES) + """
  SELECT {'level3': level3, 'customer_group': customer_group} AS skey, week_end,
         CAST(SUM(amount) AS DOUBLE) AS actual
  FROM seg WHERE level3 IS NOT NULL GROUP BY level3, customer_group, week_end),
monitor AS (
  SELECT p.skey, p.ts, p.forecast, a.actual,
         CASE WHEN a.actual <> 0 THEN ABS(a.actual - p.forecast) / ABS(a.actual) END AS ape
  FROM published p LEFT JOIN actuals a ON a.skey = p.skey AND a.week_end = p.ts),
flags AS (
  SELECT w.skey, w.config_name, w.metric, w.score, w.selected_on, r.recent_MAPE,
    date_diff('day', w.selected_on, DATE '2022-01-16') > 365 AS too_old,
    COALESCE(r.recent_MAPE > 1.5 * w.score, FALSE) AS degraded
  FROM sel_old w
  LEFT JOIN (SELECT skey, 100 * AVG(ape) AS recent_MAPE FROM monitor GROUP BY skey) r USING (skey))"""

FORECAST_ACCURACY_MONITOR_SQL = _with(_MONITOR) + """
SELECT skey.level3 AS level3, skey.customer_group AS customer_group, ts, forecast, actual, ape
FROM monitor"""

RESELECTION_CHECK_SQL = _with(_MONITOR) + """
SELECT skey.level3 AS level3, skey.customer_group AS customer_group, config_name, score,
       recent_MAPE, too_old, degraded, too_old OR degraded AS reselect
FROM flags"""

PARTIAL_RESELECTION_MERGE_SQL = _with(_MONITOR, """
sel_new AS """ + _segment_backtest_at("2022-01-16", "2022-01-22", "SELECT * FROM winners")) + """
SELECT f.skey.level3 AS level3, f.skey.customer_group AS customer_group,
  CASE WHEN n.skey IS NOT NULL AND (f.too_old OR f.degraded) THEN n.config_name ELSE f.config_name END AS config_name,
  CASE WHEN n.skey IS NOT NULL AND (f.too_old OR f.degraded) THEN n.metric ELSE f.metric END AS metric,
  CASE WHEN n.skey IS NOT NULL AND (f.too_old OR f.degraded) THEN n.score ELSE f.score END AS score,
  CASE WHEN n.skey IS NOT NULL AND (f.too_old OR f.degraded) THEN n.selected_on ELSE f.selected_on END AS selected_on
FROM flags f LEFT JOIN sel_new n USING (skey)"""
