"""Reference SQL (DuckDB dialect) for the sales reconciliation and the two planning comparisons."""

EXTRACT_SALES_RECONCILIATION_SQL = """
WITH lines AS (SELECT DISTINCT ON (post_id) * FROM daily_sales),
coded AS (
  SELECT *, CASE WHEN regexp_full_match(scan_code, '[0-9]{1,38}') THEN TRY_CAST(scan_code AS DECIMAL(38,0)) END AS code FROM lines),
listings AS (
  SELECT CAST(a.scan_code AS DECIMAL(38,0)) AS code, COUNT(DISTINCT h.leaf_code) AS leaves,
         COUNT(DISTINCT h.leaf_code) FILTER (WHERE h.level2 = 'Grocery') AS chosen
  FROM articles a LEFT JOIN merch_hierarchy h ON a.leaf_code = h.leaf_code GROUP BY 1),
judged AS (
  SELECT c.week_end, l.amount, g.chosen, CASE
    WHEN c.cal_date IS NULL THEN 'not_in_calendar'
    WHEN c.cal_year <= 2017 THEN 'too_old'
    WHEN c.week_end >= DATE '2022-01-22' THEN 'open_week'
    WHEN l.code IS NULL THEN 'bad_scan_code'
    WHEN g.code IS NULL THEN 'unknown_article'
    WHEN g.leaves = 0 THEN 'unknown_leaf'
    WHEN g.chosen = 0 THEN 'other_level2'
    WHEN s.site_num IS NULL THEN 'unknown_site'
    WHEN s.customer_group <> 'Market' THEN 'other_group'
    WHEN NOT COALESCE(s.open_date < DATE '2022-01-16' AND (s.close_date IS NULL OR s.close_date > DATE '2022-01-16'), FALSE)
      THEN 'inactive_site'
    WHEN NOT ((s.banner IN ('Fresh Lane', 'Hometown Grocer', 'Green Basket') AND s.profile_code = 'SP30')
      OR (s.banner IN ('Corner Market', 'Thrift Cart', 'Pantry Depot', 'Stockroom Club', 'Prix Bas') AND s.profile_code = 'SP20'))
      THEN 'ineligible_site'
    ELSE 'kept' END AS reason
  FROM coded l LEFT JOIN fiscal_calendar c ON l.sale_date = c.cal_date
  LEFT JOIN listings g ON l.code = g.code LEFT JOIN sites s ON l.site_num = s.site_num),
counted AS (
  SELECT week_end, reason, 1 AS n, amount FROM judged
  UNION ALL SELECT week_end, 'listed_again', chosen - 1, amount * (chosen - 1) FROM judged WHERE reason = 'kept' AND chosen > 1)
SELECT week_end, reason, CAST(SUM(n) AS BIGINT) AS n_lines, COALESCE(SUM(amount), 0) AS amount
FROM counted GROUP BY week_end, reason"""

# Lines of eligible stores and listed articles, whatever day the stores are judged on.
_SEGMENT_LINES = """
lines AS (
  SELECT l.post_id, l.posted_at, l.amount, c.week_end, h.level3, s.*
  FROM (SELECT DISTINCT ON (post_id) * FROM daily_sales) l
  JOIN fiscal_calendar c ON l.sale_date = c.cal_date AND c.cal_year > 2017
  JOIN (SELECT DISTINCT scan_code, leaf_code FROM articles) a ON regexp_full_match(l.scan_code, '[0-9]{1,38}')
    AND CAST(a.scan_code AS DECIMAL(38,0)) = TRY_CAST(l.scan_code AS DECIMAL(38,0))
  JOIN merch_hierarchy h ON a.leaf_code = h.leaf_code AND h.level3 IS NOT NULL
  JOIN sites s ON l.site_num = s.site_num
    AND ((s.banner IN ('Fresh Lane', 'Hometown Grocer', 'Green Basket') AND s.profile_code = 'SP30')
      OR (s.banner IN ('Corner Market', 'Thrift Cart', 'Pantry Depot', 'Stockroom Club', 'Prix Bas') AND s.profile_code = 'SP20'))),
mask_weeks AS (
  SELECT DISTINCT c.week_end FROM fiscal_calendar c JOIN anomaly_windows w ON c.week_end BETWEEN w.start_date AND w.end_date
  WHERE w.delta IS NULL AND (w.metric IS NULL OR w.metric = 'sales'))"""

GRANULARITY_COMPARISON_SQL = "WITH " + _SEGMENT_LINES + """,
active AS (
  SELECT * FROM lines WHERE week_end < DATE '2022-01-22' AND open_date < DATE '2022-01-16'
    AND (close_date IS NULL OR close_date > DATE '2022-01-16')),
weekly AS (
  SELECT g.granularity, g.series, week_end, CAST(SUM(amount) AS DOUBLE) AS sales
  FROM active, LATERAL (VALUES ('total', ''), ('customer_group', customer_group), ('level3', level3),
    ('segment', level3 || '|' || customer_group), ('site', site_num), ('site_level3', site_num || '|' || level3)) g(granularity, series)
  GROUP BY ALL),
bounds AS (SELECT granularity, series, MIN(week_end) AS first_week, MAX(week_end) AS last_week FROM weekly GROUP BY ALL),
cuts AS (
  SELECT CAST(last_week - INTERVAL 7 DAY * (12 + 3 * j) AS DATE) AS cut FROM bounds, range(18) r(j)
  WHERE granularity = 'total' AND date_diff('day', first_week, last_week) / 7 + 1 - 12 - 3 * j >= 128),
known AS (
  SELECT b.granularity, b.series, c.cut, ANY_VALUE(b.first_week) AS first_week,
    date_diff('day', ANY_VALUE(b.first_week), LEAST(c.cut, ANY_VALUE(b.last_week))) / 7 + 1 AS n_weeks,
    regr_slope(w.sales, date_diff('day', b.first_week, w.week_end) / 365.25) AS slope,
    regr_intercept(w.sales, date_diff('day', b.first_week, w.week_end) / 365.25) AS intercept
  FROM bounds b CROSS JOIN cuts c JOIN weekly w ON w.granularity = b.granularity AND w.series = b.series AND w.week_end <= c.cut
  WHERE w.sales IS NOT NULL AND w.week_end NOT IN (SELECT week_end FROM mask_weeks) GROUP BY b.granularity, b.series, c.cut),
tested AS (
  SELECT b.granularity, b.series, c.cut, CAST(c.cut + INTERVAL 7 DAY * k AS DATE) AS week_end
  FROM bounds b CROSS JOIN cuts c, range(1, 13) r(k)),
found AS (
  SELECT t.granularity, t.cut, t.week_end, COALESCE(w.sales, 0) AS actual,
    CASE WHEN n_weeks >= 128 THEN GREATEST(COALESCE(intercept + slope * date_diff('day', k.first_week, t.week_end) / 365.25, 0), 0)
         ELSE 0 END AS forecast
  FROM tested t LEFT JOIN known k USING (granularity, series, cut) LEFT JOIN weekly w USING (granularity, series, week_end)
  WHERE t.week_end NOT IN (SELECT week_end FROM mask_weeks)),
weeks AS (
  SELECT granularity, cut, week_end, SUM(ABS(actual - forecast)) AS own_error, SUM(ABS(actual)) AS own_actual,
         ABS(SUM(actual) - SUM(forecast)) AS total_error, ABS(SUM(actual)) AS total_actual
  FROM found GROUP BY ALL)
SELECT n.granularity, n.n_series, SUM(own_error) / NULLIF(SUM(own_actual), 0) AS own_wape,
       SUM(total_error) / NULLIF(SUM(total_actual), 0) AS total_wape
FROM (SELECT granularity, COUNT(*) AS n_series FROM bounds GROUP BY ALL) n LEFT JOIN weeks USING (granularity) GROUP BY ALL"""

FORECAST_CADENCE_REPLAY_SQL = "WITH " + _SEGMENT_LINES + """,
runs AS (
  SELECT CAST(DATE '2021-01-17' + INTERVAL 7 DAY * (c * k) AS DATE) AS run, c AS cadence
  FROM (VALUES (1), (4), (12)) v(c), range(48) r(k) WHERE c * k < 48),
known AS (
  SELECT level3, customer_group, run, week_end, CAST(SUM(amount) AS DOUBLE) AS sales
  FROM lines JOIN (SELECT DISTINCT run FROM runs) ON posted_at < run + INTERVAL 6 HOUR AND week_end < run + INTERVAL 6 DAY
    AND open_date < run AND (close_date IS NULL OR close_date > run) GROUP BY ALL),
timed AS (
  SELECT *, MIN(week_end) OVER (PARTITION BY level3, customer_group, run) AS first_week FROM known),
fits AS (
  SELECT level3, customer_group, run, ANY_VALUE(first_week) AS first_week,
    regr_slope(sales, date_diff('day', first_week, week_end) / 365.25) AS slope,
    regr_intercept(sales, date_diff('day', first_week, week_end) / 365.25) AS intercept
  FROM timed WHERE sales IS NOT NULL AND week_end NOT IN (SELECT week_end FROM mask_weeks)
  GROUP BY level3, customer_group, run HAVING COUNT(DISTINCT week_end) >= 2),
final AS (
  SELECT level3, customer_group, week_end, CAST(SUM(amount) AS DOUBLE) AS actual FROM lines
  WHERE week_end < DATE '2022-01-22' AND open_date < DATE '2022-01-16' AND (close_date IS NULL OR close_date > DATE '2022-01-16')
  GROUP BY ALL),
ahead AS (
  SELECT level3, customer_group, cadence, CAST(run + INTERVAL 1 DAY * (6 + 7 * k) AS DATE) AS week_end,
    GREATEST(intercept + slope * date_diff('day', first_week, run + INTERVAL 1 DAY * (6 + 7 * k)) / 365.25, 0) AS forecast
  FROM fits JOIN runs USING (run), range(12) r(k) WHERE k < cadence)
SELECT level3, customer_group, cadence, COUNT(*)::INT AS n_forecasts, COUNT(actual)::INT AS n_scored,
  100 * AVG(ABS((actual - forecast) / NULLIF(actual, 0))) AS test_MAPE, SQRT(AVG((actual - forecast) ** 2)) AS test_RMSE
FROM ahead LEFT JOIN final USING (level3, customer_group, week_end) GROUP BY ALL"""
