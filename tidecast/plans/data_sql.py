"""Reference SQL (DuckDB dialect) for the validation and upload jobs."""

_FACT_CHECKS = [
    ("null_scan_code", "scan_code IS NULL"),
    ("non_digit_scan_code", "scan_code IS NOT NULL AND NOT regexp_full_match(scan_code, '[0-9]{1,38}')"),
    ("unknown_scan_code", "regexp_full_match(scan_code, '[0-9]{1,38}') AND NOT EXISTS "
                          "(SELECT 1 FROM codes WHERE c = TRY_CAST(scan_code AS DECIMAL(38,0)))"),
    ("null_amount", "amount IS NULL"),
    ("unknown_site", "s_site IS NULL"),
    ("outside_site_dates", "COALESCE(s_site IS NOT NULL AND s_open IS NOT NULL AND "
                           "(sale_date < s_open OR (s_close IS NOT NULL AND sale_date > s_close)), FALSE)"),
    ("not_in_calendar", "NOT EXISTS (SELECT 1 FROM fiscal_calendar WHERE cal_date = sale_date)"),
]

SALES_INPUT_VALIDATION_SQL = """
WITH lines AS (
  SELECT post_id, ANY_VALUE(sale_date) AS sale_date, ANY_VALUE(site_num) AS site_num,
         ANY_VALUE(scan_code) AS scan_code, ANY_VALUE(amount) AS amount, COUNT(*) AS copies
  FROM daily_sales GROUP BY post_id),
codes AS (SELECT DISTINCT CAST(scan_code AS DECIMAL(38,0)) AS c FROM articles),
st AS (SELECT site_num AS s_site, MIN(open_date) AS s_open, MAX(close_date) AS s_close
       FROM sites GROUP BY site_num),
f AS (SELECT * FROM lines l LEFT JOIN st ON l.site_num = st.s_site)
SELECT 'repeated_post_id' AS "check", 'daily_sales' AS table_name,
       CAST(COALESCE(SUM(copies - 1), 0) AS BIGINT) AS n_rows FROM f
""" + "".join(
    f"UNION ALL SELECT '{name}', 'daily_sales', CAST(COUNT(*) FILTER (WHERE {cond}) AS BIGINT) FROM f\n"
    for name, cond in _FACT_CHECKS) + """
UNION ALL SELECT 'repeated_article_code', 'articles', CAST(COALESCE(SUM(n), 0) AS BIGINT)
  FROM (SELECT COUNT(*) AS n FROM articles GROUP BY scan_code HAVING COUNT(*) > 1)
UNION ALL SELECT 'null_leaf', 'articles', CAST(COUNT(*) FILTER (WHERE leaf_code IS NULL) AS BIGINT) FROM articles
UNION ALL SELECT 'orphan_leaf', 'articles', CAST(COUNT(*) AS BIGINT) FROM articles
  WHERE leaf_code IS NOT NULL AND leaf_code NOT IN (SELECT leaf_code FROM merch_hierarchy)
UNION ALL SELECT 'repeated_site', 'sites', CAST(COALESCE(SUM(n), 0) AS BIGINT)
  FROM (SELECT COUNT(*) AS n FROM sites GROUP BY site_num HAVING COUNT(*) > 1)
UNION ALL SELECT 'repeated_leaf', 'merch_hierarchy', CAST(COALESCE(SUM(n), 0) AS BIGINT)
  FROM (SELECT COUNT(*) AS n FROM merch_hierarchy GROUP BY leaf_code HAVING COUNT(*) > 1)
"""

CSV_SERIES_LOAD_SQL = """
WITH parsed AS (
  SELECT upload_id, series_name,
    COALESCE(
      CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN TRY_STRPTIME(date_text, '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(date_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
           THEN TRY_STRPTIME(date_text, '%m/%d/%Y') END,
      CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN TRY_STRPTIME(date_text, '%Y-%m-%d %H:%M:%S') END) AS ts,
    CASE WHEN regexp_full_match(trim(value_text), '[+-]?[0-9]+(\\.[0-9]+)?')
         THEN CAST(trim(value_text) AS DOUBLE) END AS y
  FROM uploaded_series)
SELECT series_name, ts, arg_max_null(y, upload_id) AS y, MAX(upload_id) AS upload_id
FROM parsed WHERE ts IS NOT NULL GROUP BY series_name, ts"""
