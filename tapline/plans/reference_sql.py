"""DuckDB statements of what the queries return, used by the tests as independent oracles.

Each statement runs over the landed tables registered as views under their own names. The
shared readers (conformed_sales.sql) restate the till-file and API-batch parsing in SQL.
"""

from __future__ import annotations

from pathlib import Path

_SQL = Path(__file__).parent / "sql"


def _join(ctes: str, select: str) -> str:
    """ctes, then select; a select that starts with its own WITH continues the CTE list."""
    body = select.lstrip()
    if body.startswith("WITH "):
        return ctes.rstrip() + ",\n" + body[len("WITH "):]
    return ctes + "\n" + body


def _sales(select: str) -> str:
    return _join((_SQL / "conformed_sales.sql").read_text(), select)


def _menu(select: str) -> str:
    return _join((_SQL / "menu_and_stock.sql").read_text(), select)


def _both(select: str) -> str:
    """Sales and menu/stock CTEs together (the second file's WITH becomes a continuation)."""
    menu = (_SQL / "menu_and_stock.sql").read_text().split("WITH", 1)[1]
    return _join((_SQL / "conformed_sales.sql").read_text().rstrip() + ",\n" + menu, select)


INGEST_TILL_FILES_SQL = _sales("SELECT time, drink, amount, location FROM till_sales")
INGEST_POS_BATCHES_SQL = _sales("SELECT time, drink, amount, location FROM api_sales")
SALES_REJECTS_SQL = _sales(
    "SELECT line_id, file_id, location, line_no, line, reason FROM till_checked WHERE reason IS NOT NULL")
HOURLY_REVENUE_BY_BAR_SQL = _sales("""
SELECT location, date_trunc('hour', time) AS hour_start, strftime(date_trunc('hour', time), '%Y-%m-%dT%H:%M:%S') AS date_id,
       count(*) AS sales, sum(amount) AS revenue
FROM sales GROUP BY ALL""")
DAILY_REVENUE_BY_BAR_SQL = _sales("""
SELECT location, time::DATE AS day, count(*) AS sales, sum(amount) AS revenue, sum(amount) / count(*) AS avg_amount
FROM sales GROUP BY ALL""")
REVENUE_BY_ISO_WEEK_SQL = _sales("""
SELECT location, year(time)::INT AS year, weekofyear(time)::INT AS week_number, count(*) AS sales, sum(amount) AS revenue
FROM sales GROUP BY ALL""")
TOP_DRINKS_PER_BAR_SQL = _sales("""
SELECT location, rank::INT AS rank, drink, sales, revenue FROM (
  SELECT location, drink, count(*) AS sales, sum(amount) AS revenue,
         row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, drink) AS rank
  FROM sales GROUP BY location, drink) WHERE rank <= 10""")
MONTHLY_BAR_RANK_SQL = _sales("""
SELECT month, location, revenue, revenue / sum(revenue) OVER (PARTITION BY month) AS share,
       (rank() OVER (PARTITION BY month ORDER BY revenue DESC))::INT AS rank
FROM (SELECT strftime(time, '%Y-%m') AS month, location, sum(amount) AS revenue FROM sales GROUP BY ALL)""")
PRICE_HISTORY_SQL = _sales("""
SELECT location, drink, amount, min(time) AS first_time, max(time) AS last_time, count(*) AS sales
FROM sales GROUP BY ALL""")
DRINK_FIRST_SOLD_SQL = _sales("""
SELECT drink, min(time) AS first_sold, min(location) FILTER (WHERE time = first_t) AS first_location,
       max(time) AS last_sold, count(*) AS sales, count(DISTINCT location) AS locations
FROM (SELECT *, min(time) OVER (PARTITION BY drink) AS first_t FROM sales) GROUP BY drink""")
MEDIAN_AMOUNT_BY_DRINK_SQL = _sales("""
SELECT drink, count(*) AS sales, median(amount) AS median_amount, min(amount) AS min_amount, max(amount) AS max_amount
FROM sales GROUP BY drink""")
FEED_GAP_DAYS_SQL = _sales("""
SELECT location, day::DATE AS day FROM (
  SELECT location, unnest(generate_series(min(time)::DATE, max(time)::DATE, INTERVAL 1 DAY)) AS day
  FROM sales GROUP BY location)
WHERE (location, day::DATE) NOT IN (SELECT (location, time::DATE) FROM sales)""")
DUPLICATE_SALE_COUNTS_SQL = _sales("""
SELECT p.location, p.passing_lines, s.distinct_sales, p.passing_lines - s.distinct_sales AS collapsed
FROM (SELECT location, count(DISTINCT line_id) AS passing_lines FROM till_checked WHERE is_data AND reason IS NULL GROUP BY 1) p
JOIN (SELECT location, count(*) AS distinct_sales FROM till_sales GROUP BY 1) s USING (location)""")
FEED_FILE_AUDIT_SQL = _sales("""
SELECT f.file_id, coalesce(a.lines, 0) AS lines, coalesce(a.data_lines, 0) AS data_lines,
       coalesce(a.passing, 0) AS passing, coalesce(a.data_lines, 0) - coalesce(a.passing, 0) AS rejected,
       a.first_sale, a.last_sale, f.received_at
FROM feed_files f LEFT JOIN (
  SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE is_data) AS data_lines,
         count(*) FILTER (WHERE is_data AND reason IS NULL) AS passing,
         min(time) FILTER (WHERE is_data AND reason IS NULL)::TIMESTAMP AS first_sale,
         max(time) FILTER (WHERE is_data AND reason IS NULL)::TIMESTAMP AS last_sale
  FROM till_checked GROUP BY file_id) a USING (file_id)""")
POS_BATCH_RESENDS_SQL = """
WITH b AS (SELECT DISTINCT batch_id, bar, body, received_at FROM pos_batches),
f AS (SELECT bar, body, arg_min(batch_id, (received_at, batch_id)) AS original_batch_id,
             min(received_at) AS first_at FROM b GROUP BY bar, body)
SELECT b.batch_id, f.original_batch_id, date_diff('second', f.first_at, b.received_at) AS delay_seconds
FROM b JOIN f USING (bar, body) WHERE b.batch_id <> f.original_batch_id"""

STAGE_GLASSES_SQL = _menu("SELECT glass FROM glass_stage")
STAGE_MENU_SQL = _menu("SELECT glass, drink FROM menu_stage")
STAGE_STOCK_SQL = _menu("SELECT glass_type, stock, bar, counted_at FROM stock_stage")
LOAD_BARS_SQL = _menu("SELECT id, bar FROM bars")
LOAD_GLASSES_SQL = _menu("SELECT id, glass FROM glasses")
LOAD_COCKTAILS_SQL = _menu("SELECT id, glass_id, drink FROM cocktails")
MENU_RESPONSE_ERRORS_SQL = _menu(
    "SELECT response_id, endpoint, request_key, fetched_at, status, reason FROM resp WHERE reason IS NOT NULL")
STOCK_VALIDATION_REPORT_SQL = _menu("""
SELECT bar, column_name, check_name, count(*) AS failures FROM (
  SELECT bar, 'glass_type' AS column_name, 'not_null' AS check_name FROM stock_records WHERE glass_missing
  UNION ALL SELECT bar, 'bar', 'not_null' FROM stock_records WHERE bar_missing
  UNION ALL SELECT bar, 'stock', 'not_null' FROM stock_records WHERE stock_missing
  UNION ALL SELECT bar, 'stock', 'type' FROM stock_records WHERE stock_bad
  UNION ALL SELECT bar, 'stock', 'gt_-1' FROM stock_records WHERE stock IS NOT NULL AND stock <= -1)
GROUP BY ALL""")
STOCK_CHANGES_SQL = _menu("""
SELECT bar, glass_type, counted_at, stock, prev_counted_at, prev_stock, stock - prev_stock AS change FROM (
  SELECT bar, glass_type, counted_at, stock,
         lag(counted_at) OVER w AS prev_counted_at, lag(stock) OVER w AS prev_stock
  FROM (SELECT bar, glass_type, counted_at, max(stock) AS stock FROM stock_stage GROUP BY ALL)
  WINDOW w AS (PARTITION BY bar, glass_type ORDER BY counted_at))
WHERE prev_counted_at IS NOT NULL""")
STOCK_HISTORY_SCD2_SQL = _menu("""
SELECT bar, glass_type, stock, counted_at AS valid_from,
       lead(counted_at) OVER (PARTITION BY bar, glass_type ORDER BY counted_at) AS valid_to,
       lead(counted_at) OVER (PARTITION BY bar, glass_type ORDER BY counted_at) IS NULL AS is_current
FROM (
  SELECT *, lag(stock) OVER (PARTITION BY bar, glass_type ORDER BY counted_at) AS prev
  FROM (SELECT bar, glass_type, counted_at, max(stock) AS stock FROM stock_stage GROUP BY ALL))
WHERE prev IS NULL OR prev <> stock""")
UNMATCHED_SALES_SQL = _both("""
SELECT location, drink, reason, count(*) AS sales, sum(amount) AS amount FROM (
  SELECT location, drink, amount,
         CASE WHEN location NOT IN (SELECT bar FROM bars) THEN 'unknown_bar'
              WHEN drink NOT IN (SELECT drink FROM cocktails) THEN 'unlisted_drink' END AS reason
  FROM sales) WHERE reason IS NOT NULL GROUP BY ALL""")
AMBIGUOUS_DRINKS_SQL = _both("""
SELECT c.drink, count(*)::INT AS glass_count, list_sort(list(g.glass)) AS glasses,
       (SELECT count(*) FROM sales s WHERE s.drink = c.drink) AS sales
FROM cocktails c JOIN glasses g ON g.id = c.glass_id GROUP BY c.drink HAVING count(*) >= 2""")
REVENUE_BY_GLASS_SQL = _both("""
SELECT g.glass, count(*) AS sales, sum(s.amount::DECIMAL(18,2)) AS revenue,
       count(DISTINCT s.location) AS bars, count(DISTINCT s.drink) AS drinks
FROM sales s JOIN bars b ON b.bar = s.location JOIN cocktails c ON c.drink = s.drink
JOIN glasses g ON g.id = c.glass_id GROUP BY g.glass""")
BAR_MENU_COVERAGE_SQL = _both("""
SELECT location, (SELECT count(DISTINCT drink) FROM cocktails) AS menu_drinks,
       count(DISTINCT drink) FILTER (WHERE drink IN (SELECT drink FROM cocktails)) AS sold_menu_drinks,
       count(DISTINCT drink) FILTER (WHERE drink IN (SELECT drink FROM cocktails))
         / (SELECT count(DISTINCT drink) FROM cocktails) AS coverage,
       count(*) FILTER (WHERE drink NOT IN (SELECT drink FROM cocktails)) AS unlisted_sales
FROM sales GROUP BY location""")

WEEKDAY_HOUR_PROFILE_SQL = _sales("""
WITH span AS (SELECT location, unnest(generate_series(min(time)::DATE, max(time)::DATE, INTERVAL 1 DAY)) AS day
              FROM sales GROUP BY location),
weeks AS (SELECT location, dayname(day) AS day_name, count(*) AS weeks FROM span GROUP BY ALL)
SELECT s.location, s.day_name, s.hour, s.sales, s.revenue, s.sales / w.weeks AS avg_sales
FROM (SELECT location, dayname(time) AS day_name, hour(time)::INT AS hour, count(*) AS sales, sum(amount) AS revenue
      FROM sales GROUP BY ALL) s JOIN weeks w USING (location, day_name)""")
MOVING_AVG_DAILY_REVENUE_SQL = _sales("""
WITH span AS (SELECT location, unnest(generate_series(min(time)::DATE, max(time)::DATE, INTERVAL 1 DAY))::DATE AS day
              FROM sales GROUP BY location),
daily AS (SELECT location, time::DATE AS day, sum(amount) AS revenue FROM sales GROUP BY ALL),
filled AS (SELECT s.location, s.day, coalesce(d.revenue, 0.0) AS revenue FROM span s LEFT JOIN daily d USING (location, day))
SELECT location, day, revenue,
       avg(revenue) OVER (PARTITION BY location ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM filled""")
LATE_FILES_SQL = _sales("""
SELECT f.file_id,
       array_to_string(list_transform(regexp_extract_all(f.location, '\\p{L}+|\\P{L}+'),
           lambda t: upper(substr(t, 1, 1)) || lower(substr(t, 2))), '') AS location,
       p.last_sale, f.received_at, (date_diff('second', p.last_sale, f.received_at) // 3600)::BIGINT AS delay_hours
FROM feed_files f JOIN (SELECT file_id, max(time)::TIMESTAMP AS last_sale FROM till_checked
                        WHERE is_data AND reason IS NULL GROUP BY file_id) p USING (file_id)
WHERE date_diff('second', p.last_sale, f.received_at) // 3600 > 72""")
CASE_VARIANT_NAMES_SQL = _sales("""
SELECT name, count(*)::INT AS spellings, list_sort(list(raw_drink)) AS variants, sum(lines) AS lines FROM (
  SELECT raw_drink, array_to_string(list_transform(regexp_extract_all(raw_drink, '\\p{L}+|\\P{L}+'),
             lambda t: upper(substr(t, 1, 1)) || lower(substr(t, 2))), '') AS name, count(DISTINCT line_id) AS lines
  FROM till_checked WHERE is_data AND reason IS NULL GROUP BY raw_drink)
GROUP BY name HAVING count(*) >= 2""")
RESENT_FILES_SQL = """
WITH content AS (SELECT DISTINCT file_id, line_no, line FROM till_lines),
files AS (SELECT f.file_id, f.location, f.received_at, list_sort(list((c.line_no, c.line))) AS body
          FROM feed_files f JOIN content c USING (file_id) GROUP BY ALL),
firsts AS (SELECT location, body, arg_min(file_id, (received_at, file_id)) AS original_file_id,
                  min(received_at) AS original_received_at FROM files GROUP BY ALL)
SELECT f.file_id, o.original_file_id, f.received_at, o.original_received_at
FROM files f JOIN firsts o USING (location, body) WHERE f.file_id <> o.original_file_id"""
REVENUE_ROLLUP_MONTH_SQL = _both("""
WITH fact AS (SELECT s.location AS bar, g.glass, s.drink, s.time AS date, s.amount::DECIMAL(18,2) AS amount
              FROM sales s JOIN bars b ON b.bar = s.location JOIN cocktails c ON c.drink = s.drink
              JOIN glasses g ON g.id = c.glass_id)
SELECT strftime(date, '%Y-%m') AS month, bar, glass,
       CASE grouping(strftime(date, '%Y-%m'), bar, glass) WHEN 0 THEN 'detail' WHEN 1 THEN 'bar'
            WHEN 3 THEN 'month' WHEN 7 THEN 'total' END AS level,
       count(*) AS sales, sum(amount) AS revenue
FROM fact GROUP BY ROLLUP (strftime(date, '%Y-%m'), bar, glass)""")
GLASS_DEMAND_VS_STOCK_SQL = _both("""
WITH fact AS (SELECT s.location AS bar, g.glass, s.time AS date
              FROM sales s JOIN bars b ON b.bar = s.location JOIN cocktails c ON c.drink = s.drink
              JOIN glasses g ON g.id = c.glass_id),
demand AS (SELECT bar, glass, sum(n) AS sales, max(n) AS peak_day_sales
           FROM (SELECT bar, glass, date::DATE, count(*) AS n FROM fact GROUP BY ALL) GROUP BY ALL),
latest AS (SELECT bar, glass_type AS glass, arg_max(stock, (counted_at, stock)) AS latest_stock,
                  max(counted_at) AS latest_counted_at FROM stock_stage GROUP BY ALL)
SELECT coalesce(d.bar, l.bar) AS bar, coalesce(d.glass, l.glass) AS glass, coalesce(d.sales, 0) AS sales,
       coalesce(d.peak_day_sales, 0) AS peak_day_sales, l.latest_stock, l.latest_counted_at
FROM demand d FULL JOIN latest l ON d.bar = l.bar AND d.glass = l.glass""")
LOAD_FACT_SALES_SQL = _both("""
SELECT row_number() OVER (ORDER BY bar_id, cocktail_id, date, amount) AS id, bar_id, cocktail_id, date, amount FROM (
  SELECT b.id AS bar_id, c.id AS cocktail_id, s.time AS date, s.amount::DECIMAL(18,2) AS amount
  FROM sales s JOIN bars b ON b.bar = s.location JOIN cocktails c ON c.drink = s.drink)""")
ORPHAN_STOCK_ROWS_SQL = _menu("""
SELECT bar, glass_type, bar NOT IN (SELECT bar FROM bars) AS unknown_bar,
       glass_type NOT IN (SELECT glass FROM glasses) AS unknown_glass,
       count(*) AS rows, min(counted_at) AS first_counted_at, max(counted_at) AS last_counted_at
FROM stock_stage WHERE bar NOT IN (SELECT bar FROM bars) OR glass_type NOT IN (SELECT glass FROM glasses)
GROUP BY ALL""")

STREAM_LAND_LINES_SQL = "SELECT DISTINCT line_id, file_id, feed, line_no, line, received_at FROM till_lines"
STREAM_LATEST_STOCK_SQL = _menu("""
SELECT bar, glass_type, arg_max(stock, (counted_at, stock)) AS stock, max(counted_at) AS counted_at
FROM stock_stage GROUP BY ALL""")
AMOUNT_OUTLIERS_SQL = _sales("""
WITH med AS (SELECT drink, median(amount) AS med FROM sales GROUP BY drink HAVING count(*) >= 5),
dev AS (SELECT s.*, m.med, abs(s.amount - m.med) AS d FROM sales s JOIN med m USING (drink)),
mad AS (SELECT drink, median(d) AS mad FROM dev GROUP BY drink)
SELECT location, time, drink, amount, med, mad FROM dev JOIN mad USING (drink) WHERE mad > 0 AND d > 10 * mad""")
BAR_ACTIVITY_SUMMARY_SQL = _both("""
WITH tagged AS (SELECT *, 'files' AS src FROM till_sales UNION ALL SELECT *, 'api' AS src FROM api_sales),
per AS (SELECT location AS bar, min(time) AS first_sale, max(time) AS last_sale, count(DISTINCT time::DATE) AS active_days,
               count(*) AS sales, sum(amount) AS revenue, count(DISTINCT drink) AS drinks,
               CASE WHEN count(DISTINCT src) = 2 THEN 'both' ELSE min(src) END AS source
        FROM tagged GROUP BY location),
stocked AS (SELECT DISTINCT bar FROM stock_stage)
SELECT coalesce(p.bar, s.bar) AS bar, p.first_sale, p.last_sale, coalesce(p.active_days, 0) AS active_days,
       coalesce(p.sales, 0) AS sales, coalesce(p.revenue, 0.0) AS revenue, coalesce(p.drinks, 0) AS drinks, p.source,
       s.bar IS NOT NULL AS has_stock
FROM per p FULL JOIN stocked s ON p.bar = s.bar""")
MISSPELT_GLASS_CANDIDATES_SQL = _menu("""
WITH unknown AS (SELECT glass_type, count(*) AS rows FROM stock_stage
                 WHERE glass_type NOT IN (SELECT glass FROM glasses) GROUP BY glass_type),
scored AS (SELECT u.glass_type, u.rows, g.glass, levenshtein(u.glass_type, g.glass) AS d FROM unknown u, glasses g)
SELECT glass_type, arg_min(glass, (d, glass)) AS nearest_glass, min(d)::INT AS distance, any_value(rows) AS rows
FROM scored GROUP BY glass_type""")
RESOLVE_UNLISTED_DRINKS_SQL = _both("""
WITH unlisted AS (SELECT drink, count(*) AS sales FROM sales WHERE drink NOT IN (SELECT drink FROM cocktails) GROUP BY drink),
menu AS (SELECT DISTINCT drink FROM cocktails),
-- Lower-case as Unicode does: a dotted capital I becomes i followed by a combining dot above.
scored AS (SELECT u.drink, u.sales, m.drink AS target,
                  levenshtein(lower(replace(u.drink, chr(304), 'i' || chr(775))),
                              lower(replace(m.drink, chr(304), 'i' || chr(775)))) AS d
           FROM unlisted u, menu m)
SELECT drink, CASE WHEN min(d) <= 3 THEN arg_min(target, (d, target)) END AS suggestion, min(d)::INT AS distance,
       any_value(sales) AS sales
FROM scored GROUP BY drink""")

LOAD_BAR_STOCK_SQL = _menu("""
WITH resolved AS (SELECT b.id AS bar_id, g.id AS glass_id, s.stock, s.counted_at
                  FROM stock_stage s JOIN bars b ON b.bar = s.bar JOIN glasses g ON g.glass = s.glass_type),
first AS (SELECT * FROM resolved QUALIFY counted_at = min(counted_at) OVER (PARTITION BY bar_id, glass_id))
SELECT row_number() OVER (ORDER BY bar_id, glass_id, stock) AS id, bar_id, glass_id, stock FROM first""")
LATE_REVENUE_BY_MONTH_SQL = _sales("""
WITH arrivals AS (
  SELECT location, time::TIMESTAMP AS time, drink, amount, min(received_at) AS arrived
  FROM till_checked WHERE is_data AND reason IS NULL GROUP BY ALL
  UNION ALL
  SELECT location, time::TIMESTAMP, drink, amount, min(received_at)
  FROM api_parsed WHERE time IS NOT NULL AND raw_drink IS NOT NULL AND amount IS NOT NULL AND amount > 0 GROUP BY ALL),
tagged AS (SELECT *, arrived >= date_trunc('month', time) + INTERVAL 1 MONTH + INTERVAL 4 DAY AS late FROM arrivals)
SELECT location, strftime(time, '%Y-%m') AS month, count(*) AS sales, sum(amount) AS revenue,
       count(*) FILTER (WHERE late) AS late_sales, coalesce(sum(amount) FILTER (WHERE late), 0.0) AS late_revenue
FROM tagged GROUP BY ALL""")

_TITLE = "array_to_string(list_transform(regexp_extract_all({x}, '\\p{{L}}+|\\P{{L}}+'), " \
         "lambda t: upper(substr(t, 1, 1)) || lower(substr(t, 2))), '')"

_ROUNDS = f"""
WITH lists AS (SELECT round_start, row_number() OVER (ORDER BY round_start) AS round_no
               FROM (SELECT DISTINCT fetched_at AS round_start FROM menu_responses WHERE endpoint = 'list_glasses')),
round_calls AS (
  SELECT r.*, l.round_start, l.round_no FROM resp r
  ASOF JOIN lists l ON r.fetched_at >= l.round_start
  WHERE r.endpoint = 'drinks_by_glass' AND r.reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY l.round_start, r.request_key ORDER BY r.fetched_at DESC, r.response_id DESC) = 1),
round_glasses AS (SELECT DISTINCT round_no, round_start, {_TITLE.format(x="request_key")} AS glass FROM round_calls),
round_pairs AS (
  SELECT DISTINCT round_no, round_start, {_TITLE.format(x="request_key")} AS glass, {_TITLE.format(x="d.strDrink")} AS drink
  FROM (SELECT *, unnest(from_json(body->'$.drinks', '[{{"strDrink": "VARCHAR"}}]')) AS d
        FROM round_calls WHERE json_type(body, '$.drinks') = 'ARRAY'))"""

MENU_CHANGES_SQL = _menu(_ROUNDS + """,
pairs_of_rounds AS (
  SELECT a.round_no AS prev, b.round_no AS next, b.round_start, a.glass
  FROM round_glasses a JOIN round_glasses b ON a.glass = b.glass AND b.round_no = a.round_no + 1)
SELECT r.round_start, r.glass, n.drink, 'added' AS change
FROM pairs_of_rounds r JOIN round_pairs n ON n.round_no = r.next AND n.glass = r.glass
WHERE NOT EXISTS (SELECT 1 FROM round_pairs o WHERE o.round_no = r.prev AND o.glass = r.glass AND o.drink = n.drink)
UNION ALL
SELECT r.round_start, r.glass, o.drink, 'removed'
FROM pairs_of_rounds r JOIN round_pairs o ON o.round_no = r.prev AND o.glass = r.glass
WHERE NOT EXISTS (SELECT 1 FROM round_pairs n WHERE n.round_no = r.next AND n.glass = r.glass AND n.drink = o.drink)""")

NEW_DRINKS_UPTAKE_SQL = _both(_ROUNDS + """,
added AS (
  SELECT drink, min(round_start) AS added_at FROM round_pairs p
  WHERE NOT EXISTS (SELECT 1 FROM round_pairs f WHERE f.round_no = 1 AND f.drink = p.drink) GROUP BY drink)
SELECT a.drink, a.added_at,
       count(s.time) FILTER (WHERE s.time < a.added_at) AS sales_before,
       count(s.time) FILTER (WHERE s.time >= a.added_at) AS sales_after,
       min(s.time) FILTER (WHERE s.time >= a.added_at) AS first_sale_after
FROM added a LEFT JOIN sales s ON s.drink = a.drink GROUP BY a.drink, a.added_at""")

INCREMENTAL_FACT_LOAD_SQL = _both("""
WITH batched AS (
  SELECT DISTINCT received_at < TIMESTAMP '2024-01-01' AS early, time::TIMESTAMP AS time, drink, amount, location
  FROM till_checked WHERE is_data AND reason IS NULL
  UNION ALL
  SELECT DISTINCT received_at < TIMESTAMP '2024-01-01', time::TIMESTAMP, drink, amount, location
  FROM api_parsed WHERE time IS NOT NULL AND raw_drink IS NOT NULL AND amount IS NOT NULL AND amount > 0),
facts AS (SELECT b.early, bb.id AS bar_id, c.id AS cocktail_id, b.time AS date, b.amount::DECIMAL(18,2) AS amount
          FROM batched b JOIN bars bb ON bb.bar = b.location JOIN cocktails c ON c.drink = b.drink),
first_batch AS (SELECT * FROM facts WHERE early),
second_batch AS (SELECT * FROM facts f WHERE NOT early AND NOT EXISTS (
  SELECT 1 FROM first_batch e WHERE e.bar_id = f.bar_id AND e.cocktail_id = f.cocktail_id AND e.date = f.date)),
loaded AS (SELECT * FROM first_batch UNION ALL SELECT * FROM second_batch)
SELECT bb.bar, g.glass, c.drink, l.date, l.amount
FROM loaded l JOIN bars bb ON bb.id = l.bar_id JOIN cocktails c ON c.id = l.cocktail_id JOIN glasses g ON g.id = c.glass_id""")

FACT_BY_CALENDAR_HOUR_SQL = _both("""
WITH fact AS (SELECT s.location AS bar, s.time AS date, s.amount::DECIMAL(18,2) AS amount
              FROM sales s JOIN bars b ON b.bar = s.location JOIN cocktails c ON c.drink = s.drink),
cal AS (SELECT strftime(ts, '%Y-%m-%dT%H:%M:%S') AS date_id, year(ts)::INT AS year, quarter(ts)::INT AS quarter,
               monthname(ts) AS month, weekofyear(ts)::INT AS week_number, dayname(ts) AS day_name, hour(ts)::INT AS hour
        FROM (SELECT unnest(generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 HOUR)) AS ts))
SELECT f.bar, c.year, c.quarter, c.month, c.week_number, c.day_name, c.hour, c.date_id, count(*) AS sales,
       sum(f.amount) AS revenue
FROM fact f JOIN cal c ON c.date_id = strftime(date_trunc('hour', f.date), '%Y-%m-%dT%H:%M:%S') GROUP BY ALL""")

_KEYS = """
WITH held AS (
  SELECT 'glasses' AS t, 'glass' AS c, glass AS v FROM glass_stage
  UNION ALL SELECT 'cocktails', 'glass', glass FROM menu_stage
  UNION ALL SELECT 'cocktails', 'drink', drink FROM menu_stage
  UNION ALL SELECT 'bar_stock', 'glass_type', glass_type FROM stock_stage
  UNION ALL SELECT 'fact_transactions', 'location', location FROM sales
  UNION ALL SELECT 'fact_transactions', 'drink', drink FROM sales),
counted AS (SELECT t, c, v, count(*) AS n FROM held GROUP BY ALL)"""
PRELOAD_KEY_CHECK_SQL = _both(_KEYS + """
SELECT t, c, 'not_null', v, n FROM counted WHERE v IS NULL
UNION ALL SELECT t, c, 'unique', v, n FROM counted WHERE n > 1 AND ((t = 'glasses' AND c = 'glass') OR (t = 'cocktails' AND c = 'drink'))
UNION ALL SELECT t, c, 'parent', v, n FROM counted
WHERE (c IN ('glass', 'glass_type') AND t <> 'glasses' AND v NOT IN (SELECT glass FROM glass_stage WHERE glass IS NOT NULL))
   OR (c = 'location' AND v NOT IN (SELECT bar FROM stock_stage))
   OR (t = 'fact_transactions' AND c = 'drink' AND v NOT IN (SELECT drink FROM menu_stage WHERE drink IS NOT NULL))""")

_ARRIVALS = """
arrivals AS (
  SELECT location, time::TIMESTAMP AS time, drink, amount, min(received_at) AS arrived_at
  FROM till_checked WHERE is_data AND reason IS NULL GROUP BY ALL
  UNION ALL
  SELECT location, time::TIMESTAMP, drink, amount, min(received_at)
  FROM api_parsed WHERE time IS NOT NULL AND raw_drink IS NOT NULL AND amount IS NOT NULL AND amount > 0 GROUP BY ALL)"""
BACKFILL_LATE_LISTED_SALES_SQL = _both(_ROUNDS + "," + _ARRIVALS + """,
first_listed AS (SELECT glass, drink, min(round_start) AS listed_at FROM round_pairs GROUP BY ALL)
SELECT a.location, l.glass, a.drink, a.time, a.amount::DECIMAL(18,2), a.arrived_at, l.listed_at
FROM arrivals a JOIN first_listed l USING (drink) WHERE a.arrived_at < l.listed_at AND a.location IN (SELECT bar FROM bars)""")

_FACT = """
fact AS (SELECT s.location AS bar, g.glass, s.time AS date, s.amount::DECIMAL(18,2) AS amount
         FROM sales s JOIN bars b ON b.bar = s.location JOIN cocktails c ON c.drink = s.drink JOIN glasses g ON g.id = c.glass_id)"""
STOCK_HISTORY_SCD2_DIMENSIONS_SQL = _both(f"""
WITH {_FACT},
entries AS (
  SELECT kind, item_no, effective_at, {_TITLE.format(x="name")} AS name, {_TITLE.format(x="source_name")} AS source_name
  FROM name_register
  QUALIFY row_number() OVER (PARTITION BY kind, item_no, effective_at ORDER BY recorded_at DESC, entry_id DESC) = 1),
starts AS (
  SELECT * FROM entries
  QUALIFY coalesce((name, source_name) IS DISTINCT FROM lag((name, source_name)) OVER (PARTITION BY kind, item_no ORDER BY effective_at), true)),
versions AS (
  SELECT kind, item_no, name, source_name, effective_at AS valid_from,
         lead(effective_at) OVER (PARTITION BY kind, item_no ORDER BY effective_at) AS valid_to FROM starts),
sold AS (SELECT 'bar' AS kind, bar AS item, date, amount FROM fact UNION ALL SELECT 'glass', glass, date, amount FROM fact)
SELECT v.*, valid_to IS NULL, count(s.date), coalesce(sum(s.amount), 0)::DECIMAL(28,2)
FROM versions v LEFT JOIN sold s ON s.kind = v.kind AND s.item = v.source_name AND s.date >= valid_from AND (valid_to IS NULL OR s.date < valid_to)
GROUP BY ALL""")
PEAK_GLASSES_IN_USE_SQL = _both(f"""
WITH {_FACT},
used AS (
  SELECT *, count(*) OVER (PARTITION BY bar, glass ORDER BY date RANGE BETWEEN INTERVAL '2699.999999 seconds' PRECEDING AND CURRENT ROW) AS n
  FROM fact),
counts AS (SELECT bar, glass_type AS glass, counted_at, max(stock) AS stock FROM stock_stage GROUP BY ALL),
stocked AS (SELECT u.*, c.stock FROM used u ASOF LEFT JOIN counts c ON c.bar = u.bar AND c.glass = u.glass AND u.date >= c.counted_at)
SELECT bar, glass, max(n), arg_max(date, (n, -epoch_us(date))), arg_max(coalesce(stock, -1), (n, -epoch_us(date))),
       count(*) FILTER (WHERE n > stock)
FROM stocked GROUP BY ALL""")

GLASS_LOSS_RATE_SQL = _both(f"""
WITH {_FACT.strip()},
deltas AS (
  SELECT bar, glass_type, counted_at, stock, lag(counted_at) OVER w AS since, lag(stock) OVER w AS before
  FROM (SELECT bar, glass_type, counted_at, max(stock) AS stock FROM stock_stage GROUP BY ALL)
  WINDOW w AS (PARTITION BY bar, glass_type ORDER BY counted_at)),
fell AS (
  SELECT d.bar, d.glass_type, d.counted_at, any_value(before - stock) AS lost, count(f.date) AS served
  FROM deltas d LEFT JOIN fact f ON f.bar = d.bar AND f.glass = d.glass_type AND f.date >= since AND f.date < counted_at
  WHERE stock <= before GROUP BY ALL)
SELECT bar, glass_type, count(*), sum(lost)::BIGINT, sum(served)::BIGINT, 1000.0 * sum(lost) / nullif(sum(served), 0) FROM fell GROUP BY ALL""")

LIKE_FOR_LIKE_REVENUE_SQL = _sales("""
WITH months AS (SELECT location, date_trunc('month', time)::TIMESTAMP AS month, sum(amount) AS revenue FROM sales WHERE location IS NOT NULL GROUP BY ALL),
calendar AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM months)
SELECT strftime(c.month, '%Y-%m-%dT%H:%M:%S'), count(m.location), coalesce(sum(m.revenue), 0.0), count(p.location),
       coalesce(sum(m.revenue) FILTER (WHERE p.location IS NOT NULL), 0.0), coalesce(sum(p.revenue), 0.0),
       sum(m.revenue) FILTER (WHERE p.location IS NOT NULL) / sum(p.revenue)
FROM calendar c LEFT JOIN months m ON m.month = c.month LEFT JOIN months p ON p.location = m.location AND p.month = m.month - INTERVAL 1 YEAR
GROUP BY c.month""")

MENU_HISTORY_SCD2_SQL = _both(_ROUNDS + """,
listings AS (
  SELECT g.glass, d.drink, g.round_start, p.drink IS NOT NULL AS listed
  FROM round_glasses g JOIN (SELECT DISTINCT glass, drink FROM round_pairs WHERE drink IS NOT NULL) d ON d.glass = g.glass
  LEFT JOIN round_pairs p ON p.glass = g.glass AND p.drink = d.drink AND p.round_no = g.round_no),
turns AS (SELECT * FROM listings QUALIFY listed IS DISTINCT FROM lag(listed) OVER (PARTITION BY glass, drink ORDER BY round_start)),
versions AS (SELECT *, lead(round_start) OVER (PARTITION BY glass, drink ORDER BY round_start) AS valid_to FROM turns)
SELECT glass, v.drink, round_start, valid_to, valid_to IS NULL, count(s.time), coalesce(sum(s.amount), 0.0)
FROM versions v LEFT JOIN sales s ON s.drink = v.drink AND s.time >= round_start AND (valid_to IS NULL OR s.time < valid_to)
WHERE listed GROUP BY ALL""")

SALES_RECONCILIATION_SQL = _both(f"""
WITH received AS (
  SELECT location, reason IS NOT NULL AS rejected FROM till_checked WHERE is_data
  UNION ALL SELECT location, time IS NULL OR raw_drink IS NULL OR amount IS NULL OR NOT amount > 0 FROM api_parsed),
menu_drinks AS (SELECT drink, count(*) AS glasses FROM cocktails GROUP BY drink),
placed AS (
  SELECT s.*, s.location IN (SELECT bar FROM bars) AS known, l.glasses FROM sales s LEFT JOIN menu_drinks l ON l.drink = s.drink),
lost AS (
  SELECT {_TITLE.format(x="bar")} AS location FROM pb WHERE batch_id NOT IN (SELECT batch_id FROM readable)
  UNION ALL SELECT DISTINCT ON (line_id) {_TITLE.format(x="feed")} FROM till_lines WHERE file_id NOT IN (SELECT file_id FROM feed_files)),
a AS (SELECT location, count(*) AS received, count(*) FILTER (WHERE rejected) AS rejected FROM received GROUP BY ALL),
b AS (
  SELECT location, count(*) AS staged, count(*) FILTER (WHERE NOT known) AS unknown_bar, count(*) FILTER (WHERE known AND glasses IS NULL) AS unlisted,
         coalesce(sum(glasses) FILTER (WHERE known), 0)::BIGINT AS fact_rows, count(*) FILTER (WHERE known AND glasses > 0) AS matched,
         coalesce(sum(amount) FILTER (WHERE NOT known OR glasses IS NULL), 0.0) AS lost_revenue,
         coalesce(sum(amount::DECIMAL(18,2) * glasses) FILTER (WHERE known), 0)::DECIMAL(28,2) AS fact_revenue FROM placed GROUP BY ALL),
c AS (SELECT location, count(*) AS unreadable FROM lost GROUP BY ALL)
SELECT location, coalesce(received, 0), coalesce(rejected, 0), coalesce(received, 0) - coalesce(rejected, 0) - coalesce(staged, 0), coalesce(staged, 0),
       coalesce(unknown_bar, 0), coalesce(unlisted, 0), coalesce(fact_rows - matched, 0), coalesce(fact_rows, 0), coalesce(lost_revenue, 0),
       coalesce(fact_revenue, 0)::DECIMAL(28,2), coalesce(unreadable, 0)
FROM a FULL JOIN b USING (location) FULL JOIN c USING (location)""")
