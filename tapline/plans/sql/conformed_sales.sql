-- The conformed sales stated in DuckDB SQL over the landed tables, as an independent check of
-- the Spark readers: CTEs till_records, till_sales, api_records, api_sales and sales. The two
-- time formats the feeds declare are spelled out, as DuckDB needs a constant format.
WITH
ff AS (SELECT * FROM feed_files),
tl AS (SELECT DISTINCT line_id, file_id, line_no, line, received_at FROM till_lines),
lines AS (
    SELECT tl.*, ff.location AS raw_location, ff.sep, ff.has_header, ff.time_column, ff.drink_column,
           ff.amount_column, ff.time_format, regexp_replace(tl.line, '\r$', '') AS text
    FROM tl JOIN ff USING (file_id)
),
headers AS (
    SELECT file_id, min(string_split(ltrim(text, chr(65279)), CASE WHEN sep = ',' THEN ',' ELSE chr(9) END)) AS header
    FROM lines WHERE has_header AND line_no = 1 GROUP BY file_id
),
split AS (
    SELECT l.*,
        CASE WHEN l.sep = ',' THEN list_transform(
                string_split(array_to_string(list_transform(regexp_extract_all(l.text, '"[^"]*"|[^"]+'),
                    lambda k: CASE WHEN starts_with(k, '"') THEN replace(k, ',', chr(1)) ELSE k END), ''), ','),
                lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                               THEN replace(replace(substr(f, 2, length(f) - 2), chr(1), ','), '""', '"')
                               ELSE replace(f, chr(1), ',') END)
             ELSE string_split(l.text, chr(9)) END AS fields,
        CASE WHEN l.has_header THEN nullif(list_position(h.header, l.time_column), 0) - 1 ELSE try_cast(l.time_column AS INT) END AS time_pos,
        CASE WHEN l.has_header THEN nullif(list_position(h.header, l.drink_column), 0) - 1 ELSE try_cast(l.drink_column AS INT) END AS drink_pos,
        CASE WHEN l.has_header THEN nullif(list_position(h.header, l.amount_column), 0) - 1 ELSE try_cast(l.amount_column AS INT) END AS amount_pos,
        NOT (l.has_header AND l.line_no = 1) AND l.text <> '' AS is_data
    FROM lines l LEFT JOIN headers h USING (file_id)
),
texts AS (
    SELECT *,
        coalesce(len(fields) = 4 AND time_pos IS NOT NULL AND drink_pos IS NOT NULL AND amount_pos IS NOT NULL, false) AS shape_ok,
        CASE WHEN fields[time_pos + 1] IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE fields[time_pos + 1] END AS time_text,
        CASE WHEN fields[drink_pos + 1] IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE fields[drink_pos + 1] END AS raw_drink,
        CASE WHEN fields[amount_pos + 1] IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE fields[amount_pos + 1] END AS amount_text
    FROM split
),
till_records AS (
    SELECT line_id, file_id, line_no, line, received_at, is_data, shape_ok, raw_drink,
        array_to_string(list_transform(regexp_extract_all(raw_location, '\p{L}+|\P{L}+'),
            lambda t: upper(substr(t, 1, 1)) || lower(substr(t, 2))), '') AS location,
        CASE time_format
            WHEN '%Y-%m-%d %H:%M:%S' THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S')
            WHEN '%m-%d-%Y %H:%M' THEN try_strptime(time_text, '%m-%d-%Y %H:%M') END AS time,
        array_to_string(list_transform(regexp_extract_all(raw_drink, '\p{L}+|\P{L}+'),
            lambda t: upper(substr(t, 1, 1)) || lower(substr(t, 2))), '') AS drink,
        CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN try_cast(amount_text AS DOUBLE) END AS amount,
        time_text, amount_text
    FROM texts
),
till_checked AS (
    SELECT *,
        CASE WHEN NOT is_data THEN NULL
             WHEN NOT shape_ok THEN 'line:shape'
             WHEN time_text IS NULL THEN 'time:not_null'
             WHEN time IS NULL THEN 'time:type'
             WHEN raw_drink IS NULL THEN 'drink:not_null'
             WHEN amount_text IS NULL THEN 'amount:not_null'
             WHEN amount IS NULL THEN 'amount:type'
             WHEN NOT amount > 0 THEN 'amount:gt_0' END AS reason
    FROM till_records
),
till_sales AS (
    SELECT DISTINCT time::TIMESTAMP AS time, drink, amount, location FROM till_checked WHERE is_data AND reason IS NULL
),
pb AS (SELECT DISTINCT batch_id, bar, received_at, body FROM pos_batches),
readable AS (SELECT * FROM pb WHERE json_valid(body) AND json_type(body, '$.sales') = 'ARRAY'),
elements AS (
    SELECT batch_id, received_at, body->>'$.location' AS raw_location,
           unnest(from_json(body->'$.sales', '["JSON"]')) AS s
    FROM readable
),
api_records AS (
    SELECT batch_id, received_at,
        array_to_string(list_transform(regexp_extract_all(raw_location, '\p{L}+|\P{L}+'),
            lambda t: upper(substr(t, 1, 1)) || lower(substr(t, 2))), '') AS location,
        s->>'$.sold_at' AS time_text, s->>'$.drink' AS raw_drink, s->>'$.amount' AS amount_text
    FROM elements
),
api_parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?')
             THEN try_strptime(replace(time_text, 'Z', ''), '%Y-%m-%dT%H:%M:%S') END AS time,
        array_to_string(list_transform(regexp_extract_all(raw_drink, '\p{L}+|\P{L}+'),
            lambda t: upper(substr(t, 1, 1)) || lower(substr(t, 2))), '') AS drink,
        CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN try_cast(amount_text AS DOUBLE) END AS amount
    FROM api_records
),
api_sales AS (
    SELECT DISTINCT time::TIMESTAMP AS time, drink, amount, location FROM api_parsed
    WHERE time IS NOT NULL AND raw_drink IS NOT NULL AND amount IS NOT NULL AND amount > 0
),
sales AS (SELECT * FROM till_sales UNION ALL SELECT * FROM api_sales)
