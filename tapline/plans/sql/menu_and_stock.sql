-- Menu, stock and dimension stages stated in DuckDB SQL over the landed tables:
-- CTEs glass_stage, menu_stage, stock_records, stock_stage, bars, glasses, cocktails.
WITH
resp AS (
    SELECT *,
        CASE WHEN status IS NULL THEN 'timeout'
             WHEN status <> 200 THEN 'http_error'
             WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
             WHEN json_type(body) <> 'OBJECT' OR json_type(body, '$.drinks') IS NULL
                  OR json_type(body, '$.drinks') NOT IN ('ARRAY', 'NULL') THEN 'no_drinks' END AS reason
    FROM menu_responses
),
latest_list AS (
    SELECT * FROM resp WHERE endpoint = 'list_glasses' AND reason IS NULL AND json_type(body, '$.drinks') = 'ARRAY'
    QUALIFY fetched_at = max(fetched_at) OVER ()
),
listed AS (
    SELECT DISTINCT unnest(from_json(body->'$.drinks', '[{"strGlass": "VARCHAR"}]')).strGlass AS raw_glass FROM latest_list
),
glass_stage AS (
    SELECT array_to_string(list_transform(regexp_extract_all(raw_glass, '\p{L}+|\P{L}+'),
        lambda t: upper(substr(t, 1, 1)) || lower(substr(t, 2))), '') AS glass FROM listed
),
calls AS (
    SELECT * FROM resp WHERE endpoint = 'drinks_by_glass' AND reason IS NULL
        AND request_key IN (SELECT raw_glass FROM listed)
    QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, response_id DESC) = 1
),
menu_raw AS (
    SELECT DISTINCT request_key AS glass, d.strDrink AS drink
    FROM (SELECT request_key, unnest(from_json(body->'$.drinks', '[{"strDrink": "VARCHAR"}]')) AS d
          FROM calls WHERE json_type(body, '$.drinks') = 'ARRAY')
),
menu_stage AS (
    SELECT array_to_string(list_transform(regexp_extract_all(glass, '\p{L}+|\P{L}+'),
               lambda t: upper(substr(t, 1, 1)) || lower(substr(t, 2))), '') AS glass,
           array_to_string(list_transform(regexp_extract_all(drink, '\p{L}+|\P{L}+'),
               lambda t: upper(substr(t, 1, 1)) || lower(substr(t, 2))), '') AS drink
    FROM menu_raw
),
stock_text AS (
    SELECT *,
        CASE WHEN glass_type IS NULL OR glass_type IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE glass_type END AS g,
        CASE WHEN bar IS NULL OR bar IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE bar END AS b,
        CASE WHEN stock IS NULL OR stock IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE stock END AS s
    FROM stock_counts
),
stock_records AS (
    SELECT counted_at,
        array_to_string(list_transform(regexp_extract_all(g, '\p{L}+|\P{L}+'),
            lambda t: upper(substr(t, 1, 1)) || lower(substr(t, 2))), '') AS glass_type,
        array_to_string(list_transform(regexp_extract_all(b, '\p{L}+|\P{L}+'),
            lambda t: upper(substr(t, 1, 1)) || lower(substr(t, 2))), '') AS bar,
        CASE WHEN regexp_full_match(s, '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(s) AS BIGINT) END AS stock,
        g IS NULL AS glass_missing, b IS NULL AS bar_missing, s IS NULL AS stock_missing,
        s IS NOT NULL AND NOT regexp_full_match(s, '\s*[+-]?[0-9]+\s*') AS stock_bad
    FROM stock_text
),
stock_stage AS (
    SELECT DISTINCT glass_type, stock, bar, counted_at FROM stock_records
    WHERE glass_type IS NOT NULL AND bar IS NOT NULL AND stock IS NOT NULL AND stock > -1
),
bars AS (SELECT row_number() OVER (ORDER BY bar) AS id, bar FROM (SELECT DISTINCT bar FROM stock_stage)),
glasses AS (SELECT row_number() OVER (ORDER BY glass) AS id, glass FROM (SELECT DISTINCT glass FROM glass_stage)),
cocktail_pairs AS (SELECT DISTINCT g.id AS glass_id, m.drink FROM menu_stage m JOIN glasses g USING (glass)),
cocktails AS (SELECT row_number() OVER (ORDER BY glass_id, drink) AS id, glass_id, drink FROM cocktail_pairs)
