WITH f AS (
  SELECT status, body FROM responses WHERE feed = 'fx' ORDER BY seq DESC LIMIT 1
), v AS (
  SELECT status, CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS b FROM f
), o AS (
  SELECT status = 200 AND json_type(b) = 'OBJECT' AS usable,
         json_extract(b, '$.rates.MXN') AS mxn, json_extract(b, '$.rates.JPY') AS jpy FROM v
), n AS (
  SELECT usable,
         CASE WHEN json_type(mxn) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(mxn AS DOUBLE)
              WHEN json_type(mxn) = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(mxn, '$'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN CAST(trim(json_extract_string(mxn, '$')) AS DOUBLE) END AS mxn,
         CASE WHEN json_type(jpy) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(jpy AS DOUBLE)
              WHEN json_type(jpy) = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(jpy, '$'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN CAST(trim(json_extract_string(jpy, '$')) AS DOUBLE) END AS jpy
  FROM o
)
SELECT coalesce(CASE WHEN n.usable AND n.mxn <> 0 THEN n.mxn END, 18.5) AS usd_mxn,
       coalesce(CASE WHEN n.usable AND n.jpy <> 0 THEN n.jpy END, 150.0) AS usd_jpy
FROM (SELECT 1) AS one LEFT JOIN n ON TRUE
