WITH fx AS (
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
),
base AS (
WITH p AS (
  SELECT s.tcgplayer_id, c.name, c.set_name, s.grade, s.median_usd, s.sales_count,
         regexp_extract(s.grade, '^([a-z]+)([0-9]+)', 1) AS letters,
         regexp_extract(s.grade, '^([a-z]+)([0-9]+)', 2) AS digits
  FROM grade_snapshots s JOIN graded_cards c ON c.tcgplayer_id = s.tcgplayer_id
  WHERE s.captured_on = (SELECT max(captured_on) FROM grade_snapshots) AND s.median_usd IS NOT NULL
), l AS (
  SELECT *,
         CASE WHEN grade = 'ungraded' THEN 'Ungraded' WHEN letters <> '' THEN upper(letters) ELSE upper(grade) END AS company,
         CASE WHEN grade = 'ungraded' THEN '-' WHEN letters = '' THEN '-'
              WHEN length(digits) = 2 AND digits <> '10' THEN substr(digits, 1, 1) || '.' || substr(digits, 2, 1)
              ELSE digits END AS score
  FROM p
), k AS (
  SELECT * FROM l WHERE company = 'PSA' AND score = '10' AND median_usd >= 1 AND median_usd <= 100
)
SELECT CAST(row_number() OVER (ORDER BY sales_count DESC NULLS LAST, tcgplayer_id, grade) AS INTEGER) AS rank,
       tcgplayer_id, name, set_name, grade, median_usd, sales_count, count(*) OVER () AS matches
FROM k
)
SELECT base.*, CASE WHEN median_usd IS NULL THEN '-' ELSE 'US$' || format('{:,.2f}', CAST(median_usd AS DOUBLE)) || ' · MX$' || format('{:,.0f}', CAST(median_usd AS DOUBLE) * usd_mxn) || ' · ¥' || format('{:,.0f}', CAST(median_usd AS DOUBLE) * usd_jpy) END AS price_text FROM base CROSS JOIN fx
