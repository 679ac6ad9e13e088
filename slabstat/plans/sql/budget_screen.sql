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
