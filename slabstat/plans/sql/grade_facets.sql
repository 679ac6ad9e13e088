WITH p AS (
  SELECT s.grade,
         regexp_extract(s.grade, '^([a-z]+)([0-9]+)', 1) AS letters,
         regexp_extract(s.grade, '^([a-z]+)([0-9]+)', 2) AS digits
  FROM grade_snapshots s JOIN graded_cards c ON c.tcgplayer_id = s.tcgplayer_id
  WHERE s.captured_on = (SELECT max(captured_on) FROM grade_snapshots) AND s.median_usd IS NOT NULL
), l AS (
  SELECT CASE WHEN grade = 'ungraded' THEN 'Ungraded' WHEN letters <> '' THEN upper(letters) ELSE upper(grade) END AS company,
         CASE WHEN grade = 'ungraded' THEN '-' WHEN letters = '' THEN '-'
              WHEN length(digits) = 2 AND digits <> '10' THEN substr(digits, 1, 1) || '.' || substr(digits, 2, 1)
              ELSE digits END AS score
  FROM p
), c AS (
  SELECT company, list_sort(list(DISTINCT score), 'DESC') AS scores FROM l GROUP BY company
), d AS (
  SELECT CASE WHEN bool_or(company = 'PSA') THEN 'PSA' ELSE min(company) END AS def FROM c
)
SELECT company, scores, company = (SELECT def FROM d) AS is_default FROM c
UNION ALL
SELECT '*', list_sort(list(DISTINCT score), 'DESC'), false FROM l
