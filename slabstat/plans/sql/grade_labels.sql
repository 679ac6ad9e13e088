WITH g AS (
  SELECT DISTINCT grade,
         regexp_extract(grade, '^([a-z]+)([0-9]+)', 1) AS letters,
         regexp_extract(grade, '^([a-z]+)([0-9]+)', 2) AS digits
  FROM grade_snapshots
), l AS (
  SELECT grade,
         CASE WHEN grade = 'ungraded' THEN 'Ungraded' WHEN letters <> '' THEN upper(letters) ELSE upper(grade) END AS company,
         CASE WHEN grade = 'ungraded' THEN '-' WHEN letters = '' THEN '-'
              WHEN length(digits) = 2 AND digits <> '10' THEN substr(digits, 1, 1) || '.' || substr(digits, 2, 1)
              ELSE digits END AS score
  FROM g
)
SELECT grade, company, score, company || ' ' || score AS label FROM l
