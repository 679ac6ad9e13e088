WITH p AS (
  SELECT * FROM grade_snapshots WHERE median_usd IS NOT NULL
), g AS (
  SELECT tcgplayer_id, count(DISTINCT captured_on) AS days, list_sort(list(DISTINCT grade)) AS grades
  FROM p GROUP BY tcgplayer_id
), d AS (
  SELECT tcgplayer_id, days, grades,
         CASE WHEN list_contains(grades, 'psa10') OR list_contains(grades, 'psa9')
              THEN list_filter(['psa10', 'psa9'], lambda x: list_contains(grades, x))
              ELSE grades[1:3] END AS default_grades
  FROM g
)
SELECT d.tcgplayer_id, d.days, d.grades, d.default_grades,
       (SELECT count(DISTINCT p.captured_on) FROM p
        WHERE p.tcgplayer_id = d.tcgplayer_id AND list_contains(d.default_grades, p.grade)) > 1 AS chartable
FROM d
