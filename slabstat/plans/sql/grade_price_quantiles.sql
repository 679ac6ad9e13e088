WITH p AS (
  SELECT grade, CAST(median_usd AS DOUBLE) AS v,
         row_number() OVER (PARTITION BY grade ORDER BY median_usd) AS pos,
         count(*) OVER (PARTITION BY grade) AS n
  FROM grade_snapshots
  WHERE captured_on = (SELECT max(captured_on) FROM grade_snapshots) AND median_usd IS NOT NULL
)
SELECT grade, max(n) AS n,
       min(CASE WHEN pos >= 0.5 * n THEN v END) AS p50,
       min(CASE WHEN pos >= 0.9 * n THEN v END) AS p90
FROM p GROUP BY grade
