WITH card AS (
  SELECT tcgplayer_id FROM grade_snapshots GROUP BY tcgplayer_id ORDER BY count(*) DESC, tcgplayer_id LIMIT 1
)
SELECT captured_on,
       CAST(avg(CASE WHEN grade = 'psa10' THEN median_usd END) AS DOUBLE) AS psa10,
       CAST(avg(CASE WHEN grade = 'psa9' THEN median_usd END) AS DOUBLE) AS psa9
FROM grade_snapshots
WHERE tcgplayer_id = (SELECT tcgplayer_id FROM card) AND median_usd IS NOT NULL AND grade IN ('psa10', 'psa9')
GROUP BY captured_on
