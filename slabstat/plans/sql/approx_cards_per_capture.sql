SELECT captured_on, CAST(count(DISTINCT tcgplayer_id) AS DOUBLE) AS cards, count(*) AS rows
FROM grade_snapshots GROUP BY captured_on
