SELECT c.name, max(s.sales_count) AS sales
FROM grade_snapshots s JOIN graded_cards c ON c.tcgplayer_id = s.tcgplayer_id
WHERE s.captured_on = (SELECT max(captured_on) FROM grade_snapshots)
GROUP BY c.name
