SELECT s.tcgplayer_id, c.name, c.set_name, s.grade, s.median_usd, s.sales_count
FROM grade_snapshots s JOIN graded_cards c ON c.tcgplayer_id = s.tcgplayer_id
WHERE s.captured_on = (SELECT max(captured_on) FROM grade_snapshots)
  AND s.median_usd IS NOT NULL
