WITH t AS (
  SELECT s.tcgplayer_id, c.name, max(s.sales_count) AS sales
  FROM grade_snapshots s JOIN graded_cards c ON c.tcgplayer_id = s.tcgplayer_id
  WHERE s.captured_on = (SELECT max(captured_on) FROM grade_snapshots)
  GROUP BY s.tcgplayer_id, c.name
)
SELECT CAST(row_number() OVER (ORDER BY sales DESC NULLS LAST, tcgplayer_id) AS INTEGER) AS rank, tcgplayer_id, name, sales
FROM t ORDER BY rank LIMIT 40
