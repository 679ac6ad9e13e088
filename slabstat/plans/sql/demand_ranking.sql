WITH l AS (
  SELECT * FROM card_interest WHERE captured_on = (SELECT max(captured_on) FROM card_interest)
), m AS (
  SELECT *, avg(interest_mx) OVER (PARTITION BY search_term) AS mean_interest FROM l
), r AS (
  SELECT *, row_number() OVER (PARTITION BY card_name ORDER BY trend_date DESC, search_term) AS n FROM m
), s AS (
  SELECT c.name, max(s.sales_count) AS sales
  FROM grade_snapshots s JOIN graded_cards c ON c.tcgplayer_id = s.tcgplayer_id
  WHERE s.captured_on = (SELECT max(captured_on) FROM grade_snapshots)
  GROUP BY c.name
), j AS (
  SELECT r.card_name, r.search_term, CAST(round_even(r.mean_interest, 0) AS BIGINT) AS interest, s.sales
  FROM r LEFT JOIN s ON s.name = r.card_name
  WHERE r.n = 1
)
SELECT CAST(row_number() OVER (ORDER BY interest DESC, card_name) AS INTEGER) AS rank, card_name, search_term, interest, sales
FROM j WHERE interest IS NOT NULL AND interest <> 0
