WITH l AS (
  SELECT * FROM card_interest WHERE captured_on = (SELECT max(captured_on) FROM card_interest)
), m AS (
  SELECT *, avg(interest_mx) OVER (PARTITION BY search_term) AS mean_interest FROM l
), r AS (
  SELECT *, row_number() OVER (PARTITION BY card_name ORDER BY trend_date DESC, search_term) AS n FROM m
), names AS (
  SELECT card_name FROM r WHERE n = 1 AND card_name IS NOT NULL ORDER BY card_name LIMIT 4
), s AS (
  SELECT * FROM l
  WHERE search_term IN (SELECT search_term FROM r WHERE n = 1 AND card_name IN (SELECT card_name FROM names))
)
SELECT trend_date, card_name, CAST(avg(interest_mx) AS DOUBLE) AS mean_interest FROM s GROUP BY trend_date, card_name
