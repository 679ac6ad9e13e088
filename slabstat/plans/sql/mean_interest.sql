WITH l AS (
  SELECT * FROM card_interest WHERE captured_on = (SELECT max(captured_on) FROM card_interest)
), m AS (
  SELECT *, avg(interest_mx) OVER (PARTITION BY search_term) AS mean_interest FROM l
), r AS (
  SELECT *, row_number() OVER (PARTITION BY card_name ORDER BY trend_date DESC, search_term) AS n FROM m
)
SELECT card_name, search_term, mean_interest FROM r WHERE n = 1
