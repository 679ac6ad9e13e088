WITH l AS (
  SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY market_usd DESC, variant) AS n
  FROM variant_snapshots
  WHERE captured_on = (SELECT max(captured_on) FROM variant_snapshots) AND market_usd IS NOT NULL
)
SELECT l.card_id, l.variant, l.market_usd, c.name, c.set_name, c.number, c.rarity, c.image_small
FROM l JOIN catalog_cards c ON c.card_id = l.card_id
WHERE n = 1
