SELECT id, CASE WHEN coalesce(tcgplayer_id, '') <> '' THEN tcgplayer_id ELSE search_name END AS lookup_key, label
FROM watch_cards WHERE active IS TRUE ORDER BY id
