SELECT tcgplayer_id, name, set_name, name || ' (' || coalesce(set_name, '') || ')' AS label
FROM graded_cards
WHERE tcgplayer_id IN (SELECT tcgplayer_id FROM grade_snapshots)
