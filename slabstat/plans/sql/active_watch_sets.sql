SELECT id, set_id, label FROM watch_sets WHERE active IS TRUE ORDER BY id
