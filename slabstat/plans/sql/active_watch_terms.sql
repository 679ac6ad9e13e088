SELECT id, term, label FROM watch_terms WHERE active IS TRUE ORDER BY id
