SELECT * FROM variant_snapshots
WHERE captured_on = (SELECT max(captured_on) FROM variant_snapshots)
