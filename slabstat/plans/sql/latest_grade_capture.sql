SELECT * FROM grade_snapshots
WHERE captured_on = (SELECT max(captured_on) FROM grade_snapshots)
