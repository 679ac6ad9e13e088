SELECT captured_on, CAST(row_number() OVER (ORDER BY captured_on) AS INTEGER) AS seq_no,
       count(*) AS rows, count(*) OVER () >= 2 AS enough
FROM variant_snapshots GROUP BY captured_on
