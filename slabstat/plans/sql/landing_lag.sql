WITH r AS (
  SELECT DISTINCT seq, feed, fetched_at FROM responses
), a AS (
  SELECT *, max(fetched_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead FROM r
)
SELECT seq, feed, fetched_at, ahead, (epoch_us(ahead) - epoch_us(fetched_at)) // 1000000 AS lag_seconds
FROM a WHERE fetched_at < ahead
