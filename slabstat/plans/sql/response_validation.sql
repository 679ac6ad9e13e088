WITH r AS (
  SELECT seq, count(*) AS copies, any_value(feed) AS feed, any_value(request_key) AS request_key,
         any_value(status) AS status, any_value(body) AS body
  FROM responses GROUP BY seq
), v AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS b FROM r
), o AS (
  SELECT *, coalesce(json_type(b) = 'OBJECT', false) AS obj, json_type(b, '$.data') AS dt,
         json_extract(b, '$.data') AS data FROM v
), e AS (
  SELECT *,
         CASE WHEN feed = 'fx' THEN coalesce(json_type(b, '$.rates'), '') <> 'OBJECT'
              WHEN feed = 'movers' THEN coalesce(dt, '') <> 'OBJECT'
                   OR NOT list_contains(json_keys(data), request_key)
                   OR json_type(data, '$."' || request_key || '"') = 'NULL'
              ELSE dt IS NULL OR dt = 'NULL'
                   OR (dt = 'ARRAY' AND json_array_length(data) = 0)
                   OR (dt = 'OBJECT' AND len(json_keys(data)) = 0) END AS empty
  FROM o
)
SELECT seq, feed, request_key, copies,
       CASE WHEN status IS NULL THEN 'network' WHEN status <> 200 THEN 'http'
            WHEN NOT obj THEN 'unparsable' WHEN empty THEN 'empty' ELSE 'ok' END AS verdict
FROM e
