WITH chunks AS (
  SELECT file_id, (line_no - 1) // 2000 AS chunk, max(received_at) AS arrived
  FROM samples GROUP BY ALL)
SELECT f.file_id, count(c.chunk) AS chunks, max(c.arrived) AS last_received_at,
       date_diff('microsecond', max(f.landed_at), max(c.arrived)) / 1e6 AS lag_seconds,
       count(*) FILTER (WHERE c.arrived > f.landed_at + INTERVAL 1 HOUR) AS late_chunks
FROM recording_files f LEFT JOIN chunks c USING (file_id) GROUP BY f.file_id
