-- Listed files that cannot be loaded, with the reason.
WITH bad AS (
  SELECT file_id, min(line_no) AS first_bad_line, count(DISTINCT line_no) AS bad_lines
  FROM samples WHERE surplus IS NOT NULL GROUP BY file_id)
SELECT f.file_id, f.file_name, f.list_pos,
       CASE WHEN f.landed_at IS NULL THEN 'absent' ELSE 'malformed' END AS reason,
       CASE WHEN f.landed_at IS NULL THEN NULL ELSE b.first_bad_line END AS first_bad_line,
       CASE WHEN f.landed_at IS NULL THEN 0 ELSE b.bad_lines END AS bad_lines
FROM recording_files f LEFT JOIN bad b USING (file_id)
WHERE f.landed_at IS NULL OR b.file_id IS NOT NULL
