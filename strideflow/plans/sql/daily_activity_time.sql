-- Seconds per person, day of recording and activity.
WITH bad AS (SELECT DISTINCT file_id FROM samples WHERE surplus IS NOT NULL),
loaded AS (
  SELECT file_id, subject_id FROM recording_files
  WHERE landed_at IS NOT NULL AND file_id NOT IN (SELECT file_id FROM bad)),
lines AS (SELECT DISTINCT l.subject_id, s.file_id, s.line_no, s.label FROM samples s JOIN loaded l USING (file_id)),
timed AS (
  SELECT l.*, b.started_at + to_microseconds(20000 * (l.line_no - b.first_line)) AS t
  FROM lines l ASOF JOIN (SELECT DISTINCT * FROM clock_blocks) b ON l.file_id = b.file_id AND l.line_no >= b.first_line)
SELECT subject_id, CAST(t AS DATE) AS day, t.label, any_value(c.activity) AS activity, count(*) / 50 AS seconds
FROM timed t LEFT JOIN label_codes c ON t.label = c.label GROUP BY subject_id, day, t.label
