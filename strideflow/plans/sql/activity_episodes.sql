-- Longest runs of lines with one label in each file, timed by the recording clock.
WITH bad AS (SELECT DISTINCT file_id FROM samples WHERE surplus IS NOT NULL),
loaded AS (
  SELECT file_id, subject_id FROM recording_files
  WHERE landed_at IS NOT NULL AND file_id NOT IN (SELECT file_id FROM bad)),
lines AS (SELECT DISTINCT s.file_id, s.line_no, s.label FROM samples s JOIN loaded USING (file_id)),
timed AS (
  SELECT l.*, b.started_at + to_microseconds(20000 * (l.line_no - b.first_line)) AS t
  FROM lines l ASOF JOIN (SELECT DISTINCT * FROM clock_blocks) b ON l.file_id = b.file_id AND l.line_no >= b.first_line),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no)
            - row_number() OVER (PARTITION BY file_id, label ORDER BY line_no) AS run FROM timed)
SELECT file_id, min(line_no) AS first_line, max(line_no) AS last_line, label, count(*) AS lines,
       arg_min(t, line_no) AS started_at,
       (epoch_us(arg_max(t, line_no)) - epoch_us(arg_min(t, line_no)) + 20000) / 1e6 AS seconds
FROM numbered GROUP BY file_id, label, run
