-- Counts per label of lines, windows, filtered and balanced windows.
WITH bad AS (SELECT DISTINCT file_id FROM samples WHERE surplus IS NOT NULL),
loaded AS (
  SELECT file_id, subject_id, list_pos FROM recording_files
  WHERE landed_at IS NOT NULL AND file_id NOT IN (SELECT file_id FROM bad)),
lines AS (
  SELECT l.subject_id, s.file_id, l.list_pos, s.line_no,
         first(CASE WHEN isnan(s.back_x) THEN NULL ELSE s.back_x END) AS back_x,
         first(CASE WHEN isnan(s.back_y) THEN NULL ELSE s.back_y END) AS back_y,
         first(CASE WHEN isnan(s.back_z) THEN NULL ELSE s.back_z END) AS back_z,
         first(CASE WHEN isnan(s.thigh_x) THEN NULL ELSE s.thigh_x END) AS thigh_x,
         first(CASE WHEN isnan(s.thigh_y) THEN NULL ELSE s.thigh_y END) AS thigh_y,
         first(CASE WHEN isnan(s.thigh_z) THEN NULL ELSE s.thigh_z END) AS thigh_z,
         first(s.label) AS label
  FROM samples s JOIN loaded l USING (file_id)
  GROUP BY l.subject_id, s.file_id, l.list_pos, s.line_no),
ordered AS (
  SELECT *, (row_number() OVER (ORDER BY list_pos, file_id, line_no) - 1) // 20 AS window_id
  FROM lines),
votes AS (
  SELECT window_id, label, count(*) AS n FROM ordered WHERE label IS NOT NULL GROUP BY window_id, label),
majority AS (
  SELECT window_id, label FROM (
    SELECT *, row_number() OVER (PARTITION BY window_id ORDER BY n DESC, label) AS r FROM votes)
  WHERE r = 1),
sums AS (
  SELECT window_id, count(*) AS n_rows, avg(back_x) AS back_x, avg(back_y) AS back_y, avg(back_z) AS back_z,
         avg(thigh_x) AS thigh_x, avg(thigh_y) AS thigh_y, avg(thigh_z) AS thigh_z
  FROM ordered GROUP BY window_id),
w AS (
  SELECT s.*, m.label FROM sums s LEFT JOIN majority m USING (window_id) WHERE s.n_rows = 20),
by_line AS (SELECT 'lines' AS stage, label, count(*) AS n FROM lines GROUP BY label),
by_window AS (SELECT 'windows' AS stage, label, count(*) AS n FROM w GROUP BY label),
filtered AS (SELECT 'filtered' AS stage, label, n FROM by_window WHERE label IN (1, 6, 7)),
balanced AS (SELECT 'balanced' AS stage, label, min(n) OVER () AS n FROM filtered)
SELECT * FROM by_line UNION ALL SELECT * FROM by_window
UNION ALL SELECT * FROM filtered UNION ALL SELECT * FROM balanced
