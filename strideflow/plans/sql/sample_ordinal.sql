-- Ordinal of each distinct line of a loadable file.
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
  GROUP BY l.subject_id, s.file_id, l.list_pos, s.line_no)
SELECT file_id, line_no, row_number() OVER (ORDER BY list_pos, file_id, line_no) - 1 AS ordinal
FROM lines
