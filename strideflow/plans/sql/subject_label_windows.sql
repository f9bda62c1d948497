-- Per-subject windows counted by majority label, with each label's share.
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
  SELECT *, (row_number() OVER (PARTITION BY subject_id ORDER BY list_pos, file_id, line_no) - 1) // 20 AS window_no
  FROM lines),
votes AS (
  SELECT subject_id, window_no, label, count(*) AS n FROM ordered WHERE label IS NOT NULL GROUP BY subject_id, window_no, label),
majority AS (
  SELECT subject_id, window_no, label FROM (
    SELECT *, row_number() OVER (PARTITION BY subject_id, window_no ORDER BY n DESC, label) AS r FROM votes)
  WHERE r = 1),
sums AS (
  SELECT subject_id, window_no, count(*) AS n_rows, avg(back_x) AS back_x, avg(back_y) AS back_y, avg(back_z) AS back_z,
         avg(thigh_x) AS thigh_x, avg(thigh_y) AS thigh_y, avg(thigh_z) AS thigh_z
  FROM ordered GROUP BY subject_id, window_no),
w AS (
  SELECT s.*, m.label FROM sums s LEFT JOIN majority m USING (subject_id, window_no) WHERE s.n_rows = 20),
counts AS (SELECT subject_id, label, count(*) AS windows FROM w GROUP BY subject_id, label)
SELECT subject_id, label, windows,
       windows / sum(windows) OVER (PARTITION BY subject_id) AS share
FROM counts
