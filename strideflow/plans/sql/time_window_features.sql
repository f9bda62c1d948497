-- Windows of 0.4 s on the recording clock, with at least 20 lines each.
WITH bad AS (SELECT DISTINCT file_id FROM samples WHERE surplus IS NOT NULL),
loaded AS (
  SELECT file_id, subject_id FROM recording_files
  WHERE landed_at IS NOT NULL AND file_id NOT IN (SELECT file_id FROM bad)),
lines AS (
  SELECT DISTINCT ON (s.file_id, s.line_no) l.subject_id, s.* EXCLUDE (subject_id) FROM samples s JOIN loaded l USING (file_id)),
timed AS (
  SELECT l.*, (epoch_us(b.started_at) + 20000 * (l.line_no - b.first_line)) // 400000 AS w
  FROM lines l ASOF JOIN (SELECT DISTINCT * FROM clock_blocks) b ON l.file_id = b.file_id AND l.line_no >= b.first_line),
votes AS (SELECT subject_id, w, label, count(*) AS n FROM timed WHERE label IS NOT NULL GROUP BY ALL),
majority AS (SELECT subject_id, w, arg_min(label, (-n, label)) AS label FROM votes GROUP BY ALL)
SELECT t.subject_id, make_timestamp(t.w * 400000) AS window_start, count(*) AS n_lines,
       avg(back_x) FILTER (NOT CAST(back_x AS VARCHAR) = 'nan') AS back_x, avg(back_y) FILTER (NOT CAST(back_y AS VARCHAR) = 'nan') AS back_y,
       avg(back_z) FILTER (NOT CAST(back_z AS VARCHAR) = 'nan') AS back_z, avg(thigh_x) FILTER (NOT CAST(thigh_x AS VARCHAR) = 'nan') AS thigh_x,
       avg(thigh_y) FILTER (NOT CAST(thigh_y AS VARCHAR) = 'nan') AS thigh_y, avg(thigh_z) FILTER (NOT CAST(thigh_z AS VARCHAR) = 'nan') AS thigh_z,
       any_value(m.label) AS label
FROM timed t LEFT JOIN majority m ON t.subject_id = m.subject_id AND t.w = m.w
GROUP BY t.subject_id, t.w HAVING count(*) >= 20
