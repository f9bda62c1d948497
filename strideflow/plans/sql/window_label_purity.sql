-- Majority label of each complete 20-line window and its share of the lines.
WITH loaded AS (
  SELECT file_id, list_pos FROM recording_files
  WHERE landed_at IS NOT NULL AND file_id NOT IN (SELECT file_id FROM samples WHERE surplus IS NOT NULL)),
lines AS (
  SELECT l.list_pos, s.file_id, s.line_no, first(s.label) AS label
  FROM samples s JOIN loaded l USING (file_id) GROUP BY ALL),
ordered AS (
  SELECT label, (row_number() OVER (ORDER BY list_pos, file_id, line_no) - 1) // 20 AS window_id FROM lines),
votes AS (SELECT window_id, label, count(*) AS n FROM ordered GROUP BY window_id, label)
SELECT window_id, arg_max(label, n * 1000 - label) AS label,
       coalesce(max(n) FILTER (label IS NOT NULL), 0) / 20 AS purity, CAST(count(label) AS INTEGER) AS n_labels
FROM votes GROUP BY window_id HAVING sum(n) = 20
