-- Longest runs of consecutive lines on which all three channels of a sensor are missing.
WITH lines AS (
  SELECT DISTINCT file_id, line_no,
         coalesce(CAST(back_x AS VARCHAR), 'nan') = 'nan' AND coalesce(CAST(back_y AS VARCHAR), 'nan') = 'nan'
           AND coalesce(CAST(back_z AS VARCHAR), 'nan') = 'nan' AS back,
         coalesce(CAST(thigh_x AS VARCHAR), 'nan') = 'nan' AND coalesce(CAST(thigh_y AS VARCHAR), 'nan') = 'nan'
           AND coalesce(CAST(thigh_z AS VARCHAR), 'nan') = 'nan' AS thigh
  FROM samples),
silent AS (
  SELECT file_id, line_no, 'back' AS sensor FROM lines WHERE back
  UNION ALL SELECT file_id, line_no, 'thigh' FROM lines WHERE thigh),
numbered AS (
  SELECT *, line_no - row_number() OVER (PARTITION BY file_id, sensor ORDER BY line_no) AS run FROM silent)
SELECT file_id, sensor, min(line_no) AS first_line, max(line_no) AS last_line, count(*) AS lines
FROM numbered GROUP BY file_id, sensor, run
