-- Distinct lines, extra deliveries and missing cells per listed file.
WITH per_line AS (
  SELECT file_id, line_no, count(*) AS deliveries,
         first(CAST((back_x IS NULL OR isnan(back_x)) AS INTEGER) + CAST((back_y IS NULL OR isnan(back_y)) AS INTEGER) + CAST((back_z IS NULL OR isnan(back_z)) AS INTEGER) + CAST((thigh_x IS NULL OR isnan(thigh_x)) AS INTEGER) + CAST((thigh_y IS NULL OR isnan(thigh_y)) AS INTEGER) + CAST((thigh_z IS NULL OR isnan(thigh_z)) AS INTEGER)) AS missing,
         bool_or(surplus IS NOT NULL) AS has_surplus
  FROM samples GROUP BY file_id, line_no),
per_file AS (
  SELECT file_id, count(*) AS lines, sum(deliveries) - count(*) AS copies,
         sum(missing) AS missing_cells, max(line_no) AS max_line_no,
         bool_or(has_surplus) AS has_surplus
  FROM per_line GROUP BY file_id)
SELECT f.file_id, f.subject_id,
       coalesce(p.lines, 0) AS lines, coalesce(p.copies, 0) AS copies,
       coalesce(p.missing_cells, 0) AS missing_cells, p.max_line_no,
       f.landed_at IS NOT NULL AND NOT coalesce(p.has_surplus, false) AS loaded
FROM recording_files f LEFT JOIN per_file p USING (file_id)
