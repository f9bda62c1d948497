-- Feature vector and class index per valid feature row.
-- NaN is tested on the text form: a filter on isnan() is pushed into the
-- Parquet scan, whose statistics do not count NaN.
WITH valid AS (
  SELECT * FROM feature_windows
  WHERE label IS NOT NULL
    AND back_x IS NOT NULL AND CAST(back_x AS VARCHAR) <> 'nan' AND back_y IS NOT NULL AND CAST(back_y AS VARCHAR) <> 'nan' AND back_z IS NOT NULL AND CAST(back_z AS VARCHAR) <> 'nan' AND thigh_x IS NOT NULL AND CAST(thigh_x AS VARCHAR) <> 'nan' AND thigh_y IS NOT NULL AND CAST(thigh_y AS VARCHAR) <> 'nan' AND thigh_z IS NOT NULL AND CAST(thigh_z AS VARCHAR) <> 'nan'),
idx AS (SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_index
        FROM (SELECT DISTINCT label FROM valid))
SELECT window_id, [back_x, back_y, back_z, thigh_x, thigh_y, thigh_z] AS features, label, label_index
FROM valid JOIN idx USING (label)
