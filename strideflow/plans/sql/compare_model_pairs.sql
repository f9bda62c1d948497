WITH scored AS (
  SELECT DISTINCT * FROM scored_windows WHERE label IS NOT NULL AND prediction IS NOT NULL),
both_scored AS (
  SELECT a.model AS model_a, b.model AS model_b, a.label = a.prediction AS a_right, b.label = b.prediction AS b_right
  FROM scored a JOIN scored b USING (window_id)),
pairs AS (
  SELECT a.model AS model_a, b.model AS model_b
  FROM model_specs a JOIN model_specs b ON a.model_order < b.model_order),
counts AS (
  SELECT model_a, model_b, count(*) FILTER (WHERE a_right AND b_right) AS both_right,
         count(*) FILTER (WHERE a_right AND NOT b_right) AS only_a_right,
         count(*) FILTER (WHERE NOT a_right AND b_right) AS only_b_right,
         count(*) FILTER (WHERE NOT a_right AND NOT b_right) AS both_wrong
  FROM pairs LEFT JOIN both_scored USING (model_a, model_b) GROUP BY ALL)
SELECT *, CASE WHEN only_a_right + only_b_right > 0
               THEN (only_a_right - only_b_right) / sqrt(only_a_right + only_b_right) END AS z
FROM counts
