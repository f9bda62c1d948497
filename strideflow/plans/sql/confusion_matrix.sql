-- Counts over each model's classes x classes, zero cells included.
WITH scored AS (
  SELECT DISTINCT model, window_id, label, prediction FROM scored_windows
  WHERE label IS NOT NULL AND prediction IS NOT NULL),
counts AS (SELECT model, label, prediction, count(*) AS n FROM scored
           GROUP BY model, label, prediction),
classes AS (
  SELECT DISTINCT model, label FROM counts
  UNION SELECT DISTINCT model, prediction FROM counts),
grid AS (
  SELECT a.model, a.label, b.label AS prediction, coalesce(c.n, 0) AS n
  FROM classes a JOIN classes b USING (model)
  LEFT JOIN counts c ON c.model = a.model AND c.label = a.label AND c.prediction = b.label)
SELECT model, label, prediction, n FROM grid
