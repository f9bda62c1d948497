-- Scored windows each model got wrong.
WITH scored AS (
  SELECT DISTINCT model, window_id, label, prediction FROM scored_windows
  WHERE label IS NOT NULL AND prediction IS NOT NULL),
counts AS (SELECT model, label, prediction, count(*) AS n FROM scored
           GROUP BY model, label, prediction)
SELECT model, window_id, label, prediction FROM scored WHERE label <> prediction
