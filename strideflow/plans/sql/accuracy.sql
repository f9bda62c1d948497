-- Share of correct predictions per model.
WITH scored AS (
  SELECT DISTINCT model, window_id, label, prediction FROM scored_windows
  WHERE label IS NOT NULL AND prediction IS NOT NULL),
counts AS (SELECT model, label, prediction, count(*) AS n FROM scored
           GROUP BY model, label, prediction),
acc AS (
  SELECT model, sum(CASE WHEN label = prediction THEN n ELSE 0 END) AS correct, sum(n) AS n
  FROM counts GROUP BY model)
SELECT model, correct, n, correct / n AS accuracy FROM acc
