-- Precision, recall, F1 and support per model and class.
WITH scored AS (
  SELECT DISTINCT model, window_id, label, prediction FROM scored_windows
  WHERE label IS NOT NULL AND prediction IS NOT NULL),
counts AS (SELECT model, label, prediction, count(*) AS n FROM scored
           GROUP BY model, label, prediction),
classes AS (
  SELECT DISTINCT model, label FROM counts
  UNION SELECT DISTINCT model, prediction FROM counts),
per_class AS (
  SELECT c.model, c.label,
    coalesce((SELECT sum(n) FROM counts x WHERE x.model = c.model AND x.label = c.label
              AND x.prediction = c.label), 0) AS tp,
    coalesce((SELECT sum(n) FROM counts x WHERE x.model = c.model AND x.label = c.label), 0)
      AS support,
    coalesce((SELECT sum(n) FROM counts x WHERE x.model = c.model
              AND x.prediction = c.label), 0) AS predicted
  FROM classes c),
report AS (
  SELECT model, label, tp, support, predicted,
    CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
    CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall,
    CASE WHEN support + predicted = 0 THEN 0.0 ELSE 2 * tp / (support + predicted) END AS f1
  FROM per_class)
SELECT * FROM report
