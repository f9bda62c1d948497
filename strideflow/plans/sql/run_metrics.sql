-- The evaluation flattened into (run, metric, value).
WITH scored AS (
  SELECT DISTINCT model, window_id, label, prediction FROM scored_windows
  WHERE label IS NOT NULL AND prediction IS NOT NULL),
counts AS (SELECT model, label, prediction, count(*) AS n FROM scored
           GROUP BY model, label, prediction),
acc AS (
  SELECT model, sum(CASE WHEN label = prediction THEN n ELSE 0 END) AS correct, sum(n) AS n
  FROM counts GROUP BY model),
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
  FROM per_class),
avgs AS (
  SELECT model, 'macro avg' AS average, avg(precision) AS precision, avg(recall) AS recall,
         avg(f1) AS f1, sum(support) AS support
  FROM report GROUP BY model
  UNION ALL
  SELECT model, 'weighted avg', sum(precision * support) / sum(support),
         sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)
  FROM report GROUP BY model),
entries AS (
  SELECT model, CAST(label AS VARCHAR) AS name, precision, recall, f1, support FROM report
  UNION ALL SELECT model, average, precision, recall, f1, support FROM avgs),
best AS (
  SELECT a.correct / a.n AS accuracy FROM model_specs s JOIN acc a USING (model)
  WHERE a.n > 0 ORDER BY accuracy DESC, s.model_order LIMIT 1)
SELECT 'training_' || model AS run, name || '_precision' AS metric, precision AS value FROM entries
UNION ALL SELECT 'training_' || model, name || '_recall', recall FROM entries
UNION ALL SELECT 'training_' || model, name || '_f1-score', f1 FROM entries
UNION ALL SELECT 'training_' || model, name || '_support', support FROM entries
UNION ALL SELECT 'training_' || model, 'accuracy', correct / n FROM acc
UNION ALL SELECT 'training_' || model, 'test_size', n FROM acc
UNION ALL SELECT 'model_evaluation', model || '_accuracy', correct / n FROM acc
UNION ALL SELECT 'model_evaluation', 'best_accuracy', accuracy FROM best
