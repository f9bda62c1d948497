"""Classification metrics, all derived from one table of confusion counts.

Predictions are deduplicated by (model, window_id) and reduced once to
``(model, label, prediction, n)``. That table has at most models x classes^2
rows, so accuracy, the per-class report, its averages, the square matrix, the
model comparison, the best model and the flat run metrics are all small
follow-up queries over it; none of them rescans the predictions.

Rules: precision = tp / predicted, recall = tp / support and
f1 = 2 tp / (support + predicted), each 0 when its denominator is 0. A model's
classes are the values seen in its labels or its predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strideflow.functions.expressions import safe_ratio

REPORT_FIELDS = ("precision", "recall", "f1-score", "support")


def scored_rows(predictions: DataFrame, *, model: str = "model", key: str = "window_id",
                label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Distinct (model, key) predictions with both a label and a prediction."""
    rows = predictions.select(model, key, label, prediction).dropDuplicates([model, key])
    return rows.where(F.col(label).isNotNull() & F.col(prediction).isNotNull()).select(
        F.col(model).alias("model"), F.col(key).alias("window_id"),
        F.col(label).cast("int").alias("label"),
        F.col(prediction).cast("int").alias("prediction"))


def confusion_counts(scored: DataFrame) -> DataFrame:
    """(model, label, prediction, n) over the pairs that occur."""
    return scored.groupBy("model", "label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def accuracy(counts: DataFrame) -> DataFrame:
    """(model, correct, n, accuracy) per model with scored rows."""
    out = counts.groupBy("model").agg(
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0))
        .cast("long").alias("correct"),
        F.sum("n").cast("long").alias("n"))
    return out.withColumn("accuracy", F.col("correct") / F.col("n"))


def model_classes(counts: DataFrame) -> DataFrame:
    """(model, label): every class seen as a label or a prediction."""
    seen = counts.select("model", "label").unionByName(
        counts.select("model", F.col("prediction").alias("label")))
    return seen.distinct()


def class_report(counts: DataFrame) -> DataFrame:
    """(model, label, tp, support, predicted, precision, recall, f1)."""
    as_truth = counts.select(
        "model", "label", F.col("n").alias("support"), F.lit(0).cast("long").alias("predicted"),
        F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0).alias("tp"))
    as_guess = counts.select(
        "model", F.col("prediction").alias("label"), F.lit(0).cast("long").alias("support"),
        F.col("n").alias("predicted"), F.lit(0).cast("long").alias("tp"))
    per_class = as_truth.unionByName(as_guess).groupBy("model", "label").agg(
        F.sum("tp").cast("long").alias("tp"), F.sum("support").cast("long").alias("support"),
        F.sum("predicted").cast("long").alias("predicted"))
    return per_class.select(
        "model", "label", "tp", "support", "predicted",
        safe_ratio("tp", "predicted").alias("precision"),
        safe_ratio("tp", "support").alias("recall"),
        safe_ratio(F.col("tp") * 2, F.col("support") + F.col("predicted")).alias("f1"))


def report_averages(report: DataFrame) -> DataFrame:
    """'macro avg' and 'weighted avg' rows per model; support is the total."""
    agg = report.groupBy("model").agg(
        F.avg("precision").alias("m_p"), F.avg("recall").alias("m_r"), F.avg("f1").alias("m_f"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("w_p"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("w_r"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("w_f"),
        F.sum("support").cast("long").alias("support"))
    macro = agg.select("model", F.lit("macro avg").alias("average"),
                       F.col("m_p").alias("precision"), F.col("m_r").alias("recall"),
                       F.col("m_f").alias("f1"), "support")
    weighted = agg.select("model", F.lit("weighted avg").alias("average"),
                          F.col("w_p").alias("precision"), F.col("w_r").alias("recall"),
                          F.col("w_f").alias("f1"), "support")
    return macro.unionByName(weighted)


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """(model, label, prediction, n) over classes x classes, zero cells included."""
    classes = model_classes(counts)
    grid = classes.join(classes.withColumnRenamed("label", "prediction"), "model")
    out = grid.join(counts, ["model", "label", "prediction"], "left")
    return out.select("model", "label", "prediction",
                      F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def confusion_matrix_wide(counts: DataFrame) -> DataFrame:
    """(model, classes, matrix): rows are labels, columns predictions, ascending."""
    cells = confusion_matrix(counts)
    rows = cells.groupBy("model", "label").agg(
        F.sort_array(F.collect_list(F.struct("prediction", "n"))).alias("cells"))
    rows = rows.select("model", "label", F.transform("cells", lambda c: c["n"]).alias("row"))
    square = rows.groupBy("model").agg(
        F.sort_array(F.collect_list(F.struct("label", "row"))).alias("rows"))
    return square.select(
        "model",
        F.transform("rows", lambda r: r["label"]).alias("classes"),
        F.transform("rows", lambda r: r["row"]).alias("matrix"))


def model_comparison(acc: DataFrame, specs: DataFrame) -> DataFrame:
    """Every listed model in list order, n = 0 and null accuracy if unscored."""
    out = specs.select("model", "model_order").join(acc, "model", "left")
    return out.select("model", F.col("model_order").cast("int"),
                      F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                      "accuracy").orderBy("model_order")


def best_model(acc: DataFrame, specs: DataFrame) -> DataFrame:
    """The listed model with the highest accuracy; the first listed wins a tie."""
    cand = specs.select("model", "model_order").join(acc.where(F.col("n") > 0), "model")
    return cand.orderBy(F.desc("accuracy"), F.asc("model_order")).limit(1).select(
        "model", F.col("model_order").cast("int"), "accuracy")


def misclassified(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("label") != F.col("prediction")).select(
        "model", "window_id", "label", "prediction")


def report_entries(report: DataFrame, averages: DataFrame) -> DataFrame:
    """(model, name, precision, recall, f1, support) for classes and averages."""
    per_class = report.select("model", F.col("label").cast("string").alias("name"),
                              "precision", "recall", "f1",
                              F.col("support").cast("double").alias("support"))
    avgs = averages.select("model", F.col("average").alias("name"), "precision", "recall",
                           "f1", F.col("support").cast("double").alias("support"))
    return per_class.unionByName(avgs)


def run_metrics(acc: DataFrame, report: DataFrame, averages: DataFrame,
                best: DataFrame) -> DataFrame:
    """(run, metric, value): the evaluation flattened into named metrics."""
    entries = report_entries(report, averages)
    stacked = entries.select(
        F.concat(F.lit("training_"), "model").alias("run"), "name",
        F.explode(F.array(
            F.struct(F.lit("precision").alias("k"), F.col("precision").alias("v")),
            F.struct(F.lit("recall").alias("k"), F.col("recall").alias("v")),
            F.struct(F.lit("f1-score").alias("k"), F.col("f1").alias("v")),
            F.struct(F.lit("support").alias("k"), F.col("support").alias("v")))).alias("kv"))
    per_entry = stacked.select("run", F.concat_ws("_", "name", F.col("kv.k")).alias("metric"),
                               F.col("kv.v").cast("double").alias("value"))
    per_model = acc.select(
        F.concat(F.lit("training_"), "model").alias("run"),
        F.explode(F.array(
            F.struct(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value")),
            F.struct(F.lit("test_size").alias("metric"),
                     F.col("n").cast("double").alias("value")))).alias("kv"))
    per_model = per_model.select("run", F.col("kv.metric").alias("metric"),
                                 F.col("kv.value").cast("double").alias("value"))
    evaluation = acc.select(F.lit("model_evaluation").alias("run"),
                            F.concat("model", F.lit("_accuracy")).alias("metric"),
                            F.col("accuracy").cast("double").alias("value"))
    best_row = best.select(F.lit("model_evaluation").alias("run"),
                           F.lit("best_accuracy").alias("metric"),
                           F.col("accuracy").cast("double").alias("value"))
    return per_entry.unionByName(per_model).unionByName(evaluation).unionByName(best_row)


def evaluation_report(acc: DataFrame, report: DataFrame, averages: DataFrame,
                      wide: DataFrame) -> DataFrame:
    """One nested record per model: accuracy, class report map, square matrix."""
    entries = report_entries(report, averages)
    nested = entries.groupBy("model").agg(F.map_from_entries(F.collect_list(F.struct(
        "name", F.struct(F.col("precision").alias("precision"), F.col("recall").alias("recall"),
                         F.col("f1").alias("f1-score"), F.col("support").alias("support")))))
        .alias("classification_report"))
    out = acc.select("model", "accuracy").join(nested, "model").join(
        wide.select("model", F.col("matrix").alias("confusion_matrix")), "model")
    return out.select("model", "accuracy", "classification_report", "confusion_matrix")


class Evaluation:
    """All metric tables of one set of predictions, sharing the count table."""

    def __init__(self, predictions: DataFrame, specs: DataFrame | None = None, **cols):
        self.scored = scored_rows(predictions, **cols)
        self.counts = confusion_counts(self.scored)
        self.specs = specs

    def store_counts(self, path: str) -> None:
        """Write the count table into a new folder and go on from there, so that the metric
        tables do not each scan the predictions."""
        self.counts.write.parquet(path)
        self.counts = self.counts.sparkSession.read.parquet(path)

    def accuracy(self) -> DataFrame:
        return accuracy(self.counts)

    def class_report(self) -> DataFrame:
        return class_report(self.counts)

    def report_averages(self) -> DataFrame:
        return report_averages(self.class_report())

    def confusion_matrix(self) -> DataFrame:
        return confusion_matrix(self.counts)

    def confusion_matrix_wide(self) -> DataFrame:
        return confusion_matrix_wide(self.counts)

    def model_comparison(self) -> DataFrame:
        return model_comparison(self.accuracy(), self._specs())

    def best_model(self) -> DataFrame:
        return best_model(self.accuracy(), self._specs())

    def misclassified(self) -> DataFrame:
        return misclassified(self.scored)

    def run_metrics(self) -> DataFrame:
        return run_metrics(self.accuracy(), self.class_report(), self.report_averages(),
                           self.best_model())

    def evaluation_report(self) -> DataFrame:
        return evaluation_report(self.accuracy(), self.class_report(), self.report_averages(),
                                 self.confusion_matrix_wide())

    def summary(self) -> DataFrame:
        """(model, accuracy, macro_f1, weighted_f1, test_rows, best) per model."""
        acc = self.accuracy()
        avgs = self.report_averages()
        macro = avgs.where(F.col("average") == "macro avg").select(
            "model", F.col("f1").alias("macro_f1"))
        weighted = avgs.where(F.col("average") == "weighted avg").select(
            "model", F.col("f1").alias("weighted_f1"))
        out = acc.join(macro, "model").join(weighted, "model")
        specs = self._specs().select("model", "model_order")
        out = out.join(specs, "model", "left")
        rank = Window.orderBy(F.desc("accuracy"), F.asc_nulls_last("model_order"), "model")
        # One row per model: this window runs over the per-model summary only.
        out = out.withColumn("_rank", F.row_number().over(rank))
        return out.select("model", "accuracy", "macro_f1", "weighted_f1",
                          F.col("n").alias("test_rows"), (F.col("_rank") == 1).alias("best"))

    def _specs(self) -> DataFrame:
        if self.specs is None:
            raise ValueError("the model list is needed for this table")
        return self.specs
