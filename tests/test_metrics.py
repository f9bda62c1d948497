"""Metrics from predictions: hand-checked values and the published matrices."""

import math

from strideflow.functions.metrics import Evaluation, confusion_matrix_wide


def preds(spark, rows):
    return spark.createDataFrame(rows, "model string, window_id long, label int, prediction int")


def specs(spark, names):
    return spark.createDataFrame([(n, i, "f") for i, n in enumerate(names)],
                                 "model string, model_order int, family string")


def test_small_example(spark):
    truth, guess = [1, 1, 6, 6, 7], [1, 6, 6, 6, 1]
    ev = Evaluation(preds(spark, [("m", i, t, p) for i, (t, p) in enumerate(zip(truth, guess))]))
    acc = ev.accuracy().collect()[0]
    assert acc["accuracy"] == 0.6 and acc["correct"] == 3 and acc["n"] == 5
    f1 = {r["label"]: r["f1"] for r in ev.class_report().collect()}
    assert math.isclose(f1[1], 0.5) and math.isclose(f1[6], 0.8) and f1[7] == 0.0
    avg = {r["average"]: r for r in ev.report_averages().collect()}
    assert math.isclose(avg["macro avg"]["f1"], 1.3 / 3)
    assert math.isclose(avg["weighted avg"]["f1"], 0.52)
    assert avg["macro avg"]["support"] == 5


def test_class_never_predicted_and_label_only_predicted(spark):
    ev = Evaluation(preds(spark, [("m", 0, 1, 2), ("m", 1, 1, 1), ("m", 2, 3, 1)]))
    rep = {r["label"]: r for r in ev.class_report().collect()}
    assert set(rep) == {1, 2, 3}
    assert rep[2]["support"] == 0 and rep[2]["precision"] == 0.0 and rep[2]["recall"] == 0.0
    assert rep[3]["predicted"] == 0 and rep[3]["precision"] == 0.0
    cells = ev.confusion_matrix().collect()
    assert len(cells) == 9 and sum(r["n"] for r in cells) == 3


def test_copies_and_missing_values_are_left_out(spark):
    rows = [("m", 0, 1, 1), ("m", 0, 1, 1), ("m", 1, None, 1), ("m", 2, 1, None), ("m", 3, 6, 1)]
    acc = Evaluation(preds(spark, rows)).accuracy().collect()[0]
    assert acc["n"] == 2 and acc["correct"] == 1


GOLDEN = {  # published confusion matrices, rows true 1/6/7, columns predicted 1/6/7
    "random_forest": [[2887, 116, 0], [122, 2880, 1], [1, 0, 3002]],
    "logistic_regression": [[2105, 898, 0], [719, 2284, 0], [0, 0, 3003]],
    "svm": [[2099, 904, 0], [714, 2288, 1], [0, 0, 3003]],
}
PUBLISHED = {  # accuracy, macro precision, macro recall, macro F1, F1 per label 1/6/7
    "random_forest": (0.973360, 0.973362, 0.973360, 0.973360, (0.960253, 0.960160, 0.999667)),
    "logistic_regression": (0.820513, 0.821061, 0.820513, 0.820353,
                            (0.722499, 0.738561, 1.000000)),
    "svm": (0.820291, 0.820879, 0.820291, 0.820099, (0.721802, 0.738660, 0.999834)),
}


def golden_predictions(spark):
    rows, k, labels = [], 0, [1, 6, 7]
    for model, matrix in GOLDEN.items():
        for i, row in enumerate(matrix):
            for j, n in enumerate(row):
                for _ in range(n):
                    rows.append((model, k, labels[i], labels[j]))
                    k += 1
    return preds(spark, rows)


def test_published_matrices_reproduce_published_metrics(spark):
    ev = Evaluation(golden_predictions(spark), specs(spark, list(GOLDEN)))
    acc = {r["model"]: r["accuracy"] for r in ev.accuracy().collect()}
    avgs = {(r["model"], r["average"]): r for r in ev.report_averages().collect()}
    rep = {(r["model"], r["label"]): r for r in ev.class_report().collect()}
    for model, (a, p, r, f, per) in PUBLISHED.items():
        assert round(acc[model], 6) == a
        macro = avgs[(model, "macro avg")]
        assert round(macro["precision"], 6) == p
        assert round(macro["recall"], 6) == r
        assert round(macro["f1"], 6) == f
        for label, want in zip([1, 6, 7], per):
            assert round(rep[(model, label)]["f1"], 6) == want
    best = ev.best_model().collect()
    assert [r["model"] for r in best] == ["random_forest"]
    wide = {r["model"]: r for r in confusion_matrix_wide(ev.counts).collect()}
    assert wide["svm"]["matrix"] == GOLDEN["svm"] and wide["svm"]["classes"] == [1, 6, 7]


def test_tie_goes_to_first_listed(spark):
    rows = [("b", 0, 1, 1), ("b", 1, 1, 6), ("a", 0, 1, 1), ("a", 1, 1, 6)]
    ev = Evaluation(preds(spark, rows), specs(spark, ["b", "a", "c"]))
    assert [r["model"] for r in ev.best_model().collect()] == ["b"]
    comp = ev.model_comparison().collect()
    assert [r["model"] for r in comp] == ["b", "a", "c"]
    assert comp[2]["n"] == 0 and comp[2]["accuracy"] is None
    summary = {r["model"]: r["best"] for r in ev.summary().collect()}
    assert summary == {"b": True, "a": False}


def test_run_metrics_names(spark):
    ev = Evaluation(golden_predictions(spark), specs(spark, list(GOLDEN)))
    got = {(r["run"], r["metric"]): r["value"] for r in ev.run_metrics().collect()}
    assert got[("training_svm", "7_f1-score")] == got[("training_svm", "7_f1-score")]
    assert got[("training_random_forest", "test_size")] == 9009
    assert got[("training_random_forest", "macro avg_support")] == 9009
    assert got[("training_random_forest", "1_support")] == 3003
    assert round(got[("model_evaluation", "best_accuracy")], 6) == 0.973360
    assert ("model_evaluation", "svm_accuracy") in got


def test_evaluation_report_shape(spark):
    ev = Evaluation(golden_predictions(spark))
    rec = {r["model"]: r for r in ev.evaluation_report().collect()}
    rep = rec["random_forest"]["classification_report"]
    assert set(rep) == {"1", "6", "7", "macro avg", "weighted avg"}
    assert rep["1"]["support"] == 3003.0
    assert rec["random_forest"]["confusion_matrix"] == GOLDEN["random_forest"]
