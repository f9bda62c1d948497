"""The three classifiers, fitted on raw channels and predicting raw label codes.

Spark ML numbers classes 0..k-1, so each model is a ``PipelineModel`` that
indexes against the sorted class list at fit time and decodes its output back
to the label codes (``1, 6, 7`` stay ``1, 6, 7``). Settings are the
activity-recognition parameters rather than Spark's defaults:

* random forest: 100 trees, seed 42, no depth limit, floor(sqrt(d)) candidate features
  per split, channels in 32 bins: the forest of :mod:`strideflow.models.forest`. It is fitted
  on all rows; only the bins' borders come from a sample of about ``BIN_ROWS`` rows at most;
* logistic regression: multinomial, L2 penalty ``0.5 |W|^2 + C sum loss``, without
  standardisation: the Newton solver of :mod:`strideflow.models.logistic`;
* SVM: the linear one-vs-one model of :mod:`strideflow.models.svm`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideflow.config import (BIN_ROWS, CHANNELS, FOREST_SEED, FOREST_TREES,
                               LOGISTIC_C, LOGISTIC_MAX_ITER, SVM_C)
from strideflow.models.features import label_index
from strideflow.models.forest import fit_forest
from strideflow.models.logistic import fit_softmax
from strideflow.models.svm import OneVsOneSVM, OneVsOneSVMModel

_INDEX = "_label_index"
_PRED_INDEX = "_prediction_index"


def _decoder(labels: Sequence[int], prediction: str) -> SQLTransformer:
    codes = ", ".join(str(int(v)) for v in labels)
    return SQLTransformer(statement=(
        f"SELECT *, CAST(element_at(array({codes}), CAST({_PRED_INDEX} AS INT) + 1) AS INT) "
        f"AS {prediction} FROM __THIS__"))


def spread(df: DataFrame, n_rows: int) -> DataFrame:
    """Deal training rows out by their values, sorted, to a number of partitions that depends
    on their count alone.

    A seeded fit draws its samples per partition, so the same rows give the same model
    whatever the input's partitioning or the number of cores.
    """
    return df.repartition(math.isqrt(n_rows) // 16 + 1, *df.columns).sortWithinPartitions(*df.columns)


def bounded_rows(df: DataFrame, n_rows: int, max_rows: int) -> DataFrame:
    """About max_rows of the n_rows rows, the same ones whatever their partitioning."""
    place = F.pmod(F.xxhash64(*df.columns), F.lit(1 << 40))
    return df.where(place < F.lit(int(max_rows / n_rows * (1 << 40))))


def binning(train: DataFrame, channels: Sequence[str], n_rows: int, max_bins: int) -> Bucketizer:
    """Cut each channel into bins of about equal numbers of rows."""
    sample = bounded_rows(train, n_rows, BIN_ROWS).select(*[F.col(c).cast("double") for c in channels]).toPandas()
    splits = []
    for c in channels:
        values = np.unique(sample[c])
        if len(values) > max_bins:
            borders = np.unique(np.quantile(sample[c], np.arange(1, max_bins) / max_bins))
        else:
            borders = (values[1:] + values[:-1]) / 2 if len(values) > 1 else np.zeros(1)
        splits.append([-math.inf, *np.unique(borders).tolist(), math.inf])
    return Bucketizer(splitsArray=splits, inputCols=list(channels), outputCols=[f"_bin_{c}" for c in channels])


def fit_random_forest(train: DataFrame, labels: Sequence[int], *,
                      channels: Sequence[str] = CHANNELS, label: str = "label",
                      prediction: str = "prediction", trees: int = FOREST_TREES,
                      seed: int = FOREST_SEED, max_bins: int = 32, n_rows: int | None = None) -> PipelineModel:
    n = train.count() if n_rows is None else n_rows
    bins = binning(train, channels, n, max_bins)
    names = bins.getOutputCols()
    cells = bins.transform(train).select(*names, label_index(labels, label).alias(_INDEX)) \
        .groupBy(*names, _INDEX).agg(F.count("*").alias("n"))
    forest = fit_forest(spread(cells, n), names, len(labels), trees=trees, per_split=max(1, math.isqrt(len(channels))),
                        seed=seed, n_rows=n, max_bins=max_bins)
    return PipelineModel(stages=[bins, forest, _decoder(labels, prediction)])


def fit_logistic_regression(train: DataFrame, labels: Sequence[int], *,
                            channels: Sequence[str] = CHANNELS, label: str = "label",
                            prediction: str = "prediction", C: float = LOGISTIC_C,
                            max_iter: int = LOGISTIC_MAX_ITER, tol: float = 1e-10,
                            n_rows: int | None = None) -> PipelineModel:
    n = n_rows if n_rows is not None else train.count()
    softmax = fit_softmax(train.withColumn(_INDEX, label_index(labels, label)), channels, _INDEX, len(labels),
                          n_rows=n, C=C, max_iter=max_iter, tol=tol)
    return PipelineModel(stages=[softmax, _decoder(labels, prediction)])


def fit_linear_svm(train: DataFrame, *, channels: Sequence[str] = CHANNELS,
                   label: str = "label", prediction: str = "prediction", C: float = SVM_C,
                   calibrate: bool = False, probability: str = "") -> PipelineModel:
    svm = OneVsOneSVM(featureCols=list(channels), labelCol=label, predictionCol=prediction,
                      C=C, calibrate=calibrate, probabilityCol=probability)
    return Pipeline(stages=[svm]).fit(train)


def fit_named(name: str, train: DataFrame, labels: Sequence[int], *,
              channels: Sequence[str] = CHANNELS, n_rows: int | None = None,
              settings: dict | None = None) -> PipelineModel:
    """Fit one of the listed models by name, with its settings if given."""
    s = dict(settings or {})
    if name == "random_forest":
        return fit_random_forest(train, labels, channels=channels,
                                 trees=s.get("trees", FOREST_TREES),
                                 seed=s.get("seed", FOREST_SEED), n_rows=n_rows)
    if name == "logistic_regression":
        return fit_logistic_regression(train, labels, channels=channels, n_rows=n_rows,
                                       C=s.get("C", LOGISTIC_C),
                                       max_iter=s.get("max_iter", LOGISTIC_MAX_ITER))
    if name == "svm":
        if s.get("kernel", "linear") != "linear":
            raise ValueError(f"only the linear SVM is offered, not {s['kernel']!r}")
        return fit_linear_svm(train, channels=channels, C=s.get("C", SVM_C))
    raise ValueError(f"unknown model {name!r}")


def predict(model: PipelineModel, df: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Score rows; the prediction column holds the label codes."""
    base = df.drop(prediction) if prediction in df.columns else df
    out = model.transform(base)
    helper = [c for c in out.columns if c.startswith("_") and c not in base.columns]
    return out.drop(*helper)


def logistic_coefficients(model: PipelineModel, labels: Sequence[int]) -> list[dict]:
    """label, coefficients and intercept per class of a logistic pipeline.

    Intercepts are shifted to sum to zero, the usual way to make them unique.
    """
    weights, intercepts = model.stages[0].weights, model.stages[0].intercepts
    shift = float(intercepts.mean())
    return [{"label": int(c), "coefficients": [float(v) for v in weights[i]],
             "intercept": float(intercepts[i] - shift)} for i, c in enumerate(labels)]


def svm_stage(model: PipelineModel) -> OneVsOneSVMModel:
    return model.stages[0]
