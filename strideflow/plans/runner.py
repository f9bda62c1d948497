"""Run the stages in order, and rerun only what changed.

Every stage records, once it has finished, a manifest with a fingerprint of
its inputs and parameters and the paths of its outputs. A stage whose latest
manifest matches the current fingerprint is skipped and its stored outputs are
reused; otherwise it runs into a fresh attempt folder. An interrupted stage
never writes a manifest, so its partial output is never taken as complete.
Input tables are fingerprinted by content (row count and summed row hashes,
one aggregate), so a rewrite with the same rows does not count as a change.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from strideflow.plans import stages as st
from strideflow.sources.feature_table import content_hash, read_feature_csv

STAGES = ("preprocess", "train", "evaluate")


class StageFailed(RuntimeError):
    """A stage raised; the run stops there."""

    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"stage {stage} failed: {type(cause).__name__}: {cause}")
        self.stage = stage


def _digest(*parts) -> str:
    return hashlib.sha256(json.dumps(parts, sort_keys=True, default=str).encode()).hexdigest()


def latest_manifest(spark: SparkSession, root: str, stage: str) -> dict | None:
    try:
        row = (spark.read.schema("seq long, fingerprint string, body string")
               .json(f"{root}/{stage}/manifest-*")
               .orderBy(F.desc("seq")).first())
    except AnalysisException:
        return None
    if row is None:
        return None
    return {"fingerprint": row["fingerprint"], **json.loads(row["body"])}


def write_manifest(spark: SparkSession, root: str, stage: str, fingerprint: str,
                   body: dict) -> None:
    spark.createDataFrame([(time.time_ns(), fingerprint, json.dumps(body))],
                          "seq long, fingerprint string, body string") \
        .coalesce(1).write.json(f"{root}/{stage}/manifest-{uuid.uuid4().hex[:12]}")


def run_stages(spark: SparkSession, files: DataFrame, samples: DataFrame, specs: DataFrame,
               root: str, params: st.Params = st.Params(),
               stages: Sequence[str] = STAGES) -> tuple[list[tuple[str, str]], dict]:
    """Run (or skip) the stages in order; return (stage, action) rows and outputs."""
    actions: list[tuple[str, str]] = []
    out: dict = {}
    p = params.as_dict()

    def attempt(stage: str) -> str:
        return f"{root}/{stage}/attempt-{uuid.uuid4().hex[:12]}"

    def guarded(stage, fn):
        try:
            return fn()
        except Exception as exc:
            raise StageFailed(stage, exc) from exc

    # preprocess
    fp = _digest("preprocess", content_hash(files), content_hash(samples),
                 {k: p[k] for k in ("window_size", "selected_labels", "undersampling",
                                    "undersampling_seed", "test_size", "split_seed")})
    m = latest_manifest(spark, root, "preprocess")
    if m and m["fingerprint"] == fp:
        actions.append(("preprocess", "skipped"))
    else:
        folder = attempt("preprocess")
        res = guarded("preprocess", lambda: st.preprocess(spark, files, samples, folder, params))
        feats = read_feature_csv(spark, res.features_path)
        m = {"features": res.features_path, "output": content_hash(feats),
             "counts": res.counts, "metrics": res.metrics_path}
        write_manifest(spark, root, "preprocess", fp, m)
        actions.append(("preprocess", "ran"))
    out["preprocess"] = m
    if "train" not in stages:
        return actions, out

    # train
    features = read_feature_csv(spark, m["features"])
    fp = _digest("train", m["output"], p["models"], p["test_size"], p["split_seed"],
                 content_hash(specs))
    t = latest_manifest(spark, root, "train")
    if t and t["fingerprint"] == fp and not t["failures"]:  # a failed model is tried again
        actions.append(("train", "skipped"))
    else:
        folder = attempt("train")
        res = guarded("train", lambda: st.train(spark, features, specs, folder, params))
        t = {"split": res.split_path, "models": res.models_dir, "summary": res.summary,
             "failures": res.failures, "output": _digest(fp, sorted(res.failures)), "left_out": res.left_out,
             "metrics": res.metrics_path}
        write_manifest(spark, root, "train", fp, t)
        actions.append(("train", "ran"))
    out["train"] = t
    if "evaluate" not in stages:
        return actions, out

    # evaluate
    fp = _digest("evaluate", t["output"], m["output"], p["test_size"], p["split_seed"])
    e = latest_manifest(spark, root, "evaluate")
    if e and e["fingerprint"] == fp and not e["failures"]:
        actions.append(("evaluate", "skipped"))
    else:
        folder = attempt("evaluate")
        res = guarded("evaluate", lambda: st.evaluate(spark, features, specs, t["split"],
                                                      t["models"], folder))
        e = {"summary": f"{folder}/evaluation_summary", "report": res.report_path,
             "failures": res.failures}
        write_manifest(spark, root, "evaluate", fp, e)
        actions.append(("evaluate", "ran"))
    out["evaluate"] = e
    return actions, out


def evaluation_summary(spark: SparkSession, outputs: dict) -> DataFrame:
    return spark.read.schema(st.SUMMARY_SCHEMA).json(outputs["evaluate"]["summary"])
