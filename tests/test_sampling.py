"""Exact and approximate class balancing and the stratified split."""

import math

import pytest
from pyspark.sql import functions as F

from strideflow.operators.sampling import (SplitError, approx_stratified_split,
                                           approx_undersample, split_quotas, stratified_split,
                                           undersample)


def classes(spark, sizes, start=0):
    rows, k = [], start
    for label, n in sizes.items():
        for _ in range(n):
            rows.append((k, label))
            k += 1
    return spark.createDataFrame(rows, "window_id long, label int")


def counts(df, col="label"):
    return {r[0]: r[1] for r in df.groupBy(col).count().collect()}


def test_undersample_is_exact_and_partition_free(spark):
    df = classes(spark, {1: 50, 6: 30, 7: 21})
    a = undersample(df.repartition(1))
    b = undersample(df.repartition(7, "window_id"))
    assert counts(a) == {1: 21, 6: 21, 7: 21}
    assert sorted(r[0] for r in a.select("window_id").collect()) == \
        sorted(r[0] for r in b.select("window_id").collect())
    assert a.select("window_id").distinct().count() == 63


def test_undersample_drops_null_labels_and_can_be_switched_off(spark):
    df = classes(spark, {1: 5, 6: 3}).unionByName(
        spark.createDataFrame([(100, None)], "window_id long, label int"))
    assert counts(undersample(df)) == {1: 3, 6: 3}
    assert undersample(df, enabled=False).count() == 8


def test_undersample_seed_changes_choice(spark):
    df = classes(spark, {1: 200, 6: 20})
    a = {r[0] for r in undersample(df, seed=1).collect()}
    b = {r[0] for r in undersample(df, seed=2).collect()}
    assert a != b


def test_split_quotas_follow_largest_remainder():
    assert split_quotas({1: 50, 6: 30, 7: 21}) == {1: 35, 6: 21, 7: 14}
    q = split_quotas({1: 34, 6: 33, 7: 33})
    assert sum(q.values()) == 100 - math.ceil(0.3 * 100)
    # Equal remainders go to the smaller label first.
    assert split_quotas({1: 5, 6: 5}, test_size=0.5) == {1: 3, 6: 2}
    assert split_quotas({1: 3, 6: 3, 7: 3}, test_size=0.5) == {1: 2, 6: 1, 7: 1}
    with pytest.raises(SplitError):
        split_quotas({1: 2, 6: 2, 7: 2})
    with pytest.raises(SplitError):
        split_quotas({1: 1, 6: 40})


def test_stratified_split_counts_and_disjointness(spark):
    df = classes(spark, {1: 50, 6: 30, 7: 21})
    out = stratified_split(df.repartition(3))
    got = {(r["label"], r["split"]): r["count"] for r in
           out.groupBy("label", "split").count().collect()}
    assert got == {(1, "train"): 35, (6, "train"): 21, (7, "train"): 14,
                   (1, "test"): 15, (6, "test"): 9, (7, "test"): 7}
    assert out.select("window_id").distinct().count() == 101
    again = stratified_split(df.repartition(5, "label"))
    assert sorted(out.collect()) == sorted(again.select(*out.columns).collect())


def test_split_and_balance_use_different_draws(spark):
    df = classes(spark, {1: 40, 6: 40})
    picked = {r[0] for r in undersample(classes(spark, {1: 80, 6: 40})).collect()
              if r[1] == 1}
    train = {r[0] for r in stratified_split(df).where(F.col("split") == "train").collect()}
    assert picked != train


def test_approx_undersample_within_bounds(spark):
    df = classes(spark, {1: 3000, 6: 1200, 7: 600})
    got = counts(approx_undersample(df))
    m = 600
    assert got[7] == 600
    assert all(abs(n - m) <= 4 * math.sqrt(m) + 1 for n in got.values())


def test_approx_split_within_bounds(spark):
    df = classes(spark, {1: 3000, 6: 1200, 7: 600})
    out = approx_stratified_split(df)
    test = counts(out.where(F.col("split") == "test"))
    for label, n in {1: 3000, 6: 1200, 7: 600}.items():
        assert abs(test[label] - 0.3 * n) <= 4 * math.sqrt(0.21 * n) + 1
    assert out.count() == 4800
