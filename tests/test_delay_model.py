"""The delay model: category indexes, class weights, split, fit laws and metrics."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from freightlens.plans import delay_model as dm
from freightlens.plans import table_queries as tq


def test_index_order_and_unseen_values(spark):
    fit_on = spark.createDataFrame([("z",), ("z",), ("b",), ("a",)], "shipping_mode string")
    table = dm.index_categories(fit_on, ("shipping_mode",))
    got = {r.category: (r.category_index, r.row_count) for r in table.collect()}
    assert got == {"z": (0.0, 2), "a": (1.0, 1), "b": (2.0, 1)}
    apply_to = spark.createDataFrame([("z",), ("a",), ("new",), (None,)], "shipping_mode string")
    out = dm.with_category_indexes(apply_to, table, ("shipping_mode",)).collect()
    assert {r.shipping_mode: r.shipping_mode_idx for r in out} == {"z": 0.0, "a": 1.0, "new": 3.0, None: 3.0}


def test_random_split_keeps_rows_and_repeats(spark):
    inputs = spark.range(20000)
    rows = dm.random_split(inputs).collect()
    assert [r.id for r in rows] == list(range(20000)) and rows == dm.random_split(inputs).collect()
    assert abs(sum(r.split == "train" for r in rows) / 20000 - 0.8) < 2 / 20000**0.5


def test_class_weights_balance_and_missing_class(spark):
    inputs = spark.createDataFrame([(1,), (1,), (1,), (0,)], "late_risk int")
    rows = {r.label: (r.row_count, r.weight) for r in dm.class_weights(inputs).collect()}
    assert rows == {1: (3, 1.0), 0: (1, 3.0)}
    assert rows[0][0] * rows[0][1] == rows[1][0] * rows[1][1]
    with pytest.raises(dm.MissingClassError):
        dm.class_weights(spark.createDataFrame([(1,), (1,)], "late_risk int"))


def test_split_is_the_documented_hash(spark):
    ids = [1, 2, 12, 77, 5000000212, 123456789]
    got = {r.order_id: r.split for r in spark.createDataFrame([(i,) for i in ids], "order_id bigint")
           .select("order_id", dm.split_of("order_id").alias("split")).collect()}
    for i in ids:
        bucket = int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100
        assert got[i] == ("train" if bucket < 80 else "test")


def test_auc_counts_ties_as_half(spark):
    rows = [(0.9, 1), (0.8, 0), (0.6, 1), (0.6, 0), (0.4, 1), (0.1, 0)]
    preds = spark.createDataFrame(
        [(i, label, p, 1.0 if p > 0.5 else 0.0) for i, (p, label) in enumerate(rows)],
        "order_id bigint, label int, probability double, prediction double",
    )
    out = dm.model_auc(preds).first()
    assert out.auc == pytest.approx(5.5 / 9, abs=1e-12)
    assert abs(out.auc_binned - out.auc) <= 0.01
    acc = dm.model_accuracy(preds).first()
    assert (acc.test_rows, acc.accuracy) == (6, 0.5)


def test_fit_recovers_planted_coefficients(spark):
    # Made-up rows drawn from a known logistic model: logit = -1 + 2*x1 - 0.5*x2.
    n = 20000
    base = spark.range(n).select(
        (F.rand(seed=1) * 2 - 1).alias("x1"), (F.rand(seed=2) * 4).alias("x2"), F.rand(seed=3).alias("u")
    )
    logit = F.lit(-1.0) + 2 * F.col("x1") - 0.5 * F.col("x2")
    data = base.select(
        F.when(F.col("u") < 1 / (1 + F.exp(-logit)), 1.0).otherwise(0.0).alias("label"),
        F.array("x1", "x2").alias("xs"),
    )
    train = data.select("label", array_to_vector("xs").alias("features"))
    model = dm.fit_delay_model(train, max_iter=100)
    assert model.intercept == pytest.approx(-1.0, abs=0.15)
    assert model.coefficients[0] == pytest.approx(2.0, abs=0.15)
    assert model.coefficients[1] == pytest.approx(-0.5, abs=0.1)


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_unweighted_model_beats_majority(spark, sf01):
    run = dm.run_delay_model(tq.shipments(spark, sf01))
    try:
        test = run.features.where(F.col("split") == "test")
        n = test.count()
        late_share = test.agg(F.avg("label")).first()[0]
        acc = dm.model_accuracy(run.predictions).first()["accuracy"]
        assert n > 5000
        assert acc > max(late_share, 1 - late_share)
        train = run.model.transform(run.features.where(F.col("split") == "train"))
        assert train.count() > 5000
    finally:
        run.release()


def test_weighted_model_matches_weighted_share(spark, sf01):
    run = dm.run_delay_model(tq.shipments(spark, sf01), weighted=True)
    try:
        train = run.model.transform(run.features.where(F.col("split") == "train"))
        p1 = dm.vector_to_array("probability")[1]
        agg = train.agg(
            (F.sum(F.col("weight") * p1) / F.sum("weight")).alias("mean_p"),
            (F.sum(F.col("weight") * F.col("label")) / F.sum("weight")).alias("share"),
        ).first()
        assert abs(agg.mean_p - agg.share) <= 0.02
        auc = dm.area_under_roc(run.predictions, 0)
        assert auc > 0.55
    finally:
        run.release()
