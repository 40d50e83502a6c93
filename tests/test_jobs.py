"""Whole-run jobs: their reported counts agree with the queries they are made of."""

from __future__ import annotations

import hashlib

import pytest

from conftest import folder
from freightlens.plans import delay_model as dm
from freightlens.plans import table_queries as tq


def _trains(order_id: int) -> bool:
    return int(hashlib.md5(f"42:{order_id}".encode()).hexdigest()[:8], 16) % 100 < 80


@pytest.fixture(scope="module")
def small():
    return folder("sf0.001")


def test_model_jobs_report_split_and_class_counts(spark, small):
    inputs = tq.model_inputs(spark, small).select("order_id", "late_risk").collect()
    train = sum(1 for r in inputs if _trains(r.order_id))
    job = tq.delay_model_job(spark, small).first()
    assert (job.train_rows, job.test_rows) == (train, len(inputs) - train)
    assert 0.0 <= job.accuracy <= 1.0
    weighted = tq.weighted_delay_model_job(spark, small).first()
    late = sum(1 for r in inputs if r.late_risk == 1)
    assert (weighted.late_rows, weighted.on_time_rows) == (late, len(inputs) - late)
    assert weighted.not_late_weight == late / (len(inputs) - late)
    assert (weighted.train_rows, weighted.test_rows) == (job.train_rows, job.test_rows)
    assert 0.0 <= weighted.auc <= 1.0


def test_notebook_run_lists_each_output_with_its_rows(spark, small):
    listed = {r.output_name: (r.row_count, r.metric) for r in tq.notebook_analysis_job(spark, small).collect()}
    assert listed["delivery_performance"][0] == tq.delivery_performance(spark, small).count()
    assert listed["expand_mode_keys"][0] == 2 * tq.shipments(spark, small).count()
    assert listed["shipments"][0] == tq.curated_shipments(spark, small).count()
    assert listed["tracking"][0] == tq.tracking_table(spark, small).count()
    assert 0.0 <= listed["model_accuracy"][1] <= 1.0


def test_headless_run_adds_auc(spark, small):
    listed = {r.output_name: (r.row_count, r.metric) for r in tq.headless_check_job(spark, small).collect()}
    assert listed["warehouse"][0] == tq.warehouse_table(spark, small).count()
    assert 0.0 <= listed["model_auc"][1] <= 1.0


def test_predictions_follow_the_threshold(spark, small):
    rows = tq.predict_delay(spark, small).collect()
    assert rows and all(r.prediction == (1.0 if r.probability > 0.5 else 0.0) for r in rows)
    assert len(rows) == tq.delay_model_job(spark, small).first().test_rows
    coefficients = {r.term for r in tq.fit_delay_model(spark, small).collect()}
    assert coefficients == {"intercept", *dm.FEATURE_TERMS}
