"""Row-level, curated, version and model-input queries agree with DuckDB SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck_for, folder
from freightlens.functions import dates, labels
from freightlens.operators import joins, orders, quality, rows, spellings, versions
from freightlens.plans import delay_model, etl
from freightlens.plans import table_queries as tq
from freightlens.sources import tables
from freightlens.streaming import aggregates, upserts

# Query function, DuckDB SQL, and whether row order is part of the result.
CASES = {
    "shipment_overview": (tq.shipment_overview, rows.SHIPMENT_OVERVIEW_SQL),
    "late_shipments": (tq.late_shipments, rows.LATE_SHIPMENTS_SQL),
    "parse_order_timestamps": (tq.parse_order_timestamps, rows.PARSE_ORDER_TIMESTAMPS_SQL),
    "order_months": (tq.order_months, rows.ORDER_MONTHS_SQL),
    "expand_mode_keys": (tq.expand_mode_keys, rows.EXPAND_MODE_KEYS_SQL),
    "validate_shipment_dates": (tq.validate_shipment_dates, dates.VALIDATE_SHIPMENT_DATES_SQL),
    "delay_flags": (tq.delay_flags, labels.DELAY_FLAGS_SQL),
    "tracking_status_labels": (tq.tracking_status_labels, labels.TRACKING_STATUS_LABELS_SQL),
    "with_department_average": (tq.with_department_average, joins.WITH_DEPARTMENT_AVERAGE_SQL),
    "dedupe_shipment_lines": (tq.dedupe_shipment_lines, versions.DEDUPE_SHIPMENT_LINES_SQL),
    "latest_item_versions": (tq.latest_item_versions, versions.LATEST_ITEM_VERSIONS_SQL),
    "merge_status_updates": (tq.merge_status_updates, versions.MERGE_STATUS_UPDATES_SQL),
    "item_status_history": (tq.item_status_history, versions.ITEM_STATUS_HISTORY_SQL),
    "order_fulfilment": (tq.order_fulfilment, orders.ORDER_FULFILMENT_SQL),
    "department_backlog_by_day": (tq.department_backlog_by_day, orders.DEPARTMENT_BACKLOG_BY_DAY_SQL),
    "unify_category_spellings": (tq.unify_category_spellings, spellings.UNIFY_CATEGORY_SPELLINGS_SQL),
    "curated_shipments": (tq.curated_shipments, etl.CURATED_SHIPMENTS_SQL),
    "curated_shipments_compact": (tq.curated_shipments_compact, etl.CURATED_SHIPMENTS_COMPACT_SQL),
    "tracking_table": (tq.tracking_table, etl.TRACKING_TABLE_SQL),
    "tracking_table_compact": (tq.tracking_table_compact, etl.TRACKING_TABLE_COMPACT_SQL),
    "curated_etl_job": (tq.curated_etl_job, etl.CURATED_ETL_JOB_SQL),
    "app_report_etl_job": (tq.app_report_etl_job, etl.APP_REPORT_ETL_JOB_SQL),
    "model_inputs": (tq.model_inputs, delay_model.MODEL_INPUTS_SQL),
    "index_categories": (tq.index_categories, delay_model.INDEX_CATEGORIES_SQL),
    "assemble_features": (tq.assemble_features, delay_model.ASSEMBLE_FEATURES_SQL),
    "class_balance": (tq.class_balance, delay_model.CLASS_BALANCE_SQL),
    "class_weights": (tq.class_weights, delay_model.CLASS_WEIGHTS_SQL),
    "split_train_test": (tq.split_train_test, delay_model.SPLIT_TRAIN_TEST_SQL),
    "shipment_quality_profile": (tq.shipment_quality_profile, quality.SHIPMENT_QUALITY_PROFILE_SQL),
    "table_profile": (tq.table_profile, tables.TABLE_PROFILE_SQL),
    "stream_delivery_counts": (tq.stream_delivery_counts, aggregates.STREAM_DELIVERY_COUNTS_SQL),
    "stream_monthly_trend": (tq.stream_monthly_trend, aggregates.STREAM_MONTHLY_TREND_SQL),
    "stream_status_upserts": (tq.stream_status_upserts, upserts.STREAM_STATUS_UPSERTS_SQL),
    "incremental_item_load": (tq.incremental_item_load, upserts.INCREMENTAL_ITEM_LOAD_SQL),
}

ORDERED = {"stream_monthly_trend"}


def _plain(row):
    return tuple(tuple(v) if isinstance(v, list) else v for v in row)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, scale):
    fn, sql = CASES[name]
    path = folder(scale)
    actual = [_plain(r) for r in fn(spark, path).collect()]
    expected = [_plain(r) for r in duck_for(path).execute(sql).fetchall()]
    assert_same_rows(actual, expected, name in ORDERED)
