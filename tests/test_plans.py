"""Physical plans: native expressions only, pushed filters, pruned scans, one scan per report."""

from __future__ import annotations

import pytest

from conftest import folder
from freightlens.operators import joins, reports
from freightlens.plans import table_queries as tq


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def s(spark):
    return tq.shipments(spark, folder("sf0.01"))


REPORTS = [
    reports.delivery_performance,
    reports.department_utilization,
    reports.delays_by_mode,
    reports.delays_by_region,
    reports.regional_report,
    reports.monthly_trend,
    reports.mode_stats,
    reports.late_rate_by_mode,
    reports.warehouse_table,
]


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_reports_run_without_python(s, report):
    text = plan_text(report(s))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert text.count("FileScan parquet") == 1


def test_delivery_performance_reads_only_needed_columns(s):
    text = plan_text(reports.delivery_performance(s))
    schema = text[text.index("ReadSchema: struct<") :].split(">", 1)[0]
    assert set(schema.removeprefix("ReadSchema: struct<").split(",")) == {
        "delivery_status:string",
        "real_days:int",
        "scheduled_days:int",
        "sales:double",
    }


def test_late_filter_reaches_the_scan(s):
    text = plan_text(reports.delays_by_mode(s))
    assert "PushedFilters: [IsNotNull(late_risk), EqualTo(late_risk,1)]" in text


def test_small_statistic_is_broadcast_by_its_known_size(s):
    text = plan_text(joins.with_department_average(s))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_large_statistic_falls_back_to_a_shuffled_join(spark, s):
    # No hint forces a broadcast: above the planner's size limit both sides are shuffled.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(joins.with_department_average(s))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in text and "SortMergeJoin" in text


def test_extract_ingest_stays_in_the_jvm(spark):
    from freightlens.sources import extracts

    lines = tq.extract_lines(spark, folder("sf0.01"))
    text = plan_text(extracts.ingest_shipment_extracts(lines))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "StringStartsWith(file_name,shipments/)" in text
    assert "BroadcastHashJoin" in text


def test_keyed_picks_combine_map_side(s):
    from freightlens.operators import versions

    text = plan_text(versions.latest_item_versions(s))
    assert "partial_max" in text


def test_reports_combine_map_side(s):
    text = plan_text(reports.department_utilization(s))
    assert "partial_sum" in text and "partial_count" in text
