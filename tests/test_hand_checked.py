"""A six-row shipment table whose report values are worked out by hand.

The rows are made up for the test: they cover a repeated order, a null sales value,
a null flag, a null department and a cancelled order that ran over schedule.
"""

from __future__ import annotations

import pytest

from freightlens.operators import joins, reports
from freightlens.plans import etl
from shipment_rows import shipment_frame

ROWS = [
    dict(order_item_id=1, order_id=1, shipping_mode="Standard Class", delivery_status="Late delivery", late_risk=1,
         real_days=6, scheduled_days=4, sales=100.00, quantity=1, department="Golf", order_city="Lyon"),
    dict(order_item_id=2, order_id=1, shipping_mode="Standard Class", delivery_status="Late delivery", late_risk=1,
         real_days=6, scheduled_days=4, sales=50.00, quantity=2, department="Apparel", order_city="Lyon"),
    dict(order_item_id=3, order_id=2, shipping_mode="Standard Class", delivery_status="Early", late_risk=0,
         real_days=2, scheduled_days=4, sales=200.00, quantity=3, department="Golf", order_city="São Paulo"),
    dict(order_item_id=4, order_id=3, shipping_mode="First Class", delivery_status="Shipping canceled", late_risk=0,
         real_days=3, scheduled_days=1, sales=25.01, quantity=1, department="Apparel", order_city="Lima"),
    dict(order_item_id=5, order_id=4, shipping_mode="First Class", delivery_status="Late delivery", late_risk=1,
         real_days=2, scheduled_days=1, sales=None, quantity=5, department="Golf", order_city="Lima"),
    dict(order_item_id=6, order_id=5, shipping_mode="Same Day", delivery_status="On time", late_risk=None,
         real_days=0, scheduled_days=0, sales=10.00, quantity=1, department=None, order_city=None),
]


@pytest.fixture(scope="module")
def s(spark):
    return shipment_frame(spark, ROWS)


def test_delivery_performance(s):
    rows = reports.delivery_performance(s).collect()
    assert tuple(rows[0]) == ("Late delivery", 3, 50.0, 4.67, 3.0, 150.0)
    assert [r.order_pct for r in rows[1:]] == [16.67, 16.67, 16.67]
    assert [r.delivery_status for r in rows[1:]] == ["Early", "On time", "Shipping canceled"]


def test_department_utilization(s):
    got = {r.department: tuple(r)[1:] for r in reports.department_utilization(s).collect()}
    assert got["Golf"] == (3, 9, 300.0, 150.0, 2, 66.67)
    assert got["Apparel"][3] == 37.51
    assert got[None][4] == 0


def test_late_rows_and_joined_average(s):
    assert reports.late_shipments(s).count() == 3
    joined = {r.order_item_id: r.dept_avg_sales for r in joins.with_department_average(s).collect()}
    assert len(joined) == 6 and joined[6] is None and joined[1] == 150.0
    averages = {r.department: r.dept_avg_sales for r in reports.department_average(s).collect()}
    assert averages[None] == 10.0


def test_curated_tables(s):
    ship = etl.shipment_table(s).orderBy("order_id", "sales").collect()
    assert [r.order_id for r in ship] == [1, 1, 2, 3]
    assert [r.delay_days for r in ship] == [2, 2, -2, 2]
    assert [r.delay_flag for r in ship] == ["delayed", "delayed", "not_delayed", "not_delayed"]
    # Tracking rows need no sales, so order 4 (null sales) stays; order 5 lacks a city.
    track = {(r.order_id, r.tracking_status) for r in etl.tracking_table(s).collect()}
    assert track == {(1, "delayed"), (2, "moving_or_completed"), (3, "cancelled"), (4, "delayed")}
    assert etl.tracking_table(s).count() == 5


def test_empty_table(spark, s):
    empty = s.limit(0)
    assert reports.delivery_performance(empty).count() == 0
    assert reports.department_utilization(empty).count() == 0
    assert tuple(reports.shipment_counts(empty).first()) == (0, 0)


def test_late_counts_agree_across_reports(spark):
    import os

    from freightlens.plans import table_queries as tq

    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    s = tq.shipments(spark, path)
    late = reports.shipment_counts(s).first()["late_rows"]
    assert sum(r.late_orders for r in reports.department_utilization(s).collect()) == late
    assert sum(r.delayed_count for r in reports.delays_by_mode(s).collect()) == late
    assert sum(r.delayed_count for r in reports.delays_by_region(s).collect()) == late
    assert sum(r.late_count for r in reports.regional_report(s).collect()) == late
    assert sum(r.late_count for r in reports.late_rate_by_mode(s).collect()) == late
    assert reports.late_shipments(s).count() == late


def test_reports_do_not_depend_on_partitioning(spark):
    import os

    from freightlens.plans import table_queries as tq

    s = tq.shipments(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    for report in (reports.delivery_performance, reports.regional_report, reports.department_utilization):
        assert report(s).collect() == report(s.repartition(7)).collect()


def test_every_report_handles_an_empty_table(spark, s):
    from freightlens.operators import rankings, sketches, versions
    from freightlens.plans import delay_model

    from shipment_rows import fuel_frame

    empty = s.limit(0)
    no_fuel = fuel_frame(spark, []).limit(0)
    grouped = [
        reports.delays_by_mode, reports.delays_by_region, reports.regional_report, reports.monthly_trend,
        reports.mode_stats, reports.department_average, reports.late_rate_by_mode, reports.sales_by_mode,
        reports.sales_by_department, reports.region_counts, reports.warehouse_table, reports.late_rate_by_segment,
        reports.delay_days_by_mode, rankings.top_modes_by_sales, rankings.top_departments_by_quantity,
        rankings.top_regions_by_sales, rankings.first_regions, sketches.approx_customers_by_region,
        sketches.approx_sales_percentiles_by_department, versions.latest_item_versions, versions.dedupe_rows,
        joins.with_department_average, delay_model.model_inputs,
    ]
    for report in grouped:
        assert report(empty).count() == 0, report.__name__
    for report in (reports.fuel_by_class, reports.fuel_by_make, reports.fuel_trend_by_year, rankings.fuel_co2_points):
        assert report(no_fuel).count() == 0, report.__name__
    assert tuple(delay_model.class_balance(delay_model.model_inputs(empty)).first()) == (0, 0)
