"""Every report with DuckDB SQL agrees with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck_for, folder
from freightlens.operators import rankings, reports
from freightlens.plans import table_queries as tq

# Query function, DuckDB SQL, and whether row order is part of the result.
CASES = {
    "delivery_performance": (tq.delivery_performance, reports.DELIVERY_PERFORMANCE_SQL, True),
    "department_utilization": (tq.department_utilization, reports.DEPARTMENT_UTILIZATION_SQL, True),
    "delays_by_mode": (tq.delays_by_mode, reports.DELAYS_BY_MODE_SQL, True),
    "delays_by_region": (tq.delays_by_region, reports.DELAYS_BY_REGION_SQL, True),
    "fuel_by_class": (tq.fuel_by_class, reports.FUEL_BY_CLASS_SQL, True),
    "fuel_by_make_top10": (tq.fuel_by_make_top10, reports.FUEL_BY_MAKE_TOP10_SQL, True),
    "regional_report": (tq.regional_report, reports.REGIONAL_REPORT_SQL, True),
    "monthly_trend": (tq.monthly_trend, reports.MONTHLY_TREND_SQL, True),
    "mode_stats": (tq.mode_stats, reports.MODE_STATS_SQL, False),
    "department_average": (tq.department_average, reports.DEPARTMENT_AVERAGE_SQL, False),
    "late_rate_by_mode": (tq.late_rate_by_mode, reports.LATE_RATE_BY_MODE_SQL, False),
    "sales_by_mode": (tq.sales_by_mode, reports.SALES_BY_MODE_SQL, False),
    "sales_by_department": (tq.sales_by_department, reports.SALES_BY_DEPARTMENT_SQL, False),
    "region_counts": (tq.region_counts, reports.REGION_COUNTS_SQL, True),
    "late_rate_by_customer": (tq.late_rate_by_customer, reports.LATE_RATE_BY_CUSTOMER_SQL, False),
    "order_to_ship_hours_by_mode": (tq.order_to_ship_hours_by_mode, reports.ORDER_TO_SHIP_HOURS_BY_MODE_SQL, True),
    "late_rate_by_segment": (tq.late_rate_by_segment, reports.LATE_RATE_BY_SEGMENT_SQL, True),
    "fuel_trend_by_year": (tq.fuel_trend_by_year, reports.FUEL_TREND_BY_YEAR_SQL, True),
    "delay_days_by_mode": (tq.delay_days_by_mode, reports.DELAY_DAYS_BY_MODE_SQL, True),
    "shipment_counts": (tq.shipment_counts, reports.SHIPMENT_COUNTS_SQL, True),
    "warehouse_table": (tq.warehouse_table, reports.WAREHOUSE_TABLE_SQL, False),
    "warehouse_table_compact": (tq.warehouse_table_compact, reports.WAREHOUSE_TABLE_COMPACT_SQL, False),
    "top_modes_by_sales": (tq.top_modes_by_sales, rankings.TOP_MODES_BY_SALES_SQL, True),
    "top_departments_by_sales": (tq.top_departments_by_sales, rankings.TOP_DEPARTMENTS_BY_SALES_SQL, True),
    "first_regions": (tq.first_regions, rankings.FIRST_REGIONS_SQL, True),
    "top_departments_by_quantity": (tq.top_departments_by_quantity, rankings.TOP_DEPARTMENTS_BY_QUANTITY_SQL, True),
    "top_regions_by_sales": (tq.top_regions_by_sales, rankings.TOP_REGIONS_BY_SALES_SQL, True),
    "fuel_co2_points": (tq.fuel_co2_points, rankings.FUEL_CO2_POINTS_SQL, False),
    "orders_by_status_series": (tq.orders_by_status_series, rankings.ORDERS_BY_STATUS_SERIES_SQL, True),
    "delays_by_mode_series": (tq.delays_by_mode_series, rankings.DELAYS_BY_MODE_SERIES_SQL, True),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, scale):
    fn, sql, ordered = CASES[name]
    path = folder(scale)
    actual = fn(spark, path).collect()
    expected = duck_for(path).execute(sql).fetchall()
    assert_same_rows(actual, expected, ordered)
