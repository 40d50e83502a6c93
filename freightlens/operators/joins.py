"""Attaching a per-group statistic back onto every row.

The statistic table has one row per distinct key. It is written once and read back, so
the planner knows its size in bytes: it broadcasts a small one, which leaves a department
with a third of all rows where it is, and shuffles a large one, where adaptive execution
splits skewed partitions. Nothing stays cached, so later calls see the data as it is then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from freightlens.operators.reports import DEPARTMENT_AVERAGE_SQL, department_average
from freightlens.plans.workspace import run_folder


def written_once(small: DataFrame, job: str = "join_sides") -> DataFrame:
    """``small`` written to a fresh folder of the shared folder and read back."""
    path = run_folder(small.sparkSession, job)
    small.write.parquet(path)
    return small.sparkSession.read.schema(small.schema).parquet(path)


def attach_group_stat(df: DataFrame, stat: DataFrame, key: str) -> DataFrame:
    """Left equi-join of each row of ``df`` to its group's statistic on ``key``.

    The row count is unchanged, and a row with a null key gets null statistics.
    """
    return df.join(written_once(stat), on=key, how="left")


def with_department_average(s: DataFrame) -> DataFrame:
    """Every shipment row with its department's exact mean sales as ``dept_avg_sales``."""
    rows = s.select("order_item_id", "department", "sales", "shipping_mode", "late_risk")
    joined = attach_group_stat(rows, department_average(s), "department")
    return joined.select("order_item_id", "department", "sales", "shipping_mode", "late_risk", "dept_avg_sales")


# DuckDB SQL over the raw tables: each row with its department's mean sales.
WITH_DEPARTMENT_AVERAGE_SQL = f"""
SELECT s.order_item_id, s.department, s.sales, s.shipping_mode, s.late_risk, a.dept_avg_sales
FROM shipment_lines s
LEFT JOIN ({DEPARTMENT_AVERAGE_SQL}) a ON s.department = a.department
"""
