"""Row-level labels derived from the late flag, the day counts and the status text.

The three notions of "late" stay separate on purpose: the delay label reads only the
late flag, the delay days only the day counts, and the tracking status only the
delivery status text. None is derived from another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Label values of the curated tables.
DELAYED = "delayed"
NOT_DELAYED = "not_delayed"
CANCELLED = "cancelled"
MOVING_OR_COMPLETED = "moving_or_completed"

# Delivery status texts that the tracking status recognises, compared exactly.
LATE_DELIVERY_STATUS = "Late delivery"
CANCELED_STATUS = "Shipping canceled"


def delay_label(flag: str = "late_risk") -> Column:
    """``delayed`` when the late flag is 1, otherwise (0 or null) ``not_delayed``."""
    return F.when(F.col(flag) == 1, F.lit(DELAYED)).otherwise(F.lit(NOT_DELAYED))


def delay_days() -> Column:
    """Real minus scheduled shipping days; negative when early, null if either is null."""
    return F.col("real_days") - F.col("scheduled_days")


def tracking_status(status: str = "delivery_status") -> Column:
    """Tracking status from the delivery status text, case- and space-sensitive."""
    c = F.col(status)
    return (
        F.when(c == LATE_DELIVERY_STATUS, F.lit(DELAYED))
        .when(c == CANCELED_STATUS, F.lit(CANCELLED))
        .otherwise(F.lit(MOVING_OR_COMPLETED))
    )


def with_delay_flag(df: DataFrame, name: str = "delay_flag") -> DataFrame:
    """Add the delay label under ``name``."""
    return df.withColumn(name, delay_label())


def with_delay_days(df: DataFrame) -> DataFrame:
    """Add ``delay_days``."""
    return df.withColumn("delay_days", delay_days())


def with_tracking_status(df: DataFrame) -> DataFrame:
    """Add ``tracking_status``."""
    return df.withColumn("tracking_status", tracking_status())


def delay_flags(s: DataFrame) -> DataFrame:
    """Per shipment row: item id, late flag, delay label and delay days."""
    return s.select(
        "order_item_id", "late_risk", delay_label().alias("delay_flag"), delay_days().alias("delay_days")
    )


def tracking_status_labels(s: DataFrame) -> DataFrame:
    """Per shipment row: item id, delivery status and tracking status."""
    return s.select("order_item_id", "delivery_status", tracking_status().alias("tracking_status"))


# DuckDB SQL over the raw tables for the two label queries.
DELAY_FLAGS_SQL = """
SELECT order_item_id, late_risk,
       CASE WHEN late_risk = 1 THEN 'delayed' ELSE 'not_delayed' END AS delay_flag,
       real_days - scheduled_days AS delay_days
FROM shipment_lines
"""

TRACKING_STATUS_LABELS_SQL = """
SELECT order_item_id, delivery_status,
       CASE WHEN delivery_status = 'Late delivery' THEN 'delayed'
            WHEN delivery_status = 'Shipping canceled' THEN 'cancelled'
            ELSE 'moving_or_completed' END AS tracking_status
FROM shipment_lines
"""
