"""Deduplication, latest item versions and change-feed merges.

Each is one keyed aggregation. ``max`` over a struct whose first field is the ordering
column picks a whole row per key; it is a declarative aggregate, so every map task
keeps only its best row per key before the shuffle, and re-sent rows collapse early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Columns that a status change sets on an item.
CHANGED_COLUMNS = ("delivery_status", "late_risk", "real_days", "ship_date_raw")


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; nulls equal nulls, text compares exactly."""
    return df.dropDuplicates()


def latest_by(df: DataFrame, key: str, order: str) -> DataFrame:
    """Per ``key``, the row with the greatest ``order`` value, all columns unchanged."""
    rest = [c for c in df.columns if c not in (key, order)]
    best = F.max(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_best")
    picked = df.groupBy(key).agg(best)
    return picked.select(*[F.col(key) if c == key else F.col(f"_best.{c}").alias(c) for c in df.columns])


def latest_item_versions(s: DataFrame) -> DataFrame:
    """The most recently exported row of each order item."""
    return latest_by(s, "order_item_id", "extract_ts")


def latest_changes(updates: DataFrame) -> DataFrame:
    """Per item, its change with the greatest ``change_seq``; re-deliveries count once."""
    cols = ["order_item_id", "change_seq", "change_type", *CHANGED_COLUMNS]
    return latest_by(updates.select(*cols), "order_item_id", "change_seq")


def apply_changes(items: DataFrame, changes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply one latest change per item to the current-item table, whose ``keep`` columns stay.

    ``delete`` removes the item; ``update`` and ``cancel`` set the changed columns to
    the change's values, nulls included; items without changes keep their values;
    changes for unknown items are ignored. Both sides are keyed by ``order_item_id``,
    so the join is a shuffle on a well-spread key and nothing is broadcast.
    """
    c = changes.select(
        "order_item_id",
        F.col("change_seq").alias("_seq"),
        F.col("change_type").alias("_type"),
        *[F.col(x).alias(f"_new_{x}") for x in CHANGED_COLUMNS],
    )
    joined = items.select("order_item_id", *keep, *CHANGED_COLUMNS).join(c, "order_item_id", "left")
    kept = joined.where(F.col("_type").isNull() | (F.col("_type") != "delete"))
    applied = F.col("_seq").isNotNull()
    return kept.select(
        "order_item_id",
        *keep,
        *[F.when(applied, F.col(f"_new_{x}")).otherwise(F.col(x)).alias(x) for x in CHANGED_COLUMNS],
        F.col("_seq").alias("applied_change_seq"),
    )


def latest_item_status(s: DataFrame) -> DataFrame:
    """The columns that changes may set, from each item's latest version."""
    return latest_item_versions(s.select("order_item_id", "extract_ts", *CHANGED_COLUMNS))


def merge_status_updates(s: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the change feed into the latest item versions of the shipment table."""
    return apply_changes(latest_item_status(s), latest_changes(updates))


def item_status_history(s: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each item's delivery status, with the time span in which it held.

    Version 0 has the exported values; each ``update`` or ``cancel`` starts another, and a
    ``delete`` only ends the one before. Changes of unknown items are left out. One window
    over each item's own changes does all of it, so items and changes are not joined.
    """
    exported = latest_item_status(s).withColumn("exported", F.lit(True))
    changes = updates.dropDuplicates(["order_item_id", "change_seq"])
    rows = exported.unionByName(changes, allowMissingColumns=True)
    in_order = Window.partitionBy("order_item_id").orderBy(F.col("change_seq").asc_nulls_first())
    starts = F.coalesce(F.col("change_type") != "delete", F.lit(True))
    rows = rows.select(
        "*",
        F.max("exported").over(in_order).alias("known"),
        (F.count(F.when(starts, 1)).over(in_order) - 1).cast("int").alias("version"),
        F.lead("updated_at").over(in_order).alias("valid_to"),
        F.lead("change_seq").over(in_order).isNull().alias("is_current"),
    )
    return rows.where(F.col("known") & starts).select(
        "order_item_id", "version", "change_seq", *CHANGED_COLUMNS, F.col("updated_at").alias("valid_from"), "valid_to", "is_current"
    )


# DuckDB SQL over the raw tables for the queries above.
DEDUPE_SHIPMENT_LINES_SQL = """
SELECT DISTINCT * FROM shipment_lines
"""

LATEST_ITEM_VERSIONS_SQL = """
SELECT * FROM shipment_lines
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY extract_ts DESC) = 1
"""

MERGE_STATUS_UPDATES_SQL = f"""
WITH items AS ({LATEST_ITEM_VERSIONS_SQL}),
changes AS (
  SELECT * FROM status_updates
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY change_seq DESC) = 1
)
SELECT i.order_item_id,
       CASE WHEN c.change_seq IS NULL THEN i.delivery_status ELSE c.delivery_status END AS delivery_status,
       CASE WHEN c.change_seq IS NULL THEN i.late_risk ELSE c.late_risk END AS late_risk,
       CASE WHEN c.change_seq IS NULL THEN i.real_days ELSE c.real_days END AS real_days,
       CASE WHEN c.change_seq IS NULL THEN i.ship_date_raw ELSE c.ship_date_raw END AS ship_date_raw,
       c.change_seq AS applied_change_seq
FROM items i LEFT JOIN changes c ON i.order_item_id = c.order_item_id
WHERE c.change_type IS NULL OR c.change_type <> 'delete'
"""

ITEM_STATUS_HISTORY_SQL = f"""
WITH items AS ({LATEST_ITEM_VERSIONS_SQL}),
changes AS (
  SELECT *, lead(updated_at) OVER w AS valid_to, lead(change_seq) OVER w IS NULL AS is_current
  FROM (SELECT DISTINCT * FROM status_updates) WHERE order_item_id IN (SELECT order_item_id FROM items)
  WINDOW w AS (PARTITION BY order_item_id ORDER BY change_seq)
),
firsts AS (SELECT order_item_id, min(change_seq) AS seq, arg_min(updated_at, change_seq) AS at FROM changes GROUP BY 1)
SELECT i.order_item_id, 0 AS version, NULL AS change_seq, i.delivery_status, i.late_risk, i.real_days, i.ship_date_raw,
       NULL AS valid_from, f.at AS valid_to, f.seq IS NULL AS is_current
FROM items i LEFT JOIN firsts f ON i.order_item_id = f.order_item_id
UNION ALL
SELECT order_item_id, row_number() OVER (PARTITION BY order_item_id ORDER BY change_seq), change_seq, delivery_status,
       late_risk, real_days, ship_date_raw, updated_at, valid_to, is_current
FROM changes WHERE change_type <> 'delete'
"""
