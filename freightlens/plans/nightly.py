"""The nightly refresh: one table of current items from exports, extract files and status changes.

All outputs are built from that table as it was written, so they agree with one another.
Every step replaces its earlier output, so a run that failed or stopped is repaired by
running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators.reports import monthly_trend
from freightlens.operators.versions import CHANGED_COLUMNS, apply_changes, latest_by, latest_changes
from freightlens.plans.etl import curated_tables, publish_tables
from freightlens.sources import extracts
from freightlens.sources.tables import SHIPMENT_FIELDS, read_table, write_table

ITEM_COLUMNS = tuple(c for c, _ in SHIPMENT_FIELDS)


def current_items(s: DataFrame, landed: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per item of the exported rows ``s`` and the ``landed`` extract lines, with its newest status change.

    An exported item stands before a landed one, the newest export before older ones, and
    the last line of the last file before other lines. Landed lines without an item id
    are left out, and they have no export time. Deleted items are gone.
    """
    order = lambda exported, time, file, line: F.struct(F.lit(exported).alias("exported"), time.alias("time"), file.alias("file"), line.alias("line"))
    no_time, no_file, no_line = (F.lit(None).cast(t) for t in ("timestamp_ntz", "string", "int"))
    exported = s.select(*ITEM_COLUMNS, order(True, F.col("extract_ts"), no_file, no_line).alias("_order"))
    lines = landed.where("order_item_id is not null").withColumn("extract_ts", no_time)
    lines = lines.select(*ITEM_COLUMNS, order(False, no_time, F.col("source_file"), F.col("line_no")).alias("_order"))
    items = latest_by(exported.unionByName(lines), "order_item_id", "_order")
    keep = tuple(c for c in ITEM_COLUMNS if c not in ("order_item_id", *CHANGED_COLUMNS))
    return apply_changes(items, latest_changes(updates), keep).select(*ITEM_COLUMNS)


def nightly_refresh(spark: SparkSession, s: DataFrame, lines: DataFrame, updates: DataFrame, out_dir: str) -> DataFrame:
    """Land the extract ``lines``, write the current items and the curated tables, and return the monthly trend.

    ``out_dir`` gets ``extracts`` (accepted and quarantined lines), ``items`` and
    ``curated/shipments``, ``curated/warehouse`` and ``curated/tracking``.
    """
    parsed = extracts.parse_shipment_extracts(lines)
    landed, _ = extracts.landed_and_quarantined(parsed, extracts.SHIPMENT_EXTRACT_FIELDS, f"{out_dir}/extracts")
    write_table(current_items(s, landed, updates), f"{out_dir}/items")
    items = read_table(spark, f"{out_dir}/items")
    publish_tables(spark, curated_tables(items), f"{out_dir}/curated")
    return monthly_trend(items)
