"""Continuous landing of CSV extract files with a quarantine.

Each micro-batch holds whole files (a file's lines arrive together), so a batch is
parsed with the same rules as the batch reader and split into accepted and rejected
lines, each written to that batch's folder. A replayed batch overwrites its own
folders, so after any stop and restart every line is landed or quarantined once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators.joins import written_once
from freightlens.sources.extracts import SHIPMENT_EXTRACT_FIELDS, SHIPMENT_FORMAT, file_headers, parse_shipment_extracts
from freightlens.streaming.source import BATCH_COLUMN, batch_path, run_until_caught_up


def land_shipment_extracts(
    stream: DataFrame, landed_dir: str, quarantine_dir: str, checkpoint: str, available_now: bool = True
):
    """Parse each micro-batch of extract lines; append accepted and rejected lines."""
    columns = [c for c, _ in SHIPMENT_EXTRACT_FIELDS]

    def handle(batch: DataFrame, batch_id: int) -> None:
        positions = written_once(file_headers(batch, *SHIPMENT_FORMAT))
        parsed = parse_shipment_extracts(batch, positions).persist()
        try:
            parsed.where(F.col("reason").isNull()).select("source_file", "line_no", *columns).write.mode(
                "overwrite"
            ).parquet(batch_path(landed_dir, batch_id))
            parsed.where(F.col("reason").isNotNull()).select(
                "source_file", "line_no", "reason", "line_text"
            ).write.mode("overwrite").parquet(batch_path(quarantine_dir, batch_id))
        finally:
            parsed.unpersist()

    return run_until_caught_up(stream, handle, checkpoint, available_now=available_now)


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed (or quarantined) line, without the batch column."""
    return spark.read.parquet(folder).drop(BATCH_COLUMN)
