"""Continuous jobs: stop, restart and replay a batch, then compare with the batch result."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, folder
from freightlens.operators import reports, versions
from freightlens.plans import table_queries as tq
from freightlens.sources import extracts, tables
from freightlens.streaming import aggregates, landing, upserts
from freightlens.streaming.source import stream_files


def split_into_files(table_path: str, out_dir: str, parts: int, group_by: str | None = None) -> list[str]:
    """Cut a table into ``parts`` files in row order (keeping ``group_by`` groups whole)."""
    table = pq.read_table(table_path)
    if group_by is None:
        bounds = [round(i * table.num_rows / parts) for i in range(parts + 1)]
        pieces = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    else:
        keys = sorted(set(table.column(group_by).to_pylist()))
        pieces = []
        for i in range(parts):
            mine = pa.array(keys[i::parts], type=table.schema.field(group_by).type)
            pieces.append(table.filter(pc.is_in(table.column(group_by), value_set=mine)))
    paths = []
    for i, piece in enumerate(pieces):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(piece, path + ".tmp")
        paths.append(path)
    return paths


def release(paths: list[str]) -> None:
    """Make staged files visible to the stream, one after another."""
    for p in paths:
        os.rename(p + ".tmp", p)
        time.sleep(0.02)


def forget_last_commit(checkpoint: str) -> None:
    """Act as if the job stopped after writing its last batch but before committing it."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture()
def run_dir(tmp_path):
    src = tmp_path / "source"
    src.mkdir()
    return tmp_path


def test_delivery_counts_survive_restart_and_replay(spark, run_dir):
    path = folder("sf0.01")
    staged = split_into_files(tables.table_path(path, "shipment_lines"), str(run_dir / "source"), 5)
    out, ckpt = str(run_dir / "snapshots"), str(run_dir / "checkpoint")

    def run():
        rows = stream_files(spark, str(run_dir / "source"), tables.SHIPMENT_SCHEMA, "*.parquet", 1)
        aggregates.maintain_snapshots(aggregates.delivery_counts_state(rows), out, ckpt)

    release(staged[:2])
    run()
    forget_last_commit(ckpt)
    release(staged[2:])
    run()
    got = aggregates.delivery_counts_result(aggregates.latest_snapshot(spark, out)).collect()
    s = tq.shipments(spark, path)
    expected = [
        (r.delivery_status, r.order_count, late, r.total_sales)
        for r, late in _with_late(s)
    ]
    assert_same_rows(got, expected, ordered=False)


def _with_late(s):
    from pyspark.sql import functions as F

    late = {r[0]: r[1] for r in s.groupBy("delivery_status").agg(F.count(F.when(F.col("late_risk") == 1, 1))).collect()}
    return [(r, late[r.delivery_status]) for r in reports.delivery_performance(s).collect()]


def test_monthly_trend_counts_late_rows_in_their_month(spark, run_dir):
    path = folder("odd")
    staged = split_into_files(tables.table_path(path, "shipment_lines"), str(run_dir / "source"), 4)
    out, ckpt = str(run_dir / "snapshots"), str(run_dir / "checkpoint")

    def run():
        rows = stream_files(spark, str(run_dir / "source"), tables.SHIPMENT_SCHEMA, "*.parquet", 1)
        aggregates.maintain_snapshots(aggregates.monthly_trend_state(rows), out, ckpt)

    release(staged[:3])
    run()
    release(staged[3:])
    run()
    got = aggregates.monthly_trend_result(aggregates.latest_snapshot(spark, out)).collect()
    assert got == reports.monthly_trend(tq.shipments(spark, path)).collect()


def test_status_upserts_ignore_arrival_order_and_replays(spark, run_dir):
    path = folder("odd")
    staged = split_into_files(tables.table_path(path, "status_updates"), str(run_dir / "source"), 4)
    log, ckpt = str(run_dir / "log"), str(run_dir / "checkpoint")

    def run():
        feed = stream_files(spark, str(run_dir / "source"), tables.STATUS_UPDATE_SCHEMA, "*.parquet", 1)
        upserts.stream_status_changes(feed, log, ckpt)

    release(staged[:1])
    run()
    release(staged[1:3])
    run()
    forget_last_commit(ckpt)
    release(staged[3:])
    run()
    items = versions.latest_item_versions(tq.shipments(spark, path))
    got = upserts.current_status(spark, items, log).collect()
    expected = tq.merge_status_updates(spark, path).collect()
    assert_same_rows(got, expected, ordered=False)


def test_item_load_keeps_newest_export(spark, run_dir):
    path = folder("odd")
    staged = split_into_files(tables.table_path(path, "shipment_lines"), str(run_dir / "source"), 3)
    log, ckpt = str(run_dir / "log"), str(run_dir / "checkpoint")
    columns = [c for c, _ in tables.SHIPMENT_FIELDS]

    def run():
        rows = stream_files(spark, str(run_dir / "source"), tables.SHIPMENT_SCHEMA, "*.parquet", 1)
        upserts.stream_item_versions(rows, log, ckpt)

    release(staged[:2])
    run()
    forget_last_commit(ckpt)
    release(staged[2:])
    run()
    got = upserts.current_items(spark, log, columns).collect()
    expected = tq.latest_item_versions(spark, path).collect()
    assert_same_rows(got, expected, ordered=False)


def test_extract_landing_lands_every_line_once(spark, run_dir):
    path = folder("odd")
    staged = split_into_files(
        tables.table_path(path, "extract_lines"), str(run_dir / "source"), 4, group_by="file_name"
    )
    landed, quarantine, ckpt = str(run_dir / "landed"), str(run_dir / "quarantine"), str(run_dir / "checkpoint")

    def run():
        lines = stream_files(spark, str(run_dir / "source"), tables.EXTRACT_LINE_SCHEMA, "*.parquet", 1)
        landing.land_shipment_extracts(lines, landed, quarantine, ckpt)

    release(staged[:2])
    run()
    forget_last_commit(ckpt)
    release(staged[2:])
    run()
    all_lines = tq.extract_lines(spark, path)
    assert_same_rows(
        landing.read_landed(spark, landed).collect(),
        extracts.ingest_shipment_extracts(all_lines).collect(),
        ordered=False,
    )
    assert_same_rows(
        landing.read_landed(spark, quarantine).collect(),
        extracts.shipment_quarantine(all_lines).collect(),
        ordered=False,
    )


def test_compacted_log_reads_the_same(spark, run_dir):
    path = folder("odd")
    staged = split_into_files(tables.table_path(path, "shipment_lines"), str(run_dir / "source"), 4)
    log, ckpt, snaps = str(run_dir / "log"), str(run_dir / "checkpoint"), str(run_dir / "snapshots")
    columns = [c for c, _ in tables.SHIPMENT_FIELDS]

    def run():
        rows = stream_files(spark, str(run_dir / "source"), tables.SHIPMENT_SCHEMA, "*.parquet", 1)
        upserts.stream_item_versions(rows, log, ckpt)

    release(staged[:2])
    run()
    first = upserts.compact_log(spark, log, snaps, upserts.newest_versions)
    assert first is not None and first.endswith("upto=1")
    assert upserts.compact_log(spark, log, snaps, upserts.newest_versions) == first
    release(staged[2:])
    run()
    expected = tq.latest_item_versions(spark, path).collect()
    with_snapshot = upserts.current_items(spark, log, columns, snaps).collect()
    assert_same_rows(with_snapshot, expected, ordered=False)
    upserts.compact_log(spark, log, snaps, upserts.newest_versions)
    assert upserts.folder_ids(spark, snaps, "upto") == [1, 3]
    assert_same_rows(upserts.current_items(spark, log, columns, snaps).collect(), expected, ordered=False)
