"""Hand-worked order reports, status changes and spellings; CSV loads and job outputs read back."""

from __future__ import annotations

import datetime

from conftest import assert_same_rows, folder
from freightlens.operators import orders, spellings, versions
from freightlens.plans import table_queries as tq
from freightlens.sources import extracts
from freightlens.sources.tables import STATUS_UPDATE_SCHEMA
from shipment_rows import shipment_frame

DAY = datetime.datetime(2016, 3, 1)


def changes(spark):
    """Made-up changes: item 1 is updated, cancelled and sent again; item 2 goes; item 9 is unknown."""
    rows = [
        (3, 1, "cancel", "Shipping canceled", None, None, None, DAY + datetime.timedelta(days=3)),
        (1, 1, "update", "Late delivery", 1, 6, "1/8/2016 3:04", DAY),
        (1, 1, "update", "Late delivery", 1, 6, "1/8/2016 3:04", DAY),
        (2, 2, "delete", None, None, None, None, DAY),
        (4, 9, "update", "Late delivery", 1, 6, None, DAY),
    ]
    return spark.createDataFrame(rows, STATUS_UPDATE_SCHEMA)


def test_changes_are_merged_and_kept_as_history(spark):
    items = shipment_frame(spark, [{"order_item_id": i} for i in (1, 2, 3)])
    merged = {r.order_item_id: tuple(r[1:]) for r in versions.merge_status_updates(items, changes(spark)).collect()}
    as_exported = ("Shipping on time", 0, 4, "1/4/2016 3:04", None)
    assert merged == {1: ("Shipping canceled", None, None, None, 3), 3: as_exported}
    history = versions.item_status_history(items, changes(spark)).orderBy("order_item_id", "version").collect()
    assert [(r.order_item_id, r.version, r.change_seq, r.is_current) for r in history] == [
        (1, 0, None, False), (1, 1, 1, False), (1, 2, 3, True), (2, 0, None, False), (3, 0, None, True),
    ]
    assert history[0].valid_to == history[1].valid_from == history[3].valid_to == DAY


def test_order_counts_its_current_items(spark):
    old, new = datetime.datetime(2016, 1, 1), datetime.datetime(2016, 2, 1)
    items = shipment_frame(spark, [
        {"order_item_id": 1, "extract_ts": old, "quantity": 50, "late_risk": 1},
        {"order_item_id": 1, "extract_ts": new, "quantity": 2},
        {"order_item_id": 2, "quantity": None, "sales": None, "delivery_status": None},
        {"order_item_id": 3, "order_id": 2},
    ])
    rows = {r.order_id: r for r in orders.order_fulfilment(items).collect()}
    assert (rows[1].item_count, rows[1].total_quantity, rows[1].total_sales, rows[1].late_items) == (2, 2, 10.0, 0)
    assert (rows[1].on_time_in_full, rows[2].on_time_in_full) == (False, True)
    days = orders.department_backlog_by_day(items).orderBy("day").collect()
    assert [(r.ordered_items, r.shipped_items, r.backlog) for r in days] == [(3, 0, 3), (0, 3, 0)]


def test_most_common_spelling_wins(spark):
    texts = ["Golf", " golf", "golf ", "GOLF", None, "  ", "S\u00e3o", "Sao"]
    rows = shipment_frame(spark, [{"order_item_id": i, "department": t} for i, t in enumerate(texts)])
    once = spellings.unify_category_spellings(rows)
    found = [r.department for r in once.orderBy("order_item_id").collect()]
    assert found == ["golf"] * 4 + [None, "", "S\u00e3o", "Sao"]
    assert_same_rows(spellings.unify_category_spellings(once).collect(), once.collect(), ordered=False)


def test_one_csv_file_is_read_by_several_tasks(spark, tmp_path):
    names = [*reversed(extracts.SHIPMENT_HEADERS), "Unknown"]
    def line(i):
        values = {"Order Item Id": str(i), "Order City": '" S\u00e3o ""Paulo"", SP"', "Sales": "12.5", "Unknown": "x"}
        return ",".join(values.get(n, "") for n in names)
    path = tmp_path / "shipments.csv"
    path.write_text("\n".join([",".join(names), *map(line, range(3000))]) + "\n", encoding="ISO-8859-1")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        rows = extracts.load_shipments_csv(spark, str(path))
        assert rows.rdd.getNumPartitions() > 1
        found = rows.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(r.order_item_id for r in found) == list(range(3000))
    assert {(r.order_city, r.sales, r.department) for r in found} == {(' S\u00e3o "Paulo", SP', 12.5, None)}


def test_ingest_and_curated_jobs_replace_their_output(spark, tmp_path):
    path = folder("sf0.001")
    for _ in range(2):
        landed = tq.ingest_shipment_extracts(spark, path, str(tmp_path / "extracts"))
        counts = {r.table_name: r.row_count for r in tq.curated_etl_job(spark, path, str(tmp_path / "curated")).collect()}
    rejected = spark.read.parquet(str(tmp_path / "extracts")).where("state = 'quarantined'").count()
    assert landed.count() == extracts.ingest_shipment_extracts(tq.extract_lines(spark, path)).count()
    assert rejected == extracts.shipment_quarantine(tq.extract_lines(spark, path)).count()
    assert counts["shipments"] == spark.read.parquet(str(tmp_path / "curated/shipments")).count() == tq.curated_shipments(spark, path).count()
