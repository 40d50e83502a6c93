"""Refresh jobs on small made-up rows: months stored apart, saved models, backtests, log compaction, nightly runs, CSV folders."""

from __future__ import annotations

import datetime
import os
import shutil

import pytest

from conftest import assert_same_rows, folder
from freightlens.operators import versions
from freightlens.plans import delay_model, monthly_store, nightly
from freightlens.plans import table_queries as tq
from freightlens.sources import extracts, tables
from freightlens.streaming import upserts
from freightlens.streaming.source import stream_files
from shipment_rows import shipment_frame
from test_streaming import forget_last_commit, release, split_into_files

OLD, NEW = datetime.datetime(2016, 5, 1), datetime.datetime(2016, 6, 1)
JAN, FEB, MAR = "1/5/2016 1:00", "2/5/2016 1:00", "3/5/2016 1:00"


def files_of(store):
    """Data files of a store by month, with the time of their last change."""
    table = os.path.join(store, monthly_store.TABLE)
    months = (m for m in os.listdir(table) if "=" in m)
    return {m.split("=")[1]: {(f, os.stat(os.path.join(table, m, f)).st_mtime_ns) for f in os.listdir(os.path.join(table, m))} for m in months}


@pytest.fixture()
def first_load(spark):
    times = [(1, JAN), (2, JAN), (3, FEB), (4, MAR), (5, "no date")]
    return shipment_frame(spark, [{"order_item_id": i, "order_date_raw": t, "extract_ts": OLD} for i, t in times])


def test_a_load_rewrites_only_the_months_it_touches(spark, tmp_path, first_load):
    store = str(tmp_path / "store")
    assert monthly_store.refresh(spark, first_load, store) == ["2016-01", "2016-02", "2016-03", "unknown"]
    before = files_of(store)
    # Item 3 moves and leaves its month empty; item 4 comes again, but older; item 6 is new.
    second = shipment_frame(spark, [
        {"order_item_id": 3, "order_date_raw": JAN, "extract_ts": NEW},
        {"order_item_id": 4, "order_date_raw": JAN, "extract_ts": datetime.datetime(2016, 4, 1)},
        {"order_item_id": 6, "order_date_raw": "2/30/2016 1:00", "extract_ts": NEW, "sales": None},
    ])
    assert monthly_store.refresh(spark, second, store) == ["2016-01", "2016-02", "unknown"]
    after = files_of(store)
    assert after["2016-03"] == before["2016-03"] and not after["2016-01"] & before["2016-01"]
    rows = {tuple(r) for r in monthly_store.month_report(spark, store, ["2016-01", "unknown"]).collect()}
    assert rows == {("2016-01", 3, 30.0, True), ("2016-03", 1, 10.0, False), ("unknown", 2, 10.0, True)}
    assert monthly_store.refresh(spark, second, store) == [] and files_of(store) == after
    stored = monthly_store.read_stored(spark, store).drop("month")
    assert_same_rows(stored.collect(), versions.latest_item_versions(first_load.unionByName(second)).collect(), ordered=False)


def test_a_load_that_stopped_halfway_is_finished(spark, tmp_path, first_load):
    store = str(tmp_path / "store")
    monthly_store.refresh(spark, first_load, store)
    whole = monthly_store.read_stored(spark, store).collect()
    # As if the run had ended between taking a month's old files away and putting the new ones in place.
    monthly_store.read_stored(spark, store).write.parquet(f"{store}/{monthly_store.LOADS}/load=1")
    shutil.rmtree(f"{store}/{monthly_store.TABLE}/month=2016-01")
    assert monthly_store.refresh(spark, first_load, store) == []
    assert_same_rows(monthly_store.read_stored(spark, store).collect(), whole, ordered=False)


def test_an_empty_first_load_is_fine(spark, tmp_path, first_load):
    store = str(tmp_path / "store")
    assert monthly_store.refresh(spark, first_load.limit(0), store) == []
    assert len(monthly_store.refresh(spark, first_load, store)) == 4


def model_rows(spark, years, late=lambda i: i % 3 == 0, n=60):
    """Late flags follow the sales, apart from a few."""
    rows = [
        {"order_item_id": i, "order_id": i, "order_date_raw": f"1/2/{year} 3:04", "late_risk": int(late(i)), "sales": 10.0 + i % 3 + i % 7, "scheduled_days": i % 4,
         "quantity": 1 + i % 5, "benefit": float(i % 11), "profit_ratio": i % 13 / 10, "department": f"d{i % 4}", "market": f"m{i % 3}"}
        for year in years for i in range(n)
    ]
    return shipment_frame(spark, rows)


def test_saved_model_scores_new_lines(spark, tmp_path):
    run = delay_model.run_delay_model(model_rows(spark, [2015]))
    delay_model.save_delay_model(run.model, run.index_table, str(tmp_path / "model"))
    model, index_table = delay_model.load_delay_model(spark, str(tmp_path / "model"))
    lines = shipment_frame(spark, [
        {"order_item_id": 1, "late_risk": None}, {"order_item_id": 1}, {"order_item_id": 2, "department": "never seen"}, {"order_item_id": 3, "sales": None},
    ])
    rows = delay_model.score_shipments(lines, model, index_table, keep=("order_item_id", "sales")).collect()
    assert sorted(r.order_item_id for r in rows) == [1, 1, 2]
    same = {r.probability for r in rows if r.order_item_id == 1}
    assert len(same) == 1 and all(r.prediction == float(r.probability > 0.5) and r.sales == 10.0 for r in rows)
    again = delay_model.score_shipments(lines, run.model, run.index_table, keep=("order_item_id", "sales")).collect()
    run.release()
    assert_same_rows(again, rows, ordered=False)


def test_backtest_knows_only_earlier_years(spark):
    # In the first year everything is late, in the last nothing is.
    rows = model_rows(spark, [2014], late=lambda i: True).unionByName(model_rows(spark, [2015, 2016])).unionByName(model_rows(spark, [2017], late=lambda i: False))
    rows = rows.unionByName(shipment_frame(spark, [{"order_date_raw": "someday"}, {"order_date_raw": "1/2/2015 3:04", "market": None}]))
    found = delay_model.backtest(rows).orderBy("test_year").collect()
    assert [tuple(r[:3]) for r in found] == [(2015, 60, 60), (2016, 120, 60), (2017, 180, 60)]
    assert [(r.accuracy is None, r.auc is None) for r in found] == [(True, True), (False, False), (False, True)]


def test_compaction_changes_no_row_and_loses_nothing(spark, tmp_path):
    path = folder("sf0.01")
    (tmp_path / "source").mkdir()
    staged = split_into_files(tables.table_path(path, "status_updates"), str(tmp_path / "source"), 9)
    log, snapshots, checkpoint = (str(tmp_path / name) for name in ("log", "snapshots", "checkpoint"))
    items = versions.latest_item_status(tq.shipments(spark, path))

    def run():
        keeper = upserts.LogKeeper(spark, log, snapshots, versions.latest_changes, every=2)
        feed = stream_files(spark, str(tmp_path / "source"), tables.STATUS_UPDATE_SCHEMA, "*.parquet", 1)
        upserts.stream_status_changes(feed, log, checkpoint, keeper=keeper)
        return keeper

    release(staged[:5])
    run()
    # A read that begins before further batches and a compaction, and ends after them.
    begun = upserts.fold_log(spark, log, versions.latest_changes, snapshots)
    arrived = spark.read.schema(tables.STATUS_UPDATE_SCHEMA).option("pathGlobFilter", "*.parquet").parquet(str(tmp_path / "source"))
    expected = versions.latest_changes(arrived).collect()
    release(staged[5:7])
    run()
    assert_same_rows(begun.select(*expected[0].asDict()).collect(), expected, ordered=False)
    # As if the job had stopped before its last batch was committed, and while a snapshot was being written.
    forget_last_commit(checkpoint)
    os.makedirs(f"{snapshots}/upto=99/_temporary")
    release(staged[7:])
    keeper = run()
    batches = upserts.folder_ids(spark, log, "batch_id")
    assert 8 in batches and len(batches) < 9
    assert_same_rows(upserts.current_status(spark, items, log, snapshots).collect(), tq.merge_status_updates(spark, path).collect(), ordered=False)
    deletes = upserts.fold_log(spark, log, versions.latest_changes, snapshots).where("change_type = 'delete'")
    assert deletes.count() > 0
    for _ in range(2):
        keeper.compact()
        assert_same_rows(upserts.current_status(spark, items, log, snapshots).collect(), tq.merge_status_updates(spark, path).collect(), ordered=False)


def test_nightly_run_counts_each_item_once(spark, tmp_path):
    exported = shipment_frame(spark, [{"order_item_id": 1, "sales": 5.0, "extract_ts": OLD}, {"order_item_id": 1, "extract_ts": NEW}, {"order_item_id": 2}, {"order_item_id": 3, "order_date_raw": None}])
    header = b"Order Item Id,Sales,order date (DateOrders),Late_delivery_risk"
    text = {
        "shipments/a.csv": [header, b"1,900,1/2/2016 3:04,1", b"7,1,2/2/2016 3:04,0", b"8,1,2/2/2016 3:04,1", b",1,2/2/2016 3:04,1", b"n/a,1,,"],
        "shipments/b.csv": [header, b"7,2,2/2/2016 3:04,0", b"7,3,2/2/2016 3:04,0"],
    }
    lines = spark.createDataFrame([(f, i + 1, x) for f, xs in text.items() for i, x in enumerate(xs)], tables.EXTRACT_LINE_SCHEMA)
    changes = [(1, 2, "delete", None, None, None, None, OLD), (2, 7, "update", "Late delivery", 1, 6, None, OLD), (3, 9, "update", "Late delivery", 1, 6, None, OLD)]
    updates = spark.createDataFrame(changes, tables.STATUS_UPDATE_SCHEMA)
    for _ in range(2):
        trend = nightly.nightly_refresh(spark, exported, lines, updates, str(tmp_path / "out")).collect()
        assert [tuple(r) for r in trend] == [("2016-01", 1, 0, 10.0), ("2016-02", 2, 2, 4.0)]
    items = {r.order_item_id: r for r in tables.read_table(spark, str(tmp_path / "out/items")).collect()}
    assert set(items) == {1, 3, 7, 8} and (items[7].sales, items[7].delivery_status, items[7].extract_ts) == (3.0, "Late delivery", None)
    assert tables.read_table(spark, str(tmp_path / "out/extracts")).where("state = 'quarantined'").count() == 1
    assert tables.read_table(spark, str(tmp_path / "out/curated/shipments")).count() == 1


def test_large_files_of_a_folder_are_shared_and_bound_by_their_own_headers(spark, tmp_path):
    names = list(extracts.SHIPMENT_HEADERS)
    orders = {"one.csv": list(reversed(names)), "two.csv": ["SALES", *names, "Order Status"], "none.csv": None}
    for k, (file, columns) in enumerate(orders.items()):
        values = lambda i: {"Order Item Id": str(i), "Sales": "12.5", "SALES": "1", "Order City": '" São, ""P"""', "Order Status": "x"}
        rows = [columns, *([values(i).get(c, "") for c in columns] for i in range(k * 2000, k * 2000 + 2000))] if columns else []
        (tmp_path / file).write_text("".join(",".join(r) + "\n" for r in rows), encoding="ISO-8859-1")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        rows = extracts.read_shipments_csv(spark, str(tmp_path))
        assert rows.rdd.getNumPartitions() > 4
        found, loaded = rows.collect(), extracts.load_shipments_csv(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.source_file, r.order_item_id) for r in found) == [(f, i) for k, f in enumerate(["one.csv", "two.csv"]) for i in range(k * 2000, k * 2000 + 2000)]
    assert {(r.sales, r.order_city, r.market) for r in found} == {(12.5, ' São, "P"', None)}
    assert_same_rows([tuple(r)[1:] for r in found], loaded, ordered=False)
