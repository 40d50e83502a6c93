"""Readers, writers, the working set and the curated-table job."""

from __future__ import annotations

import pytest

from conftest import folder
from freightlens.operators import rankings, rows
from freightlens.plans import etl
from freightlens.plans import table_queries as tq
from freightlens.sources import tables


def test_missing_columns_are_named(spark, tmp_path):
    path = str(tmp_path / "partial")
    spark.range(3).withColumnRenamed("id", "order_id").write.parquet(path)
    with pytest.raises(tables.MissingColumnsError, match="order_item_id"):
        tables.read_shipments(spark, path)


def test_second_write_replaces_the_first(spark, tmp_path):
    path = str(tmp_path / "t")
    tables.write_table(spark.range(5), path)
    tables.write_table(spark.range(2), path)
    assert tables.read_table(spark, path).count() == 2
    assert tables.read_table(spark, path, ["id"]).columns == ["id"]


def test_working_set_keeps_rows(spark):
    s = tq.shipments(spark, folder("sf0.001"))
    kept = tables.working_set(s, ["shipping_mode", "late_risk", "sales"], partitions=4)
    try:
        assert kept.count() == s.count() and kept.rdd.getNumPartitions() == 4
    finally:
        kept.unpersist()


def test_views_answer_sql(spark):
    tables.register_views({"shipments_view": tq.shipments(spark, folder("sf0.001"))})
    n = spark.sql("SELECT count(*) AS n FROM shipments_view").first()["n"]
    assert n == 1420


def test_etl_rerun_gives_same_tables(spark, tmp_path):
    s = tq.shipments(spark, folder("odd"))
    out = str(tmp_path / "curated")
    first = {r.table_name: r.row_count for r in etl.run_etl(spark, s, out).collect()}
    second = {r.table_name: r.row_count for r in etl.run_etl(spark, s, out).collect()}
    assert first == second
    assert first["shipments"] == etl.shipment_table(s).count()
    assert first["warehouse"] == s.select("department").distinct().count()
    written = tables.read_table(spark, f"{out}/tracking")
    assert sorted(written.collect()) == sorted(etl.tracking_table(s).collect())


def test_compact_tables_are_not_projections(spark):
    s = tq.shipments(spark, folder("odd"))
    assert etl.shipment_table(s, compact=True).count() >= etl.shipment_table(s).count()
    assert etl.tracking_table(s, compact=True).columns[-1] == "tracking_status"


def test_preview_and_expansion_laws(spark):
    s = tq.shipments(spark, folder("odd"))
    overview = rows.shipment_overview(s)
    preview = rankings.preview(overview, 5).collect()
    assert len(preview) == 5
    projected = overview.collect()
    for r in preview:
        assert r in projected
    assert rows.expand_mode_keys(s).count() == 2 * s.count()


def test_top_k_below_group_count(spark):
    s = tq.shipments(spark, folder("sf0.01"))
    top = rankings.top_modes_by_sales(s, 2).collect()
    every = sorted(
        (r for r in tq.sales_by_mode(spark, folder("sf0.01")).collect() if r.total_sales is not None),
        key=lambda r: -r.total_sales,
    )
    assert [r.shipping_mode for r in top] == [r.shipping_mode for r in every[:2]]
