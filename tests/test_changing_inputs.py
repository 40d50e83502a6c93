"""Tables that change between two calls in one session, and inputs at the edge of a type."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import folder
from freightlens.functions.measures import rounded_measures
from freightlens.operators import joins
from freightlens.plans import delay_model, table_queries
from freightlens.sources import extracts, tables


def test_averages_follow_the_table(spark, tmp_path):
    path = str(tmp_path / "shipments")
    rows = tables.read_shipments(spark, folder("sf0.001") + "/shipment_lines.parquet")
    rows.where("order_item_id % 2 = 0").write.parquet(path)
    first = joins.with_department_average(tables.read_shipments(spark, path)).count()
    rows.where("order_item_id % 2 = 1").write.mode("append").parquet(path)
    again = joins.with_department_average(tables.read_shipments(spark, path))
    want = {r[0]: r[1] for r in joins.department_average(rows).select("department", "dept_avg_sales").collect()}
    got = again.select("department", "dept_avg_sales").distinct().collect()
    assert again.count() == rows.count() > first
    assert all(want[r[0]] == r[1] for r in got if r[0] is not None)
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_stream_resumes_on_a_folder_table(spark, tmp_path):
    table = tmp_path / "shipment_lines.parquet"
    rows = tables.read_shipments(spark, folder("sf0.001") + "/shipment_lines.parquet")
    rows.where("order_item_id % 2 = 0").repartition(3).write.parquet(str(table))
    job = str(tmp_path / "job")
    table_queries.stream_delivery_counts(spark, str(tmp_path), job).collect()
    rows.where("order_item_id % 2 = 1").repartition(2).write.mode("append").parquet(str(table))
    resumed = table_queries.stream_delivery_counts(spark, str(tmp_path), job).collect()
    whole = table_queries.stream_delivery_counts(spark, folder("sf0.001")).collect()
    assert sorted(map(str, resumed)) == sorted(map(str, whole))


def test_long_quoted_field_and_trailing_return(spark):
    # Made up for the test.
    line = spark.createDataFrame([('1,"' + 'x,""' * 50_000 + '",2',)], "line string")
    fields = line.select(extracts.field_values(F.col("line"))).first()[0]
    assert len(fields) == 3 and len(fields[1]) == 150_000
    number = spark.createDataFrame([("2.5\r",), ("2.5",)], "x string")
    assert [r[0] for r in number.select(F.col("x").rlike(extracts.DOUBLE_PATTERN)).collect()] == [False, True]


def test_large_values_and_nan(spark):
    rows = spark.createDataFrame([("a", 1e13, 0), ("b", 1.0, 0), ("b", float("nan"), 1)], "k string, v double, late_risk int")
    found = {r.k: r for r in rounded_measures(rows, "k", "v").collect()}
    assert found["a"].total == 1e13 and found["b"].mean == 1.0


def test_score_bins_stay_within_their_number(spark):
    # Shaped like the model's predictions: one probability per row.
    score = F.col("id") / 2788
    rows = spark.range(2788).select(score.alias("probability"), (F.hash("id") % 100 < 100 * score).cast("int").alias("label"))
    assert 500 < delay_model.score_bins(rows, 1000).count() <= 1000
    row = delay_model.model_auc(rows).first()
    assert abs(row.auc - row.auc_binned) < 0.01
