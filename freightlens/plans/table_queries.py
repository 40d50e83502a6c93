"""Queries over a folder of standard tables, each a function of ``(spark, folder)``.

The folder holds ``shipment_lines.parquet``, ``fuel_ratings.parquet``,
``status_updates.parquet`` and ``extract_lines.parquet``. Each function reads the
tables it needs with declared types and returns the query's DataFrame. Queries that
write (ETL, model and streaming jobs) put their output in a fresh run folder under
the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens.functions import dates, labels
from freightlens.operators import joins, orders, quality, rankings, reports, rows, sketches, spellings, versions
from freightlens.plans import delay_model as dm
from freightlens.plans import etl, monthly_store, nightly
from freightlens.plans.workspace import run_folder
from freightlens.sources import extracts, tables
from freightlens.streaming import aggregates, landing, upserts
from freightlens.streaming.source import stream_table


def shipments(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's shipment table, typed."""
    return tables.read_shipments(spark, tables.table_path(folder, "shipment_lines"))


def fuel(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's fuel ratings table, typed."""
    return tables.read_fuel(spark, tables.table_path(folder, "fuel_ratings"))


def status_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's status change feed, typed."""
    return tables.read_status_updates(spark, tables.table_path(folder, "status_updates"))


def extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's raw CSV extract lines, typed."""
    return tables.read_extract_lines(spark, tables.table_path(folder, "extract_lines"))


# Reports ---------------------------------------------------------------------------


def delivery_performance(spark, folder):
    """Delivery status report: rows, share of all rows, mean real and scheduled days, sales."""
    return reports.delivery_performance(shipments(spark, folder))


def department_utilization(spark, folder):
    """Department (warehouse) throughput: rows, quantity, sales, mean sales and late share."""
    return reports.department_utilization(shipments(spark, folder))


def delays_by_mode(spark, folder):
    """Late rows per shipping mode with their mean days and sales."""
    return reports.delays_by_mode(shipments(spark, folder))


def delays_by_region(spark, folder):
    """Late rows per order region with their sales and mean real days."""
    return reports.delays_by_region(shipments(spark, folder))


def fuel_by_class(spark, folder):
    """Fuel use per vehicle class: vehicles, mean consumption, mpg and CO2."""
    return reports.fuel_by_class(fuel(spark, folder))


def fuel_by_make_top10(spark, folder):
    """The ten makes with the highest mean combined consumption."""
    return reports.fuel_by_make(fuel(spark, folder), 10)


def regional_report(spark, folder):
    """Regional report: shipments, sales, mean sales and days, late rows and share."""
    return reports.regional_report(shipments(spark, folder))


def monthly_trend(spark, folder):
    """Rows, late rows and sales per calendar month of the parsed order time."""
    return reports.monthly_trend(shipments(spark, folder))


def mode_stats(spark, folder):
    """Rows, mean and total sales and mean real days per shipping mode."""
    return reports.mode_stats(shipments(spark, folder))


def department_average(spark, folder):
    """Exact mean sales per department."""
    return reports.department_average(shipments(spark, folder))


def late_rate_by_mode(spark, folder):
    """Late rows, all rows and late share per shipping mode."""
    return reports.late_rate_by_mode(shipments(spark, folder))


def sales_by_mode(spark, folder):
    """Unrounded exact total sales per shipping mode."""
    return reports.sales_by_mode(shipments(spark, folder))


def sales_by_department(spark, folder):
    """Unrounded exact total sales per department."""
    return reports.sales_by_department(shipments(spark, folder))


def late_rate_by_segment(spark, folder):
    """Late share per market and customer segment."""
    return reports.late_rate_by_segment(shipments(spark, folder))


def fuel_trend_by_year(spark, folder):
    """Mean consumption and CO2 per model year and vehicle class."""
    return reports.fuel_trend_by_year(fuel(spark, folder))


def delay_days_by_mode(spark, folder):
    """Histogram of real minus scheduled days per shipping mode."""
    return reports.delay_days_by_mode(shipments(spark, folder))


def late_rate_by_customer(spark, folder):
    """Rows, late rows, late share and sales per customer."""
    return reports.late_rate_by_customer(shipments(spark, folder))


def order_to_ship_hours_by_mode(spark, folder):
    """Mean hours from order to shipping per mode, over rows whose dates parse."""
    return reports.order_to_ship_hours_by_mode(shipments(spark, folder))


def region_counts(spark, folder):
    """Rows per order region, by region name."""
    return reports.region_counts(shipments(spark, folder))


def shipment_counts(spark, folder):
    """One row: all rows and late rows."""
    return reports.shipment_counts(shipments(spark, folder))


def table_profile(spark, folder):
    """Row and column counts of the shipment and fuel tables."""
    return tables.table_profile({"shipment_lines": shipments(spark, folder), "fuel_ratings": fuel(spark, folder)})


def approx_customers_by_region(spark, folder):
    """Estimated distinct customers per order region."""
    return sketches.approx_customers_by_region(shipments(spark, folder))


def approx_sales_percentiles_by_department(spark, folder):
    """Approximate median and 90th percentile of sales per department."""
    return sketches.approx_sales_percentiles_by_department(shipments(spark, folder))


def shipment_quality_profile(spark, folder):
    """Null and rule-breaking value counts per shipment column."""
    return quality.quality_profile(shipments(spark, folder))


# Rankings and chart data -------------------------------------------------------------


def top_modes_by_sales(spark, folder):
    """The five shipping modes with the largest total sales."""
    return rankings.top_modes_by_sales(shipments(spark, folder), 5)


def top_departments_by_sales(spark, folder):
    """The five departments with the largest total sales."""
    return rankings.top_departments_by_sales(shipments(spark, folder), 5)


def first_regions(spark, folder):
    """The first five region counts by region name."""
    return rankings.first_regions(shipments(spark, folder), 5)


def top_departments_by_quantity(spark, folder):
    """The ten departments with the largest quantity, smallest first (chart data)."""
    return rankings.top_departments_by_quantity(shipments(spark, folder), 10)


def top_regions_by_sales(spark, folder):
    """The ten regions with the largest sales, smallest first (chart data)."""
    return rankings.top_regions_by_sales(shipments(spark, folder), 10)


def orders_by_status_series(spark, folder):
    """Rows per delivery status (chart data)."""
    return rankings.orders_by_status_series(shipments(spark, folder))


def delays_by_mode_series(spark, folder):
    """Late rows per shipping mode (chart data)."""
    return rankings.delays_by_mode_series(shipments(spark, folder))


def shipments_by_month_series(spark, folder):
    """Rows per order month, oldest first (chart data)."""
    return rankings.shipments_by_month_series(shipments(spark, folder))


def fuel_co2_points(spark, folder):
    """Distinct (consumption, CO2) points with their vehicle counts (scatter data)."""
    return rankings.fuel_co2_points(fuel(spark, folder))


# Row transforms ----------------------------------------------------------------------


def shipment_overview(spark, folder):
    """Every shipment row projected to the overview columns."""
    return rows.shipment_overview(shipments(spark, folder))


def preview_rows(spark, folder):
    """Any five overview rows."""
    return rows.preview_rows(shipments(spark, folder), 5)


def late_shipments(spark, folder):
    """Every shipment row whose late flag is 1, unchanged."""
    return reports.late_shipments(shipments(spark, folder))


def parse_order_timestamps(spark, folder):
    """Parsed order and shipping times per row (lenient)."""
    return rows.parse_order_timestamps(shipments(spark, folder))


def validate_shipment_dates(spark, folder):
    """Every present but malformed raw date, by row and column."""
    return dates.malformed_raw_dates(shipments(spark, folder))


def order_months(spark, folder):
    """The order month of each row."""
    return rows.order_months(shipments(spark, folder))


def delay_flags(spark, folder):
    """Delay label and delay days per row."""
    return labels.delay_flags(shipments(spark, folder))


def tracking_status_labels(spark, folder):
    """Tracking status per row from the delivery status text."""
    return labels.tracking_status_labels(shipments(spark, folder))


def with_department_average(spark, folder):
    """Each row with its department's mean sales attached."""
    return joins.with_department_average(shipments(spark, folder))


def expand_mode_keys(spark, folder):
    """Two key-value rows per shipment: its mode and the mode's total key."""
    return rows.expand_mode_keys(shipments(spark, folder))


def dedupe_shipment_lines(spark, folder):
    """Each distinct shipment row once."""
    return versions.dedupe_rows(shipments(spark, folder))


def latest_item_versions(spark, folder):
    """The most recently exported row of each order item."""
    return versions.latest_item_versions(shipments(spark, folder))


def merge_status_updates(spark, folder):
    """The current items after applying each item's newest status change."""
    return versions.merge_status_updates(shipments(spark, folder), status_updates(spark, folder))


# Curated tables and ETL ----------------------------------------------------------------


def item_status_history(spark, folder):
    """Every version of each item's delivery status and when it held."""
    return versions.item_status_history(shipments(spark, folder), status_updates(spark, folder))


def order_fulfilment(spark, folder):
    """Size, value and on-time completeness of each order."""
    return orders.order_fulfilment(shipments(spark, folder))


def department_backlog_by_day(spark, folder):
    """Items ordered, shipped and waiting per department and day."""
    return orders.department_backlog_by_day(shipments(spark, folder))


def unify_category_spellings(spark, folder):
    """The shipment table with one spelling per category value."""
    return spellings.unify_category_spellings(shipments(spark, folder))


def curated_shipments(spark, folder):
    """Curated shipment table with parsed times, delay label and delay days."""
    return etl.shipment_table(shipments(spark, folder))


def curated_shipments_compact(spark, folder):
    """Compact curated shipment table without times."""
    return etl.shipment_table(shipments(spark, folder), compact=True)


def warehouse_table(spark, folder):
    """Curated warehouse table per department, with the mean late flag."""
    return reports.warehouse_table(shipments(spark, folder))


def warehouse_table_compact(spark, folder):
    """Compact curated warehouse table per department."""
    return reports.warehouse_table(shipments(spark, folder), compact=True)


def tracking_table(spark, folder):
    """Curated tracking table with coordinates, parsed times and tracking status."""
    return etl.tracking_table(shipments(spark, folder))


def tracking_table_compact(spark, folder):
    """Compact curated tracking table with day counts, without coordinates or times."""
    return etl.tracking_table(shipments(spark, folder), compact=True)


def curated_etl_job(spark, folder, out_dir=None):
    """Write the three full curated tables, replacing those in ``out_dir``, and count them back."""
    return etl.run_etl(spark, shipments(spark, folder), out_dir or run_folder(spark, "curated_etl"))


# The refresh job's first load holds the rows exported before this time.
FIRST_LOAD_ENDS = "2018-01-01 00:00:00"


def refresh_changed_months_job(spark, folder, store=None):
    """Items stored by order month: load the exports up to 2018, then refresh with the rest; which months were rewritten."""
    rows_, path = shipments(spark, folder), store or run_folder(spark, "items_by_month")
    early = F.col("extract_ts") < F.lit(FIRST_LOAD_ENDS).cast("timestamp_ntz")
    monthly_store.refresh(spark, rows_.where(early), path)
    return monthly_store.month_report(spark, path, monthly_store.refresh(spark, rows_.where(~early), path))


def nightly_refresh_job(spark, folder, out_dir=None):
    """Current items from exports, extract lines and status changes, their curated tables, and the monthly trend."""
    out = out_dir or run_folder(spark, "nightly_refresh")
    return nightly.nightly_refresh(spark, shipments(spark, folder), extract_lines(spark, folder), status_updates(spark, folder), out)


# The four shipment reports the container job delivers (the fifth is the fuel report), by name.
APP_REPORTS = {
    "delivery_performance": reports.delivery_performance,
    "department_utilization": reports.department_utilization,
    "delays_by_mode": reports.delays_by_mode,
    "regional_report": reports.regional_report,
}


def app_report_etl_job(spark, folder, out_dir=None):
    """Profile both inputs, write five reports and the compact curated tables, replacing those in ``out_dir``."""
    s, f = shipments(spark, folder), fuel(spark, folder)
    out = out_dir or run_folder(spark, "app_report_etl")
    delivered = {"table_profile": tables.table_profile({"shipment_lines": s, "fuel_ratings": f})}
    delivered.update({name: make(s) for name, make in APP_REPORTS.items()})
    delivered["fuel_by_class"] = reports.fuel_by_class(f)
    for name, df in delivered.items():
        tables.write_table(df, f"{out}/reports/{name}")
    return etl.run_etl(spark, s, out, compact=True)


# Extract ingest -------------------------------------------------------------------------


def ingest_shipment_extracts(spark, folder, out_dir=None):
    """Land shipment CSV extract lines, typed and bound by header, beside their quarantine."""
    parsed = extracts.parse_shipment_extracts(extract_lines(spark, folder))
    out = out_dir or run_folder(spark, "shipment_extracts")
    return extracts.landed_and_quarantined(parsed, extracts.SHIPMENT_EXTRACT_FIELDS, out)[0]


def ingest_fuel_extracts(spark, folder, out_dir=None):
    """Land fuel CSV extract lines, typed and bound by header, beside their quarantine."""
    parsed = extracts.parse_fuel_extracts(extract_lines(spark, folder))
    out = out_dir or run_folder(spark, "fuel_extracts")
    return extracts.landed_and_quarantined(parsed, extracts.FUEL_FIELDS, out)[0]


def extract_quarantine(spark, folder):
    """Rejected CSV extract lines with their reasons."""
    return extracts.extract_quarantine(extract_lines(spark, folder))


# Delay model -------------------------------------------------------------------------------


def model_inputs(spark, folder):
    """Complete model rows: label, five numbers, six categories and the order id."""
    return dm.model_inputs(shipments(spark, folder))


def index_categories(spark, folder):
    """Category-to-index tables of the six model categories."""
    return dm.index_categories(dm.model_inputs(shipments(spark, folder)))


def class_balance(spark, folder):
    """Late and not-late model input rows."""
    return dm.class_balance(dm.model_inputs(shipments(spark, folder)))


def class_weights(spark, folder):
    """Per-label row counts and balancing weights."""
    return dm.class_weights(dm.model_inputs(shipments(spark, folder)))


def assemble_features(spark, folder):
    """Label and eleven-slot feature array per model input row."""
    inputs = dm.model_inputs(shipments(spark, folder))
    return dm.assemble_features(inputs, joins.written_once(dm.index_categories(inputs), "category_indexes"))


def split_train_test(spark, folder):
    """Train or test assignment per model order."""
    return dm.split_train_test(dm.model_inputs(shipments(spark, folder)))


def random_train_test_split(spark, folder):
    """Model rows with a random 80/20 split, drawn row by row."""
    return dm.random_split(dm.model_inputs(shipments(spark, folder)))


def fit_delay_model(spark, folder):
    """Coefficients of the unweighted late-delivery model."""
    run = dm.run_delay_model(shipments(spark, folder))
    try:
        return dm.coefficient_table(spark, run.model)
    finally:
        run.release()


def fit_weighted_delay_model(spark, folder):
    """Coefficients of the class-weighted late-delivery model."""
    run = dm.run_delay_model(shipments(spark, folder), weighted=True)
    try:
        return dm.coefficient_table(spark, run.model)
    finally:
        run.release()


def _kept_predictions(spark, run: dm.DelayModelRun, name: str) -> DataFrame:
    """Write a run's test predictions once, so the result does not refit on reuse."""
    path = f"{run_folder(spark, name)}/predictions"
    tables.write_table(run.predictions, path)
    return tables.read_table(spark, path)


def predict_delay(spark, folder):
    """Test-split probabilities and predictions of the unweighted model."""
    run = dm.run_delay_model(shipments(spark, folder))
    try:
        return _kept_predictions(spark, run, "predict_delay")
    finally:
        run.release()


def model_accuracy(spark, folder):
    """Test rows and accuracy of the unweighted model."""
    run = dm.run_delay_model(shipments(spark, folder))
    try:
        return dm.model_accuracy(_kept_predictions(spark, run, "model_accuracy"))
    finally:
        run.release()


def model_auc(spark, folder):
    """Exact and binned AUC of the unweighted model on the test split."""
    run = dm.run_delay_model(shipments(spark, folder))
    try:
        return dm.model_auc(_kept_predictions(spark, run, "model_auc"))
    finally:
        run.release()


def score_new_shipments_job(spark, folder, model_dir=None):
    """Late-delivery probability of every complete extract line, from a model saved and read back."""
    path = model_dir or run_folder(spark, "saved_delay_model")
    run = dm.run_delay_model(shipments(spark, folder))
    try:
        dm.save_delay_model(run.model, run.index_table, path)
    finally:
        run.release()
    lines = extracts.ingest_shipment_extracts(extract_lines(spark, folder))
    return dm.score_shipments(lines, *dm.load_delay_model(spark, path), keep=("source_file", "line_no", "order_item_id"))


def backtest_delay_model_job(spark, folder):
    """Accuracy and AUC per order year of models that know only the years before it."""
    return dm.backtest(shipments(spark, folder))


def delay_model_job(spark, folder):
    """Unweighted model job: train and test row counts and test accuracy."""
    run = dm.run_delay_model(shipments(spark, folder))
    try:
        counts = run.features.groupBy().agg(
            F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
            F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"),
        ).first()
        acc = dm.model_accuracy(run.predictions).first()["accuracy"]
    finally:
        run.release()
    schema = "train_rows bigint, test_rows bigint, accuracy double"
    return spark.createDataFrame([(counts["train_rows"], counts["test_rows"], acc)], schema)


def weighted_delay_model_job(spark, folder):
    """Weighted model job: class counts, not-late weight, split sizes, accuracy and AUC."""
    s = shipments(spark, folder)
    balance = dm.class_balance(dm.model_inputs(s)).first()
    run = dm.run_delay_model(s, weighted=True)
    try:
        counts = run.features.groupBy().agg(
            F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
            F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"),
        ).first()
        acc = dm.model_accuracy(run.predictions).first()["accuracy"]
        auc = dm.area_under_roc(run.predictions, 0)
    finally:
        run.release()
    schema = (
        "late_rows bigint, on_time_rows bigint, not_late_weight double, train_rows bigint, "
        "test_rows bigint, accuracy double, auc double"
    )
    row = (
        balance["late_rows"],
        balance["on_time_rows"],
        run.not_late_weight,
        counts["train_rows"],
        counts["test_rows"],
        acc,
        auc,
    )
    return spark.createDataFrame([row], schema)


# Whole runs ------------------------------------------------------------------------------

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("output_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("metric", T.DoubleType()),
    ]
)


# Results with a row or more per shipment row: whole runs count them and keep no copy.
COUNTED_ONLY = ("expand_mode_keys", "late_shipments", "with_department_average")


def _write_outputs(spark, outputs: dict[str, DataFrame], out: str) -> DataFrame:
    """Write each report and list all outputs with their row counts."""
    for name, df in outputs.items():
        if name not in COUNTED_ONLY:
            tables.write_table(df, f"{out}/{name}")
    listed = [
        (outputs[name] if name in COUNTED_ONLY else tables.read_table(spark, f"{out}/{name}"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("output_name"), "row_count", F.lit(None).cast("double").alias("metric"))
        for name in outputs
    ]
    result = listed[0]
    for df in listed[1:]:
        result = result.unionByName(df)
    return result


def _analysis_outputs(s: DataFrame, f: DataFrame) -> dict[str, DataFrame]:
    """Key-value results, DataFrame and SQL reports and chart data of one notebook run."""
    return {
        "table_profile": tables.table_profile({"shipment_lines": s, "fuel_ratings": f}),
        "shipment_overview_preview": rows.preview_rows(s),
        "expand_mode_keys": rows.expand_mode_keys(s),
        "shipment_counts": reports.shipment_counts(s),
        "sales_by_mode": reports.sales_by_mode(s),
        "top_modes_by_sales": rankings.top_modes_by_sales(s),
        "late_rate_by_mode": reports.late_rate_by_mode(s),
        "sales_by_department": reports.sales_by_department(s),
        "region_counts": reports.region_counts(s),
        "top_departments_by_sales": rankings.top_departments_by_sales(s),
        "first_regions": rankings.first_regions(s),
        "late_shipments": reports.late_shipments(s),
        "mode_stats": reports.mode_stats(s),
        "with_department_average": joins.with_department_average(s),
        "delivery_performance": reports.delivery_performance(s),
        "department_utilization": reports.department_utilization(s),
        "delays_by_mode": reports.delays_by_mode(s),
        "delays_by_region": reports.delays_by_region(s),
        "fuel_by_class": reports.fuel_by_class(f),
        "fuel_by_make_top10": reports.fuel_by_make(f),
        "regional_report": reports.regional_report(s),
        "monthly_trend": reports.monthly_trend(s),
        "orders_by_status_series": rankings.orders_by_status_series(s),
        "top_departments_by_quantity": rankings.top_departments_by_quantity(s),
        "delays_by_mode_series": rankings.delays_by_mode_series(s),
        "fuel_co2_points": rankings.fuel_co2_points(f),
        "top_regions_by_sales": rankings.top_regions_by_sales(s),
        "shipments_by_month_series": rankings.shipments_by_month_series(s),
    }


def _model_rows(spark, run: dm.DelayModelRun, preds: DataFrame, with_auc: bool) -> DataFrame:
    """Output rows carrying the model's test accuracy (and AUC)."""
    rows_ = [("model_accuracy", None, dm.model_accuracy(preds).first()["accuracy"])]
    if with_auc:
        rows_.append(("model_auc", None, dm.area_under_roc(preds, 0)))
    return spark.createDataFrame(rows_, OUTPUT_SCHEMA)


def notebook_analysis_job(spark, folder):
    """Whole notebook run: analysis outputs, full curated tables and the unweighted model.

    Returns one row per written output with its row count, plus the test accuracy.
    """
    s, f = shipments(spark, folder), fuel(spark, folder)
    out = run_folder(spark, "notebook_analysis")
    written = _write_outputs(spark, _analysis_outputs(s, f), f"{out}/analysis")
    curated = etl.run_etl(spark, s, f"{out}/curated").select(
        F.col("table_name").alias("output_name"), "row_count", F.lit(None).cast("double").alias("metric")
    )
    run = dm.run_delay_model(s)
    try:
        preds = _kept_predictions(spark, run, "notebook_analysis_model")
        model = _model_rows(spark, run, preds, with_auc=False)
    finally:
        run.release()
    return written.unionByName(curated).unionByName(model)


def headless_check_job(spark, folder):
    """Whole headless check: the notebook's outputs, curated tables read back, weighted model.

    Returns one row per output with its row count, the weighted model's test accuracy
    and AUC.
    """
    s, f = shipments(spark, folder), fuel(spark, folder)
    out = run_folder(spark, "headless_check")
    written = _write_outputs(spark, _analysis_outputs(s, f), f"{out}/analysis")
    curated = etl.run_etl(spark, s, f"{out}/curated").select(
        F.col("table_name").alias("output_name"), "row_count", F.lit(None).cast("double").alias("metric")
    )
    run = dm.run_delay_model(s, weighted=True)
    try:
        preds = _kept_predictions(spark, run, "headless_check_model")
        model = _model_rows(spark, run, preds, with_auc=True)
    finally:
        run.release()
    return written.unionByName(curated).unionByName(model)


# Streaming jobs ----------------------------------------------------------------------------
#
# ``job_dir`` keeps a job's progress and output: called again with the same folder, a job
# goes on with the files that are new. Without it, each call starts afresh.


def stream_delivery_counts(spark, folder, job_dir=None):
    """Running per-status counts kept by a streaming aggregation over the shipment rows."""
    run = job_dir or run_folder(spark, "stream_delivery_counts")
    rows_ = stream_table(spark, tables.table_path(folder, "shipment_lines"), tables.SHIPMENT_SCHEMA)
    aggregates.maintain_snapshots(aggregates.delivery_counts_state(rows_), f"{run}/snapshots", f"{run}/checkpoint")
    return aggregates.delivery_counts_result(aggregates.latest_snapshot(spark, f"{run}/snapshots"))


def stream_monthly_trend(spark, folder, job_dir=None):
    """Monthly trend kept by a streaming aggregation over the shipment rows."""
    run = job_dir or run_folder(spark, "stream_monthly_trend")
    rows_ = stream_table(spark, tables.table_path(folder, "shipment_lines"), tables.SHIPMENT_SCHEMA)
    aggregates.maintain_snapshots(aggregates.monthly_trend_state(rows_), f"{run}/snapshots", f"{run}/checkpoint")
    return aggregates.monthly_trend_result(aggregates.latest_snapshot(spark, f"{run}/snapshots"))


def stream_status_upserts(spark, folder, job_dir=None):
    """Current items after streaming the status change feed through an upsert log."""
    run = job_dir or run_folder(spark, "stream_status_upserts")
    feed = stream_table(spark, tables.table_path(folder, "status_updates"), tables.STATUS_UPDATE_SCHEMA)
    upserts.stream_status_changes(feed, f"{run}/log", f"{run}/checkpoint")
    items = versions.latest_item_status(shipments(spark, folder))
    return upserts.current_status(spark, items, f"{run}/log")


def compact_item_log(spark, folder, job_dir=None):
    """Current items from the change feed's log, which is compacted while it grows and once more at the end."""
    run = job_dir or run_folder(spark, "compact_item_log")
    log, snapshots = f"{run}/log", f"{run}/snapshots"
    feed = stream_table(spark, tables.table_path(folder, "status_updates"), tables.STATUS_UPDATE_SCHEMA, max_files=1)
    keeper = upserts.LogKeeper(spark, log, snapshots, versions.latest_changes)
    upserts.stream_status_changes(feed, log, f"{run}/checkpoint", keeper=keeper)
    keeper.compact()
    return upserts.current_status(spark, versions.latest_item_status(shipments(spark, folder)), log, snapshots)


def incremental_item_load(spark, folder, job_dir=None):
    """Current item table kept from the shipment rows read as a stream."""
    run = job_dir or run_folder(spark, "incremental_item_load")
    rows_ = stream_table(spark, tables.table_path(folder, "shipment_lines"), tables.SHIPMENT_SCHEMA)
    upserts.stream_item_versions(rows_, f"{run}/log", f"{run}/checkpoint")
    return upserts.current_items(spark, f"{run}/log", [c for c, _ in tables.SHIPMENT_FIELDS])


def stream_extract_landing(spark, folder, job_dir=None):
    """Shipment extract lines landed from a stream of extract files."""
    run = job_dir or run_folder(spark, "stream_extract_landing")
    lines = stream_table(spark, tables.table_path(folder, "extract_lines"), tables.EXTRACT_LINE_SCHEMA)
    landing.land_shipment_extracts(lines, f"{run}/landed", f"{run}/quarantine", f"{run}/checkpoint")
    return landing.read_landed(spark, f"{run}/landed")
