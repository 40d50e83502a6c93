"""Late-delivery classifier: inputs, category indexing, features, split, fit and scoring.

The model is a binary logistic regression of the late flag on five numbers and six
category codes. The category codes go in as plain numbers, without one-hot coding.
Every step is a Spark job over the whole table: category counts and class counts
are grouped aggregations, the split is a per-row hash, and the fit is Spark ML's
distributed L-BFGS, whose per-iteration gradient is a tree aggregation over
partitions. Category codes are joined on. Only the fitted coefficients and a few counts
reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens.functions.dates import parse_raw_date
from freightlens.functions.measures import count_true
from freightlens.operators.joins import written_once
from freightlens.plans.workspace import run_folder
from freightlens.sources.tables import read_table, write_table

LABEL = "late_risk"
# Numeric features, in vector order.
NUMERIC_FEATURES = ("scheduled_days", "sales", "quantity", "benefit", "profit_ratio")
# Category features, in vector order after the numbers.
CATEGORY_FEATURES = ("shipping_mode", "department", "market", "order_type", "order_region", "customer_segment")
INDEX_SUFFIX = "_idx"
FEATURE_TERMS = (*NUMERIC_FEATURES, *[c + INDEX_SUFFIX for c in CATEGORY_FEATURES])

SPLIT_SEED = 42
TRAIN_PERCENT = 80


class MissingClassError(ValueError):
    """Raised when the model inputs lack late or not-late rows."""


def model_inputs(s: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Complete rows of the label, five numbers and six categories, plus ``order_id`` and the ``keep`` columns.

    ``real_days`` and ``delivery_status`` are left out: they give the label away.
    """
    needed = [LABEL, *NUMERIC_FEATURES, *CATEGORY_FEATURES]
    return s.select("order_id", *keep, *needed).dropna(how="any", subset=needed)


def category_counts(inputs: DataFrame, columns: tuple[str, ...] = CATEGORY_FEATURES, by: tuple[str, ...] = ()) -> DataFrame:
    """``column_name``, ``category`` and ``row_count`` of every stored value, within each group of ``by``.

    Combinations of all categories are counted first, so only they, not the rows, are
    taken apart into single values.
    """
    combinations = inputs.groupBy(*by, *columns).agg(F.count(F.lit(1)).alias("n"))
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("category")) for c in columns]))
    pairs = combinations.select(*by, values.alias("p"), "n")
    return pairs.groupBy(*by, "p.column_name", "p.category").agg(F.sum("n").alias("row_count"))


def ranked_categories(counts: DataFrame) -> DataFrame:
    """Category counts with each value's ``category_index``: the most frequent value of a column gets 0, ties go by value."""
    rank = Window.partitionBy("column_name").orderBy(F.col("row_count").desc(), F.col("category").asc())
    index = (F.row_number().over(rank) - 1).cast("double").alias("category_index")
    return counts.select("column_name", "category", index, "row_count")


def index_categories(inputs: DataFrame, columns: tuple[str, ...] = CATEGORY_FEATURES) -> DataFrame:
    """Category-to-index table: per column and stored value, its index and row count.

    The most frequent value gets 0; ties go by value in code point order.
    """
    return ranked_categories(category_counts(inputs, columns))


def with_category_indexes(inputs: DataFrame, index_table: DataFrame, columns: tuple[str, ...] = CATEGORY_FEATURES) -> DataFrame:
    """``inputs`` with each category's index from the index table, as ``<column>_idx``.

    A value never seen, or null, gets one past the last index of its column. Each lookup
    is a join, so any number of values works; only the number of values per column
    reaches the driver. Pass a written table, whose size the planner knows.
    """
    sizes = {r["column_name"]: r["count"] for r in index_table.groupBy("column_name").count().collect()}
    for c in columns:
        index = c + INDEX_SUFFIX
        of = index_table.where(F.col("column_name") == c).select(F.col("category").alias(c), F.col("category_index").alias(index))
        inputs = inputs.join(of, c, "left").withColumn(index, F.coalesce(index, F.lit(float(sizes.get(c, 0)))))
    return inputs


def class_balance(inputs: DataFrame) -> DataFrame:
    """One row: late rows and not-late rows among the model inputs."""
    return inputs.agg(
        count_true(F.col(LABEL) == 1).alias("late_rows"), count_true(F.col(LABEL) == 0).alias("on_time_rows")
    )


def not_late_weight(inputs: DataFrame) -> float:
    """Weight of a not-late row: late rows per not-late row, so both classes weigh equally."""
    row = class_balance(inputs).first()
    late, on_time = row["late_rows"], row["on_time_rows"]
    if late == 0 or on_time == 0:
        raise MissingClassError(
            f"class weights need both classes; found {late} late and {on_time} not-late rows"
        )
    return late / on_time


def class_weights(inputs: DataFrame) -> DataFrame:
    """Per label: row count and weight (label 1 weighs 1.0, label 0 late ÷ not-late)."""
    w = not_late_weight(inputs)
    counts = inputs.groupBy(F.col(LABEL).alias("label")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select(
        F.col("label").cast("int").alias("label"),
        "row_count",
        F.when(F.col("label") == 0, F.lit(w)).otherwise(F.lit(1.0)).alias("weight"),
    )


def with_class_weights(df: DataFrame, weight_of_not_late: float) -> DataFrame:
    """Add ``weight``: the not-late weight for label 0, otherwise 1.0."""
    return df.withColumn("weight", F.when(F.col(LABEL) == 0, F.lit(weight_of_not_late)).otherwise(F.lit(1.0)))


def split_of(key: str | Column = "order_id", seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> Column:
    """``train`` or ``test`` from a hash of the key, the same for every row of a key.

    The first eight hex digits of ``md5("<seed>:<key>")``, read as an integer, modulo
    100, train below ``train_percent``. It depends on nothing but the key, so the split
    is repeatable across partitionings and runs, and an order's items stay together.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100
    return F.when(bucket < train_percent, F.lit("train")).otherwise(F.lit("test"))


def random_split(inputs: DataFrame, seed: int = SPLIT_SEED, train_share: float = TRAIN_PERCENT / 100) -> DataFrame:
    """``inputs`` with ``split`` drawn for each row alone, whatever its values.

    The draw follows a row's place in its partition, so it repeats on the same files under
    the same settings. Use :func:`split_of` where an order's items must stay together.
    """
    return inputs.withColumn("split", F.when(F.rand(seed) < train_share, "train").otherwise("test"))


def split_train_test(inputs: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """One row per distinct order of the model inputs with its split."""
    return inputs.select("order_id").distinct().select("order_id", split_of("order_id", seed).alias("split"))


def assembler() -> VectorAssembler:
    """The 11-slot feature vector: five numbers, then six category indices."""
    return VectorAssembler(inputCols=list(FEATURE_TERMS), outputCol="features")


def featurize(inputs: DataFrame, index_table: DataFrame) -> DataFrame:
    """``order_id``, ``label`` (double) and the ``features`` vector of each input row."""
    out = assembler().transform(with_category_indexes(inputs, index_table))
    cols = ["order_id", F.col(LABEL).cast("double").alias("label"), "features", "split"]
    if "weight" in inputs.columns:
        cols.append("weight")
    return out.withColumn("split", split_of("order_id")).select(*cols)


def assemble_features(inputs: DataFrame, index_table: DataFrame) -> DataFrame:
    """Label and feature array per model input row, repeats included."""
    return featurize(inputs, index_table).select(
        "order_id", F.col("label").cast("int").alias("label"), vector_to_array("features").alias("features")
    )


def fit_delay_model(train: DataFrame, weighted: bool = False, max_iter: int = 20) -> LogisticRegressionModel:
    """Binary logistic regression with intercept, internal standardisation, no penalty.

    Convergence tolerance 1e-6 and at most ``max_iter`` iterations; with
    ``weighted`` each row weighs its ``weight`` column.
    """
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        maxIter=max_iter,
        regParam=0.0,
        elasticNetParam=0.0,
        tol=1e-6,
        fitIntercept=True,
        standardization=True,
        family="binomial",
    )
    if weighted:
        lr.setWeightCol("weight")
    return lr.fit(train)


def coefficient_table(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """One row per term: the intercept, then each feature's coefficient (original scale)."""
    rows = [("intercept", float(model.intercept))]
    rows += [(t, float(c)) for t, c in zip(FEATURE_TERMS, model.coefficients.toArray())]
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def _scores() -> list[Column]:
    """``probability`` of late delivery and the ``prediction`` at threshold 0.5, of transformed rows."""
    prob = vector_to_array("probability")[1]
    return [prob.alias("probability"), F.when(prob > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction")]


def predict_delay(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """Probability of late delivery and the predicted label at threshold 0.5."""
    return model.transform(rows).select("order_id", F.col("label").cast("int").alias("label"), *_scores())


def model_accuracy(predictions: DataFrame) -> DataFrame:
    """One row: test rows and the unweighted share predicted correctly."""
    return predictions.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("prediction") == F.col("label").cast("double")).cast("double")).alias("accuracy"),
    )


def area_under_roc(predictions: DataFrame, bins: int = 0) -> float:
    """Unweighted area under the ROC curve of ``probability``; ``bins=0`` is exact.

    Tied scores form one point of the curve, so ties count one half. The curve is
    computed by a distributed sort of the distinct scores.
    """
    if bins:
        return binned_area_under_roc(predictions, bins)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(predictions.select(F.col("probability"), F.col("label").cast("double"))))


def score_bins(predictions: DataFrame, bins: int) -> DataFrame:
    """Late and other rows per bin of neighbouring scores, at most ``bins`` of them."""
    scores = predictions.select(F.col("probability").alias("score"), "label")
    cuts = scores.approxQuantile("score", [k / bins for k in range(1, bins)], 0.1 / bins)
    edges = [float("-inf"), *sorted(set(cuts)), float("inf")]
    binned = Bucketizer(splits=edges, inputCol="score", outputCol="bin").transform(scores)
    late = F.col("label") == 1
    return binned.groupBy("bin").agg(F.count(F.when(late, 1)).alias("late"), F.count(F.when(~late, 1)).alias("other"))


def binned_area_under_roc(predictions: DataFrame, bins: int) -> float:
    """Area under the ROC curve with scores grouped into at most ``bins`` bins."""
    rows = sorted(score_bins(predictions, bins).collect(), reverse=True)
    late, other = sum(r["late"] for r in rows), sum(r["other"] for r in rows)
    if not late or not other:
        return area_under_roc(predictions)
    area, above = 0.0, 0
    for r in rows:
        area += r["other"] * (above + r["late"] / 2)
        above += r["late"]
    return area / (late * other)


def model_auc(predictions: DataFrame, bins: int = 1000) -> DataFrame:
    """One row: exact AUC and AUC with scores grouped into at most ``bins`` bins."""
    spark = predictions.sparkSession
    exact = area_under_roc(predictions)
    binned = area_under_roc(predictions, bins)
    schema = T.StructType([T.StructField("auc", T.DoubleType()), T.StructField("auc_binned", T.DoubleType())])
    return spark.createDataFrame([(exact, binned)], schema)


@dataclass
class DelayModelRun:
    """Everything one model run produces, for jobs that report several parts."""

    inputs: DataFrame
    index_table: DataFrame
    features: DataFrame
    model: LogisticRegressionModel
    predictions: DataFrame
    not_late_weight: float | None

    def release(self) -> None:
        self.features.unpersist()


def run_delay_model(s: DataFrame, weighted: bool = False, max_iter: int | None = None) -> DelayModelRun:
    """Prepare inputs, index categories, assemble, split by order, fit and score.

    Indexes and class weights are fitted on all model input rows. The feature table
    is persisted (memory and disk) for the iterations of the fit and for scoring;
    call :meth:`DelayModelRun.release` when done.
    """
    inputs = model_inputs(s)
    index_table = written_once(index_categories(inputs), "category_indexes")
    weight = None
    if weighted:
        weight = not_late_weight(inputs)
        inputs = with_class_weights(inputs, weight)
    features = featurize(inputs, index_table).persist(StorageLevel.MEMORY_AND_DISK)
    iterations = max_iter if max_iter is not None else (50 if weighted else 20)
    model = fit_delay_model(features.where(F.col("split") == "train"), weighted=weighted, max_iter=iterations)
    predictions = predict_delay(model, features.where(F.col("split") == "test"))
    return DelayModelRun(inputs, index_table, features, model, predictions, weight)


def save_delay_model(model: LogisticRegressionModel, index_table: DataFrame, path: str) -> None:
    """Store a fitted model together with its category indexes, replacing an earlier one at ``path``."""
    model.write().overwrite().save(f"{path}/model")
    write_table(index_table, f"{path}/categories")


def load_delay_model(spark: SparkSession, path: str) -> tuple[LogisticRegressionModel, DataFrame]:
    """A model and its category indexes as :func:`save_delay_model` stored them."""
    return LogisticRegressionModel.load(f"{path}/model"), read_table(spark, f"{path}/categories")


def score_shipments(rows: DataFrame, model: LogisticRegressionModel, index_table: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """The ``keep`` columns of every row that has all eleven inputs, with ``probability`` and ``prediction``.

    The late flag is not looked at, so new shipments can be scored. A category that the
    indexes lack gets its column's extra index.
    """
    needed = [*NUMERIC_FEATURES, *CATEGORY_FEATURES]
    complete = rows.select(*keep, *[F.col(c).alias(f"_{c}") for c in needed]).dropna(how="any", subset=[f"_{c}" for c in needed])
    inputs = complete.select(F.struct(*keep).alias("_row"), *[F.col(f"_{c}").alias(c) for c in needed])
    scored = model.transform(assembler().transform(with_category_indexes(inputs, index_table)))
    return scored.select("_row.*", *_scores())


def backtest(s: DataFrame) -> DataFrame:
    """Per order year but the first: a model of all earlier years, tested on that year.

    Columns: ``test_year``, ``train_rows``, ``test_rows``, ``accuracy`` and ``auc``. Both
    metrics are null if the earlier years hold a single label, ``auc`` also if the test
    year does. Rows whose order date does not parse are left out. Categories are counted
    once per year, and each model's indexes add up the years before it.
    """
    spark = s.sparkSession
    dated = model_inputs(s.withColumn("year", F.year(parse_raw_date("order_date_raw"))), keep=("year",)).where("year is not null")
    path = run_folder(spark, "backtest")
    write_table(dated, f"{path}/rows", ["year"])
    inputs = spark.read.schema(dated.schema).parquet(f"{path}/rows")
    counts = written_once(category_counts(inputs, by=("year",)), "category_counts")
    years = sorted(inputs.groupBy("year").agg(F.count(F.lit(1)), F.sum(LABEL)).collect())
    results = []
    for k, (year, test_rows, test_late) in enumerate(years[1:], start=1):
        train_rows, train_late = (sum(y[i] for y in years[:k]) for i in (1, 2))
        accuracy = auc = None
        if 0 < train_late < train_rows:
            earlier = counts.where(F.col("year") < year).groupBy("column_name", "category").agg(F.sum("row_count").alias("row_count"))
            index_table = written_once(ranked_categories(earlier), "category_indexes")
            train = featurize(inputs.where(F.col("year") < year), index_table).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                model = fit_delay_model(train)
            finally:
                train.unpersist()
            tested = written_once(predict_delay(model, featurize(inputs.where(F.col("year") == year), index_table)), "backtest")
            accuracy = model_accuracy(tested).first()["accuracy"]
            auc = area_under_roc(tested) if 0 < test_late < test_rows else None
        results.append((year, train_rows, test_rows, accuracy, auc))
    return spark.createDataFrame(results, "test_year int, train_rows bigint, test_rows bigint, accuracy double, auc double")


def _model_sql() -> dict[str, str]:
    needed = [LABEL, *NUMERIC_FEATURES, *CATEGORY_FEATURES]
    complete = " AND ".join(
        [f"{c} IS NOT NULL" for c in needed] + [f"NOT isnan({c})" for c in ("sales", "benefit", "profit_ratio")]
    )
    inputs = f"SELECT order_id, {', '.join(needed)} FROM shipment_lines WHERE {complete}"
    pairs = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS category FROM ({inputs})" for c in CATEGORY_FEATURES
    )
    index = (
        "SELECT column_name, category, "
        "CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category ASC) - 1 AS DOUBLE) "
        f"AS category_index, count(*) AS row_count FROM ({pairs}) GROUP BY column_name, category"
    )
    joins = " ".join(
        f"LEFT JOIN ({index}) i_{c} ON i_{c}.column_name = '{c}' AND i_{c}.category = m.{c}"
        for c in CATEGORY_FEATURES
    )
    feature_list = ", ".join(
        [f"CAST(m.{c} AS DOUBLE)" for c in NUMERIC_FEATURES] + [f"i_{c}.category_index" for c in CATEGORY_FEATURES]
    )
    features = f"SELECT m.order_id, m.{LABEL} AS label, [{feature_list}] AS features FROM ({inputs}) m {joins}"
    balance = (
        f"SELECT count(*) FILTER (WHERE {LABEL} = 1) AS late_rows, "
        f"count(*) FILTER (WHERE {LABEL} = 0) AS on_time_rows FROM ({inputs})"
    )
    weights = (
        f"SELECT {LABEL} AS label, count(*) AS row_count, "
        f"CASE WHEN {LABEL} = 0 THEN (SELECT late_rows / on_time_rows FROM ({balance})) ELSE 1.0 END AS weight "
        f"FROM ({inputs}) GROUP BY {LABEL}"
    )
    split = (
        "SELECT order_id, CASE WHEN ('0x' || substr(md5('42:' || CAST(order_id AS VARCHAR)), 1, 8))::BIGINT "
        f"% 100 < 80 THEN 'train' ELSE 'test' END AS split FROM (SELECT DISTINCT order_id FROM ({inputs}))"
    )
    return {
        "inputs": inputs,
        "index": index,
        "features": features,
        "balance": balance,
        "weights": weights,
        "split": split,
    }


_MODEL_SQL = _model_sql()

# DuckDB SQL over the raw tables for the model's deterministic steps.
MODEL_INPUTS_SQL = _MODEL_SQL["inputs"]
INDEX_CATEGORIES_SQL = _MODEL_SQL["index"]
ASSEMBLE_FEATURES_SQL = _MODEL_SQL["features"]
CLASS_BALANCE_SQL = _MODEL_SQL["balance"]
CLASS_WEIGHTS_SQL = _MODEL_SQL["weights"]
SPLIT_TRAIN_TEST_SQL = _MODEL_SQL["split"]
