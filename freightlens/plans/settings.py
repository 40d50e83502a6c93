"""Session settings the jobs are designed for, at any scale.

The library never changes a running session's settings behind the caller's back; a
job's owner applies these when building the session. Adaptive execution sizes shuffle
partitions from the data actually produced (so no fixed partition count has to fit
both a test table and a 100 TB table), splits skewed join partitions, and turns small
shuffled joins into broadcasts after measuring them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Recommended session settings, by name.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    # Fall back from whole-stage code generation when a generated method would pass
    # the size the JVM still compiles to native code (wide rows such as the parsed
    # extract lines); beyond it the method would run interpreted and several times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def with_recommended(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """A session builder with :data:`RECOMMENDED` applied.

    ``shuffle_partitions`` sets the initial shuffle partition count; adaptive
    execution coalesces it down from there, so set it for the largest stage (for
    example total shuffle bytes divided by 256 MB).
    """
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
