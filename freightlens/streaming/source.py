"""Streaming sources and the run loop shared by the continuous jobs.

Inputs are read with Spark's file stream source under a declared schema; each
micro-batch takes all new files, or up to ``max_files`` of them, and the checkpoint folder records
which files were taken, so a stopped job resumes where it left off. Sinks are written
with ``foreachBatch`` into folders keyed by the batch id: a batch that is replayed
after a failure overwrites its own folder, so no row is lost or written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"


def stream_files(
    spark: SparkSession, path: str, schema: T.StructType, file_glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """A Parquet folder read as a stream, oldest files first, all that are new per batch
    or at most ``max_files``."""
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if file_glob is not None:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever file system it names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(place).isDirectory()


def stream_table(spark: SparkSession, table_path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """One Parquet table, a single file or a folder of files, as a stream."""
    path = table_path.rstrip("/")
    if not is_folder(spark, path):
        folder, _, name = path.rpartition("/")
        return stream_files(spark, folder or ".", schema, name, max_files)
    return stream_files(spark, path, schema, None, max_files)


def batch_path(folder: str, batch_id: int) -> str:
    """The folder that one micro-batch writes, keyed by its id."""
    return f"{folder.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing any earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_path(folder, batch_id))


def run_until_caught_up(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
) -> StreamingQuery:
    """Start ``stream`` with ``handle`` per micro-batch and, by default, drain all input.

    With ``available_now`` the query processes everything present and stops; the
    checkpoint lets the next start continue with new input only.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
