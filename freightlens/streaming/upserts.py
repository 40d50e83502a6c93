"""Continuous upserts: the status change feed and the current-item table.

Each micro-batch is reduced to one row per item (its newest change, or its newest
export) and appended to a change log in its own batch folder. The current table is
the log folded by key with the same ``max``-by-order rule, so applying a batch twice,
out of order, or after a restart gives the same table: the rule is idempotent and
order-free. Folding is a keyed aggregation with map-side combine.

So that reads do not fold an ever-growing log, :func:`compact_log` folds the newest
snapshot together with the batches logged after it into a new snapshot folder
(``upto=<last batch id>``); readers then fold only that snapshot and the newer
batches. Snapshots are never rewritten in place, so a reader never sees a partial one,
and a compaction that fails simply leaves the previous snapshot in charge.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators.versions import (
    LATEST_ITEM_VERSIONS_SQL,
    MERGE_STATUS_UPDATES_SQL,
    apply_changes,
    latest_by,
    latest_changes,
    latest_item_versions,
)
from freightlens.plans.workspace import remove_own
from freightlens.sources.tables import write_table
from freightlens.streaming.source import BATCH_COLUMN, batch_path, run_until_caught_up, write_batch


def log_batches(
    stream: DataFrame, reduce, log_dir: str, checkpoint: str, available_now: bool = True, logged: Callable[[int], None] | None = None
):
    """Append each micro-batch, reduced by ``reduce``, to the log folder; ``logged`` is then called with its id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(reduce(batch), log_dir, batch_id)
        if logged is not None:
            logged(batch_id)

    return run_until_caught_up(stream, handle, checkpoint, available_now=available_now)


SNAPSHOT_KEY = "upto"


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """All logged rows, without the batch column."""
    return spark.read.parquet(log_dir).drop(BATCH_COLUMN)


def folder_ids(spark: SparkSession, root: str, key: str) -> list[int]:
    """The ids of the ``<key>=<id>`` folders under ``root`` that hold a finished write."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if status.isDirectory() and name.startswith(f"{key}=") and fs.exists(done):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def fold_log(
    spark: SparkSession,
    log_dir: str,
    fold: Callable[[DataFrame], DataFrame],
    snapshot_root: str | None = None,
    upto: int | None = None,
) -> DataFrame:
    """The log folded by ``fold``: the newest snapshot plus the batches after it.

    With ``upto``, only batches up to that id are taken. Only the folders needed are
    read, so older batches may be gone.
    """
    snaps = folder_ids(spark, snapshot_root, SNAPSHOT_KEY) if snapshot_root else []
    newest = max((i for i in snaps if upto is None or i <= upto), default=-1)
    batches = [i for i in folder_ids(spark, log_dir, BATCH_COLUMN) if i > newest and (upto is None or i <= upto)]
    parts = [spark.read.parquet(f"{snapshot_root.rstrip('/')}/{SNAPSHOT_KEY}={newest}")] if newest >= 0 else []
    if batches:
        parts.append(spark.read.parquet(*[batch_path(log_dir, i) for i in batches]))
    if not parts:
        return fold(read_log(spark, log_dir))
    return fold(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]))


def compact_log(
    spark: SparkSession, log_dir: str, snapshot_root: str, fold: Callable[[DataFrame], DataFrame]
) -> str | None:
    """Write the folded log up to its last finished batch as a new snapshot; return its path."""
    snapshots = folder_ids(spark, snapshot_root, SNAPSHOT_KEY)
    last = max(folder_ids(spark, log_dir, BATCH_COLUMN) + snapshots, default=None)
    if last is None:
        return None
    path = f"{snapshot_root.rstrip('/')}/{SNAPSHOT_KEY}={last}"
    if last not in snapshots:
        write_table(fold_log(spark, log_dir, fold, snapshot_root, upto=last), path)
    return path


class LogKeeper:
    """Compacts a log while it grows, and removes what the snapshots have made needless.

    Every ``every`` batches the log is folded into a new snapshot. A read holds on to the
    snapshot that was the newest when it began and to the batches after it; so what the
    last ``keep`` snapshots and the batches after them hold is kept, and only what came
    before goes. Folders of earlier runs are left to their owner. A stop at any moment
    leaves the last finished snapshot in charge.
    """

    def __init__(self, spark: SparkSession, log_dir: str, snapshot_root: str, fold: Callable[[DataFrame], DataFrame], every: int = 10, keep: int = 2):
        self.spark, self.log_dir, self.snapshot_root, self.fold, self.every, self.keep = spark, log_dir, snapshot_root, fold, every, keep
        self.own_batches: set[int] = set()
        self.own_snapshots: set[int] = set()

    def logged(self, batch_id: int) -> None:
        """Take note of a batch that this run has written; compact when enough have come."""
        self.own_batches.add(batch_id)
        newest = max(folder_ids(self.spark, self.snapshot_root, SNAPSHOT_KEY), default=-1)
        if sum(i > newest for i in folder_ids(self.spark, self.log_dir, BATCH_COLUMN)) >= self.every:
            self.compact()

    def compact(self) -> None:
        """Write a snapshot of all finished batches, then remove what no read needs."""
        before = set(folder_ids(self.spark, self.snapshot_root, SNAPSHOT_KEY))
        compact_log(self.spark, self.log_dir, self.snapshot_root, self.fold)
        snapshots = folder_ids(self.spark, self.snapshot_root, SNAPSHOT_KEY)
        self.own_snapshots |= set(snapshots) - before
        if len(snapshots) < self.keep:
            return
        oldest = snapshots[-self.keep]
        for batch_id in sorted(i for i in self.own_batches if i <= oldest):
            remove_own(self.spark, batch_path(self.log_dir, batch_id))
            self.own_batches.discard(batch_id)
        for upto in sorted(i for i in self.own_snapshots if i < oldest):
            remove_own(self.spark, f"{self.snapshot_root.rstrip('/')}/{SNAPSHOT_KEY}={upto}")
            self.own_snapshots.discard(upto)


def stream_status_changes(stream: DataFrame, log_dir: str, checkpoint: str, available_now: bool = True, keeper: LogKeeper | None = None):
    """Log the newest change per item of every change-feed micro-batch; a ``keeper`` compacts the log meanwhile."""
    return log_batches(stream, latest_changes, log_dir, checkpoint, available_now, keeper and keeper.logged)


def current_status(
    spark: SparkSession, items: DataFrame, log_dir: str, snapshot_root: str | None = None
) -> DataFrame:
    """The current-item table after every logged change (greatest ``change_seq`` wins)."""
    return apply_changes(items, fold_log(spark, log_dir, latest_changes, snapshot_root))


def stream_item_versions(stream: DataFrame, log_dir: str, checkpoint: str, available_now: bool = True):
    """Log the newest export per item of every shipment micro-batch."""
    return log_batches(stream, latest_item_versions, log_dir, checkpoint, available_now)


def newest_versions(df: DataFrame) -> DataFrame:
    """Fold rule of the item log: per item, the row with the greatest ``extract_ts``."""
    return latest_by(df, "order_item_id", "extract_ts")


def current_items(
    spark: SparkSession, log_dir: str, columns: list[str], snapshot_root: str | None = None
) -> DataFrame:
    """One row per item: its logged row with the greatest ``extract_ts``."""
    return fold_log(spark, log_dir, newest_versions, snapshot_root).select(*columns)


# DuckDB SQL over the raw tables for the final tables once all input is in.
STREAM_STATUS_UPSERTS_SQL = MERGE_STATUS_UPDATES_SQL
INCREMENTAL_ITEM_LOAD_SQL = LATEST_ITEM_VERSIONS_SQL
