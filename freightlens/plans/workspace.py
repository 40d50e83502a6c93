"""Where jobs put the tables and stream progress they write.

Jobs write under the shared folder that the cluster names in ``spark.checkpoint.dir``
(the same place Spark keeps reliable checkpoints), so outputs and streaming progress
survive the loss of any executor. A job never picks a machine-local folder itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


class NoSharedFolderError(RuntimeError):
    """Raised when the session names no shared folder for job outputs."""


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, from ``spark.checkpoint.dir`` or the context.

    A session running in local mode with no folder set gets a fresh temporary one,
    since there every task shares the local disk; a cluster session must name one.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not folder and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="freightlens-"))
        folder = sc.getCheckpointDir()
    if not folder:
        raise NoSharedFolderError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_folder(spark)}/{job}/{uuid.uuid4().hex}"


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made earlier in the same run; others are never its to delete."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(place, True)
