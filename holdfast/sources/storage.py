"""Where jobs keep their tables.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(the folder Spark also uses for checkpoints), each run in a fresh subfolder, so
reruns and restarts never collide. In local mode, when no folder is set, a
temporary one is created for the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Raises on a cluster without ``spark.checkpoint.dir``: a machine-local
    temporary folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder: jobs keep their tables there"
        )
    folder = tempfile.mkdtemp(prefix="holdfast-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/holdfast/{job}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging data); never call it on a
    path that came from a caller or a setting."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (overwriting it)."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none when it does not exist."""
    fs, hpath = _fs(spark, path)
    return [child.getPath().getName() for child in fs.listStatus(hpath)] if fs.exists(hpath) else []
