"""Where jobs keep checkpoints, changelogs and intermediate tables.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``.
Only a local session (``local[...]`` master) with no such setting gets a
fresh folder of its own under the system temporary directory; a cluster
session without the setting is an error, because a machine-local folder
would not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def _configured_dir(spark: SparkSession) -> str | None:
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def _plain(path: str) -> str:
    """A local ``file:`` URI as a plain path; other URIs unchanged."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one if allowed."""
    found = _configured_dir(spark)
    if found:
        return _plain(found.rstrip("/"))
    try:
        master = spark.sparkContext.master
    except Exception:
        master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running jobs that checkpoint"
        )
    path = tempfile.mkdtemp(prefix="rollstream-")
    try:
        spark.sparkContext.setCheckpointDir(path)
    except Exception:
        spark.conf.set("spark.checkpoint.dir", path)
    return _plain((_configured_dir(spark) or path).rstrip("/"))


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) on whatever file system it names."""
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
        return
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    name = f"{purpose}-{uuid.uuid4().hex[:12]}"
    path = f"{root}/{name}" if "://" in root else os.path.join(root, name)
    make_dirs(spark, path)
    return path
