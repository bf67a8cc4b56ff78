"""Spark session settings and the shared work folder.

Jobs that keep state between runs (streaming checkpoints, landed files, written
tables) put it under the folder the cluster names in ``spark.checkpoint.dir``.
That folder must be shared by every executor, so a machine-local temporary
folder is only used when the session runs in local mode and names none.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "tidemark",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the library is tuned for.

    AQE re-plans joins at run time (a broadcast only when the measured side is
    small, skew splitting otherwise), time is UTC and the web UI stays off.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sizing(input_bytes: int, cores: int, partition_bytes: int = 128 << 20,
           split_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings that keep shuffle partitions and scan splits at a size a task can hold.

    The shuffle starts with about one partition per ``partition_bytes`` of
    input (at least two per core); adaptive execution then merges small ones
    and splits skewed ones at run time, so the initial number only has to be
    large enough. Pass the result as ``extra`` to :func:`build_session`.
    """
    partitions = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. When it is unset and the session is
    local, a fresh temporary folder is created and registered; on a cluster an
    unset value is an error, since executors would not share a local folder.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    context = None
    try:
        context = spark.sparkContext
    except Exception:
        context = None  # a remote (Connect) session has no local context
    if not root and context is not None:
        root = context.getCheckpointDir()
    if root:
        if context is not None and not context.getCheckpointDir():
            context.setCheckpointDir(root)
        return root.rstrip("/")
    master = context.master if context is not None else spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="tidemark-")
    spark.conf.set(_CHECKPOINT_KEY, root)
    if context is not None:
        context.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def to_uri(path: str) -> str:
    """``path`` as a URI for filesystem clients: schemes kept, local paths made ``file://``."""
    if "://" in path:
        return path
    if path.startswith("file:"):
        return "file://" + os.path.abspath(path[len("file:"):])
    return "file://" + os.path.abspath(path)
