"""Session and scratch-space helpers.

Jobs that store tables (staging, dimensions, the fact, stream checkpoints)
write under the shared folder the cluster names in ``spark.checkpoint.dir``.
A session without one (a laptop, a test) gets a fresh local folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "shelfwatch",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: AQE on, UI off, dynamic partition overwrite."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def one_open_file_per_partition(spark: SparkSession, most: int = 64) -> Iterator[None]:
    """Partitioned writes in this block keep a file open for each partition, up to ``most`` in a task.

    Spark otherwise sorts whole rows by partition first, which spills wide rows to disk.
    """
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, str(most))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set a local one only where none is configured."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            root = tempfile.mkdtemp(prefix="shelfwatch-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/shelfwatch/{purpose}-{uuid.uuid4().hex[:12]}"
