"""Session settings and shared working folders.

Jobs that write output or cut lineage need a folder every executor can reach.
On a cluster that is the folder named by ``spark.checkpoint.dir``; it is read
from the running session and never replaced.  Only a local-mode session without
that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "linebatch", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  partition_bytes: str = "256m") -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    Adaptive execution re-plans joins and aggregates at runtime: it merges
    small shuffle partitions up to ``partition_bytes`` and splits skewed
    ones.  Scans cut files into splits of the same size.  Set
    ``shuffle_partitions`` to about the shuffled volume divided by
    ``partition_bytes`` (for 100 TB of input, tens of thousands); adaptive
    coalescing shrinks it where less data flows.  Streaming state lives in
    RocksDB, so a state of billions of keys spills to local disk instead of
    the heap.  The session time zone is UTC so hour buckets and printed times
    do not depend on the machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", partition_bytes)
               .config("spark.sql.files.maxPartitionBytes", partition_bytes)
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from ``spark.checkpoint.dir``.  When it is unset, a
    local-mode session gets a new private folder; a cluster session fails,
    because a machine-local folder is not visible to executors.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_KEY} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="linebatch-ckpt-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_output_dir(spark: SparkSession, name: str) -> str:
    """Return a path that does not exist yet, under the shared folder, for one run's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/linebatch/{name}-{uuid.uuid4().hex[:12]}"
