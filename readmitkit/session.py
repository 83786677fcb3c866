"""Session helpers: building a session, the checkpoint folder and the workspace.

Jobs that write tables, checkpoints or streaming progress put them under a
shared folder.  That folder is the one the cluster names in
``spark.checkpoint.dir``; a fresh temporary folder is taken only when the
setting is absent and Spark runs in local mode (tests, laptops).  On a cluster
without the setting the jobs refuse to run rather than write to a
machine-local disk.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

WORKSPACE_CONF = "readmitkit.workspace.dir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (seen encounter ids, window counts) lives on disk in
    # RocksDB rather than in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "readmitkit",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from the running context or from ``spark.checkpoint.dir``.  When
    neither is set and the session is local, a new temporary folder is
    created and registered; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="readmitkit-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def workspace_dir(spark: SparkSession, data_dir: str | None = None) -> str:
    """Folder for the tables, models and stream progress a job writes.

    ``readmitkit.workspace.dir`` wins when set; otherwise a ``readmitkit``
    folder inside the checkpoint folder.  When ``data_dir`` is given, a
    sub-folder keyed by that input keeps outputs of different inputs apart.
    """
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        # The folder as configured: Spark adds a new sub-folder to it for each application.
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        root = _join(configured or checkpoint_dir(spark), "readmitkit")
    if data_dir is None:
        return root
    tag = os.path.basename(os.path.normpath(data_dir)) or "data"
    place = data_dir if "://" in data_dir or data_dir.startswith("file:") else os.path.abspath(data_dir)
    digest = hashlib.sha1(place.encode()).hexdigest()[:8]
    return _join(root, f"{tag}-{digest}")


def _join(base: str, *parts: str) -> str:
    base = base.rstrip("/")
    return "/".join([base, *parts])


def path_in(base: str, *parts: str) -> str:
    """Join folder names onto a local path or a URI."""
    return _join(base, *parts)
