"""Session settings and the shared checkpoint folder.

Streaming checkpoints, state tables and saved models live under the folder
the cluster names in ``spark.checkpoint.dir``.  Only when nothing is set
(a local run) is a private temporary folder created and registered.
"""

from __future__ import annotations

import logging
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings the jobs are designed for: adaptive execution (runtime coalescing,
# skew-join splitting, size-checked broadcast), UTC session time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streams over landed files remember every message; RocksDB keeps that on disk.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "aerorisk", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    when neither is set, a local run gets a fresh temporary folder. Elsewhere
    executors could not see that, so the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        if context is None or not re.match(r"local(\[|$)", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="aerorisk-checkpoints-")
        log.warning("spark.checkpoint.dir is not set; using local folder %s", root)
        context.setCheckpointDir(root)
        root = context.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/aerorisk/{job}/{uuid.uuid4().hex}"
