"""Session-level helpers: the shared work folder and checkpointing.

Jobs that write tables or cut lineage put their files under the folder that
the cluster names in ``spark.checkpoint.dir``. The setting is read from the
session; only a local session without it gets a fresh private folder.
``wearcast.output.dir`` may name another shared root for the library's own
tables.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

_SHARED_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared folder, as named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new private folder, which
    is then recorded in the session so later calls agree. A cluster session
    without it is an error: a machine-local folder would not survive the loss
    of an executor.
    """
    conf_dir = spark.conf.get(_SHARED_KEY, None) or spark.sparkContext.getConf().get(_SHARED_KEY, None)
    if not conf_dir:
        ctx_dir = spark.sparkContext.getCheckpointDir()
        if ctx_dir:
            conf_dir = os.path.dirname(ctx_dir.rstrip("/"))
    if not conf_dir:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder every executor can reach"
            )
        conf_dir = tempfile.mkdtemp(prefix="wearcast-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(conf_dir)
    return conf_dir


_OUTPUT_KEY = "wearcast.output.dir"


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path for this library's tables, models and stream checkpoints.

    The root is ``wearcast.output.dir`` when the session sets it (it should
    name a shared folder too), else ``wearcast`` under the shared folder.
    """
    root = spark.conf.get(_OUTPUT_KEY, None) or os.path.join(shared_dir(spark), "wearcast")
    return os.path.join(root, *parts)