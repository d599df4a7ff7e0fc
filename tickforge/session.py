"""Session settings and the shared work folder.

Jobs that persist state (model stores, upsert tables, stream checkpoints, cut lineage) write
under the folder the cluster names in `spark.checkpoint.dir`. Only a local session without that
setting gets a fresh private folder of its own.
"""

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "tickforge", master: str = None, conf: dict = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for persisted work, taken from the session's checkpoint setting."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        base = configured
    elif current:
        base = os.path.dirname(current.rstrip("/"))
    elif sc.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="tickforge-")
        sc.setCheckpointDir(base)
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path under the work folder for one run's output."""
    return "/".join([work_dir(spark), "tickforge", *parts, uuid.uuid4().hex])


def stable_path(spark: SparkSession, *parts: str) -> str:
    """A fixed path under the work folder, for stores that later runs read and replace."""
    return "/".join([work_dir(spark), "tickforge", *parts])
