"""Session helpers: building a session and finding a shared working folder.

Jobs write their stored tables under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage that every executor and
the driver can reach.  The setting is read from the session, never assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app: str = "pitwall", master: str | None = None, shuffle_partitions: int | None = None,
                  **conf: str) -> SparkSession:
    """A session with adaptive execution on and timestamps pinned to UTC."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage reachable by all executors"
        )
    return base.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, uniquely named folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_dir(spark)}/pitwall/{job}/{uuid.uuid4().hex}"
