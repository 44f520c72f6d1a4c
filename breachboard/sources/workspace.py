"""Where jobs put durable outputs and lineage cuts.

On a cluster every executor must see the same folder, so the base is the
shared folder named by ``spark.checkpoint.dir``. Only a local session with no
such setting gets a private temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up locally when unset."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if base:
        return base.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        base = tempfile.mkdtemp(prefix="breachboard-")
    sc.setCheckpointDir(base)
    return (sc.getCheckpointDir() or base).rstrip("/")


def lasting_root(spark: SparkSession) -> str:
    """The shared folder that later applications find again: Spark gives each
    application a checkpoint folder of its own inside it."""
    return shared_root(spark).rsplit("/", 1)[0]


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared root for one output."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"
