"""Where jobs keep checkpoints and the tables they write.

Everything a job writes goes below one folder that all machines share: the one
``spark.checkpoint.dir`` names, else the one registered with
``SparkContext.setCheckpointDir``. Only a single-machine session may go without
either; it then gets a folder below the SQL warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_SUBDIR = "panelcast"


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext if needed."""
    sc = spark.sparkContext
    base = (
        sc.getConf().get("spark.checkpoint.dir", None)
        or spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    )
    if not base:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return f"{shared_dir(spark)}/{_SUBDIR}/{job}/{uuid.uuid4().hex}"
