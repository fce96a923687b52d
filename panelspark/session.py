"""Session helpers: building a local session and locating shared work folders."""

from __future__ import annotations

import re
import sys
import tempfile
import uuid

from pyspark import cloudpickle

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "panelspark", memory: str = "12g"
) -> SparkSession:
    """A session for local runs and tests (driver and executors share one JVM). Clusters bring their own session."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Uses the folder the cluster configures in ``spark.checkpoint.dir``. Only a
    local-mode session without that setting gets a fresh private folder, which
    is then registered as the checkpoint folder for the rest of the session.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running panelspark jobs on a cluster")
    folder = tempfile.mkdtemp(prefix="panelspark-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def output_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the output root for one written table.

    The output root is ``panelspark.output.dir`` when set, else an ``outputs``
    folder under the checkpoint root. Every call returns a path no earlier run
    used, so writes never replace data they did not make.
    """
    root = spark.conf.get("panelspark.output.dir", None) or f"{checkpoint_root(spark)}/outputs"
    return f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}"


def ship_to_workers(module_name: str) -> None:
    """Pickles the functions of ``module_name`` by value, so Python workers run them without the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
