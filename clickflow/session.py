"""Session settings and shared folders used by the jobs.

All times in the tables are UTC, so jobs pin the session time zone to UTC before they
build plans. Jobs that write tables or stream state keep them under one shared folder:
the cluster's ``spark.checkpoint.dir`` (or ``clickflow.work.dir`` when set). Only a
local session without either setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_KEY = "clickflow.work.dir"


def build_session(app_name: str = "clickflow", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings these jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; every time in these tables is UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs, checkpoints and stream state.

    Reads ``clickflow.work.dir``, then the cluster's ``spark.checkpoint.dir`` and the
    context's checkpoint folder. Only a local session with none of them set gets a new
    folder, which then also becomes its checkpoint folder.
    """
    configured = spark.conf.get(WORK_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    cp = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if cp:
        return cp.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir (or clickflow.work.dir) to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="clickflow-")
    sc.setCheckpointDir(folder)
    spark.conf.set(WORK_DIR_KEY, folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder: the context's, else one under the shared folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = f"{shared_dir(spark)}/checkpoints"
    sc.setCheckpointDir(folder)
    return folder
