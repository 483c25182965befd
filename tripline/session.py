"""Session helpers: a local session for tests and tools, and the checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tripline") -> SparkSession:
    """A local session with the settings the jobs are written for.

    AQE re-plans joins and coalesces shuffle partitions at run time; the UI is
    off; times are UTC so that calendar days are UTC days.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (`spark.checkpoint.dir`).

    Jobs that cut lineage or keep streaming state write below it. The folder
    named by the setting wins, then one set on the context with
    `setCheckpointDir`. When a local-mode session has neither (tests, a
    laptop), one is made under the system temporary folder and set on the
    context so later calls agree. A cluster session without the setting is an
    error: a folder local to the driver machine is not visible to executors
    and is lost with it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        root = tempfile.mkdtemp(prefix="tripline-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
