"""Session helpers: a tuned local session and the shared output location."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "cadenza", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution stays on so that joins switch to broadcast at run
    time when a side turns out small, skewed partitions are split and
    small shuffle partitions are coalesced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate and result tables.

    It is the folder named by ``spark.checkpoint.dir``. When the session
    names none, the SQL warehouse folder is used instead, which every
    deployment configures to shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        check_shared(spark.sparkContext.master, root)
    return root.rstrip("/")


def check_shared(master: str, root: str) -> None:
    """Refuse a folder on one machine's disk where several machines must read it."""
    on_disk = root.startswith(("/", "file:")) or ":" not in root
    if on_disk and not master.startswith("local"):
        raise ValueError(f"{root} is a local folder that other machines cannot read; "
                         "set spark.checkpoint.dir to shared storage")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable; keep a directory already set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark)
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh folder for one run of a job, so no run overwrites a path it reads."""
    base = out_dir.rstrip("/") if out_dir else f"{shared_root(spark)}/cadenza-runs"
    return f"{base}/{job}-{uuid.uuid4().hex[:12]}"
