"""Session helpers: where jobs put the tables they write.

Jobs that write intermediate or result tables place them under the shared
folder named by ``spark.checkpoint.dir``, which a cluster points at storage
every executor can reach (HDFS, an object store).  A machine-local folder is
only chosen for a local master, where it is the same machine anyway.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-written tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    master is local, a fresh temporary folder is configured; on a cluster an
    unset value is an error, since a local folder would not be shared.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="strata-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_CONF, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared root; return it."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def workspace(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root for one job run."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{shared_root(spark)}/strata/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def local_session(app: str = "strata", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (AQE on, UTC, no UI,
    fair scheduling so concurrently submitted jobs share the cores)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.scheduler.mode", "FAIR")
        .getOrCreate()
    )
