"""Session defaults and the shared scratch folder.

Jobs that cut lineage or publish a warehouse write under the folder that
the cluster names in ``spark.checkpoint.dir``. The library reads that
setting from the session. Only a single-machine (``local``) session with no
setting gets a temporary folder of its own; on a cluster a missing setting
is an error, because a machine-local folder is not reachable by executors.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

CHECKPOINT_KEY = "spark.checkpoint.dir"
WAREHOUSE_KEY = "spark.haulage.warehouse.dir"


def build_session(master: str = "local[*]", partitions: int | None = None, app: str = "haulage",
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the plans are written for.

    Adaptive execution stays on so that Spark can coalesce small shuffle
    partitions, switch a join to broadcast once a side proves small, and
    split skewed join partitions (one client holds a tenth of all shipments).
    ``partitions`` is the number of shuffle partitions; without it Spark's own
    setting holds, which a cluster sets to suit its size.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(partitions))
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the session's checkpoint folder, setting ``fallback`` only when none is set."""
    current = checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not fallback:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach")
        # A single-machine session: its own temporary folder is reachable by every task.
        fallback = tempfile.mkdtemp(prefix="haulage-checkpoint-")
    spark.conf.set(CHECKPOINT_KEY, fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of one job."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def warehouse_root(spark: SparkSession) -> str:
    """Where published warehouse snapshots live: the configured folder, else one under the checkpoint folder."""
    value = spark.conf.get(WAREHOUSE_KEY, None)
    if value:
        return value
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/warehouse"


def at_once(spark: SparkSession, jobs: Iterable[Callable[[], Result]], most: int = 8) -> list[Result]:
    """Run independent Spark jobs side by side, ``most`` at a time, and return their results in order.

    Small jobs then don't queue behind each other, and the last tasks of a large one don't leave the cluster idle.
    If a job fails, the others still end before its error is raised.
    """
    # The threads take over the session's tags and the caller's job settings, such as its scheduler pool.
    inheriting = inheritable_thread_target(spark)
    with ThreadPoolExecutor(most) as pool:
        running = [pool.submit(inheriting(job)) for job in jobs]
    return [job.result() for job in running]
