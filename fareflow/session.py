"""Session helpers: recommended settings and the shared scratch folder.

Jobs that write (the warehouse, streaming checkpoints, lineage checkpoints)
put their files under the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared by all executors. It is read from the session and never
replaced by a machine-local folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from typing import TypeVar

from pyspark.sql import SparkSession

R = TypeVar("R")

# Independent jobs submitted together; each is a full Spark job, so a handful
# of driver threads is enough to keep the cluster's slots busy.
MAX_CONCURRENT_JOBS = 8

# Settings that suit these jobs at any scale: adaptive execution re-plans
# joins and partition counts at run time and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "fareflow", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries win."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Raises when the cluster names none: a local folder would not survive the
    loss of the machine that holds it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_id() -> str:
    """A sortable, unique name for one run's output folders."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the shared checkpoint folder, unique to this call."""
    return f"{checkpoint_root(spark)}/{purpose}-{new_run_id()}"


def run_concurrently(tasks: dict[str, Callable[[], R]], max_workers: int = MAX_CONCURRENT_JOBS) -> dict[str, R]:
    """Run independent Spark actions from driver threads and return their results by name.

    Small jobs (a report aggregate, a one-file CSV write) each leave most task
    slots idle; submitted together, the scheduler runs their tasks side by
    side. The first failure is raised once every task has finished, so no
    caller goes on with a partial set.
    """
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
    return {name: f.result() for name, f in futures.items()}
