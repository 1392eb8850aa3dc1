"""Session settings and the shared work folder.

Jobs that store tables, exports or streaming state write under the folder the
cluster names in ``spark.checkpoint.dir``: a folder every executor can reach,
which survives the loss of any executor.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")
# Independent jobs submitted together, so that small jobs share the cluster
# instead of running one after another.
PARALLEL_JOBS = 4

# Settings for a local session; on a cluster they come from the deployment.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.ansi.enabled": "true",
}


def local_session(master: str = "local[*]", app_name: str = "podium", **settings: str) -> SparkSession:
    """A local session with the settings the jobs are written for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**LOCAL_SETTINGS, **settings}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str | None:
    """The shared folder named in ``spark.checkpoint.dir``, or None when unset."""
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf
    return spark.sparkContext.getCheckpointDir()


def ensure_shared_dir(spark: SparkSession) -> str:
    """The shared work folder, choosing a fresh local one only for a local
    session that has none (tests and single-machine runs)."""
    current = shared_dir(spark)
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="podium-"))
    return spark.sparkContext.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    return os.path.join(ensure_shared_dir(spark), "podium", *parts)


def canonical_path(path: str) -> str:
    """A local path made absolute; a URI (``scheme://...``) as given."""
    return path if "://" in path else os.path.abspath(path)


def input_tag(data_dir: str) -> str:
    """A short stable name for an input folder, to keep outputs of different
    inputs apart in the shared folder."""
    return hashlib.sha1(canonical_path(data_dir).encode()).hexdigest()[:12]


def run_together(tasks: list[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions from a few driver threads; results in
    task order. Each task still runs distributed; only submission overlaps."""
    with ThreadPoolExecutor(max_workers=PARALLEL_JOBS) as pool:
        return list(pool.map(lambda task: task(), tasks))
