"""Session settings and shared scratch locations.

The settings here are the ones every job relies on: UTC session time, adaptive
query execution (runtime coalescing of small shuffles, skew-join splitting and
broadcast conversion by measured size), and an explicit, bounded broadcast
threshold so that only relations Spark has measured as small are broadcast.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

# Relations up to this many bytes (as measured by the planner, or at run time
# by AQE) are broadcast; anything larger takes a shuffle join instead.
BROADCAST_BYTES = 32 * 1024 * 1024

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(BROADCAST_BYTES),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(BROADCAST_BYTES),
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    # Checkpoints of finished loop iterations go when nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "reglens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_settings(spark)
    return spark


def apply_runtime_settings(spark: SparkSession) -> None:
    """Apply the SQL settings that can change on a running session."""
    for key, value in SESSION_DEFAULTS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be set (a machine-local folder would not survive the
    loss of an executor).  Only a local-mode session without the setting gets
    a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reglens-ckpt-"))
    return sc.getCheckpointDir()


#: Paths handed out by ``scratch_path``.
_scratch: set[str] = set()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint root for one run's tables.

    The application removes the folder when it ends, so results that read from
    it stay readable for as long as the session lives.
    """
    root = checkpoint_root(spark).rstrip("/")
    own = f"{root}/reglens/{uuid.uuid4().hex[:12]}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(own)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(folder)
    fs.deleteOnExit(folder)
    _scratch.add(f"{own}/{name}")
    return f"{own}/{name}"


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Remove a table written to a ``scratch_path`` of this session before it ends."""
    if path not in _scratch:
        raise ValueError(f"{path} is no scratch path of this session")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _scratch.discard(path)


def persist(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return the written copy;
    later plans start from the checkpoint files."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def persist_observed(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and return it with aggregate ``metrics`` computed in
    the same job (an observation on the written rows)."""
    obs = Observation(f"reglens-{uuid.uuid4().hex[:12]}")
    written = persist(df.observe(obs, *[expr.alias(name) for name, expr in metrics.items()]))
    return written, obs.get


def write_observed(df: DataFrame, path: str, **metrics: Column) -> dict:
    """Write ``df`` to ``path`` as Parquet and return aggregate ``metrics`` computed in the same job."""
    obs = Observation(f"reglens-{uuid.uuid4().hex[:12]}")
    df.observe(obs, *[expr.alias(name) for name, expr in metrics.items()]).write.parquet(path)
    return obs.get


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Meanwhile each query's shuffle files go when it ends, so that those of a long loop don't pile up."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def collect_concurrently(frames: list, max_parallel: int = 8) -> list[list]:
    """Collect several small, independent results, submitting their Spark jobs
    from concurrent threads so that many tiny stages overlap instead of
    running one after another.  Each frame must be an aggregate whose result
    is a handful of rows."""
    from concurrent.futures import ThreadPoolExecutor

    if not frames:
        return []
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(frames)))) as pool:
        return list(pool.map(lambda df: df.collect(), frames))


__all__ = [
    "BROADCAST_BYTES", "build_session", "apply_runtime_settings",
    "checkpoint_root", "scratch_path", "remove_scratch", "persist", "persist_observed",
    "write_observed", "dropping_shuffles", "collect_concurrently",
]
