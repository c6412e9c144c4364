"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# Settings a reporting session wants regardless of cluster size: adaptive
# execution re-plans joins and partition counts from runtime statistics,
# and UTC keeps timestamp arithmetic free of daylight-saving gaps.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Per-line streaming state grows with the number of lines; RocksDB keeps
    # it on local disk instead of the executor heap.
    STATE_STORE:
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "orderdeck", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with orderdeck's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on local disk, unless the session names a store itself.

    Spark's own choice holds all state in memory, and copies it in every micro-batch.
    """
    if spark.conf.get(STATE_STORE, None) is not None:
        yield
        return
    spark.conf.set(STATE_STORE, SESSION_DEFAULTS[STATE_STORE])
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Intermediate tables and checkpoints go there so that they outlive any
    single executor. The setting must come from the cluster; orderdeck never
    falls back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before building tables")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_location(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the shared root for one run's output."""
    return "/".join([shared_root(spark), "orderdeck", *parts, uuid.uuid4().hex])
