"""Session settings and the shared folder that jobs write to.

Jobs publish results and streaming checkpoints under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), or under ``stationstats.output.dir``
when that is set.  Only a local session without either setting gets a fresh
folder of its own, so nothing on a cluster lands on one machine's disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "stationstats.output.dir"
# Files that a task writing by year holds open at once.
OPEN_YEARS = 64

# Settings the jobs are written for: ANSI semantics (the rules use try_*), UTC for
# the few timestamp conversions, AQE for runtime coalescing and skew splitting.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str | None = None, app_name: str = "stationstats",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


@contextmanager
def with_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Hold these session settings inside this block; the earlier ones return after."""
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


@contextmanager
def typed_writes(spark: SparkSession) -> Iterator[None]:
    """Run writes of typed records by year inside this block; the earlier settings return after.

    HotSpot never compiles a method above 8000 bytes of bytecode, and a select of many
    parsed columns exceeds that when fused into one.  With this limit, Spark generates
    one smaller method per group of columns instead.  A task keeps one file open per
    year, so its rows need no sorting by year; only rows of years beyond that number do.
    """
    with with_settings(spark, {"spark.sql.codegen.hugeMethodLimit": "8000",
                               "spark.sql.maxConcurrentOutputFileWriters": str(OPEN_YEARS)}):
        yield


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    A local session without one gets a new folder under the system temporary
    directory; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured and not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    root = sc.getCheckpointDir() or configured
    if root:
        return root
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="stationstats-checkpoint-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def output_root(spark: SparkSession) -> str:
    """Where jobs publish result tables."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured
    return os.path.join(checkpoint_root(spark), "results")


def fresh_path(root: str, name: str) -> str:
    """A new, unused folder path for one run of one output."""
    return f"{root.rstrip('/')}/{name}/run-{uuid.uuid4().hex}"
