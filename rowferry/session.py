"""Session settings the library relies on, and a shared work folder for its outputs."""

from __future__ import annotations

import hashlib
import tempfile
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Runtime SQL settings every job of the library needs:
# - a repeated JSON field keeps its last value instead of failing the parse;
# - adaptive execution re-plans joins and aggregations at runtime, converts
#   joins to broadcast only when the measured side is small, and splits skewed
#   partitions of sort-merge joins (hot keys of the push feed).
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Set the runtime settings the library depends on; returns the session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


_replaced: dict[str, list] = {}  # settings in temporary use: how many uses, and the value before the first
_replacing = threading.Lock()


@contextmanager
def sql_conf(spark: SparkSession, settings: dict[str, str]):
    """Temporarily apply SQL settings. The previous values return when the last of several threads that do so is done."""
    with _replacing:
        for k, v in settings.items():
            _replaced.setdefault(k, [0, spark.conf.get(k, None)])[0] += 1
            spark.conf.set(k, v)
    try:
        yield
    finally:
        with _replacing:
            for k in settings:
                _replaced[k][0] -= 1
                if _replaced[k][0]:
                    continue
                old = _replaced.pop(k)[1]
                if old is None:
                    spark.conf.unset(k)
                else:
                    spark.conf.set(k, old)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set in a local session, a fresh folder is made and
    registered as the checkpoint folder. On a cluster executors would not share
    it, so there a missing setting raises ValueError.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="rowferry-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return f"{root}/rowferry-work/{name}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession, name: str, folder: str) -> str:
    """The folder under the shared checkpoint folder where a stream over a folder of tables keeps its state.

    It is the same in every session, so a stream that is started again resumes where it stopped.
    """
    return f"{checkpoint_root(spark)}/rowferry-streams/{name}-{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"


def materialize(df, name: str):
    """Write a frame as Parquet to a fresh folder under the checkpoint folder and read it back.

    Cuts the lineage: later filters on computed columns cannot be pushed back
    into (and re-expanded through) the plan that computed them, and each input
    row is parsed once however many jobs read the result. Survives the loss of
    executors, unlike a local checkpoint.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def side_by_side(job, names: list[str]) -> dict:
    """The results of a function of each name, whose Spark jobs run at the same time, so that small ones don't wait for each other."""
    with ThreadPoolExecutor(max(1, len(names))) as pool:
        return dict(zip(names, pool.map(job, names), strict=True))
