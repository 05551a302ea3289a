"""Session settings and the shared folder that job outputs and checkpoints live in.

Jobs that write (sinks, checkpoints, staged tables) place their files under the
cluster's shared checkpoint folder, ``spark.checkpoint.dir``, read from the
session. Without it a cluster session is refused, and a local one uses the
session's warehouse folder, which is also where Spark itself would put tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set to one under the warehouse when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    fallback = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_keyflux_checkpoints"
    sc.setCheckpointDir(fallback)
    return fallback


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/keyflux/{job}/{uuid.uuid4().hex}"


#: Partitions that a stream's state gets at least, if the session allows as many, so that it can still use a larger cluster.
STATE_PARTITIONS = 24


@contextmanager
def state_partitions(spark: SparkSession) -> Iterator[None]:
    """Streams that start within it keep their state in two partitions per core, or as many as the session shuffles into if fewer.

    Every batch writes files for each of these partitions, however little changed in it. A stream keeps
    the number it was first started with. The session's own setting stands again afterwards.
    """
    name = "spark.sql.shuffle.partitions"
    configured = spark.conf.get(name)
    wanted = max(STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)
    spark.conf.set(name, str(min(int(configured), wanted)))
    try:
        yield
    finally:
        spark.conf.set(name, configured)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where several branches of one plan consume the same derived rows: the expensive
    part (scanning and parsing raw lines) then runs once, and a lost executor re-reads the
    checkpoint instead of recomputing the whole lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def existing(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` opens, or None if its path does not exist; any other failure is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
