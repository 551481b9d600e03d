"""Session helpers: shared output folders and size-checked broadcasts."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming checkpoints below it, so an
    executor loss never loses work. When the setting is absent and Spark runs
    in local mode, a fresh temporary folder is used and recorded in the
    session; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="roadflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder under the shared root that no earlier run has used."""
    root = shared_root(spark)
    return os.path.join(root, "roadflow", f"{name}-{uuid.uuid4().hex[:12]}")


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` without its scheme if Spark finds it in the local file system, else None."""
    if path.startswith("/"):
        return path if spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS").startswith("file:") else None
    local = re.fullmatch(r"file:(?://)?(/[^/].*)", path)
    return local and local[1]


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast ``df``, a stored table, only after checking that it has at most ``max_rows`` rows.

    Counting a stored table reads little more than file footers. Beyond the
    limit the frame is returned as is and Spark plans a shuffle join (AQE may
    still broadcast it from runtime statistics).
    """
    return F.broadcast(df) if df.count() <= max_rows else df


# Station lists up to this many ids (about 40 MB as a hashed relation) are
# broadcast to the readings scan; longer lists fall back to a shuffle join.
STATION_LIST_MAX_ROWS = 2_000_000


def station_keys(ids: DataFrame) -> DataFrame:
    """Distinct ``station_id`` of ``ids``, broadcast when the list passes the size check.

    Semi- and anti-joins of the readings table against a station list then run
    map-side in the scan stage: the fact table is never shuffled for them, and
    the decision does not wait for adaptive execution to see runtime sizes.
    The list is written once, so a costly ``ids`` runs once for both the check and the join.
    """
    path = new_run_dir(ids.sparkSession, "station_keys")
    ids.select("station_id").distinct().write.parquet(path)
    return broadcast_if_small(ids.sparkSession.read.parquet(path), STATION_LIST_MAX_ROWS)


def write_parallelism(spark: SparkSession) -> int:
    """Partitions for a repartition that feeds a file write.

    The count is given explicitly, so adaptive execution keeps it instead of
    merging small shuffles into a single writer task; it follows
    ``spark.sql.shuffle.partitions``, the knob sized to the data.
    """
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


# Rows that one task groups or sorts. A group of bin counts takes some 400 bytes, so its memory stays below 200 MB.
ROWS_PER_TASK = 250_000


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Partitions for so many wide rows or groups: a task's share stays the same as tables grow."""
    return max(write_parallelism(spark), -(-rows // ROWS_PER_TASK))


def brought_together(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` with equal ``keys`` in one partition, over as many partitions as its row count asks for.

    For aggregations with almost as many groups as rows and wide results: adding up before the
    shuffle would fill each reading task with groups and save little.
    """
    return df.repartition(partitions_for(df.sparkSession, df.count()), *keys)
