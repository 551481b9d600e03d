"""Stored tables: each with its schema, versioned or grown batch by batch under a commit log.

A versioned table writes each run into a fresh ``v=<id>`` folder and then
appends one row to ``_log``. Readers follow the newest logged version, so a
run that stops half-way leaves an unlogged folder that no reader sees, and
a rerun simply writes a new version: no partial or doubled content.

A batch store grows with arriving source files. A batch brings one or more tables
(``Part``), each in a ``batch=<id>`` folder, and counts once ``_files`` lists its
source files. The id follows from their names, so a load repeated after a
stop overwrites its own folders, and files already listed are skipped.
Many small batches are merged into one the same way: its folders are written
first, and one row set in ``_merges`` then puts it in place of the others, so
readers see the batches before or after the merge and never a mixture. The folders of replaced
batches stay for readers that began before; :func:`replaced_batches` names them for removal.

Schemas are stored or handed over, never taken from the files read, so tables without rows have their columns too.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadflow.session import partitions_for, write_parallelism

LOG_SCHEMA = "version string, committed_at timestamp, schema string"
FILES_SCHEMA = "batch string, source_file string"
MERGES_SCHEMA = "batch string, replaced string"
PARTS_SCHEMA = "part string, schema string"
# A merged batch has one file for so many rows; a station with fewer lies in two files at most.
ROWS_PER_FILE = 4_000_000


def written(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it as read back, with its own schema even if it has no rows."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None,
                  sort_by: list[str] | None = None, range_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version under ``root`` and log it; returns the version id.

    ``range_by`` range-partitions the rows first (so one hot key is split over
    several tasks) and ``sort_by`` orders rows within each output file.
    """
    spark = df.sparkSession
    version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    out = df
    if range_by:
        out = out.repartitionByRange(write_parallelism(spark), *range_by)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(os.path.join(root, f"v={version}"))
    log = spark.createDataFrame([(version, dt.datetime.now(), df.schema.json())], LOG_SCHEMA)
    log.coalesce(1).write.mode("append").parquet(os.path.join(root, "_log"))
    return version


def read_if_written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The table at ``path``, without rows if nothing was written there; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _append(spark: SparkSession, rows: list[tuple], path: str, schema: str) -> None:
    """One file, and so one step: readers see all of ``rows`` or none."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def _schema(text: str) -> StructType:
    return StructType.fromJson(json.loads(text))


def latest_version(spark: SparkSession, root: str) -> str | None:
    # Versions of the same second differ in a random suffix only, so the commit time decides.
    log = read_if_written(spark, os.path.join(root, "_log"), LOG_SCHEMA)
    return log.agg(F.max_by("version", F.struct("committed_at", "version")).alias("v")).first()["v"]


def read_version(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """The newest logged version of a versioned table (or the given one)."""
    v = version or latest_version(spark, root)
    logged = read_if_written(spark, os.path.join(root, "_log"), LOG_SCHEMA).where(F.col("version") == v).first()
    if logged is None:
        raise FileNotFoundError(f"no committed version under {root}")
    schema = _schema(logged["schema"])
    return spark.read.schema(schema).parquet(os.path.join(root, f"v={v}")).select(schema.names)


@dataclass(frozen=True)
class Part:
    """One table of a batch store.

    ``build`` turns arriving rows into the table's rows, and ``merge`` joins those
    of several batches. Both get the columns to keep apart first, such as ``batch``.
    Rows are stored in ``order``, over several files; if they are ``wide``, over more of them as more rows arrive.
    """

    name: str
    order: tuple[str, ...]
    build: Callable[[DataFrame, list[str]], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    wide: bool = False


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    return read_if_written(spark, os.path.join(root, "_files"), FILES_SCHEMA)


def replaced_batches(spark: SparkSession, root: str) -> list[str]:
    """Batches that merged ones stand for; their folders may be removed once no reader uses them."""
    return sorted({r["replaced"] for r in read_if_written(spark, os.path.join(root, "_merges"), MERGES_SCHEMA).collect()})


def live_batches(spark: SparkSession, root: str) -> list[str]:
    """The batches that together hold every loaded row once."""
    merges = read_if_written(spark, os.path.join(root, "_merges"), MERGES_SCHEMA).collect()
    batches = {r["batch"] for r in loaded_files(spark, root).select("batch").distinct().collect()}
    return sorted((batches | {r["batch"] for r in merges}) - {r["replaced"] for r in merges})


def _batch_id(names: list[str]) -> str:
    return hashlib.sha1("\n".join(names).encode()).hexdigest()[:16]


def load_new_files(rows: DataFrame, root: str, parts: list[Part], per_file: bool = False) -> list[str]:
    """Add the rows of source files not loaded yet; returns the newly loaded file names.

    ``rows`` needs ``source_file``. The list of arriving files is metadata
    (one name per daily file), so it is collected to name the batch, or the batches if each
    file is to be one of its own. The first part is built from ``rows`` and the others from
    the first as written, so the arrivals are read once. The log comes last.
    """
    spark = rows.sparkSession
    known = loaded_files(spark, root).select("source_file").distinct()
    arriving = {r["source_file"]: r["n"] for r in rows.groupBy("source_file").agg(F.count("*").alias("n"))
                .join(known, "source_file", "left_anti").collect()}
    new = sorted(arriving)
    if not read_if_written(spark, os.path.join(root, "_parts"), PARTS_SCHEMA).head(1):
        _append(spark, _part_schemas(rows, parts), os.path.join(root, "_parts"), PARTS_SCHEMA)
    if not new:
        return []
    batch_of = {f: _batch_id([f] if per_file else new) for f in new}
    batches = sorted(set(batch_of.values()))
    batch = F.substring(F.sha1("source_file"), 1, 16) if per_file else F.lit(batches[0])
    source = rows.where(F.col("source_file").isin(new)).withColumn("batch", batch)
    first, *others = parts
    files = partitions_for(spark, sum(arriving.values())) if first.wide else None
    stored = _write_batches(first.build(source, ["batch"]), os.path.join(root, first.name), first, files)
    stored = stored.where(F.col("batch").isin(batches))
    for part in others:
        _write_batches(part.build(stored, ["batch"]), os.path.join(root, part.name), part)
    _append(spark, [(batch_of[f], f) for f in new], os.path.join(root, "_files"), FILES_SCHEMA)
    return new


def _part_schemas(rows: DataFrame, parts: list[Part]) -> list[tuple]:
    first = parts[0].build(rows.limit(0), [])
    return [(parts[0].name, first.schema.json()), *[(p.name, p.build(first, []).schema.json()) for p in parts[1:]]]


def _write_batches(table: DataFrame, path: str, part: Part, files: int | None = None) -> DataFrame:
    """Write rows into the folder of their ``batch``, over what an interrupted load left there."""
    order = ["batch", *part.order]
    (table.repartitionByRange(files or write_parallelism(table.sparkSession), *order).sortWithinPartitions(*order)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))
    return table.sparkSession.read.schema(table.schema).parquet(path)


def read_loaded(spark: SparkSession, root: str, part: str, batches: list[str] | None = None) -> DataFrame:
    """Rows of a part in every live batch (or the given ones); folders that no log names are ignored."""
    stored = read_if_written(spark, os.path.join(root, "_parts"), PARTS_SCHEMA).where(F.col("part") == part).first()
    if stored is None:
        raise FileNotFoundError(f"no store of {part} under {root}")
    schema = _schema(stored["schema"])
    batches = live_batches(spark, root) if batches is None else batches
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[os.path.join(root, part, f"batch={b}") for b in batches])


def merge_batches(spark: SparkSession, root: str, parts: list[Part], below: int | None = None,
                  rows_per_file: int = ROWS_PER_FILE) -> list[str]:
    """Put one batch with few files in place of all live batches, or of those with fewer than ``below`` rows.

    With ``below``, batches that are large enough are not written again, so the
    work of regular merges follows the new rows and not the whole store. Returns the replaced batches.
    """
    live = live_batches(spark, root)
    if below is not None and live:
        name = F.regexp_extract(F.col("_metadata.file_path"), r"batch=([0-9a-f]+)", 1)
        sizes = {r["b"]: r["n"] for r in read_loaded(spark, root, parts[0].name, live)
                 .groupBy(name.alias("b")).agg(F.count("*").alias("n")).collect()}
        live = [b for b in live if sizes.get(b, 0) < below]
    if len(live) < 2:
        return []
    batch = _batch_id(live)
    for part in parts:
        rows = read_loaded(spark, root, part.name, live)
        files = -(-rows.count() // rows_per_file) or 1
        _write_batches(part.merge(rows).withColumn("batch", F.lit(batch)), os.path.join(root, part.name), part, files)
    _append(spark, [(batch, b) for b in live], os.path.join(root, "_merges"), MERGES_SCHEMA)
    return live
