"""Idempotent micro-batch sinks: appended batches, and a result table updated per bucket."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadflow.sources.store import read_if_written, written


def batch_folder_writer(root: str, partition_by: Sequence[str] = ()):
    """A ``foreachBatch`` function that writes batch ``n`` to ``root/batch=n`` (overwrite)."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(os.path.join(root, f"batch={batch_id}"))
    return write


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All rows written by :func:`batch_folder_writer`; none if no batch had any."""
    return read_if_written(spark, root, schema)


class BucketTable:
    """A table of results by bucket, in which a micro-batch replaces only the days that it touches.

    ``day`` gives the date a row of ``schema`` belongs to, and ``merge`` joins rows of the
    same keys. Batch ``n`` merges its rows with the touched days as batches before it left
    them, writes these days to ``data/batch=n``, and then lists them in ``_log``. Readers take each day from the last
    batch that lists it, at any time, also while a batch is written. A repeated batch
    starts from the same earlier days and overwrites its own folders, so it counts once.
    """

    LOG_SCHEMA = "day date, batch long"

    def __init__(self, spark: SparkSession, root: str, schema: StructType, day: Column, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.root, self.day, self.merge = spark, root, day, merge
        self.schema = schema

    def _current(self, before: int | None = None) -> dict:
        """The batch that holds each day; days are metadata, one row each."""
        log = read_if_written(self.spark, os.path.join(self.root, "_log"), self.LOG_SCHEMA)
        log = log if before is None else log.where(F.col("batch") < before)
        return {r["day"]: r["batch"] for r in log.groupBy("day").agg(F.max("batch").alias("batch")).collect()}

    def _read_days(self, held: dict) -> DataFrame:
        paths = [os.path.join(self.root, "data", f"batch={batch}", f"_day={day or '__HIVE_DEFAULT_PARTITION__'}")
                 for day, batch in held.items()]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def update(self, rows: DataFrame, batch: int) -> None:
        new = written(rows.select(self.schema.names), os.path.join(self.root, "_arrived", f"batch={batch}"))
        touched = [r[0] for r in new.select(self.day).distinct().collect()]
        held = self._current(before=batch)
        old = self._read_days({day: held[day] for day in touched if day in held})
        merged = self.merge(old.unionByName(new)).withColumn("_day", self.day)
        merged.write.mode("overwrite").partitionBy("_day").parquet(os.path.join(self.root, "data", f"batch={batch}"))
        log = self.spark.createDataFrame([(day, batch) for day in touched], self.LOG_SCHEMA)
        log.coalesce(1).write.mode("overwrite").parquet(os.path.join(self.root, "_log", f"at={batch}"))

    def read(self) -> DataFrame:
        return self._read_days(self._current())


def run_available(query_writer, checkpoint: str, sink, output_mode: str = "append") -> None:
    """Process everything available now, then stop (resumes from ``checkpoint`` on the next call)."""
    q = (query_writer.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(sink).trigger(availableNow=True).start())
    q.awaitTermination()
