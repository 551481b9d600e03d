"""Readers for the feed's delimited files: metadata snapshots and lane health reports.

Dates live in the file names (``d04_text_meta_YYYY_MM_DD.txt``,
``YYYY_MM_DD_health_detail.txt``) and become columns. All files are read in
one scan, by position; each row then finds its values by name through the
header of its own file, so files may differ in columns and their order. Known
columns get their types; unknown header columns stay text. Types are declared, never inferred.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.numbers import plain_integer, plain_number

# Header names used by the feed, mapped to our column names and types.
META_COLUMNS = {
    "ID": ("station_id", "bigint"), "Fwy": ("fwy", "int"), "Dir": ("dir", "string"),
    "District": ("district", "int"), "County": ("county", "int"), "City": ("city", "int"),
    "State_PM": ("state_pm", "string"), "Abs_PM": ("abs_pm", "double"), "Latitude": ("latitude", "double"),
    "Longitude": ("longitude", "double"), "Length": ("length", "double"), "Type": ("lane_type", "string"),
    "Lanes": ("lanes", "int"), "Name": ("name", "string"),
}
HEALTH_COLUMNS = {"VDS": ("station_id", "bigint"), "Status": ("status", "int"), "Lane": ("lane", "int"),
                  "District": ("district", "int"), "Fwy": ("fwy", "int"), "Dir": ("dir", "string"),
                  "Type": ("lane_type", "string"), "Detector": ("detector_id", "bigint")}


def _typed(text: Column, typ: str) -> Column:
    if typ in ("bigint", "int"):
        return plain_integer(F.trim(text), typ)
    return plain_number(F.trim(text)) if typ == "double" else text


def _headers(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """``file`` and ``names``, the columns in the first line of every file.

    Only lines from the split that starts a file can be its header; within
    that split, lines keep their read order in ``monotonically_increasing_id``,
    so the smallest id per file is its first line even when a large file is
    split across tasks.
    """
    lines = (spark.read.text(path)
             .where(F.col("_metadata.file_block_start") == 0)
             .select("value", F.col("_metadata.file_path").alias("file"),
                     F.monotonically_increasing_id().alias("_pos")))
    headers = lines.groupBy("file").agg(F.min_by("value", "_pos").alias("header"))
    return headers.select("file", F.split("header", f"\\Q{sep}\\E").alias("names"))


def _read_named(spark: SparkSession, path: str, sep: str, known: dict, multiline: bool) -> DataFrame:
    """Rows of delimited files with headers, each column found by name in the row's own file, and ``_file``.

    Of the files, only the distinct column names reach the driver. Empty fields are NULL and quoted empty ones are
    empty text. ``multiline`` lets quoted text hold line breaks; such files are read by one task each.
    """
    headers = _headers(spark, path, sep)
    names = [r[0] for r in headers.select(F.explode("names")).distinct().collect()]
    width = headers.agg(F.max(F.size("names"))).first()[0] or 0
    fields = [f"_c{i}" for i in range(width)]
    # A field equal to the null value is NULL; only missing ones are, as long as no text is this sign alone.
    raw = (spark.read.schema(", ".join(f"{c} string" for c in fields)).option("header", True).option("sep", sep)
           .option("nullValue", "\0").option("escape", '"').option("multiLine", multiline).csv(path).withColumn("_file", F.col("_metadata.file_path")))
    rows = raw.join(headers.withColumnRenamed("file", "_file"), "_file")

    def value(name: str) -> Column:
        return F.get(F.array(*fields), F.array_position("names", name).cast("int") - 1)

    columns = [name for name in known if name in names] + sorted(set(names) - set(known))
    typed = [known.get(name, (name.lower(), "string")) for name in columns]
    return rows.select(*[_typed(value(name), typ).alias(own) for name, (own, typ) in zip(columns, typed, strict=True)], "_file")


def read_station_meta(spark: SparkSession, path: str, prefix: str = "d04_text_meta_", sep: str = "\t",
                      start: dt.date | str | None = None, end: dt.date | str | None = None,
                      multiline: bool = False) -> DataFrame:
    """Stack metadata snapshots with ``snapshot_date`` from the file name; each given bound applies alone.

    A snapshot is a file, or a folder of files, named ``prefix`` and its date.
    """
    df = _read_named(spark, f"{path}/{prefix}*", sep, META_COLUMNS, multiline)
    date = F.regexp_extract("_file", rf"\Q{prefix}\E(\d{{4}}_\d{{2}}_\d{{2}})", 1)
    df = df.withColumn("snapshot_date", F.try_to_date(date, "yyyy_MM_dd")).drop("_file")
    if start is not None:
        df = df.where(F.col("snapshot_date") >= F.lit(str(start)).cast("date"))
    if end is not None:
        df = df.where(F.col("snapshot_date") <= F.lit(str(end)).cast("date"))
    return df


def write_stacked(table: DataFrame, path: str, sep: str = "\t") -> None:
    """``table`` as delimited text with a header, every value as it is: quotes doubled, white space kept."""
    (table.write.mode("overwrite").option("header", True).option("sep", sep).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_health(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Stack daily lane health reports with ``report_date`` from the date before ``_health`` in the name."""
    df = _read_named(spark, f"{path}/*_health*", sep, HEALTH_COLUMNS, multiline=False)
    m = r"(\d{4})_(\d{1,2})_(\d{1,2})_health"
    date = F.try_make_timestamp_ntz(F.regexp_extract("_file", m, 1).cast("int"),
                                    F.regexp_extract("_file", m, 2).cast("int"),
                                    F.regexp_extract("_file", m, 3).cast("int"), F.lit(0), F.lit(0), F.lit(0))
    return df.withColumn("report_date", F.to_date(date)).drop("_file")
