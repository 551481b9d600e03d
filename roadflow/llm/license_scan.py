"""Licences of files by their notices and by the directories they lie in, in DataFrame functions alone.

The header of a file, each of its lines and paragraphs that speak of rights, and a licence file as a
whole are compared with licence texts and notices by the cosine of their TF-IDF vectors. A term weighs
its number of occurrences times its rarity over all files. Terms are counted by hash bucket, so the
table of document frequencies has a fixed size whatever the corpus. A file without a notice of its own
takes the licence of the nearest directory above it that holds a licence file.
"""

from __future__ import annotations

import json
from collections import Counter
from math import log
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.components import saved
from roadflow.llm.license_texts import TEMPLATES

# Every template has one of these stems; a passage without them is no notice.
ABOUT_RIGHTS = r"(?i)licen[cs]e|copyright|rights reserved|permission|cc0"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying)([-._].*)?$"
COMMENT_LINE = r"^\s*(#|//|/?\*|--|;|%|$)"
BLANK_LINE = r"\n[^\p{L}\p{N}\n]*\n"
# Says that rights exist, not which licence holds; any other licence found in the file wins over it.
UNNAMED = "all-rights-reserved"
THRESHOLD = 0.6
NO_TERM = r"[^\p{L}\p{N}]+"
BUCKETS = 1 << 16


def terms(text: Column) -> Column:
    """The lower-case words and numbers of a text, repeats included."""
    return F.filter(F.split(F.lower(text), NO_TERM), lambda t: t != "")


def bucket(term: Column) -> Column:
    return (F.crc32(term.cast("binary")) % BUCKETS).cast("int")


def template_counts() -> list[tuple[str, Counter]]:
    """(licence, occurrences by bucket) of each template, with terms split as in files."""
    def split(notice: str) -> list[str]:
        return "".join(c if c.isalnum() else " " for c in notice.lower()).split()

    return [(name, Counter(crc32(t.encode()) % BUCKETS for t in split(notice)))
            for name, notices in TEMPLATES.items() for notice in notices]


def term_rarity(files: DataFrame, text_col: str = "text") -> list[float]:
    """Smoothed inverse document frequency of each bucket over all files."""
    total = files.count()
    # Empty terms are dropped after the explode, where the test is compiled.
    found = files.select(F.explode(F.array_distinct(F.split(F.lower(text_col), NO_TERM))).alias("term")).where("term != ''")
    counts = dict(found.groupBy(bucket(F.col("term")).alias("bucket")).count().collect())
    return [round(log((1 + total) / (1 + min(counts.get(b, 0), total))) + 1, 4) for b in range(BUCKETS)]


def _constant(value: object, kind: str) -> Column:
    """A table of constants as one literal, which the optimizer parses once."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), kind)


def best_template(passage: Column, rarity: list[float], threshold: float = THRESHOLD) -> Column:
    """(named, similarity, license) of the template nearest to a passage; ties go to the last name."""
    templates = template_counts()
    known = sorted({b for _, counts in templates for b in counts})
    place = {b: i for i, b in enumerate(known)}
    weights = []
    for name, counts in templates:
        length = sum((n * rarity[b]) ** 2 for b, n in counts.items()) ** 0.5
        row = [0.0] * len(known)
        for b, n in counts.items():
            row[place[b]] = round(n * rarity[b] ** 2 / length, 6)
        weights.append({"license": name, "weights": row})
    rare = _constant(rarity, "array<double>")
    places = _constant([place.get(b, -1) for b in range(BUCKETS)], "array<int>")
    table = _constant(weights, "array<struct<license: string, weights: array<double>>>")

    # In sorted order equal terms are neighbours: the k-th occurrence adds k^2 - (k-1)^2 squares of its weight.
    start = F.struct(F.lit(-1).alias("last"), F.lit(0).alias("run"), F.lit(0.0).alias("square"))

    def count(seen: Column, b: Column) -> Column:
        run = F.when(seen["last"] == b, seen["run"] + 1).otherwise(1)
        return F.struct(b.alias("last"), run.alias("run"), (seen["square"] + (2 * run - 1) * F.pow(F.get(rare, b), F.lit(2.0))).alias("square"))

    def nearest(own: Column) -> Column:
        length = F.sqrt(F.aggregate(own["all"], start, count, lambda seen: seen["square"]))
        return F.array_max(F.transform(table, lambda t: _ranked(
            F.aggregate(own["known"], F.lit(0.0), lambda total, i: total + F.get(t["weights"], i)) / length, t["license"], threshold)))

    found = F.array_sort(F.transform(terms(passage), bucket))
    # A one-element array names the terms once, so they are not split again for each template.
    own = F.transform(F.array(found), lambda all_: F.struct(
        all_.alias("all"), F.filter(F.transform(all_, lambda b: F.get(places, b)), lambda i: i >= 0).alias("known")))
    return F.get(F.transform(F.filter(own, lambda o: F.size(o["known"]) > 0), nearest), F.lit(0))


def _ranked(similarity: Column, name: Column, threshold: float) -> Column:
    similarity = F.least(F.round(similarity, 6), F.lit(1.0))
    return F.struct(((similarity >= threshold) & (name != UNNAMED)).alias("named"), similarity.alias("similarity"), name.alias("license"))


def passages(text: Column, whole: Column) -> Column:
    """What of a text may be a notice: its header, its lines and paragraphs about rights, and all of it if ``whole``."""
    lines = F.split(text, "\n")
    # Comment lines at the start; the appended line ends headers that reach to the end of the text.
    others = F.transform(F.concat(lines, F.array(F.lit("end"))), lambda line: ~line.rlike(COMMENT_LINE))
    comments = F.array_join(F.slice(lines, 1, (F.array_position(others, True) - 1).cast("int")), "\n")
    header = F.when(text.rlike(r"^\s*/\*"), F.regexp_extract(text, r"(?s)^\s*/\*.*?\*/", 0)).otherwise(comments)
    parts = F.concat(lines, F.split(text, BLANK_LINE), F.array(header))
    parts = F.filter(parts, lambda part: part.rlike(ABOUT_RIGHTS))
    return F.array_distinct(F.when(whole, F.concat(parts, F.array(text))).otherwise(parts))


def _above(directory: Column) -> Column:
    """A directory and all those above it, up to the root, which is empty."""
    parts = F.split(directory, "/")
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")))


def scan_licenses(files: DataFrame, id_col: str = "doc_id", path_col: str = "path", text_col: str = "text",
                  threshold: float = THRESHOLD) -> DataFrame:
    """id_col, path_col, license, similarity and license_dir for each row of ``files``.

    license_dir is null where the notice is the file's own, and the directory
    (empty for the root) where it is inherited. license is null where neither has one. Of
    several notices the nearest to its template counts; a licence that is named wins over
    "All rights reserved". Null and empty texts have no notice; rows without path inherit nothing.
    Repeated rows get equal results.
    """
    rarity = term_rarity(files, text_col)
    text, path = F.col(text_col), F.col(path_col)
    is_licence = F.coalesce(F.element_at(F.split(path, "/"), -1).rlike(LICENCE_FILE), F.lit(False))
    best = F.when(text.rlike(ABOUT_RIGHTS), F.array_max(F.transform(
        passages(text, is_licence), lambda passage: best_template(passage, rarity, threshold))))
    # Written once: the texts are not read again for the directories.
    own = saved(files.select(F.col(id_col).alias("id"), path.alias("path"), best.alias("best"), is_licence.alias("is_licence"),
                             F.regexp_replace(path, "/?[^/]*$", "").alias("directory")), "notices")
    own = own.withColumn("best", F.when(F.col("best.similarity") >= threshold, F.col("best")))
    held = (own.where("is_licence AND best IS NOT NULL").groupBy("directory").agg(F.max("best").alias("held"))
            .withColumnRenamed("directory", "above"))
    # Directories are fewer than files: each finds its licence once.
    inherited = (own.where("directory IS NOT NULL").select("directory").distinct()
                 .select("directory", F.explode(_above(F.col("directory"))).alias("above")).join(held, "above")
                 .groupBy("directory").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "held")).alias("nearest")))
    return own.join(inherited, "directory", "left").select(
        F.col("id").alias(id_col), F.col("path").alias(path_col), F.coalesce("best.license", "nearest.held.license").alias("license"),
        F.coalesce("best.similarity", "nearest.held.similarity").alias("similarity"),
        F.when(F.col("best").isNull(), F.col("nearest.above")).alias("license_dir"))
