"""Web captures as WARC archives, and one globally ordered index over all archive files.

Writing: equal payloads are stored once, and later captures refer to the first
one. Spark's text writer puts each record out as one row, so archives go to any
file system that Spark reaches. Captures are sorted by URL key and time within
each file, which makes every file a sorted run.

Indexing: the entries of all runs are dealt into key ranges. The task of a range
merges the runs' slices with a loser tree, and the ranges follow one another in order.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.session import write_parallelism

SHARED_BYTES = 100
RECORDS_PER_FILE = 20_000
ENTRY = ("url_key string, captured_at string, id long, url string, record_type string, refers_to long, "
         "payload_bytes long, payload_digest string")


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels from the last to the first, then port, path and query.

    Scheme, letter case, a leading www. and the fragment do not matter. A null URL has an empty key.
    """
    plain = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://(www\.)?|#.*$", "")
    host = F.regexp_extract(plain, r"^[^/?:]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"),
                    plain.substr(F.length(host) + 1, F.length(plain)))


def write_archives(captures: DataFrame, path: str, shared_bytes: int = SHARED_BYTES) -> None:
    """Write (id, url, captured_at, payload) as gzip-compressed WARC files below ``path``.

    Of the captures with one payload of at least ``shared_bytes`` bytes, the one
    with the smallest id is a response and the others are revisits that refer to it.
    A null payload counts as empty. Rows without id are always responses. A row
    that repeats an id is written again, as a response if the first one is.
    """
    payload = F.coalesce("payload", F.lit(""))
    rows = captures.select("id", "url", "captured_at", payload.alias("payload"), F.sha2(payload, 256).alias("digest"),
                           F.octet_length(payload).alias("size"))
    shared = (rows.where((F.col("size") >= shared_bytes) & F.col("id").isNotNull())
              .groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1"))
    rows = rows.join(shared.select("digest", "first_id"), "digest", "left")
    revisit = F.coalesce(F.col("first_id") != F.col("id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
                    F.col("size"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    uri = F.regexp_replace("url", r"[\r\n]+", "")
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: <urn:capture:"), F.col("id"), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:capture:"), F.col("first_id"), F.lit(">"))),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    # The writer adds the last line feed of the record.
    (rows.select(url_key(F.col("url")).alias("key"), "captured_at", "id",
                 F.concat(head, F.lit("\r\n\r\n"), block, F.lit("\r\n\r")).alias("record"))
     .sortWithinPartitions("key", "captured_at", "id").select("record")
     .write.option("lineSep", "\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, names in lower case, and block of each WARC record of a stream."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, archive.read(int(fields["content-length"]))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives below ``path``: run, position, id, url, captured_at,
    record_type, refers_to, payload_bytes, payload_digest and payload (null for revisits).

    The digest of a response is computed from the payload read, that of a revisit is the one it states.
    """

    def number(uri: str | None) -> int | None:
        return int(uri.strip("<>").rpartition(":")[2]) if uri else None

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run, content in zip(batch["path"], batch["content"], strict=True):
                rows = []
                for position, (f, block) in enumerate(parse_records(gzip.open(io.BytesIO(content)))):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    revisit = f["warc-type"] == "revisit"
                    size = int(http.rpartition(b"Content-Length:")[2]) if revisit else len(payload)
                    digest = f["warc-payload-digest"].rpartition(":")[2] if revisit else hashlib.sha256(payload).hexdigest()
                    rows.append((run, position, number(f.get("warc-record-id")), f.get("warc-target-uri"),
                                 f.get("warc-date"), f["warc-type"], number(f.get("warc-refers-to")), size, digest,
                                 None if revisit else payload.decode("utf-8", "replace")))
                    if len(rows) == 1000:
                        yield frame(rows)
                        rows = []
                yield frame(rows)

    columns = ["run", "position", "id", "url", "captured_at", "record_type", "refers_to", "payload_bytes",
               "payload_digest", "payload"]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=columns).astype({"id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    return files.mapInPandas(parse, "run string, position long, id long, url string, captured_at string, "
                             "record_type string, refers_to long, payload_bytes long, payload_digest string, payload string")


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge lists of (order, entry), each sorted by order, with a loser tree; ties keep the order of the lists.

    Each inner node keeps the loser of its match and the winner moves up, so the next
    smallest entry costs one match per level: against the losers on its run's path.
    """
    count = len(runs)
    streams = [iter(run) for run in runs]
    heads = [next(s, None) for s in streams]

    def beats(a: int, b: int) -> bool:
        return heads[b] is None or heads[a] is not None and (heads[a][0], a) <= (heads[b][0], b)

    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if count else 0
    while count and heads[best] is not None:
        yield heads[best]
        heads[best] = next(streams[best], None)
        node = (best + count) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def merged_index(records: DataFrame) -> DataFrame:
    """The entries of all archives in order of URL key, time and id.

    Columns: the entry without payload, then part and row, which give its place in
    the whole order. Ranges are cut on the full key, so the captures of one busy
    address spread over several of them.
    """
    names = [c.split()[0] for c in ENTRY.split(", ")]

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for run, *entry in batch[["run", *names]].itertuples(index=False, name=None):
                # Nulls go first: a flag before each value that may be missing keeps entries comparable.
                entry = [None if v is pd.NA or v != v else v for v in entry]
                order = (entry[0], entry[1] or "", entry[2] is not None, entry[2] or 0)
                runs.setdefault(run, []).append((order, entry))
        rows, part = [], TaskContext.get().partitionId()
        for row, (_, entry) in enumerate(merge_runs(list(runs.values()))):
            rows.append((*entry, part, row))
            if len(rows) == 10_000:
                yield pd.DataFrame(rows, columns=[*names, "part", "row"]).astype({"id": "Int64", "refers_to": "Int64"})
                rows = []
        yield pd.DataFrame(rows, columns=[*names, "part", "row"]).astype({"id": "Int64", "refers_to": "Int64"})

    entries = records.withColumn("url_key", url_key(F.col("url"))).select("run", "position", *names)
    return (entries.repartitionByRange(write_parallelism(records.sparkSession), "url_key", "captured_at", "id")
            .sortWithinPartitions("run", "position").mapInPandas(merge, f"{ENTRY}, part int, row long"))
