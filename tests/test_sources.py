"""Raw-line parsing, feed file readers and link extraction, on rows and files made up for the test."""

from __future__ import annotations

import datetime as dt
import gzip
import os
from html.parser import HTMLParser

from pyspark.sql import functions as F

from roadflow.sources import files
from roadflow.sources.html_links import extract_links
from tests.conftest import data_root

FIVE = "d04_text_station_5min_2024_03_18.txt.gz"
GOOD = "03/18/2024 09:45:00,501900,4,880,N,ML,0.640,48,100,193,0.0296,59.6"
LANES = GOOD + ",10,0.1,60,1,1,12,0.2,58,1,1"


def test_metadata_snapshots_align_by_name(spark, scratch):
    with open(os.path.join(scratch, "d04_text_meta_2024_02_26.txt"), "w") as f:
        f.write("ID\tFwy\tLatitude\tLongitude\n400001.0\t101\t37.5\t-122.1\n")
    with open(os.path.join(scratch, "d04_text_meta_2024_03_11.txt"), "w") as f:
        f.write("Longitude\tID\tLatitude\tFwy\tExtra\n-122.2\t400002\t37.6\t880\tx\n")
    meta = files.read_station_meta(spark, scratch).orderBy("station_id").collect()
    assert [(r.station_id, r.fwy, r.latitude, r.longitude, r.snapshot_date) for r in meta] == [
        (400001, 101, 37.5, -122.1, dt.date(2024, 2, 26)), (400002, 880, 37.6, -122.2, dt.date(2024, 3, 11))]
    only_late = files.read_station_meta(spark, scratch, start="2024-03-01")
    assert only_late.count() == 1


def test_metadata_header_found_when_a_file_splits_across_tasks(spark, scratch):
    body = "".join(f"{400000 + i}\t101\t37.5\t-122.1\n" for i in range(3000))
    with open(os.path.join(scratch, "d04_text_meta_2024_02_26.txt"), "w") as f:
        f.write("ID\tFwy\tLatitude\tLongitude\n" + body)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        meta = files.read_station_meta(spark, scratch)
        assert meta.rdd.getNumPartitions() > 1
        assert meta.count() == 3000
        assert meta.where(F.col("station_id").isNull() | F.col("latitude").isNull()).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_health_reports_date_from_name(spark, scratch):
    with open(os.path.join(scratch, "2024_3_5_health_detail.txt"), "w") as f:
        f.write("District\tFwy\tVDS\tStatus\n4\t101\t400001\t0\n4\t101\t400001\t3\n")
    rows = files.read_health(spark, scratch).collect()
    assert {r.report_date for r in rows} == {dt.date(2024, 3, 5)} and sorted(r.status for r in rows) == [0, 3]


class _Anchors(HTMLParser):
    """Reference link collector built on the standard-library HTML parser."""

    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.hrefs, self.in_script = [], False

    def handle_starttag(self, tag, attrs):
        if tag == "script":
            self.in_script = True
        elif tag == "a" and not self.in_script:
            for k, v in attrs:
                if k == "href":
                    self.hrefs.append((v or "").replace("&amp;", "&"))
                    break

    def handle_endtag(self, tag):
        if tag == "script":
            self.in_script = False


def _reference_links(pages, key="download"):
    out = []
    for page_id, html in pages:
        p = _Anchors()
        p.feed(html)
        p.close()
        out += [(page_id, h) for h in p.hrefs if key in h]
    return out


def test_links_on_made_up_page(spark):
    html = ("<html><!-- <a href='/download/old'> --><script>var s='<a href=\"/download/js\">';</script>"
            "<A HREF=/download/a.gz>a</A><a class='x'\n href='/x/download?b=1&amp;c=2'>b</a>"
            "<a href=\"/view/c\">c</a><a href=\"/download/a.gz\">again</a><a name=top>t</a>"
            "<a data-href='/download/no' href=\"/Download/upper\">u</a></html>")
    pages = [(7, html)]
    df = spark.createDataFrame(pages, "page_id long, html string")
    got = [(r.page_id, r.position, r.href) for r in extract_links(df).orderBy("position").collect()]
    assert got == [(7, 1, "/download/a.gz"), (7, 2, "/x/download?b=1&c=2"), (7, 3, "/download/a.gz")]
    assert [(p, h) for p, _, h in got] == _reference_links(pages)


def test_links_match_reference_parser_on_listing_pages(spark):
    for sub in ("odd", "sf0.01"):
        pages_df = spark.read.parquet(os.path.join(data_root(), sub, "listing_pages.parquet"))
        pages = [(r.page_id, r.html) for r in pages_df.orderBy("page_id").collect()]
        got = [(r.page_id, r.href) for r in extract_links(pages_df).orderBy("page_id", "position").collect()]
        assert got == _reference_links(pages)
        positions = extract_links(pages_df).groupBy("page_id").agg(F.min("position"), F.max("position"),
                                                                   F.count("*")).collect()
        assert all(r[1] == 1 and r[2] == r[3] for r in positions)


def test_metadata_columns_are_found_by_name_and_text_stays_as_it_is(spark, scratch):
    names = [' "quoted"\ttab ', "two\nlines\r\n", "", None, "back\\slash,\"", "ÉÜ"]
    first = spark.createDataFrame([(i, n, 1) for i, n in enumerate(names)], "ID long, Name string, Lanes int")
    later = spark.createDataFrame([("x", 2, "n", 9007199254740993)], "Extra string, Lanes int, Name string, ID long")
    files.write_stacked(first, os.path.join(scratch, "d04_text_meta_2024_02_26.txt"))
    files.write_stacked(later, os.path.join(scratch, "d04_text_meta_2024_03_11.txt"))
    got = files.read_station_meta(spark, scratch, multiline=True).orderBy("snapshot_date", "station_id")
    assert [tuple(r) for r in got.select("station_id", "name", "lanes", "extra").collect()] == [
        *[(i, n, 1, None) for i, n in enumerate(names)], (9007199254740993, "n", 2, "x")]
