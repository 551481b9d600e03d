"""Odd numbers in feed files and odd markup in listing pages, with hand-written results."""

from __future__ import annotations

import os

from roadflow.sources import files
from roadflow.sources.html_links import extract_links


def _line(station="400001.0", district="4", fwy="101", length="0.5", flow="12"):
    return f"04/01/2024 08:00:00,{station},{district},{fwy},N,ML,{length},10,100,{flow},0.1,61.5"


def test_odd_numbers_in_metadata_and_health_files(spark, scratch):
    with open(os.path.join(scratch, "d04_text_meta_2024_04_08.txt"), "w") as f:
        f.write("ID\tFwy\tDistrict\tLatitude\n1\t99999999999\t193f\tNaN\n501900d\t101\t4\t37.5\n2.0\t1e30\t4\t37.5f\n")
    with open(os.path.join(scratch, "2024_04_08_health_detail.txt"), "w") as f:
        f.write("VDS\tFwy\tStatus\n1\t99999999999\t0\n501900d\t101\t3f\n")
    meta = files.read_station_meta(spark, scratch).select("station_id", "fwy", "district", "latitude")
    assert {tuple(r) for r in meta.collect()} == {(1, None, None, None), (None, 101, 4, 37.5), (2, None, 4, None)}
    health = files.read_health(spark, scratch).select("station_id", "fwy", "status")
    assert {tuple(r) for r in health.collect()} == {(1, None, 0), (None, 101, None)}


def test_links_beside_scripts_comments_and_quotes(spark):
    html = """<script>var a = "<!--";</script><a href="/download/1">x</a>
<!-- <script> --><A HREF='/download/2?a=1&amp;b=2'>x</A>
<a href=/download/o'b.gz>x</a><a title="a > b" class=x href = "/download/4">x</a>
<script src="x>y">'<a href="/download/no">'</script><a title='it"s' href=/download/5>x</a><!-- <a href="/download/no"> -->
<a href="/other">x</a><a href="/download/1">again</a>"""
    found = extract_links(spark.createDataFrame([(1, html)], "page_id long, html string")).orderBy("position").collect()
    assert [r["href"] for r in found] == ["/download/1", "/download/2?a=1&b=2", "/download/o'b.gz", "/download/4",
                                          "/download/5", "/download/1"]
