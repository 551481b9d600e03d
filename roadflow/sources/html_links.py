"""Download links in listing pages, extracted with JVM-side regular expressions.

Comments and script elements are removed first. Anchor start tags are
matched with tag and attribute names in any case, values in double, single
or no quotes, and attributes across lines. The ``href`` value has ``&amp;``
decoded to ``&`` and is kept when it contains the key (case-sensitive).
Links keep their page order and repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A quote delimits a value only right after the equals sign; elsewhere it is an ordinary character.
_TAG_REST = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+>"
# One pattern for both, so whichever starts first hides the other.
_HIDDEN = rf"(?is)<!--.*?(?:-->|\z)|<script\b{_TAG_REST}.*?(?:</script\s*>|\z)"
_ANCHOR = rf"(?is)<a(?=[\s/>]){_TAG_REST}"
_ATTR = r"(?s)([^\s\"'>/=]+)(?:\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>\"'][^\s>]*))?"


def strip_comments_and_scripts(html: str = "html"):
    return F.regexp_replace(F.col(html), _HIDDEN, "")


def _href_of(tag):
    attrs = F.regexp_extract_all(F.substring(tag, 3, 1 << 30), F.lit(_ATTR), 0)
    hrefs = F.filter(attrs, lambda a: F.lower(F.regexp_extract(a, _ATTR, 1)) == "href")
    first = F.get(hrefs, 0)
    raw = F.regexp_extract(first, r"(?s)^[^=]*=\s*(.*)$", 1)
    quoted = raw.rlike(r"(?s)^([\"']).*\1$") & (F.length(raw) >= 2)
    unq = F.when(quoted, F.substring(raw, F.lit(2), F.length(raw) - 2)).otherwise(raw)
    return F.when(first.isNotNull() & first.contains("="), F.replace(unq, F.lit("&amp;"), F.lit("&")))


def extract_links(pages: DataFrame, key: str = "download") -> DataFrame:
    """``page_id, position, href`` for every kept anchor, ``position`` 1-based within the page."""
    clean = pages.select("page_id", strip_comments_and_scripts("html").alias("_html"))
    tags = F.regexp_extract_all(F.col("_html"), F.lit(_ANCHOR), 0)
    hrefs = F.filter(F.transform(tags, _href_of), lambda h: h.isNotNull() & h.contains(key))
    return (clean.select("page_id", F.posexplode(hrefs).alias("_pos", "href"))
            .select("page_id", (F.col("_pos") + 1).cast("int").alias("position"), "href"))
