"""Licences recognised in whole texts and headers, and cosines against a plain computation."""

from __future__ import annotations

import re
from collections import Counter
from math import isclose, log

from roadflow.llm.license_scan import scan_licenses
from roadflow.llm.license_texts import TEMPLATES

SCHEMA = "doc_id long, path string, text string"
# Holders and code are made up for the test.
HOLDER = "Copyright (c) 2019 Ada Example. All rights reserved."


def _commented(text: str, mark: str) -> str:
    words = text.split()
    return "\n".join(f"{mark} {' '.join(words[i:i + 12])}" for i in range(0, len(words), 12))


def test_whole_licence_texts_and_headers(spark):
    mit, bsd2, bsd3 = TEMPLATES["MIT"][-1], TEMPLATES["BSD-2-Clause"][-1], TEMPLATES["BSD-3-Clause"][-1]
    titled = "{}\nVersion {}\n\nCopyright (C) Free Software Foundation, Inc.\n\n" + "The precise terms and conditions follow. " * 300
    rows = [("MIT", "a/LICENSE", f"{HOLDER}\n\n{mit}"), ("BSD-2-Clause", "b/LICENSE.txt", f"{HOLDER}\n\n{bsd2}"),
            ("BSD-3-Clause", "c/COPYING", f"All rights reserved.\n\n{bsd3}"),
            ("GPL-2.0", "d/COPYING", titled.format("GNU GENERAL PUBLIC LICENSE", "2, June 1991")),
            ("GPL-3.0", "e/COPYING", titled.format("GNU GENERAL PUBLIC LICENSE", "3, 29 June 2007")),
            ("BSD-3-Clause", "f.py", f"#!/bin/sh\n# {HOLDER}\n#\n{_commented(bsd3, '#')}\n\nprint(1)\n"),
            ("MIT", "g.c", f"/*\n{HOLDER}\n\n{mit}\n*/\nint main() {{}}\n"),
            ("Apache-2.0", "h.scala", _commented(TEMPLATES["Apache-2.0"][-1], "//")),
            ("LGPL-2.1", "i.sql", _commented(TEMPLATES["LGPL-2.1"][-1], "--") + "\nSELECT 1"),
            ("BSD-3-Clause", "c/x/y.py", "print(2)"), (None, "j.py", "print(3)")]
    found = scan_licenses(spark.createDataFrame([(i, *r[1:]) for i, r in enumerate(rows)], SCHEMA)).collect()
    assert {r["path"]: r["license"] for r in found} == {path: name for name, path, _ in rows}
    assert [r["license_dir"] for r in found if r["path"] == "c/x/y.py"] == ["c"]


def test_similarity_equals_a_plain_cosine(spark):
    texts = ["Released under the MIT license, the good license", "Licensed under the the Apache License, Version 2.0 or later",
             "all rights reserved by the river", "the river bank", "", None, "Permission to copy under CC BY 4.0 is licensed"]
    def split(text):
        return Counter(re.findall(r"\w+", (text or "").lower()))

    found_in = Counter(t for text in texts for t in split(text))

    def vector(text):
        return {t: n * (log((1 + len(texts)) / (1 + found_in[t])) + 1) for t, n in split(text).items()}

    def cosine(a, b):
        return sum(w * b.get(t, 0) for t, w in a.items()) / (sum(w * w for w in a.values()) * sum(w * w for w in b.values())) ** 0.5

    rows = spark.createDataFrame([(i, f"{i}.txt", t) for i, t in enumerate(texts)], SCHEMA)
    for r in scan_licenses(rows, threshold=0.0).collect():
        text = texts[r["doc_id"]]
        if not text or "river bank" in text:
            assert r["similarity"] is None
            continue
        near = {name: max(cosine(vector(text), vector(n)) for n in notices) for name, notices in TEMPLATES.items()}
        named = max((s, name) for name, s in near.items() if name != "all-rights-reserved")
        assert r["license"] == named[1] and isclose(r["similarity"], named[0], abs_tol=1e-3), text
