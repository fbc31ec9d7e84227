"""Licence texts in changed spelling and layout are found; near misses are not."""

import os
import textwrap

import pytest

from skymetrics.llm.license_scan import scan_licenses
from skymetrics.llm.license_texts import LICENSE_TEXTS


def test_scan(spark):
    texts = dict(LICENSE_TEXTS[:1] + LICENSE_TEXTS[5:6] + LICENSE_TEXTS[10:11])
    mit = texts["MIT"]
    rows = [
        (1, "Copyright (c) 2020 Some One\n" + textwrap.fill(mit, 40)),
        (2, "© 2019–2021 Some One. All rights reserved.\n\n" + mit.upper().replace('"', "“")),
        (3, mit.replace("sublicense", "sub-license").replace("NONINFRINGEMENT", "NON-INFRINGEMENT")),
        (4, mit.replace("free of charge", "for a charge")),
        (5, "A text.\nReleased under the MIT Licence.\nMore text.\nLicensed under CC BY-NC 4.0."),
        (6, "This work is licensed under the GNU General Public License, version 3."),
        (7, None), (8, ""), (9, "..."), (10, "word " * 200_000 + "\nReleased under the MIT License."),
        (11, texts["BSD-3-Clause"]), (12, texts["ISC"]), (12, texts["ISC"]),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, license string")
    out = scan_licenses(docs).collect()
    assert len(out) == len(rows)
    got = {r["doc_id"]: (r["license"], [tuple(n) for n in r["notices"]]) for r in out}
    assert got == {
        1: ("MIT", []), 2: ("MIT", []), 3: ("MIT", []), 4: (None, []), 5: (None, [(2, "MIT"), (4, "CC-BY-NC-4.0")]),
        6: ("GPL-3.0", [(1, "GPL-3.0")]), 7: (None, []), 8: (None, []), 9: (None, []), 10: (None, [(2, "MIT")]),
        11: ("BSD-3-Clause", []), 12: ("ISC", [])}
    assert scan_licenses(docs.limit(0)).collect() == []


def test_rows_are_judged_one_by_one(spark):
    mit = dict(LICENSE_TEXTS)["MIT"]
    rows = [(None, mit), (None, "A text."), (1, mit), (1, "A text."), (1, "First.\nReleased under the MIT License.")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r["doc_id"] or 0, r["license"] or "", len(r["notices"])) for r in found)) == [(0, "", 0), (0, "MIT", 0), (1, "", 0), (1, "", 1), (1, "MIT", 0)]


@pytest.mark.skipif(not os.path.isdir("/usr/share/common-licenses"), reason="no licence texts on this system")
def test_long_licenses(spark):
    names = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0",
             "CC0-1.0": "CC0-1.0"}
    texts = {}
    for name in names:
        with open(f"/usr/share/common-licenses/{name}", encoding="utf-8") as file:
            texts[name] = file.read()
    rows = [*texts.items(), ("no appendix", texts["GPL-3"].split("How to Apply These Terms")[0]), ("changed", texts["GPL-3"].replace("free", "paid"))]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r["doc_id"]: r["license"] for r in found} == names | {"no appendix": "GPL-3.0", "changed": None}
