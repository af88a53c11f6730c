"""Test notice matching by TF-IDF cosine similarity and inheritance from the nearest license file.

The files, their paths and their copyright holders are synthetic test data.
"""

import math
import re
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from crewledger.llm.license_similarity import LicensePrefilter
from crewledger.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from crewledger.llm.licenses import UNRECOGNISED, scan_licenses
from tests.building import collect_rows
from tests.llm.corpora import make_corpus, make_edge_case_rows, generate_prose

APACHE = "Licensed under the Apache License, Version 2.0."
MIT_FILE = (
    f"Copyright (c) 2020 Example Makers\n\n{TEMPLATES['MIT'][-1]}\n\nNo warranty."
)

NOTICES = {
    APACHE: "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Distributed under the GNU General Public Licence version 2.": "GPL-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
    f"All rights reserved.\nThis file is {APACHE}": "Apache-2.0",
    "\n# "
    + re.sub("(.{50}) ", "\\1\n# ", TEMPLATES["AGPL-3.0"][-1])
    + "\n": "AGPL-3.0",
    TEMPLATES["BSD-3-Clause"][-1].replace(". ", ".\r\n * "): "BSD-3-Clause",
    "My driving licence expired, so I asked for permission to walk.": None,
    "This file is licensed under the\nterms that we agreed on over lunch.": UNRECOGNISED,
    "License": None,
    "Er kam mit dem Zug.": None,
}


def make_file_corpus(spark, rows):
    return make_corpus(spark, rows, "path string")


def test_detects_notices_anywhere_in_text(spark, written_plans):
    rows = [
        (
            n,
            f"{generate_prose(n, 30_000 if n == 0 else 50)}\n{notice}\n{generate_prose(-n, 20)}",
            f"f{n}",
        )
        for n, notice in enumerate(NOTICES)
    ]
    assert collect_rows(scan_licenses(make_file_corpus(spark, rows)), "license") == [
        (n,) for n in NOTICES.values()
    ]
    plans = "".join(written_plans)
    assert not any(
        node in plans for node in ("Python", "InArrow", "NestedLoop", "Cartesian")
    )


def test_similarity_matches_tf_idf_cosine(spark):
    notices = ["licence to read and read", "license to write", "license to write"]
    passages = [*notices, "license to read", "SPDX-License-Identifier: R"]
    tokenized = [
        re.findall(r"\w+", text.lower().replace("licence", "license"))
        for text in passages
    ]
    term_freqs = [Counter([*words, *pairwise(words)]) for words in tokenized]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    vectors = [
        {
            t: (1 + math.log(n)) * (1 + math.log(6 / (1 + doc_freqs[t])))
            for t, n in tf.items()
        }
        for tf in term_freqs
    ]
    cosines = [
        sum(weight * vectors[3].get(term, 0) for term, weight in vector.items())
        / (math.hypot(*vector.values()) * math.hypot(*vectors[3].values()))
        for vector in vectors[:3]
    ]
    rows = [(n, text, f"f{n}") for n, text in enumerate(notices)]
    scanned = scan_licenses(
        make_file_corpus(spark, rows), {"R": ["license to read"]}, min_similarity=0
    )
    assert [row[0] for row in collect_rows(scanned, "similarity")] == pytest.approx(
        cosines, abs=1e-6
    )


@pytest.mark.parametrize("common", [APACHE, "Released under the MIT License."])
def test_rare_notice_scores_are_stable_across_corpus_sizes(spark, common):
    rare = {
        "This project is licensed under the MIT License.": "MIT",
        f"Copyright 2020 Acme Inc. {APACHE}": "Apache-2.0",
        "Frobnicator is a tiny parser distributed under the MIT license - see the wiki.": "MIT",
        "Copyright 2020 Acme Widgets Ltd, all rights reserved": ALL_RIGHTS_RESERVED,
        "Quux is licensed under the GNU General Public License\nversion 3.": "GPL-3.0",
        "Licensed under the GNU General Public License, either version 3 or later.": "GPL-3.0",
        "Licensed under the Acme Commercial License, Version 2.0.": UNRECOGNISED,
        "My driving licence expired, so I asked for permission to walk.": None,
    }
    rare_docs = make_file_corpus(
        spark, [(-n, text, f"f{n}") for n, text in enumerate(reversed(rare), start=1)]
    )

    def scan_with_common_notices(count):
        common_docs = spark.range(count).select(
            col("id").alias("doc_id"), lit(common), lit("f")
        )
        scanned = scan_licenses(
            rare_docs.select("doc_id", "text", "path").union(common_docs)
        )
        return sorted(scanned.filter("doc_id < 0").collect())

    small_scan = scan_with_common_notices(1_000)
    large_scan = scan_with_common_notices(100_000)
    assert (
        [row.license for row in large_scan]
        == [row.license for row in small_scan]
        == list(rare.values())
    )
    assert [row.similarity for row in large_scan] == pytest.approx(
        [row.similarity for row in small_scan], abs=0.005
    )


def test_detects_informal_notices_but_ignores_incidental_matches(spark):
    headers = {
        "Released under the GNU GPL v3.": "GPL-3.0",
        "Creative Commons Attribution-NonCommercial 4.0 International": "CC-BY-NC-4.0",
        "CC0 1.0 Universal": "CC0-1.0",
        "# Frobnicator is available under the GNU\n# LGPL v2.1, see the wiki.": "LGPL-2.1",
        "Apache 2.0": "Apache-2.0",
        "\nMIT\n": "MIT",
        "Er kam, mit, ohne Zug. Mit.": None,
        "Jo Example, MIT, Cambridge": None,
        "Version 2.0": None,
        "January 2004": None,
    }
    rows = [
        (n, f"{generate_prose(n, 50)}\n{header}\n{generate_prose(-n, 20)}", f"f{n}")
        for n, header in enumerate(headers)
    ]
    assert collect_rows(scan_licenses(make_file_corpus(spark, rows)), "license") == [
        (n,) for n in headers.values()
    ]


def test_matches_custom_templates(spark):
    terms = "\n\n".join(
        f"Wer {letter} nimmt, gibt {letter} weiter." for letter in "ABCDEFGH"
    )
    templates = {"A": ["Frei für alle Zwecke"], "B": ["Vertraulich"], "C": [terms]}
    rows = [
        (n, f"Hallo.\n{variants[0]}", f"f{n}")
        for n, variants in enumerate(templates.values())
    ]
    scanned = scan_licenses(make_file_corpus(spark, rows), templates, min_similarity=1)
    assert collect_rows(scanned, "license") == [(name,) for name in templates]


def test_files_inherit_from_nearest_ancestor_license_file(spark, low_skew_limits):
    tree = {
        "app/LICENSE": (MIT_FILE, "MIT", "license_file", "app/LICENSE"),
        "app/a/b/c/deep.py": (None, "MIT", "inherited", "app/LICENSE"),
        "/app/./a//odd.py": ("", "MIT", "inherited", "app/LICENSE"),
        "app/a/own.py": (APACHE, "Apache-2.0", "notice", "app/a/own.py"),
        "app/a/license_check.py": ("code", "MIT", "inherited", "app/LICENSE"),
        "app/lib/Copying.txt": (
            APACHE,
            "Apache-2.0",
            "license_file",
            "app/lib/Copying.txt",
        ),
        "app/lib/LICENSE": (APACHE, "Apache-2.0", "license_file", "app/lib/LICENSE"),
        "app/lib/x/y.py": ("code", "Apache-2.0", "inherited", "app/lib/Copying.txt"),
        "app/library/z.py": ("code", "MIT", "inherited", "app/LICENSE"),
        "app/closed/LICENSE": (
            "Ask first.",
            UNRECOGNISED,
            "license_file",
            "app/closed/LICENSE",
        ),
        "app/closed/s.py": ("code", UNRECOGNISED, "inherited", "app/closed/LICENSE"),
        "application/free.py": ("code", None, "none", None),
        **{
            f"app/many/{n}/f.py": ("code", "MIT", "inherited", "app/LICENSE")
            for n in range(30)
        },
    }
    rows = [(n, text, path) for n, (path, (text, *_)) in enumerate(tree.items())]
    scanned = collect_rows(
        scan_licenses(make_file_corpus(spark, rows)),
        "license",
        "origin",
        "license_path",
    )
    assert scanned == [tuple(expected) for _, *expected in tree.values()]


def test_detected_license_is_never_more_permissive_than_declared(spark):
    code = "\n\n".join(f"step_{n}()" for n in range(9))
    mention = "The bundled parser is licensed under the MIT License."
    cases = {
        "SPDX-License-Identifier: BUSL-1.1": UNRECOGNISED,
        "/* SPDX-License-Identifier: EPL-2.0 */": UNRECOGNISED,
        "# SPDX-License-Identifier: MIT AND GPL-3.0": "GPL-3.0 AND MIT",
        "# SPDX-License-Identifier: (MIT OR SSPL-1.0)": f"MIT AND {UNRECOGNISED}",
        "// SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note": "GPL-2.0",
        "SPDX-License-Identifier: GPL-2.0+ OR LGPL-2.1-or-later": "GPL-2.0 AND LGPL-2.1",
        "Licensed under GPLv3": "GPL-3.0",
        "Licensed under the MIT License, and under the GNU GPL v2.": "GPL-2.0 AND MIT",
        TEMPLATES["GPL-3.0"][-1].replace("This program", "Frobnicator"): "GPL-3.0",
        TEMPLATES["GPL-3.0"][-1].replace("program", "library"): "GPL-3.0",
        TEMPLATES["Apache-2.0"][1].replace("Apache", "Acme"): UNRECOGNISED,
        "License: ask our lawyers": UNRECOGNISED,
        "Licensed under CC BY-SA 3.0": UNRECOGNISED,
        "Licensed under the Apache License, Version 1.1.": UNRECOGNISED,
        "Eclipse Public License Version 2.0": UNRECOGNISED,
        "Released under the GNU Library General Public License, version 2.": UNRECOGNISED,
        "This file is not licensed under the MIT License.": UNRECOGNISED,
        "It isn't under the MIT License, but licensed under the GNU GPL v3.": "GPL-3.0",
        f"Proprietary and confidential. All rights reserved.\n{mention}": ALL_RIGHTS_RESERVED,
        f"Copyright 2020 Acme. All rights reserved.\n\n{code}\n\n{mention}": ALL_RIGHTS_RESERVED,
        f"Proprietary and confidential.\n\n{mention}": UNRECOGNISED,
        f"Business Source License 1.1\n\n{code}\n\nChange License: {APACHE}": UNRECOGNISED,
        f"Licensed under GPLv3\n\n{code}\n\n{MIT_FILE}": "GPL-3.0",
    }
    rows = [(n, text, f"app/f{n}.py") for n, text in enumerate(cases)]
    *scanned, _ = sorted(
        scan_licenses(
            make_file_corpus(spark, [*rows, (99, MIT_FILE, "LICENSE")])
        ).collect()
    )
    assert dict(zip(cases, (row.license for row in scanned))) == cases
    assert scanned[-1].licenses == ["GPL-3.0", "MIT"]


def test_files_inherit_from_all_license_file_variants_in_directory(spark):
    gpl = TEMPLATES["GPL-3.0"][-1]
    tree = {
        "LICENSE": MIT_FILE,
        "a/LICENSE.GPL": gpl,
        "b/COPYING3": gpl,
        "b/MIT-LICENSE": MIT_FILE,
    }
    rows = [(0, text, path) for path, text in tree.items()] + [
        (1, "", "a/x.c"),
        (2, "", "b/y.c"),
    ]
    scanned = scan_licenses(make_file_corpus(spark, rows)).filter("doc_id > 0")
    assert collect_rows(scanned, "license") == [("GPL-3.0",), ("GPL-3.0 AND MIT",)]


def test_full_license_texts_are_correctly_identified_or_unrecognised(spark):
    license_dir = Path("/usr/share/common-licenses")
    expected = {name: name for name in ("Apache-2.0", "CC0-1.0", "LGPL-2.1", "MPL-2.0")}
    expected |= {name: f"{name}.0" for name in ("GPL-2", "GPL-3", "LGPL-3")}
    expected |= {"BSD": "BSD-3-Clause"}
    expected |= dict.fromkeys(
        ["Artistic", "GFDL-1.3", "GPL-1", "LGPL-2", "MPL-1.1"], UNRECOGNISED
    )
    if not all((license_dir / name).exists() for name in expected):
        pytest.skip("this system does not keep the texts of common licences")
    rows = [
        (0, (license_dir / name).read_text(), f"{name}/COPYING") for name in expected
    ]
    scanned = scan_licenses(make_file_corpus(spark, rows)).collect()
    assert {row.path.partition("/")[0]: row.license for row in scanned} == expected


def test_cosine_bound_prefilter_has_no_false_negatives(spark, monkeypatch):
    template_texts = [text for variants in TEMPLATES.values() for text in variants]
    without_keywords = [
        re.sub(r"(?i)licen\w+|copyright|permission|rights", "", text)
        for text in template_texts
    ]
    rows = [
        (n, f"{generate_prose(n, n % 7)} {text}", f"f{n}")
        for n, text in enumerate(without_keywords)
    ]
    prefiltered = collect_rows(scan_licenses(make_file_corpus(spark, rows)), "license")
    monkeypatch.setattr(LicensePrefilter, "_is_in_reach", lambda *_: lit(True))
    assert (
        collect_rows(scan_licenses(make_file_corpus(spark, rows)), "license")
        == prefiltered
    )
    assert len(set(prefiltered)) > 12


def test_edge_case_rows_are_preserved_and_null_paths_inherit_no_license(spark):
    rows = [
        (*row, path) for row in make_edge_case_rows() for path in (None, "", "top.txt")
    ]
    scanned = scan_licenses(
        make_file_corpus(spark, [*rows, (1, MIT_FILE, "LICENSE"), (2, APACHE, None)])
    )
    expected = [
        (doc_id, path, None if path is None else "MIT") for doc_id, _, path in rows
    ]
    expected += [(1, "LICENSE", "MIT"), (2, None, "Apache-2.0")]
    assert Counter(collect_rows(scanned, "doc_id", "path", "license")) == Counter(
        expected
    )


def test_empty_corpus_has_no_licenses(spark):
    assert scan_licenses(make_file_corpus(spark, [])).collect() == []
