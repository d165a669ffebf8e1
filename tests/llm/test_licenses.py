"""Tests for license detection. All copyright holders are fictional."""

import textwrap

import pytest

from mealgrid.llm.license_catalogue import MIT, LICENSE_TEXTS, known_licenses
from mealgrid.llm.licenses import scan_licenses
from mealgrid.llm.queries import document_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan, sample_dir

LICENSES_SCHEMA = "license string, text string"
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def test_whole_text_match_ignores_formatting_but_not_wording(spark):
    bsd = (
        LICENSE_TEXTS["BSD-3-Clause"]
        .replace("COPYRIGHT HOLDER OR", "COPYRIGHT\nOWNER OR")
        .replace("\n2. ", "\n * ")
    )
    cases = [
        (
            f"The MIT Licence\r\n\r\nCopyright (c) 2031 Example Co.\r\n{MIT.upper()}",
            "MIT",
        ),
        (
            MIT.replace("sublicense", "sub-licence")
            .replace(" and ", " & ")
            .replace('"', "”"),
            "MIT",
        ),
        *(
            (textwrap.indent(textwrap.fill(MIT, width), "# "), "MIT")
            for width in (17, 40, 72)
        ),
        (f" * © Example Co.\n * All rights reserved.\n{bsd}", "BSD-3-Clause"),
        (LICENSE_TEXTS["Apache-2.0"].replace("http:", "https:"), "Apache-2.0"),
        *((text, name) for name, text in LICENSE_TEXTS.items()),
        (MIT.replace("free of charge", "for a fee"), None),
        (f"{MIT}\nNot for use in kitchens.", None),
        ("Copyright 2031 Example Co.", None),
        *((text, None) for text in EDGE_CASE_TEXTS),
    ]
    docs = make_dataframe(spark, enumerate(text for text, _ in cases))
    result = scan_licenses(docs, known_licenses(spark)).select(
        "doc_id", "whole_text_license"
    )
    assert_same_rows(result, enumerate(name for _, name in cases))


def test_detects_notices_in_long_and_duplicate_rows(spark):
    text = "filler\n" * 100_000
    text += "// SPDX-License-Identifier: MIT\nNot released under the MIT License\nAll rights reserved"
    rows = [(1, text), (1, text), (None, "Licenced under GPLv3."), (None, "other")]
    docs = with_conflicting_columns(
        make_dataframe(spark, rows), "license", "digest", "line", "lines"
    )
    assert_same_rows(
        scan_licenses(docs, known_licenses(spark)).drop("digest"),
        [
            (1, None, [ALL_RIGHTS_RESERVED, "MIT"], [100_001, 100_003]),
            (None, "GPL-3.0", ["GPL-3.0"], [1]),
            (None, None, [], []),
        ],
    )


@pytest.mark.parametrize(
    ("docs", "known", "expected"),
    [
        (
            [(1, "Ours"), (2, "")],
            [("b", "ours"), ("a", "OURS!"), ("c", "..."), ("d", None), (None, "")],
            ["a", None],
        ),
        ([(1, "Ours")], [], [None]),
        ([], [("a", "ours")], []),
    ],
)
@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_edge_case_and_empty_tables(spark, docs, known, expected, broadcast_bytes):
    result = scan_licenses(
        make_dataframe(spark, docs),
        make_dataframe(spark, known, LICENSES_SCHEMA),
        broadcast_bytes=broadcast_bytes,
    )
    assert_same_rows(
        result.select("doc_id", "whole_text_license"), enumerate(expected, 1)
    )


def test_detects_all_sample_notices_without_python_udfs(spark):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }
    result = document_licenses(spark, sample_dir("sf0.01"))
    assert "Python" not in physical_plan(result)
    licenses_by_doc = {row.doc_id: set(row.licenses) for row in result.collect()}
    for doc_id, text in read_sample_rows("sf0.01", "documents", "doc_id", "text"):
        assert licenses_by_doc[doc_id] >= {
            notices[line] for line in text.splitlines() if line in notices
        }
        assert (
            not licenses_by_doc[doc_id]
            or "licen" in text.lower()
            or "reserved" in text.lower()
        )
