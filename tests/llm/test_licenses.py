"""Tests for license detection. All copyright holders are fictional."""

import hashlib
import re
import textwrap
from pathlib import Path

import pytest

from ordermart.llm import license_texts, queries
from ordermart.llm.license_texts import ALL_RIGHTS_RESERVED, FULL_TEXTS, MIT
from ordermart.llm.licenses import builtin_catalogue, read_catalogue, scan_licenses
from tests.llm.corpus import (
    TextGenerator,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
)
from tests.support import frame, sort_rows, collect_tuples

SYSTEM_LICENSES = Path("/usr/share/common-licenses")

BSD = FULL_TEXTS["BSD-3-Clause"]
BULLETED_BSD = BSD.replace("1. ", " * ").replace("2. ", "(b) ").replace("3. ", "- ")
BSD_WITH_NAMED_HOLDER = re.sub(
    r"(?i)the\s+copyright\s+holders?", "Example\nWidgets Ltd.", BSD
)
RESPELLED_APACHE_HEADER = license_texts.APACHE_HEADER.replace(
    "License", "Licence"
).replace("http:", "https:")

CASES = {
    "title and holder": (
        f"MIT License\n\nCopyright (c) 2021 Ann Example\n{MIT}",
        "MIT",
        "text",
    ),
    "rewrapped capitals": (
        textwrap.fill(MIT.upper(), 23, break_on_hyphens=False),
        "MIT",
        "text",
    ),
    "ampersands": (MIT.replace(" and ", " & ").replace("\n", "\r\n"), "MIT", "text"),
    "other bullets": (
        f"© 1999 Example. All rights reserved.\n{BULLETED_BSD}",
        "BSD-3-Clause",
        "text",
    ),
    "its holder named": (
        f"© 2008 Example\nAll rights reserved.\n{BSD_WITH_NAMED_HOLDER}",
        "BSD-3-Clause",
        "text",
    ),
    "no condition": (FULL_TEXTS["0BSD"], "0BSD", "text"),
    "a shared disclaimer": (license_texts.ISC_DISCLAIMER, None, None),
    "a clause fewer": (FULL_TEXTS["BSD-2-Clause"], "BSD-2-Clause", "text"),
    "as a comment": (
        textwrap.indent(f"Copyright 2020 Bo{RESPELLED_APACHE_HEADER}", "# "),
        "Apache-2.0",
        "text",
    ),
    "inside a document": (f"A tool.\n{MIT}\nThanks.", "MIT", "paragraph"),
    "a notice": (
        "A photo.\nLicenced under CC-BY-SA 4.0\nAll rights reserved",
        "CC-BY-SA-4.0",
        "line",
    ),
    "no grant": (
        "A poem.\nCopyright 2020 Cy. All Rights Reserved.",
        ALL_RIGHTS_RESERVED,
        "line",
    ),
    "another version": ("Licensed under the Apache License, Version 1.1.", None, None),
    "a denial": ("This is not released under the MIT License.", None, None),
    "altered terms": (
        " ".join(MIT.replace("free of charge", "for a fee").split()),
        None,
        None,
    ),
}


@pytest.fixture(scope="module")
def findings(spark):
    rows_by_id = collect_by_doc_id(
        scan_licenses(documents(spark, [case[0] for case in CASES.values()]))
    )
    return {name: rows_by_id[doc_id] for doc_id, name in enumerate(CASES)}


@pytest.mark.parametrize("name", CASES)
def test_matches_complete_license_text_regardless_of_formatting(findings, name):
    assert (findings[name]["license"], findings[name]["scope"]) == CASES[name][1:]


def test_scan_with_custom_catalogue_handles_edge_case_rows(spark):
    entries = [
        ("Own", "Use it."),
        ("Own", "USE IT"),
        ("A", "Shared"),
        ("B", "Shared"),
        ("C", ""),
    ]
    catalogue_df = frame(
        spark, "license STRING, text STRING", [*entries, (None, "x"), ("D", None)]
    )
    rows = [
        (1, None),
        (2, ""),
        (None, "use, it"),
        (None, "x"),
        (3, "Shared"),
        (4, "Use it"),
    ]
    rows += [(4, "other"), (5, f"{TextGenerator(1).text(30_000)}\nUse it!")]
    result_df = scan_licenses(
        with_conflicting_columns(documents(spark, rows)), catalogue_df
    )
    assert sort_rows(collect_tuples(result_df, "doc_id", "license")) == sort_rows(
        [
            (1, None),
            (2, None),
            (None, "Own"),
            (None, None),
            (3, None),
            (4, "Own"),
            (5, "Own"),
        ]
    )
    assert (
        collect_by_doc_id(result_df)[3]["digest"]
        == hashlib.sha256(b"shared").hexdigest()
    )
    assert scan_licenses(documents(spark, []), catalogue_df.limit(0)).isEmpty()


def test_license_directory_extends_builtin_catalogue(spark, tmp_path):
    custom_licenses = {
        "Own-1.0+": TextGenerator(2).text(40),
        "House terms": TextGenerator(3).text(40),
    }
    for name, text in custom_licenses.items():
        (tmp_path / f"{name}.txt").write_text(f"Copyright (c) <year> <owner>\n\n{text}")
    catalogue_df = builtin_catalogue(spark).union(read_catalogue(spark, str(tmp_path)))
    texts = [f"© 2020 Ann Example\n{text.upper()}" for text in custom_licenses.values()]
    result_df = scan_licenses(documents(spark, [*texts, MIT]), catalogue_df).sort(
        "doc_id"
    )
    assert collect_tuples(result_df, "license", "scope") == [
        (name, "text") for name in (*custom_licenses, "MIT")
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="the system ships no licence texts"
)
def test_matches_long_licenses_by_digest(spark):
    files = {
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-3": "LGPL-3.0",
        "BSD": "BSD-3-Clause",
    }
    files |= {name: name for name in ("Apache-2.0", "CC0-1.0", "LGPL-2.1", "MPL-2.0")}
    texts = [
        (SYSTEM_LICENSES / name).read_text().upper().replace(",", " ;")
        for name in files
    ]
    result_df = scan_licenses(documents(spark, texts)).sort("doc_id")
    assert collect_tuples(result_df, "license", "scope") == [
        (name, "text") for name in files.values()
    ]


def test_license_findings_query_detects_every_license_notice(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = collect_tuples(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = {
        doc_id: "License" in text or "All rights reserved" in text
        for doc_id, text in docs
    }
    actual = collect_tuples(
        queries.license_findings(spark, data_dir), "doc_id", "license"
    )
    assert {doc_id: license_id is not None for doc_id, license_id in actual} == expected
