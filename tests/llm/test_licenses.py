"""Test that license detection ignores formatting but requires matching wording. Copyright holders are fictional."""

from pathlib import Path
from textwrap import fill

import pytest

from packhouse.llm.license_texts import TEXTS
from packhouse.llm.licenses import license_digests, scan_licenses, standard_catalog
from tests.llm.corpus import (
    assert_preserves_input,
    documents,
    create_edge_case_documents,
    prose,
    table,
)
from tests.support import values

SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def scan_texts(spark, texts: list[str], catalog=None) -> list[tuple]:
    rows = values(
        scan_licenses(documents(spark, texts), catalog),
        "doc_id",
        "licenses",
        "is_license_text",
    )
    return [row[1:] for row in rows]


def test_ignores_formatting_case_copyright_lines_and_spelling_variants(spark):
    def reformat(text: str) -> str:
        respelled = text.replace("icense", "icence").replace(" and ", " & ")
        respelled = respelled.replace('"', "“").replace("http:", "https:")
        bulleted = (
            respelled.replace("\n1. ", "\n* ")
            .replace("\n2. ", "\n* ")
            .replace("\n3. ", "\n* ")
        )
        notice = "// Copyright (c) 2001-2024 A. Nobody\n// All rights reserved.\n// © Example Ltd\n"
        commented = fill(
            bulleted.swapcase(), 37, initial_indent="// ", subsequent_indent="// "
        )
        return notice + commented.replace("\n", "\r\n")

    with_title = f"The MIT License\n\nCopyright 2020 A. Nobody\n\n{TEXTS['MIT']}"
    assert scan_texts(spark, [*map(reformat, TEXTS.values()), with_title]) == [
        ([name], True) for name in [*TEXTS, "MIT"]
    ]


def test_only_entire_lines_and_paragraphs_match(spark):
    expected = {
        f"{prose(1, 30)}\nReleased under the MIT Licence!\n# SPDX-License-Identifier: ISC\nThe end": [
            "ISC",
            "MIT",
        ],
        f"{prose(1, 30)}\n\n{TEXTS['MPL-2.0']}\n \n{prose(2, 9)}": ["MPL-2.0"],
        "Not released under the MIT License.": [],
        "Licensed under the Apache License, Version 3.0.": [],
        TEXTS["MIT"].replace("free of charge", "for a fee"): [],
        TEXTS["ISC"] + " No commercial use.": [],
    }
    assert scan_texts(spark, list(expected)) == [
        (names, False) for names in expected.values()
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(),
    reason="this system doesn't carry the common licence texts",
)
def test_matches_long_licenses_by_digest(spark):
    spdx_ids = {
        "Apache-2.0": "Apache-2.0",
        "GPL-3": "GPL-3.0-only",
        "LGPL-3": "LGPL-3.0-only",
        "MPL-2.0": "MPL-2.0",
    }
    texts = [(SYSTEM_LICENSES / file).read_text() for file in spdx_ids]
    without_appendix = [
        "".join(text.partition("END OF TERMS AND CONDITIONS")[:2]) for text in texts
    ]
    respelled = [
        text.replace("icense", "icence").replace("section ", "section\n")
        for text in texts
    ]
    altered = [text.replace(" may ", " may not ", 1) for text in texts]
    actual = scan_texts(spark, texts + without_appendix + respelled + altered)
    # The Mozilla license contains its own notice, which still matches when the surrounding text is altered.
    assert actual == [([name], True) for name in spdx_ids.values()] * 3 + [
        ([], False)
    ] * 3 + [(["MPL-2.0"], False)]


def test_catalog_accepts_digests_instead_of_texts(spark):
    text_catalog = table(
        spark,
        "license string, text string",
        [("Own", "Do as in section 7. Then rest.")],
    )
    catalog = license_digests(text_catalog).selectExpr(
        "license", "string(NULL) AS text", "hex(wording) AS digest"
    )
    texts = ["1. Do as in section\n7. Then rest.", "Do as in section\n8. Then rest."]
    assert scan_texts(spark, texts, catalog) == [(["Own"], True), ([], False)]


def test_bsd_license_matches_with_named_holder_and_rights_reserved_notice(spark):
    notice = "Copyright 2020 Example Ltd\nAll rights reserved.\n\n"
    bsd_text = TEXTS["BSD-3-Clause"].replace(
        "name of the copyright holder", "name of Example\nLtd."
    )
    texts = [
        notice + bsd_text,
        notice + bsd_text + " No commercial use.",
        f"{prose(1, 30)}\nAll rights reserved.",
    ]
    assert scan_texts(spark, texts) == [
        (["BSD-3-Clause"], True),
        ([], False),
        (["LicenseRef-All-Rights-Reserved"], False),
    ]


def test_standard_catalog_digests_are_unique(spark):
    assert (
        license_digests(standard_catalog(spark))
        .groupBy("wording")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def test_handles_edge_case_documents_and_catalog_entries(spark):
    entries = [
        ("B", "One!"),
        ("A", "one"),
        ("A", "one"),
        (None, "least"),
        ("Blank", "..."),
        ("Null", None),
    ]
    docs = create_edge_case_documents(spark, "Licenses", "license", "wording", "unit")
    catalog = table(spark, "license string, text string", entries)
    rows = assert_preserves_input(scan_licenses(docs, catalog), docs, "licenses")
    assert [
        (row.text, row.licenses) for row in rows if row.licenses or row.is_license_text
    ] == [("one", ["A", "B"])]


def test_empty_inputs_return_no_matches(spark):
    assert scan_texts(spark, []) == []
    assert scan_texts(
        spark, [TEXTS["MIT"]], table(spark, "license string, text string", [])
    ) == [([], False)]
