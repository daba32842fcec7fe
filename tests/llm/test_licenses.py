"""Tests for license detection. All copyright holders are fictional."""

import hashlib
import textwrap
from pathlib import Path

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import records, collect_sorted_tuples
from tripledger.llm.license_texts import MIT, TEXTS
from tripledger.llm.licenses import build_catalogue, known_licenses, scan_licenses

# Location of the full license texts on Debian-based systems.
SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def collect_license_scan(spark, texts):
    return records(
        scan_licenses(
            with_clashing_columns(documents(spark, texts, lang=None, source=None))
        ),
        "doc_id",
    )


def test_catalogue_has_no_digest_collisions(spark):
    pairs = set(known_licenses(spark).select("digest", "license_id").collect())
    assert len(pairs) == len(dict(pairs)) and None not in dict(pairs)


def test_matching_ignores_formatting_case_copyright_lines_and_spelling_variants(spark):
    def wrap_in_block_comment(text):
        return (
            "/*\r\n" + "".join(f" * {line}\r\n" for line in text.splitlines()) + " */"
        )

    variants = {
        f"The MIT Licence (MIT)\n\nCopyright (c) 2019-2024 Ada Example\n\n{textwrap.fill(MIT, 31)}": "MIT",
        "© Example Ltd\n"
        + MIT.replace("sublicense", "sub-licence")
        .replace("HOLDERS", "\nOWNERS")
        .upper(): "MIT",
        wrap_in_block_comment(
            "Copyright 1999 Example.\nAll rights reserved.\n" + TEXTS["BSD-3-Clause"]
        ): "BSD-3-Clause",
        TEXTS["BSD-2-Clause"]
        .replace("1.", "*")
        .replace("2.", "(b)")
        .replace(" and ", " & "): "BSD-2-Clause",
        wrap_in_block_comment(
            TEXTS["Apache-2.0"].replace("http:", "https:").replace('"', "”")
        ): "Apache-2.0",
        **{text: license_id for license_id, text in TEXTS.items()},
    }
    assert [
        row["license_id"] for row in collect_license_scan(spark, list(variants))
    ] == list(variants.values())


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(),
    reason="this system has no copies of the long licences",
)
def test_identifies_long_licenses_by_digest(spark):
    license_by_file = {
        "Apache-2.0": "Apache-2.0",
        "GPL-3": "GPL-3.0-only",
        "MPL-2.0": "MPL-2.0",
    }
    texts = [
        "Copyright 2024 Ada Example\n\n" + (SYSTEM_LICENSES / name).read_text().upper()
        for name in license_by_file
    ]
    assert [row["license_id"] for row in collect_license_scan(spark, texts)] == list(
        license_by_file.values()
    )


def test_modified_or_extended_license_does_not_match(spark):
    texts = [
        MIT.replace("and/or sell", "but not sell"),
        MIT + "\nNot for use on Tuesdays.",
        MIT[:-30],
    ]
    assert [
        (row["license_id"], row["licenses"])
        for row in collect_license_scan(spark, texts)
    ] == [(None, [])] * 3


def test_detects_only_standalone_notice_lines_regardless_of_text_length(spark):
    text_with_notices = f"Licenced under CC BY-SA 4.0\n{generate_text(50_000, 1)}\n// SPDX-License-Identifier: MIT\n"
    results = collect_license_scan(
        spark, [text_with_notices, "It was never released under the MIT License."]
    )
    assert [(row["license_id"], row["licenses"]) for row in results] == [
        (None, ["CC-BY-SA-4.0", "MIT"]),
        (None, []),
    ]


def test_handles_edge_case_texts(spark):
    results = collect_license_scan(
        spark,
        [
            *EDGE_CASE_TEXTS,
            "Copyright 2020 Example",
            "Licence, LICENCE!",
            "-" * 200_000,
        ],
    )
    assert [row["doc_id"] for row in results if row["digest"] is None] == [
        0,
        1,
        2,
        len(EDGE_CASE_TEXTS),
        len(EDGE_CASE_TEXTS) + 2,
    ]
    assert all(row["licenses"] == [] for row in results)
    assert results[-2]["digest"] == hashlib.sha256(b"  license  license  ").hexdigest()


def test_handles_custom_catalogue_ties_duplicate_rows_and_empty_input(spark):
    catalogue_df = table(
        spark,
        [("B", "Do as you like."), ("A", "do as you like"), ("C", None)],
        "license_id string, text string",
    )
    docs_df = table(
        spark,
        [(1, "DO AS YOU LIKE"), (1, "DO AS YOU LIKE"), (None, None)],
        "doc_id long, text string",
    )
    assert collect_sorted_tuples(
        scan_licenses(docs_df, build_catalogue(catalogue_df)), "doc_id", "license_id"
    ) == [(None, None), (1, "A")]
    assert collect_by_id(scan_licenses(documents(spark, []))) == {}
