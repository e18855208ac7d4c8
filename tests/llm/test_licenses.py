from __future__ import annotations

import random
from collections import Counter
from importlib import resources
from itertools import combinations, pairwise

import pytest

from lobbyflow.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    Template,
    default_templates,
    load_templates,
)
from lobbyflow.llm.licenses import LicenseScanner, with_licenses
from lobbyflow.llm.queries import license_findings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    create_corpus,
    generate_text,
    select,
)

NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}
FULL_TEXTS = {
    template.license: template.text
    for template in default_templates()
    if "\n" in template.text
}


def dice(left: list[str], right: list[str]) -> float:
    shared_bigrams = Counter(pairwise(left)) & Counter(pairwise(right))
    return 2 * shared_bigrams.total() / (len(left) + len(right) - 2)


@pytest.mark.parametrize("threshold", [0.5, 0.75, 0.9, 1.0])
def test_pruned_search_matches_brute_force(threshold):
    rng = random.Random(7)
    for _ in range(25):
        template = rng.choices("wxyz", k=rng.randint(2, 12))
        texts = [rng.choices("uwxyz", k=rng.randint(2, 22)) for _ in range(12)] + [
            ["u", *template, "u"]
        ]
        actual = LicenseScanner([Template("T", " ".join(template))], threshold)(
            list(map(" ".join, texts))
        ).to_pylist()
        for words, matches in zip(texts, actual):
            best_score = max(
                dice(words[first : last + 1], template)
                for first, last in combinations(range(len(words)), 2)
            )
            assert [match["dice"] for match in matches] == (
                [best_score] if best_score >= threshold else []
            )
            for match in matches:
                assert (
                    dice(words[match["first_word"] :][: match["n_words"]], template)
                    == best_score
                )


def test_distinguishes_similar_licenses_embedded_in_long_files(spark):
    def format_as_comment(text: str) -> str:
        return "\n".join(
            f" * {line}"
            for line in text.replace("icense", "icence").upper().splitlines()
        )

    texts = [
        f"{generate_text(1, 200)}\n{format_as_comment(text)}\n{generate_text(2, 20_000)}"
        for text in FULL_TEXTS.values()
    ]
    scanned_df = with_licenses(create_corpus(spark, texts))
    assert column(scanned_df, "licenses") == [[name] for name in FULL_TEXTS]
    assert set(column(scanned_df, "dice")) == {1.0}


def read_license_body(name: str) -> str:
    return (
        resources.files("lobbyflow.llm") / "license_texts" / "bodies" / f"{name}.txt"
    ).read_text(encoding="utf-8")


def test_detects_license_body_without_header_or_appendix(spark):
    names = """Apache-2.0 BSL-1.0 CC-BY-3.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0 GFDL-1.3 GPL-2.0 GPL-3.0 LGPL-2.1
               LGPL-3.0 MPL-2.0 Unlicense""".split()
    scanned_df = with_licenses(
        create_corpus(
            spark,
            [
                f"{generate_text(1, 50)}\n{read_license_body(name)}\n{generate_text(2, 50)}"
                for name in names
            ],
        )
    )
    assert column(scanned_df, "licenses") == [[name] for name in names]


def test_retitled_license_body_is_detected_as_variant(spark):
    # These modified license texts are synthetic test data.
    affero = (
        read_license_body("GPL-3.0")
        .replace("GNU GENERAL", "GNU AFFERO GENERAL")
        .replace("29 June", "19 November")
    )
    noncommercial = read_license_body("CC-BY-SA-4.0").replace(
        "Attribution-ShareAlike", "Attribution-NonCommercial-ShareAlike"
    )
    scanned_df = with_licenses(
        create_corpus(spark, [affero + FULL_TEXTS["AGPL-3.0"], noncommercial])
    )
    assert column(scanned_df, "licenses") == [["AGPL-3.0"], ["CC-BY-NC-SA-4.0"]]


def test_detects_notices_edited_texts_and_multiple_licenses(spark):
    cases = {
        **{
            f"{generate_text(3, 30)} {notice} {generate_text(4, 30)}": [name]
            for notice, name in NOTICES.items()
        },
        "distributed under GPLv2": ["GPL-2.0"],
        "SPDX-License-Identifier: CC-BY-NC-SA-4.0": ["CC-BY-NC-SA-4.0"],
        FULL_TEXTS["MIT"].replace("THE AUTHORS OR COPYRIGHT HOLDERS", "EXAMPLE LTD"): [
            "MIT"
        ],
        FULL_TEXTS["BSD-2-Clause"]
        + FULL_TEXTS["BSD-3-Clause"]: ["BSD-2-Clause", "BSD-3-Clause"],
        FULL_TEXTS["MIT"][:400]: [],
        "This work is licensed under the Example License, and MIT is a school.": [],
        **{text: [] for text in EDGE_CASE_TEXTS},
    }
    assert column(with_licenses(create_corpus(spark, cases)), "licenses") == list(
        cases.values()
    )


def test_license_overrides_all_rights_reserved_and_template_order_breaks_ties(
    spark, tmp_path
):
    docs_df = create_corpus(
        spark, ["All rights reserved. License: Unlicense", "alpha beta gamma", None]
    )
    assert column(with_licenses(docs_df), "license") == ["Unlicense", None, None]
    for name, text in {
        "B": "alpha beta gamma",
        "A": "alpha beta gamma",
        "C": "alpha",
        "D": "",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    assert column(with_licenses(docs_df, load_templates(tmp_path)), "licenses") == [
        [],
        ["A"],
        [],
    ]
    assert column(with_licenses(docs_df, []), "licenses") == [[], [], []]


def test_license_findings_match_notices_in_sample_data(spark, sample_dir):
    texts = [
        text
        for [text] in select(sample_dir, "SELECT text FROM documents ORDER BY doc_id")
    ]
    expected = [
        sorted(name for notice, name in NOTICES.items() if notice in text)
        for text in texts
    ]
    assert (
        any(expected)
        and column(license_findings(spark, sample_dir), "licenses") == expected
    )
