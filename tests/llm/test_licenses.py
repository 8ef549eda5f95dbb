"""Tests for license detection. The notices are synthetic test data, and some are deliberately corrupted."""

import random
import re
from itertools import pairwise

from tallyloom.llm.license_notices import EXTENDED_BY, NOTICES
from tallyloom.llm.licenses import scan_licenses
from tests.compare import get_query_plan, collect_rows
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_text,
    add_conflicting_columns,
)

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice."""
NO_ENDORSEMENT_CLAUSE = """ 3. Neither the name of the copyright holder nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written permission."""
GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General
Public License as published by the Free Software Foundation; either version {1} of the License, or (at your option)
any later version. See the GNU {0}General Public License for more details."""
LICENSES_BY_DECLARATION = {
    "Licensed under CC BY-ND 4.0.": ["CC-BY-ND-4.0"],
    "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License": [
        "CC-BY-ND-4.0"
    ],
    "licensed under a Creative Commons Attribution 4.0 International License": [
        "CC-BY-4.0"
    ],
    "Licensed under CC BY-NC-ND 4.0.": ["CC-BY-NC-ND-4.0"],
    "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": [
        "CC-BY-NC-SA-4.0"
    ],
    "https://creativecommons.org/licenses/by-nc-sa/3.0/de/": ["CC-BY-NC-SA-3.0"],
    "Text: CC BY 3.0, images: CC BY-SA 4.0": ["CC-BY-3.0", "CC-BY-SA-4.0"],
    "shared as CC BY-NC-ND": ["LicenseRef-CC-BY-NC-ND"],
    GNU.format("Lesser ", 3): ["LGPL-3.0"],
    GNU.format("Lesser ", 2.1): ["LGPL-2.1"],
    GNU.format("Affero ", 3): ["AGPL-3.0"],
    GNU.format("", 2): ["GPL-2.0"],
    BSD: ["BSD-2-Clause"],
    BSD + NO_ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    BSD.replace("are permitted", "are not permitted"): [],
    "// SPDX-License-Identifier: GPL-3.0-only": ["GPL-3.0"],
    "# SPDX-License-Identifier: MIT-0": ["MIT-0"],
    "SPDX-License-Identifier: (LGPL-2.1-or-later OR MIT)": ["LGPL-2.1", "MIT"],
    "They studied at Harvard or MIT, by version 2.0 of the story.": [],
}


def brute_force(text):
    """Return the licenses in ``text`` by checking shingle containment of every template in every window."""

    def to_shingles(segment):
        return list(pairwise(re.findall(r"[^\W_]+", segment.lower())))

    text_shingles, matches = to_shingles(text), []
    for name, template in (
        (name, template)
        for name, templates in NOTICES.items()
        for template in templates
    ):
        segments, anchor = [
            to_shingles(segment) for segment in template.split("...")
        ], to_shingles(re.search("{.*}", template)[0])
        template_shingles = {shingle for segment in segments for shingle in segment}
        stride = max(
            1
            << (sum(map(len, segments)) + 8 * len(segments[1:]) - 1).bit_length()
            >> 1,
            1,
        )
        for pos in (
            pos
            for pos, shingle in enumerate(text_shingles)
            if shingle == anchor[0] and text_shingles[pos : pos + len(anchor)] == anchor
        ):
            window_starts = (
                start
                for start in range(0, pos + 1, stride)
                if pos + len(anchor) <= start + 3 * stride
            )
            if any(
                100
                * len(template_shingles & {*text_shingles[start : start + 3 * stride]})
                >= 80 * len(template_shingles)
                for start in window_starts
            ):
                matches.append((pos, len(anchor), name))
    return sorted(
        {
            name
            for pos, size, name in matches
            if size
            == max(
                other_size for other_pos, other_size, _ in matches if other_pos == pos
            )
        }
    )


def test_distinguishes_similar_licenses(spark):
    result_df = scan_licenses(
        documents(spark, enumerate(LICENSES_BY_DECLARATION))
    ).select("doc_id", "licenses")
    assert (
        dict(
            zip(
                LICENSES_BY_DECLARATION,
                (licenses for _, licenses in sorted(collect_rows(result_df))),
            )
        )
        == LICENSES_BY_DECLARATION
    )


def test_corrupted_notices_match_brute_force(spark):
    rng = random.Random(1)
    templates = [
        text
        for name, texts in NOTICES.items()
        if name not in EXTENDED_BY
        for text in texts
    ]
    long_templates = [text for text in templates if not text.startswith(("{", "SPDX"))]
    texts = []
    for i in range(300):
        words = re.findall(
            r"\w+",
            f"{rng.choice(templates)} {generate_text(i, i % 9)} {rng.choice(long_templates)}",
        )
        texts.append(
            " ".join(
                word if rng.random() < 0.94 else rng.choice(["", "not", "3"])
                for word in words
            )
        )
    expected = [(i, brute_force(text)) for i, text in enumerate(texts)]
    assert (
        sorted(
            collect_rows(
                scan_licenses(documents(spark, enumerate(texts))).select(
                    "doc_id", "licenses"
                )
            )
        )
        == expected
    )
    assert {len(licenses) for _, licenses in expected} >= {0, 1, 2}


def test_detects_every_notice_at_any_offset_without_false_positives(spark):
    cases = [
        (name, text, offset)
        for name, texts in NOTICES.items()
        for text in texts
        for offset in (0, 7, 31)
    ]
    rows = [
        (i, f"{generate_text(i, offset)}\n{text.upper()} {generate_text(-i, i % 3)}")
        for i, (_, text, offset) in enumerate(cases)
    ]
    result_df = scan_licenses(documents(spark, rows))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_query_plan(result_df)
    )
    for doc_id, licenses, matches in collect_rows(result_df):
        name, text, start = cases[doc_id]
        end = start + len(re.findall(r"\w+", text))
        assert (licenses, matches) == (
            [name],
            [{"start": start, "end": end, "license": name, "containment": 1.0}],
        )


def test_containment_of_edited_notices_matches_brute_force(spark, as_if_huge):
    rng = random.Random(0)
    notice = [f"term{i}" for i in range(41)]
    edit_positions = [rng.sample(range(41), rng.randrange(8)) for _ in range(40)]
    variants = [
        ["other" if pos in positions else word for pos, word in enumerate(notice)]
        for positions in edit_positions
    ]
    containments = [
        len({*zip(variant, variant[1:])} & {*zip(notice, notice[1:])}) / 40
        for variant in variants
    ]
    rows = [
        (i, f"{generate_text(i, i)} {' '.join(variant)} {generate_text(-i, 50)}")
        for i, variant in enumerate(variants)
    ]
    notices = {"Own": [" ".join(notice), "one"]}
    result_df = scan_licenses(documents(spark, rows), notices).select(
        "doc_id", "matches.containment"
    )
    assert sorted(collect_rows(result_df)) == [
        (i, [containment] * (containment >= 0.8))
        for i, containment in enumerate(containments)
    ]


def test_handles_edge_case_rows(spark):
    mit_notice = "Released under the MIT License."
    all_rights_reserved_id = "LicenseRef-All-Rights-Reserved"
    expected = [
        (1, None, []),
        (2, "", []),
        (3, "license", []),
        (None, mit_notice, ["MIT"]),
        (None, "none", []),
        (4, mit_notice, ["MIT"]),
        (4, mit_notice, ["MIT"]),
        (4, "all rights " + generate_text(1, 9) + " rights reserved", []),
        (
            5,
            f"{mit_notice * 50} {generate_text(1, 100_000)} All rights reserved",
            [all_rights_reserved_id, "MIT"],
        ),
        (
            6,
            "This work is licensed under the GNU General Public License, version",
            ["LicenseRef-GPL"],
        ),
    ]
    result_df = scan_licenses(
        add_conflicting_columns(documents(spark, [row[:2] for row in expected]))
    ).select("doc_id", "licenses")
    assert sort_rows(collect_rows(result_df)) == sort_rows(
        (doc_id, licenses) for doc_id, _, licenses in expected
    )
    assert scan_licenses(documents(spark, [])).isEmpty()
