"""Tests for detecting license notices at any offset in synthetic documents."""

import re
from itertools import product
from pathlib import Path

import pytest

from fieldpace.llm.license_notices import load_common_notices, read_license_texts
from fieldpace.llm.licenses import STRIDE, compute_num_bands, scan_licenses
from tests.llm.corpus import (
    make_document,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support.tables import collect_tuples

# License texts shipped with Debian, keyed by file name.
SYSTEM_LICENSE_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENSE_NAMES = {
    name: name
    for name in "Apache-2.0 BSD CC0-1.0 GFDL-1.2 GFDL-1.3 LGPL-2.1 MPL-1.1 MPL-2.0".split()
}
SYSTEM_LICENSE_NAMES |= {
    name: f"{name}.0" for name in "GPL-1 GPL-2 GPL-3 LGPL-2 LGPL-3".split()
} | {"Artistic": "Artistic-1.0"}


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _containment(notice: str, text: str) -> float:
    notice_shingles, text_shingles = (
        set(zip(words, words[1:], words[2:])) for words in map(_words, (notice, text))
    )
    return len(notice_shingles & text_shingles) / len(notice_shingles)


def test_identifies_every_common_notice_without_false_positives(spark):
    notices = collect_tuples(load_common_notices(spark), "license", "notice")
    rows = [
        make_document(
            i, f"{generate_text(i, i)} {notice.upper()}.\n{generate_text(i, 9)}"
        )
        for i, (_, notice) in enumerate(notices)
    ]
    two_notice_doc = make_document(
        None,
        generate_text(1, 30_000)
        + " All rights\n# reserved! Released under the MIT License",
    )
    matches_df = scan_licenses(
        table(
            spark,
            [
                *rows,
                two_notice_doc,
                two_notice_doc,
                make_document(-9, "All rights are reserved"),
                *make_edge_case_documents(),
            ],
        )
    )
    expected = [(None, "All-Rights-Reserved", 1.0, 30_000), (None, "MIT", 1.0, 30_003)]
    assert collect_tuples(matches_df) == expected + [
        (i, name, 1.0, i) for i, (name, _) in enumerate(notices)
    ]


def test_containment_is_exact_and_ignores_scattered_shingles(spark, nothing_is_small):
    words = generate_text(1, 50).split()
    notices_df = spark.createDataFrame(
        [("own", "Own", " ".join(words))],
        "family string, license string, notice string",
    )
    scattered_text = f" {generate_text(2, 40)} ".join(
        " ".join(words[i : i + 3]) for i in range(48)
    )
    texts = [
        " ".join([*words[:20], "changed", *words[21:]]),
        " ".join(words[:30]),
        scattered_text,
    ]
    matches_df = scan_licenses(
        table(spark, [make_document(i, text) for i, text in enumerate(texts)]),
        notices_df,
    )
    assert collect_tuples(matches_df) == [(0, "Own", 45 / 48, 0)]
    assert collect_tuples(scan_licenses(table(spark, []), notices_df)) == []


def test_single_word_substitutions_are_scored_against_the_full_notice(spark):
    notices = collect_tuples(load_common_notices(spark), "family", "license", "notice")
    originals = [
        _words(notice) for family, _, notice in notices if family in ("BSD", "GNU")
    ]
    # The edits to the notices are synthetic.
    texts = [
        " ".join([*words[:i], "changed", *words[i + 1 :]])
        for words in originals
        for i in range(len(words))
    ]
    expected = set()
    for i, text in enumerate(texts):
        scores = [(name, _containment(notice, text)) for _, name, notice in notices]
        best_score = max(score for _, score in scores)
        expected |= {
            (i, name, score) for name, score in scores if score == best_score >= 0.8
        }
    rows = [
        make_document(i, f"{generate_text(i, i % 37)} {text} {generate_text(i, 9)}")
        for i, text in enumerate(texts)
    ]
    assert sorted(
        collect_tuples(
            scan_licenses(table(spark, rows)), "doc_id", "license", "containment"
        )
    ) == sorted(expected)


def test_threshold_applies_to_the_full_notice_across_edit_types(spark):
    words = generate_text(1, 52).split()
    notice = " ".join(words)
    notices_df = spark.createDataFrame(
        [("own", "Own", notice)], "family string, license string, notice string"
    )
    variants = [
        words[:42],
        words[:41],
        [*words[26:], *words[:26]],
        [*words[46:], *words[:46]],
        [*words[:26], *words[5:9], *words[26:]],
        [
            f"{generate_text(i + 2, 19)} {word}" if i in (7, 20, 32, 45) else word
            for i, word in enumerate(words)
        ],
    ]
    texts = [
        f"{generate_text(2, offset)} {' '.join(variant)}"
        for variant in variants
        for offset in range(100, 100 + STRIDE)
    ]
    matches_df = scan_licenses(
        table(spark, [make_document(i, text) for i, text in enumerate(texts)]),
        notices_df,
    )
    scores = [_containment(notice, text) for text in texts]
    assert sorted(collect_tuples(matches_df)) == [
        (i, "Own", score, 100 + i % STRIDE)
        for i, score in enumerate(scores)
        if score >= 0.8
    ]


def test_same_family_matches_are_suppressed_only_when_overlapping(spark):
    standard_notices = {
        name: text
        for name, text in collect_tuples(
            load_common_notices(spark), "license", "notice"
        )
        if "later" in text
    }
    # The edits to the notices are synthetic.
    cases = [
        (standard_notices["GPL-3.0"], "GPL-3.0", 1.0),
        (standard_notices["LGPL-2.1"], "LGPL-2.1", 1.0),
        (
            standard_notices["AGPL-3.0"].replace("published", "changed"),
            "AGPL-3.0",
            33 / 36,
        ),
        ("licensed under the GNU General Public License, version 3", "GPL-3.0", 1.0),
        ("under the GNU Lesser General Public License, version 2.1", "LGPL-2.1", 8 / 9),
    ]
    repeated_phrase_case = (
        standard_notices["GPL-2.0"].replace(
            "as published by", "as published by as published by"
        ),
        "GPL-2.0",
        1.0,
    )
    pairs = [
        *product(cases, repeat=2),
        (cases[0], repeated_phrase_case),
        (repeated_phrase_case, cases[0]),
    ]
    rows, expected = [], []
    for i, (
        ((first_text, *first_match), (second_text, *second_match)),
        gap,
    ) in enumerate(product(pairs, (0, 1, 20, 3_000))):
        rows.append(
            make_document(i, f"{first_text}. {generate_text(i, gap)} {second_text}.")
        )
        expected += [
            (i, *first_match, 0),
            (i, *second_match, len(_words(first_text)) + gap),
        ]
    assert sorted(collect_tuples(scan_licenses(table(spark, rows)))) == sorted(expected)


def test_identifies_licenses_in_headers_spdx_tags_and_urls(spark):
    # Standard license wording embedded in synthetic snippets.
    cases = {
        "// SPDX-License-Identifier: GPL-2.0-only\n#include <a.h>": "GPL-2.0",
        "# SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        " * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU "
        "General Public License version 2 only, as\n * published by the Free Software Foundation.": "GPL-2.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 License.": "CC-BY-SA-3.0",
        '<a href="https://creativecommons.org/licenses/by-nc/2.5/">terms</a>': "CC-BY-NC-2.5",
    }
    matches_df = scan_licenses(
        table(spark, [make_document(i, text) for i, text in enumerate(cases)])
    )
    assert collect_tuples(matches_df, "doc_id", "license") == list(
        enumerate(cases.values())
    )


@pytest.mark.skipif(
    not all((SYSTEM_LICENSE_DIR / name).exists() for name in SYSTEM_LICENSE_NAMES),
    reason="needs Debian's texts",
)
def test_common_notices_identify_real_license_texts(spark):
    rows = [
        make_document(i, (SYSTEM_LICENSE_DIR / name).read_text())
        for i, name in enumerate(SYSTEM_LICENSE_NAMES)
    ]
    matches_df = scan_licenses(table(spark, rows)).filter(
        "license <> 'All-Rights-Reserved'"
    )
    assert set(collect_tuples(matches_df, "doc_id", "license")) == set(
        enumerate(SYSTEM_LICENSE_NAMES.values())
    )


def test_supports_full_length_license_texts_as_notices(spark, tmp_path):
    v1_words = generate_text(1, 5_000).split()
    v2_words = ["revised" if i % 40 == 20 else word for i, word in enumerate(v1_words)]
    for name, words in (("Own-1.0", v1_words), ("Own-2.0", v2_words)):
        (tmp_path / f"{name}.txt").write_text(" ".join(words))
    edited_text = " ".join(
        "changed" if i % 500 == 250 else word for i, word in enumerate(v2_words)
    )
    texts = [
        f"{generate_text(2, 70)} {' '.join(v1_words)}",
        edited_text,
        " ".join(v1_words[:3_900]),
    ]
    documents_df = table(
        spark, [make_document(i, text) for i, text in enumerate(texts)]
    )
    matches_df = scan_licenses(documents_df, read_license_texts(spark, str(tmp_path)))
    assert collect_tuples(matches_df) == [
        (0, "Own-1.0", 1.0, 70),
        (1, "Own-2.0", _containment(" ".join(v2_words), edited_text), 0),
    ]


@pytest.mark.parametrize("piece_size", [1, 5, STRIDE])
def test_num_bands_bounds_miss_rate_for_window_padded_with_unrelated_text(piece_size):
    min_similarity = (
        0.8 * piece_size / (2 * STRIDE + 0.2 * piece_size)
        if piece_size > 1
        else 1 / (2 * STRIDE)
    )
    assert (1 - min_similarity) ** compute_num_bands(piece_size, 80, 1e-4) < 1.5e-4
