import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyforge.llm.licence_expressions import evaluate_expression
from tallyforge.llm.licences import LICENCE_PHRASES, SPDX_TAG, scan_licences
from tallyforge.llm.queries import BASE_LICENCE_PHRASES, licence_notices
from tests.llm.samples import make_docs_df, words_of
from tests.support import assert_same_rows


def test_detected_phrases_match_brute_force_scan(spark, corpus, documents):
    expected = []
    for doc_id, text in documents:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ".join(words_of(text, True))
        )
        matches = [
            (i, phrase)
            for phrase, parts in (
                (phrase, phrase.split()) for phrase in LICENCE_PHRASES
            )
            for i, word in enumerate(words)
            if word == parts[0] and words[i : i + len(parts)] == parts
        ]
        base_matches = [
            (i, phrase) for i, phrase in matches if phrase in BASE_LICENCE_PHRASES
        ]
        position_bounds = (
            agg((i for i, _ in base_matches), default=None) for agg in (min, max)
        )
        labels = (
            ",".join(sorted({LICENCE_PHRASES[p] for _, p in group}))
            for group in (base_matches, matches)
        )
        expected.append(
            (doc_id, len(words), len(base_matches), *position_bounds, *labels)
        )
    assert any(row[2] for row in expected)
    assert_same_rows(licence_notices(spark, corpus.dir).drop("score"), expected)


def test_notices_match_whole_words_and_may_overlap(spark):
    texts = [
        "é CC-BY-NC, cc\n * By; submit license, MIT licenses, mit\xa0license",
        "ü /* SPDX-License-Identifier: (GPL-2.0+ OR MIT) */\nSPDX-License-Identifier: Apache-2.0",
        "Each file has an SPDX license identifier",
    ]
    scanned_df = scan_licences(make_docs_df(spark, enumerate(texts)))
    assert_same_rows(
        scanned_df.select(
            "doc_id", "notices.word", "notices.phrase", "families", "restriction"
        ),
        [
            (0, [1, 1, 4], ["cc by", "cc by nc", "cc by"], ["cc-by", "cc-by-nc"], 0.9),
            (1, [1, 9], [SPDX_TAG, SPDX_TAG], ["apache", "gpl", "mit"], 0.2),
            (2, [], [], [], 0.0),
        ],
    )


@pytest.mark.parametrize(
    "expression, families, restriction",
    [
        ("MIT OR GPL-3.0-only AND AGPL-3.0", "agpl gpl mit", 0.1),
        ("(MIT OR GPL-3.0-only) AND AGPL-3.0", "agpl gpl mit", 0.7),
        ("AGPL-3.0 and GPL-3.0 or mit", "agpl gpl mit", 0.1),
        ("CC-BY-SA-4.0 AND GPL-2.0+ WITH Classpath-exception-2.0", "cc-by-sa gpl", 0.5),
        ("CC-BY-NC-SA-4.0 OR LicenseRef-Own", "cc-by-nc unknown", 0.9),
        ("BSD-3-Clause) see the file OR MIT", "bsd", 0.1),
        ("LGPL-2.1\nOR MIT", "lgpl", 0.4),
        ("GPL-2.0 with no warranty", "gpl", 0.6),
        ("Proprietary with care OR MIT", "proprietary", 1.0),
        ("CC-BY-SA-4.0 WITH Linux-syscall-note", "cc-by-sa", 0.375),
        pytest.param("(" * 5000 + "MIT" + ")" * 5000, "mit", 0.1, id="deeply nested"),
        *(
            (malformed, "unknown", 1.0)
            for malformed in ("", "MIT OR", "(MIT", "AND MIT", "()")
        ),
    ],
)
def test_expressions_respect_precedence_and_parentheses(
    expression, families, restriction
):
    assert evaluate_expression(expression.encode()) == (
        set(families.split()),
        restriction,
    )


def joined(left: tuple, operator: str, right: tuple) -> tuple[str, float]:
    """Combine two (expression, restriction) pairs, adding parentheses only for OR inside AND."""
    texts, restrictions = zip(left, right)
    operands = (
        f"({text})" if operator == "AND" and " OR " in text else text for text in texts
    )
    return f" {operator} ".join(operands), (max if operator == "AND" else min)(
        restrictions
    )


LICENCES = [
    ("MIT", 0.1),
    ("MPL-2.0", 0.4),
    ("AGPL-3.0", 0.7),
    ("GPL WITH Font-exception", 0.45),
]
OPERATORS = st.sampled_from(["AND", "OR"])


@given(
    st.recursive(
        st.sampled_from(LICENCES),
        lambda child: st.builds(joined, child, OPERATORS, child),
    )
)
def test_restriction_matches_generated_expression_tree(example):
    text, restriction = example
    assert evaluate_expression(text.encode()).restriction == pytest.approx(restriction)


def test_all_rights_reserved_applies_only_without_licence_grant(spark):
    # A synthetic copyright header, on its own and followed by licence grants.
    header = "Copyright 2020 Example Works. All rights reserved.\n"
    grants = [
        "",
        "Redistribution and use in source and binary forms",
        "MIT License; CC BY-NC",
    ]
    docs_df = make_docs_df(spark, enumerate(header + grant for grant in grants))
    assert sorted(
        scan_licences(docs_df).select("doc_id", "families", "restriction").collect()
    ) == [
        (0, ["proprietary"], 1.0),
        (1, ["bsd", "proprietary"], 0.1),
        (2, ["cc-by", "cc-by-nc", "mit", "proprietary"], 0.9),
    ]


def test_notices_joined_in_a_sentence_evaluate_as_one_expression(spark):
    expected = {
        "Under the Apache License, Version 2.0, or (at your option) the MIT license": 0.1,
        "CC BY-NC 4.0 or CC BY-SA 4.0": 0.5,
        "MIT License or Apache License and GNU General Public License": 0.1,
        "MIT License or Apache License. The fonts are CC BY-ND.": 0.8,
        "GNU General Public License version 2 or later; MIT License": 0.6,
        "MIT License or CC BY\nSPDX-License-Identifier: MPL-2.0": 0.4,
        "or CC BY or": 0.2,
        "CC BY-NC" + " 1" * 40 + " or the MIT License": 0.1,
        "GNU General Public License, version 2, with the Classpath Exception": 0.45,
        "GNU General Public License with the linking exception, or CC BY-SA": 0.45,
        "GNU General Public License, with no exception": 0.6,
    }
    scanned_df = scan_licences(make_docs_df(spark, enumerate(expected)))
    assert_same_rows(
        scanned_df.select("doc_id", "restriction"), enumerate(expected.values())
    )


def test_scans_many_spdx_tags_on_one_line_in_linear_time(spark):
    docs_df = make_docs_df(
        spark, [(1, "SPDX-License-Identifier:MIT OR " * 20_000 + "ISC")]
    )
    start_time = time.monotonic()
    assert len(scan_licences(docs_df).first().notices) == 20_000
    assert time.monotonic() - start_time < 20
