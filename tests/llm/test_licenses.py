from __future__ import annotations

import re
import textwrap
from itertools import pairwise
from random import Random

import pytest

from kerbstone.llm import licenses
from kerbstone.llm.license_templates import (
    APACHE_HEADER,
    BSD_2_TEXT,
    BSD_3_TEXT,
    BSD_GRANT,
    BSD_THIRD_CLAUSE,
    LICENSES,
    MIT_GRANT,
    MIT_TEXT,
    License,
)
from kerbstone.llm.licenses import find_license_matches, scan_licenses
from tests.llm.corpus import (
    BLANK_TEXTS,
    TEXT_SCHEMA,
    random_text,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df


def bigrams(text: str) -> set:
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


def test_each_template_matches_its_own_license(spark):
    templates = [(lic.name, text) for lic in LICENSES for text in lic.templates]
    docs = [
        (n, f"Some words before.\n\n{text}\n\nAnd after.")
        for n, (_, text) in enumerate(templates)
    ]
    result_df = scan_licenses(make_df(spark, TEXT_SCHEMA, docs)).select(
        "doc_id", "license", "dice"
    )
    assert_rows_equal(
        result_df, [(n, name, 1.0) for n, (name, _) in enumerate(templates)]
    )


def test_detects_reworded_commented_and_multiple_licenses(spark):
    commented = "\r\n".join(f" * {line.upper()}" for line in MIT_GRANT.splitlines())
    docs = [
        (1, "Text.\nReleased under the MIT Licence sadly\nMore text."),
        (2, f"Copyright someone\r\n \r\n{commented}"),
        (3, f"All rights reserved.\n\n{BSD_GRANT}\n\n{BSD_THIRD_CLAUSE}"),
        (4, "They were released under the terms of a driving license."),
        (5, "Copyright 2020 by some people. All rights reserved. Write to us."),
    ]
    rights_reserved = "LicenseRef-All-Rights-Reserved"
    assert_rows_equal(
        scan_licenses(make_df(spark, TEXT_SCHEMA, docs)),
        [
            (1, "MIT", "permissive", 8 / 9, ["MIT"]),
            (2, "MIT", "permissive", 1.0, ["MIT"]),
            (
                3,
                "BSD-3-Clause",
                "permissive",
                1.0,
                ["BSD-2-Clause", "BSD-3-Clause", rights_reserved],
            ),
            (4, None, None, None, []),
            (5, rights_reserved, "restricted", 1.0, [rights_reserved]),
        ],
    )


def test_restricted_or_negated_notices_are_not_classified_as_permissive(spark):
    cc_notice = "This work is licensed under a Creative Commons Attribution{} License."
    rights_reserved = "LicenseRef-All-Rights-Reserved", "restricted"
    cases = {
        cc_notice.format("-NoDerivs 4.0 International"): ("CC-BY-ND-4.0", "restricted"),
        cc_notice.format("-Non-Commercial 4.0 International"): (
            "CC-BY-NC-4.0",
            "restricted",
        ),
        cc_notice.format("-NonCommercial 3.0 Unported"): ("CC-BY-NC-3.0", "restricted"),
        cc_notice.format(" 4.0 International NC"): ("CC-BY-4.0", "uncertain"),
        "This work is not licensed under the MIT License.": ("MIT", "uncertain"),
        "It isn't, of course, licensed under the MIT License.": ("MIT", "uncertain"),
        f"{MIT_TEXT}\n\nLicensed under CC BY-NC 4.0.": ("MIT", "uncertain"),
        "This project is licensed under the MIT License - see the LICENSE file for details.": (
            "MIT",
            "permissive",
        ),
        "// SPDX-License-Identifier: MIT\nint main;": ("MIT", "permissive"),
        "# SPDX-License-Identifier: GPL-3.0-or-later": ("GPL-3.0", "copyleft"),
        "Copyright 2020 Example Inc, all rights reserved": rights_reserved,
    }
    result_df = scan_licenses(make_df(spark, TEXT_SCHEMA, list(enumerate(cases))))
    expected = [
        (doc_id, *classification)
        for doc_id, classification in enumerate(cases.values())
    ]
    assert_rows_equal(result_df.select("doc_id", "license", "kind"), expected)


def wrapped(text: str) -> str:
    return textwrap.fill(" ".join(text.split()), 50)


def in_source_file(text: str) -> str:
    comment = textwrap.indent(wrapped(text), " * ")
    code = "".join(f"int value{n} = {n};\n" for n in range(200))
    return f"{code}/*\n{comment}\n */\n{code}"


def in_one_line(text: str) -> str:
    filler = random_text(Random(1), "aa", 300).capitalize()
    return " ".join(f"{filler}. {text} {filler}".split())


@pytest.mark.parametrize("layout", [wrapped, in_source_file, in_one_line])
def test_detects_licenses_with_holder_names_in_any_layout(spark, layout):
    # The copyright holder's name is fictional.
    texts = {
        "MIT": MIT_TEXT.replace("any person", "anyone"),
        "BSD-2-Clause": BSD_2_TEXT,
        "BSD-3-Clause": BSD_3_TEXT.replace("the copyright holder", "Example Works"),
        "Apache-2.0": f"{APACHE_HEADER} You may obtain a copy of the License from Example Works.",
    }
    header = "Copyright 2020 Example Works. All rights reserved.\n"
    docs = [(n, layout(header + text)) for n, text in enumerate(texts.values())]
    result_df = scan_licenses(make_df(spark, TEXT_SCHEMA, docs)).select(
        "doc_id", "license"
    )
    assert_rows_equal(result_df, list(enumerate(texts)))


def test_distinguishes_full_license_texts_without_case_or_punctuation(spark):
    texts = {"MIT": MIT_TEXT, "BSD-2-Clause": BSD_2_TEXT, "BSD-3-Clause": BSD_3_TEXT}
    docs = [
        (n, re.sub(r"\W+", " ", text.lower())) for n, text in enumerate(texts.values())
    ]
    result_df = scan_licenses(make_df(spark, TEXT_SCHEMA, docs)).select(
        "doc_id", "licenses"
    )
    assert_rows_equal(result_df, [(n, [name]) for n, name in enumerate(texts)])


def test_documentation_licenses_and_older_versions_are_copyleft(spark):
    # These are synthetic notices based on the wording of each license.
    gfdl_notice = (
        "Copyright 2004 A. Writer. Permission is granted to copy, distribute and/or modify this"
        " manual under the terms of the GNU Free Documentation License, Version {} or any later"
        " version published by the Free Software Foundation; with no Invariant Sections."
    )
    texts = {
        "GFDL-1.2": gfdl_notice.format("1.2"),
        "GFDL-1.3": gfdl_notice.format("1.3"),
        "LGPL-2.0": "Released under the GNU Library General Public License, version 2.",
        "MPL-1.1": "The contents of this folder are subject to the Mozilla Public License Version"
        ' 1.1 (the "License"); you may not use this file except in compliance with the License.',
        "Artistic-1.0-Perl": "# SPDX-License-Identifier: Artistic-1.0-Perl",
    }
    result_df = scan_licenses(
        make_df(spark, TEXT_SCHEMA, list(enumerate(texts.values())))
    )
    expected = [(n, name, "copyleft") for n, name in enumerate(texts)]
    assert_rows_equal(result_df.select("doc_id", "license", "kind"), expected)


def test_long_runs_of_punctuation_match_nothing(spark):
    docs = list(enumerate([". " * 300_000, "\n" + "-" * 600_000, ":\n *" * 150_000]))
    assert find_license_matches(make_df(spark, TEXT_SCHEMA, docs)).isEmpty()


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_size_filter_does_not_drop_matches(spark, threshold):
    rng = Random(1)
    texts = [" ".join(random_words(rng, rng.randrange(40), 4)) for _ in range(400)]
    known_licenses = [
        License(f"L{n:02}", "made-up", (text,)) for n, text in enumerate(texts[:25])
    ]
    expected = []
    for doc_id, doc_bigrams in enumerate(map(bigrams, texts)):
        candidates = [
            (
                -2 * overlap / (len(doc_bigrams) + len(bigrams(lic.templates[0]))),
                -overlap,
                lic.name,
            )
            for lic in known_licenses
            if (overlap := len(doc_bigrams & bigrams(lic.templates[0])))
        ]
        dice, overlap, name = min(candidates, default=(0, 0, None))
        if -dice >= threshold:
            expected.append((doc_id, name, "made-up", -dice, -overlap))
    assert len(expected) > 20
    docs_df = make_df(spark, TEXT_SCHEMA, list(enumerate(texts)))
    assert_rows_equal(
        find_license_matches(docs_df, known_licenses, threshold), expected
    )


def test_edge_case_rows_and_notice_at_end_of_long_text(spark):
    notice = "Licensed under CC BY 4.0."
    long_text = "\n".join(random_text(Random(n), "aa", 2000) for n in range(100))
    docs = [
        *enumerate([*BLANK_TEXTS, "word"]),
        (5, notice),
        (5, notice),
        (None, notice),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, TEXT_SCHEMA, [*docs, (6, f"{long_text}\n{notice}")])
    )
    expected = [(n, None, None) for n in range(4)] + [
        (n, "CC-BY-4.0", 1.0) for n in (5, 6, None)
    ]
    assert_rows_equal(
        scan_licenses(docs_df).select("doc_id", "license", "dice"), expected
    )


def test_no_documents_and_no_templates(spark):
    assert scan_licenses(make_df(spark, TEXT_SCHEMA, [])).isEmpty()
    assert find_license_matches(
        make_df(spark, TEXT_SCHEMA, [(1, "All rights reserved.")]), []
    ).isEmpty()


def test_rejects_templates_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(licenses, "TEMPLATE_BYTES", 100)
    with pytest.raises(ValueError):
        scan_licenses(make_df(spark, TEXT_SCHEMA, []))
