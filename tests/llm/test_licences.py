"""Tests for licence detection and inheritance. All projects, authors and files are synthetic."""

from __future__ import annotations

import math
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from kerbside.llm.licence_matching import RESERVED, UNKNOWN, LicenceMatcher
from kerbside.llm.licence_templates import (
    standard_notices,
    standard_templates,
    load_licence_texts,
)
from kerbside.llm.licences import MIN_SIMILARITY, scan_licences
from kerbside.sources.frames import create_small_df
from tests.builders import to_multiset
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    collect_by_id,
    edge_case_rows,
    generate_text,
    words,
)

LICENCE_TEXTS = {
    name: " ".join(text.split()) for name, text in load_licence_texts().items()
}
LICENCE_TEXTS_AND_NOTICES = LICENCE_TEXTS | {
    name: " ".join(parts) for name, parts in standard_notices().items()
}


@pytest.fixture(scope="module")
def matcher():
    return LicenceMatcher(standard_templates(), MIN_SIMILARITY)


def match_licences(matcher, text, is_licence_file=False):
    licences = sorted({licence for licence, _ in matcher.find(text, is_licence_file)})
    assert not licences or re.search(matcher.cue, text, re.IGNORECASE)
    return licences


def create_files_df(spark, rows):
    df = create_small_df(
        spark, rows, "doc_id long, project string, path string, text string"
    )
    return df.withColumns(
        {name: lit("extra") for name in (*COLLIDING_COLUMNS, "folder", "licence")}
    )


def format_as_header(text):
    lines = [
        "Copyright 2020 Ada Example. All rights reserved.",
        "",
        *textwrap.wrap(text, 70),
    ]
    return "".join(f"# {line}\n" for line in lines) + "\nimport os\n"


def test_inherits_from_nearest_licence_file(spark):
    rows = [
        (
            1,
            "a",
            "LICENSE",
            f"Copyright 2020 Ada Example\n\n{LICENCE_TEXTS_AND_NOTICES['MIT']}",
        ),
        (2, "a", "src/deep/er/main.py", "print()"),
        (3, "a", "vendor/COPYING.txt", LICENCE_TEXTS_AND_NOTICES["GPL-2.0"]),
        (4, "a", "./vendor//lib/x.c", None),
        (
            5,
            "a",
            "vendor/lib/y.py",
            format_as_header(LICENCE_TEXTS_AND_NOTICES["Apache-2.0"]),
        ),
        (6, "a", "vendored/z.c", ""),
        (7, "a", "closed/LICENCE.md", "Ask the author for a licence before any use."),
        (8, "a", "closed/w.c", "Driving licence numbers are not checked here."),
        (9, "b", "src/main.py", "print()"),
        (10, "a", "src/license.py", "def check(): pass"),
        (11, "c", "LICENSE-MIT", LICENCE_TEXTS_AND_NOTICES["MIT"]),
        (12, "c", "LICENSE-ISC", LICENCE_TEXTS_AND_NOTICES["ISC"]),
        (13, "c", "main.rs", ""),
    ]
    actual = collect_by_id(scan_licences(create_files_df(spark, rows)))
    assert (actual.pop(11).licence, actual.pop(12).licence) == ("MIT", "ISC")
    assert {n: (r.licence, r.origin, r.licence_path) for n, r in actual.items()} == {
        1: ("MIT", "own", "LICENSE"),
        2: ("MIT", "inherited", "LICENSE"),
        3: ("GPL-2.0", "own", "vendor/COPYING.txt"),
        4: ("GPL-2.0", "inherited", "vendor/COPYING.txt"),
        5: ("Apache-2.0", "own", "vendor/lib/y.py"),
        6: ("MIT", "inherited", "LICENSE"),
        7: (UNKNOWN, "own", "closed/LICENCE.md"),
        8: (UNKNOWN, "inherited", "closed/LICENCE.md"),
        9: (None, None, None),
        10: ("MIT", "inherited", "LICENSE"),
        13: ("ISC AND MIT", "inherited", "LICENSE-ISC"),
    }


def test_distinguishes_similar_licences(spark):
    notices = [
        (name, format_as_header(text))
        for name, text in [*LICENCE_TEXTS_AND_NOTICES.items(), *LICENCE_TEXTS.items()]
    ]
    notices += [
        (RESERVED, "All rights reserved."),
        ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
        ("MIT", f"{generate_text(1, 900)}\nReleased under the MIT License."),
        ("LGPL-2.1", "// SPDX-License-Identifier: LGPL-2.1"),
    ]
    rows = [(n, "p", f"{n}.txt", text) for n, (_, text) in enumerate(notices)]
    actual = collect_by_id(scan_licences(create_files_df(spark, rows)))
    assert [actual[n].licence for n in range(len(rows))] == [
        name for name, _ in notices
    ]


def test_detects_wrapped_notices_without_line_comment_prefixes(spark):
    code = "\n".join(generate_text(seed, 1) for seed in range(60))
    comment_styles = ["/*\n{}\n*/\n", '"""{}"""\n', "<!--\n{}\n-->\n", "{}\n\n"]
    clause_pattern = r" (?=Redistributions|Neither|THIS SOFTWARE IS|The above)"
    notices = [
        ("MIT", f"{generate_text(1, 6)[:-1]}{end} Released under the MIT License.")
        for end in ".!?"
    ]
    for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "LGPL-2.1", "AGPL-3.0"):
        for width, parts in [
            (72, [LICENCE_TEXTS_AND_NOTICES[name]]),
            (79, re.split(clause_pattern, LICENCE_TEXTS_AND_NOTICES[name])),
        ]:
            header = "\n\n".join(textwrap.fill(part, width) for part in parts)
            notices += [(name, style.format(header) + code) for style in comment_styles]
    rows = [(n, "p", f"{n}.txt", text) for n, (_, text) in enumerate(notices)]
    actual = collect_by_id(scan_licences(create_files_df(spark, rows)))
    assert [actual[n].licence for n in range(len(rows))] == [
        name for name, _ in notices
    ]


@pytest.mark.parametrize("name", LICENCE_TEXTS_AND_NOTICES)
def test_licence_without_templates_does_not_match_similar_licence(name):
    holdout_matcher = LicenceMatcher(
        [pair for pair in standard_templates() if pair[0] != name], MIN_SIMILARITY
    )
    for text in {
        LICENCE_TEXTS_AND_NOTICES[name],
        load_licence_texts().get(name, LICENCE_TEXTS_AND_NOTICES[name]),
    }:
        assert match_licences(holdout_matcher, text, is_licence_file=True) in (
            [],
            [UNKNOWN],
        )
    assert match_licences(holdout_matcher, f"# SPDX-License-Identifier: {name}\n") == [
        UNKNOWN
    ]


@pytest.mark.parametrize(
    "header, expected",
    [
        (
            "This file is licensed under the Eclipse Public License Version 2.0",
            [UNKNOWN],
        ),
        ("SPDX-License-Identifier: MIT AND GPL-3.0", ["GPL-3.0", "MIT"]),
        (
            "SPDX-License-Identifier: (GPL-2.0-or-later OR BUSL-1.1)",
            ["GPL-2.0", UNKNOWN],
        ),
        *(
            (f"SPDX-License-Identifier: {name}", [UNKNOWN])
            for name in (
                "BUSL-1.1",
                "SSPL-1.0",
                "EPL-2.0",
                "LicenseRef-Proprietary",
                "MIT-0",
            )
        ),
        ("Licensed under the Apache License, Version 1.1.", [UNKNOWN]),
        ("Distributed under the GNU General Public License.", [UNKNOWN]),
        ("Licensed under CC BY-NC 3.0.", [UNKNOWN]),
        ("This file is not licensed under the MIT License.", [UNKNOWN]),
        (
            "Released under version 2 of the GNU General\n# Public Licence (GPL).",
            ["GPL-2.0"],
        ),
        ("Released under GPLv3 or, at your option, any later version.", ["GPL-3.0"]),
        ("License: MIT/Apache-2.0", ["Apache-2.0", "MIT"]),
        ("CC BY-SA 4.0", ["CC-BY-SA-4.0"]),
        (
            "MIT\n# Steam is released under pressure, subject to checks. Bring a licence.",
            [],
        ),
    ],
)
def test_declared_licence_name_requires_full_match(matcher, header, expected):
    assert (
        match_licences(matcher, f"# {header}\nimport os\nrun(this and that)\n")
        == expected
    )


@pytest.mark.parametrize(
    "name, old, new, expected",
    [
        (
            "BSD-3-Clause",
            "THE COPYRIGHT HOLDER",
            "ADA EXAMPLE AND CO",
            ["BSD-3-Clause"],
        ),
        ("BSD-2-Clause", " Redistributions", "\n 1. Redistributions", ["BSD-2-Clause"]),
        ("MIT", "Permission is", "The MIT License (MIT)\n\nPermission is", ["MIT"]),
        (
            "MIT",
            "Permission is",
            f"{LICENCE_TEXTS['GPL-2.0']}\nPermission is",
            ["GPL-2.0", "MIT"],
        ),
        (
            "MIT",
            "THE SOFTWARE IS",
            "It shall be used for good alone. THE SOFTWARE IS",
            [UNKNOWN],
        ),
        ("MIT", "sublicense, and/or sell ", "", [UNKNOWN]),
        ("ISC", "any purpose", "any non-commercial purpose", [UNKNOWN]),
        ("GPL-3.0", "Version 3,", "Version 4,", ["GPL-3.0", UNKNOWN]),
        (
            "ISC",
            "OF THIS SOFTWARE.",
            "OF THIS SOFTWARE.\nResale is prohibited.",
            ["ISC", UNKNOWN],
        ),
    ],
    ids=lambda value: str(value)[:12],
)
def test_allows_custom_copyright_holder_but_not_modified_terms(
    matcher, name, old, new, expected
):
    assert old in LICENCE_TEXTS[name]
    assert (
        match_licences(
            matcher, LICENCE_TEXTS[name].replace(old, new), is_licence_file=True
        )
        == expected
    )


def test_directory_licence_does_not_override_unknown_declaration(spark):
    rows = [(1, "p", "LICENSE", LICENCE_TEXTS["MIT"])]
    rows += [
        (2, "p", "a.c", "// SPDX-License-Identifier: MIT AND LicenseRef-Proprietary")
    ]
    actual = collect_by_id(scan_licences(create_files_df(spark, rows)))[2]
    assert (actual.licence, actual.licences, actual.origin) == (
        UNKNOWN,
        ["MIT", UNKNOWN],
        "own",
    )


def test_similarity_matches_dense_tfidf_cosine_for_templates_without_keywords(spark):
    templates = {
        name: words(0, 10) + words(seed, 60) for seed, name in enumerate("ABC", 1)
    }
    holder = ["ada", "ada", *words(1, 2)]
    passages = {
        name: tokens[:30] + holder + tokens[30:] for name, tokens in templates.items()
    }

    def count_terms(text):
        return Counter([*text, *zip(text, text[1:], text[2:], strict=False)])

    template_counts = [count_terms(text) for text in templates.values()]
    terms = list(set().union(*template_counts, *map(count_terms, passages.values())))
    idf = np.array(
        [
            1 + math.log(4 / (1 + sum(t in counts for counts in template_counts)))
            for t in terms
        ]
    )

    def normalized_tfidf(counts):
        vector = idf * [
            1 + math.log(counts[term]) if counts[term] else 0 for term in terms
        ]
        return vector / np.linalg.norm(vector)

    rows = [(1, "p", name, " ".join(text)) for name, text in passages.items()]
    result_df = scan_licences(
        create_files_df(spark, rows), [(n, " ".join(t)) for n, t in templates.items()]
    )
    assert {row.path: (row.licence, row.similarity) for row in result_df.collect()} == {
        name: (
            name,
            pytest.approx(
                normalized_tfidf(count_terms(text))
                @ normalized_tfidf(count_terms(passages[name]))
            ),
        )
        for name, text in templates.items()
    }


def test_inheritance_matches_parent_directory_traversal(spark):
    rng = random.Random(1)
    licence_by_dir = {}
    rows = []
    for doc_id in range(400):
        path_parts = (
            rng.choice("pq"),
            *rng.choices(["a", "b", "ab"], k=rng.randint(1, 5)),
        )
        name, text = "file", ""
        if doc_id % 12 == 0 and path_parts not in licence_by_dir:
            licence_by_dir[path_parts] = rng.choice(["MIT", "ISC", "GPL-2.0"])
            name = "LICENSE"
            text = LICENCE_TEXTS_AND_NOTICES[licence_by_dir[path_parts]]
        rows.append((doc_id, path_parts[0], "/".join([*path_parts[1:], name]), text))
    expected = {}
    for doc_id, project, path, _ in rows:
        path_parts = (project, *path.split("/"))
        while path_parts and path_parts not in licence_by_dir:
            path_parts = path_parts[:-1]
        expected[doc_id] = licence_by_dir.get(path_parts)
    assert (
        dict(
            scan_licences(create_files_df(spark, rows))
            .select("doc_id", "licence")
            .collect()
        )
        == expected
    )
    assert len(set(expected.values())) == 4


def test_preserves_edge_case_rows(spark):
    rows = [(doc_id, "p", "src/file", text) for doc_id, text in edge_case_rows()]
    rows += [(1, "p", "LICENSE", LICENCE_TEXTS_AND_NOTICES["ISC"])] * 2
    rows += [
        (2, None, "src/file", ""),
        (3, "p", None, None),
        (4, None, "LICENSE", None),
    ]
    assert to_multiset(
        scan_licences(create_files_df(spark, rows)), "licence", "origin"
    ) == {
        ("ISC", "inherited"): len(edge_case_rows()),
        ("ISC", "own"): 2,
        (None, None): 2,
        (UNKNOWN, "own"): 1,
    }
    assert scan_licences(create_files_df(spark, [])).collect() == []
