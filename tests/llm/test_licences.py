"""The files and their copyright holders are made up for the test, except the real ones in `licence_files`."""

import math
import random
import textwrap
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest

from barflow.llm.licence_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from barflow.llm.licences import scan_licences
from tests.llm.support import LONG_TEXT, table
from tests.support import values


def files(spark, rows):
    return table(spark, rows, repo=pa.string(), path=pa.string(), text=pa.string())


def test_detects_every_template_in_wrapped_header(spark):
    def make_header(template: str) -> str:
        return "\n".join(
            f" * {line}"
            for line in [
                "Copyright 2019 Example Ltd. All rights reserved.",
                "",
                *textwrap.wrap(template, 70),
            ]
        )

    rows = [
        (name, f"{i}.c", f"/*\n{make_header(text)}\n */\nint x;")
        for name, texts in TEMPLATES.items()
        for i, text in enumerate(texts)
    ]
    rows += [
        (name, "tag.py", f"# SPDX-License-Identifier: {name}\nx = 1")
        for name in TEMPLATES
    ]
    assert [
        row
        for row in scan_licences(files(spark, rows)).collect()
        if row.licence != row.repo
    ] == []


def test_full_licence_files_are_detected_and_inherited(spark):
    texts = {
        file.stem: file.read_text("utf-8")
        for file in (Path(__file__).parent / "licence_files").iterdir()
    }
    clauses = texts["BSD-3-Clause_idna"].split("\n\n")
    texts["BSD-2-Clause_idna"] = "\n\n".join(
        clause for clause in clauses if "Neither the name" not in clause
    )
    rows = [
        row
        for repo, text in texts.items()
        for row in ((repo, "LICENSE", text), (repo, "src/a.py", "x = 1"))
    ]
    results = scan_licences(files(spark, rows)).collect()
    assert {(row.repo, row.path): row.licence for row in results} == {
        row[:2]: row[0].split("_")[0] for row in rows
    }
    assert min(row.similarity for row in results) > 0.8


def test_files_inherit_from_nearest_licence_file_in_same_repo(spark):
    mit = f"MIT License\n\nCopyright 2020 A. Nobody\n\n{TEMPLATES['MIT'][-1]}"
    apache = TEMPLATES["Apache-2.0"][1]
    expected = [
        ("r", "LICENSE", mit, "MIT", "LICENSE", "own"),
        ("r", "a.py", "x = 1", "MIT", "LICENSE", "inherited"),
        ("r", "a.py", "x = 1", "MIT", "LICENSE", "inherited"),
        ("r", "lib/COPYING.txt", apache, "Apache-2.0", "lib/COPYING.txt", "own"),
        ("r", "./lib/deep/er/b.py", None, "Apache-2.0", "lib/COPYING.txt", "inherited"),
        (
            "r",
            "library/license.py",
            "check the driving licence",
            "MIT",
            "LICENSE",
            "inherited",
        ),
        (
            "r",
            "lib/c.py",
            f"{LONG_TEXT}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "lib/c.py",
            "own",
        ),
        (
            "r",
            "lib/d.py",
            "All rights reserved.",
            ALL_RIGHTS_RESERVED,
            "lib/d.py",
            "own",
        ),
        (
            "r",
            "vendor/LICENCE",
            "Ask us first.",
            "NOASSERTION",
            "vendor/LICENCE",
            "own",
        ),
        ("r", "vendor/e.py", "", "NOASSERTION", "vendor/LICENCE", "inherited"),
        ("r", None, "x", None, None, "none"),
        ("other", "a.py", "x = 1", None, None, "none"),
        (None, "LICENSE", mit, "MIT", "LICENSE", "own"),
        (None, "a.py", "x = 1", None, None, "none"),
    ]
    result_df = scan_licences(files(spark, [row[:3] for row in expected]))
    assert values(result_df.drop("similarity")) == sorted(
        (row[:2] + row[3:] for row in expected), key=repr
    )
    assert scan_licences(files(spark, [])).isEmpty()


def test_similarity_is_cosine_of_tf_idf_vectors(spark):
    result = scan_licences(
        files(spark, [("r", "f", "red red licence")]),
        {"A": ["red licence"], "B": ["blue licence"]},
        0.1,
    ).first()
    idf_one_template = 1 + math.log(3 / 2)
    idf_unseen = 1 + math.log(3)
    tf_twice = 1 + math.log(2)
    # TF-IDF weights of the terms "red", "licence", "red licence" and "red red".
    passage_vector = [tf_twice * idf_one_template, 1, idf_one_template, idf_unseen]
    template_vector = [idf_one_template, 1, idf_one_template, 0]
    cosine = (
        sum(x * y for x, y in zip(passage_vector, template_vector))
        / math.hypot(*passage_vector)
        / math.hypot(*template_vector)
    )
    assert (result.licence, result.similarity) == ("A", pytest.approx(cosine))


def test_file_declaring_own_licence_does_not_inherit(spark):
    expected = {
        "// SPDX-License-Identifier: BUSL-1.1": "NOASSERTION",
        "/* SPDX-License-Identifier: MIT AND GPL-3.0 */": "MIT AND GPL-3.0",
        "<!-- SPDX-License-Identifier: (MIT OR SSPL-1.0) -->": "NOASSERTION",
        "# SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
        "# All rights reserved.\n# Licensed under the Elastic License": "NOASSERTION",
        "Licensed under the Apache License, Version 1.1.": "NOASSERTION",
        "Licensed under CC BY-NC 3.0.": "NOASSERTION",
        TEMPLATES["GPL-2.0"][2].replace(
            "GNU General", "GNU Library General"
        ): "LGPL-2.0",
        "Example 3.1.4, version 7, is licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "The report was released under pressure.": "MIT",
    }
    rows = [
        ("r", "LICENSE", TEMPLATES["MIT"][-1]),
        *(("r", f"{i}.txt", text) for i, text in enumerate(expected)),
    ]
    licence_by_path = dict(
        scan_licences(files(spark, rows)).select("path", "licence").collect()
    )
    assert {text: licence_by_path[path] for _, path, text in rows[1:]} == expected


def test_best_template_matches_brute_force_cosine_and_ties_resolve_to_first(spark):
    rng = random.Random(1)

    def generate_licence_text() -> str:
        return " ".join(
            [
                *rng.choices(
                    ["red", "green", "blue", "grey", "pink"], k=rng.randint(1, 6)
                ),
                "license",
            ]
        )

    def count_terms(text: str) -> Counter:
        words = text.split()
        return Counter([*words, *zip(words, words[1:])])

    templates = {name: generate_licence_text() for name in "abcd"}
    templates["e"] = templates["b"]
    template_terms = [
        count_terms(text) + count_terms(f"spdx license identifier {name}")
        for name, text in templates.items()
    ]

    def vectorize(text: str) -> dict:
        idf = {
            term: 1 + math.log(6 / (1 + sum(term in terms for terms in template_terms)))
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine_similarity(left: str, right: str) -> float:
        return round(
            sum(
                weight * vectorize(right).get(term, 0)
                for term, weight in vectorize(left).items()
            ),
            9,
        )

    rows = [
        ("r", text, text)
        for text in {templates["b"], *(generate_licence_text() for _ in range(30))}
    ]
    for result in scan_licences(
        files(spark, rows), {name: [text] for name, text in templates.items()}, 0.2
    ).collect():
        best_match = max(
            templates, key=lambda name: cosine_similarity(result.path, templates[name])
        )
        similarity = cosine_similarity(result.path, templates[best_match])
        expected = (
            (best_match, pytest.approx(similarity))
            if similarity >= 0.2
            else (None, None)
        )
        assert (result.licence, result.similarity) == expected
