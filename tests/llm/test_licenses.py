"""Test license detection, cosine similarity scores and inheritance from parent directories."""

import math
import random
import textwrap
from collections import Counter
from operator import itemgetter

import pytest

from logmoat.llm.license_templates import LICENSE_TEXTS, standard_templates
from logmoat.llm.licenses import UNKNOWN_LICENSE, scan_licenses, extract_terms
from tests.comparison import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_words

FILES_SCHEMA = "path string, text string"
FILLER = "\n".join(textwrap.wrap(" ".join(generate_words(random.Random(18), 20_000))))


def format_as_comment(text, prefix):
    return textwrap.indent(textwrap.fill(" ".join(text.split())), prefix) + "\n"


# Synthetic file contents mapped to the expected license ID.
LICENSE_STATEMENTS = {
    f"{FILLER}\nReleased under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Distributed under the GNU General Public Licence, version 2.": "GPL-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0": "Apache-2.0",
    "Some words.\nAll rights reserved.": "LicenseRef-All-Rights-Reserved",
    "// SPDX-License-Identifier: MPL-2.0\nint x;": "MPL-2.0",
    format_as_comment(LICENSE_TEXTS["LGPL-2.1"], "# ") + "import os\n": "LGPL-2.1",
    "/* All rights reserved.\n"
    + format_as_comment(LICENSE_TEXTS["BSD-3-Clause"], " * ")
    + "*/": "BSD-3-Clause",
    "She lost her driving licence under the bridge on the way to work.": None,
    "Some words.\nMIT": "MIT",
    "Some words.\nMit.\nNd.": None,
    FILLER: None,
    **dict.fromkeys(EDGE_CASE_TEXTS),
}


def test_detects_license_statements_anywhere_in_file(spark):
    actual = collect_rows(
        scan_licenses(
            make_df(spark, FILES_SCHEMA, [(None, text) for text in LICENSE_STATEMENTS])
        )
    )
    assert {row["text"]: row["license"] for row in actual} == LICENSE_STATEMENTS

    templates = [Counter(extract_terms(text)) for _, text in standard_templates()]

    def compute_normalized_tfidf(counts):
        inverse_freq = {
            t: (1 + len(templates)) / (1 + sum(t in x for x in templates))
            for t in counts
        }
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(inverse_freq[t]))
            for t, n in counts.items()
        }
        return Counter(
            {t: weight / math.hypot(*weights.values()) for t, weight in weights.items()}
        )

    for row in actual:
        if row["license"] and "\n" not in row["text"]:
            line_vector = compute_normalized_tfidf(Counter(extract_terms(row["text"])))
            max_similarity = max(
                sum(
                    line_vector[t] * w
                    for t, w in compute_normalized_tfidf(template).items()
                )
                for template in templates
            )
            assert row["similarity"] == pytest.approx(max_similarity)


def test_detects_every_template_inline_and_as_license_file(spark):
    expected = {"LICENSE": (LICENSE_TEXTS["MIT"], "MIT", "license_file")}
    for i, (license_id, text) in enumerate(standard_templates()):
        line = " ".join(text.split())
        expected[f"{i}.txt"] = (
            f"Some words.\n{line}\nMore words.",
            license_id,
            "header",
        )
        expected[f"{i}/LICENSE"] = (text, license_id, "license_file")
        expected[f"{i}/deep/x.c"] = ("x", license_id, "inherited")
    files = make_df(
        spark, FILES_SCHEMA, [(path, text) for path, (text, *_) in expected.items()]
    )
    actual = collect_rows(scan_licenses(files))
    assert {
        row["path"]: (row["text"], row["license"], row["origin"]) for row in actual
    } == expected
    assert [row["similarity"] for row in actual] == pytest.approx([1] * len(expected))


@pytest.mark.parametrize("threshold", [0.3, 0.6])
def test_detects_all_lines_meeting_similarity_threshold(spark, threshold):
    templates = [extract_terms(text) for _, text in standard_templates()]
    doc_freq = Counter(term for terms in templates for term in set(terms))

    def compute_normalized_tfidf(terms):
        idf = {t: 1 + math.log((1 + len(templates)) / (1 + doc_freq[t])) for t in terms}
        weights = {t: (1 + math.log(n)) * idf[t] for t, n in Counter(terms).items()}
        return Counter(
            {t: weight / math.hypot(*weights.values()) for t, weight in weights.items()}
        )

    # Synthetic lines: sampled template terms plus random words, uppercased to resemble a notice.
    rng = random.Random(4)
    vectors = list(map(compute_normalized_tfidf, templates))
    expected = {}
    for terms in templates * 8:
        words = rng.choices(terms, k=rng.randint(1, len(terms)))
        line = " ".join(words + generate_words(rng, rng.randint(0, 4))).upper()
        line_vector = compute_normalized_tfidf(extract_terms(line))
        max_similarity = max(
            sum(vector[t] * w for t, w in line_vector.items()) for vector in vectors
        )
        expected[line] = (
            pytest.approx(max_similarity) if max_similarity >= threshold else None
        )
    files = make_df(spark, FILES_SCHEMA, [(None, line) for line in expected])
    actual = collect_rows(scan_licenses(files, threshold=threshold))
    assert {row["text"]: row["similarity"] for row in actual} == expected


def test_files_inherit_license_from_nearest_ancestor_directory(spark, as_if_large):
    expected = {
        "a/LICENSE": (LICENSE_TEXTS["MIT"], "MIT", "license_file", "a/LICENSE"),
        "a/x.py": ("", "MIT", "inherited", "a/LICENSE"),
        "a/b/c/d/y.py": (None, "MIT", "inherited", "a/LICENSE"),
        "a/own.c": ("// SPDX-License-Identifier: ISC", "ISC", "header", "a/own.c"),
        "a/lib/copying.md": (
            LICENSE_TEXTS["GPL-2.0"],
            "GPL-2.0",
            "license_file",
            "a/lib/copying.md",
        ),
        "a/lib/deep/z.c": ("z", "GPL-2.0", "inherited", "a/lib/copying.md"),
        "a/library/z.c": ("z", "MIT", "inherited", "a/LICENSE"),
        "a/odd/LICENCE": (
            "Ask first.",
            UNKNOWN_LICENSE,
            "license_file",
            "a/odd/LICENCE",
        ),
        "a/odd/w": ("w", UNKNOWN_LICENSE, "inherited", "a/odd/LICENCE"),
        "ab/x.py": ("x", None, None, None),
        "/LICENSE": (LICENSE_TEXTS["ISC"], "ISC", "license_file", "/LICENSE"),
        "/etc/x": ("x", "ISC", "inherited", "/LICENSE"),
        "top": ("x", None, None, None),
        None: ("x", None, None, None),
    }
    rows = [(path, text, 1, "own") for path, (text, *_) in expected.items()] * 2
    actual = collect_rows(
        scan_licenses(
            make_df(spark, f"{FILES_SCHEMA}, origin int, directory string", rows)
        )
    )
    assert len(actual) == len(rows) and {row["directory"] for row in actual} == {"own"}
    get_fields = itemgetter("text", "license", "origin", "license_path")
    assert {(row["path"], get_fields(row)) for row in actual} == set(expected.items())


def test_custom_templates_with_root_license_file(spark):
    files = make_df(
        spark, FILES_SCHEMA, [("LICENSE", "House licence: staff only."), ("a/b", "x")]
    )
    templates = [("House", "house licence for staff only")]
    assert {
        row["license"] for row in collect_rows(scan_licenses(files, templates))
    } == {"House"}
    assert scan_licenses(files.limit(0)).count() == 0
