"""All file trees and copyright holders in these tests are synthetic."""

import math
import re
import textwrap
from collections import Counter

import pyarrow as pa
import pytest

from cellmeter.llm.license_templates import TEMPLATES
from cellmeter.llm.licenses import match_templates, scan_licenses
from tests.llm.support import (
    assert_no_python_udfs,
    random_text,
    make_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

FILE = pa.schema({"doc_id": pa.int64(), "path": pa.string(), "text": pa.string()})
PASSAGE = pa.schema({"passage": pa.int64(), "text": pa.string()})


def format_longest_passage(license_id, comment_prefix=""):
    text = max((text for name, text in TEMPLATES if name == license_id), key=len)
    return textwrap.indent(textwrap.fill(text), comment_prefix)


MIT = f"Copyright (c) 2020 Example Ltd.\nAll rights reserved.\n\n{format_longest_passage('MIT')}\n\n{random_text(90, 1)}"
GPL = f"# Copyright Example Ltd.\n#\n{format_longest_passage('GPL-2.0', '# ')}\n\nimport os\n"
BSD = format_longest_passage("BSD-3-Clause").replace(
    "Redistributions", "\n\n* Redistributions"
)
BSD = BSD.replace("Neither", "\n\n* Neither")
CC = "Licensed under CC BY-NC 4.0."

# Rows of (path, text, expected license, path of the file that declares it).
TREE = [
    ("a/LICENSE", MIT, "MIT", "a/LICENSE"),
    ("a/x.py", "print(1)", "MIT", "a/LICENSE"),
    ("a/x.py", "print(1)", "MIT", "a/LICENSE"),
    ("./a//b/c/d.py", None, "MIT", "a/LICENSE"),
    ("a/gpl.py", GPL, "GPL-2.0", "a/gpl.py"),
    ("a/license.py", "def license(): return 'driving licence'", "MIT", "a/LICENSE"),
    ("a/lib/COPYING.txt", BSD, "BSD-3-Clause", "a/lib/COPYING.txt"),
    ("a/lib/deep/er/y.c", "", "BSD-3-Clause", "a/lib/COPYING.txt"),
    ("a/library/y.c", "", "MIT", "a/LICENSE"),
    ("a/odd/licence.md", "Ask us first.", "NOASSERTION", "a/odd/licence.md"),
    (
        "a/odd/z",
        "Licensed under the Example License.",
        "NOASSERTION",
        "a/odd/licence.md",
    ),
    ("b/LICENSE-2", CC, "CC-BY-NC-4.0", "b/LICENSE-2"),
    ("b/LICENSE-1", CC, "CC-BY-NC-4.0", "b/LICENSE-1"),
    ("b/z", "", "CC-BY-NC-4.0", "b/LICENSE-1"),
    (
        "c/long",
        f"{random_text(50_000, 2)}\nReleased under the MIT License.",
        "MIT",
        "c/long",
    ),
    ("c/tag", "// SPDX-License-Identifier: Apache-2.0\nint x;", "Apache-2.0", "c/tag"),
    (
        "c/3",
        "Licensed under the GNU General Public License, version 3",
        "GPL-3.0",
        "c/3",
    ),
    (
        "c/own",
        "Copyright 2020 Example Ltd. All rights reserved.",
        "LicenseRef-Proprietary",
        "c/own",
    ),
    ("c/beside", random_text(20, 3), None, None),
    ("top", "", None, None),
    (None, CC, "CC-BY-NC-4.0", None),
    (None, None, None, None),
]


def test_files_use_declared_license_or_inherit_nearest(spark, no_broadcast):
    files = with_conflicting_columns(
        make_df(spark, FILE, [(None, *row[:2]) for row in TREE])
    )
    result = scan_licenses(files)
    assert_no_python_udfs(result)
    expected = [
        (path, name, origin, name and origin != path) for path, _, name, origin in TREE
    ]
    assert_rows_equal(
        result.select("path", "license", "stated_in", "inherited"), expected
    )


def test_root_license_applies_to_all_non_null_paths(spark):
    files = make_df(
        spark, FILE, [(1, "LICENSE", MIT), (2, "/a/b", ""), (3, "", ""), (4, None, "")]
    )
    expected = [(1, "MIT"), (2, "MIT"), (3, "MIT"), (4, None)]
    assert_rows_equal(scan_licenses(files).select("doc_id", "license"), expected)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_df(spark, FILE, [])).count() == 0


def test_template_scores_match_brute_force_cosine_similarity(spark):
    def count_terms(text):
        words = re.findall(r"[a-z]+|[0-9]+(?:\.[0-9]+)?", text.lower())
        return Counter([*words, *zip(words, words[1:])])

    doc_freq = Counter(
        term
        for _, term in {
            (name, t) for name, text in TEMPLATES for t in count_terms(text)
        }
    )
    num_licenses = len(dict(TEMPLATES))

    def compute_tfidf(text):
        weights = {
            term: (1 + math.log(count))
            * math.log1p(num_licenses / doc_freq.get(term, num_licenses))
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    texts = [
        f"{random_text(i % 9, i)} {text[i % 25 :]}"
        for i, (_, text) in enumerate(TEMPLATES)
    ]
    matches = match_templates(make_df(spark, PASSAGE, enumerate(texts)), TEMPLATES, 0.7)
    template_vectors = [compute_tfidf(text) for _, text in TEMPLATES]
    expected = {}
    for i, vector in enumerate(map(compute_tfidf, texts)):
        max_similarity = max(
            sum(weight * template.get(term, 0) for term, weight in vector.items())
            for template in template_vectors
        )
        if max_similarity >= 0.7:
            expected[i] = pytest.approx(max_similarity)
    assert dict(matches.select("passage", "cosine").collect()) == expected
    assert 20 < len(expected) < len(texts)
