"""Test license matching by cosine similarity and inheritance from the nearest directory. All files are synthetic."""

from collections import Counter
from math import hypot, log

import pytest

from starmill.llm.license_templates import TEMPLATES, LICENSE_NOTICES
from starmill.llm.licenses import scan_licenses
from tests.comparison import rows

FILES_SCHEMA = "path string, text string"
APACHE_HEADER = """# Copyright 2024 Ada Brook. All rights reserved.
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.

import sys
"""


def test_each_template_matches_its_own_license(frame):
    result = scan_licenses(frame(FILES_SCHEMA, TEMPLATES))
    assert rows(result.filter("NOT (license <=> path AND similarity = 1)")) == []


def test_files_use_declared_license_or_inherit_from_nearest_directory(strained_frame):
    mit_text = f"Copyright (c) 2024 Ada Brook\n\n{LICENSE_NOTICES['MIT'][-1].replace(', ', ',' + chr(10))}\n\nNo warranty is given."
    files = {
        "p/LICENSE": (mit_text, "MIT", "p/LICENSE"),
        "p/a/b/deep.py": ("print(1)", "MIT", "p/LICENSE"),
        "p/a/empty.py": (None, "MIT", "p/LICENSE"),
        "p/a/own.py": (APACHE_HEADER, "Apache-2.0", "p/a/own.py"),
        "p/a/license.py": ("def check_license(): pass", "MIT", "p/LICENSE"),
        "p/vendor/COPYING.txt": (
            "GNU GENERAL PUBLIC LICENSE\nVersion 2, 1991",
            "GPL-2.0",
            "p/vendor/COPYING.txt",
        ),
        "p/vendor/x/lib.c": ("int x;", "GPL-2.0", "p/vendor/COPYING.txt"),
        "p/vendored/lib.c": ("int x;", "MIT", "p/LICENSE"),
        "p/own/LICENCE": ("Ask us first.", "NOASSERTION", "p/own/LICENCE"),
        "p/own/x.c": ("", "NOASSERTION", "p/own/LICENCE"),
        "dual/LICENSE-MIT": (
            "Released under the MIT License.",
            "MIT",
            "dual/LICENSE-MIT",
        ),
        "dual/LICENSE-ISC": (
            "Licensed under the ISC License.",
            "ISC",
            "dual/LICENSE-ISC",
        ),
        "dual/x.rs": ("", "ISC", "dual/LICENSE-ISC"),
        "story.txt": ("She lost her driving licence under the bridge.", None, None),
        "page.txt": (
            "Text.\n" * 5000 + "Licensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "page.txt",
        ),
        None: ("All rights reserved.", "LicenseRef-Proprietary", None),
    }
    result = scan_licenses(
        strained_frame(
            FILES_SCHEMA, [(path, text) for path, (text, *_) in files.items()] * 2
        )
    ).collect()
    assert len(result) == 2 * len(files)
    assert {
        row.path: (row.text, row.license, row.license_path) for row in result
    } == files


def test_cosine_similarity_matches_reference_and_is_inherited_from_root(frame):
    templates = {"A": "license to use use freely", "B": "license to read only"}
    header = "my license to use freely"

    def count_terms(text: str) -> Counter:
        return Counter([*text.split(), *zip(text.split(), text.split()[1:])])

    def compute_tfidf(text: str) -> dict:
        doc_freq = {
            term: sum(term in count_terms(template) for template in templates.values())
            or 2
            for term in count_terms(text)
        }
        return {
            term: (1 + log(count)) * (1 + log(2 / doc_freq[term]))
            for term, count in count_terms(text).items()
        }

    header_vec = compute_tfidf(header)
    template_vec = compute_tfidf(templates["A"])
    cosine = (
        sum(header_vec[term] * template_vec.get(term, 0) for term in header_vec)
        / hypot(*header_vec.values())
        / hypot(*template_vec.values())
    )
    files = frame(FILES_SCHEMA, [("LICENSE", header), ("a/b", "")])
    result = scan_licenses(
        files, frame("license string, text string", list(templates.items()))
    )
    assert (
        rows(result.select("license", "similarity"))
        == [("A", pytest.approx(cosine, abs=1e-6))] * 2
    )


def test_matches_license_file_without_license_keywords(frame):
    license_text = "Do as you please with this work and buy the author a coffee."
    files = [
        ("p/LICENSE", license_text),
        ("p/x.c", ""),
        ("q/story.txt", license_text),
        ("r/LICENSE", None),
        ("s/LICENSE", ""),
    ]
    result = scan_licenses(
        frame(FILES_SCHEMA, files),
        frame("license string, text string", [("Coffee", license_text)]),
    )
    assert [name for _, name in rows(result.select("path", "license"))] == [
        "Coffee"
    ] * 2 + [None] + ["NOASSERTION"] * 2
