"""Test that segment filtering and bit-parallel matching find the same benchmark items as brute-force edit distance."""

from random import Random

import pytest

from starmill.llm.decontamination import (
    find_contamination,
    least_edit_distance,
    with_item_lines,
)
from starmill.llm.documents import read_corpus_table
from starmill.llm.queries import benchmark_contamination
from tests.comparison import rows
from tests.llm.brute_force import edit_distance
from tests.llm.made_up import DOCUMENTS_SCHEMA, apply_random_edits, generate_prose

ITEMS_SCHEMA = "item_id long, text string"


def test_bit_parallel_edit_distance_matches_brute_force():
    rng = Random(0)
    for _ in range(400):
        pattern, text = (
            "".join(rng.choices("ab😀", k=rng.randint(min_length, 80)))
            for min_length in (1, 0)
        )
        assert least_edit_distance(pattern, text) == edit_distance(
            pattern, text, anywhere=True
        )


@pytest.mark.parametrize("block_chars", [100, 10_000])
def test_finds_items_within_edit_distance_threshold(strained_frame, block_chars):
    rng = Random(0)

    def random_text(length: int) -> str:
        return "".join(rng.choices("abc", k=length))

    items = [random_text(length) for length in (40, 49, 50, 70)] + ["ab" * 25]
    edited_items = [
        apply_random_edits(rng, rng.choice(items), rng.randint(0, 12), "abc")
        for _ in range(120)
    ]
    texts = [
        random_text(rng.choice([0, 15])) + item + random_text(rng.choice([0, 15]))
        for item in edited_items
    ]
    distances = [
        [edit_distance(item, text, anywhere=True) for item in items] for text in texts
    ]
    expected = [
        [(i, edits) for i, edits in enumerate(row) if edits <= len(items[i]) // 10]
        for row in distances
    ]
    assert 30 < sum(map(bool, expected)) < 110

    docs = strained_frame(DOCUMENTS_SCHEMA, list(enumerate(texts)))
    benchmark = strained_frame(ITEMS_SCHEMA, [*enumerate(items)] * 2)
    result = find_contamination(
        docs, benchmark, error_percent=10, block_chars=block_chars
    )
    assert [(row[2], row[3]) for row in rows(result)] == [
        (bool(matches), matches) for matches in expected
    ]


def test_ignores_case_and_whitespace_and_optionally_matches_long_item_lines(frame):
    item = generate_prose(Random(0), 2)
    texts = [
        item.upper().replace(" ", " \t"),
        item.split("\n")[1],
        "Yes, it is.",
        "Yesterday it was.",
    ]
    docs = frame(DOCUMENTS_SCHEMA, list(enumerate(texts)))
    benchmark = frame(ITEMS_SCHEMA, [(None, item), (2, "yes"), (3, None)])
    for items, expect_line_match in (
        (benchmark, False),
        (with_item_lines(benchmark), True),
    ):
        assert [row[2] for row in rows(find_contamination(docs, items))] == [
            True,
            expect_line_match,
            True,
            False,
        ]


def test_short_items_require_exact_match_at_word_boundaries(frame):
    # The benchmark items are synthetic.
    benchmark = frame(
        ITEMS_SCHEMA,
        [
            (1, "Name the longest river"),
            (2, "42"),
            (3, "最长的河是哪条"),
            (4, " \n"),
            (5, ""),
        ],
    )
    cases = [
        ("name the\nLONGEST river", [(1, 0)]),
        ('They asked: "Name the longest river."', [(1, 0)]),
        ("Rename the longest river, then name the longest river!", [(1, 0)]),
        ("Rename the longest river", []),
        ("Name the longest rivers", []),
        ("Name the longest liver", []),
        ("It is 42 miles long.", [(2, 0)]),
        ("The answer is 42.", [(2, 0)]),
        ("It is 42.5 or 142 miles long.", []),
        ("It is 0.42 or 42,000 miles long.", []),
        ("请问最长的河是哪条呢", [(3, 0)]),
        ("", []),
    ]
    docs = frame(
        DOCUMENTS_SCHEMA, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    assert [row[3] for row in rows(find_contamination(docs, benchmark))] == [
        matches for _, matches in cases
    ]


def test_report_flags_documents_containing_benchmark_items(spark, medium_dir):
    items = [
        item.text
        for item in read_corpus_table(spark, medium_dir, "benchmark").collect()
    ]
    docs = read_corpus_table(spark, medium_dir).collect()
    contaminated_ids = sorted(
        (doc.doc_id,) for doc in docs if any(item in doc.text for item in items)
    )
    assert (
        rows(
            benchmark_contamination(spark, medium_dir)
            .filter("contaminated")
            .select("doc_id")
        )
        == contaminated_ids
        != []
    )
