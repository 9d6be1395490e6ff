"""Test that the segment join removes the same duplicate lines as an all-pairs comparison."""

from random import Random

import pytest
from pyspark.sql.functions import col, levenshtein

from starmill.llm.documents import read_corpus_table
from starmill.llm.edit_distance import bounded_edit_distance
from starmill.llm.line_dedup import dedup_lines
from starmill.llm.queries import repeated_lines
from tests.comparison import rows
from tests.llm.brute_force import edit_distance
from tests.llm.made_up import DOCUMENTS_SCHEMA, apply_random_edits, sentence


@pytest.mark.parametrize("bound", [0, 1, 2, 5, 14])
def test_banded_edit_distance_matches_levenshtein_up_to_bound(frame, bound):
    rng = Random(bound)
    texts = ["".join(rng.choices("ab😀", k=rng.randint(0, 40))) for _ in range(3000)]
    edited_texts = [
        apply_random_edits(rng, text, rng.randint(0, 2 * bound + 3), "ab")
        for text in texts
    ]
    pairs = frame("a string, b string", list(zip(texts, edited_texts)))
    distances = pairs.select(
        bounded_edit_distance(col("a"), col("b"), bound), levenshtein("a", "b")
    ).collect()
    assert all(banded == min(full, bound + 1) for banded, full in distances)
    assert {banded for banded, _ in distances} == set(range(bound + 2))


@pytest.mark.parametrize(
    ("max_edits", "crowd"), [(0, 10_000), (2, 10_000), (3, 10_000), (1, 3), (2, 12)]
)
def test_dedup_matches_brute_force_including_skewed_segments(
    strained_frame, max_edits, crowd
):
    rng = Random(max_edits)
    base_lines = [sentence(rng, size) for size in (1, 2, 2, 3, 3, 4)] + [
        "ab" * 9,
        "a b " * 4,
        "",
    ]
    docs = [
        [
            apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 4))
            for _ in range(4)
        ]
        for _ in range(70)
    ]

    prev_long_lines, seen, expected = [], set(), []
    for doc_id, lines in enumerate(docs):
        retained_lines = []
        for line in lines:
            is_long = len(line.strip(" ")) >= 10
            candidates = [
                other
                for other in prev_long_lines
                if is_long and abs(len(other) - len(line)) <= max_edits
            ]
            is_new_or_blank = line not in seen or not line.strip()
            retained_lines += [line] * (
                is_new_or_blank
                and all(edit_distance(line, other) > max_edits for other in candidates)
            )
            seen.add(line)
            prev_long_lines += [line] * is_long
        expected.append((doc_id, "\n".join(retained_lines), 4, 4 - len(retained_lines)))

    df = strained_frame(
        DOCUMENTS_SCHEMA,
        [(doc_id, "\n".join(lines)) for doc_id, lines in enumerate(docs)][::-1],
    )
    assert rows(dedup_lines(df, max_edits, 10, crowd).drop("n_original")) == expected


def test_short_lines_use_exact_dedup_and_blank_lines_are_preserved(frame):
    docs = frame(
        DOCUMENTS_SCHEMA,
        [(1, "Home\n\nShare\n\t\r\nHome"), (2, "Share\n\nShore\n\t\r"), (3, "Home")],
    )
    assert rows(dedup_lines(docs)) == [
        (1, "Home\n\nShare\n\t\r", 5, 1, 2),
        (2, "\nShore\n\t\r", 4, 1, 1),
        (3, "", 1, 1, 0),
    ]


def test_report_removes_at_least_the_exact_duplicates(spark, small_dir):
    seen, exact_duplicate_counts = set(), []
    for _, text in rows(read_corpus_table(spark, small_dir).select("doc_id", "text")):
        lines = [line for line in text.split("\n") if line.strip()]
        n_seen_before = len(seen)
        seen.update(lines)
        exact_duplicate_counts.append(len(lines) - (len(seen) - n_seen_before))
    removed_counts = [
        count
        for _, count in rows(
            repeated_lines(spark, small_dir).select("doc_id", "n_removed")
        )
    ]
    assert all(
        n_removed >= n_exact
        for n_removed, n_exact in zip(
            removed_counts, exact_duplicate_counts, strict=True
        )
    )
    assert 0 < sum(removed_counts) < 2 * sum(exact_duplicate_counts)
