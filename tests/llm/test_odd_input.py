"""Test every operator's documented output on edge-case rows, conflicting column names and empty input."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from starmill.llm.decontamination import find_contamination
from starmill.llm.jaccard import near_duplicate_groups
from starmill.llm.language import fit_language_profiles, identify_language
from starmill.llm.licenses import scan_licenses
from starmill.llm.line_dedup import dedup_lines
from starmill.llm.pii import find_pii, fit_pii_model
from starmill.llm.pii_examples import generate_synthetic_examples
from starmill.llm.quality import assess_quality, fit_quality_model
from starmill.llm.sentence_dedup import dedup_sentence_spans
from starmill.llm.suffix_dedup import dedup_substrings
from tests import made_up
from tests.llm.made_up import make_edge_case_documents

OPERATORS = {
    "personal_data": lambda docs: find_pii(
        docs, fit_pii_model(generate_synthetic_examples(docs, per_format=1))
    ),
    "sentences": dedup_sentence_spans,
    "jaccard": near_duplicate_groups,
    "quality": lambda docs: assess_quality(docs, fit_quality_model(docs, docs)),
    "leaks": lambda docs: find_contamination(
        docs,
        docs.filter("doc_id < 4 OR doc_id = 6").selectExpr("doc_id AS item_id", "text"),
    ),
    "substrings": dedup_substrings,
    "language": lambda docs: identify_language(docs, fit_language_profiles(docs)),
    "licenses": scan_licenses,
    "lines": dedup_lines,
}
# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMNS = "doc key id data line at first set shared count words found result path lang a.b kept spans score n_removed"
EXTRA_COLUMNS_DDL = ", ".join(
    f"`{name}` string" for name in CONFLICTING_COLUMNS.split()
)
SCHEMA = f"doc_id long, text string, number int, {EXTRA_COLUMNS_DDL}"
ROWS = [
    (
        *row,
        index,
        *[f"x{index}" if index % 3 else None] * len(CONFLICTING_COLUMNS.split()),
    )
    for index, row in enumerate(make_edge_case_documents())
]
(
    NULL_TEXT,
    EMPTY,
    BLANK,
    LONG,
    REPEATED,
    REPEATED_AGAIN,
    COPY,
    ORIGINAL,
    COPY_WITHOUT_ID,
    WITHOUT_ID,
) = range(10)
SAME_ID, SAME_ID_AGAIN, ONE_LETTER = 11, 12, 13


@pytest.fixture(scope="module")
def outcomes(spark, strained_spark):
    def run_operator(operator, session, rows):
        result = operator(made_up.frame(session, SCHEMA, rows))
        return result.dtypes, sorted(result.collect(), key=lambda row: row.number)

    with ThreadPoolExecutor(6) as pool:
        return {
            (name, bool(rows)): pool.submit(run_operator, operator, session, rows)
            for session, rows in ((strained_spark, ROWS), (spark, []))
            for name, operator in OPERATORS.items()
        }


@pytest.fixture
def found(outcomes):
    def get_column_values(name: str, column: str, *row_indices: int) -> list:
        _, rows = outcomes[name, True].result()
        return [rows[index][column] for index in row_indices]

    return get_column_values


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_and_passthrough_columns(outcomes, name):
    dtypes, rows = outcomes[name, True].result()
    assert max(Counter(column for column, _ in dtypes).values()) == 1
    passthrough_columns = [
        name
        for name in CONFLICTING_COLUMNS.split()
        if name not in ("kept", "spans", "score", "n_removed")
    ]
    assert [
        (row.doc_id, {row[name] for name in passthrough_columns}) for row in rows
    ] == [(row[0], {row[-1]}) for row in ROWS]


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows_with_same_output_schema(outcomes, name):
    assert outcomes[name, False].result() == (outcomes[name, True].result()[0], [])


@pytest.mark.parametrize(
    ("name", "column", "expected"),
    [
        ("personal_data", "spans", []),
        ("sentences", "n_removed_chars", 0),
        ("jaccard", "n_shingles", 0),
        ("quality", "kept", False),
        ("quality", "quality_score", 0),
        ("leaks", "contaminated", False),
        ("substrings", "n_removed", 0),
        ("language", "lang_pred", "und"),
        ("licenses", "license", None),
        ("lines", "n_removed", 0),
    ],
)
def test_null_empty_and_blank_texts_return_defaults(found, name, column, expected):
    assert found(name, column, NULL_TEXT, EMPTY, BLANK) == [expected] * 3


@pytest.mark.parametrize("name", ["sentences", "lines"])
def test_dedup_prefers_min_id_and_treats_duplicate_rows_as_one_document(found, name):
    unchanged = (
        NULL_TEXT,
        EMPTY,
        BLANK,
        LONG,
        REPEATED,
        REPEATED_AGAIN,
        ORIGINAL,
        WITHOUT_ID,
        SAME_ID,
        SAME_ID_AGAIN,
    )
    assert found(name, "text", *unchanged) == [ROWS[index][1] for index in unchanged]
    assert found(name, "text", COPY, COPY_WITHOUT_ID) == ["", ""]


def test_component_id_is_min_doc_id(found):
    row_indices = (
        NULL_TEXT,
        EMPTY,
        REPEATED,
        REPEATED_AGAIN,
        COPY,
        COPY_WITHOUT_ID,
        WITHOUT_ID,
    )
    assert found("jaccard", "component_id", *row_indices) == [1, 2, 5, 5, 6, 6, None]


def test_removes_all_occurrences_of_duplicate_substrings(found):
    assert (
        found(
            "substrings",
            "kept",
            REPEATED,
            REPEATED_AGAIN,
            ORIGINAL,
            COPY_WITHOUT_ID,
            ONE_LETTER,
        )
        == [b""] * 5
    )
    assert (
        found("substrings", "n_removed", LONG, WITHOUT_ID, SAME_ID, SAME_ID_AGAIN)
        == [0] * 4
    )


def test_flags_only_contaminated_rows(found):
    assert found("leaks", "contaminated", COPY, COPY_WITHOUT_ID, WITHOUT_ID, LONG) == [
        True,
        True,
        False,
        False,
    ]
