"""Sentence deduplication removes repeated spans and keeps the first occurrence."""

from random import Random

import pytest
from pyspark.sql.functions import explode, lit, regexp_extract_all

from starmill.llm import word_runs
from starmill.llm.documents import read_corpus_table
from starmill.llm.queries import repeated_sentences
from starmill.llm.sentence_dedup import dedup_sentence_spans
from tests.comparison import get_physical_plan, rows
from tests.llm.made_up import DOCUMENTS_SCHEMA, sentence, words


@pytest.mark.parametrize("span", [2, 3])
def test_sentence_dedup_matches_sequential_scan(strained_frame, span):
    random = Random(span)
    pool = [sentence(random, size) for size in (1, 1, 2, 5, 8, 15, 20, 40)] + [
        "Is 3.5 enough?",
        'He said "no."',
    ]

    def with_separator(text: str) -> tuple[str, str]:
        return text, random.choice([" ", "\n", " \n\n"]) if len(text) > 13 else "\n"

    docs = [
        list(map(with_separator, random.choices(pool, k=random.randint(0, 9))))
        for _ in range(150)
    ]

    seen, expected = set(), []
    for doc_id, doc in enumerate(docs):
        removed = set()
        for start, count in (
            (start, count) for start in range(len(doc)) for count in range(1, span + 1)
        ):
            window = tuple(text for text, _ in doc[start : start + count])
            if len(window) == count and sum(map(len, window)) >= (
                40 if count == span else 200
            ):
                removed.update(range(start, start + count) if window in seen else ())
                seen.add(window)
        expected.append(
            (
                doc_id,
                "".join(
                    text + sep for i, (text, sep) in enumerate(doc) if i not in removed
                ),
                len(removed),
            )
        )

    docs_df = strained_frame(
        DOCUMENTS_SCHEMA,
        [(n, "".join(text + sep for text, sep in doc)) for n, doc in enumerate(docs)][
            ::-1
        ],
    )
    assert rows(dedup_sentence_spans(docs_df, span).drop("n_removed_chars")) == expected


def test_removes_mid_sentence_passage_and_keeps_surrounding_words(frame):
    passage = " ".join(sentence(Random(size), size) for size in (18, 12, 20)).rstrip(
        "."
    )
    first = f"First {passage} once."
    shorter = f"Third {passage.rpartition(' ')[0]} thrice."
    docs_df = frame(
        DOCUMENTS_SCHEMA, [(1, first), (2, f"Second {passage} twice."), (3, shorter)]
    )
    expected = [
        (1, first, 0, 0),
        (2, "Second twice.", 1, len(passage) + 1),
        (3, shorter, 0, 0),
    ]
    assert rows(dedup_sentence_spans(docs_df)) == expected


@pytest.mark.parametrize("size", [7, 50])
def test_word_ngram_dedup_matches_sequential_scan(strained_frame, size):
    random = Random(size)
    pool = [words(random, 4 * size) for _ in range(20)] + [words(random, 3) * 2 * size]

    def sample_excerpt() -> list[str]:
        return random.choice(pool)[random.randint(0, 2 * size) :][
            : random.randint(0, 2 * size)
        ]

    docs = [[f"n{i}", *sample_excerpt(), *sample_excerpt()] for i in range(80)] + [
        ["loop"] * (size + 1)
    ]

    seen, expected = set(), []
    for doc_id, doc in enumerate(docs):
        removed = set()
        for start in range(len(doc) - size + 1):
            ngram = tuple(doc[start : start + size])
            removed.update(range(start, start + size) if ngram in seen else ())
            seen.add(ngram)
        expected.append(
            (doc_id, [word for i, word in enumerate(doc) if i not in removed])
        )

    docs_df = strained_frame(
        DOCUMENTS_SCHEMA,
        [(n, random.choice([" ", " \t"]).join(doc)) for n, doc in enumerate(docs)][
            ::-1
        ],
    )
    assert [
        (row[0], row[1].split())
        for row in rows(dedup_sentence_spans(docs_df, words=size))
    ] == expected


@pytest.mark.parametrize("size", [1, 4])
def test_ngram_detection_and_removal_use_same_word_boundaries(frame, monkeypatch, size):
    random = Random(size)
    alphabet = [
        "a",
        "é",
        "。",
        "！",
        "？",
        '"',
        ")",
        " ",
        " ",
        "\n",
        "\x0b",
        "\x1c",
        "\xa0",
        "\u3000",
    ]
    texts = [
        None,
        "",
        " ",
        "\n",
        *(
            "".join(random.choices(alphabet, k=random.randint(1, 20))) * 2
            for _ in range(200)
        ),
    ]
    docs_df = frame(DOCUMENTS_SCHEMA, list(enumerate(texts)))

    seen, expected = set(), []
    for doc_id, doc_words in sorted(
        docs_df.select(
            "doc_id", regexp_extract_all("text", lit(word_runs.WORD), 1)
        ).collect()
    ):
        for start in range(len(doc_words or []) - size + 1):
            ngram = tuple(doc_words[start : start + size])
            expected += [(doc_id, start)] if ngram in seen else []
            seen.add(ngram)

    plans = []
    original_materialize = word_runs.materialize
    monkeypatch.setattr(
        word_runs,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )
    starts_df = word_runs.repeated_run_starts(docs_df, size).select(
        "doc.id", explode("starts")
    )
    assert sorted(map(tuple, starts_df.collect())) == expected != []
    # Spark evaluates lambdas in interpreted mode, which is too slow for scanning every word in the corpus.
    assert "lambdafunction" not in plans[0]


def test_short_fragments_merge_into_next_sentence_and_are_not_deduplicated_alone(frame):
    passage = "Oh. No. So. Hm. Dr. " + " ".join(
        sentence(Random(seed)) for seed in range(3)
    )
    deduped_df = dedup_sentence_spans(
        frame(
            DOCUMENTS_SCHEMA, [(1, passage), (2, passage), (3, "Oh. No. So. Hm. Fine.")]
        )
    )
    assert [row[1:3] for row in rows(deduped_df)] == [
        (passage, 0),
        ("", 3),
        ("Oh. No. So. Hm. Fine.", 0),
    ]


def test_splits_sentences_without_spaces_at_full_width_punctuation(frame):
    passage = "".join(char * 20 + "。" for char in "一二三")
    deduped_df = dedup_sentence_spans(
        frame(DOCUMENTS_SCHEMA, [(1, f"前。{passage}"), (2, f"始！{passage}終")])
    )
    assert rows(deduped_df) == [(1, f"前。{passage}", 0, 0), (2, "始！終", 3, 63)]


def test_report_removes_later_duplicates_and_leaves_most_documents_unchanged(
    spark, medium_dir
):
    removed_chars = dict(
        repeated_sentences(spark, medium_dir)
        .select("doc_id", "n_removed_chars")
        .collect()
    )
    first_id_by_text = {}
    for doc in (
        read_corpus_table(spark, medium_dir)
        .filter("length(text) > 400")
        .orderBy("doc_id")
        .collect()
    ):
        if first_id_by_text.setdefault(doc.text, doc.doc_id) != doc.doc_id:
            assert removed_chars[doc.doc_id] > 0.9 * len(doc.text)
    assert sum(not count for count in removed_chars.values()) > 0.7 * len(removed_chars)
