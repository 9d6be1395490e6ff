"""Test that quality heuristics match a reference implementation and the likelihood ratio detects low-quality text."""

from collections import Counter
from math import log
from random import Random

import pytest
from pyspark.sql.functions import avg, col

from starmill.llm.documents import read_corpus_table
from starmill.llm.quality import assess_quality, fit_quality_model
from starmill.llm.queries import quality_assessments, trusted_ids
from tests.comparison import get_physical_plan, rows
from tests.llm.brute_force import WORD_PATTERN
from tests.llm.made_up import DOCUMENTS_SCHEMA, make_edge_case_documents, words


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    tokens = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = sum(char in "#*$%&|<>" for char in text), len(
        tokens
    ) < 50 or 2 * n_repeated > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_quality_metrics_match_reference(frame):
    rng = Random(0)
    alphabet = [
        "a",
        "b",
        "😀",
        "#",
        "<",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\x0c",
        "\xa0",
        "\x1c",
        "\x85",
        " ",
    ]
    repeated_words = words(rng, 15)
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 250))) for _ in range(300)]
    texts += [" ".join(words(rng, size)) for size in (49, 50)]
    texts += [
        " ".join(repeated_words + words(rng, size) + repeated_words)
        for size in (29, 30)
    ]
    texts += [text for _, text in make_edge_case_documents()]
    docs = frame(DOCUMENTS_SCHEMA, list(enumerate(texts)))
    result = rows(
        assess_quality(docs, fit_quality_model(docs, docs.limit(0))).drop("text")
    )
    assert [row[1:7] for row in result] == list(map(plain_measures, texts))
    assert all(kept != failed and score == 0 for *_, failed, kept, score in result)


def test_score_is_length_normalized_log_likelihood_ratio(frame):
    corpus = frame(
        DOCUMENTS_SCHEMA,
        [(0, "good")] * 3 + [(0, "poor")] + [(1, "good")] + [(1, "poor")] * 3,
    )
    model = fit_quality_model(corpus, corpus.filter("doc_id = 0"), pseudo_count=0)
    texts = ["good", "poor", "good " * 1000]
    scores = [
        row[-1]
        for row in rows(
            assess_quality(frame(DOCUMENTS_SCHEMA, list(enumerate(texts))), model)
        )
    ]
    assert scores == pytest.approx([log(1.5), log(0.5), log(1.5) * 2 / 3], abs=1e-3)


def test_predictions_match_held_out_labels(spark, medium_dir):
    docs = read_corpus_table(spark, medium_dir)
    labels = read_corpus_table(spark, medium_dir, "labels")
    model = fit_quality_model(
        docs, trusted_ids(spark, medium_dir).filter("doc_id % 2 = 0")
    )
    held_out = (
        assess_quality(docs, model)
        .join(labels, "doc_id")
        .filter("doc_id % 2 = 1 AND NOT base_failed")
    )
    retention_by_label = dict(
        held_out.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_by_label[1] >= 0.99 and retention_by_label[0] <= 0.05


def test_report_runs_in_jvm_without_shuffle(spark, small_dir):
    report = quality_assessments(spark, small_dir)
    assert not any(
        node in get_physical_plan(report) for node in ("Python", "Arrow", "Exchange")
    )
    texts = rows(read_corpus_table(spark, small_dir).select("doc_id", "text"))
    assert [row[:7] for row in rows(report)] == [
        (doc_id, *plain_measures(text)) for doc_id, text in texts
    ]
