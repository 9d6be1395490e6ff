"""Test that the filtered Jaccard similarity join finds the same clusters as an all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from starmill.llm import jaccard
from starmill.llm.documents import read_corpus_table
from starmill.llm.jaccard import near_duplicate_groups, overlap, similar_pairs
from starmill.llm.queries import near_duplicates
from tests.comparison import assert_same_rows, rows
from tests.llm.brute_force import cluster_by_jaccard
from tests.llm.made_up import DOCUMENTS_SCHEMA, words


@pytest.mark.parametrize(("vocabulary", "percent"), [(16, 80), (40, 50)])
def test_small_dense_sets_match_brute_force(strained_frame, vocabulary, percent):
    rng = Random(percent)
    word_pool = words(rng, vocabulary)
    texts = {
        doc_id: " ".join(rng.sample(word_pool, rng.randint(1, 9)))
        for doc_id in range(250)
    }
    expected = cluster_by_jaccard(texts, 1, percent)
    assert 20 < len({component_id for _, _, component_id in expected}) < 230
    result = near_duplicate_groups(
        strained_frame(DOCUMENTS_SCHEMA, list(texts.items())),
        1,
        percent,
        block_bytes=1000,
    )
    assert_same_rows(result.drop("text"), expected)


def test_threshold_is_inclusive_and_clustering_is_transitive(frame):
    tokens = words(Random(0), 30)
    texts = [" ".join(tokens[:size]) for size in (29, 24, 20, 16)]
    texts += ["Two\x0bWORDS", " two words\n", "two", "É", "é", "a\xa0b", "a b"]
    result = near_duplicate_groups(
        frame(DOCUMENTS_SCHEMA, list(enumerate(texts)))
    ).drop("text")
    shingle_counts = [25, 20, 16, 12, *[1] * 7]
    component_ids = [0, 0, 0, 3, 4, 4, 6, 7, 8, 9, 10]
    assert rows(result) == list(zip(range(11), shingle_counts, component_ids))


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(frame, monkeypatch):
    rng = Random(0)
    compared_pairs = []
    original_links = jaccard._links
    base_words = words(rng, 200)
    texts = {0: " ".join(base_words)}
    for doc_id in range(1, 600):
        replacements = dict(
            zip(rng.sample(range(200), rng.randint(1, 6)), words(rng, 6))
        )
        texts[doc_id] = " ".join(
            replacements.get(pos, word) for pos, word in enumerate(base_words)
        )

    def links_spy(pairs, *args):
        compared_pairs.extend(rows(pairs))
        return original_links(pairs, *args)

    monkeypatch.setattr(jaccard, "_links", links_spy)
    assert_same_rows(
        near_duplicate_groups(frame(DOCUMENTS_SCHEMA, list(texts.items()))).drop(
            "text"
        ),
        cluster_by_jaccard(texts),
    )
    assert len(set(compared_pairs)) == len(compared_pairs) < 20 * len(texts)


def test_suffix_filter_has_no_false_negatives():
    rng = Random(0)
    for _ in range(3000):
        left, right = (
            sorted(rng.sample(range(20), rng.randint(0, 15))) for _ in range(2)
        )
        intersection_size = len(set(left) & set(right))
        assert (
            overlap(np.array(left), np.array(right), intersection_size)
            == intersection_size
        )
    assert overlap(np.arange(10), np.arange(8, 18), 9) == 0


def test_returns_all_similar_pairs_of_distinct_sets(frame):
    rng = Random(0)
    texts = [" ".join(rng.sample("abcdefgh", rng.randint(1, 7))) for _ in range(120)]
    word_sets = [frozenset(text.split()) for text in texts]
    expected = [
        (a, b, len(word_sets[a] & word_sets[b]) / len(word_sets[a] | word_sets[b]))
        for a, b in combinations(range(len(word_sets)), 2)
        if word_sets.index(word_sets[a]) == a
        and word_sets.index(word_sets[b]) in (a, b)
    ]
    result = similar_pairs(
        frame(DOCUMENTS_SCHEMA, [*enumerate(texts), (-1, None)] * 2), words=1
    )
    assert_same_rows(result, [pair for pair in expected if pair[2] >= 0.8])


def test_report_matches_brute_force(spark, medium_dir):
    texts = dict(
        read_corpus_table(spark, medium_dir).select("doc_id", "text").collect()
    )
    assert_same_rows(near_duplicates(spark, medium_dir), cluster_by_jaccard(texts))
