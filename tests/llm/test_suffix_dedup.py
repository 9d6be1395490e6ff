"""Compare Burrows-Wheeler transform (BWT) merging with sorted suffixes, and substring deduplication with brute force."""

from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pytest

from starmill.llm.arrays import offsets_of
from starmill.llm.bwt import merge, transform
from starmill.llm.documents import read_corpus_table
from starmill.llm.queries import repeated_substrings
from starmill.llm.suffix_dedup import dedup_substrings
from tests.comparison import assert_same_rows, rows
from tests.llm.brute_force import remove_repeated_bytes
from tests.llm.made_up import DOCUMENTS_SCHEMA, apply_random_edits


def transformed(strings: list[bytes]) -> np.ndarray:
    return transform(
        np.frombuffer(b"".join(strings), np.uint8), offsets_of(list(map(len, strings)))
    )


def test_bwt_matches_known_example():
    assert (
        bytes(
            symbol - 1 if symbol else ord("$")
            for symbol in transformed([b"banana"]).tolist()
        )
        == b"annb$aa"
    )


def test_bwt_handles_shard_with_millions_of_symbols():
    strings = [b"ba"] * 800_000
    assert transformed(strings).tolist() == [
        symbol for symbol in (ord("a") + 1, ord("b") + 1, 0) for _ in strings
    ]


@pytest.mark.parametrize("depth", [1, 2, 7, 13, 40])
def test_merge_sorts_all_suffixes_and_computes_common_prefix_lengths(depth):
    random = Random(depth)
    strings = [
        bytes(random.choices(b"\x00\x00\x00\x00\xff", k=random.randint(0, 30)))
        for _ in range(30)
    ]
    shards = [strings[:9], strings[9:10], strings[10:]]
    merged = merge(list(map(transformed, shards)), depth)

    suffixes = [
        strings[index][len(strings[index]) - size :]
        for index, size in zip(merged.string, merged.remaining)
    ]
    assert sorted(suffixes) == sorted(
        string[start:] for string in strings for start in range(len(string) + 1)
    )
    assert [suffix[:depth] for suffix in suffixes] == sorted(
        suffix[:depth] for suffix in suffixes
    )
    for previous, suffix, lcp in zip(suffixes, suffixes[1:], merged.common[1:]):
        exact_lcp = min(len(commonprefix([previous, suffix])), depth)
        assert exact_lcp // 2 <= lcp <= exact_lcp and (lcp == depth) == (
            exact_lcp == depth
        )


@pytest.mark.parametrize(
    ("length", "options"), [(9, {}), (30, {"shard_bytes": 1000, "crowd": 3})]
)
def test_dedup_matches_brute_force_including_high_frequency_anchors(
    strained_frame, length, options
):
    random = Random(length)

    def make_text(size: int) -> str:
        return "".join(random.choices("abcdé😀", k=size))

    passages = [
        "ab" * length,
        "z" * length,
        *map(make_text, (length // 3, length // 2, length, 3 * length)),
    ]
    copies = [
        apply_random_edits(random, random.choice(passages), random.randint(0, 2))
        for _ in range(150)
    ]
    texts = [
        make_text(random.randint(0, 25)) + copy + make_text(random.randint(0, 25))
        for copy in copies
    ]
    texts += ["y" * length, "x" * (length + 1), "w" * (length - 1), "w" * (length - 1)]
    deduped_df = dedup_substrings(
        strained_frame(DOCUMENTS_SCHEMA, list(enumerate(texts))), length, **options
    )
    summaries = [
        (size, removed, len(spans), deduped)
        for _, _, size, removed, spans, deduped in rows(deduped_df)
    ]
    assert summaries == remove_repeated_bytes(texts, length)


def test_report_matches_brute_force(spark, small_dir):
    ids, texts = zip(
        *read_corpus_table(spark, small_dir).select("doc_id", "text").collect()
    )
    results = zip(ids, remove_repeated_bytes(texts, 200))
    expected = [
        (doc_id, *counts, sha256(deduped).hexdigest())
        for doc_id, (*counts, deduped) in results
    ]
    assert_same_rows(repeated_substrings(spark, small_dir), expected)
