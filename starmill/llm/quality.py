"""Quality filtering with fixed rules and a hashed n-gram log-likelihood ratio, using only DataFrame functions.

Two multinomials over hashed n-grams are fitted, one on trusted documents and one on the raw corpus (Xie et al.,
2023). A document's score is the mean log ratio of its n-gram probabilities under the two. The features are word
unigrams, word bigrams and two-character word suffixes, which capture markup and all-caps text even in rare words.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    broadcast,
    count,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    length,
    lit,
    pmod,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    xxhash64,
)

from starmill.functions import ColumnOrName
from starmill.llm.documents import let, text_or_empty, with_struct_fields

# In Spark regexes, whitespace means the space character and the ASCII controls from tab to carriage return.
WHITESPACE_RUN = r"\s+"
NON_WHITESPACE = r"\S"
SYMBOL = r"[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
ENDING_CHARS = 2
NGRAMS_PER_WORD = 3
METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Log ratios are quantized to integer multiples of this unit, so scores do not depend on summation order.
WEIGHT_UNIT = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """Log ratios of trusted to raw probability, one per hash bucket, in multiples of ``WEIGHT_UNIT``."""

    weights: tuple[int, ...]


def fit_quality_model(
    docs: DataFrame,
    trusted_ids: DataFrame,
    num_buckets: int = 1 << 15,
    max_trusted: int = 100_000,
    pseudo_count: float = 4.0,
) -> QualityModel:
    """Fit the raw multinomial on all documents and the trusted one on ``trusted_ids``, in a single pass.

    Args:
        docs: The raw corpus. Duplicate rows and texts are all counted, so text that is heavily duplicated in the
            corpus but absent from the trusted documents scores low.
        trusted_ids: A DataFrame with the ``doc_id`` of known good documents. Nulls and duplicates are ignored. With
            no trusted text all weights are 0, so only the fixed rules reject documents.
        num_buckets: Number of hash buckets in each multinomial. Bounds the rows collected to the driver.
        max_trusted: Maximum number of trusted documents, sampled by ID hash. Bounds the broadcast size.
        pseudo_count: Smoothing term that shrinks a rare bucket's trusted probability towards its raw probability.
    """
    sample = (
        trusted_ids.select("doc_id")
        .dropna()
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_trusted)
    )
    flagged = docs.select("doc_id", "text").join(
        broadcast(sample.withColumn("trusted", lit(1))), "doc_id", "left"
    )
    counts = (
        flagged.select("trusted", _split_words(text_or_empty()).alias("words"))
        .select("trusted", inline(_bigrams("words")))
        .select(
            "trusted",
            explode(array(_ngram_buckets("word", "following", num_buckets))).alias(
                "bucket"
            ),
        )
        .groupBy("bucket")
        .agg(count("*").alias("raw"), count("trusted").alias("trusted"))
        .collect()
    )
    raw_total = max(sum(row.raw for row in counts), 1)
    trusted_share = sum(row.trusted for row in counts) / raw_total
    ratios = {
        row.bucket: (row.trusted + pseudo_count)
        / (row.raw * trusted_share + pseudo_count)
        for row in counts
    }
    normalizer = math.fsum(ratios[row.bucket] * row.raw for row in counts) / raw_total
    log_ratios = (
        math.log(ratios[bucket] / normalizer) if bucket in ratios else 0
        for bucket in range(num_buckets)
    )
    return QualityModel(tuple(round(value / WEIGHT_UNIT) for value in log_ratios))


def assess_quality(
    docs: DataFrame, model: QualityModel, min_score: float = -0.25
) -> DataFrame:
    """Compute quality metrics and filter flags per document, without a shuffle. Identical texts get identical results.

    Words are delimited by ASCII whitespace. The added columns are:

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``: the number of characters from the set ``#*$%&|<>``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by a trigram that occurs more than once in the text.
    - ``base_failed``: true if there are fewer than 50 words, or more than half of them are repeated.
    - ``kept``: true if the fixed rules pass and the score is at least ``min_score``.
    - ``quality_score``: the log-likelihood ratio in nats per n-gram. At the default threshold, the typical n-gram is
      22% less frequent in trusted text than in the corpus.

    Null or empty text gets 0 for all counts and the score, and fails the filter.
    """
    text = text_or_empty()

    def compute_metrics(words: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            length(array_join(words, "")).cast("long").alias("word_chars"),
            regexp_count(text, lit(SYMBOL)).cast("long").alias("n_symbols"),
            _count_duplicate_lines(text).cast("long").alias("n_dup_lines"),
            _count_repeated_words(words).cast("long").alias("n_repeat_words"),
            _score(words, model).alias("score"),
        )

    def apply_thresholds(metrics: Column) -> Column:
        too_short = metrics["n_words"] < MIN_WORDS
        failed = too_short | (
            100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * metrics["n_words"]
        )
        return struct(
            *(metrics[name].alias(name) for name in METRICS),
            failed.alias("base_failed"),
            (~failed & (metrics["score"] >= min_score)).alias("kept"),
            metrics["score"].alias("quality_score"),
        )

    return with_struct_fields(
        docs, let(let(_split_words(text), compute_metrics), apply_thresholds)
    )


def _split_words(text: Column) -> Column:
    return array_remove(split(text, WHITESPACE_RUN), "")


def _bigrams(words: ColumnOrName) -> Column:
    """Pair each word with the next one. The last word is paired with null."""
    zipped = arrays_zip(words, F.slice(words, 2, size(words)))
    return zipped.cast("array<struct<word: string, following: string>>")


def _ngram_buckets(
    word: ColumnOrName, next_word: ColumnOrName, num_buckets: int
) -> list[Column]:
    """Return the hash buckets of a word's unigram, bigram and suffix features."""
    ngrams = [
        (word,),
        (word, next_word),
        (substring(word, -ENDING_CHARS, ENDING_CHARS),),
    ]
    return [
        pmod(F.hash(lit(kind), *parts), lit(num_buckets))
        for kind, parts in enumerate(ngrams)
    ]


def _score(words: Column, model: QualityModel) -> Column:
    # The optimizer constant-folds this into a single array literal.
    weights = from_json(lit(json.dumps(model.weights)), "array<int>")

    def sum_weights(bucket_weights: Column) -> Column:
        def add_ngram_weights(acc: Column, bigram: Column) -> Column:
            buckets = _ngram_buckets(
                bigram["word"], bigram["following"], len(model.weights)
            )
            return sum((bucket_weights[bucket] for bucket in buckets), acc)

        return aggregate(_bigrams(words), lit(0).cast("long"), add_ngram_weights)

    return (
        let(weights, sum_weights)
        * WEIGHT_UNIT
        / greatest(NGRAMS_PER_WORD * size(words).cast("long"), lit(1))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Sorting makes duplicates adjacent, keeping runtime near linear on long texts."""
    start_words = F.slice(words, 1, greatest(size(words) - (REPEAT_WINDOW - 1), lit(0)))

    def hash_ngram(_: Column, start: Column) -> Column:
        ngram_hash = xxhash64(
            *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(ngram_hash.alias("content"), start.alias("start"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_ngrams, index + offset)["content"] for offset in (-1, 1)
            )
            return ngram["content"].eqNullSafe(prev_hash) | ngram["content"].eqNullSafe(
                next_hash
            )

        def get_positions(ngram: Column) -> Column:
            return array(*(ngram["start"] + offset for offset in range(REPEAT_WINDOW)))

        return size(
            array_distinct(
                flatten(
                    transform(F.filter(sorted_ngrams, has_duplicate), get_positions)
                )
            )
        )

    return let(sort_array(transform(start_words, hash_ngram)), count_covered_words)


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE)
    )
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))
