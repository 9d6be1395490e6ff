"""Deduplicate passages by hashing sliding windows of sentences (Raffel et al., 2020) and of words."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from starmill.llm.documents import (
    WHITESPACE,
    document_key,
    let,
    text_or_empty,
    join_document_results,
)
from starmill.llm.word_runs import WORD, covered_word_positions, repeated_run_starts
from starmill.sources.scratch import materialize, materialize_with_cleanup

# A sentence ends at a line break, at . ! or ? followed by whitespace, or at their full-width forms. Matches include
# closing quotes and trailing whitespace, so concatenating them reproduces the text. Within a line, fragments of up to
# twelve characters, such as "Dr." or "Yes!", are merged into the next sentence.
SENTENCE = (
    r"(?!\z)\s*+(?:[^.!?\n]{0,12}+[.!?]++ ++)*+"
    r"""(?:[^.!?\n。！？]++|[.!?](?!["')\]]*+\s))*+"""
    r"""(?:[.!?。！？]["')\]]*+)?\s*+"""
)

_FINGERPRINT = ["high", "low"]


def dedup_sentence_spans(
    docs: DataFrame,
    sentences: int = 3,
    min_chars: int = 40,
    long_chars: int = 200,
    words: int = 50,
) -> DataFrame:
    """Remove from ``text`` every sentence or word covered by a span that also occurs earlier in the input.

    Spans are ordered by document, then by position, so the first occurrence of a passage is kept and duplicates
    within a document are also removed. Whitespace between sentences is ignored. Rows with the same id and text are
    treated as one document and get identical results. Null text stays null. Adds the columns
    ``n_removed_sentences`` (fully removed sentences only) and ``n_removed_chars``.

    Args:
        docs: Input documents.
        sentences: Number of consecutive sentences in a sentence span.
        min_chars: Minimum characters in a sentence span. Shorter spans are ignored because they repeat by chance.
        long_chars: Minimum characters in a span of fewer than ``sentences`` sentences. This catches passages of one
            or two long sentences.
        words: Number of consecutive words in a word span, ignoring the whitespace between them. A word span may
            start and end mid-sentence, in which case the rest of the sentence is kept.
    """
    if sentences < 1 or words < 1:
        raise ValueError("a span needs at least one sentence or word")
    doc_sentences = regexp_extract_all(text_or_empty(), lit(SENTENCE), 0)

    def find_duplicate_sentences() -> DataFrame:
        trimmed = transform(
            doc_sentences, lambda sentence: btrim(sentence, lit(WHITESPACE))
        )
        min_chars_by_count = {
            count: min_chars if count == sentences else long_chars
            for count in range(1, sentences + 1)
        }
        spans = materialize(
            _fingerprint_spans(
                docs.select(document_key().alias("doc"), trimmed.alias("sentences")),
                min_chars_by_count,
            )
        )
        position = struct("doc", "start")
        first_occurrences = spans.groupBy(_FINGERPRINT).agg(
            F.min(position).alias("first"), F.count("*").alias("copies")
        )
        # Materialize both sides of the join so adaptive query execution can split skewed partitions.
        repeated = materialize(
            first_occurrences.filter(col("copies") > 1).drop("copies")
        )
        duplicate_spans = spans.join(repeated, _FINGERPRINT).filter(
            position != col("first")
        )
        covered = duplicate_spans.select(
            "doc",
            explode(sequence("start", col("start") + col("count") - 1)).alias("at"),
        )
        return covered.groupBy("doc").agg(collect_set("at").alias("covered"))

    def find_duplicates() -> DataFrame:
        covered = materialize_with_cleanup(docs.sparkSession, find_duplicate_sentences)
        starts = materialize_with_cleanup(
            docs.sparkSession, lambda: repeated_run_starts(docs, words)
        )
        duplicates = struct(
            *(coalesce(name, array()).alias(name) for name in ("covered", "starts"))
        )
        return covered.join(starts, "doc", "full").select(
            "doc", duplicates.alias("found")
        )

    def build_result(duplicates: Column) -> Column:
        def add_removal_stats(result: Column) -> Column:
            return struct(
                result["text"].alias("text"),
                result["gone"].cast("long").alias("n_removed_sentences"),
                coalesce(length("text") - length(result["text"]), lit(0))
                .cast("long")
                .alias("n_removed_chars"),
            )

        unchanged = struct("text", lit(0).alias("gone"))
        deduplicated = let(
            doc_sentences,
            lambda sentence_array: _remove_sentences_and_words(
                sentence_array,
                duplicates["covered"],
                covered_word_positions(duplicates["starts"], words),
            ),
        )
        return let(
            when(duplicates.isNull(), unchanged).otherwise(deduplicated),
            add_removal_stats,
        )

    return join_document_results(
        docs, materialize_with_cleanup(docs.sparkSession, find_duplicates), build_result
    )


def _remove_sentences_and_words(
    sentences: Column, sentence_positions: Column, word_positions: Column
) -> Column:
    """Drop the given positions and return the remaining ``text`` and the fully removed sentence count (``gone``)."""

    def positions_except(items: Column, excluded: Column) -> Column:
        return array_except(sequence(lit(0), size(items) - 1), excluded)

    def flag_positions(positions: Column, keep: bool) -> Column:
        return transform(
            positions, lambda pos: struct(pos.alias("at"), lit(keep).alias("stays"))
        )

    def extract_words(sentence_flag: Column) -> Column:
        words = regexp_extract_all(sentences[sentence_flag["at"]], lit(WORD), 0)
        return transform(
            words,
            lambda word: struct(sentence_flag.alias("sentence"), word.alias("text")),
        )

    def filter_words(words: Column) -> Column:
        candidates = transform(
            positions_except(words, word_positions), lambda pos: words[pos]
        )
        return F.filter(candidates, lambda word: word["sentence"]["stays"])

    def rebuild_text(retained_words: Column) -> Column:
        removed_count = size(sentences) - size(
            array_distinct(retained_words["sentence"]["at"])
        )
        return struct(
            array_join(retained_words["text"], "").alias("text"),
            removed_count.alias("gone"),
        )

    sentence_flags = sort_array(
        concat(
            flag_positions(positions_except(sentences, sentence_positions), True),
            flag_positions(sentence_positions, False),
        )
    )
    return let(
        let(flatten(transform(sentence_flags, extract_words)), filter_words),
        rebuild_text,
    )


def _fingerprint_spans(
    docs: DataFrame, min_chars_by_count: dict[int, int]
) -> DataFrame:
    """Return one row per span with its ``doc``, ``start``, sentence ``count`` and 96-bit fingerprint."""
    shifted = [
        F.slice("sentences", step, size("sentences")).alias(f"sentence_{step}")
        for step in min_chars_by_count
    ]
    windows = docs.select(
        "doc", posexplode(arrays_zip(*shifted)).alias("start", "window")
    )

    def hash_span(count: int) -> Column:
        span_sentences = [
            col("window")[f"sentence_{step}"] for step in range(1, count + 1)
        ]
        fingerprint = struct(
            lit(count).alias("count"),
            xxhash64(*span_sentences).alias("high"),
            F.hash(*span_sentences).alias("low"),
        )
        return when(
            sum(map(length, span_sentences)) >= min_chars_by_count[count], fingerprint
        )

    spans = windows.select(
        "doc",
        "start",
        explode(array([hash_span(count) for count in min_chars_by_count])).alias(
            "span"
        ),
    )
    return spans.filter(col("span").isNotNull()).select("doc", "start", "span.*")
