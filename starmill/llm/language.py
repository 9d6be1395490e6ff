"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994)."""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, sort_array, struct

from starmill.llm.arrays import (
    concatenated_ranges,
    flat_bytes,
    make_text_udf,
    chunk_slices,
    value_counts,
)
from starmill.llm.documents import with_struct_fields
from starmill.operators.ranking import top_n_per_group

UNDETERMINED = "und"

# An n-gram of one to three code points is packed losslessly into a single integer.
CODE_POINT_BITS = 21
WORD_BOUNDARY = ord(" ")
CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class LanguageProfiles:
    """The top n-grams of each language in descending frequency order, and the maximum profile size."""

    ngrams: dict[str, list[int]]
    size: int


def fit_language_profiles(
    examples: DataFrame, size: int = 1000, max_languages: int = 1000
) -> LanguageProfiles:
    """Count the n-grams in ``text`` per ``lang`` and keep the ``size`` most frequent for each language.

    Counts are pre-aggregated before the shuffle, so a dominant language does not cause skew. Ties go to the shorter
    n-gram, then to the smaller code points. Rows with a null text or language are ignored. Rows are not deduplicated.

    Raises:
        ValueError: If there are more than ``max_languages`` languages. This limit bounds the broadcast size.
    """
    labeled = examples.select("lang", col("text").cast("binary")).dropna()
    partial_counts = labeled.mapInArrow(
        _count_ngrams, "lang string, ngram long, count long"
    )
    totals = partial_counts.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
    ranked = top_n_per_group(totals, ["lang"], [desc("count"), "ngram"], size, "rank")
    sorted_ngrams = sort_array(collect_list(struct("rank", "ngram")))["ngram"]
    profiles = (
        ranked.groupBy("lang")
        .agg(sorted_ngrams)
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(profiles) > max_languages:
        raise ValueError(f"the examples hold more than {max_languages} languages")
    return LanguageProfiles(dict(profiles), size)


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, document_ngrams: int = 400
) -> DataFrame:
    """Add ``lang_pred``, the language whose profile is closest to the text's, and a ``score`` from 0 to 1.

    A text's profile is the ``document_ngrams`` most frequent n-grams of the whole text. The out-of-place distance sums
    the rank differences between the two profiles, with the maximum penalty for an n-gram missing from the language.
    The score is ``1 - distance / max_distance``. Ties are broken by language name.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if there are no profiles.
    Rows are classified independently, without a shuffle.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(
        (profiles.ngrams, profiles.size)
    )
    prediction = make_text_udf(
        lambda: _build_classifier(*broadcast_profiles.value, document_ngrams),
        "lang_pred string, score double",
    )
    return with_struct_fields(docs, prediction)


class _NgramCounter:
    """Counts n-grams of lowercased letters. Other characters are word boundaries, which may start or end an n-gram."""

    def __init__(self) -> None:
        self._folded = np.zeros(sys.maxunicode + 1, np.int32)

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's distinct n-grams in ascending order, and their counts."""
        code_points = self._fold(
            np.frombuffer(f" {text} ".encode("utf-32-le"), np.int32)
        )
        is_letter = code_points != WORD_BOUNDARY
        chars = code_points[is_letter | np.append(True, is_letter[:-1])].astype(
            np.int64
        )
        bigrams = chars[:-1] << CODE_POINT_BITS | chars[1:]
        trigrams = (bigrams[:-1] << CODE_POINT_BITS | chars[2:])[
            chars[1:-1] != WORD_BOUNDARY
        ]
        return value_counts(np.concatenate([code_points[is_letter], bigrams, trigrams]))

    def _fold(self, code_points: np.ndarray) -> np.ndarray:
        while not (folded := self._folded.take(code_points)).all():
            for code_point in np.unique(code_points[folded == 0]).tolist():
                self._folded[code_point] = (
                    ord(chr(code_point).lower()[0])
                    if chr(code_point).isalpha()
                    else WORD_BOUNDARY
                )
        return folded


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counter = _NgramCounter()
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in chunk_slices(flat_bytes(texts)[1], CHUNK_BYTES):
                ngrams, counts = counter.count(
                    b" ".join(texts[chunk].to_pylist()).decode(errors="replace")
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "ngram": ngrams,
                        "count": counts,
                    }
                )


def _build_classifier(
    profiles: dict[str, list[int]], size: int, document_ngrams: int
) -> Callable[[str], tuple[str, float]]:
    """Build a classifier on an inverted n-gram index, so memory and runtime scale with the total profile length."""
    counter = _NgramCounter()
    languages = sorted(profiles)
    penalty = max(size, document_ngrams)
    postings = [
        (ngram, i, rank)
        for i, name in enumerate(languages)
        for rank, ngram in enumerate(profiles[name])
    ]
    indexed_ngrams, language_ids, ranks = (
        np.array(sorted(postings), np.int64).reshape(-1, 3).T.copy()
    )

    def classify(text: str) -> tuple[str, float]:
        ngrams, counts = counter.count(text)
        if not (len(ngrams) and languages):
            return UNDETERMINED, 0.0
        top_ngrams = ngrams[np.argsort(-counts, kind="stable")[:document_ngrams]]
        starts = indexed_ngrams.searchsorted(top_ngrams)
        posting_counts = indexed_ngrams.searchsorted(top_ngrams, "right") - starts
        posting_indices = concatenated_ranges(starts, posting_counts)
        out_of_place = np.abs(
            ranks[posting_indices]
            - np.repeat(np.arange(len(top_ngrams)), posting_counts)
        )
        scores = np.bincount(
            language_ids[posting_indices], penalty - out_of_place, len(languages)
        )
        return languages[scores.argmax()], float(scores.max()) / (
            penalty * len(top_ngrams)
        )

    return classify
