"""Test language profiles and distances against a reference implementation, and check held-out accuracy."""

import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql.functions import col, when

from starmill.llm.documents import read_corpus_table
from starmill.llm.language import fit_language_profiles, identify_language
from starmill.llm.queries import language_predictions
from tests.comparison import assert_same_rows, rows
from tests.llm.made_up import DOCUMENTS_SCHEMA

EXAMPLES = {
    "de": "Über den Wolken muss die Freiheit wohl schön sein, sagt die Nachbarin.",
    "en": "The weather is rather nice this morning, says the neighbour.",
    "ru": "Сегодня утром погода довольно хорошая, говорит соседка.",
}


def build_reference_profile(text: str, size: int) -> list[str]:
    padded = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[i : i + n]
        for word in padded
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    return sorted(
        counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )[:size]


def test_scores_match_reference_out_of_place_distance(frame):
    examples = frame(
        "lang string, text string", [*EXAMPLES.items(), (None, "zzz"), ("xx", None)]
    )
    texts = ["THE other thing", "die schöne Woche", "хорошая погода 42", "漢字"]
    expected = []
    for doc_id, text in enumerate(texts):
        doc_profile, distances = build_reference_profile(text, 20), []
        for language, example in EXAMPLES.items():
            lang_profile = build_reference_profile(example, 50)
            rank_diffs = [
                abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else 50
                for rank, ngram in enumerate(doc_profile)
            ]
            distances.append((sum(rank_diffs), language))
        expected.append(
            (
                doc_id,
                text,
                min(distances)[1],
                1 - min(distances)[0] / (50 * len(doc_profile)),
            )
        )
    docs = frame(DOCUMENTS_SCHEMA, [*enumerate(texts), (9, "12 + 3!")])
    result = identify_language(docs, fit_language_profiles(examples, 50), 20)
    assert_same_rows(result, [*expected, (9, "12 + 3!", "und", 0.0)])


def test_fit_raises_when_max_languages_is_exceeded(frame):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_profiles(
            frame("lang string, text string", list(EXAMPLES.items())), max_languages=2
        )


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs = read_corpus_table(spark, medium_dir)
    predictions = language_predictions(spark, medium_dir)
    labelled_rows = predictions.join(docs, "doc_id").collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in labelled_rows
    )
    held_out_correct = {
        row.doc_id: row.lang_pred == row.lang for row in labelled_rows if row.held_out
    }
    assert sum(held_out_correct.values()) >= 0.97 * len(held_out_correct)

    corrupted_label = when(col("doc_id").isin(*held_out_correct), "xx").otherwise(
        col("lang")
    )
    docs.withColumn("lang", corrupted_label).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert rows(language_predictions(spark, str(tmp_path))) == rows(predictions)
