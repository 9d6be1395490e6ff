"""Corpus preprocessing pipeline: quality filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes the Spark session, the output of the previous stage, and the input directory, from which it may
read the ``labels`` or ``benchmark`` table. All stages except the last preserve the input columns, regardless of
their names or null values. An empty input or intermediate table produces an empty result.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, struct

from starmill.functions import quoted
from starmill.llm.decontamination import find_contamination, with_item_lines
from starmill.llm.documents import read_corpus_table
from starmill.llm.jaccard import drop_near_duplicates
from starmill.llm.line_dedup import dedup_lines
from starmill.llm.quality import assess_quality, fit_quality_model
from starmill.llm.queries import trusted_ids
from starmill.llm.tokenization import encode_documents, load_model
from starmill.sources.scratch import materialize_with_cleanup


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive, or dissimilar to the trusted documents in ``labels``."""
    model = fit_quality_model(docs, trusted_ids(spark, sf_dir))
    return assess_quality(_pack_rows(docs), model).filter("kept").select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, drop documents that contain only duplicate lines, and recompute ``n_chars``."""
    deduped = dedup_lines(_pack_rows(docs, without="text")).filter(
        (col("n_removed") == 0) | (col("n_original") > 0)
    )
    updates = {"text": col("text"), "n_chars": length("text")}
    return deduped.select(
        [
            updates.get(name, col("row")[name])
            .cast(docs.schema[name].dataType)
            .alias(name)
            for name in docs.columns
        ]
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the first document of each near-duplicate cluster (Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item or a long line from one.

    Individual lines are matched too, because line deduplication may already have removed part of an item.
    """
    benchmark_df = with_item_lines(read_corpus_table(spark, sf_dir, "benchmark"))
    return (
        find_contamination(_pack_rows(docs), benchmark_df)
        .filter(~col("contaminated"))
        .select("row.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``n_tokens``, packed ``ids`` and the SHA-256 of the decoded text."""
    encoded = encode_documents(docs, load_model(), decode=True)
    return encoded.select(
        "doc_id", "n_tokens", "ids", sha2("text", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _pack_rows(docs: DataFrame, without: str | None = None) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting the input in a ``row`` struct so operators cannot overwrite it."""
    row = struct(*(quoted(name) for name in docs.columns if name != without))
    return docs.select("doc_id", "text", row.alias("row"))
