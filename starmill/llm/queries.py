"""Queries that run each operator with production settings on the full ``documents`` table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from starmill.llm.decontamination import find_contamination
from starmill.llm.documents import read_corpus_table
from starmill.llm.jaccard import near_duplicate_groups
from starmill.llm.language import fit_language_profiles, identify_language
from starmill.llm.line_dedup import dedup_lines
from starmill.llm.pii import find_pii, fit_pii_model
from starmill.llm.pii_examples import generate_synthetic_examples
from starmill.llm.pii_rules import RULE_KINDS
from starmill.llm.quality import assess_quality, fit_quality_model
from starmill.llm.sentence_dedup import dedup_sentence_spans
from starmill.llm.suffix_dedup import dedup_substrings
from starmill.llm.tokenization import encode_documents, load_model

FOLDS = 4
HELD_OUT_FOLD = 2


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of documents that ``labels`` marks as high quality and does not flag as toxic."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's rule-based PII matches, plus all spans as ``kind:start:end``."""
    docs = _read_texts(spark, data_dir)
    rule_spans = F.filter("spans", lambda span: span["by_rule"])

    def count_rule_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_pii(docs, fit_pii_model(generate_synthetic_examples(docs))).select(
        "doc_id",
        *map(count_rule_spans, RULE_KINDS),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, log-likelihood ratio against trusted documents, and ``kept`` flag."""
    docs = _read_texts(spark, data_dir)
    return assess_quality(
        docs, fit_quality_model(docs, trusted_ids(spark, data_dir))
    ).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, ``benchmark`` match count, and matches as ``id:distance``."""
    contamination = find_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    formatted_matches = transform(
        "matches", lambda match: concat_ws(":", match["item_id"], match["distance"])
    )
    return contamination.select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_items"),
        array_join(formatted_matches, ",").alias("items"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles trained on three folds with the fourth held out."""
    held_out = (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)
    profiles = fit_language_profiles(
        read_corpus_table(spark, data_dir).filter(~held_out)
    )
    predictions = identify_language(_read_texts(spark, data_dir), profiles)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token IDs and the decoded text."""
    return encode_documents(
        _read_texts(spark, data_dir), load_model(), decode=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen sentence spans and return each document's remaining text and removal counts."""
    return dedup_sentence_spans(_read_texts(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines and return each document's remaining text and line counts."""
    return dedup_lines(_read_texts(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and the smallest ID in its near-duplicate group."""
    return near_duplicate_groups(_read_texts(spark, data_dir)).drop("text")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings and return per-document byte counts and a digest of the remaining text."""
    return dedup_substrings(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")
