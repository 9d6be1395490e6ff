"""Test that document keys do not collide when many documents have duplicate or null IDs."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sha2, size, sort_array

from starmill.llm.documents import document_key
from starmill.llm.jaccard import drop_near_duplicates
from starmill.llm.line_dedup import dedup_lines
from tests.comparison import rows
from tests.llm.made_up import DOCUMENTS_SCHEMA


@pytest.fixture(scope="module")
def unnamed(spark):
    """Return 500,000 distinct single-line documents with null IDs."""
    text = sha2(col("id").cast("string"), 256)
    return spark.range(500_000).select(
        lit(None).cast("long").alias("doc_id"), text.alias("text")
    )


@pytest.fixture(scope="module")
def look_alikes(unnamed) -> list[str]:
    """Return two distinct texts whose 32-bit hashes collide."""
    by_hash = unnamed.groupBy(F.hash("text", lit(True))).agg(
        sort_array(collect_list("text")).alias("texts")
    )
    return by_hash.filter(size("texts") == 2).agg(F.min("texts")).first()[0]


def test_distinct_texts_with_null_ids_have_unique_keys(unnamed):
    assert unnamed.select(document_key()).distinct().count() == unnamed.count()


def test_hash_collisions_with_null_ids_are_not_near_duplicates(frame, look_alikes):
    docs = frame(DOCUMENTS_SCHEMA, [(None, text) for text in look_alikes])
    assert rows(drop_near_duplicates(docs)) == rows(docs)


def test_line_dedup_handles_hash_collisions_with_null_ids(frame, look_alikes):
    duplicate_text, unique_text = look_alikes
    docs = frame(
        DOCUMENTS_SCHEMA,
        [(1, duplicate_text), (None, duplicate_text), (None, unique_text)],
    )
    assert rows(dedup_lines(docs).select("doc_id", "text")) == [
        (1, duplicate_text),
        (None, ""),
        (None, unique_text),
    ]
