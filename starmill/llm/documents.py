"""Shared helpers for corpus operators: document keys and joining results back to documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from starmill.functions import ColumnOrName
from starmill.sources.files import unique_name

WHITESPACE = " \t\n\x0b\x0c\r"
MAX_DOC_ID = 2**63 - 1
DIGEST_BYTES = 16


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Build a sortable document key that handles null and duplicate ids. Rows with equal id and text share a key.

    Texts with the same id are distinguished by a 64-bit hash, since an entire source may have no ids.
    """
    doc_id = col("doc_id").cast("long")
    text_hash = xxhash64("text", doc_id.isNull())
    return struct(
        coalesce(doc_id, lit(MAX_DOC_ID)).alias("id"), text_hash.alias("variant")
    )


def digest(value: ColumnOrName) -> Column:
    """Hash a string or binary value to 128 bits, enough to make collisions negligible at any corpus size."""
    return substring(unhex(sha2(value, 256)), 1, DIGEST_BYTES)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions across lambdas, and re-evaluates an expression inside a lambda for
    every array element.
    """
    return transform(array(value), body)[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any existing column of the same name."""
    temp_col = unique_name("result")
    # A generator evaluates the struct once. A projection would be inlined into every filter on its fields.
    df = df.withColumn(temp_col, explode(array(struct_col)))
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_result: Callable[[Column], Column],
    key: Column | None = None,
) -> DataFrame:
    """Left join ``results`` to the documents and add the fields of ``build_result(value)`` as columns.

    Args:
        docs: The documents.
        results: Two columns, a unique join key and its value. Unmatched documents get a null value.
        build_result: Builds a struct from the joined value and the document's own columns.
        key: The documents' join key. Defaults to ``document_key``.
    """
    key_col = unique_name("key")
    value_col = unique_name("finding")
    keyed = docs.withColumn(key_col, document_key() if key is None else key)
    joined = keyed.join(results.toDF(key_col, value_col), key_col, "left")
    return with_struct_fields(joined, build_result(col(value_col))).drop(
        key_col, value_col
    )
