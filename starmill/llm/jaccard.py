"""Exact Jaccard similarity self-join over word shingles, using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

When all sets follow one global token order, rarest first, two similar sets must share a token in their prefixes.
Candidate pairs come from a join on those prefix tokens, pruned by length and positional filters. Each candidate then
goes through a suffix filter and at most one exact comparison. Identical sets are deduplicated beforehand.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    first,
    floor,
    greatest,
    least,
    lit,
    nullif,
    posexplode,
    struct,
)

from starmill.llm.documents import MAX_DOC_ID, document_key, join_document_results
from starmill.llm.shingles import ordered_shingle_sets
from starmill.operators.graph import connected_components
from starmill.sources.files import unique_name
from starmill.sources.scratch import materialize, materialize_with_cleanup

BLOCK_BYTES = 4 << 20
SUFFIX_FILTER_DEPTH = 2


def near_duplicate_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the row's connected component.

    A text's shingle set holds its distinct n-grams of ``words`` words, split on ASCII whitespace with A-Z lowercased.
    A shorter text is a single shingle. A null or blank text has an empty set and no edges. Two documents share an edge
    if their Jaccard similarity is at least ``percent`` percent. Duplicate rows get identical results, and a component
    with no ids has a null ``component_id``. ``block_bytes`` is the amount of text a task processes at once; it does
    not affect the result.
    """

    def build_result(group: Column) -> Column:
        return struct(
            group["size"].cast("long").alias("n_shingles"),
            _doc_id_from_key(group["first"]).alias("component_id"),
        )

    groups = _assign_groups(docs, words, percent, block_bytes)
    return join_document_results(
        docs, groups.select("doc", struct("size", "first")), build_result
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Keep one row per ``near_duplicate_groups`` group: a single copy of the document with the smallest key."""
    key_col = unique_name("key")
    representatives = _assign_groups(docs, words, percent, block_bytes).filter(
        col("doc") == col("first")
    )
    retained = docs.withColumn(key_col, document_key()).join(
        representatives.select(col("doc").alias(key_col)), key_col, "left_semi"
    )
    return retained.dropDuplicates([key_col]).drop(key_col)


def similar_pairs(
    docs: DataFrame, words: int = 5, percent: int = 80, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the edges behind ``near_duplicate_groups`` as ``doc_id_a``, ``doc_id_b`` and ``jaccard``.

    Each pair is ordered by document key. Among documents with identical sets, the first is the representative: it is
    paired with each of the others, and with the representative of every similar set. The number of edges is quadratic
    in the size of a near-duplicate group, so prefer ``near_duplicate_groups`` when groups are large.
    """

    def compute() -> DataFrame:
        doc_sets, sets = _build_shingle_sets(docs, words, percent, block_bytes)
        postings = _prefix_postings(sets, percent).select("token", "own.*")
        edges = _links(
            materialize(_cross_group_pairs(_apply_label_merges(postings, []), percent)),
            sets,
            percent,
        )
        for side in ("a", "b"):
            edges = edges.join(
                sets.select("set", "doc").toDF(side, f"doc_{side}"), side
            )
        duplicates = doc_sets.join(
            sets.select("set", col("doc").alias("first")), "set"
        ).filter("doc != first")
        pairs = edges.select(
            least("doc_a", "doc_b").alias("a"),
            greatest("doc_a", "doc_b").alias("b"),
            "jaccard",
        )
        pairs = pairs.union(duplicates.select("first", "doc", lit(1.0)).distinct())
        return pairs.select(
            *(
                _doc_id_from_key(col(side)).alias(f"doc_id_{side}")
                for side in ("a", "b")
            ),
            "jaccard",
        )

    return materialize_with_cleanup(docs.sparkSession, compute)


def _doc_id_from_key(key: Column) -> Column:
    return nullif(key["id"], lit(MAX_DOC_ID))


def _build_shingle_sets(
    docs: DataFrame, words: int, percent: int, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ordered shingle set, and the distinct candidate sets, each with its first ``doc``."""
    if words < 1 or not 0 < percent <= 100:
        raise ValueError("words must be positive and percent from 1 to 100")
    doc_sets = materialize_with_cleanup(
        docs.sparkSession,
        lambda: ordered_shingle_sets(docs, words, percent, block_bytes),
    )
    by_set = doc_sets.filter(col("set").isNotNull()).groupBy("set", "size")
    return doc_sets, materialize(
        by_set.agg(F.min("doc").alias("doc"), first("shared").alias("shared"))
    )


def _assign_groups(
    docs: DataFrame, words: int, percent: int, block_bytes: int
) -> DataFrame:
    """Return each distinct ``doc`` with the ``size`` of its set and the ``first`` document of its group."""

    def compute() -> DataFrame:
        doc_sets, sets = _build_shingle_sets(docs, words, percent, block_bytes)
        labeled = materialize(
            _apply_label_merges(
                sets.select("set", "doc"), _compute_label_merges(sets, percent)
            )
        )
        representatives = materialize(
            labeled.groupBy("label").agg(F.min("doc").alias("first"))
        )
        grouped = doc_sets.join(
            labeled.drop("doc").join(representatives, "label"), "set"
        ).select("doc", "size", "first")
        return grouped.union(
            doc_sets.filter(col("set").isNull()).select("doc", "size", "doc")
        ).distinct()

    return materialize_with_cleanup(docs.sparkSession, compute)


def _compute_label_merges(sets: DataFrame, percent: int) -> list[DataFrame]:
    """Compute label mappings that, applied in order, give all sets in a connected component the same label.

    A large group of near duplicates shares its prefix tokens and has a quadratic number of edges. To avoid generating
    them all, the first pass pairs the sets under each token with a single pivot, which connects most of a group. The
    second pass only pairs sets that are still in different components. Any pair that is never compared is either
    filtered out or already connected.
    """
    postings = _prefix_postings(sets, percent)
    pivots = postings.groupBy("token").agg(
        F.max("own").alias("other"), count("*").alias("sets")
    )
    # With both sides materialized, adaptive query execution can split a skewed token's rows across tasks.
    candidates = postings.join(materialize(pivots.filter(col("sets") > 1)), "token")
    candidates = materialize(candidates.filter(col("own.set") != col("other.set")))
    pivot_pairs = materialize(
        _distinct_pairs(candidates.filter(_passes_filters("own", "other", percent)))
    )
    first_merge = _components(_links(pivot_pairs, sets, percent))

    remaining = _apply_label_merges(
        candidates.filter(col("sets") > 2).select("token", "own.*"), [first_merge]
    )
    unverified_pairs = _cross_group_pairs(materialize(remaining), percent).join(
        pivot_pairs, ["a", "b"], "left_anti"
    )
    edges = _links(materialize(unverified_pairs), sets, percent)
    for side in ("a", "b"):
        edges = (
            _apply_label_merges(edges, [first_merge], side)
            .drop(side)
            .withColumnRenamed("label", side)
        )
    return [first_merge, _components(edges)]


def _prefix_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Build one posting per prefix ``token``, with the set's id, size and ``reach`` in the ``own`` struct.

    ``reach`` is the maximum size of another set that could meet the threshold using the tokens from this position on.
    """
    size = col("size").cast("long")
    num_shared = F.size("shared")
    prefix = F.slice(
        "shared", 1, num_shared - ceil(size * percent / 100).cast("int") + 1
    )
    exploded = sets.select(
        "set",
        "size",
        num_shared.alias("count"),
        posexplode(prefix).alias("at", "token"),
    )
    max_match_size = (
        floor((col("count") - col("at")).cast("long") * (100 + percent) / percent)
        - size
    )
    return exploded.select(
        "token",
        struct(max_match_size.alias("reach"), size.alias("size"), "set").alias("own"),
    )


def _passes_filters(one: str, other: str, percent: int) -> Column:
    """Check whether two postings of the same token pass the length and positional filters."""
    sizes = col(one)["size"], col(other)["size"]
    passes_length_filter = 100 * least(*sizes) >= percent * greatest(*sizes)
    return (
        passes_length_filter
        & (sizes[1] <= col(one)["reach"])
        & (sizes[0] <= col(other)["reach"])
    )


def _distinct_pairs(candidates: DataFrame) -> DataFrame:
    set_cols = ("own.set", "other.set")
    return candidates.select(
        least(*set_cols).alias("a"), greatest(*set_cols).alias("b")
    ).distinct()


def _cross_group_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Return the candidate pairs that share a token, pass the filters and have different labels.

    At least one set of each pair is outside the token's largest group. The filters depend only on ``size`` and
    ``reach``, so they are applied to whole buckets of postings, and a set is never joined to sets it cannot match.
    """
    largest = F.max(struct("count", "label"))["label"].alias("largest")
    token_stats = (
        postings.groupBy("token", "label")
        .count()
        .groupBy("token")
        .agg(largest, count("*").alias("groups"))
    )
    multi_group_postings = materialize(
        postings.join(materialize(token_stats.filter(col("groups") > 1)), "token")
    )
    posting = struct("reach", "size", "set", "label")
    bucket = struct("reach", "size").alias("cell")
    candidates = (
        multi_group_postings.filter(col("label") != col("largest"))
        .select("token", posting.alias("own"))
        .join(multi_group_postings.select("token", bucket).distinct(), "token")
        .filter(_passes_filters("own", "cell", percent))
        .join(
            multi_group_postings.select("token", bucket, posting.alias("other")),
            ["token", "cell"],
        )
    )
    return _distinct_pairs(candidates.filter(col("own.label") != col("other.label")))


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the candidate pairs that meet the threshold, with their ``jaccard`` similarity."""
    for side in ("a", "b"):
        pairs = pairs.join(
            sets.select("set", "size", "shared").toDF(
                side, f"{side}_size", f"{side}_shared"
            ),
            side,
        )

    @arrow_udf("long")
    def overlap_udf(left: pa.Array, right: pa.Array, needed: pa.Array) -> pa.Array:
        tokens = ((row.values.to_numpy() for row in column) for column in (left, right))
        return pa.array(map(overlap, *tokens, needed.to_pylist()), pa.int64())

    total_size = col("a_size").cast("long") + col("b_size")
    min_overlap = ceil(total_size * percent / (100 + percent))
    compared = pairs.withColumn(
        "common", overlap_udf.asNondeterministic()("a_shared", "b_shared", min_overlap)
    )
    common = col("common")
    return compared.filter(common >= min_overlap).select(
        "a", "b", (common / (total_size - common)).alias("jaccard")
    )


def overlap(one: np.ndarray, other: np.ndarray, needed: int) -> int:
    """Return the intersection size of two sorted arrays, or 0 if the suffix filter proves it is below ``needed``."""
    if (
        len(one) + len(other) - _hamming_lower_bound(one, other, SUFFIX_FILTER_DEPTH)
        < 2 * needed
    ):
        return 0
    merged = np.sort(np.concatenate([one, other]), kind="stable")
    return np.count_nonzero(merged[1:] == merged[:-1])


def _hamming_lower_bound(one: np.ndarray, other: np.ndarray, depth: int) -> int:
    """Compute the suffix filter's lower bound on the Hamming distance.

    Both arrays are split recursively at a pivot token. On each side, the distance is at least the length difference.
    """
    if not (depth and len(one) and len(other)):
        return abs(len(one) - len(other))
    middle = len(other) // 2
    split = int(one.searchsorted(other[middle]))
    found = int(split < len(one) and one[split] == other[middle])
    left_bound = _hamming_lower_bound(one[:split], other[:middle], depth - 1)
    return (
        left_bound
        + 1
        - found
        + _hamming_lower_bound(one[split + found :], other[middle + 1 :], depth - 1)
    )


def _components(edges: DataFrame) -> DataFrame:
    return materialize_with_cleanup(
        edges.sparkSession,
        lambda: connected_components(edges).select("node", "component"),
    )


def _apply_label_merges(
    rows: DataFrame, merges: list[DataFrame], column: str = "set"
) -> DataFrame:
    """Add a ``label`` column by applying the label mappings in order to each row's set id."""
    rows = rows.withColumn("label", col(column))
    for merge in merges:
        merged = rows.join(merge.withColumnRenamed("node", "label"), "label", "left")
        rows = merged.withColumn("label", coalesce("component", "label")).drop(
            "component"
        )
    return rows
