"""Identity resolution for customers who registered more than once."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

from starmill.concurrency import run_concurrently
from starmill.functions.conditions import all_not_null
from starmill.functions.text import empty_to_null, normalize_spelling, valid_email
from starmill.operators.dedup import keep_first
from starmill.operators.frames import union_by_name
from starmill.operators.joins import lookup
from starmill.operators.keys import add_surrogate_key
from starmill.operators.linkage import link_exact_matches, find_similar_spellings
from starmill.retail.people import identity_clusters, merge_duplicate_customers
from starmill.retail.sales import sale_rows
from starmill.retail.tables import read_table
from starmill.sources.curated import CuratedZone
from starmill.sources.scratch import materialize, materialize_with_cleanup
from starmill.sources.zones import resolve_zones

# Match weights: how strongly each signal alone indicates that two records belong to the same person.
SAME_EMAIL, SIMILAR_EMAIL = 0.9, 0.3
NAME_IN_SAME_CITY = 0.9
NAME_IN_UNKNOWN_CITY = 0.6
NAME_IN_OTHER_CITY = 0.4
# Maximum edit distance at which two strings count as similar.
MAX_EDITS = 2
MIN_MATCH_SCORE = 0.5
# An email's digits also act as a blocking key, so the search needs fewer characters than it does for a name.
EMAIL_VARIANT_WIDTH = 14


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that are transitively linked by a shared email, or by a shared name and city."""
    return identity_clusters(read_table(spark, data_dir, "raw_customers"))


def customer_merge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge duplicate customers into one dimension row each, remap their sales to its key, and count those sales.

    Atomically publishes three tables to the curated zone: ``merged_customers``, ``customer_key_map`` (every id mapped
    to its surviving key) and ``merged_sales`` (where unregistered customers have a null key).
    """
    dimension, key_map = merge_duplicate_customers(
        read_table(spark, data_dir, "raw_customers")
    )
    sales = lookup(
        read_table(spark, data_dir, "raw_sales"), key_map, ["customer_id"], "left"
    )
    zone = CuratedZone(spark, resolve_zones(spark, root).curated)
    zone.publish(
        {
            "merged_customers": dimension,
            "customer_key_map": key_map,
            "merged_sales": sales,
        },
        "parquet",
    )
    merged_customers, merged_sales = zone.read_together(
        ["merged_customers", "merged_sales"]
    ).values()
    sale_counts = merged_sales.groupBy("customer_sk").agg(sale_rows())
    return merged_customers.join(sale_counts, "customer_sk", "left").fillna(
        0, ["sale_rows"]
    )


def customer_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of likely duplicate customer ids, scored from 0.5 to 1, for review before a merge.

    Matching ignores case, accents, spacing and punctuation, and allows two edits each in name, city and email.
    Every pair that scores at least 0.5 is either returned or transitively linked by returned pairs. Records with the
    same email, or the same name and city, are paired with the first record in their group rather than with each
    other, so the output grows linearly rather than quadratically with the number of duplicates.
    """
    normalized = normalize_records(read_table(spark, data_dir, "raw_customers"))
    records = add_surrogate_key(normalized, "record", normalized.columns)
    ordered_pair = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    pairs = materialize_with_cleanup(
        spark,
        lambda: union_by_name(_generate_candidate_pairs(records))
        .select(ordered_pair)
        .distinct(),
    )
    for side in ("a", "b"):
        pairs = lookup(pairs, _with_side_suffix(records, side), [side])
    return select_best_matches(pairs)


def normalize_records(customers: DataFrame) -> DataFrame:
    """Return distinct customer records with ``name``, ``city`` and ``email`` normalized for matching."""
    return (
        customers.filter(all_not_null("customer_id"))
        .select(
            "customer_id",
            normalize_spelling(concat("first_name", "last_name")).alias("name"),
            normalize_spelling("city").alias("city"),
            lower(valid_email(trim("email"))).alias("email"),
        )
        .withColumns({name: empty_to_null(name) for name in ("name", "city")})
        .distinct()
    )


def select_best_matches(pairs: DataFrame) -> DataFrame:
    """Score normalized record pairs (suffixed ``_a`` and ``_b``) and keep the best qualifying match per id pair."""
    similarities = pairs.filter(col("customer_id_a") != col("customer_id_b")).select(
        "customer_id_a",
        "customer_id_b",
        _similarity("name").alias("name_similarity"),
        _similarity("city").alias("city_similarity"),
        (
            _similarity("email")
            * (_extract_digits("email_a") == _extract_digits("email_b")).cast("int")
        ).alias("email_similarity"),
    )
    matches = similarities.withColumn("match_score", _match_score()).filter(
        col("match_score") >= MIN_MATCH_SCORE
    )
    return keep_first(
        matches, ["customer_id_a", "customer_id_b"], [-col("match_score")]
    )


def _generate_candidate_pairs(records: DataFrame) -> Iterator[DataFrame]:
    """Yield candidate pairs for each rule that can reach ``MIN_MATCH_SCORE``.

    Every rule except the exact email match requires a similar name.
    """
    yield link_exact_matches(records, "record", ["email"])
    yield link_exact_matches(records.fillna("", ["city"]), "record", ["name", "city"])

    searches = {
        "name": lambda: find_similar_spellings(records, "name", MAX_EDITS),
        "city": lambda: find_similar_spellings(records, "city", MAX_EDITS),
        "email": lambda: find_similar_spellings(
            records, "email", MAX_EDITS, _extract_digits("email"), EMAIL_VARIANT_WIDTH
        ),
    }
    name_pairs, city_pairs, email_pairs = run_concurrently(
        records.sparkSession, searches
    ).values()

    def build_join_sides(*dedup_keys: str) -> tuple[DataFrame, DataFrame]:
        deduped = materialize(
            records.filter(all_not_null("name"))
            .groupBy(*dedup_keys)
            .agg(F.min("record").alias("record"))
        )
        return _with_side_suffix(deduped, "a"), _with_side_suffix(deduped, "b")

    left, right = build_join_sides("name", "city")
    yield left.join(name_pairs, "name_a").join(city_pairs, "city_a").join(
        right, ["name_b", "city_b"]
    ).select("a", "b")
    yield left.filter(~all_not_null("city_a")).join(name_pairs, "name_a").join(
        right, "name_b"
    ).select("a", "b")

    left, right = build_join_sides("name", "city", "email")
    fuzzy_email_matches = left.join(
        email_pairs.filter("email_a != email_b"), "email_a"
    ).join(right, "email_b")
    yield fuzzy_email_matches.join(
        name_pairs, ["name_a", "name_b"], "left_semi"
    ).select("a", "b")


def _with_side_suffix(records: DataFrame, side: str) -> DataFrame:
    return records.toDF(
        *(side if name == "record" else f"{name}_{side}" for name in records.columns)
    )


def _extract_digits(email_column: str) -> Column:
    """Extract an email's digits. They distinguish people with the same name, so a mismatch is not treated as a typo."""
    return regexp_replace(email_column, "[^0-9]+", "")


def _similarity(column: str) -> Column:
    """Return normalized Levenshtein similarity: 0 beyond ``MAX_EDITS`` edits, and null if either side is null."""
    left = col(f"{column}_a")
    right = col(f"{column}_b")
    distance = levenshtein(left, right, MAX_EDITS)
    return when(distance < 0, 0.0).otherwise(
        1 - distance / greatest(length(left), length(right))
    )


def _match_score() -> Column:
    """Return the probability that the name or the email signal is a true match, assuming independence (noisy-OR)."""
    city_sim = col("city_similarity")
    email_sim = col("email_similarity")
    known_city_weight = when(city_sim > 0, NAME_IN_SAME_CITY * city_sim).when(
        city_sim == 0, NAME_IN_OTHER_CITY
    )
    name_weight = coalesce(known_city_weight, lit(NAME_IN_UNKNOWN_CITY))
    name_score = name_weight * coalesce("name_similarity", lit(0.0))
    email_score = (
        when(email_sim == 1, SAME_EMAIL)
        .when(email_sim > 0, SIMILAR_EMAIL)
        .otherwise(0.0)
    )
    return 1 - (1 - name_score) * (1 - email_score)
