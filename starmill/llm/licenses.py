"""Detect file licenses by TF-IDF cosine similarity to templates and by directory inheritance, without UDFs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    inline,
    length,
    lit,
    log,
    max_by,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starmill.llm.documents import digest, let, join_document_results
from starmill.llm.license_templates import TEMPLATES
from starmill.operators.joins import lookup
from starmill.sources.scratch import materialize, materialize_with_cleanup

UNRECOGNISED = "NOASSERTION"
# "All rights reserved" often precedes an open license, so it only applies when nothing else matches.
PROPRIETARY = "LicenseRef-Proprietary"

LICENSE_FILE = r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying|copyright)(?:[-_][\w.-]*|\.(?:md|txt|rst|lesser))?$"
# Any passage containing one of these keywords is treated as a license header, wherever it appears in the file.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "permission",
    "redistribut",
    "public domain",
)
BLANK_LINE = r"\n[\t\r #*/;-]*\n"
TERM = r"\p{L}+|[0-9]+(?:\.[0-9]+)?"


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_similarity: float = 0.5
) -> DataFrame:
    """Add each file's ``license``, its ``similarity``, and the ``license_path`` of the file that declares it.

    A file's own declaration takes precedence. Otherwise it inherits from the nearest ancestor directory containing a
    license file, such as ``LICENSE`` or ``COPYING``. A license file that matches no template yields ``NOASSERTION``
    with similarity 0, and overrides licenses higher in the tree. Files with no declared or inherited license get
    nulls. If a file or directory has several matches, the most similar wins, with ties broken by license and path.
    A file with a null text can only inherit, and one with a null path cannot. Duplicate rows get identical results.

    Args:
        files: Files with a ``/``-separated ``path`` and a ``text`` column. ``doc_id`` is not required.
        templates: ``license`` and ``text`` columns, with any number of texts per license. Defaults to ``TEMPLATES``.
        min_similarity: Minimum cosine similarity for a passage to match a template.
    """
    spark = files.sparkSession
    if templates is None:
        structs = (
            struct(lit(name).alias("license"), lit(text).alias("text"))
            for name, text in TEMPLATES
        )
        templates = spark.range(1).select(inline(array(*structs)))
    key = struct("path", xxhash64("text").alias("content"))
    keyed = files.select(
        key.alias("file"),
        "text",
        col("path").rlike(LICENSE_FILE).alias("is_license_file"),
    )

    def resolve_licenses() -> DataFrame:
        declared = materialize(
            _match_declared_licenses(keyed, templates, min_similarity)
        )
        listing = materialize(
            keyed.drop("text").distinct().join(declared, "file", "left")
        )
        listing = listing.withColumn(
            "folder", regexp_extract("file.path", r"(?s)^.*/", 0)
        )
        resolved = listing.join(
            materialize(_inherited_licenses(listing)), "folder", "left"
        )
        license_match = coalesce(
            "stated", when(col("is_license_file"), _unrecognised_match()), "inherited"
        )
        return resolved.select("file", license_match.alias("found")).filter(
            col("found").isNotNull()
        )

    def build_result(license_match: Column) -> Column:
        return struct(
            license_match["license"].alias("license"),
            (1 - license_match["distance"]).cast("double").alias("similarity"),
            license_match["path"].alias("license_path"),
        )

    return join_document_results(
        files, materialize_with_cleanup(spark, resolve_licenses), build_result, key
    )


def _match_struct(similarity: Column, license_: Column) -> Column:
    """Build a struct that sorts the best match first. Rounding keeps ties independent of summation order."""
    distance = (1 - similarity).cast("decimal(7, 6)")
    return struct(
        distance.alias("distance"), license_.alias("license"), col("file.path")
    )


def _unrecognised_match() -> Column:
    return _match_struct(lit(0.0), lit(UNRECOGNISED))


def _match_declared_licenses(
    files: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return each file's best template match. Passages are deduplicated, so a shared header is scored only once."""
    passages = materialize(_extract_passages(files).withColumn("item", digest("text")))
    similarities = _similarities(passages.select("item", "text").distinct(), templates)
    matched = passages.join(
        materialize(similarities.filter(col("cosine") >= min_similarity)), "item"
    )
    sort_key = struct(
        col("license") == PROPRIETARY,
        _match_struct(col("cosine"), col("license")).alias("match"),
    )
    return matched.groupBy("file").agg(F.min(sort_key)["match"].alias("stated"))


def _extract_passages(files: DataFrame) -> DataFrame:
    """Extract candidate license passages from each file.

    Candidates are the lines and paragraphs containing a license keyword, those paragraphs concatenated, and the full
    text of a license file.
    """

    def has_keyword(text: Column) -> Column:
        return let(
            F.lower(text),
            lambda lower: exists(
                lit(list(LICENSE_KEYWORDS)), lambda keyword: lower.contains(keyword)
            ),
        )

    lines, paragraphs = (
        F.filter(split("text", separator), has_keyword)
        for separator in ("\n", BLANK_LINE)
    )
    headers = let(
        paragraphs, lambda matched: array_append(matched, array_join(matched, "\n"))
    )
    passages = concat(lines, headers, array(when(col("is_license_file"), col("text"))))
    candidate_files = files.filter(col("is_license_file") | has_keyword(col("text")))
    return candidate_files.select(
        "file", explode(array_distinct(array_compact(passages))).alias("text")
    )


def _term_frequencies(texts: DataFrame) -> DataFrame:
    """Compute the sublinear term frequency of each unigram and bigram per ``item``."""

    def with_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        bigrams = zip_with(
            words, next_words, lambda first, second: concat(first, lit(" "), second)
        )
        return concat(words, array_compact(bigrams))

    terms = texts.select(
        "item",
        explode(let(regexp_extract_all(F.lower("text"), lit(TERM), 0), with_bigrams)),
    )
    return terms.groupBy("item", xxhash64("col").alias("term")).agg(
        (1 + log(count("*"))).alias("frequency")
    )


def _similarities(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """Compute the ``cosine`` similarity of every passage and template that share a term.

    IDF is based on how many licenses use a term, so a result never depends on the other files. Out-of-vocabulary
    terms, such as names and years, get the minimum IDF, the same as terms used by every license.
    """
    templates = templates.select("license", "text").dropna().distinct()
    templates = templates.withColumn("item", struct("license", xxhash64("text")))
    num_licenses = templates.select("license").distinct().count()
    by_term = Window.partitionBy("term")
    by_template = Window.partitionBy("item")
    idf = 1 + log(num_licenses / size(collect_set("item.license").over(by_term)))
    weight = col("frequency") * coalesce("rarity", lit(1.0))
    normalized_weight = weight / sqrt(F.sum(weight**2).over(by_template))
    posting = struct(col("item").alias("template"), normalized_weight.alias("unit"))
    inverted_index = (
        _term_frequencies(templates)
        .withColumn("rarity", idf)
        .select("term", "rarity", posting.alias("posting"))
        .groupBy("term", "rarity")
        .agg(collect_list("posting").alias("postings"))
    )

    weighted = lookup(
        materialize(_term_frequencies(passages)),
        materialize(inverted_index),
        ["term"],
        "left",
    )
    norms = weighted.groupBy("item").agg(sqrt(F.sum(weight**2)).alias("norm"))
    products = weighted.select("item", weight.alias("weight"), inline("postings"))
    dot_products = products.groupBy("item", "template").agg(
        F.sum(col("weight") * col("unit")).alias("dot")
    )
    cosine = (col("dot") / col("norm")).alias("cosine")
    return dot_products.join(norms.hint("merge"), "item").select(
        "item", "template.license", cosine
    )


def _inherited_licenses(listing: DataFrame) -> DataFrame:
    """Resolve each directory's license from its nearest ancestor with a license file, including itself.

    The join runs on distinct directories rather than on individual files.
    """
    dir_licenses = listing.filter("is_license_file").groupBy(
        col("folder").alias("ancestor")
    )
    dir_licenses = materialize(
        dir_licenses.agg(
            F.min(coalesce("stated", _unrecognised_match())).alias("governing")
        )
    )

    def path_prefixes(parts: Column) -> Column:
        return transform(
            parts,
            lambda _, depth: array_join(
                array_append(F.slice(parts, 1, depth), ""), "/"
            ),
        )

    ancestors = explode(let(split("folder", "/"), path_prefixes)).alias("ancestor")
    candidates = (
        listing.select("folder")
        .distinct()
        .select("folder", ancestors)
        .join(dir_licenses, "ancestor")
    )
    return candidates.groupBy("folder").agg(
        max_by("governing", length("ancestor")).alias("inherited")
    )
