"""Test the generic operators against brute-force implementations and on skewed data."""

from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    floor,
    lag,
    lead,
    levenshtein,
    lit,
    spark_partition_id,
    struct,
    when,
)

from starmill.operators import joins, linkage
from starmill.operators.baskets import Baskets, mine_itemsets
from starmill.operators.dedup import keep_first, keep_latest
from starmill.operators.graph import connected_components
from starmill.operators.history import aggregate_as_of, diff_snapshots
from starmill.operators.joins import (
    lookup,
    lookup_each,
    flag_matching_keys,
    store_for_lookup,
)
from starmill.operators.keys import add_surrogate_key
from starmill.operators.linkage import link_exact_matches, find_similar_spellings
from starmill.operators.ranking import sample_per_group, top_n_per_group
from starmill.operators.sessions import merge_sessions
from starmill.operators.windows import SlicedWindow
from tests.comparison import assert_same_rows, get_physical_plan, rows
from tests.made_up import NOON


def get_max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(strained_spark):
    """Return 30,000 rows where 90% have key 0 and some have a null key."""
    row_id = col("id")
    key = when(row_id % 10 > 0, 0).when(row_id % 70 > 0, row_id)
    return strained_spark.range(30_000, numPartitions=12).select(key.alias("key"), "id")


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_are_consecutive_in_code_point_order_with_nulls_last(
    strained_frame, partitions
):
    codes = ["", "A", "B", "B", "a", "é", "\uffee", "😀", None]
    shuffled = Random(partitions).sample(codes, len(codes))
    df = strained_frame("code string", [(code,) for code in shuffled]).repartition(
        partitions
    )
    assert rows(add_surrogate_key(df, "key", ["code"], start=11)) == list(
        enumerate(codes, 11)
    )


def test_duplicate_rows_get_unique_keys_across_partitions(skewed):
    keyed_df = add_surrogate_key(skewed.select("key"), "number", ["key"])
    assert keyed_df.agg(
        F.min("number"), F.max("number"), count_distinct("number")
    ).first() == (1, 30_000, 30_000)
    assert get_max_partition_share(keyed_df) < 0.5


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_lookup_matches_plain_join(skewed, strained_frame, how, null_safe):
    labels = [(0, "hot"), (0, "again"), (10, "cold"), (None, "null"), (1, "idle")]
    lookup_df = strained_frame("key long, label string", labels)
    renamed_df = lookup_df.withColumnRenamed("key", "other")
    join_condition = (
        col("key").eqNullSafe(col("other")) if null_safe else col("key") == col("other")
    )
    expected_df = skewed.join(renamed_df, join_condition, how).drop("other")
    salted_df = lookup(skewed, lookup_df, ["key"], how, null_safe=null_safe)
    assert salted_df.columns == expected_df.columns
    assert_same_rows(
        *(
            df.groupBy(*df.drop("id").columns).sum("id")
            for df in (salted_df, expected_df)
        )
    )


def test_lookup_spreads_hot_key_across_partitions(skewed):
    joined_df = lookup(
        skewed, skewed.groupBy("key").agg(F.max("id").alias("last")), ["key"]
    )
    assert get_max_partition_share(joined_df) < 0.7
    assert "Broadcast" not in get_physical_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_bucketed_lookup_matches_plain_join_and_spreads_hot_key(
    skewed, strained_frame, how
):
    lookup_df = strained_frame(
        "key long, label string",
        [(0, "hot"), (0, "again"), (10, "cold"), (None, "null")],
    )
    joined_df = lookup_each(skewed, {"key": lookup_df}, how, in_buckets=True)
    assert_same_rows(
        *(
            df.groupBy("key", "label").sum("id")
            for df in (joined_df, skewed.join(lookup_df, "key", how))
        )
    )
    assert get_max_partition_share(joined_df) < 0.7


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_on_stored_rows_matches_plain_join_and_spreads_hot_key(
    skewed, strained_frame, how
):
    lookup_df = strained_frame(
        "key long, label string",
        [(0, "hot"), (0, "again"), (10, "cold"), (None, "null")],
    )
    stored_df = store_for_lookup(lookup_df, "key", skewed_like=skewed)(skewed)
    joined_df = lookup_each(stored_df, {"key": lookup_df}, how)
    expected_df = skewed.join(lookup_df, "key", how)
    assert joined_df.columns == expected_df.columns
    assert_same_rows(
        *(df.groupBy("key", "label").sum("id") for df in (joined_df, expected_df))
    )
    assert get_max_partition_share(joined_df) < 0.7


@pytest.mark.parametrize("words", [1, 1000])
def test_flag_matching_keys_is_exact_even_with_saturated_filter(
    strained_frame, monkeypatch, words
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", words)
    input_keys = [None, *range(600)] * 2
    lookup_keys = [None, *range(0, 900, 3)]
    df, keys_df = (
        strained_frame("key int", [(key,) for key in keys])
        for keys in (input_keys, lookup_keys)
    )
    assert_same_rows(
        flag_matching_keys(df, keys_df, "listed"),
        [(key, key in lookup_keys) for key in input_keys],
    )


def test_lookup_broadcasts_small_table_without_shuffle(spark, frame):
    plan = get_physical_plan(
        lookup(spark.range(10**9), frame("id long, label string", [(1, "one")]), ["id"])
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_salted_lookup_rejects_mismatched_join_key_types(skewed, strained_frame):
    with pytest.raises(TypeError):
        lookup(skewed, strained_frame("key int", [(0,)]), ["key"])


def test_deduplication_keeps_whole_rows(frame):
    versions = [
        (1, None, "a"),
        (1, 2, None),
        (1, 3, "c"),
        (None, 5, "x"),
        (None, 4, "y"),
    ]
    df = frame("key int, a int, b string", versions)
    assert rows(keep_first(df, ["key"], summaries=[F.count("*").alias("n")])) == [
        (1, 2, None, 3),
        (None, 4, "y", 2),
    ]
    assert rows(keep_latest(df, ["key"], ["a"])) == [(1, 3, "c"), (None, 5, "x")]


def test_sliced_window_matches_plain_window(frame):
    rng = Random(0)
    steps = [None, *rng.sample(range(-200, 200), 120)]
    data = [
        (rng.choice([None, 1, 2]), step, rng.choice([None, None, step]))
        for step in steps
    ]
    df = frame("g int, step int, v int", data)
    amount = coalesce("v", lit(0))
    sliced = SlicedWindow(["g"], order_by=["step"], slice_by=floor(col("step") / 25))
    window = Window.partitionBy("g").orderBy("step")
    assert_same_rows(
        sliced.with_previous(df, "x", "v"),
        df.select("*", lag(struct("v")).over(window)),
    )
    assert_same_rows(
        sliced.with_next(df, "x", "v"), df.select("*", lead(struct("v")).over(window))
    )
    assert_same_rows(
        sliced.with_sums(df, {"v": amount}),
        df.select(
            "*", F.sum(amount).over(window), F.sum(amount).over(Window.partitionBy("g"))
        ),
    )


def test_aggregate_as_of_uses_version_valid_at_event_time(frame):
    one_second = timedelta(seconds=1)
    nine_days_later = NOON + timedelta(days=9)
    versions_df = frame(
        "key string, valid_from timestamp_ntz, tier string",
        [
            ("a", None, "first"),
            ("a", NOON, "second"),
            ("a", nine_days_later, None),
            ("b", nine_days_later, "late"),
            (None, None, "nobody"),
        ],
    )
    expected = [
        ("a", NOON - timedelta(days=1), "first"),
        ("a", NOON - one_second, "first"),
        ("a", NOON, "second"),
        ("a", NOON + timedelta(hours=12), "second"),
        ("a", NOON + timedelta(hours=13), "second"),
        ("a", nine_days_later - one_second, "second"),
        ("a", nine_days_later + timedelta(days=1), None),
        ("b", NOON, None),
        (None, NOON, None),
    ]
    events_df = frame("key string, at timestamp_ntz", [event[:2] for event in expected])
    counts = Counter()
    aggregated_df = aggregate_as_of(
        events_df, versions_df, "key", "at", [F.count("*").alias("n")]
    )
    for key, event_time, event_count, tier in aggregated_df.collect():
        counts[key, event_time.date(), tier] += event_count
    assert counts == Counter(
        (key, event_time.date(), tier) for key, event_time, tier in expected
    )


def test_snapshot_diff_includes_removed_keys(frame):
    old_df = frame("key int, city string", [(1, "A"), (2, "B"), (3, None)])
    new_df = frame("key int, city string", [(1, None), (4, "D")])
    assert rows(diff_snapshots(old_df, new_df, "key")) == [
        (1, "city", "changed", "A", None),
        (2, "city", "removed", "B", None),
        (4, "city", "added", None, "D"),
    ]


def test_sessions_merge_at_gap_boundary_and_when_nested(frame):
    def make_sessions(*intervals):
        return [
            ("g", NOON + timedelta(seconds=start), NOON + timedelta(seconds=end), n)
            for start, end, n in intervals
        ]

    schema = "g string, start timestamp_ntz, end timestamp_ntz, n long"
    df = frame(
        schema,
        make_sessions((0, 500, 1), (100, 100, 1), (560, 560, 1), (620.5, 621, 1)),
    )
    assert rows(merge_sessions(df, ["g"], "start", "end", ["n"], 60)) == make_sessions(
        (0, 560, 3), (620.5, 621, 1)
    )


def test_connected_components_handles_long_chains_and_hubs(frame):
    chain = Random(0).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *((150, leaf) for leaf in range(100, 140)),
        (201, 200),
        (200, 201),
        (300, 300),
    ]
    components = [chain, [150, *range(100, 140)], [200, 201], [300]]
    expected = [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]
    assert_same_rows(connected_components(frame("a int, b int", edges)), expected)


@pytest.fixture
def baskets() -> list[list[str]]:
    rng = Random(0)
    return [
        rng.choices("aaabbcdefghijklmnopq", k=rng.choice([1, 2, 3, 9]))
        for _ in range(60)
    ] + [["rare"]]


@pytest.fixture
def basket_lines(frame, baskets):
    return frame(
        "basket int, item string",
        [
            (basket_id, item)
            for basket_id, items in enumerate(baskets)
            for item in items
        ],
    )


def count_subsets(baskets, sizes, min_count) -> dict[tuple, int]:
    counts = Counter(
        subset
        for items in baskets
        for size in sizes
        for subset in combinations(sorted(set(items)), size)
    )
    return {subset: count for subset, count in counts.items() if count >= min_count}


@pytest.mark.parametrize("block_size", [4, 100])
def test_pair_counts_are_independent_of_block_size(baskets, basket_lines, block_size):
    basket_stats = Baskets(
        basket_lines, ["basket"], "item", min_baskets=2, block_size=block_size
    )
    assert basket_stats.count() == len(baskets)
    assert_same_rows(
        basket_stats.item_counts(),
        [(*item, n) for item, n in count_subsets(baskets, [1], 2).items()],
    )
    assert_same_rows(
        basket_stats.pair_counts(),
        [(*pair, n) for pair, n in count_subsets(baskets, [2], 2).items()],
    )


def test_itemsets_must_meet_min_baskets_and_min_support(baskets, basket_lines):
    itemsets_df = mine_itemsets(
        basket_lines, ["basket"], "item", min_baskets=2, min_support=Fraction(3, 61)
    )
    assert {
        tuple(items): count for items, count, _ in itemsets_df.collect()
    } == count_subsets(baskets, range(1, 10), 3)


def test_exact_matches_link_to_lowest_id(frame):
    records_df = frame(
        "id int, v string",
        [(3, "x"), (1, "x"), (2, "x"), (4, "y"), (5, None), (6, None)],
    )
    assert rows(link_exact_matches(records_df, "id", ["v"])) == [(1, 2), (1, 3)]


@pytest.mark.parametrize("typo", ["ariana", "marian", "marianna", "nariana", "mraiana"])
def test_similar_spellings_cover_each_typo_type(frame, typo):
    records_df = frame(
        "id int, name string",
        [(1, "mariana"), (2, typo), (3, "marcelo"), (4, "mariana")],
    )
    assert rows(
        find_similar_spellings(records_df, "name", 2).filter("name_a < name_b")
    ) == [tuple(sorted(["mariana", typo]))]


@pytest.mark.parametrize(("max_edits", "width"), [(1, 24), (2, 24), (2, 4)])
def test_similar_spellings_match_brute_force(frame, max_edits, width):
    rng = Random(0)
    names = sorted(
        {"".join(rng.choices("abé😀", k=rng.randint(0, 7))) for _ in range(150)}
    )
    all_pairs_df = frame("a string, b string", [(a, b) for a in names for b in names])
    matches_df = find_similar_spellings(
        frame("name string", [(name,) for name in [*names, None]]),
        "name",
        max_edits,
        width=width,
    )
    assert rows(matches_df) == rows(
        all_pairs_df.filter(levenshtein("a", "b") <= max_edits)
    )


@pytest.mark.parametrize(
    ("max_edits", "crowd"), [(2, 1), (2, 6), (2, 10**6), (3, 10**6)]
)
def test_similar_spellings_are_complete_for_any_block_size_threshold(
    frame, monkeypatch, max_edits, crowd
):
    # These names and their typos are synthetic.
    rng = Random(crowd)

    def add_typos(text: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "x", "é"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    base_names = ["", "ab", "marian", "marianateller", "marianatellerdeoakesbrookwick"]
    names_df = frame(
        "name string",
        [
            (name,)
            for name in sorted({add_typos(base_name) for base_name in base_names * 80})
        ],
    )
    monkeypatch.setattr(linkage, "CROWD", crowd)
    expected_df = (
        names_df.toDF("a")
        .crossJoin(names_df.toDF("b"))
        .filter(levenshtein("a", "b") <= max_edits)
    )
    assert rows(find_similar_spellings(names_df, "name", max_edits)) == rows(
        expected_df
    )


def test_dissimilar_spellings_shuffle_few_blocking_keys(frame, shuffles):
    names = [
        ("".join(Random(seed).choices("abcdefghijklmnop", k=24)),)
        for seed in range(200)
    ]
    assert find_similar_spellings(
        frame("name string", names), "name", 2
    ).count() == len(names)
    assert 0 < shuffles.rows < 60 * len(names)


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    assert "Partial" in get_physical_plan(
        top_n_per_group(skewed, ["key"], ["id"], 5, "place")
    )


def test_sample_depends_only_on_seed(skewed):
    def draw_sample(df, seed):
        return rows(sample_per_group(df.filter("key = 0"), "key", "id", 20, seed))

    assert (
        draw_sample(skewed, 1)
        == draw_sample(skewed.union(skewed).repartition(5), 1)
        != draw_sample(skewed, 2)
    )
