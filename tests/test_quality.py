"""Tests for passing and failing data quality checks, the quality gate and table constraints."""

from math import nan

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id

from starmill.plans.audit.source_checks import admit_delivery
from starmill.quality import checks
from starmill.quality.constraints import (
    ColumnSpec,
    TableSpec,
    count_violations,
    split_by_constraints,
)
from starmill.quality.gate import QualityError, enforce
from starmill.quality.profile import profile_columns
from tests import made_up
from tests.comparison import get_physical_plan, rows


def test_not_null_counts_violations_per_column(frame):
    df = frame("a string, b double, c int", [(None, nan, 1), ("", None, 2)])
    assert rows(checks.not_null(df, ["c", "b", "a"], ["c"])) == [
        ("not_null:c", True, 0, None),
        ("not_null:c, b, a", False, 3, "b=2, a=1"),
    ]


def test_unique_counts_duplicates_treating_nulls_as_equal(frame):
    result = checks.unique(
        frame("k int", [(None,), (None,), (1,), (1,), (1,), (2,)]), ["k"]
    ).first()
    assert (
        result.check_name,
        result.passed,
        result.violations,
        result.repeated_keys,
    ) == ("unique:k", False, 3, 2)


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [None],
        [*range(-130, 130)],
        [
            None,
            None,
            None,
            0,
            0,
            -1,
            -1,
            63,
            63,
            64,
            -64,
            2**63 - 1,
            -(2**63),
            -(2**63),
        ],
    ],
)
def test_unique_by_bitmap_counts_duplicates(frame, keys):
    result = checks.unique_by_bitmap(
        frame("k long", [(key,) for key in keys]), "k"
    ).first()
    duplicates = len(keys) - len(set(keys))
    assert (result.check_name, result.passed, result.violations) == (
        "unique:k",
        duplicates == 0,
        duplicates,
    )


def test_foreign_key_samples_five_smallest_orphan_keys_in_numeric_order(frame):
    fact_df = frame(
        "k int", [(key,) for key in (None, None, 1, 100, 30, 9, 9, 20, 10, 200, 300)]
    )
    result = checks.foreign_key(
        fact_df, "k", frame("id int", [(1,), (1,), (None,)]), "id"
    ).first()
    assert (result.check_name, result.violations, result.orphan_rows) == (
        "fk:k->id",
        8,
        10,
    )
    assert result.sample_keys == "9, 10, 20, 30, 100"


def test_grouped_foreign_key_check_includes_passing_groups(frame):
    fact_df = frame("day int, k int", [(1, 1), (2, 1), (2, 7), (None, 1)])
    result = checks.foreign_key(fact_df, "k", frame("k int", [(1,)]), by=["day"])
    assert rows(result.select("day", "passed", "sample_keys")) == [
        (1, True, None),
        (2, False, "7"),
        (None, True, None),
    ]


def test_foreign_keys_preserves_key_types_and_passes_on_empty_table(frame):
    fact_df = frame("n int, code string", [(10, "10"), (9, "9"), (1, "1")])
    parents = {
        "n": (frame("id long", [(1,)]), "id"),
        "code": (frame("code string", [("1",), (None,)]), "code"),
    }
    assert rows(
        checks.foreign_keys(fact_df, parents).select("check_name", "sample_keys")
    ) == [
        ("fk:code->code", "10, 9"),
        ("fk:n->id", "9, 10"),
    ]
    assert rows(checks.foreign_keys(fact_df.limit(0), parents).select("passed")) == [
        (True,),
        (True,),
    ]


def test_find_missing_keys_aggregates_before_join(spark):
    plan = get_physical_plan(
        checks.find_missing_keys(
            spark.range(10**9), "id", spark.range(3), "id", [count("*")]
        )
    )
    assert plan.index("Join") < plan.index("partial_count")


def test_row_rules_counts_null_condition_as_violation(frame):
    result = checks.row_rules(
        frame("n int", [(1,), (-1,), (None,)]), {"positive": col("n") > 0}
    ).first()
    assert (result.check_name, result.violations, result.checked_rows) == (
        "positive",
        2,
        3,
    )


def test_row_count_compares_against_number_or_dataframe(spark):
    assert checks.row_count(spark.range(3), 3).first().passed
    assert (
        checks.row_count(spark.range(3), spark.range(5)).first().details
        == "3 rows instead of 5"
    )


def test_column_set_ignores_order_and_reports_schema_drift(frame):
    df = frame("a int, b int", [])
    assert checks.column_set(df, ["b", "a"]).first().passed
    assert checks.column_set(df, ["a", "c"]).first().details == "missing c and extra b"


def test_enforce_reports_all_failures_in_order(frame):
    df = frame("k int", [(None,), (1,), (1,)])
    custom_check = frame(
        "check_name string, passed boolean, violations long, details string",
        [("own", None, None, None)],
    )
    with pytest.raises(QualityError) as exc_info:
        enforce(
            [
                checks.unique(df, ["k"]),
                checks.row_count(df, 3),
                checks.not_null(df, ["k"]),
                custom_check,
            ]
        )
    assert (
        str(exc_info.value)
        == "unique:k: 1 surplus rows on 1 repeated keys; not_null:k: k=1; own"
    )
    assert exc_info.value.failed_checks == ["unique:k", "not_null:k", "own"]


def test_enforce_does_not_raise_when_checks_pass(spark):
    enforce([])
    enforce([checks.unique(spark.range(3), ["id"])])


def test_admit_delivery_rejects_invalid_sales(spark):
    valid = made_up.make_sources(spark)
    invalid = made_up.make_sources(
        spark, sales=[made_up.make_sale(at=None, store="L9")]
    )
    admit_delivery(valid.sales, valid.stores)
    with pytest.raises(
        QualityError, match="^not_null:order_datetime: 1; fk:store_id->store_id: 1$"
    ):
        admit_delivery(invalid.sales, invalid.stores)


SPEC = TableSpec(
    "things",
    primary_key="id",
    columns=(
        ColumnSpec("id", "int"),
        ColumnSpec("code", "string", required=True, max_length=2),
        ColumnSpec("size", "tinyint", limits=(0, 9)),
        ColumnSpec("flag", "boolean", required=True, default="false"),
    ),
)
SAMPLE_ROWS = [(1, "😀😀", None), (2, "ab ", 10), (2, None, 9), (None, "", 0)]


def test_violations_are_counted_per_constraint(frame):
    df = frame("id int, code string, size int", SAMPLE_ROWS).withColumn(
        "flag", lit(True)
    )
    assert rows(count_violations(df, SPEC)) == [
        ("code", "max_length", 1),
        ("code", "not_null", 1),
        ("flag", "not_null", 0),
        ("id", "primary_key", 2),
        ("size", "range", 1),
    ]


def test_split_by_constraints_rejects_invalid_rows_and_applies_defaults(frame):
    accepted_df, rejected_df = split_by_constraints(
        frame("id int, code string, size int", SAMPLE_ROWS), SPEC
    )
    assert rows(accepted_df) == [(1, "😀😀", None, False), (None, "", 0, False)]
    assert rows(rejected_df.select("reasons")) == [
        ("max_length:code,range:size",),
        ("not_null:code",),
    ]


def test_profile_columns_splits_large_file_across_tasks_and_preserves_session_config(
    spark, tmp_path
):
    session = spark.newSession()
    path = str(tmp_path / "notes.parquet")
    row_count = 40_000
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    original_split_size = session.conf.get("spark.sql.files.maxPartitionBytes")
    notes = pa.table({"note": [f"{i:01000d}" for i in range(row_count)]})
    pq.write_table(notes, path, row_group_size=1000, compression="none")
    profile_df = profile_columns(
        session.read.parquet(path).withColumn("task", spark_partition_id())
    )
    note_stats, task_stats = profile_df.orderBy("column_name").collect()
    assert (
        note_stats.distinct_count == row_count and task_stats.top_count < row_count / 2
    )
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == original_split_size
