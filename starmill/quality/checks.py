"""Quality checks. Each is a lazy aggregation that yields one result row, or one per group given in ``by``.

A result holds ``check_name``, ``passed``, ``violations`` and ``details``, which is null on a pass, followed by
figures of its own. Any DataFrame with the first four columns can be put before the gate.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    format_string,
    isnan,
    lit,
    pmod,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from starmill.functions.conditions import holds
from starmill.operators.frames import alias_columns, explode_records, union_by_name
from starmill.operators.joins import unmatched_groups
from starmill.operators.ranking import top_n_per_group

RESULT_COLUMNS = ("check_name", "passed", "violations", "details")
SAMPLE_SIZE = 5
# So many low bits of a key are its position in a 64-bit word.
_POSITION_BITS = 6

Limits = tuple[int | Decimal, int | Decimal]


def null_counts(
    table: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight: Column | int = 1,
) -> DataFrame:
    """The number of missing values in each column, in one scan. NaN is missing too; a row counts ``weight`` times."""
    missing = {name: F.sum(when(_is_missing(table, name), weight)) for name in columns}
    return table.groupBy(*by).agg(*alias_columns(missing)).fillna(0, list(columns))


def not_null(
    table: DataFrame,
    *column_lists: Sequence[str],
    by: Sequence[str] = (),
    weight: Column | int = 1,
) -> DataFrame:
    """One check per list: none of its columns has a missing value. ``details`` counts them per column."""
    all_columns = list(
        dict.fromkeys(name for columns in column_lists for name in columns)
    )
    counts = null_counts(table, all_columns, by, weight)
    findings = explode_records(
        {
            "check_name": lit("not_null:" + ", ".join(columns)),
            "violations": sum(col(name) for name in columns),
            "details": concat_ws(
                ", ",
                *(
                    when(col(name) > 0, concat(lit(f"{name}="), name))
                    for name in columns
                ),
            ),
        }
        for columns in column_lists
    )
    return _to_check_results(counts.select(*by, findings), by)


def unique(
    table: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """No combination of the columns repeats. Rows beyond each key's first are violations; nulls equal each other."""
    copies = col("_copies")
    per_key = table.groupBy(*by, *columns).agg(count("*").alias("_copies"))
    counts = per_key.groupBy(*by).agg(
        coalesce(F.sum(copies - 1), lit(0)).alias("violations"),
        count_if(copies > 1).alias("repeated_keys"),
    )
    details = format_string(
        "%d surplus rows on %d repeated keys", "violations", "repeated_keys"
    )
    return _to_check_results(
        counts.withColumns(
            {"check_name": lit("unique:" + ", ".join(columns)), "details": details}
        ),
        by,
    )


def unique_by_bitmap(table: DataFrame, column: str) -> DataFrame:
    """``unique`` for one integer column, without ``repeated_keys``.

    Neighbouring keys are packed into the bits of one word before the shuffle. The result is exact for any values,
    and surrogate keys that are stored in order shuffle one row for 64.
    """
    key = col(column).cast("long")
    bit = call_function(
        "shiftleft",
        lit(1).cast("long"),
        pmod(key, lit(1 << _POSITION_BITS)).cast("int"),
    )
    distinct_keys = coalesce(bit_count(bit_or(bit)), lit(1))
    words = table.groupBy(shiftright(key, _POSITION_BITS)).agg(
        (count("*") - distinct_keys).alias("_surplus")
    )
    counts = words.agg(coalesce(F.sum("_surplus"), lit(0)).alias("violations"))
    details = format_string("%d surplus rows", "violations")
    return _to_check_results(
        counts.withColumns({"check_name": lit(f"unique:{column}"), "details": details})
    )


def find_missing_keys(
    table: DataFrame,
    column: str,
    parent: DataFrame,
    parent_column: str,
    summaries: Sequence[Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """The distinct values of a column that are null or absent from the parent, with aggregates over their rows.

    Grouping comes before the join, so the join sees each key once however many rows carry it.
    """
    per_key = table.groupBy(*by, column).agg(*summaries)
    return unmatched_groups(
        per_key, parent.select(col(parent_column).alias(column)), column
    )


def foreign_key(
    table: DataFrame,
    column: str,
    parent: DataFrame,
    parent_column: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Every value of the column occurs in the parent. Distinct missing keys are violations, null as one.

    ``orphan_rows`` counts the rows that carry them and ``sample_keys`` lists the smallest few.
    """
    return foreign_keys(table, {column: (parent, parent_column or column)}, by)


def foreign_keys(
    table: DataFrame,
    parents: Mapping[str, tuple[DataFrame, str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """One ``foreign_key`` check for each column, given with its parent table and column, in one scan of the table."""
    names = {
        column: f"fk:{column}->{parent_column}"
        for column, (_, parent_column) in parents.items()
    }
    # Each check has a slot of its own for its key, which so keeps its type and its order.
    slots = {column: f"_key_{number}" for number, column in enumerate(parents)}

    def entry(column: str, key: str) -> dict[str, Column]:
        keys = {
            slot: lit(None).cast(table.schema[other].dataType)
            for other, slot in slots.items()
        }
        return {"check_name": lit(names[column]), **keys, slots[column]: col(key)}

    used = table.select(
        *by, explode_records(entry(column, column) for column in parents)
    )
    per_key = used.groupBy(used.columns).agg(count("*").alias("_rows"))
    known = union_by_name(
        parent.dropna(subset=[key]).select(*alias_columns(entry(column, key)))
        for column, (parent, key) in parents.items()
    )
    matching = [col(name).eqNullSafe(col(f"_known{name}")) for name in known.columns]
    judged = per_key.join(
        known.distinct().toDF(*(f"_known{name}" for name in known.columns)),
        matching,
        "left",
    ).select(
        *used.columns,
        when(col("_knowncheck_name").isNull(), col("_rows")).alias("_orphans"),
    )
    # Both branches read all of `judged`, so they share its shuffle and the table is scanned once.
    order = [
        col("_orphans").isNull(),
        *(col(slot).asc_nulls_last() for slot in slots.values()),
    ]
    text = coalesce(*(col(slot).cast("string") for slot in slots.values())).alias(
        "text"
    )
    is_sample = col("_orphans").isNotNull() & text.isNotNull()
    samples = top_n_per_group(
        judged, [*by, "check_name"], order, SAMPLE_SIZE, "place"
    ).select(*by, "check_name", when(is_sample, struct("place", text)).alias("_sample"))
    findings = [judged.select(*by, "check_name", "_orphans"), samples]
    if not by:
        every_check = explode(lit(list(names.values()))).alias("check_name")
        findings.append(
            table.sparkSession.range(1, numPartitions=1).select(every_check)
        )
    sample = sort_array(collect_list("_sample"))["text"]
    counts = (
        union_by_name(findings)
        .groupBy(*by, "check_name")
        .agg(
            count("_orphans").alias("violations"),
            coalesce(F.sum("_orphans"), lit(0)).alias("orphan_rows"),
            when(size(sample) > 0, array_join(sample, ", ")).alias("sample_keys"),
        )
    )
    details = concat_ws(
        ", such as ",
        format_string("%d unknown keys on %d rows", "violations", "orphan_rows"),
        "sample_keys",
    )
    return _to_check_results(counts.withColumn("details", details), by)


def row_rules(
    table: DataFrame, rules: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """One check per named condition, in one scan: it is true on all ``checked_rows``. Unknown is a violation."""
    broken = array(*(count_if(~holds(rule)) for rule in rules.values()))
    counts = table.groupBy(*by).agg(
        count("*").alias("checked_rows"), broken.alias("_broken")
    )
    findings = explode_records(
        {"check_name": lit(name), "violations": col("_broken")[position]}
        for position, name in enumerate(rules)
    )
    details = format_string("broken by %d of %d rows", "violations", "checked_rows")
    return _to_check_results(
        counts.select(*by, findings, "checked_rows").withColumn("details", details), by
    )


def value_ranges(
    table: DataFrame, limits: Mapping[str, Limits], by: Sequence[str] = ()
) -> DataFrame:
    """One check per column, in one scan: its values lie within the limits, both ends allowed. Nulls pass."""
    findings = explode_records(
        {
            "column_name": lit(name),
            "checked_rows": count("*"),
            "null_rows": count_if(col(name).isNull()),
            "below_rows": count_if(col(name) < lowest),
            "above_rows": count_if(col(name) > highest),
            "min_value": F.min(name),
            "max_value": F.max(name),
        }
        for name, (lowest, highest) in limits.items()
    )
    verdict = {
        "check_name": concat(lit("range:"), "column_name"),
        "violations": col("below_rows") + col("above_rows"),
        "details": format_string(
            "%d rows below and %d above the limits", "below_rows", "above_rows"
        ),
    }
    return _to_check_results(table.groupBy(*by).agg(findings).withColumns(verdict), by)


def row_count(table: DataFrame, expected: int | DataFrame) -> DataFrame:
    """The table has a given number of rows, or as many as another table. The difference is the violations."""
    counts = table.agg(count("*").alias("actual_rows"))
    if isinstance(expected, DataFrame):
        both = union_by_name([counts, expected.agg(count("*").alias("expected_rows"))])
        counts = both.agg(*(F.max(name).alias(name) for name in both.columns))
    else:
        counts = counts.withColumn("expected_rows", lit(expected).cast("long"))
    verdict = {
        "check_name": lit("row_count"),
        "violations": F.abs(col("actual_rows") - col("expected_rows")),
        "details": format_string(
            "%d rows instead of %d", "actual_rows", "expected_rows"
        ),
    }
    return _to_check_results(counts.withColumns(verdict))


def column_set(table: DataFrame, expected: Sequence[str]) -> DataFrame:
    """The table has exactly the expected columns, in any order. No data is read."""
    drift = {
        "missing": set(expected) - set(table.columns),
        "extra": set(table.columns) - set(expected),
    }
    details = " and ".join(
        f"{kind} {', '.join(sorted(names))}" for kind, names in drift.items() if names
    )
    finding = table.sparkSession.range(1, numPartitions=1).select(
        lit("columns").alias("check_name"),
        lit(sum(map(len, drift.values()))).cast("long").alias("violations"),
        lit(details).alias("details"),
    )
    return _to_check_results(finding)


def _is_missing(table: DataFrame, name: str) -> Column:
    is_null = col(name).isNull()
    return (
        is_null | isnan(name)
        if isinstance(table.schema[name].dataType, DoubleType | FloatType)
        else is_null
    )


def _to_check_results(findings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Shape rows with a name, violations and details into check results."""
    passed = col("violations") == 0
    judged = findings.withColumns(
        {"passed": passed, "details": when(~passed, col("details"))}
    )
    return judged.select(*dict.fromkeys([*by, *RESULT_COLUMNS, *findings.columns]))
