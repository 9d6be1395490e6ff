"""Declarative table constraints. Parquet does not enforce keys or ranges, so they are validated before loading."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, length, lit

from starmill.functions.conditions import any_of, holds, concat_matching_labels
from starmill.operators.frames import explode_records
from starmill.quality.checks import Limits


@dataclass(frozen=True)
class ColumnSpec:
    """A column's SQL type and constraints. Lengths are measured in code points, including padding."""

    name: str
    data_type: str
    required: bool = False
    max_length: int | None = None
    limits: Limits | None = None
    default: str | None = None

    def declaration(self) -> str:
        """Return the DDL that follows the column name in ``CREATE TABLE``."""
        data_type = (
            self.data_type if self.max_length is None else f"varchar({self.max_length})"
        )
        nullability = " NOT NULL" if self.required else ""
        default = "" if self.default is None else f" DEFAULT {self.default}"
        return data_type + nullability + default

    def breaches(self) -> dict[str, Column]:
        """Return a violation predicate for each of the column's rules. Nulls violate only ``not_null``."""
        value = col(self.name)
        violations = {}
        if self.required:
            violations["not_null"] = value.isNull()
        if self.max_length is not None:
            violations["max_length"] = holds(length(value) > self.max_length)
        if self.limits is not None:
            violations["range"] = holds(~value.between(*self.limits))
        return violations


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table definition. Rows with the same ``distribution_key`` value are stored in the same bucket."""

    name: str
    primary_key: str
    columns: tuple[ColumnSpec, ...]
    distribution_key: str | None = None
    buckets: int = 16

    def breaches(self) -> dict[tuple[str, str], Column]:
        """Return the violation predicates, keyed by column name and rule name."""
        return {
            (column.name, rule): is_violated
            for column in self.columns
            for rule, is_violated in column.breaches().items()
        }


def count_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the rows that violate each rule, returning ``column_name``, ``rule_name`` and ``violations``.

    All row-level rules share one scan. The primary key check adds a second scan of the key column only.
    """
    row_violations = explode_records(
        {
            "column_name": lit(column),
            "rule_name": lit(rule),
            "violations": count_if(is_violated),
        }
        for (column, rule), is_violated in spec.breaches().items()
    )
    allowed_rows = col(spec.primary_key).isNotNull().cast("long")
    key_violations = (
        df.groupBy(spec.primary_key)
        .count()
        .agg(
            lit(spec.primary_key).alias("column_name"),
            lit("primary_key").alias("rule_name"),
            coalesce(F.sum(col("count") - allowed_rows), lit(0)).alias("violations"),
        )
    )
    return df.agg(row_violations).unionByName(key_violations)


def split_by_constraints(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Split by row-level rules into valid rows and rejected rows with ``reasons``. Missing columns get their default."""
    defaults = {
        column.name: expr(column.default)
        for column in spec.columns
        if column.default is not None and column.name not in df.columns
    }
    filled_df = df.withColumns(defaults)
    violations = {
        f"{rule}:{column}": is_violated
        for (column, rule), is_violated in spec.breaches().items()
    }
    is_rejected = any_of(violations.values())
    return filled_df.filter(~is_rejected), filled_df.filter(is_rejected).withColumn(
        "reasons", concat_matching_labels(violations)
    )
