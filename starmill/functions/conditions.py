"""Null-safe predicates and helpers for labeling matched conditions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, isnan, lit, when

from starmill.functions import ColumnOrName, as_column
from starmill.functions.text import empty_to_null


def holds(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with OR."""
    return reduce(or_, conditions, lit(False))


def all_not_null(*columns: ColumnOrName) -> Column:
    """Check that none of the columns is null."""
    return all_of(as_column(column).isNotNull() for column in columns)


def at_least(value: ColumnOrName, threshold: float) -> Column:
    """Check ``value >= threshold``, returning false for null and for NaN, which Spark orders above every number."""
    value = as_column(value)
    return holds((value >= threshold) & ~isnan(value))


def concat_matching_labels(
    conditions: Mapping[str, Column], separator: str = ","
) -> Column:
    """Concatenate the names of all true conditions in order, or return null if none is true."""
    return empty_to_null(
        concat_ws(
            separator,
            *(when(condition, name) for name, condition in conditions.items())
        )
    )
