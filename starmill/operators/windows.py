"""Ordered window functions over groups that are too large for one task.

A standard window shuffles an entire group to one task. Here the caller splits each group into slices, such as days.
Slices are processed independently, and a second window over one or two rows per slice propagates values across
slice boundaries. The results are identical to those of a standard window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, struct

from starmill.functions import ColumnOrName

_CELL_COLUMN = "_cell"
_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class SlicedWindow:
    """A per-group window evaluated in slices, sorted ascending with nulls first. Null is a valid group or slice key.

    Attributes:
        group_by: Grouping columns.
        order_by: Sort order within a group. Must have no ties.
        slice_by: Expression that buckets the sort order. Must be non-decreasing along ``order_by``.
    """

    group_by: Sequence[str]
    order_by: Sequence[ColumnOrName]
    slice_by: Column

    def with_previous(self, df: DataFrame, name: str, *cols: ColumnOrName) -> DataFrame:
        """Add a struct of ``cols`` from the group's previous row, or null for its first row."""
        return self._with_neighbour(df, name, struct(*cols), look=lag, look_back=lead)

    def with_next(self, df: DataFrame, name: str, *cols: ColumnOrName) -> DataFrame:
        """Add a struct of ``cols`` from the group's next row, or null for its last row."""
        return self._with_neighbour(df, name, struct(*cols), look=lead, look_back=lag)

    def with_sums(self, df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
        """Add running totals ``<name>_so_far`` and group totals ``<name>_in_all``. Measures must not be null."""
        sliced_df = df.withColumn(
            _CELL_COLUMN, struct(*self.group_by, self.slice_by.alias(_SLICE_COLUMN))
        )
        group_window = Window.partitionBy(
            *(col(_CELL_COLUMN)[name] for name in self.group_by)
        )
        prior_slices = group_window.orderBy(
            col(_CELL_COLUMN)[_SLICE_COLUMN]
        ).rowsBetween(Window.unboundedPreceding, -1)
        slice_offsets = (
            sliced_df.groupBy(_CELL_COLUMN)
            .agg(*(F.sum(expr).alias(name) for name, expr in measures.items()))
            .select(
                _CELL_COLUMN,
                *(
                    coalesce(F.sum(name).over(prior_slices), lit(0)).alias(
                        f"{name}_so_far"
                    )
                    for name in measures
                ),
                *(
                    F.sum(name).over(group_window).alias(f"{name}_in_all")
                    for name in measures
                ),
            )
        )
        slice_window = (
            Window.partitionBy(_CELL_COLUMN)
            .orderBy(*self.order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        running_totals = {
            f"{name}_so_far": col(f"{name}_so_far") + F.sum(expr).over(slice_window)
            for name, expr in measures.items()
        }
        return (
            sliced_df.join(slice_offsets, _CELL_COLUMN)
            .withColumns(running_totals)
            .drop(_CELL_COLUMN)
        )

    def _with_neighbour(
        self,
        df: DataFrame,
        name: str,
        value: Column,
        look: Callable,
        look_back: Callable,
    ) -> DataFrame:
        """Apply lag or lead within each slice, then across slices for only the first and last row of each."""
        slice_window = Window.partitionBy(*self.group_by, self.slice_by).orderBy(
            *self.order_by
        )
        group_window = Window.partitionBy(*self.group_by).orderBy(*self.order_by)
        sliced_df = df.withColumns(
            {
                name: look(value).over(slice_window),
                "_behind": look_back(lit(True)).over(slice_window),
            }
        )
        is_interior = col(name).isNotNull() & col("_behind").isNotNull()
        boundary_df = sliced_df.filter(~is_interior).withColumn(
            name, coalesce(name, look(value).over(group_window))
        )
        return sliced_df.filter(is_interior).unionByName(boundary_df).drop("_behind")
