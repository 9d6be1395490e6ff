"""Data quality gate: evaluate a list of checks together and reject the data if any check fails."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    size,
    sort_array,
    struct,
    when,
)

from starmill.functions.conditions import holds
from starmill.operators.frames import union_with_label
from starmill.quality.checks import RESULT_COLUMNS


class QualityError(RuntimeError):
    """Raised when data quality checks fail. The message lists the failed checks in order.

    Attributes:
        failed_checks: The names of the failed checks.
        tables: The rejected tables, if the caller attached them for inspection.
    """

    def __init__(
        self,
        message: str,
        failed_checks: Sequence[str] = (),
        tables: Mapping[str, DataFrame] | None = None,
    ) -> None:
        super().__init__(message)
        self.failed_checks = list(failed_checks)
        self.tables = dict(tables or {})


def build_report(checks: Iterable[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Union all check results into one DataFrame, with each check's 1-based position in ``check_no``."""
    return union_with_label(
        {
            check_no: check.select(*by, *RESULT_COLUMNS)
            for check_no, check in enumerate(checks, 1)
        },
        "check_no",
    )


def summarize_checks(
    checks: Iterable[DataFrame],
    by: Sequence[str] = (),
    *,
    explain_with: str = "details"
) -> DataFrame:
    """Return one summary row, or one per group, with ``passed``, ``failures`` (check names) and ``message``.

    The message is null if all checks pass. Otherwise it lists each failed check's name and ``explain_with`` value
    in input order. Results from the same DataFrame are sorted by name.
    """
    message_line = concat_ws(
        ": ", "check_name", col(explain_with).cast("string")
    ).alias("line")
    failure = when(
        ~holds(col("passed")), struct("check_no", "check_name", message_line)
    )
    failures = (
        build_report(checks, by)
        .groupBy(*by)
        .agg(sort_array(collect_list(failure)).alias("failed"))
    )
    passed = size("failed") == 0
    return failures.select(
        *by,
        passed.alias("passed"),
        col("failed.check_name").alias("failures"),
        when(~passed, array_join("failed.line", "; ")).alias("message"),
    )


def enforce(
    checks: Iterable[DataFrame],
    *,
    explain_with: str = "details",
    tables: Mapping[str, DataFrame] | None = None
) -> None:
    """Evaluate every check in one query, and raise a single ``QualityError`` if any of them fails."""
    checks = list(checks)
    if not checks:
        return
    (summary,) = summarize_checks(checks, explain_with=explain_with).collect()
    if not summary.passed:
        raise QualityError(summary.message, summary.failures, tables)
