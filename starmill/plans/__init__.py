"""Built-in jobs and reports.

Each job takes a Spark session and a directory of input tables stored as ``<name>.parquet``, and returns a
DataFrame. Jobs that write tables also accept a data lake ``root``, which defaults to scratch space.
A ``.sql`` file named after the job, in the same package, defines its expected result in DuckDB SQL. The tests
validate the job against that query.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all jobs in this package, keyed by name."""
    return {
        name: function
        for module in pkgutil.walk_packages(__path__, f"{__name__}.")
        for name, function in vars(import_module(module.name)).items()
        if inspect.isfunction(function)
        and function.__module__ == module.name
        and _is_job(function)
    }


def get_reference_sql(job: Job) -> str | None:
    """Return the job's DuckDB reference query, or ``None`` if it has no SQL equivalent."""
    sql_file = files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _is_job(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return parameters[:2] == ["spark", "data_dir"] and not function.__name__.startswith(
        "_"
    )
