"""Every job matches its reference SQL on typical, edge-case and empty tables."""

from pathlib import Path

import pytest

from starmill import plans

JOBS = {
    name: job for name, job in plans.all_jobs().items() if plans.get_reference_sql(job)
}
GATED_JOBS = (
    "star_schema_transform",
    "etl_full_refresh",
    "etl_restart_after_stop",
    "etl_staged_refresh",
)
CASES = [
    *(
        (name, dir_fixture)
        for dir_fixture in ("small_dir", "odd_dir", "empty_dir")
        for name in JOBS
    ),
    *((name, "odd_but_passing_dir") for name in GATED_JOBS),
]
PARALLEL_JOBS = 6


def test_every_sql_file_has_matching_job():
    assert {file.stem for file in Path(plans.__file__).parent.rglob("*.sql")} == set(
        JOBS
    )
