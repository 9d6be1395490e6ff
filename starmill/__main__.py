"""Run the full refresh or any ready-made job, with ``spark-submit`` or ``python -m starmill``."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from starmill.functions.parsing import LocalFormats
from starmill.plans import all_jobs
from starmill.quality.gate import QualityError
from starmill.retail.refresh import full_refresh
from starmill.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code, which is 1 if the data fails the quality gate."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except QualityError as error:
        print(f"refused by the quality gate: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )

    refresh = subparsers.add_parser(
        "refresh",
        help="rebuild and publish the star schema from the CSV files of a lake",
    )
    refresh.add_argument(
        "root", help="the folder that holds data/raw and data/reference"
    )
    refresh.add_argument(
        "--format",
        choices=["csv", "parquet"],
        default="csv",
        help="the format to publish in",
    )
    refresh.add_argument(
        "--schema", help="the catalog schema in which to name the published tables"
    )
    refresh.add_argument(
        "--time-format",
        action="append",
        default=[],
        help="besides ISO, such as dd/MM/yyyy HH:mm",
    )
    refresh.set_defaults(command=_refresh)

    run = subparsers.add_parser(
        "run", help="run a ready-made job and write its result as Parquet"
    )
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument("data_dir", help="the folder that holds the input tables")
    run.add_argument("output", help="a new folder for the result")
    run.add_argument(
        "--root", help="the lake in which to keep the tables that the job stores"
    )
    run.set_defaults(command=_run_job)
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name}: {job.__doc__.splitlines()[0]}")


def _refresh(arguments: argparse.Namespace) -> None:
    spark = build_session("starmill refresh")
    formats = LocalFormats(tuple(arguments.time_format))
    full_refresh(
        spark,
        arguments.root,
        file_format=arguments.format,
        formats=formats,
        schema=arguments.schema,
    )


def _run_job(arguments: argparse.Namespace) -> None:
    job = all_jobs()[arguments.job]
    if arguments.root and "root" not in inspect.signature(job).parameters:
        sys.exit(f"{arguments.job} keeps no tables in a lake, so it takes no --root")
    options = {"root": arguments.root} if arguments.root else {}
    job(
        build_session(f"starmill {arguments.job}"), arguments.data_dir, **options
    ).write.parquet(arguments.output)


if __name__ == "__main__":
    sys.exit(main())
