"""Command-line interface for running a job on a directory of tables."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from keelbook.audits import jobs as audits
from keelbook.changes import jobs as changes
from keelbook.functions.keys import SEPARATOR
from keelbook.learning import jobs as learning
from keelbook.loads import jobs as loads
from keelbook.plans import jobs as plans
from keelbook.session import build_session
from keelbook.streaming import jobs as streaming
from keelbook.workflows import jobs as workflows

Jobs = Mapping[str, Callable[..., DataFrame]]

_DATA_DIR_HELP = (
    "the folder that holds <table>.parquet; questions, audits and models also take a store of"
    " changes or the folder of a rebuilt model"
)

# Option parsers keyed by the job parameter's type annotation; other types remain strings.
_PARSERS = {
    int: int,
    int | None: int,
    float: float,
    date: date.fromisoformat,
    Sequence | None: lambda text: text.split(SEPARATOR),
}


def find_jobs() -> Jobs:
    """Return all jobs by name. A job takes a session, a data directory and keyword options."""
    return {
        name: job
        for module in (loads, plans, changes, audits, streaming, learning, workflows)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(prog="keelbook", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or find_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help=_DATA_DIR_HELP)
        subparser.add_argument(
            "--output", help="a new folder for the result; else it is previewed"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit gives one"
        )
        for option in _get_job_options(job):
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=_PARSERS.get(option.annotation, str),
                default=option.default,
                help="default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the job named in `argv`, chosen from `jobs` or, by default, the built-in jobs."""
    args = build_parser(jobs).parse_args(argv)
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(args.job)
    }
    result = args.job(build_session(args.master), args.data_dir, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]
