"""Command-line interface for running jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pkgutil import resolve_name
from typing import get_args, get_origin

from tallyhouse import jobs
from tallyhouse.clock import utc
from tallyhouse.plans.daily.retention import retention_sweep
from tallyhouse.plans.fit.cycle import fit_refresh
from tallyhouse.plans.fit.judging import Judge, fit_model_judging
from tallyhouse.plans.identity.sign_ins import sign_in_audit
from tallyhouse.plans.invoices.mirror import mirror_reconcile
from tallyhouse.plans.logs.latency import latency_between
from tallyhouse.plans.metrics.refresh import metrics_refresh
from tallyhouse.plans.metrics.store import metrics_backfill
from tallyhouse.plans.privacy.notes import Redactor
from tallyhouse.plans.quality.delimited import file_check
from tallyhouse.plans.subscriptions.top_prices import price_summaries_reconcile
from tallyhouse.session import build_session
from tallyhouse.sources.scratch import release_scratch

# Jobs that need more than the raw tables: a judge, a persisted warehouse or an input file.
_OPERATIONAL_JOBS = (
    file_check,
    fit_model_judging,
    fit_refresh,
    latency_between,
    metrics_backfill,
    metrics_refresh,
    mirror_reconcile,
    price_summaries_reconcile,
    retention_sweep,
    sign_in_audit,
)
COMMANDS = {name: getattr(jobs, name) for name in jobs.__all__} | {
    job.__name__: job for job in _OPERATIONAL_JOBS
}

_PARSERS = {
    str: str,
    str | None: str,
    int: int,
    int | None: int,
    float: float,
    datetime: utc,
    date: date.fromisoformat,
}


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each job parameter with a supported type."""
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        flag = f"--{name.replace('_', '-')}"
        annotation = parameter.annotation
        default = parameter.default
        if annotation is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        elif annotation in (Judge, Redactor | None):
            parser.add_argument(
                flag,
                type=resolve_name,
                required=annotation is Judge,
                metavar="MODULE:NAME",
            )
        elif get_origin(annotation) is Sequence:
            parser.add_argument(
                flag, type=_PARSERS[get_args(annotation)[0]], nargs="*", default=default
            )
        elif annotation in _PARSERS:
            parser.add_argument(
                flag,
                type=_PARSERS[annotation],
                default=default,
                help="default: %(default)s",
            )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run one warehouse job."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(COMMANDS.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            list(inspect.signature(job).parameters)[1], help="where the job reads from"
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; without it a sample is shown",
        )
        _add_job_arguments(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job, write or show its result, and remove the intermediate files."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("output")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = build_session(f"tallyhouse {job_name}")
    try:
        result_df = COMMANDS[job_name](spark, **options)
        if output_path:
            result_df.write.parquet(output_path)
        else:
            result_df.show()
    finally:
        release_scratch(spark)
