"""CLI for ``tillwatch JOB DATA_DIR [options]``, with arguments derived from job signatures."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Mapping, Sequence
from dataclasses import fields

from tillwatch.catalog import JOBS, Job
from tillwatch.session import build_session
from tillwatch.sources.tables import Pace

Catalog = Mapping[str, Sequence[Job]]


def main(argv: Sequence[str] | None = None, catalog: Catalog = JOBS) -> None:
    """Run a job and either show the first rows of its result or save all rows as Parquet."""
    options = vars(build_parser(catalog).parse_args(argv))
    job = options["job"]
    parameters = inspect.signature(job).parameters
    if "pace" in parameters:
        options["pace"] = Pace(
            **{field.name: options[field.name] for field in fields(Pace)}
        )
    options["spark"] = build_session(f"tillwatch {job.__name__}")
    result = job(**{name: options[name] for name in parameters})
    if options["save"]:
        result.write.parquet(options["save"])
    else:
        result.show(truncate=40)


def build_parser(catalog: Catalog = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwatch",
        description="Run a job on Apache Spark.",
        epilog="\n\n".join(
            _format_job_list(topic, jobs) for topic, jobs in catalog.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(
        metavar="JOB", required=True, help="one of the jobs below"
    )
    for job in (job for jobs in catalog.values() for job in jobs):
        subparser = subparsers.add_parser(
            job.__name__,
            description=inspect.getdoc(job),
            formatter_class=parser.formatter_class,
        )
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result there as Parquet"
        )
        subparser.set_defaults(job=job)
    return parser


def _format_job_list(topic: str, jobs: Sequence[Job]) -> str:
    lines = (
        f"  {job.__name__}\n    {inspect.getdoc(job).splitlines()[0]}" for job in jobs
    )
    return "\n".join([f"{topic}:", *lines])


def _add_parameters(parser: argparse.ArgumentParser, target: Job | type[Pace]) -> None:
    """Add required parameters as positional arguments and parameters with defaults as options."""
    hints = typing.get_type_hints(target)
    for name, parameter in inspect.signature(target).parameters.items():
        if name == "spark":
            continue
        if hints[name] is Pace:
            _add_parameters(parser, Pace)
        elif parameter.default is parameter.empty:
            parser.add_argument(name)
        else:
            # The value type is the first type argument of ``int | None`` and ``Sequence[int]``.
            value_type, *_ = typing.get_args(hints[name]) or [hints[name]]
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=value_type,
                nargs="+" if typing.get_origin(hints[name]) is Sequence else None,
                default=parameter.default,
                help=None if parameter.default is None else "default: %(default)s",
            )
