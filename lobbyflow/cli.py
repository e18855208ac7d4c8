"""Command-line interface. Each job is a subcommand with options derived from its function signature."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import signal
import typing
from collections.abc import Callable, Sequence

from lobbyflow.catalog import JOBS, JOBS_BY_SUBJECT
from lobbyflow.session import get_or_create_session
from lobbyflow.sinks.files import OutputFolder
from lobbyflow.streaming.runner import Run, Until

_SHARED_PARAMETERS = ("spark", "run", "output")


def _job_specific_parameters(job: Callable) -> list[inspect.Parameter]:
    params = inspect.signature(job).parameters.values()
    return [param for param in params if param.name not in _SHARED_PARAMETERS]


def _has_parameter(job: Callable, param_name: str) -> bool:
    return param_name in inspect.signature(job).parameters


def _format_job_overview() -> str:
    lines = []
    for subject, jobs in JOBS_BY_SUBJECT.items():
        lines += [
            "",
            f"{subject}:",
            *(
                f"  {job.__name__:34}{inspect.getdoc(job).splitlines()[0]}"
                for job in jobs
            ),
        ]
    return "\n".join(lines)


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    type_hints = typing.get_type_hints(job)
    for param in _job_specific_parameters(job):
        flag = f"--{param.name.replace('_', '-')}"
        arg_type = type_hints[param.name]
        if arg_type is bool:
            kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            kwargs = (
                {"type": arg_type}
                if arg_type in (int, float, str)
                else {"type": json.loads, "metavar": "JSON"}
            )
        if param.default is param.empty:
            subparser.add_argument(flag, required=True, **kwargs)
        else:
            subparser.add_argument(
                flag, default=param.default, help="default: %(default)s", **kwargs
            )

    subparser.add_argument(
        "--output",
        required=_has_parameter(job, "run"),
        help="folder for what the job writes",
    )
    subparser.add_argument(
        "--show",
        type=int,
        metavar="ROWS",
        help="print rows of the result; 20 without --output",
    )
    subparser.add_argument(
        "--spark-ui",
        action="store_true",
        help="serve Spark's web page while the job runs",
    )
    if _has_parameter(job, "run"):
        subparser.add_argument(
            "--checkpoint", required=True, help="folder for the job's progress"
        )
        subparser.add_argument(
            "--until", choices=[until.value for until in Until], default=Run.until.value
        )
        subparser.add_argument(
            "--interval-seconds", type=float, default=Run.interval_seconds
        )
        subparser.add_argument(
            "--files-per-batch", type=int, help="default: all files that are waiting"
        )
        subparser.add_argument(
            "--export",
            action="store_true",
            help="at the end, store the result as plain Parquet",
        )


def build_parser() -> argparse.ArgumentParser:
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "lobbyflow", epilog=_format_job_overview(), formatter_class=formatter
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        _add_options(
            subparsers.add_parser(
                name, description=inspect.getdoc(job), formatter_class=formatter
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. On SIGTERM, a streaming job finishes its in-flight writes and keeps its checkpoint."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lobbyflow").setLevel(logging.INFO)

    job = JOBS[args.job]
    job_kwargs = {
        param.name: getattr(args, param.name) for param in _job_specific_parameters(job)
    }
    if _has_parameter(job, "run"):
        until = Until(args.until)
        run_config = Run(
            args.output,
            args.checkpoint,
            until,
            args.interval_seconds,
            args.files_per_batch,
        )
        signal.signal(signal.SIGTERM, lambda *_: run_config.stop.set())
        job_kwargs["run"], store_result = run_config, args.export
    elif _has_parameter(job, "output"):
        job_kwargs["output"], store_result = args.output, False
    else:
        store_result = args.output is not None

    spark = get_or_create_session(args.job, web_ui=args.spark_ui)
    result = job(spark, **job_kwargs)
    if result is None:
        return
    if store_result:
        result = OutputFolder(spark, args.output).table(args.job, result)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
