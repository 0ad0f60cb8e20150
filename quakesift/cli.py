"""Command-line interface: ``python -m quakesift JOB --input FOLDER [--output FOLDER] [options]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass, replace
from typing import get_args

from quakesift.jobs import JOBS
from quakesift.settings import session_builder

_DESCRIPTION = "Run a job of the building damage study."


def spark_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Expose a job's keyword argument as a command-line option of the same name."""
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    elif is_dataclass(default):

        def settings(text: str) -> object:
            return replace(default, **json.loads(text))

        parser.add_argument(
            flag,
            type=settings,
            default=default,
            metavar="JSON",
            help="changes to %(default)s",
        )
    elif isinstance(default, Mapping):
        parser.add_argument(flag, type=json.loads, default=default, metavar="JSON")
    else:
        value_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
        parser.add_argument(
            flag, type=value_type, default=default, help="default: %(default)s"
        )


def _add_job(subparsers, name: str, job: Callable) -> None:
    description = inspect.getdoc(job).replace("``", "'")
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parameters = inspect.signature(job).parameters
    parser.add_argument(
        "--input", dest="data_dir", required=True, help="folder of input tables"
    )
    if "output_dir" in parameters:
        parser.add_argument(
            "--output",
            dest="output_dir",
            required=True,
            help="folder for the job's tables and models",
        )
    parser.add_argument(
        "--result",
        metavar="NEW_DIR",
        help="write the returned table as Parquet instead of showing it",
    )
    parser.add_argument(
        "--conf",
        type=spark_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    for parameter in parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            _add_option(parser, parameter)


def build_parser(
    jobs: Mapping[str, Callable] = JOBS, description: str = _DESCRIPTION
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quakesift", description=description)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        _add_job(subparsers, name, job)
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    description: str = _DESCRIPTION,
) -> None:
    args = vars(build_parser(jobs, description).parse_args(argv))
    job_name = args.pop("job")
    result_dir = args.pop("result")
    conf = dict(args.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quakesift").setLevel(logging.INFO)

    spark = session_builder(f"quakesift {job_name}").config(map=conf).getOrCreate()
    result_df = jobs[job_name](spark, **args)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=40)
