"""Command-line interface: ``python -m yieldmart JOB --data-dir DIR [options]``.

Each job is exposed as a subcommand, with its keyword parameters as options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args, get_origin

from yieldmart import filesystem
from yieldmart.errors import YieldmartError
from yieldmart.jobs import Job, find_jobs
from yieldmart.session import build_session, tune_shuffle_partitions
from yieldmart.sources.tables import require_path

_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}
_OUT_DIR_HELP = (
    "the job's workspace; give the same one to runs that build on each other"
)


class _KeyValueAction(argparse.Action):
    """Collects ``NAME=VALUE`` arguments into a dictionary."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes NAME=VALUE")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


def _argparse_kwargs(annotation: type) -> dict | None:
    """Return the ``add_argument`` kwargs for a type annotation, or None if only the Python API supports the type."""
    param_type = (
        get_args(annotation)[0] if get_origin(annotation) is UnionType else annotation
    )
    if param_type is bool:
        return {"action": "store_true"}
    if get_origin(param_type) is Sequence:
        return {"type": _PARSERS[get_args(param_type)[0]], "nargs": "+"}
    if param_type == Mapping[str, object]:
        return {"action": _KeyValueAction, "nargs": "+", "metavar": "NAME=VALUE"}
    return {"type": _PARSERS[param_type]} if param_type in _PARSERS else None


def _default_help(default: object) -> str | None:
    if default is None or default is False or default in (inspect.Parameter.empty, ()):
        return None
    return "default: " + " ".join(
        map(str, default if isinstance(default, tuple) else [default])
    )


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument(
        "--data-dir", required=True, help="the folder of the input tables"
    )
    for name, parameter in list(
        inspect.signature(job, eval_str=True).parameters.items()
    )[2:]:
        if kwargs := _argparse_kwargs(parameter.annotation):
            help_text = (
                _OUT_DIR_HELP if name == "out_dir" else _default_help(parameter.default)
            )
            kwargs["required"] = parameter.default is parameter.empty
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=argparse.SUPPRESS,
                help=help_text,
                **kwargs,
            )
    parser.add_argument(
        "--save-result",
        metavar="DIR",
        help="write the result to this new Parquet folder",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="print this many rows; default: 20",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="yieldmart", description="Jobs for yield-pool data on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("save_result")
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger = logging.getLogger("yieldmart")
    logger.setLevel(logging.INFO)
    spark = build_session()
    try:
        tune_shuffle_partitions(
            spark,
            filesystem.size_bytes(spark, require_path(spark, options["data_dir"])),
        )
        result = job(spark, **options)
    except YieldmartError as error:
        logger.error("%s", error)
        return 1
    if result_dir:
        result.write.parquet(result_dir)
    elif rows_to_show:
        result.show(rows_to_show)
    return 0
