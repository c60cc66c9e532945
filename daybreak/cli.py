"""Command-line interface: ``python -m daybreak JOB --source FOLDER [options]``.

Each job's options are generated from its function signature, and its help text from its docstring.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from daybreak.errors import ConvergenceError
from daybreak.plans import (
    audits,
    exports,
    features,
    incremental,
    models,
    preparation,
    profiling,
    publishing,
    reports,
)
from daybreak.session import build_session
from daybreak.sources import renamed
from daybreak.streaming import activity, events, monitors

_JOB_MODULES = (
    *(
        preparation,
        profiling,
        features,
        publishing,
        incremental,
        reports,
        audits,
        exports,
        models,
    ),
    *(events, activity, monitors),
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return public functions whose first parameters are ``spark`` and ``source``, by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, show or save its result, and return the process exit code."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    env_var = options.pop("source_env")
    table_mapping = dict(options.pop("table"))
    column_mapping = dict(options.pop("column"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("daybreak").setLevel(logging.INFO)
    try:
        if env_var:
            options["source"] = _get_env_var(env_var)
        if table_mapping or column_mapping:
            options["source"] = renamed(
                options["source"], table_mapping, column_mapping
            )
        result_df = job(build_session(), **options)
    except (ValueError, FileNotFoundError, ConvergenceError) as error:
        print(f"{job.__name__}: {error}", file=sys.stderr)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "daybreak", description="Point-in-time customer features."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        source = subparser.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--source", help="a folder of Parquet tables or a database address"
        )
        source.add_argument(
            "--source-env",
            metavar="VARIABLE",
            help="take the source from this variable, to keep a password off the command line",
        )
        for kind, example in (
            ("table", "shop_events=events"),
            ("column", "event_time=timestamp"),
        ):
            subparser.add_argument(
                f"--{kind}",
                action="append",
                default=[],
                type=_name_pair,
                metavar="OURS=YOURS",
                help=f"the source's own name for a {kind}, such as {example}; may be repeated",
            )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    default = parameter.default
    if isinstance(default, bool):
        kwargs = {"action": "store_true"}
    elif isinstance(default, tuple):
        kwargs = {"nargs": "+", "type": type(default[0]) if default else str}
    else:
        kwargs = {"type": str if default is None else type(default)}
    flag = f"--{parameter.name.replace('_', '-')}"
    parser.add_argument(flag, default=default, help=f"default: {default}", **kwargs)


def _name_pair(text: str) -> tuple[str, str]:
    canonical_name, _, source_name = text.partition("=")
    if not canonical_name or not source_name:
        raise argparse.ArgumentTypeError(f"{text!r} is not written OURS=YOURS")
    return canonical_name, source_name


def _get_env_var(name: str) -> str:
    if name not in os.environ:
        raise ValueError(f"the variable {name} is not set")
    return os.environ[name]
