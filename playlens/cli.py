"""Run any job from the command line."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from playlens.plans import (
    auditing,
    deployment,
    exploring,
    factorization,
    indexed,
    loading,
    messaging,
    popularity,
    recommending,
    sampling,
    serving,
    training,
)
from playlens.session import build_session, log_to_console

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    loading,
    exploring,
    popularity,
    sampling,
    training,
    indexed,
    recommending,
    auditing,
    serving,
    messaging,
    deployment,
    factorization,
)

# Maps an option's type annotation to its add_argument() keyword arguments.
_ARGPARSE_KWARGS_BY_TYPE = {
    "bool": {"action": argparse.BooleanOptionalAction},
    "int": {"type": int},
    "float": {"type": float},
    "str": {"type": str},
    "Sequence[int]": {"type": int, "nargs": "+"},
}


def discover_jobs() -> dict[str, Job]:
    """Return the functions in :mod:`playlens.plans` that match the job signature, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:3]
        == ["spark", "data_dir", "store_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="folder of input tables; never written to"
        )
        subparser.add_argument(
            "--store", help="folder or MongoDB URI for what the job writes"
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; without it, rows are shown",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows to show"
        )
        subparser.add_argument(
            "--master", help="Spark master, when not started by spark-submit"
        )
        for option, default in (job.__kwdefaults__ or {}).items():
            if dataclasses.is_dataclass(default):
                for field in dataclasses.fields(default):
                    _add_option(
                        subparser,
                        f"{option}.{field.name}",
                        field.type,
                        getattr(default, field.name),
                    )
            else:
                _add_option(subparser, option, job.__annotations__[option], default)
    return parser


def get_job_options(args: argparse.Namespace) -> dict[str, object]:
    """Build the keyword arguments for the selected job."""
    arg_values, options = vars(args), {}
    for option, default in (args.job.__kwdefaults__ or {}).items():
        if dataclasses.is_dataclass(default):
            fields = {
                field.name: arg_values[f"{option}.{field.name}"]
                for field in dataclasses.fields(default)
            }
            options[option] = dataclasses.replace(default, **fields)
        else:
            options[option] = arg_values[option]
    return options


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    log_to_console()
    result_df = args.job(
        build_session(args.master), args.data, args.store, **get_job_options(args)
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: str, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    kwargs = _ARGPARSE_KWARGS_BY_TYPE[annotation.removesuffix(" | None")]
    parser.add_argument(
        flag, dest=name, default=default, help=f"default: {default}", **kwargs
    )
