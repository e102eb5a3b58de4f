"""Command-line interface: `python -m shelfcast <job> <data_dir> [options]`.

A job's keyword-only parameters become its CLI options. A dataclass parameter, such as the boosted
model's config, expands to one option per field.
"""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.catalog import JOBS
from shelfcast.operators.runs import flag_of
from shelfcast.session import build_session
from shelfcast.sources.stored import store


def _get_keyword_only_params(job: Callable) -> list[inspect.Parameter]:
    params = inspect.signature(job).parameters.values()
    return [param for param in params if param.kind is param.KEYWORD_ONLY]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default
) -> None:
    value_type, *_ = typing.get_args(annotation) or (annotation,)
    parser.add_argument(
        flag_of(name), type=value_type, default=default, help=f"default: {default}"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Retail demand forecasting."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="folder of the source tables")
        subparser.add_argument(
            "--result-dir", help="folder in which to store the returned rows"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="number of rows to print"
        )
        for param in _get_keyword_only_params(job):
            if dataclasses.is_dataclass(param.default):
                for field in dataclasses.fields(param.default):
                    default = getattr(param.default, field.name)
                    _add_option(subparser, field.name, field.type, default)
            else:
                _add_option(subparser, param.name, param.annotation, param.default)
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the job selected by the parsed CLI arguments and return its result."""

    def resolve_param(param: inspect.Parameter):
        if not dataclasses.is_dataclass(param.default):
            return getattr(args, param.name)
        field_names = (field.name for field in dataclasses.fields(param.default))
        return type(param.default)(
            **{name: getattr(args, name) for name in field_names}
        )

    job = JOBS[args.job]
    result_df = job(
        spark,
        args.data_dir,
        **{p.name: resolve_param(p) for p in _get_keyword_only_params(job)},
    )
    return store(result_df, args.result_dir) if args.result_dir else result_df


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    run_job(build_session(), args).show(args.show)
