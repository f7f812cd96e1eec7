"""Command-line interface that exposes each job's keyword-only parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from duewatch import plans
from duewatch.config import RiskBands, Splits
from duewatch.months import MonthRange, parse_month
from duewatch.operators.browsing import filter_by_values, preview_rows, sort_rows
from duewatch.session import build_session
from duewatch.sources.files import CSV_OPTIONS


def parse_risk_bands(text: str) -> RiskBands:
    """Parse the Medium and High risk thresholds, e.g. ``0.3,0.6``."""
    return RiskBands(*map(float, text.split(",")))


def parse_time_splits(text: str) -> Splits:
    """Read ``2023-01:2025-08,2025-09:2025-11,2025-12:2026-02``."""
    train, validation, test = (
        MonthRange.of(*part.split(":")) for part in text.split(",")
    )
    return Splits(train, validation, test)


def parse_column_value(text: str) -> tuple[str, str]:
    """Parse a column-value pair, e.g. ``risk_segment=High``."""
    column, value = text.split("=", 1)
    return column, value


# Option parsers, keyed by the type annotation of the job parameter.
OPTION_TYPES: dict[str, Callable[[str], object]] = {
    "str": str,
    "int": int,
    "float": float,
    "Requests": int,
    "MonthLike": parse_month,
    "RiskBands": parse_risk_bands,
    "Splits": parse_time_splits,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="duewatch", description="Instalment-credit risk jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in plans.__all__:
        job = getattr(plans, name)
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        for parameter in _get_keyword_parameters(job):
            _add_option(subparser, parameter)

        output = subparser.add_argument_group("the result")
        output.add_argument(
            "--where", nargs="+", default=[], type=parse_column_value, metavar="COL=VAL"
        )
        output.add_argument("--order-by", nargs="+", default=[], metavar="COL[:desc]")
        output.add_argument("--columns", nargs="+", default=["*"], metavar="COL")
        output.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        output.add_argument(
            "--last", action="store_true", help="print from the end of the order"
        )
        output.add_argument(
            "--save", metavar="PATH", help="write all rows: .csv, .json or Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and save or print its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("duewatch").setLevel(logging.INFO)

    job, values = getattr(plans, args.job), vars(args)
    kwargs = {
        p.name: values[p.name]
        for p in _get_keyword_parameters(job)
        if values.get(p.name) is not None
    }
    result_df = job(build_session(f"duewatch {args.job}"), args.data_dir, **kwargs)
    result_df = filter_by_values(result_df, dict(args.where))
    if args.save:
        _write_output(
            sort_rows(result_df, args.order_by).select(*args.columns), args.save
        )
    else:
        preview_df = preview_rows(result_df, args.order_by, args.show, args.last)
        preview_df.select(*args.columns).show(args.show, truncate=False)


def _get_keyword_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.kind is p.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    type_name = parameter.annotation.removesuffix(" | None")
    default = parameter.default
    option = "--" + parameter.name.replace("_", "-")
    if type_name == "bool":
        parser.add_argument(option, action=argparse.BooleanOptionalAction)
    elif type_name == "Policy":
        parser.add_argument(
            "--region",
            dest="policy",
            metavar="REGION",
            type=lambda r: replace(default, region=r),
        )
    elif type_name in OPTION_TYPES:
        help_text = (
            f"default: {default}" if isinstance(default, (str, int, float)) else None
        )
        parser.add_argument(option, type=OPTION_TYPES[type_name], help=help_text)


def _write_output(df: DataFrame, path: str) -> None:
    """Write CSV, JSON or Parquet based on the extension, failing if the path already exists."""
    if path.endswith(".csv"):
        df.write.options(**CSV_OPTIONS).csv(path)
    elif path.endswith(".json"):
        df.write.json(path, ignoreNullFields=False)
    else:
        df.write.parquet(path)
