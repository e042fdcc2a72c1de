"""Command-line interface: ``shortfall <job> <data_dir> [options]``. Options are derived from each job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import get_args, get_origin

from shortfall.jobs import JOBS
from shortfall.model.inputs import SingleLabelError
from shortfall.runtime import session_builder
from shortfall.sources.csv_files import write_csv
from shortfall.sources.schemas import SchemaError

PREVIEW_ROWS = 20


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = "--" + parameter.name.replace("_", "-")
        value_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
        if value_type is bool:
            parser.add_argument(flag, action="store_true")
            continue
        parser.add_argument(
            flag,
            type=instant if value_type is datetime else value_type,
            nargs="+" if get_origin(parameter.annotation) is Sequence else None,
            default=parameter.default,
            help="default: %(default)s",
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shortfall", description="Drug shortage analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        job_parser.add_argument("data_dir", help="folder with the input tables")
        job_parser.add_argument(
            "--result",
            help="new folder for the result: CSV if it ends in .csv, else Parquet",
        )
        _add_options(job_parser, job)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(arguments))
    job_name = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shortfall").setLevel(logging.INFO)

    try:
        result = JOBS[job_name](
            session_builder(f"shortfall {job_name}").getOrCreate(), **options
        )
    except (FileNotFoundError, FileExistsError, SchemaError, SingleLabelError) as error:
        raise SystemExit(f"shortfall {job_name}: {error}") from None
    if result_path is None:
        result.show(PREVIEW_ROWS)
    elif result_path.endswith(".csv"):
        write_csv(result, result_path)
    else:
        result.write.parquet(result_path)
