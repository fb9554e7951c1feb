"""Command-line interface: `python -m starsmith <job> <source> [options]`."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime

from starsmith.jobs import Job, discover_jobs
from starsmith.session import build_session

_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    dict | None: json.loads,
}
_FOLDER_HELP = {
    "source": "the folder to read",
    "target": "the warehouse to store in; where optional, the default is a temporary one",
}


def _add_job(subparsers, name: str, job: Job) -> None:
    description = inspect.getdoc(job)
    summary = description.splitlines()[0].replace("%", "%%")
    job_parser = subparsers.add_parser(name, help=summary, description=description)
    job_parser.set_defaults(job=job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        is_required = parameter.default is parameter.empty
        if parameter.name == "load_time":
            now = None if parameter.default is None else datetime.now()
            job_parser.add_argument(
                "--load-time",
                type=datetime.fromisoformat,
                default=now,
                help="default: the clock",
            )
        elif is_required and parameter.name in _FOLDER_HELP:
            job_parser.add_argument(parameter.name, help=_FOLDER_HELP[parameter.name])
        else:
            job_parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_PARSERS.get(parameter.annotation, str),
                required=is_required,
                default=None if is_required else parameter.default,
                help=_FOLDER_HELP.get(parameter.name, "default: %(default)s"),
            )
    job_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    job_parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then print the first rows of its result or write the full result to Parquet."""
    parser = argparse.ArgumentParser(
        "starsmith", description="Run a job of the sales warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs().items():
        _add_job(subparsers, name, job)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    num_rows = options.pop("show")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starsmith").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output_path is None:
        result.show(num_rows, truncate=40)
    else:
        result.write.parquet(output_path)
