"""Command-line interface with one subcommand per job and options for the job's parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from fractions import Fraction
from typing import Any

from tagtally.catalog import JOBS
from tagtally.codes import Scope
from tagtally.functions.stamps import RunStamp
from tagtally.plans.phases import PHASES
from tagtally.session import session_builder
from tagtally.sources.database import ENVIRONMENT_PREFIX, Database
from tagtally.sources.files import Location, write_parquet
from tagtally.streaming.arrivals import StreamConfig


def parse_scope(text: str) -> Scope:
    """Parse a scope in ``YEAR:FISHERY:SPECIES`` format."""
    run_year, fishery_code, species_code = text.split(":")
    return Scope(int(run_year), fishery_code, species_code)


# Flag and argparse settings for each job parameter that maps to a single option.
_OPTIONS: dict[str, tuple[str, dict[str, Any]]] = {
    "data_dir": ("--data", {"required": True, "help": "folder of the input tables"}),
    "dump_dir": ("--dump", {"required": True, "help": "folder of the CSV files"}),
    "output_dir": ("--output", {"required": True, "help": "folder to write to"}),
    "history_dir": (
        "--history",
        {"help": "mark history table; default: one in the output"},
    ),
    "scopes": (
        "--scope",
        {"type": parse_scope, "action": "append", "metavar": "YEAR:FISHERY:SPECIES"},
    ),
    "fishery_codes": ("--fishery", {"action": "append", "metavar": "CODE"}),
    "escapement_codes": ("--escapement", {"action": "append", "metavar": "CODE"}),
    "survival": (
        "--survival",
        {"type": float, "help": "share of fish that live through a year"},
    ),
    "buckets": ("--buckets", {"type": int}),
    "since": ("--since", {"type": datetime.fromisoformat, "required": True}),
    "as_of": (
        "--as-of",
        {"type": datetime.fromisoformat, "action": "append", "required": True},
    ),
    "stop_after": ("--stop-after", {"choices": PHASES}),
    "set_begin": (
        "--set-begin",
        {"action": "store_true", "help": "also update first periods"},
    ),
    "least_expected": ("--least-expected", {"type": float}),
    "target_rate": ("--target-rate", {"type": Fraction, "help": "such as 1/5 or 0.2"}),
    "top": ("--top", {"type": int}),
    "replicates": ("--replicates", {"type": int}),
    "seed": ("--seed", {"type": int}),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tagtally", description="Catch-sample estimation jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        _add_job_options(
            subparsers.add_parser(name, help=summary, description=inspect.getdoc(job)),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tagtally").setLevel(logging.INFO)
    job = JOBS[args.job]
    job_kwargs = _build_job_kwargs(job, args)
    spark = session_builder(f"tagtally {args.job}").getOrCreate()
    result_df = job(spark, **job_kwargs)
    if args.save:
        result_df = write_parquet(result_df, Location(spark, args.save))
    if args.show:
        result_df.show(args.show, truncate=False)


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "stamp":
            subparser.add_argument(
                "--run-time",
                type=datetime.fromisoformat,
                required=True,
                help="identifies the run, so give the same one to restart it; UTC unless stated",
            )
            subparser.add_argument("--run-user", required=True)
        elif name == "pace":
            subparser.add_argument(
                "--interval", help='keep running, such as every "1 minute"'
            )
            subparser.add_argument(
                "--files-per-batch", type=int, default=StreamConfig.files_per_batch
            )
        elif name == "database":
            subparser.add_argument(
                "--database",
                default=ENVIRONMENT_PREFIX,
                metavar="PREFIX",
                help="of the environment variables PREFIX_URL, PREFIX_USER and PREFIX_PASSWORD",
            )
        elif name != "spark":
            flag, settings = _OPTIONS[name]
            if name == "scopes":
                settings = {**settings, "required": parameter.default is not None}
            subparser.add_argument(
                flag, dest=name, default=argparse.SUPPRESS, **settings
            )
    subparser.add_argument(
        "--save", metavar="FOLDER", help="store the returned rows as Parquet"
    )
    subparser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )


def _build_job_kwargs(job: Callable, args: argparse.Namespace) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters
    job_kwargs = {name: value for name, value in vars(args).items() if name in _OPTIONS}
    if "stamp" in parameters:
        job_kwargs["stamp"] = RunStamp(args.run_time, args.run_user)
    if "pace" in parameters:
        job_kwargs["pace"] = StreamConfig(args.interval, args.files_per_batch)
    if "database" in parameters:
        job_kwargs["database"] = Database.from_environment(args.database)
    return job_kwargs
