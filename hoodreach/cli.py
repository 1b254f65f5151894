"""Command-line interface to refresh the report, run any other job, or list the jobs."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from hoodreach import plans, streaming
from hoodreach.session import build_session
from hoodreach.settings import DEFAULTS

_FLAG_HELP = {
    "own_category_walks": "count only a category's own facilities in its distances",
    "tidy_addresses": "try unmatched addresses again without unit, abbreviated, and with typing errors forgiven",
    "all_cells": "carry every filled cell of a sheet row into the facility table, with its header",
    "freeform_geocoding": "place facilities whose address has no exact match by a forgiving one",
    "other_columns": "carry the sheets' further columns into the facility table",
    "repair_blocks": "repair faulty block shapes before taking their centroids",
}


def jobs() -> dict[str, Callable]:
    """Discover jobs, keyed by name: public functions whose first parameters are ``spark`` and ``data_dir``."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_public_api = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_api and list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]:
                    jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--city", help=f"the municipality to report on (default: {DEFAULTS.city})"
    )
    common.add_argument(
        "--buffer-m",
        type=float,
        help="how far around a neighbourhood facilities count for its rate",
    )
    common.add_argument(
        "--workbook-folder",
        help="a folder of XLSX files, a subfolder per agency, to read them from",
    )
    for name, help_text in _FLAG_HELP.items():
        common.add_argument(
            f"--{name.replace('_', '-')}",
            action="store_const",
            const=True,
            help=help_text,
        )
    common.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="the date in the CSV file's name (default: today)",
    )

    parser = argparse.ArgumentParser(prog="hoodreach", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")

    refresh = subparsers.add_parser(
        "refresh", parents=[common], help="from workbooks to the published report"
    )
    refresh.add_argument("data_dir", help="the folder of input tables")
    refresh.add_argument(
        "out_dir", help="the folder for the stored stages and the CSV file"
    )
    refresh.add_argument(
        "--nearest-only",
        action="store_const",
        const=True,
        help="route only what the report uses",
    )
    refresh.set_defaults(job="refresh_access_report", save=None)

    run = subparsers.add_parser("run", parents=[common], help="run one job")
    run.add_argument("job", choices=jobs(), metavar="job")
    run.add_argument("data_dir", help="the folder of input tables")
    run.add_argument("--out-dir", help="the folder for the tables that the job stores")
    run.add_argument(
        "--save",
        help="a new folder to write the result to as Parquet, instead of showing its first rows",
    )
    return parser


def _given(args: argparse.Namespace, *names: str) -> dict:
    return {
        name: value
        for name in names
        if (value := getattr(args, name, None)) is not None
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in jobs().items():
            print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")
        return

    job = jobs()[args.job]
    job_kwargs = _given(args, "out_dir", "run_date", "nearest_only")
    if overrides := _given(args, "city", "buffer_m", "workbook_folder", *_FLAG_HELP):
        job_kwargs["settings"] = replace(DEFAULTS, **overrides)
    if unsupported := sorted(set(job_kwargs) - set(inspect.signature(job).parameters)):
        parser.error(f"{args.job} takes no {' or '.join(unsupported)}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hoodreach").setLevel(logging.INFO)
    result_df = job(build_session(), args.data_dir, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=50)
