"""Command line: apply one corpus operator to a whole stored table and save its result."""

import argparse
import inspect
from collections.abc import Sequence

from hoodreach.llm import queries
from hoodreach.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m hoodreach.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=inspect.getdoc(job).splitlines()[0].replace("%", "%%")
            )
            subparser.add_argument("data_dir", help="the folder of input tables")
            subparser.add_argument(
                "save", help="a new folder to write the result to as Parquet"
            )
            if "out_dir" in inspect.signature(job).parameters:
                subparser.add_argument(
                    "--out-dir",
                    help="a new folder in which to keep the files that the job writes",
                )
            subparser.set_defaults(job=job)
    args = vars(parser.parse_args(argv))
    job, save_path = args.pop("job"), args.pop("save")
    job(build_session(), **args).write.parquet(save_path)


if __name__ == "__main__":
    main()
