"""Command line: run one job on an input folder and show or export its result.

    python -m podium --list
    python -m podium medals_by_country /data/games --rows 20
    python -m podium trend_report /data/games --csv /shared/out/trends
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from podium import jobs
from podium.session import local_session
from podium.sources.sinks import export_query_csv


PARAMETERS = ("city", "country", "sport", "codes", "seasons", "years")


def job_names() -> list[str]:
    """Every runnable job: functions of ``podium.jobs`` taking (spark, data_dir),
    perhaps with optional parameters, and returning a DataFrame."""
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_")
        and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="podium", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding entry_rows, entry_lines and noc_codes")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--csv", help="export the whole result as CSV to this folder instead of showing it")
    parser.add_argument("--master", default="local[*]", help="Spark master when no cluster session is configured")
    choices = parser.add_argument_group("job parameters", "the job parameter_choices lists the values that the data hold")
    for name in ("city", "country", "sport"):
        choices.add_argument(f"--{name}")
    choices.add_argument("--codes", nargs="+", help="committee codes")
    choices.add_argument("--seasons", nargs="+")
    choices.add_argument("--years", nargs=2, type=int, metavar=("FIRST", "LAST"))
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.data_dir:
        parser.error("give a job from --list and an input folder")
    job = getattr(jobs, args.job)
    chosen = {name: getattr(args, name) for name in PARAMETERS if getattr(args, name) is not None}
    unknown = chosen.keys() - inspect.signature(job).parameters.keys()
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    spark = local_session(args.master)
    result = job(spark, args.data_dir, **chosen)
    if args.csv:
        print(export_query_csv(result, args.csv))
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
