"""Run one job: ``python -m dockhour JOB --data DIR --out DIR``."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from dockhour.errors import DataQualityError, MissingColumnError, MissingInputError
from dockhour.jobs import Job, all_jobs
from dockhour.plans.inputs import YEARS_SETTING
from dockhour.session import build_session
from dockhour.sources.sinks import Outputs

# Job parameters that can be set from the command line, with their types and help text.
OPTIONS = {
    "alpha": (float, "penalty of the ridge regression"),
    "features_dir": (str, "stored training table to read instead of building one"),
    "files_per_batch": (int, "most input files to take between two commits"),
    "gold_dir": (str, "stored hourly table to read instead of building one"),
    "grid_cell": (str, "place whose weather to use"),
    "model_dir": (str, "folder of the saved model"),
    "models_dir": (str, "folder that the training jobs saved their models in"),
    "month": (int, "only source month to rebuild, as yyyymm"),
    "n_rows": (int, "size of the sample"),
    "place": (str, "text to search for"),
    "scores_dir": (str, "stored scores to read instead of making them"),
}


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="dockhour", description="Run one job of the library."
    )
    parser.set_defaults(years=None)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument("--data", required=True, help="folder of the input tables")
        command.add_argument("--out", required=True, help="folder to publish into")
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        if name in all_jobs():
            command.add_argument(
                "--years", help="years whose hours are valid (default: 2019-2025)"
            )
        for option in sorted(OPTIONS.keys() & inspect.signature(job).parameters.keys()):
            option_type, help_text = OPTIONS[option]
            flag = f"--{option.replace('_', '-')}"
            command.add_argument(
                flag, type=option_type, default=argparse.SUPPRESS, help=help_text
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job, write its result unless the job does so itself, and show the first rows."""
    jobs = jobs or all_jobs()
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("dockhour").setLevel(logging.INFO)
    spark = build_session(
        args.master, {YEARS_SETTING: args.years} if args.years else {}
    )
    job = jobs[args.job]
    options = {name: value for name, value in vars(args).items() if name in OPTIONS}
    try:
        if "out_dir" in inspect.signature(job).parameters:
            result = job(spark, args.data, out_dir=args.out, **options)
        else:
            result = Outputs(spark, args.out).table(
                args.job, job(spark, args.data, **options)
            )
    except (MissingInputError, MissingColumnError, DataQualityError) as error:
        raise SystemExit(f"{args.job} failed: {error}") from error
    result.show(10, truncate=False)


if __name__ == "__main__":
    main()
