"""The command line: list the jobs, run one, and look after the stored tables."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.jobs import Job, discover_jobs
from funnelmart.plans.incremental import refresh_mix
from funnelmart.plans.refresh import MARTS, get_default_reporting_dir
from funnelmart.session import build_session
from funnelmart.sources.publishing import get_published_path
from funnelmart.sources.warehouse import Warehouse
from funnelmart.streaming.sinks import StreamOptions


def _load_config(path: str) -> MarketingConfig:
    return MarketingConfig.from_json(Path(path).read_text(encoding="utf-8"))


# Job parameters exposed as CLI options, mapped to their type converter and help text.
_JOB_OPTIONS = {
    "config": (_load_config, "a JSON file with changes to the business vocabulary"),
    "run_id": (str, "resume the full refresh that was started under this name"),
    "first_cutoff": (
        dt.datetime.fromisoformat,
        "build a missing mart from earlier loads",
    ),
    "reporting_dir": (str, "the folder of the published marts"),
    "train_before": (dt.date.fromisoformat, "learn from deals closed before this day"),
    "cutoff": (dt.date.fromisoformat, "score churn risk as of this day"),
    "seed": (int, "the seed of the random draws"),
}


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="funnelmart", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting, which also overrides the recommended ones",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the jobs")

    def add_table_command(
        name: str, help_text: str, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument(
            "--output", required=True, help="the folder of the stored tables"
        )
        for option in options:
            converter, option_help = _JOB_OPTIONS[option]
            subparser.add_argument(
                f"--{option.replace('_', '-')}", type=converter, help=option_help
            )
        return subparser

    run_parser = add_table_command(
        "run", "run a job and store its result", *_JOB_OPTIONS
    )
    run_parser.add_argument("job", choices=job_names, metavar="JOB")
    run_parser.add_argument(
        "--input", required=True, help="the folder of the raw tables"
    )
    run_parser.add_argument(
        "--show", type=int, default=0, metavar="ROWS", help="print some of the result"
    )
    run_parser.add_argument(
        "--interval", help="keep a streaming job running, such as '5 minutes'"
    )
    run_parser.add_argument(
        "--files-per-batch", type=int, help="limit a streaming job's batches"
    )

    add_table_command(
        "refresh-mix",
        "update the mix features from the stored performance fact",
        "config",
    )
    add_table_command("locate", "tell where each mart is published", "reporting_dir")
    add_table_command(
        "compact", "rewrite a stored table without changing its rows"
    ).add_argument("table")
    return parser


def _get_job_kwargs(args: argparse.Namespace) -> dict[str, object]:
    kwargs = {
        name: getattr(args, name)
        for name in _JOB_OPTIONS
        if getattr(args, name) is not None
    }
    if args.interval or args.files_per_batch:
        kwargs["options"] = StreamOptions(args.files_per_batch, args.interval)
    return kwargs


def _run_job(spark: SparkSession, job: Job, args: argparse.Namespace) -> None:
    """Run a job. Unless it writes its own tables, save its result to a table named after it."""
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, args.input, args.output, **_get_job_kwargs(args))
    else:
        job_df = job(spark, args.input, **_get_job_kwargs(args))
        result_df = Warehouse(spark, args.output).replace(args.job, job_df)
    if args.show:
        result_df.show(args.show)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    jobs = discover_jobs()
    parser = _build_parser(sorted(jobs))
    args = parser.parse_args(argv)
    spark_conf = dict(entry.partition("=")[::2] for entry in args.conf)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("funnelmart").setLevel(logging.INFO)
    if args.command == "list":
        for name, job in sorted(jobs.items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "locate":
        reporting_dir = args.reporting_dir or get_default_reporting_dir(args.output)
        for name in MARTS:
            print(f"{name}: {get_published_path(reporting_dir, name)}")
    elif args.command == "compact":
        Warehouse(build_session(spark_conf), args.output).compact(args.table)
    elif args.command == "refresh-mix":
        refresh_mix(
            Warehouse(build_session(spark_conf), args.output),
            args.config or DEFAULT_CONFIG,
        )
    else:
        job = jobs[args.job]
        if (
            unsupported_options := _get_job_kwargs(args).keys()
            - inspect.signature(job).parameters.keys()
        ):
            parser.error(
                f"{args.job} does not take {', '.join(sorted(unsupported_options))}"
            )
        _run_job(build_session(spark_conf), job, args)
