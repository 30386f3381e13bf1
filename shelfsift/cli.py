"""The command line: ``python -m shelfsift JOB --input-dir TABLES --output-dir OUT``."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from shelfsift.plans import (
    audits,
    catalogue,
    changes,
    crawls,
    datasets,
    enrichment,
    estimates,
    extraction,
    fetch_log,
    outside,
    profiles,
    records,
    store,
    whole_runs,
)
from shelfsift.schemas import SOURCE_NAMES
from shelfsift.session import build_session
from shelfsift.settings import BOTH_SOURCES, RunOptions
from shelfsift.sources.versions import publish
from shelfsift.sources.web import WebClient
from shelfsift.streaming import ingest, ledgers, monitors
from shelfsift.workspace import write_table

_PIPELINE_MODULES = (whole_runs, datasets, catalogue, crawls)
_STEP_MODULES = (
    extraction,
    records,
    audits,
    profiles,
    changes,
    store,
    fetch_log,
    estimates,
    enrichment,
    outside,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (*_PIPELINE_MODULES, *_STEP_MODULES, ingest, ledgers, monitors)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    if "input_dir" in inspect.signature(function).parameters
}

# These jobs exit with a non-zero status if their result is empty.
_DATASET_JOBS = (
    "final_dataset",
    "custom_source_dataset",
    "partial_run_dataset",
    "crawl_to_dataset",
    "resumed_run",
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each option defaults to the ``SHELFSIFT_<OPTION>`` environment variable, if set."""
    jobs_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="shelfsift",
        description="Run one job. Each option can also be set in the environment, as in SHELFSIFT_DATABASE_URL.",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )

    def add_option(
        name: str, help_text: str, default: object = None, **kwargs: object
    ) -> None:
        resolved_default = (
            os.environ.get(f"SHELFSIFT_{name.upper().replace('-', '_')}") or default
        )
        parser.add_argument(
            f"--{name}", default=resolved_default, help=help_text, **kwargs
        )

    def add_flag(name: str, help_text: str) -> None:
        add_option(
            name, f"{help_text} (yes or no)", nargs="?", const=True, type=_yes_or_no
        )

    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    add_option("input-dir", "folder of the input tables")
    add_option(
        "output-dir",
        "folder to publish into; by default a new one under spark.checkpoint.dir",
    )
    add_option(
        "state-dir",
        "state, checkpoints, summaries or model that an earlier call published",
    )
    add_option("sources", "sources to take", choices=[*SOURCE_NAMES, BOTH_SOURCES])
    add_option(
        "max-pages", "page cap per site; it marks the run as incomplete", type=int
    )
    add_flag("with-details", "attach descriptions")
    add_flag(
        "use-state",
        "compare with the saved state and move it on; by default unless the run has a page cap",
    )
    add_flag(
        "use-store", "load the record table; by default unless the run has a page cap"
    )
    add_flag("obey-robots", "treat pages that robots rules forbid as failed")
    add_flag("resume", "go on from page checkpoints")
    add_flag("save-checkpoints", "publish new page checkpoints")
    add_option(
        "checkpoints-dir", "folder in which an earlier call published page checkpoints"
    )
    add_option("max-runs", "most runs that one call of a whole run handles", type=int)
    add_option(
        "redo-from", "finished run from which a whole run starts again", type=int
    )
    add_flag("catch-up", "redo the finished runs that rows have arrived for")
    add_option(
        "scheduled-job",
        "job whose runs to reopen or audit",
        choices=["delivered_run", "complete_run"],
    )
    add_option("scheduled-dir", "output folder of the scheduled job to audit")
    add_option("from-run", "first run to audit", type=int)
    add_option("run-id", "run that the partners' hand-over belongs to", type=int)
    add_option("audited-dir", "published folder of a dataset to audit")
    add_option(
        "quarantined-dir", "published folder whose quarantined pages to parse again"
    )
    add_option("store-dir", "record table to repair")
    add_option("failed-runs", "runs to repair, separated by commas", type=_run_ids)
    add_option("bad-runs", "runs to withdraw, separated by commas", type=_run_ids)
    add_option("delay-ms", "gap between live requests to one host", type=int)
    add_option("retries", "retries of a live request", type=int)
    add_option(
        "timeout",
        "seconds to wait for a live answer",
        WebClient.timeout_seconds,
        type=float,
    )
    add_option("database-url", "JDBC URL of the outside database")
    add_option(
        "log-level",
        "level of the library's own log",
        "INFO",
        choices=["DEBUG", "INFO", "WARNING", "ERROR"],
    )
    return parser


def _yes_or_no(text: str) -> bool:
    if text not in ("yes", "no"):
        raise argparse.ArgumentTypeError("must be yes or no")
    return text == "yes"


def _run_ids(text: str) -> list[int]:
    return list(map(int, text.split(",")))


def build_job_kwargs(args: argparse.Namespace) -> dict[str, object]:
    """Build the selected job's keyword arguments. Raises ValueError for missing, invalid or unsupported options."""
    options = RunOptions(
        **{field.name: getattr(args, field.name) for field in fields(RunOptions)}
    )
    if args.timeout <= 0:
        raise ValueError("timeout must be positive")
    parameters = inspect.signature(JOBS[args.job]).parameters
    if options != RunOptions() and "options" not in parameters:
        raise ValueError(f"{args.job} takes no run options")
    available_kwargs = {
        **vars(args),
        "options": options,
        "client": WebClient(args.timeout),
    }
    for name in available_kwargs.keys() & parameters.keys():
        if (
            available_kwargs[name] is None
            and parameters[name].default is inspect.Parameter.empty
        ):
            raise ValueError(f"{args.job} needs --{name.replace('_', '-')}")
    return {
        name: available_kwargs[name]
        for name in parameters
        if available_kwargs.get(name) is not None
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a job, show its first rows, and return the exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        job_kwargs = build_job_kwargs(args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfsift").setLevel(args.log_level)
    spark = spark or build_session()
    result = JOBS[args.job](spark, **job_kwargs)
    if args.output_dir and "output_dir" not in job_kwargs:
        with publish(spark, args.output_dir, args.job) as version_dir:
            result = write_table(result, f"{version_dir}/result")
    result.show()
    if "succeeded" in result.columns:
        return int(result.filter("succeeded").isEmpty())
    return int(args.job in _DATASET_JOBS and result.isEmpty())
