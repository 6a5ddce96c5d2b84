"""Command-line interface: ``python -m tripledger <command>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tripledger.feeds import FEEDS_BY_NAME
from tripledger.intake.batches import FAILED, run_batches
from tripledger.intake.single_run import export_clean_statement, post_statements
from tripledger.journals.card import BASIC_CARD
from tripledger.plans import (
    audits,
    estimates,
    files,
    journals,
    ledger,
    matching,
    models,
    reports,
    streams,
)
from tripledger.runtime import session_builder
from tripledger.sinks.tables import write_table

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        journals,
        files,
        ledger,
        audits,
        reports,
        matching,
        estimates,
        models,
        streams,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

_JOURNALS = {**FEEDS_BY_NAME, "card_basic": BASIC_CARD}

# Parsers for job setting values, keyed by the parameter's type annotation.
_SETTING_PARSERS: dict[str, Callable[[str], object]] = {
    "str": str,
    "int": int,
    "bool": lambda text: {"true": True, "false": False}[text.lower()],
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
}


def _post(spark: SparkSession, options: argparse.Namespace) -> int:
    feed = _JOURNALS[options.feed]
    run = post_statements(
        spark, feed, options.files, options.output, strict=not options.lenient
    )
    run.preview.filter("section = 'head'").drop("section").show(truncate=False)
    for name, count in run.counts.items():
        print(f"{name.replace('_', ' ')}: {count}")
    run.workbooks.select("path", "entries").show(truncate=False)
    return 0


def _clean(spark: SparkSession, options: argparse.Namespace) -> int:
    workbooks_df = export_clean_statement(spark, options.file, options.output)
    workbooks_df.select("path", "entries").show(truncate=False)
    return 0


def _batches(spark: SparkSession, options: argparse.Namespace) -> int:
    run_log_df = run_batches(
        spark,
        options.inbox,
        options.output,
        options.feed,
        replace=options.replace,
        salvage=options.salvage,
    )
    run_log_df.groupBy("feed", "status").count().orderBy("feed", "status").show(
        truncate=False
    )
    failed_df = run_log_df.filter(f"status = '{FAILED}'").select(
        "feed", "batch_id", "error", "reason"
    )
    if failed_df.isEmpty():
        return 0
    failed_df.show(truncate=False)
    return 1


def _get_job_settings(job: Callable[..., DataFrame]) -> dict[str, inspect.Parameter]:
    """Return a job's parameters, excluding the Spark session and data directory."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _parse_settings(
    job: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, object]:
    params, values = _get_job_settings(job), {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in params:
            raise SystemExit(
                f"The settings of {job.__name__} are: {', '.join(params) or 'none'}"
            )
        values[name] = _SETTING_PARSERS[
            params[name].annotation.removesuffix(" | None")
        ](raw_value)
    return values


def _format_job_help(name: str, job: Callable[..., DataFrame]) -> str:
    settings = [
        f"[{setting.name}={setting.default}]"
        for setting in _get_job_settings(job).values()
    ]
    return f"{' '.join([name, *settings])}\n    {inspect.getdoc(job).splitlines()[0]}"


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    job = JOBS[options.job]
    result_df = job(spark, options.data_dir, **_parse_settings(job, options.settings))
    if options.result:
        result_df = write_table(result_df, options.result)
    result_df.show()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripledger")
    subparsers = parser.add_subparsers(required=True)

    post = subparsers.add_parser(
        "post", help="turn statement files into a journal and a workbook"
    )
    post.add_argument("feed", choices=_JOURNALS)
    post.add_argument("output", help="a new folder for the journal and the workbook")
    post.add_argument(
        "files", nargs="+", help="CSV files or glob patterns, in posting order"
    )
    post.add_argument(
        "--lenient", action="store_true", help="accept bad card dates and accounts"
    )
    post.set_defaults(command=_post)

    clean = subparsers.add_parser(
        "clean", help="turn a hotel statement into a readable workbook"
    )
    clean.add_argument("output", help="the folder for the workbook")
    clean.add_argument("file", help="a CSV file with German headers")
    clean.set_defaults(command=_clean)

    batches = subparsers.add_parser(
        "batches", help="post an inbox; exits with 1 if a batch failed"
    )
    batches.add_argument(
        "inbox", help="a folder of feed=<feed>/batch=<id>/<file id>_<name>"
    )
    batches.add_argument(
        "output", help="the folder for journals, workbooks and run logs"
    )
    batches.add_argument("--feed", choices=FEEDS_BY_NAME, help="run only this feed")
    batches.add_argument(
        "--replace", action="store_true", help="run finished batches again"
    )
    batches.add_argument("--salvage", action="store_true", help="mend damaged files")
    batches.set_defaults(command=_batches)

    run = subparsers.add_parser(
        "run",
        help="run a job on the Parquet tables",
        epilog="\n".join(_format_job_help(name, job) for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    run.add_argument("job", choices=JOBS, metavar="job", help="one of the jobs below")
    run.add_argument("data_dir", help="the folder of the input tables")
    run.add_argument(
        "settings", nargs="*", metavar="name=value", help="the job's own settings"
    )
    run.add_argument("--result", help="a new folder in which to save the job's result")
    run.set_defaults(command=_run)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    return options.command(session_builder().getOrCreate(), options)
