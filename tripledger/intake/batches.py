"""Batch runs: build a journal and workbook from each set of files uploaded together.

Batches are logically independent, but all batches of a feed share one Spark plan, with the batch
id as part of every key. A batch that fails validation is logged and produces no postings.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger import filesystem
from tripledger.feeds import CARD, FEEDS, FEEDS_BY_NAME, Feed, filter_by_feed
from tripledger.functions.aggregates import row_count
from tripledger.functions.reading import day_month_year, integer_code, is_unparseable
from tripledger.intake.checks import (
    FILE_ERROR_SQL,
    missing_names_sql,
    header_mask,
    missing_headers,
)
from tripledger.intake.salvage import (
    FRAGMENT,
    INTACT,
    parse_and_salvage,
    postable_cells,
    get_recovered_records,
)
from tripledger.journals.combined import build_feed_journal
from tripledger.journals.hotel import ABSENT_COLUMNS
from tripledger.journals.postings import journal_stats
from tripledger.ledger.exports import write_journal_workbooks
from tripledger.operators.ordering import BATCH_ORDER
from tripledger.operators.rows import lookup_join, union_by_name
from tripledger.runtime import cached, checkpoint_reliably, staged, run_concurrently
from tripledger.sinks.store import DELETED, Store
from tripledger.sinks.workbooks import empty_superseded
from tripledger.sources.inbox import read_inbox_in_chunks
from tripledger.sources.records import (
    OK,
    extract_feed_lines,
    numbered_cells,
    parse_files,
)

DONE = "done"
FAILED = "failed"

# Input bytes processed per commit, which bounds the work lost if a run is interrupted.
COMMIT_BYTES = 256 << 30

# Card columns whose unparseable values fail the batch, in order of error precedence.
_STRICT_CARD_CELLS = {
    "bad_account": ("action_no", integer_code),
    "bad_date": ("invoice_date", day_month_year),
}

_COUNT_COLUMNS = (
    "records",
    "payable_entries",
    "tax_entries",
    "detail_entries",
    "total_entries",
)


def _find_first_invalid_cells(lines: DataFrame) -> DataFrame:
    agg_exprs = []
    for error, (column, parser) in _STRICT_CARD_CELLS.items():
        message = F.format_string(
            f"file %d, record %d: unreadable {column} '%s'",
            "file_id",
            "record_no",
            column,
        )
        position = F.when(is_unparseable(parser, column), F.expr(BATCH_ORDER.position))
        agg_exprs.append(
            F.min_by(F.when(F.isnotnull(position), message), position).alias(error)
        )
    return lines.groupBy("batch_id").agg(*agg_exprs)


def validate_batches(parsed: DataFrame, lines: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per batch of ``feed`` with file and record counts, ``error`` and ``reason``.

    ``reason`` identifies the first invalid file or cell, or lists all missing headers.
    """
    file_error = f"struct(file_id, {FILE_ERROR_SQL} AS text)"
    batches = (
        filter_by_feed(parsed, feed)
        .groupBy("batch_id", "feed")
        .agg(
            row_count("files"),
            F.expr("sum(array_size(records)) AS records"),
            F.expr(f"bit_or({header_mask(feed)}) AS present"),
            F.expr(
                f"min(IF(status = '{OK}', NULL, {file_error})).text AS unreadable_file"
            ),
        )
        .selectExpr(
            "*",
            f"nullif(array_join({missing_headers(feed, 'present')}, ', '), '') AS missing_header",
        )
    )
    errors = ["unreadable_file", "missing_header"]
    if feed.name == CARD.name:
        batches = batches.join(_find_first_invalid_cells(lines), "batch_id", "left")
        errors += _STRICT_CARD_CELLS
    error_cases = " ".join(
        f"WHEN {error} IS NOT NULL THEN '{error}'" for error in errors
    )
    return batches.selectExpr(
        "batch_id",
        "feed",
        "files",
        "records",
        f"CASE {error_cases} END AS error",
        f"coalesce({', '.join(errors)}) AS reason",
        f"{missing_names_sql(feed.headers, 'present')} AS {ABSENT_COLUMNS}",
    )


def build_batch_journals(lines: DataFrame, batches: DataFrame, feed: Feed) -> DataFrame:
    """Build journals for the batches that passed `validate_batches`."""
    valid_batches = batches.filter("error IS NULL").select("batch_id", ABSENT_COLUMNS)
    return build_feed_journal(
        feed, lookup_join(lines, valid_batches, ["batch_id"]), BATCH_ORDER
    )


def _build_run_log(batches: DataFrame) -> DataFrame:
    existing_cols = set(batches.columns)
    count_exprs = [
        f"IF(error IS NULL, coalesce({name if name in existing_cols else 'NULL'}, 0L), NULL) AS {name}"
        for name in _COUNT_COLUMNS
    ]
    status_expr = f"IF(error IS NULL, '{DONE}', '{FAILED}') AS status"
    return batches.selectExpr(
        "batch_id", "feed", "files", status_expr, "error", *count_exprs, "reason"
    )


def _add_repair_summary(batches: DataFrame, repairs: DataFrame) -> DataFrame:
    """Report the counts of repaired records and excluded fragments in a valid batch's ``reason``."""
    summary_expr = f"""format_string('records mended: %d, fragments not posted: %d',
        count_if(repair <> '{FRAGMENT}'), count_if(repair = '{FRAGMENT}')) AS note"""
    joined = batches.join(
        repairs.groupBy("batch_id").agg(F.expr(summary_expr)), "batch_id", "left"
    )
    return joined.withColumn("reason", F.coalesce("reason", "note"))


def post_batches(
    parsed: DataFrame, feed: Feed, store: Store, salvage: bool = False
) -> None:
    """Process the batches of one feed and commit the results to the tables in ``store``.

    Writes postings to ``journal``, each valid batch's workbook manifest to ``workbooks``, and each
    batch's status and counts to ``run_log``. With ``salvage``, also writes all repaired records,
    with their extra cells, and all fragments to ``repairs``. ``parsed`` should be cached.
    """
    split_fn = postable_cells if salvage else numbered_cells
    lines = checkpoint_reliably(extract_feed_lines(parsed, feed, split=split_fn))
    batches = staged(validate_batches(parsed, lines, feed))
    journal = store.append("journal", build_batch_journals(lines, batches, feed))
    valid_batch_ids = batches.filter("error IS NULL").select("batch_id")
    if salvage:
        repairs = get_recovered_records(filter_by_feed(parsed, feed)).filter(
            f"repair <> '{INTACT}'"
        )
        repairs = store.append(
            "repairs", lookup_join(repairs, valid_batch_ids, ["batch_id"], "left_semi")
        )
        batches = _add_repair_summary(batches, repairs)
    run_log = _build_run_log(
        batches.join(journal_stats(journal, "batch_id"), "batch_id", "left")
    )
    folder = _workbook_folder(store)
    run_concurrently(
        store.spark,
        lambda: store.upsert("run_log", run_log, ["batch_id", "feed"]),
        lambda: store.append(
            "workbooks",
            write_journal_workbooks(
                journal, feed, folder, BATCH_ORDER, valid_batch_ids
            ),
        ),
    )
    store.commit()


def _workbook_folder(store: Store) -> str:
    return f"{store.folder}/workbooks"


def _reject_unknown_feeds(parsed: DataFrame, store: Store) -> None:
    batches = (
        parsed.filter(~F.col("feed").isin(*FEEDS_BY_NAME))
        .groupBy("batch_id", "feed")
        .agg(
            row_count("files"),
            F.lit("unknown_feed").alias("error"),
            F.lit(f"the feeds are {', '.join(FEEDS_BY_NAME)}").alias("reason"),
        )
    )
    store.upsert("run_log", _build_run_log(batches), ["batch_id", "feed"])
    store.commit()


def get_feed_store(spark: SparkSession, output_dir: str, feed: Feed) -> Store:
    """Return the store `run_batches` uses for a feed's ``journal``, ``workbooks`` and ``run_log``."""
    return Store(spark, f"{output_dir}/{feed.name}")


def run_batches(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    feed: str | None = None,
    *,
    replace: bool = False,
    salvage: bool = False,
    commit_bytes: int = COMMIT_BYTES,
) -> DataFrame:
    """Run every batch in the inbox through its feed's job and return the full run log.

    Batches are processed in chunks, and each feed commits each chunk independently. Completed
    batches are skipped without being read and failed ones are retried, so repeating the call
    resumes an interrupted run. A file added to a completed batch is ignored unless ``replace`` is
    set. An unrecognized file fails its batch, or is logged without a batch id.

    Args:
        spark: the Spark session.
        inbox: the directory of uploaded files; see `tripledger.sources.inbox`.
        output_dir: the directory for journals, workbooks and run logs.
        feed: if set, process only the feed with this name.
        replace: reprocess completed batches too, and overwrite all previous output.
        salvage: repair malformed files instead of failing their batches.
        commit_bytes: the approximate input size of each chunk, in bytes.
    """
    feed_specs = [spec for spec in FEEDS if feed in (None, spec.name)]
    stores = [get_feed_store(spark, output_dir, spec) for spec in feed_specs]
    jobs = [partial(post_batches, feed=spec, salvage=salvage) for spec in feed_specs]
    stores_with_workbooks = [
        s for s in stores if filesystem.exists(spark, _workbook_folder(s))
    ]
    if feed not in FEEDS_BY_NAME:
        stores.append(Store(spark, f"{output_dir}/unknown_feeds"))
        jobs.append(_reject_unknown_feeds)
    if replace:
        for store in stores:
            store.clear()

    run_logs = [_drop_failures(store) for store in stores if "run_log" in store]
    completed_batches = (
        union_by_name(run_logs).select("batch_id", "feed") if run_logs else None
    )
    feed_names = None if feed is None else [feed]
    parse_fn = parse_and_salvage if salvage else parse_files
    for files in read_inbox_in_chunks(
        spark, inbox, commit_bytes, feed_names, completed_batches
    ):
        with cached(parse_fn(files).drop("file_bytes")) as parsed:
            run_concurrently(
                spark, *[partial(job, parsed, store=s) for job, s in zip(jobs, stores)]
            )
    for store in stores_with_workbooks:
        empty_superseded(_workbook_folder(store), store.read("workbooks"))
    return union_by_name(store.read("run_log") for store in stores)


def _drop_failures(store: Store) -> DataFrame:
    """Delete failed batches from the run log and return the completed ones.

    Failed batches have either been fixed or will be logged again when the retry fails.
    """
    run_log = store.read("run_log")
    tombstones = run_log.filter(f"status = '{FAILED}'").withColumn(DELETED, F.lit(True))
    store.upsert("run_log", tombstones, ["batch_id", "feed"])
    return run_log.filter(f"status = '{DONE}'")
