"""The outbox: one current journal workbook per batch, at ``<feed>/<batch id>/<standard name>.xlsx``.

Unlike in a batch run, completed batches can still be updated. Each run syncs the outbox with the
current state of the inbox and posts only the batches whose files have changed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.feeds import FEEDS, Feed, filter_by_feed
from tripledger.functions.aggregates import total
from tripledger.intake.batches import build_batch_journals, validate_batches
from tripledger.ledger.exports import write_journal_workbooks
from tripledger.operators.ordering import BATCH_ORDER
from tripledger.operators.rows import lookup_join, union_by_name
from tripledger.runtime import cached, staged, run_concurrently
from tripledger.sinks.store import Store
from tripledger.sinks.workbooks import empty_superseded
from tripledger.sources.inbox import read_inbox
from tripledger.sources.records import extract_feed_lines, parse_files

_BATCH = ["batch_id", "feed"]
_VERSION = [*_BATCH, "fingerprint"]


def get_outbox_store(spark: SparkSession, outbox: str) -> Store:
    """Return the store that holds the ``manifest`` of the outbox's current workbooks."""
    return Store(spark, f"{outbox}/_manifest")


def publish_outbox(spark: SparkSession, inbox: str, outbox: str) -> DataFrame:
    """Publish a workbook for every valid batch in the inbox, and empty stale workbooks.

    Unchanged workbooks and unrelated files are not modified. Rerun to recover from an interruption.

    Returns:
        Per ``batch_id, feed``: the ``change`` (``added``, ``replaced``, ``kept``, ``withdrawn`` or
        ``none``), and the relative ``path``, ``entries`` and ``total`` of its current workbook.
    """
    store = get_outbox_store(spark, outbox)
    previous = store.read("manifest") if "manifest" in store else None
    with cached(read_inbox(spark, inbox)) as files:
        file_hash = "xxhash64(file_id, fault, sha2(file_bytes, 256))"
        fingerprint = F.expr(f"sum(CAST({file_hash} AS decimal(20))) AS fingerprint")
        versions = staged(files.groupBy(*_BATCH).agg(fingerprint))
        unchanged = []
        if previous is not None:
            unchanged = [_invalidate_changed_workbooks(store, versions)]
            files = lookup_join(
                files, unchanged[0].select(*_BATCH), _BATCH, "left_anti"
            )
        with cached(parse_files(files).drop("file_bytes")) as parsed:
            written = run_concurrently(
                spark, *[partial(_export, parsed, feed, outbox) for feed in FEEDS]
            )

    current = store.replace(
        "manifest",
        union_by_name([union_by_name(written).join(versions, _BATCH), *unchanged]),
    )
    run_concurrently(
        spark,
        *[partial(_clear_stale_workbooks, current, feed, outbox) for feed in FEEDS],
    )
    store.commit()
    return _summarize_changes(versions, previous or current.filter("false"), current)


def _invalidate_changed_workbooks(store: Store, versions: DataFrame) -> DataFrame:
    """Set outdated manifest fingerprints to null, commit, and return the unchanged entries.

    If this run is interrupted, invalidated workbooks are rewritten even if their files are reverted.
    """
    current_versions = versions.selectExpr(*_VERSION, "fingerprint AS confirmed")
    joined = (
        store.read("manifest")
        .join(current_versions, _VERSION, "left")
        .drop("fingerprint")
    )
    manifest = store.replace(
        "manifest", joined.withColumnRenamed("confirmed", "fingerprint")
    )
    store.commit()
    return manifest.filter("fingerprint IS NOT NULL")


def _export(parsed: DataFrame, feed: Feed, outbox: str) -> DataFrame:
    lines = staged(extract_feed_lines(parsed, feed))
    batches = staged(validate_batches(parsed, lines, feed))
    journal = staged(build_batch_journals(lines, batches, feed))
    valid_batch_ids = batches.filter("error IS NULL").select("batch_id")
    manifest = write_journal_workbooks(
        journal, feed, f"{outbox}/{feed.name}", BATCH_ORDER, valid_batch_ids
    )
    return manifest.withColumn("path", F.substr("path", F.lit(len(outbox) + 2)))


def _clear_stale_workbooks(manifest: DataFrame, feed: Feed, outbox: str) -> None:
    paths = filter_by_feed(manifest, feed).select(
        F.concat(F.lit(f"{outbox}/"), "path").alias("path")
    )
    empty_superseded(f"{outbox}/{feed.name}", paths)


def _summarize_changes(
    versions: DataFrame, previous: DataFrame, current: DataFrame
) -> DataFrame:
    previous_state = previous.selectExpr(*_BATCH, "struct(fingerprint) AS before")
    current_state = current.withColumn("now", F.struct("fingerprint"))
    change_expr = """CASE WHEN max(now) IS NULL THEN IF(max(before) IS NULL, 'none', 'withdrawn')
                     WHEN max(before) IS NULL THEN 'added'
                     ELSE IF(max(before) = max(now), 'kept', 'replaced') END AS change"""
    return (
        union_by_name([versions, previous_state, current_state])
        .groupBy(*_BATCH)
        .agg(
            F.expr(change_expr),
            F.expr("min_by(path, book_no) AS path"),
            F.expr("sum(entries) AS entries"),
            F.when(F.count("path") > 0, total("total")).alias("total"),
        )
    )
