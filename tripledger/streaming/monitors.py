"""Streaming metrics and alerts. Each function returns a stream writer that targets a table store.

Input may arrive out of order and late data is never dropped, so state does not expire. Start
the writers with `start_stream`, which keeps that state off-heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripledger.feeds import FeedLines
from tripledger.functions.aggregates import row_count, total
from tripledger.intake.checks import unreadable_files
from tripledger.matching.charges import find_double_billing
from tripledger.runtime import run_concurrently
from tripledger.sinks.store import Store
from tripledger.sources.records import OK, explode_records, parse_files
from tripledger.sources.tables import typed_lines
from tripledger.streaming.portions import build_store_writer, build_upsert_writer

# Per-file SQL expressions that are summed into the daily ingestion metrics.
_INGESTION_METRICS = {
    "files": "1L",
    "bytes": "bigint(length(file_bytes))",
    "unreadable_files": f"bigint(status <> '{OK}')",
    "records": "bigint(coalesce(array_size(records), 0))",
}


def take_in_files(files: DataFrame, folder: str) -> DataStreamWriter:
    """Ingest files into ``records``, ``quarantine`` unreadable ones, update ``daily`` metrics."""
    key_columns = ["feed", "day"]

    def write_batch(parsed_df: DataFrame, store: Store) -> None:
        metrics_df = parsed_df.selectExpr(
            "feed",
            "date(received_at) AS day",
            *[f"{expr} AS {name}" for name, expr in _INGESTION_METRICS.items()],
        )
        if "daily" in store:
            batch_keys_df = metrics_df.select(*key_columns).distinct()
            metrics_df = metrics_df.unionByName(
                store.read("daily").join(batch_keys_df, key_columns, "left_semi")
            )
        daily_df = metrics_df.groupBy(*key_columns).agg(
            *[F.sum(name).alias(name) for name in _INGESTION_METRICS]
        )
        run_concurrently(
            store.spark,
            lambda: store.append("records", explode_records(parsed_df)),
            lambda: store.append("quarantine", unreadable_files(parsed_df)),
            lambda: store.upsert("daily", daily_df, key_columns),
        )

    return build_store_writer(parse_files(files), folder, write_batch)


def track_rolling_spend(
    streams: FeedLines, folder: str, window_weeks: int = 4
) -> DataStreamWriter:
    """Upsert spend per cost centre into ``periods``, in sliding windows of ``window_weeks`` weeks.

    A window starts every Monday. Windows use date arithmetic, because Spark's time windows would
    shift with the session time zone.
    """
    key_columns = ["cost_centre", "period_start"]
    periods_df = (
        typed_lines(streams, "cost_centre", "posting_date", "net")
        .selectExpr(
            "cost_centre",
            "net",
            "trunc(posting_date, 'week') AS monday",
            f"explode(IF(posting_date IS NULL, NULL, sequence(0, {window_weeks - 1}))) AS weeks_back",
        )
        .withColumn("period_start", F.expr("date_sub(monday, 7 * weeks_back)"))
        .groupBy(*key_columns)
        .agg(
            row_count("lines"),
            total("net").alias("net"),
            F.expr("max(net) AS largest_net"),
        )
    )
    return build_upsert_writer(periods_df, folder, "periods", key_columns)


def register_versions(uploads: DataFrame, folder: str) -> DataStreamWriter:
    """Deduplicate the upload log and upsert each statement's version summary into ``register``."""
    key_columns = ["feed", "file_name"]
    versions_df = (
        uploads.dropDuplicates(["file_id"])
        .groupBy(*key_columns)
        .agg(
            row_count("versions"),
            F.expr("min(file_id) AS first_file_id"),
            F.expr("max(file_id) AS current_file_id"),
            F.expr("max_by(date(received_at), file_id) AS current_day"),
        )
    )
    return build_upsert_writer(versions_df, folder, "register", key_columns)


def alert_double_billing(
    invoice_lines: DataFrame, expense_lines: DataFrame, folder: str, spread: int = 2
) -> DataStreamWriter:
    """Append to ``alerts`` as soon as the same hotel charge has arrived on both streams.

    Spark does not handle skew in stream-stream joins, so each join key is salted across ``spread``
    squared state partitions, which multiplies the state size by ``spread``. The value of ``spread``
    must not change between restarts.
    """
    alerts_df = find_double_billing(invoice_lines, expense_lines, spread=spread)
    return build_store_writer(
        alerts_df, folder, lambda batch_df, store: store.append("alerts", batch_df)
    )
