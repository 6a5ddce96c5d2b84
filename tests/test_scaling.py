"""Tests for query plan properties that affect scalability: skew, shuffles and column pruning."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests import making
from tripledger.feeds import CARD, HOTEL_EXPENSE, HOTEL_INVOICE
from tripledger.intake.cleaning import clean_statements
from tripledger.intake.salvage import salvage_records
from tripledger.journals.combined import build_feed_details, build_feed_journal
from tripledger.matching.charges import find_double_billing
from tripledger.operators.ordering import by_id, with_row_number
from tripledger.operators.rows import lookup_join
from tripledger.plans import journals, reports
from tripledger.sources.records import parse_files
from tripledger.sources.tables import read_lines


@pytest.fixture(scope="module")
def cluster_like(spark):
    """Return a session that simulates large tables: no auto-broadcast or partition coalescing."""
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.advisoryPartitionSizeInBytes": "100k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "shuffle.partitions": "64",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def max_partition_share(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy("task").count().collect()]
    return max(sizes) / sum(sizes)


def make_skewed_df(session, num_rows: int) -> DataFrame:
    return session.range(num_rows, numPartitions=16).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )


def test_lookup_join_splits_skewed_key_unlike_plain_join(cluster_like):
    skewed_df = make_skewed_df(cluster_like, 300_000)
    key_counts_df = skewed_df.groupBy("key").count()

    def measure_skew(joined_df: DataFrame) -> float:
        with_partition_id_df = joined_df.withColumn("task", F.spark_partition_id())
        return max_partition_share(with_partition_id_df.filter("id + count > 0"))

    assert measure_skew(skewed_df.join(key_counts_df, "key")) > 0.33
    assert measure_skew(lookup_join(skewed_df, key_counts_df, ["key"])) < 0.15


def test_global_row_numbering_is_distributed_across_partitions(cluster_like):
    numbered_df = with_row_number(cluster_like.range(1_000_000), by_id("id"), "place")
    partition_ids_df = numbered_df.filter("place = id + 1").select(
        F.spark_partition_id().alias("task")
    )
    assert partition_ids_df.count() == 1_000_000
    assert max_partition_share(partition_ids_df) < 0.25


def test_large_file_records_are_parsed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    text = "Name;Klasse\n" + "Roe\n" * 40_000
    cleaned_df = clean_statements(
        parse_files(making.files(session, making.file(1, text)))
    )
    salvaged_df = salvage_records(making.files(session, making.file(1, text + "a;b;c")))
    for records_df in (cleaned_df, salvaged_df):
        assert records_df.count() == 40_001
        assert (
            max_partition_share(records_df.withColumn("task", F.spark_partition_id()))
            < 0.55
        )


def test_sparse_column_is_kept_if_any_partition_has_a_value(cluster_like):
    text = "Name;NA;Klasse;Reiseziel\n" + "Roe;;null\n" * 12_000 + "Doe;x;;N/A\n"
    files_df = making.files(
        cluster_like, making.file(1, text), making.file(2, "Name;Klasse\n;NaN")
    )
    cleaned_df = clean_statements(parse_files(files_df)).filter(
        "record_no IN (0, 1, 12001)"
    )
    assert sorted(map(tuple, cleaned_df.collect())) == [
        (1, 0, ["Name", "NA"]),
        (1, 1, ["Roe", None]),
        (1, 12_001, ["Doe", "x"]),
        (2, 0, []),
        (2, 1, []),
    ]


def test_salting_distributes_skewed_charges_without_duplicate_pairs(cluster_like):
    charges = [
        {"traveller_name": "Roe", "travel_date": "1.1.2025", "gross_bc": "9"}
    ] * 100
    feed_dfs = (
        making.lines(cluster_like, feed, *charges)
        for feed in (HOTEL_INVOICE, HOTEL_EXPENSE)
    )
    pairs_df = find_double_billing(*feed_dfs, spread=3)
    assert pairs_df.count() == pairs_df.distinct().count() == 100 * 100
    assert (
        max_partition_share(pairs_df.withColumn("task", F.spark_partition_id())) < 0.3
    )


@pytest.mark.parametrize(
    "feed", [HOTEL_INVOICE, HOTEL_EXPENSE], ids=lambda feed: feed.name
)
def test_hotel_journal_has_one_shuffle_and_details_have_none(
    cluster_like, sample_dir, feed
):
    lines_df = read_lines(cluster_like, sample_dir, feed)
    assert (
        len(
            re.findall(
                r"\(\d+\) Exchange", get_query_plan(build_feed_journal(feed, lines_df))
            )
        )
        == 1
    )
    assert "Exchange" not in get_query_plan(build_feed_details(feed, lines_df))


def test_card_journal_shuffles_full_rows_once_and_uses_no_python_udfs(
    cluster_like, sample_dir
):
    plan = get_query_plan(
        build_feed_journal(CARD, read_lines(cluster_like, sample_dir, CARD))
    )
    shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", plan)
    assert sum("traveller_name" in columns for columns, _ in shuffles) == 1
    assert not any(
        "line_id" in columns
        for columns, partitioning in shuffles
        if "SinglePartition" in partitioning
    )
    assert not re.search("Python|Cartesian|Broadcast", plan)


def test_scan_prunes_unused_columns_and_pushes_down_filter(cluster_like, sample_dir):
    plan = get_query_plan(journals.card_payable_total(cluster_like, sample_dir))
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", schema) == [
        "line_id",
        "invoice_no",
        "item_no",
        "gross_amount",
    ]
    assert "PushedFilters: [IsNotNull(invoice_no)]" in plan


def test_trial_balance_prunes_unused_activity_columns(cluster_like, sample_dir):
    assert "service_line2" not in get_query_plan(
        reports.trial_balance_monthly(cluster_like, sample_dir)
    )
