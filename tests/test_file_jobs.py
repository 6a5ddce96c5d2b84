"""Tests comparing the file-based jobs with plain Python reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import datetime
from inspect import signature
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests import by_hand, making
from tests.comparing import assert_same_records, assert_same_rows
from tripledger.cli import JOBS
from tripledger.feeds import CARD, FEEDS, FEEDS_BY_NAME, HOTEL_FEEDS
from tripledger.headers import CARD_NUMERIC_COLUMNS, ENGLISH_NAMES
from tripledger.intake.batches import get_feed_store
from tripledger.journals.postings import LEGS, journal_labels
from tripledger.plans import files
from tripledger.sinks.store import Store

HOTELS = [feed.name for feed in HOTEL_FEEDS]


@dataclass
class Runs:
    """Concurrent runs of all file-based jobs on one data directory."""

    data_dir: str
    folder: Path
    futures: dict

    def __getitem__(self, job: str) -> tuple[DataFrame, str]:
        return self.futures[job].result(), str(self.folder / job)

    @property
    def files(self) -> list[by_hand.Statement]:
        return by_hand.load_statements(self.data_dir)

    def broken(self, feeds=None) -> list[tuple]:
        selected = [file for file in self.files if feeds is None or file.feed in feeds]
        return [
            (file.file_id, file.status, file.content)
            for file in selected
            if file.status != "ok"
        ]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def runs(request, spark, pool, tmp_path_factory) -> Runs:
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    output_dir = tmp_path_factory.mktemp("output")
    futures = {}
    for name, job in JOBS.items():
        if job.__module__ == files.__name__ or name == "stream_file_intake":
            output_args = (
                [str(output_dir / name)]
                if "output" in signature(job).parameters
                else []
            )
            futures[name] = pool.submit(job, spark, data_dir, *output_args)
    return Runs(data_dir, output_dir, futures)


@pytest.fixture(scope="module")
def journals(runs) -> dict[tuple[int, str], list[dict]]:
    """Return the expected postings for each batch that passes validation."""
    return {
        (batch_id, feed): by_hand.expected_batch_journal(FEEDS_BY_NAME[feed], batch)
        for (batch_id, feed), batch in by_hand.batches(runs.data_dir).items()
        if by_hand.expected_batch_error(batch) is None
    }


def expected_records(files) -> list[tuple]:
    return [
        (file.file_id, *record)
        for file in files
        for record in enumerate(file.records, 1)
    ]


def collect_quarantined(df: DataFrame) -> list[tuple]:
    return [(row.file_id, row.reason, bytes(row.file_bytes)) for row in df.collect()]


def journal_order(posting: dict) -> tuple:
    invoice_key = "" if posting["leg"] == "detail" else posting["invoice_key"]
    return (
        LEGS.index(posting["leg"]),
        invoice_key,
        posting["file_id"],
        posting["record_no"],
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_each_batch_gets_its_own_journal_and_workbook(spark, runs, journals, feed):
    result, output = runs[f"{feed.name}_files_to_journal"]
    expected = {
        batch_id: rows
        for (batch_id, name), rows in journals.items()
        if name == feed.name
    }
    assert_same_records(
        result, [posting for rows in expected.values() for posting in rows]
    )

    workbooks = get_feed_store(spark, output, feed).read("workbooks").collect()
    assert sorted(workbook.batch_id for workbook in workbooks) == sorted(expected)
    for workbook in workbooks:
        ordered = sorted(expected[workbook.batch_id], key=journal_order)
        entries = [
            tuple(posting[name] for name in journal_labels(feed)) for posting in ordered
        ]
        labels = tuple(journal_labels(feed).values())
        assert by_hand.read_workbook(workbook.path) == (feed.sheet, [labels, *entries])


def test_run_report_includes_entry_counts_and_errors(runs, journals):
    expected = []
    for key, batch in by_hand.batches(runs.data_dir).items():
        if error := by_hand.expected_batch_error(batch):
            expected.append((*key, len(batch), "failed", error, *[None] * 5))
            continue
        payable = sum(posting["posting_type"] == "AP" for posting in journals[key])
        tax = sum(posting["account_code"] == 1910 for posting in journals[key])
        total = len(journals[key])
        counts = (
            len(expected_records(batch)),
            payable,
            tax,
            total - payable - tax,
            total,
        )
        expected.append((*key, len(batch), "done", None, *counts))
    assert_same_rows(runs["batch_run_report"][0], expected)


def test_outbox_reports_changes_and_contains_current_workbooks(runs, journals):
    result, output = runs["batch_workbook_outbox"]
    file_rows = making.read_rows(runs.data_dir, "statement_files")
    initial_ids = {
        row["file_id"] for row in file_rows if row["received_at"] < datetime(2025, 7, 1)
    }
    expected = []
    for (batch_id, feed), batch in by_hand.batches(runs.data_dir).items():
        was_done = (
            batch[0].file_id in initial_ids
            and by_hand.expected_batch_error(batch[:1]) is None
        )
        if (postings := journals.get((batch_id, feed))) is None:
            expected.append(
                (batch_id, feed, "withdrawn" if was_done else "none", None, None, None)
            )
            continue
        change = "added" if not was_done else "kept" if len(batch) == 1 else "replaced"
        path = f"{feed}/{batch_id}/{FEEDS_BY_NAME[feed].workbook}.xlsx"
        amounts = [posting["amount"] for posting in sorted(postings, key=journal_order)]
        expected.append(
            (batch_id, feed, change, path, len(amounts), sum(filter(None, amounts)))
        )
        assert [
            row[7] for row in by_hand.read_workbook(f"{output}/{path}")[1][1:]
        ] == amounts
    assert_same_rows(result, expected)


def test_batch_files_are_unioned_by_name_unless_corrupt(spark, runs):
    def get_column_keys(file: by_hand.Statement) -> list[tuple[str, int]]:
        names = [
            expected_column_name(FEEDS_BY_NAME[file.feed], header)
            for header in file.headers
        ]
        return [(name, names[:index].count(name)) for index, name in enumerate(names)]

    expected = []
    for key, batch in by_hand.batches(runs.data_dir).items():
        if key[1] not in FEEDS_BY_NAME:
            continue
        if corrupt_files := [file for file in batch if file.status != "ok"]:
            expected += [
                (*key, file.file_id, 0, None, file.status) for file in corrupt_files
            ]
            continue
        all_columns = dict.fromkeys(
            column for file in batch for column in get_column_keys(file)
        )
        expected.append(
            (*key, batch[0].file_id, 0, [name for name, _ in all_columns], None)
        )
        for file in batch:
            for record_no, cells in enumerate(file.records, 1):
                aligned = all_columns | dict(zip(get_column_keys(file), cells))
                expected.append(
                    (*key, file.file_id, record_no, list(aligned.values()), None)
                )
    result, output = runs["statement_batch_stack"]
    assert_same_rows(result, expected)
    corrupt_df = Store(spark, output).read("damaged_files").select("file_id", "reason")
    assert_same_rows(corrupt_df, [file[:2] for file in runs.broken(FEEDS_BY_NAME)])


def test_parses_records_and_reports_unreadable_files(spark, runs):
    result, output = runs["statement_records"]
    assert_same_rows(result, expected_records(runs.files))
    unreadable_df = spark.read.parquet(f"{output}/unreadable_files").select(
        "file_id", "reason"
    )
    assert_same_rows(unreadable_df, [file[:2] for file in runs.broken()])


def test_validates_files_and_quarantines_corrupt_ones(spark, runs):
    expected, original_ids = [], {}
    for file in runs.files:
        original_id = original_ids.setdefault((file.feed, file.content), file.file_id)
        feed = FEEDS_BY_NAME.get(file.feed)
        required = feed.required if feed else []
        missing = sorted(
            feed.headers[name] for name in required if file.place(name) is None
        )
        profile = (
            (len(file.headers), len(file.records), missing)
            if file.headers
            else [None] * 3
        )
        duplicate_of = None if original_id == file.file_id else original_id
        expected.append((file.file_id, file.feed, file.status, *profile, duplicate_of))
    result, output = runs["statement_file_check"]
    assert_same_rows(result, expected)
    assert_same_rows(
        collect_quarantined(spark.read.parquet(f"{output}/quarantine")), runs.broken()
    )


def expected_column_name(feed, header: str) -> str:
    if feed is CARD:
        return header.replace("Order No", "Activity Code").replace(
            "Action No", "Account Code"
        )
    return ENGLISH_NAMES[header] if header in feed.headers.values() else header


def test_layouts_report_differences_from_most_common_headers(runs):
    expected = []
    for feed in FEEDS:
        ids_by_layout = defaultdict(list)
        for file in runs.files:
            if file.feed == feed.name and file.status == "ok":
                ids_by_layout[tuple(file.headers)].append(file.file_id)
        baseline = set(
            max(ids_by_layout, key=lambda layout: len(ids_by_layout[layout]))
        )
        for layout, file_ids in ids_by_layout.items():
            names = [expected_column_name(feed, header) for header in layout]
            differences = sorted(set(layout) - baseline), sorted(baseline - set(layout))
            expected.append(
                (feed.name, file_ids[0], len(file_ids), layout, names, *differences)
            )
    assert_same_rows(runs["statement_layouts"][0], expected)


@pytest.mark.parametrize(
    ("job", "feeds", "numbers"),
    [
        ("card_files_load", ["card"], CARD_NUMERIC_COLUMNS),
        ("hotel_files_load", HOTELS, ()),
    ],
)
def test_landing_loads_lines_and_quarantines_corrupt_files(
    spark, runs, job, feeds, numbers
):
    result, output = runs[job]
    lines = [line for file in runs.files if file.feed in feeds for line in file.lines()]
    typed = [
        line | {name: by_hand.parse_comma_decimal(line[name]) for name in numbers}
        for line in lines
    ]
    assert_same_records(result, typed)
    quarantine_df = Store(spark, f"{output}/landing").read("quarantine")
    assert_same_rows(collect_quarantined(quarantine_df), runs.broken(feeds))


def test_exports_cleaned_statements_and_reports_name_collisions(spark, runs):
    result, output = runs["clean_statement_export"]
    expected, collisions = [], set()
    for file in [file for file in runs.files if file.feed in HOTELS]:
        names = [ENGLISH_NAMES.get(header, header) for header in file.headers]
        collisions |= {
            (file.file_id, name) for name in names if name and names.count(name) > 1
        }
        if file.records:
            non_empty = [
                i
                for i, column in enumerate(zip(*file.records))
                if set(column) != {None}
            ]
            sheet = [tuple(row[i] for i in non_empty) for row in [names, *file.records]]
            expected += [(file.file_id, *row) for row in enumerate(sheet)]
            assert (
                by_hand.read_workbook(f"{output}/workbooks/{file.file_id}.xlsx")[1]
                == sheet
            )
    assert_same_rows(result, expected)
    collisions_df = spark.read.parquet(f"{output}/name_collisions")
    assert_same_rows(collisions_df.select("file_id", "name"), collisions)


def test_streaming_intake_outputs_daily_metrics_records_and_quarantine(spark, runs):
    daily_metrics = defaultdict(Counter)
    for row in making.read_rows(runs.data_dir, "statement_files"):
        file = by_hand.statement(row)
        daily_metrics[file.feed, row["received_at"].date()].update(
            files=1,
            bytes=len(file.content),
            unreadable_files=int(file.status != "ok"),
            records=len(file.records),
        )
    result, output = runs["stream_file_intake"]
    assert_same_rows(
        result, [(*key, *metrics.values()) for key, metrics in daily_metrics.items()]
    )
    assert_same_rows(Store(spark, output).read("records"), expected_records(runs.files))
    assert_same_rows(
        collect_quarantined(Store(spark, output).read("quarantine")), runs.broken()
    )


def test_salvage_covers_corrupt_files_from_every_feed(runs):
    problems_by_file = {
        row.file_id: row.problems for row in runs["broken_file_salvage"][0].collect()
    }
    for file_id, status, _ in runs.broken(FEEDS_BY_NAME):
        assert status == "no_header" or status in problems_by_file[file_id]
