"""Tests for failure handling in batch runs, landing and salvage, using synthetic corruption."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path
from random import Random

import pytest

from tests import awkward, by_hand, making
from tests.comparing import assert_same_rows, collect_rows
from tests.stopping import Stop, stop_after_commit, stop_before_commit
from tripledger import cli
from tripledger.feeds import HOTEL_INVOICE
from tripledger.intake.batches import get_feed_store, run_batches
from tripledger.intake.landing import land_hotel_files
from tripledger.intake.salvage import salvage_records
from tripledger.plans.files import statement_batch_stack
from tripledger.sinks.store import Store

HEADER = "Rechnungsnummer;Name;Rechnungsdatum;Kostenstelle;Netto(AbrW);MwSt(AbrW);Brutto(AW)\n"
LINE = "R1;Müller;1.2.2025;K1;10,00;0,70;10,70\n"
CELLS = ("R1", "Müller", "1.2.2025", "K1", "10,00", "0,70", "10,70")


def write_inbox_file(
    inbox: Path, batch_id: int, file_id: int, text: str, feed="hotel_invoice"
) -> str:
    batch_dir = inbox / f"feed={feed}" / f"batch={batch_id}"
    batch_dir.mkdir(parents=True, exist_ok=True)
    (batch_dir / f"{file_id}_export.csv").write_bytes(text.encode("iso-8859-15"))
    return str(inbox)


def test_restart_skips_completed_batches_and_retries_failed_ones(spark, tmp_path):
    inbox = write_inbox_file(tmp_path / "in", 1, 1, HEADER + LINE)
    output = str(tmp_path / "out")
    write_inbox_file(
        tmp_path / "in",
        2,
        2,
        "Rechnungsnummer;Rechnungsdatum;Netto(AbrW);MwSt(AbrW)\nR;;;\n",
    )
    with stop_before_commit(), pytest.raises(Stop):
        run_batches(spark, inbox, output, "hotel_invoice")
    assert "journal" not in get_feed_store(spark, output, HOTEL_INVOICE)

    log = run_batches(spark, inbox, output, "hotel_invoice")
    assert_same_rows(
        log.select("batch_id", "status", "reason"),
        [(1, "done", None), (2, "failed", "Brutto(AW), Kostenstelle")],
    )

    write_inbox_file(tmp_path / "in", 1, 1, '"would fail if it were read again')
    write_inbox_file(tmp_path / "in", 2, 2, HEADER + LINE + LINE)
    log = run_batches(spark, inbox, output, "hotel_invoice")
    journal = get_feed_store(spark, output, HOTEL_INVOICE).read("journal")
    assert_same_rows(log.select("batch_id", "total_entries"), [(1, 3), (2, 4)])
    assert_same_rows(journal.groupBy("batch_id").count(), [(1, 3), (2, 4)])


def test_restart_mid_feed_skips_committed_batches(spark, tmp_path):
    for batch_id in range(8):
        inbox = write_inbox_file(tmp_path / "in", batch_id, 1, HEADER + LINE)
    with stop_after_commit(), pytest.raises(Stop):
        run_batches(
            spark, inbox, f"{tmp_path}/out", "hotel_invoice", commit_bytes=70_000
        )
    log = (
        get_feed_store(spark, f"{tmp_path}/out", HOTEL_INVOICE)
        .read("run_log")
        .collect()
    )
    assert 0 < len(log) < 8

    for batch in log:
        write_inbox_file(
            tmp_path / "in", batch.batch_id, 1, '"would fail if it were read again'
        )
    log = run_batches(spark, inbox, f"{tmp_path}/out", "hotel_invoice")
    assert_same_rows(
        log.select("batch_id", "total_entries"), [(n, 3) for n in range(8)]
    )
    workbooks = [
        by_hand.read_workbook(path)[1] for path in tmp_path.glob("out/**/*.xlsx")
    ]
    assert list(map(len, workbooks)) == [4] * 8


def test_unexpected_file_or_duplicate_id_fails_only_its_batch(spark, tmp_path):
    for batch_id in (1, 2, 3):
        inbox = write_inbox_file(tmp_path / "in", batch_id, 1, HEADER + LINE)
    feed_dir = tmp_path / "in" / "feed=hotel_invoice"
    invalid_paths = [
        feed_dir / name
        for name in ("batch=2/Thumbs.db", "batch=3/1_copy.csv", "notes.txt")
    ]
    for path in invalid_paths:
        path.touch()

    log = run_batches(spark, inbox, f"{tmp_path}/out", "hotel_invoice")
    assert_same_rows(
        log.select("batch_id", "status", "reason"),
        [
            (1, "done", None),
            (2, "failed", "file (Thumbs.db): stray_file"),
            (3, "failed", "file 1 (copy.csv): repeated_id"),
            (None, "failed", "file (notes.txt): stray_file"),
        ],
    )
    landing = Store(spark, f"{tmp_path}/landing")
    assert (
        land_hotel_files(inbox, landing).count(),
        landing.read("misplaced").count(),
    ) == (2, 4)

    for path in invalid_paths:
        path.rename(path.with_name(f"_{path.name}"))
    log = run_batches(spark, inbox, f"{tmp_path}/out", "hotel_invoice")
    assert_same_rows(
        log.select("batch_id", "status"), [(1, "done"), (2, "done"), (3, "done")]
    )
    assert (
        land_hotel_files(inbox, landing).count(),
        landing.read("misplaced").count(),
    ) == (3, 0)


def test_strict_union_error_includes_full_name_of_corrupt_file(spark, tmp_path):
    name = "Überlänge" * 40
    files = [making.file(1, "A\n1"), making.file(2, "A\n1;2") | {"file_name": name}]
    data_dir = making.write_tables(tmp_path, statement_files=files)
    with pytest.raises(ValueError, match=rf"file 2 \({name}\): long_record"):
        statement_batch_stack(spark, data_dir, strict=True)


def test_rerun_with_replace_is_idempotent(spark, tmp_path):
    inbox = write_inbox_file(tmp_path / "in", 1, 1, HEADER + LINE)
    output = tmp_path / "out"
    for _ in range(2):
        run_batches(spark, inbox, str(output), "hotel_invoice", replace=True)
    store = get_feed_store(spark, str(output), HOTEL_INVOICE)
    assert [
        store.read(name).count() for name in ("run_log", "journal", "workbooks")
    ] == [1, 3, 1]
    assert len(list(output.rglob("*.xlsx"))) == 1


def test_files_are_loaded_exactly_once_across_failures_and_reruns(spark, tmp_path):
    inbox = write_inbox_file(tmp_path / "in", 1, 1, HEADER + LINE)
    landing = str(tmp_path / "landing")
    land_hotel_files(inbox, Store(spark, landing))
    write_inbox_file(tmp_path / "in", 2, 1, HEADER + LINE)
    write_inbox_file(tmp_path / "in", 1, 3, "")
    with stop_before_commit(), pytest.raises(Stop):
        land_hotel_files(inbox, Store(spark, landing))
    for _ in range(2):
        loaded_df = land_hotel_files(inbox, Store(spark, landing))
    assert_same_rows(
        loaded_df.select("batch_id", "traveller_name"), [(1, "Müller"), (2, "Müller")]
    )
    assert collect_rows(Store(spark, landing).read("quarantine").select("file_id")) == [
        (3,)
    ]


def test_salvage_recovers_records_from_corrupt_files(spark):
    files = making.files(
        spark,
        making.file(1, HEADER + LINE),
        making.file(2, (HEADER + LINE).encode("utf-8-sig")),
        making.file(
            3, HEADER + LINE.replace(";M", ';"M') + LINE.replace("K1", '"K1"') + '"cut'
        ),
        making.file(
            4,
            HEADER + LINE + LINE[:-1] + ";carried;1\n" + LINE.replace("er", "er; Ann"),
        ),
    )
    salvaged_df = salvage_records(files)
    assert_same_rows(
        salvaged_df.select(
            "file_id", "record_no", "problems", "repair", "cells", "surplus"
        ),
        [
            (2, 1, ["utf8"], "intact", CELLS, []),
            (3, 1, ["open_quote"], "intact", CELLS, []),
            (3, 2, ["open_quote"], "intact", CELLS, []),
            (3, 3, ["open_quote"], "fragment", ["cut", *[None] * 6], []),
            (4, 1, ["long_record"], "intact", CELLS, []),
            (4, 2, ["long_record"], "cut", CELLS, ["carried", "1"]),
            (4, 3, ["long_record"], "merged", ["R1", "Müller; Ann", *CELLS[2:]], []),
        ],
    )


def corrupt_file(file: by_hand.Statement, rng: Random) -> tuple[bytes, list]:
    """Inject an unclosed quote or unquoted ``;`` in one name; return (bytes, expected records)."""
    records = [list(cells) for cells in file.records]
    row = rng.randrange(len(records))
    column = file.headers.index("Name")
    malformed_cell, records[row][column] = rng.choice(
        [('"Roe', "Roe"), ("Roe; Ann", "Roe; Ann")]
    )
    csv_rows = [
        [awkward.format_csv_cell(rng, cell) for cell in cells] for cells in records
    ]
    csv_rows[row][column] = malformed_cell
    return (
        "\r\n".join(map(";".join, [file.headers, *csv_rows])).encode("iso-8859-15"),
        records,
    )


def test_salvage_repairs_corruption_injected_into_sample_files(spark, sample_dir):
    rng, files, expected = Random(0), [], {}
    for file in by_hand.load_statements(sample_dir):
        if len(file.records) > 1 and "Name" in file.headers:
            content, expected[file.file_id] = corrupt_file(file, rng)
            files.append(making.file(file.file_id, content))
    corrupt_ids = {
        file["file_id"] for file in files if by_hand.statement(file).status != "ok"
    }

    recovered = defaultdict(list)
    for row in (
        salvage_records(making.files(spark, *files)).orderBy("record_no").collect()
    ):
        recovered[row.file_id].append(row.cells)
    assert len(corrupt_ids) > 100
    assert sum(
        recovered[file_id] == expected[file_id] for file_id in corrupt_ids
    ) >= 0.95 * len(corrupt_ids)


def test_cli_succeeds_on_corrupt_batch_only_with_salvage_flag(spark, tmp_path, capsys):
    inbox = write_inbox_file(
        tmp_path / "in", 1, 1, HEADER + LINE[:-1] + ';surplus\n"cut off'
    )
    command = ["batches", inbox, str(tmp_path / "out"), "--feed", "hotel_invoice"]
    assert cli.main(command) == 1
    assert "file 1 (export.csv): open_quote" in capsys.readouterr().out
    assert cli.main([*command, "--salvage"]) == 0
    journal = get_feed_store(spark, str(tmp_path / "out"), HOTEL_INVOICE).read(
        "journal"
    )
    assert sorted(f"{row.amount:.2f}" for row in journal.collect()) == [
        "-10.70",
        "0.70",
        "10.00",
    ]


def test_salvage_posts_short_records_and_reports_dropped_data(spark, tmp_path):
    wide_header = HEADER[:-1] + ";Klasse" * 20 + "\n"
    short_line = "R2;Jäger;1.2.2025;K1;500;95;595\n"
    inbox = write_inbox_file(
        tmp_path / "in",
        1,
        1,
        (wide_header + LINE + short_line).encode().decode("iso-8859-15"),
    )
    write_inbox_file(
        tmp_path / "in", 2, 2, wide_header + LINE.replace(";M", ';"M') + short_line
    )
    write_inbox_file(
        tmp_path / "in", 3, 3, HEADER + LINE[:-1] + ';more;cells\nR3;"cut o'
    )

    default_log = run_batches(spark, inbox, f"{tmp_path}/plain", "hotel_invoice")
    salvage_log = run_batches(
        spark, inbox, f"{tmp_path}/mended", "hotel_invoice", salvage=True
    )
    assert_same_rows(
        default_log.select("batch_id", "records"), [(1, 2), (2, None), (3, None)]
    )
    assert_same_rows(
        salvage_log.select("batch_id", "records", "detail_entries", "reason"),
        [
            (1, 2, 2, None),
            (2, 2, 2, None),
            (3, 2, 1, "records mended: 1, fragments not posted: 1"),
        ],
    )
    repairs = get_feed_store(spark, f"{tmp_path}/mended", HOTEL_INVOICE).read("repairs")
    assert_same_rows(
        repairs.selectExpr(
            "file_id", "record_no", "repair", "slice(cells, 1, 2)", "surplus"
        ),
        [
            (3, 1, "cut", CELLS[:2], ["more", "cells"]),
            (3, 2, "fragment", ["R3", "cut o"], []),
        ],
    )
