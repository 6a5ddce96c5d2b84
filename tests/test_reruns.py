"""Tests for reruns into the same output folder with changed input. All statements are synthetic."""

from __future__ import annotations

from pathlib import Path
from tempfile import mkdtemp
from unittest.mock import patch

import pytest

from tests import making
from tests.by_hand import read_workbook
from tests.comparing import assert_same_rows
from tests.stopping import Stop
from tripledger.intake import outbox
from tripledger.plans import files, ledger
from tripledger.sources.inbox import write_to_inbox

HEADER = (
    "Rechnungsnummer;Rechnungsdatum;Kostenstelle;Netto(AbrW);MwSt(AbrW);Brutto(AW)\n"
)


def statement(batch_id: int, *net_amounts: int) -> dict:
    text = HEADER + "".join(f";1.2.2025;K1;{net};0;{net}\n" for net in net_amounts)
    return making.file(batch_id, text, "hotel_invoice", batch_id)


def read_workbook_amounts(folder: Path) -> dict[str, list | None]:
    """Map each workbook's relative path to its posting amounts, or None if marked superseded."""
    workbooks = {
        str(path.relative_to(folder)): read_workbook(path)
        for path in folder.rglob("*.xlsx")
    }
    return {
        name: (
            None
            if (sheet, rows) == ("Superseded", [])
            else [row[7] for row in rows[1:]]
        )
        for name, (sheet, rows) in workbooks.items()
    }


def test_rerun_reflects_changed_removed_and_renamed_files(spark, tmp_path):
    initial_files = [statement(1, 10), statement(2, 20), statement(3, 30), statement(4)]
    updated_files = [
        statement(1, 11),
        statement(3, 30) | {"file_name": "renamed.csv"},
        statement(4),
    ]
    for statements in (initial_files, updated_files):
        data_dir = making.write_tables(
            Path(mkdtemp(dir=tmp_path)), statement_files=statements
        )
        journal_df = files.hotel_invoice_files_to_journal(
            spark, data_dir, f"{tmp_path}/out"
        )

    assert_same_rows(journal_df.select("batch_id", "amount"), [(1, 11), (3, 30)])
    assert read_workbook_amounts(tmp_path / "out/hotel_invoice/workbooks") == {
        "1/Rechnung_Journal.xlsx": [11],
        "2/Rechnung_Journal.xlsx": None,
        "3/Rechnung_Journal.xlsx": [30],
        "4/Rechnung_Journal.xlsx": [],
    }


def test_monthly_export_has_no_duplicates_after_line_changes_month(spark, tmp_path):
    for day in ("31.1.2025", "1.2.2025"):
        line = {"line_id": 1, "invoice_date": day, "net_bc": "5"}
        data_dir = making.write_tables(
            Path(mkdtemp(dir=tmp_path)), hotel_invoice_lines=[line]
        )
        (workbook,) = ledger.journal_workbook_export(
            spark, data_dir, f"{tmp_path}/out"
        ).collect()
    assert workbook.path == f"{tmp_path}/out/hotel_invoice~2025-02-01.xlsx"
    assert read_workbook_amounts(tmp_path / "out") == {
        "hotel_invoice~2025-01-01.xlsx": None,
        "hotel_invoice~2025-02-01.xlsx": [5],
    }


def test_outbox_rewrites_only_changed_workbooks_and_recovers_from_failure(
    spark, tmp_path
):
    outbox_dir = tmp_path / "out"

    def publish(*statements: dict):
        inbox = write_to_inbox(making.files(spark, *statements), mkdtemp(dir=tmp_path))
        return outbox.publish_outbox(spark, inbox, str(outbox_dir))

    publish(statement(1, 10), statement(2, 20), statement(3, 30))
    unchanged_file = outbox_dir / "hotel_invoice/1/Rechnung_Journal.xlsx"
    unmanaged_file = outbox_dir / "hotel_invoice/3/note"
    unmanaged_file.write_text("someone else's")
    original_mtime = unchanged_file.stat().st_mtime_ns
    with patch.object(outbox, "empty_superseded", side_effect=Stop), pytest.raises(
        Stop
    ):
        publish(statement(1, 10), statement(2, 99), statement(3, 30), statement(5, 50))
    changes_df = publish(
        statement(1, 10) | {"file_name": "renamed"}, statement(2, 20), statement(4)
    )

    assert_same_rows(
        changes_df.select("batch_id", "change", "total"),
        [(1, "kept", 10), (2, "replaced", 20), (3, "withdrawn", None), (4, "added", 0)],
    )
    assert read_workbook_amounts(outbox_dir / "hotel_invoice") == {
        f"{batch_id}/Rechnung_Journal.xlsx": amounts
        for batch_id, amounts in {1: [10], 2: [20], 3: None, 4: [], 5: None}.items()
    }
    assert (unchanged_file.stat().st_mtime_ns, unmanaged_file.read_text()) == (
        original_mtime,
        "someone else's",
    )
    manifest_df = outbox.get_outbox_store(spark, str(outbox_dir)).read("manifest")
    assert_same_rows(manifest_df.select("batch_id"), [(1,), (2,), (4,)])
