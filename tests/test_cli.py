"""Tests for the CLI. All statements are synthetic, and one is deliberately malformed."""

from __future__ import annotations

import pytest

from tests.by_hand import read_workbook
from tests.comparing import assert_matches_sql
from tripledger import cli
from tripledger.journals.card import BASIC_CARD
from tripledger.plans import journals_sql, ledger_sql


def read_single_workbook(folder) -> list[tuple]:
    (workbook_path,) = folder.rglob("*.xlsx")
    return read_workbook(str(workbook_path))[1]


def test_post_writes_basic_card_journal(spark, tmp_path, capsys):
    row = dict.fromkeys(BASIC_CARD.required, "") | {"invoice_no": "A 1", "tax": "1,5"}
    statement_path = tmp_path / "card.csv"
    headers = [BASIC_CARD.headers[name] for name in row]
    statement_path.write_text(f"{';'.join(headers)}\n{';'.join(row.values())}\n")

    assert (
        cli.main(["post", "card_basic", str(tmp_path / "out"), str(statement_path)])
        == 0
    )
    assert "total entries: 3" in capsys.readouterr().out
    header_row, _, tax_row, _ = read_single_workbook(tmp_path)
    assert header_row[-1] == "Posting type"
    assert tax_row == (
        1910,
        None,
        None,
        None,
        "A 1",
        None,
        1.5,
        1.5,
        "A 1 nan",
        None,
        "GL",
    )


def test_post_rejects_file_with_unclosed_quote(spark, tmp_path):
    statement_path = tmp_path / "card.csv"
    statement_path.write_text('Invoice No;Name\nA;"Roe\nB;Poe\n')
    with pytest.raises(ValueError, match="card.csv: open_quote"):
        cli.main(["post", "card", str(tmp_path / "out"), str(statement_path)])


def test_clean_writes_workbook_with_english_headers(spark, tmp_path):
    statement_path = tmp_path / "hotel.csv"
    statement_path.write_text("A.I.D.A Nummer;Klasse;Beleg\n007;;B1\n;;B2\n")
    assert cli.main(["clean", str(tmp_path / "out"), str(statement_path)]) == 0
    assert read_single_workbook(tmp_path) == [
        ("A.I.D.A Number", "Receipt"),
        ("007", "B1"),
        (None, "B2"),
    ]


def test_run_saves_result(spark, awkward_dir, tmp_path):
    result_path = str(tmp_path / "result")
    assert (
        cli.main(["run", "card_payable_total", awkward_dir, "--result", result_path])
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(result_path), journals_sql.CARD_PAYABLE_TOTAL, awkward_dir
    )


def test_run_passes_settings_to_job(spark, awkward_dir, tmp_path):
    result_path = str(tmp_path / "result")
    cli.main(
        ["run", "spend_forecast", awkward_dir, "months=5", "--result", result_path]
    )
    assert (
        spark.read.parquet(result_path).selectExpr("max(months_ahead)").first()[0] == 5
    )
    with pytest.raises(SystemExit, match="The settings of spend_forecast are: months"):
        cli.main(["run", "spend_forecast", awkward_dir, "weeks=5"])


def test_republishing_one_partition_preserves_control_totals(
    spark, awkward_dir, tmp_path
):
    publish_args = [
        "run",
        "ledger_table_publish",
        awkward_dir,
        f"output={tmp_path}/ledger",
    ]
    result_path = str(tmp_path / "result")
    cli.main(publish_args)
    cli.main([*publish_args, "feed=card", "month=2025-02-01", "--result", result_path])
    assert_matches_sql(
        spark.read.parquet(result_path), ledger_sql.LEDGER_TABLE_PUBLISH, awkward_dir
    )
    assert (
        len(list(tmp_path.glob("ledger/data/ledger/*/feed=card/month=2025-02-01"))) == 2
    )
    assert len(list(tmp_path.glob("ledger/data/ledger/*/feed=hotel_invoice"))) == 1
