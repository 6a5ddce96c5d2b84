"""End-to-end tests for the three journals, from CSV files to workbook.

The statements are synthetic, and the expected postings were calculated manually.
"""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from tests import making
from tests.by_hand import read_workbook
from tests.comparing import assert_same_rows, collect_rows
from tripledger.feeds import CARD, FEEDS, HOTEL_EXPENSE, HOTEL_INVOICE
from tripledger.functions.coding import CARD_ACCOUNTS
from tripledger.functions.reading import dotted_number
from tripledger.intake.single_run import post_statements
from tripledger.journals import postings
from tripledger.journals.card import card_journal, card_journal_basic
from tripledger.journals.combined import build_feed_journal
from tripledger.journals.hotel import hotel_invoice_journal
from tripledger.operators.columns import MissingColumnsError
from tripledger.plans import journals as jobs

_CARD_HEADER = (
    "Invoice No;Invoice Date;Item No;Gross Amount;Net Amount (SC);Tax(SC);VAT Rate;Type;"
    "Service line2;Project No;Action No;"
)
CARD_FILES = [
    f"""{_CARD_HEADER}Cost Centre;Name;Travel Date;Routing
B 200;05.02.2025;1;10,00;10,00;0,00;0;SO;Entgelt;;;K10;;;
B 200;05.02.2025;2;139,00;100,00;19,00;19,00;FL;;PRJ0000000011650;;K10;Roe;10.02.2025;FRA/BER
B 200;05.02.2025;2;139,00;20,00;;;;; no ;;K10;Roe;;FRA/BER
B 200;05.02.2025;3;53,50;50,00;3,50;7;DO;;PRJ00000000201100;4400;K20;Poe;11.02.2025;
B 200;05.02.2025;4;5,00;5,00;0,00;16;XX;Flug;P650;;K20;Poe;;
""",
    f"""{_CARD_HEADER}Name;Cost Centre;Travel Date;Routing
A 100;;1;11,90;10,00;1,90;19;SO;;NO;;Müller;K30;;
A 100;06.01.2025;2;-23,80;-20,00;-3,80;19;SO;Bahn+Flug;;1910;Müller;K30;;Storno 20 €
;06.01.2025;3;1,00;1,00;0,00;0;SO;SE Bahn;;;;K30;;
""",
]
CARD_POSTINGS = """\
1300|-|-|-|A100|2025-01-06|11.90|A100 06.01.2025|-|AP
1300|-|-|-|B200|2025-02-05|-207.50|B200 05.02.2025|-|AP
1910|-|-|-|A100|2025-01-06|-1.90|A100 06.01.2025|-|GL
1910|-|-|-|B200|2025-02-05|22.50|B200 05.02.2025|-|GL
4301|K10|-|-|B200|2025-02-05|10.00|B200 POS1|ZE|GL
4300|K10|PRJ000000001-01650|100|B200|2025-02-05|100.00|B200 POS2 Roe 10.02.2025 FRA/BER|SP|GL
4301|K10||100|B200|2025-02-05|20.00|B200 POS2 Roe  FRA/BER|ZE|GL
4400|K20|PRJ00000000201-100|101|B200|2025-02-05|50.00|B200 POS3 Poe 11.02.2025|PL|GL
4300|K20|P650|-|B200|2025-02-05|5.00|B200 POS4 Poe|ZE|GL
4301|K30||101|A100|-|10.00|A100 POS1 Müller|SP|GL
1910|K30|-|100|A100|2025-01-06|-20.00|A100 POS2 Müller  Storno 20 €|SP|GL
4301|K30|-|101|-|2025-01-06|1.00|nan POS3|ZE|GL"""

INVOICE_FILES = [
    """Rechnungsnummer;Rechnungsdatum;Positionsnummer;Name;Leistungsbeschreibung1;Kostenstelle;\
Projektnummer;Netto(AbrW);MwSt(AbrW);Brutto(AW);MwSt-Satz(%)
R2;31.02.2025;1;Roe;Logis;K10;PRJ0000000011650;100,00;7,00;107,00;7,00
R2;03.03.2025;2;;Frühstück;K10;NO;10,00;1,90;11,90;19,00
R1;1.3.2025;1;Poe;Logis;K20;;1.000,00;70,00;1.070,00;7,00
R3;04.03.2025;1;Doe;Parken;K20;no;8,00;;8,00;
"""
]
INVOICE_POSTINGS = """\
1300|-|-|-|R1|2025-03-01|0.00|R1 Total|-|AP
1300|-|-|-|R2|2025-03-03|-118.90|R2 Total|-|AP
1300|-|-|-|R3|2025-03-04|-8.00|R3 Total|-|AP
1910|-|-|-|R1|2025-03-01|70.00|R1 Tax liability |-|GL
1910|-|-|-|R2|2025-03-03|8.90|R2 Tax liability |-|GL
1910|-|-|-|R3|2025-03-04|0.00|R3 Tax liability |-|GL
4301|K10|PRJ000000001-01650|110|R2|-|100.00|R2 POS 1 Roe Logis|PL|GL
4300|K10||110|R2|2025-03-03|10.00|R2 POS 2 nan Frühstück|SP|GL
6300|K20||110|R1|2025-03-01|-|R1 POS 1 Poe Logis|PL|GL
4300|K20|no|110|R3|2025-03-04|8.00|R3 POS 1 Doe Parken|ZE|GL"""

EXPENSE_FILES = [
    """Rechnungsnummer;Beleg;Belegdatum;Zahlbelege;Leistungscode;Positionsnummer;Name;\
Leistungsbeschreibung1;Kostenstelle;Projektnummer;Netto(AbrW);MwSt(AbrW);Brutto(AW);Netto(VerkW);\
MwSt(VerkW);Brutto(VW);MwSt-Satz(%)
E1;Z9;02.04.2025;;HTL;1;Roe;Logis;K10;PRJ00000000201650;1.000,00;70,00;1.070,00;9,00;9,00;9,00;7,00
E1;Z8;03.04.2025;P1;FNB;2;Roe;Frühstück;K10;;;;;20,00;3,80;23,80;19,00
E2;A1;05.04.2025;P2;TAX;1;Poe;Kurtaxe;K20;P100;5,00;0,00;5,00;6,00;1,00;7,00;0,00
"""
]
EXPENSE_POSTINGS = """\
1300|-|-|-|Z9 P1 HTL|2025-04-02|-1093.80|Z9 P1 HTL POS 1 Roe Logis|-|AP
1300|-|-|-|A1 P2 TAX|2025-04-05|-5.00|A1 P2 TAX POS 1 Poe Kurtaxe|-|AP
1910|-|-|-|Z9 P1 HTL|2025-04-02|73.80|Z9 P1 HTL POS 1 Roe Logis|-|GL
1910|-|-|-|A1 P2 TAX|2025-04-05|0.00|A1 P2 TAX POS 1 Poe Kurtaxe|-|GL
4301|K10|PRJ00000000201-650|110|Z9 nan HTL|2025-04-02|1000.00|Z9 nan HTL POS 1 Roe Logis|PL|GL
6300|K10||110|Z8 P1 FNB|2025-04-03|20.00|Z8 P1 FNB POS 2 Roe Frühstück|SP|GL
4300|K20|P100|110|A1 P2 TAX|2025-04-05|5.00|A1 P2 TAX POS 1 Poe Kurtaxe|ZE|GL"""


def format_entry(entry: tuple) -> str:
    """Format a workbook row as pipe-delimited text, omitting the duplicate amount and supplier."""
    *coding, _, amount, description, tax_code, posting_type, _ = entry
    formatted_amount = None if amount is None else f"{amount:.2f}"
    values = [*coding, formatted_amount, description, tax_code, posting_type]
    return "|".join("-" if value is None else str(value) for value in values)


@pytest.mark.parametrize(
    ("feed", "texts", "expected", "counts"),
    [
        (CARD, CARD_FILES, CARD_POSTINGS, [2, 3, 7, 12]),
        (HOTEL_INVOICE, INVOICE_FILES, INVOICE_POSTINGS, [3, 3, 4, 10]),
        (HOTEL_EXPENSE, EXPENSE_FILES, EXPENSE_POSTINGS, [2, 2, 3, 7]),
    ],
    ids=[feed.name for feed in FEEDS],
)
def test_posts_statements_end_to_end(spark, tmp_path, feed, texts, expected, counts):
    supplier_id, sheet_name = (
        (41297, "All Data") if feed is CARD else (41253, "Journal")
    )
    date_label = "Receipt Date" if feed is HOTEL_EXPENSE else "Invoice Date"
    # Use reverse alphabetical names to verify that files are ordered by list position, not name.
    paths = [str(tmp_path / name) for name in ("z.csv", "a.csv")][: len(texts)]
    for path, text in zip(paths, texts):
        Path(path).write_bytes(text.encode("iso-8859-15"))

    run = post_statements(spark, feed, paths, str(tmp_path / "out"))

    (workbook,) = run.workbooks.collect()
    sheet, (labels, *entries) = read_workbook(workbook.path)
    assert sheet == sheet_name
    assert ", ".join(labels) == (
        f"Account Code, Cost Centre, Project No, Activity Code, Invoice No, {date_label}, "
        "Cur_amount, Amount, Description, Tax Code, Posting type, SUPID"
    )
    assert [format_entry(entry) for entry in entries] == expected.splitlines()
    assert all(entry[6] == entry[7] and entry[11] == supplier_id for entry in entries)
    assert_same_rows(postings.select_labelled_columns(run.journal, feed), entries)
    assert [
        count for name, count in run.counts.items() if name.endswith("entries")
    ] == counts
    assert [
        row[2:] for row in collect_rows(run.preview) if row[0] == "tail"
    ] == entries[-5:]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_error_lists_all_missing_columns(spark, feed):
    lines = making.lines(spark, feed).drop("invoice_no", "cost_centre")
    with pytest.raises(MissingColumnsError) as exc_info:
        build_feed_journal(feed, lines)
    assert exc_info.value.columns == ["invoice_no", "cost_centre"]


def test_hotel_invoices_post_without_optional_columns(spark):
    lines = making.lines(spark, HOTEL_INVOICE, {"invoice_no": "R1"})
    journal = hotel_invoice_journal(lines.select("line_id", *HOTEL_INVOICE.required))
    detail = postings.filter_entries(journal, "detail")
    assert collect_rows(
        detail.select("account_code", "project_no", "tax_code", "description")
    ) == [(6300, "", "ZE", "R1")]


def test_journal_uses_custom_feed_config(spark):
    feed = replace(
        HOTEL_INVOICE, read_number=dotted_number, accounts=CARD_ACCOUNTS, supplier_id=7
    )
    lines = making.lines(
        spark, HOTEL_INVOICE, {"net_bc": "1.000,50", "project_no": "P650"}
    )
    journal = hotel_invoice_journal(lines, feed).select(
        "amount", "account_code", "supid"
    )
    assert collect_rows(journal) == [(Decimal("1000.5"), 4300, 7)]


def test_payable_date_uses_only_first_line_of_each_item(spark):
    item = {"invoice_no": "A 1", "item_no": "1"}
    lines = making.lines(spark, CARD, item, {**item, "invoice_date": "1.2.2025"})
    totals = card_journal(lines).filter("leg <> 'detail'").select("leg", "description")
    assert_same_rows(totals, [("payable", "A1 nan"), ("tax", "A1 1.2.2025")])


@pytest.mark.parametrize(
    ("journal", "cell"),
    [
        (card_journal, {"invoice_date": "31.02.2025"}),
        (card_journal_basic, {"action_no": "4300.5"}),
    ],
)
def test_strict_card_journal_raises_on_invalid_date_or_account(spark, journal, cell):
    ((column, text),) = cell.items()
    with pytest.raises(SparkRuntimeException, match=f"Unreadable {column}: '{text}'"):
        journal(making.lines(spark, CARD, {}, cell), strict=True).collect()


def test_card_job_writes_journal_and_reports_unparseable_lines(spark, tmp_path):
    cells = [{"invoice_date": "soon"}, {"net_amount_sc": "open"}, {"action_no": ""}]
    lines = [
        {"line_id": n, "file_id": 1, "line_no": n, **row} for n, row in enumerate(cells)
    ]
    data_dir = making.write_tables(tmp_path, card_lines=lines)
    journal = jobs.card_journal(spark, data_dir, f"{tmp_path}/out")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/journal"), journal)
    invalid_df = spark.read.parquet(f"{tmp_path}/out/unreadable_lines")
    assert_same_rows(
        invalid_df.select("line_id", "reasons.kind"), [(0, ["date"]), (2, ["account"])]
    )


def test_invoice_aggregates_ignore_nulls_per_column(spark):
    lines = making.make_df(
        spark,
        line_id=[2, 1, 3, 4],
        invoice_key=["A", "A", "B", None],
        amount=[Decimal(2), None, None, Decimal(9)],
        name=["second", "first", None, "none"],
    )
    sums = postings.sum_by_invoice(lines, "amount")
    assert_same_rows(sums, [("A", 1, 2), ("B", 3, 0)])
    assert collect_rows(postings.grand_total(sums)) == [(2,)]
    first_values = postings.first_by_invoice(lines, "amount", "name")
    assert_same_rows(first_values, [("A", 1, 2, "first"), ("B", 3, None, None)])
