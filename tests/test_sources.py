"""Tests for reading statement files. All malformed files are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from tests import awkward, by_hand, making
from tests.comparing import assert_same_rows, collect_rows
from tripledger.sources import record_runs, statements
from tripledger.sources.inbox import write_to_inbox, read_inbox
from tripledger.sources.records import explode_records, parse_files
from tripledger.sources.statements import STATEMENT_ORDER


def test_parsing_random_csv_matches_reference_parser(spark):
    rng = Random(0)
    files = [
        making.file(file_id, awkward.random_csv_bytes(rng)) for file_id in range(5000)
    ]
    expected = [by_hand.statement(file) for file in files]
    parsed_df = parse_files(making.files(spark, *files).repartition(2))
    assert_same_rows(
        parsed_df.select("file_id", "status", "headers"),
        [(file.file_id, file.status, file.headers or None) for file in expected],
    )
    assert_same_rows(
        explode_records(parsed_df),
        [
            (file.file_id, *record)
            for file in expected
            for record in enumerate(file.records, 1)
        ],
    )


def test_decodes_all_bytes_as_latin9_without_truncating_long_cells(spark):
    cell = bytes(range(256)) * 2000
    file = making.file(1, b'header\n"' + cell.replace(b'"', b'""') + b'"')
    (record,) = explode_records(parse_files(making.files(spark, file))).collect()
    assert record.cells == [cell.decode("iso-8859-15")]


def test_file_split_across_tasks_preserves_record_numbers(spark):
    sizes = [9_999, 10_000, 10_001]
    files = [making.file(size, "\n".join(map(str, range(size + 1)))) for size in sizes]
    assert_same_rows(
        explode_records(parse_files(making.files(spark, *files))),
        [
            (size, number, [str(number)])
            for size in sizes
            for number in range(1, size + 1)
        ],
    )


def test_inbox_round_trip_preserves_files(spark, tmp_path):
    files_df = making.files(
        spark,
        making.file(-1, b""),
        making.file(2, b"\0\xff", feed="../a b:ö%", batch_id=-7),
        making.file(3, b"plain", feed="") | {"file_name": "looks/packed.csv.gz"},
        making.file(4, b"") | {"file_name": "ü" * 40 + "_Januar.csv"},
        making.file(5, b"long") | {"file_name": "Überlänge " * 30},
    )
    inbox = write_to_inbox(files_df, str(tmp_path / "in box #1"))
    assert_same_rows(
        read_inbox(spark, inbox), files_df.drop("received_at").selectExpr("*", "NULL")
    )
    assert_same_rows(
        read_inbox(spark, inbox, ["card"]).select("file_id"), [(-1,), (4,), (5,)]
    )


def test_inbox_is_not_broadcast_in_joins(spark, tmp_path, capsys):
    inbox = write_to_inbox(making.files(spark, making.file(1, "a")), str(tmp_path))
    read_inbox(spark, inbox).join(
        spark.range(10**9).toDF("file_id"), "file_id"
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_read_inbox_flags_misplaced_files_and_raises_on_missing_inbox(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_inbox(spark, str(tmp_path / "nowhere"))
    expected_by_path = {
        "batch=1/.still uploading": None,
        "batch=1/7_one.csv": (7, 1, "one.csv", "repeated_id"),
        "group=a/batch=1/07_other.csv": (7, 1, "other.csv", "repeated_id"),
        "group=a/batch=2/7": (7, 2, "", None),
        "group=a/batch=2/no number.csv": (None, 2, "no number.csv", "stray_file"),
        "group=a/batch=2/8_folder/9_inside.csv": (None, 2, "8_folder", "stray_file"),
        f"batch={2**63}/1_a.csv": (None, None, f"batch={2**63}", "stray_file"),
        "3_loose.csv": (None, None, "3_loose.csv", "stray_file"),
    }
    for path in map((tmp_path / "feed=card").joinpath, expected_by_path):
        path.parent.mkdir(parents=True, exist_ok=True)
        path.touch()
    inbox_df = read_inbox(spark, str(tmp_path)).select(
        "file_id", "batch_id", "file_name", "fault"
    )
    assert_same_rows(inbox_df, filter(None, expected_by_path.values()))


def test_write_to_inbox_distributes_batches_across_directories(spark, tmp_path):
    files_df = making.files(spark, *[making.file(n, "", batch_id=n) for n in range(50)])
    write_to_inbox(files_df, str(tmp_path))
    batch_counts = [
        len(list(group.iterdir())) for group in (tmp_path / "feed=card").iterdir()
    ]
    assert sum(batch_counts) == 50 and max(batch_counts) < 5


def write(folder, name: str, text: str) -> str:
    (folder / name).write_bytes(text.encode("iso-8859-15"))
    return str(folder / name)


def collect_in_statement_order(df) -> list[tuple]:
    return collect_rows(
        df.orderBy(*STATEMENT_ORDER.columns).drop(*STATEMENT_ORDER.columns)
    )


def test_read_statements_unions_by_name_in_input_order(spark, tmp_path):
    first_path = write(
        tmp_path, "b 100%+ö.csv", 'A;Preis €;\r\n"x;\n""y""";NA;\r\n\r\n 1 ;Œ;\r\n'
    )
    write(tmp_path, "a1.csv", "Preis €;C\n5;c\n")
    write(tmp_path, "a2.csv", "A\n")
    paths = [first_path, str(tmp_path / "a*.csv"), first_path]
    combined_df = statements.read_statements(spark, paths)

    first_rows = [('x;\n"y"', None, None), (" 1 ", "Œ", None)]
    assert combined_df.columns[3:] == ["A", "Preis €", "C"]
    assert collect_in_statement_order(combined_df) == [
        *first_rows,
        (None, "5", "c"),
        *first_rows,
    ]
    assert collect_rows(statements.compute_load_stats(combined_df, paths)) == [
        (4, 3, 5)
    ]


def test_large_statement_is_read_in_multiple_splits_and_preserves_order(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    path = write(
        tmp_path,
        "large.csv",
        "Name\n" + "".join(f"{number}\n" for number in range(2000)),
    )
    statement_df = statements.read_statement(session, path, multi_line=False)
    assert statement_df.select("split_start").distinct().count() > 5
    assert collect_in_statement_order(statement_df) == [
        (str(number),) for number in range(2000)
    ]


def test_one_partition_per_file_when_file_count_equals_task_count(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "9")
    for number in range(12):
        write(tmp_path, f"{number}.csv", "Name\nRoe\n")
    files = record_runs.match_files(session, [f"{tmp_path}/*.csv"])
    chunks_df = record_runs.read_record_chunks(files, splittable=False)
    assert chunks_df.select(F.spark_partition_id()).distinct().count() == 12


def test_distinguishes_quoted_empty_cells_from_other_quoting(spark, tmp_path):
    path = write(tmp_path, "a.csv", 'A;B;C\n1;"";""\n2;""x;y\n3;"""";""\n4;"a;""";""\n')
    assert collect_in_statement_order(statements.read_statement(spark, path)) == [
        ("1", None, None),
        ("2", "x", "y"),
        ("3", '"', None),
        ("4", 'a;"', None),
    ]


def test_loaders_rename_feed_headers_and_preserve_unmapped_headers(spark, tmp_path):
    path = write(
        tmp_path, "mixed.csv", "Account Code;Action No;Name;Beleg;Other\n1;2;Roe;B1;x\n"
    )
    card_df = statements.load_card(spark, [path])
    assert card_df.columns[3:] == ["action_no", "traveller_name", "Beleg", "Other"]
    assert collect_in_statement_order(card_df) == [("1", "Roe", "B1", "x")]
    unmapped_headers = ["Account Code", "Action No"]
    invoices_df = statements.load_hotel_invoice(spark, [path])
    assert invoices_df.columns[3:] == [
        *unmapped_headers,
        "traveller_name",
        "Beleg",
        "Other",
    ]
    expenses_df = statements.load_hotel_expense(spark, [path])
    assert expenses_df.columns[3:] == [
        *unmapped_headers,
        "traveller_name",
        "receipt_no",
        "Other",
    ]


def test_disambiguates_column_names_that_differ_only_by_case(spark, tmp_path):
    path = write(tmp_path, "a.csv", "TAX;Tax;x;X;row_no\n1;2;3;4;5")
    card_df = statements.load_card(spark, [path])
    assert card_df.columns[3:] == ["TAX_", "tax", "x", "X_", "row_no_"]


@pytest.mark.parametrize(
    ("text", "status"),
    [
        ("", "no_header"),
        ("Name;Brutto(AW)\nRoe; Ann;11,9\nPoe;1\n", "long_record"),
        ('Name;Brutto(AW)\n"Roe;11,9\nPoe;1\n', "open_quote"),
    ],
)
def test_loader_rejects_malformed_file_and_reports_its_name(
    spark, tmp_path, text, status
):
    write(tmp_path, "sound.csv", "Name\nRoe\n")
    write(tmp_path, "unsound.csv", text)
    with pytest.raises(ValueError, match=f"/unsound.csv: {status}"):
        statements.load_hotel_invoice(spark, [f"{tmp_path}/*.csv"])


def test_raises_when_glob_matches_no_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="none"):
        statements.read_statement(spark, f"{tmp_path}/*/none*.csv")


def test_reading_in_small_chunks_matches_reference_parser(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(record_runs, "_RUN_BYTES", 3)
    monkeypatch.setattr(record_runs, "_PEEK_BYTES", 2)
    rng, expected = Random(1), []
    for file_id in range(300):
        content = b"\r\n" * (file_id % 4) + b"A;B;C;D\n" + awkward.random_csv_bytes(rng)
        if (file := by_hand.statement(making.file(file_id, content))).status == "ok":
            (tmp_path / f"{file_id:03d}.csv").write_bytes(content)
            expected += file.records
    assert len(expected) > 100
    assert collect_in_statement_order(
        statements.read_statement(spark, f"{tmp_path}/*.csv")
    ) == collect_rows(expected)


def test_clean_statement_translates_headers_and_drops_empty_columns(spark, tmp_path):
    path = write(
        tmp_path, "wide.csv", "A.I.D.A Nummer;Klasse;Gebühren;Other\n007;; ;x\n"
    )
    cleaned_df = statements.clean_statement(statements.read_statement(spark, path))
    assert cleaned_df.columns[3:] == ["A.I.D.A Number", "Fees", "Other"]
    assert collect_in_statement_order(cleaned_df) == [("007", " ", "x")]
