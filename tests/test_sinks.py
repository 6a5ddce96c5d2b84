"""Tests for the table store, CSV and workbook sinks."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.by_hand import read_workbook
from tests.comparing import assert_same_rows, collect_rows
from tests.making import make_df
from tests.stopping import Stop
from tripledger.functions.spreadsheet import row_size_upper_bound, row_xml
from tripledger.sinks import store as store_module
from tripledger.sinks.store import Store, compute_changes
from tripledger.sinks.tables import make_names_sortable, write_table
from tripledger.sinks.workbooks import (
    SheetSpec,
    find_superseded_workbooks,
    write_workbooks,
)
from tripledger.sinks.xlsx import write_workbook
from tripledger.task_files import create_whole, resolve_filesystem

# Synthetic edge-case strings that CSV or XML serialization tends to drop or corrupt.
_PIECES = [
    "",
    " ",
    '"',
    ";",
    "\n",
    "\r",
    "\\",
    "#",
    "é€",
    "\x00",
    "\x1b",
    "_x0041",
    "_",
    "<&>",
]
TEXTS = [
    None,
    "null",
    "007",
    "=1+1",
    chr(0xFFFF),
    *map("".join, product(_PIECES, repeat=3)),
]


def test_changes_become_visible_atomically_on_commit(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.append("log", spark.range(1))
    store.commit(step=1)
    snapshot_df = store.read("log")
    store.append("log", spark.range(1, 2))
    store.replace("other", spark.range(5))

    reader = Store(spark, str(tmp_path))
    assert (reader.read("log").count(), "other" in reader, reader.notes) == (
        1,
        False,
        {"step": 1},
    )
    store.commit(step=2)
    reader = Store(spark, str(tmp_path))
    assert (reader.read("log").count(), "other" in reader, reader.notes) == (
        2,
        True,
        {"step": 2},
    )
    assert snapshot_df.count() == 1


def test_unused_folders_lists_only_replaced_versions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    previous_df = store.replace("numbers", spark.range(1))
    store.replace("numbers", spark.range(2))
    (unused_dir,) = store.unused_folders()
    assert_same_rows(spark.read.parquet(unused_dir), previous_df)


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.commit(winner="first")
    with pytest.raises(FileExistsError):
        second_writer.commit(winner="second")
    assert Store(spark, str(tmp_path)).notes == {"winner": "first"}


def test_upserts_apply_all_changes_and_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MERGED_FOLDERS", 3)
    states = [
        {None: 1, "a": 1},
        {None: 2, "b": None, "c": 1},
        {"a": 3, "c": 1},
        {"a": 3, None: 4},
    ]
    store = Store(spark, str(tmp_path))
    for state in states:
        df = make_df(spark, key=list(state), value=list(state.values()))
        if "values" in store:
            df = compute_changes(store.read("values"), df, ["key"])
        store.upsert("values", df, ["key"])
        assert_same_rows(store.read("values"), state.items())
    assert len({Path(file).parent for file in store.read("values").inputFiles()}) == 2


def test_compaction_limits_folder_count_without_rewriting_old_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MERGED_FOLDERS", 2)
    dirs_by_step = []
    for step in range(7):
        store = Store(spark, str(tmp_path))
        assert store.notes.get("steps", 0) == step
        store.append("log", make_df(spark, step=[step]))
        change_df = make_df(spark, key=[step % 3], step=[step], _deleted=[step == 4])
        store.upsert("state", change_df, ["key"])
        store.commit(steps=step + 1)
        dirs_by_step.append(
            {Path(file).parent for file in store.read("log").inputFiles()}
        )

    assert (
        list(map(len, dirs_by_step)) == [1, 1, 2, 1, 2, 2, 3]
        and dirs_by_step[3] < dirs_by_step[6]
    )
    assert_same_rows(store.read("log"), [(step,) for step in range(7)])
    assert_same_rows(store.read("state"), [(0, 6), (2, 5)])


def test_csv_round_trip_is_lossless(spark, tmp_path):
    df = make_df(spark, first=TEXTS, last=TEXTS[::-1]).selectExpr(
        "1L AS `A.B`", "first", "DATE'0001-01-01' AS day", "0.0001BD AS amount", "last"
    )
    assert_same_rows(write_table(df, str(tmp_path / "out"), "csv"), df)


def test_existing_table_is_never_overwritten(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(1), str(tmp_path))


def test_failed_task_leaves_no_partial_file(tmp_path):
    fs, root = resolve_filesystem(f"file:{tmp_path}")
    target = tmp_path / "books" / "one.xlsx"
    with pytest.raises(Stop), create_whole(fs, str(target), root) as stream:
        stream.write(b"half")
        raise Stop
    assert not target.exists()
    with create_whole(fs, str(target), root) as stream:
        stream.write(b"whole")
    assert [file.read_bytes() for file in target.parent.iterdir()] == [b"whole"]


def export_workbooks(df, folder, **options):
    columns = [name for name in df.columns if name != "shard"]
    sheet = SheetSpec(F.lit("R&D"), F.lit(columns), columns)
    return write_workbooks(
        df, str(folder), sheet, shard_by=["shard"], order_by=["id"], **options
    )


def test_workbook_round_trip_preserves_strings_numbers_and_dates(spark, tmp_path):
    dates = [
        None,
        date(1, 1, 1),
        date(1900, 2, 28),
        date(1900, 3, 1),
        date(2025, 1, 31),
    ]
    df = make_df(
        spark,
        id=list(range(len(TEXTS))),
        text=TEXTS,
        day=[dates[i % len(dates)] for i in range(len(TEXTS))],
        amount=[Decimal("-0.0001")] * len(TEXTS),
    )
    (workbook,) = export_workbooks(
        df.withColumn("shard", F.lit("a/b")).repartition(4), tmp_path
    ).collect()
    assert read_workbook(workbook.path) == (
        "R&D",
        [tuple(df.columns), *collect_rows(df)],
    )


def test_row_size_upper_bound_never_underestimates(spark):
    df = make_df(spark, text=TEXTS).selectExpr(
        "text",
        f"-0.{'9' * 38}BD AS amount",
        "DATE'0001-01-01' AS day",
        "array(text, '') AS more",
    )
    margins_df = df.withColumn("row_no", F.lit("1048576")).select(
        row_size_upper_bound(df.schema) - F.octet_length(row_xml(df.schema, "row_no"))
    )
    assert min(margins_df.collect())[0] >= 0


def test_zip64_workbook_is_readable(tmp_path):
    with (tmp_path / "large.xlsx").open("wb") as stream:
        write_workbook(
            stream, "Large", [b'<row r="1"><c r="A1"><v>1</v></c></row>'], zip64=True
        )
    assert read_workbook(str(tmp_path / "large.xlsx")) == ("Large", [(1,)])


def test_large_shards_are_split_across_workbooks_in_order(spark, tmp_path):
    df = (
        spark.range(25)
        .selectExpr("IF(id < 23, NULL, 'none') AS shard", "id")
        .repartition(3)
    )
    manifest = export_workbooks(df, tmp_path, max_entries=10).collect()
    ids_by_workbook = {
        (row.shard, row.book_no, row.entries): [
            n for (n,) in read_workbook(row.path)[1][1:]
        ]
        for row in manifest
    }
    assert ids_by_workbook == {
        (None, 1, 10): list(range(10)),
        (None, 2, 10): list(range(10, 20)),
        (None, 3, 3): [20, 21, 22],
        ("none", 1, 2): [23, 24],
    }


def test_rerun_empties_superseded_workbooks(spark, tmp_path):
    (tmp_path / "foreign.xlsx").write_text("someone else's")
    for num_rows in (6, 6, 3):
        df = spark.range(num_rows).selectExpr(
            "id div 2 AS shard", f"id + {num_rows} AS id"
        )
        manifest_df = export_workbooks(df, tmp_path, max_entries=1)

    assert (tmp_path / "foreign.xlsx").read_text() == "someone else's"
    assert {
        path.name: read_workbook(str(path)) for path in tmp_path.rglob("[0-9]*.xlsx")
    } == {
        "0.xlsx": ("R&D", [("id",), (3,)]),
        "0~2.xlsx": ("R&D", [("id",), (4,)]),
        "1.xlsx": ("R&D", [("id",), (5,)]),
        **dict.fromkeys(["1~2.xlsx", "2.xlsx", "2~2.xlsx"], ("Superseded", [])),
    }
    assert {Path(workbook.path).stem for workbook in manifest_df.collect()} == {
        "0",
        "0~2",
        "1",
    }
    superseded_df = find_superseded_workbooks(str(tmp_path), manifest_df).select("file")
    assert_same_rows(superseded_df, [("1~2.xlsx",), ("2.xlsx",), ("2~2.xlsx",)])


def test_part_file_names_sort_numerically_beyond_five_digits(spark, tmp_path):
    part_numbers = [0, 10_000, 99_999, 100_000, 999_999, 1_000_000]
    for part_number in part_numbers:
        (tmp_path / f"part-{part_number:05d}-job-c000.csv").write_text(str(part_number))
    make_names_sortable(spark, str(tmp_path))
    assert [
        int(path.read_text()) for path in sorted(tmp_path.iterdir())
    ] == part_numbers


def test_wide_rows_get_distinct_column_letters(spark, tmp_path):
    cells = [str(i) for i in range(800)]
    df = make_df(spark, shard=[1], id=[1], cells=[cells])
    sheet = SheetSpec(
        F.lit("Wide"), F.expr("CAST(sequence(0, 799) AS array<string>)"), ["cells"]
    )
    workbook = write_workbooks(
        df, str(tmp_path), sheet, shard_by=["shard"], order_by=["id"]
    ).first()
    assert read_workbook(workbook.path)[1] == [tuple(cells)] * 2
