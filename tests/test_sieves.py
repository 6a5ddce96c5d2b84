"""Tests that Bloom prefiltering never misclassifies rows and avoids shuffling release entries."""

from __future__ import annotations

import re

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows
from tripledger.operators import sieves
from tripledger.plans import ledger, ledger_sql
from tripledger.sinks.store import Store


@pytest.mark.parametrize("words", [2, sieves._WORDS])
def test_bloom_split_preserves_all_rows_and_has_no_false_negatives(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieves, "_WORDS", words)
    df = spark.range(2000).selectExpr("nullif(id % 1000, 0) AS key")
    predicate = "key IS NULL OR key < 50"
    candidates_df, unmatched_df = sieves.split_by_bloom_filter(
        df, df.filter(predicate), ["key"]
    )
    assert_same_rows(candidates_df.union(unmatched_df), df)
    assert unmatched_df.filter(predicate).isEmpty() and unmatched_df.count() > 1000


@pytest.mark.parametrize("words", [16, sieves._WORDS])
def test_unambiguous_labels_are_correct(spark, monkeypatch, words):
    monkeypatch.setattr(sieves, "_WORDS", words)
    lookup_df = spark.range(1000).selectExpr(
        "nullif(id, 0) AS key", "string(id % 3) AS label"
    )
    df = lookup_df.withColumnRenamed("label", "expected")
    labelled_df = sieves.with_unambiguous_label(
        df, lookup_df, ["key"], "label", ["0", "1", "2", "unused"]
    )
    assert labelled_df.filter("label <> expected").isEmpty()
    assert labelled_df.filter("label = expected").count() > 400


def test_release_is_exact_with_saturated_filters_and_avoids_shuffle_joins(
    spark, awkward_dir, tmp_path, monkeypatch
):
    session = spark.newSession()
    plans = {}
    original_replace = Store.replace
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def capture_plan(store, name, df):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return original_replace(store, name, df)

    monkeypatch.setattr(Store, "replace", capture_plan)
    monkeypatch.setattr(sieves, "_WORDS", 2)
    invoices_df = ledger.ledger_release_run(session, awkward_dir, str(tmp_path))
    assert not re.search(
        "SortMergeJoin|ShuffledHashJoin", plans["released"] + plans["held"]
    )
    assert_matches_sql(invoices_df, ledger_sql.LEDGER_RELEASE_RUN, awkward_dir)
    store = Store(session, str(tmp_path))
    key_cols = ["feed", "invoice_key", "status"]
    released_df = store.read("released").selectExpr("*", "'released' AS status")
    assert_same_rows(
        released_df.union(store.read("held")).groupBy(*key_cols).count(),
        invoices_df.filter("entries > 0").select(*key_cols, "entries"),
    )
