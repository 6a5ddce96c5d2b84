"""Tests for the ML models, including their accuracy on held-out lines."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests import making
from tests.comparing import assert_same_rows, run_duckdb_query, collect_rows
from tripledger.feeds import CARD, HOTEL_INVOICE
from tripledger.models import activity, anomalies, cost_centres, room_prices, segments
from tripledger.plans import models as jobs
from tripledger.plans.cells_sql import LINES
from tripledger.sources.tables import read_lines

CUTOFF_DATE = date(2025, 7, 1)
BEFORE, AFTER = "30.06.2025", "01.07.2025"


def test_activity_classifier_distinguishes_flights_from_rail(spark, data_dir, tmp_path):
    rows = jobs.activity_classifier(spark, data_dir, str(tmp_path)).collect()
    expected_sql = f"""WITH {LINES}
        SELECT line_id, if(line_type IS NULL, 'untyped', 'test'), 100 + (line_type = 'DO')::INT
        FROM card
        WHERE line_type IS NULL OR line_type IN ('FL', 'DO') AND posting_date >= '{CUTOFF_DATE}'"""
    assert_same_rows(
        [row[:3] for row in rows], run_duckdb_query(expected_sql, data_dir)
    )
    assert all(0 <= row.p_flight <= 1 for row in rows)
    assert all(row.predicted == (100 if row.p_flight >= 0.5 else 101) for row in rows)
    is_misclassified = [
        row.predicted != row.actual for row in rows if row.role == "test"
    ]
    assert len(is_misclassified) < 200 or np.mean(is_misclassified) <= 0.1
    assert PipelineModel.load(str(tmp_path / "model")).stages


def test_cost_centres_are_suggested_correctly(spark, data_dir):
    rows = jobs.cost_centre_suggestion(spark, data_dir).collect()
    lines = run_duckdb_query(
        f"""WITH {LINES} SELECT feed, line_id, nullif(trim(cost_centre), '') AS label,
        label IS NULL OR posting_date >= '2025-10-01' FROM line""",
        data_dir,
    )
    assert_same_rows(
        [(row.feed, row.line_id, row.actual) for row in rows],
        [line[:3] for line in lines if line[3]],
    )
    assert {row.suggested for row in rows} <= {line[2] for line in lines if not line[3]}
    assert all(0 <= row.confidence <= 1 for row in rows)
    is_correct = [row.suggested == row.actual for row in rows if row.role == "test"]
    assert len(is_correct) < 1000 or np.mean(is_correct) >= 0.9


def test_room_price_model_outperforms_median_baseline(spark, data_dir):
    rows = jobs.room_price_model(spark, data_dir).collect()
    nights = run_duckdb_query(
        f"""WITH {LINES} SELECT line_id, gross, travel_day >= '{CUTOFF_DATE}' FROM invoice
        WHERE service_code = 'LOG' AND gross > 0 AND travel_day IS NOT NULL""",
        data_dir,
    )
    assert_same_rows(
        [row[:2] for row in rows], [night[:2] for night in nights if night[2]]
    )
    assert all(row.expected > 0 for row in rows)
    log_actual, log_predicted = np.log(
        [(float(row.gross), row.expected) for row in rows]
    ).T
    log_median = np.log(
        np.median([float(night[1]) for night in nights if not night[2]])
    )
    mae = np.abs(log_actual - log_predicted).mean()
    baseline_mae = np.abs(log_actual - log_median).mean()
    assert len(rows) < 200 or mae <= 0.5 * baseline_mae


def _predict_activities(spark, path, training: bool, label: str):
    ticket = {
        "merchant": "Air",
        "invoice_date": BEFORE if training else AFTER,
        "line_type": "FL",
    }
    lines_df = making.lines(
        spark, CARD, ticket, {**ticket, "invoice_date": AFTER, "line_type": label}
    )
    return activity.classify_activities(lines_df, CUTOFF_DATE, path).select("p_flight")


def _predict_cost_centres(spark, path, training: bool, label: str):
    line = {"traveller_name": "Roe", "invoice_date": BEFORE if training else AFTER}
    held_out = {"traveller_name": "Unseen", "invoice_date": AFTER, "cost_centre": label}
    lines_df = making.lines(spark, CARD, {**line, "cost_centre": "K1"}, held_out)
    return cost_centres.suggest_cost_centres(
        {CARD: lines_df}, CUTOFF_DATE, path
    ).select("suggested")


def _predict_room_prices(spark, path, training: bool, label: str):
    night = {
        "service_code": "LOG",
        "travel_date": BEFORE if training else AFTER,
        "gross_bc": "90",
    }
    held_out = {**night, "travel_date": AFTER, "gross_bc": label, "provider": "Unseen"}
    lines_df = making.lines(spark, HOTEL_INVOICE, night, held_out)
    return room_prices.expected_room_prices(lines_df, CUTOFF_DATE, path).select(
        "expected"
    )


@pytest.mark.parametrize(
    ("predict", "labels"),
    [
        (_predict_activities, ["FL", "DO"]),
        (_predict_cost_centres, ["K1", "K2"]),
        (_predict_room_prices, ["90", "900"]),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path, predict, labels):
    preds_a, preds_b = (
        collect_rows(predict(spark, str(tmp_path / label), True, label))
        for label in labels
    )
    assert preds_a == preds_b != [(None,)]
    assert (
        collect_rows(predict(spark, str(tmp_path / "untrained"), False, labels[0]))
        == [(None,)] * 2
    )


def test_every_traveller_is_assigned_a_segment(spark, data_dir):
    rows = jobs.traveller_segments(spark, data_dir).collect()
    features_sql = f"""WITH {LINES} SELECT traveller, count(*), avg((line_type = 'FL')::INT), avg(net)
        FROM card WHERE line_type IN ('FL', 'DO') AND traveller IS NOT NULL AND net > 0
        GROUP BY traveller"""
    assert_same_rows(
        [row[:4] for row in rows], run_duckdb_query(features_sql, data_dir)
    )
    assert {row.segment for row in rows} <= {1, 2, 3, 4}


def test_segments_form_compact_clusters(spark, sample_dir):
    rows = jobs.traveller_segments(spark, sample_dir).collect()
    ticket_counts, flight_share, mean_net = np.array([row[1:4] for row in rows]).T
    features = np.column_stack([np.log(ticket_counts), flight_share, np.log(mean_net)])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    cluster_ids = np.array([row.segment - 1 for row in rows])
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [features[cluster_ids == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == cluster_ids) >= 0.95
    assert ((features - centroids[cluster_ids]) ** 2).sum() <= 0.55 * (
        features**2
    ).sum()


def test_identical_travellers_share_one_segment(spark):
    tickets = [
        {"traveller_name": name, "line_type": "FL", "net_amount_sc": "5"}
        for name in "abc"
    ]
    segments_df = segments.segment_travellers(making.lines(spark, CARD, *tickets))
    assert collect_rows(segments_df.select("segment")) == [(1,)] * 3


def test_every_invoice_has_an_anomaly_score(spark, data_dir):
    rows = jobs.invoice_anomaly_scores(spark, data_dir).collect()
    invoices_sql = f"""WITH {LINES} SELECT feed, invoice_key, count(*) FROM line
        WHERE invoice_key IS NOT NULL GROUP BY ALL"""
    assert_same_rows(
        [row[:3] for row in rows], run_duckdb_query(invoices_sql, data_dir)
    )
    assert all(0 <= row.score < np.inf for row in rows)


def test_injected_anomalies_rank_first(spark, sample_dir, tmp_path):
    # Inject two anomalies: one invoice with inflated amounts and one billed years late.
    lines_df = read_lines(spark, sample_dir, HOTEL_INVOICE)
    inflated_invoice, late_invoice = lines_df.selectExpr(
        "min(invoice_no)", "max(invoice_no)"
    ).first()
    overrides = [
        (inflated_invoice, "net_bc", "90000000"),
        (inflated_invoice, "vat_bc", "6300000"),
        (inflated_invoice, "vat_rate", "7"),
        (late_invoice, "travel_date", "1.1.2015"),
    ]
    modified_df = lines_df.withColumns(
        {
            column: F.when(F.col("invoice_no") == invoice_no, value).otherwise(
                F.col(column)
            )
            for invoice_no, column, value in overrides
        }
    )
    scores_df = anomalies.score_invoices(
        {HOTEL_INVOICE: modified_df}, str(tmp_path / "model")
    )
    ranked_rows = scores_df.orderBy("ranking").collect()
    assert [row.ranking for row in ranked_rows] == list(range(1, len(ranked_rows) + 1))
    assert {row.invoice_key: row.reason for row in ranked_rows[:2]} == {
        inflated_invoice: "largest_line",
        late_invoice: "billing_delay",
    }
