"""Tests for approximate aggregations and sampling against exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

from tests import making
from tests.comparing import assert_same_rows, run_duckdb_query
from tripledger.estimates import samples, sketches
from tripledger.feeds import CARD
from tripledger.plans import estimates as jobs
from tripledger.plans.cells_sql import LINES
from tripledger.sources.tables import read_feeds


def test_approx_distinct_travellers_is_within_tolerance(spark, data_dir):
    exact = run_duckdb_query(
        f"""WITH {LINES}
        SELECT ['year', 'centre', NULL, 'all'][grouping(cost_centre, year) + 1], cost_centre, year,
               count(*), count(DISTINCT traveller)
        FROM (SELECT *, year(posting_date) AS year FROM line)
        WHERE traveller IS NOT NULL AND year IS NOT NULL GROUP BY ROLLUP (cost_centre, year)""",
        data_dir,
    )
    rows = jobs.approx_distinct_travellers(spark, data_dir).collect()
    estimates = {row[:4]: row.travellers for row in rows}
    assert estimates.keys() == {row[:4] for row in exact}
    assert all(
        abs(estimates[row[:4]] - row[4]) <= max(2, 0.05 * row[4]) for row in exact
    )


def assert_percentiles(estimates, groups: dict) -> None:
    assert_same_rows(
        [row[:4] for row in estimates],
        [
            (*key, percentile, len(amounts))
            for key, amounts in groups.items()
            for percentile in (50, 90, 99)
        ],
    )
    for row in estimates:
        amounts = groups[row.feed, row.month]
        lower_rank = bisect_left(amounts, row.net)
        upper_rank = bisect_right(amounts, row.net)
        assert lower_rank < upper_rank
        assert 100 * lower_rank / len(amounts) <= row.percentile + 0.5
        assert 100 * upper_rank / len(amounts) >= row.percentile - 0.5


def test_percentiles_are_input_values_within_rank_tolerance(spark, data_dir):
    groups = run_duckdb_query(
        f"""WITH {LINES} SELECT feed, date_trunc('month', posting_date)::DATE, list_sort(list(net))
        FROM line WHERE net IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    estimates = jobs.approx_amount_percentiles(spark, data_dir).collect()
    assert_percentiles(
        estimates, {(feed, month): amounts for feed, month, amounts in groups}
    )


def test_percentiles_stay_accurate_beyond_sketch_capacity_and_double_precision(spark):
    lines_df = spark.range(100_000, numPartitions=4).selectExpr(
        "string(99999999999000.0001BD + id * 0.0002BD) AS net_amount_sc",
        "'' AS invoice_date",
    )
    amounts = [
        Decimal("99999999999000.0001") + n * Decimal("0.0002") for n in range(100_000)
    ]
    assert_percentiles(
        sketches.estimate_amount_percentiles({CARD: lines_df}).collect(),
        {("card", None): amounts},
    )


def test_invoice_screening_has_no_false_negatives(spark, data_dir):
    exact = run_duckdb_query(
        f"""WITH {LINES} SELECT feed, replace(invoice_key, ' ', ''), min(received_at) < '2025-07-01'
        FROM line JOIN upload USING (feed, file_id) WHERE invoice_key IS NOT NULL
        GROUP BY ALL HAVING max(received_at) >= '2025-07-01'""",
        data_dir,
    )
    rows = jobs.seen_invoice_screen(spark, data_dir).collect()
    maybe_seen = {row[:2]: row.maybe_seen for row in rows}
    assert maybe_seen.keys() == {row[:2] for row in exact}
    assert all(maybe_seen[row[:2]] for row in exact if row[2])
    false_positive_flags = [maybe_seen[row[:2]] for row in exact if not row[2]]
    assert sum(false_positive_flags) <= max(3, 0.01 * len(false_positive_flags))


def test_stratified_sample_is_complete_unbiased_and_deterministic(spark, data_dir):
    strata = run_duckdb_query(
        f"WITH {LINES} SELECT feed, cost_centre, list_sort(list(line_id)) FROM line GROUP BY ALL",
        data_dir,
    )
    sample = jobs.audit_sample_stratified(spark, data_dir).collect()
    rows_by_stratum = defaultdict(list)
    below_median = []
    for row in sample:
        rows_by_stratum[row.feed, row.cost_centre].append(row)
    for feed, cost_centre, ids in strata:
        rows = rows_by_stratum[feed, cost_centre]
        assert (
            len({row.line_id for row in rows} & set(ids))
            == len(rows)
            == min(len(ids), 20)
        )
        assert {row[3:] for row in rows} == {(len(ids), len(ids) / len(rows))}
        below_median += [
            row.line_id < ids[len(ids) // 2] for row in rows if len(ids) > 40
        ]
    assert abs(sum(below_median) / len(below_median) - 0.5) <= 0.02 + 2 / math.sqrt(
        len(below_median)
    )

    repartitioned = {
        feed: df.repartition(3) for feed, df in read_feeds(spark, data_dir).items()
    }
    assert_same_rows(samples.stratified_sample(repartitioned), sample)
    assert set(samples.stratified_sample(repartitioned, seed=1).collect()) != set(
        sample
    )


def test_monetary_unit_sample_uses_inclusive_upper_bound(spark):
    amounts = ["24", "1", "-50", "9,99", "30"]
    lines_df = making.lines(
        spark, CARD, *[{"net_amount_sc": amount} for amount in amounts]
    )
    sample_df = samples.monetary_unit_sample({CARD: lines_df}, start=25, interval=10)
    assert_same_rows(sample_df.select("line_id", "hits"), [(2, 1), (5, 3)])
