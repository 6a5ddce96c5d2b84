"""Tests for the DataFrame operators, checked against plain Python reference results."""

from __future__ import annotations

import statistics
from collections import defaultdict
from datetime import date
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException

from tests.comparing import assert_same_rows, collect_rows
from tests.making import make_df
from tripledger.operators import bloom, columns, graphs, ordering, positions
from tripledger.operators.medians import doubled_median
from tripledger.operators.rows import dedup_first


def generate_boundary_ids(rng: Random) -> list[int]:
    """Return sorted IDs near block boundaries at every level, plus the int64 min and max."""
    boundaries = [
        0,
        1 << 16,
        3 << 16,
        1 << 40,
        (1 << 40) + (1 << 16),
        -(1 << 40),
        1 << 60,
    ]
    nearby_ids = {
        boundary + rng.randrange(-9, 9) for boundary in boundaries for _ in range(12)
    }
    return sorted(nearby_ids | {-(1 << 63), (1 << 63) - 1})


@pytest.mark.parametrize("partitions", [1, 5])
def test_running_aggregates_span_all_block_boundaries(spark, partitions):
    rng = Random(partitions)
    ids = generate_boundary_ids(rng)
    groups = [rng.choice("ab") for _ in ids]
    values = [rng.choice([None] * 6 + [rng.randrange(-9, 9)]) for _ in ids]
    df = make_df(spark, id=ids, grp=groups, a=values, b=values, c=values).repartition(
        partitions
    )

    expected, values_by_group = [], defaultdict(list)
    for row_id, group, value in zip(ids, groups, values):
        preceding = values_by_group[group]
        aggregates = (
            (preceding[-1], sum(preceding), max(preceding))
            if preceding
            else (None, None, None)
        )
        expected.append((row_id, *aggregates))
        preceding += [] if value is None else [value]

    order = ordering.by_id("id", within=["grp"])
    result_df = ordering.with_preceding_aggregates(
        df, order, a=ordering.LAST, b=ordering.SUM, c=ordering.MAX
    )
    assert_same_rows(
        result_df.select("id", "a_before", "b_before", "c_before"), expected
    )


def test_forward_fill_and_row_numbers(spark):
    df = make_df(spark, line_id=[1 << 50, 70_000, 5, -1], value=[None, "b", "a", None])
    filled_df = ordering.forward_fill(df, ["value"])
    assert_same_rows(
        ordering.with_row_number(filled_df, ordering.LINE_ORDER, "place"),
        [(-1, None, 1), (5, "a", 2), (70_000, "b", 3), (1 << 50, "b", 4)],
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys = [str(i) for i in range(300)]
    groups = [None if i % 10 == 0 else "large" for i in range(300)]
    numbered_df = positions.number_rows(
        make_df(session, grp=groups, key=keys), ["grp"], ["key"], "no"
    )
    expected = [
        (group, key, row_no)
        for group in (None, "large")
        for row_no, key in enumerate(
            sorted(k for k, g in zip(keys, groups) if g == group), start=1
        )
    ]
    assert_same_rows(numbered_df, expected)


def test_head_slice_and_tail(spark):
    df = spark.range(20).repartition(3)
    assert collect_rows(positions.head_rows(df, 2, ["id"])) == [(0,), (1,)]
    assert collect_rows(positions.slice_rows(df, 18, 25, ["id"])) == [(18,), (19,)]
    assert collect_rows(positions.tail_rows(df, 3, ["id"])) == [(17,), (18,), (19,)]


def test_dedup_keeps_entire_first_row_including_nulls(spark):
    keys = ["a", "a", None, None]
    values = ["x", None, "y", "z"]
    df = make_df(spark, line_id=[3, 1, 4, 2], key=keys, value=values)
    assert_same_rows(dedup_first(df, ["key"]), [(1, "a", None), (2, None, "z")])


def test_medians_are_exact(spark):
    rng = Random(0)
    population = [1, 2, 2, 70_000, 1 << 45, (1 << 45) + 1]
    groups = {size: rng.choices(population, k=size) for size in range(1, 12)}
    keys, values = zip(
        *[(key, value) for key, group in groups.items() for value in group]
    )
    assert_same_rows(
        doubled_median(make_df(spark, key=keys, value=values), ["key"], "value"),
        [
            (key, key, int(2 * statistics.median(group)))
            for key, group in groups.items()
        ],
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    names = [f"n{i}" for i in range(160)]
    Random(0).shuffle(names)
    path = names[:100]
    star = names[100:150]
    cycle = names[150:158]
    pair = names[158:]
    edges = [
        *zip(path, path[1:]),
        *[(star[0], leaf) for leaf in star],
        pair,
        pair[::-1],
    ]
    edges += zip(cycle, cycle[1:] + cycle[:1])
    low, high = zip(*edges)

    nodes_by_component = defaultdict(list)
    components_df = graphs.connected_components(make_df(spark, low=low, high=high))
    for node, component in components_df.collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [path, star, cycle, pair])
    )
    assert all(
        component == min(nodes) for component, nodes in nodes_by_component.items()
    )


def test_trace_to_roots_resolves_long_chains_and_excludes_cycles(spark):
    chain = {i: i - 1 for i in range(1, 70)}
    cycles = {100: 100, 101: 102, 102: 103, 103: 101, 104: 103}
    parents_df = make_df(
        spark, node=[*chain, *cycles], parent=[*chain.values(), *cycles.values()]
    )
    assert_same_rows(
        graphs.trace_to_roots(parents_df), [(node, 0, node) for node in chain]
    )


def test_bloom_filter_at_capacity_has_no_false_negatives_and_few_false_positives(spark):
    num_words = bloom.estimate_filter_words(50_000)
    bloom_filter = bloom.build_filter(spark.range(50_000), ["id"], num_words)
    matches_df = bloom.probe_filter(
        spark.range(100_000), ["id"], bloom_filter, num_words, "seen"
    ).filter("seen")
    true_positives, false_positives = matches_df.selectExpr(
        "count_if(id < 5e4)", "count_if(id >= 5e4)"
    ).first()
    assert true_positives == 50_000
    assert false_positives < 50_000 * 0.004


def test_select_columns_reports_all_missing_columns(spark):
    df = make_df(spark, **{"A.I.D.A Nummer": ["1"], "b": ["2"], "c": ["3"]})
    selected_df = columns.select_columns(df, ["A.I.D.A Nummer"], ["x", "c"])
    assert selected_df.columns == ["A.I.D.A Nummer", "c"]
    with pytest.raises(columns.MissingColumnsError, match="x, y"):
        columns.select_columns(df, ["x", "b", "y"])


def test_renaming_headers(spark):
    df = make_df(spark, **{"My Order No": ["1"], "order no": ["2"]})
    replaced_df = columns.replace_in_headers(df, {"Order No": "Activity Code"})
    assert replaced_df.columns == ["My Activity Code", "order no"]
    translated_df = columns.translate_headers(df, {"Order No": "x", "order no": "y"})
    assert translated_df.columns == ["My Order No", "y"]
    with pytest.raises(ValueError, match="order no"):
        columns.translate_headers(df, {"My Order No": "order no"})


def test_type_conversion_skips_missing_columns(spark):
    df = make_df(spark, a=["1,5"], b=["1.000,5"], day=["31.2.2025"])
    parsed_df = columns.parse_grouped_amounts(
        columns.parse_comma_amounts(df, ["a", "x"]), ["b"]
    )
    assert collect_rows(columns.lenient_dates(parsed_df, ["day"])) == [
        (1.5, 1000.5, None)
    ]
    valid_df = make_df(spark, day=["1.2.2025"])
    assert columns.strict_dates(valid_df, ["day"]).first().day == date(2025, 2, 1)
    with pytest.raises(SparkRuntimeException, match="31.2.2025"):
        columns.strict_dates(df, ["day"]).collect()


def test_currency_fallback_keeps_zero(spark):
    df = make_df(spark, billed=[0, None], sold=[5, 6])
    filled_df = columns.apply_currency_fallback(df, {"billed": "sold", "other": "sold"})
    assert collect_rows(filled_df) == [(0, 5), (6, 6)]


def test_drops_only_all_null_or_all_blank_columns(spark):
    df = make_df(spark, empty=["", ""], mixed=["", None], spaces=[" ", " "]).selectExpr(
        "*", "string(NULL) AS `no.values`"
    )
    assert columns.drop_null_columns(df).columns == ["empty", "mixed", "spaces"]
    assert columns.drop_blank_columns(df).columns == ["mixed", "spaces", "no.values"]
