"""Tests comparing each job with its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.comparing import assert_matches_sql, collect_rows
from tripledger.cli import JOBS


def get_reference_sql(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


CASES = [
    (name, tables)
    for tables in ("sample", "awkward", "empty")
    for name in JOBS
    if get_reference_sql(name) or tables == "empty"
]

# Expected rows on empty input for jobs without reference SQL. Defaults to no rows.
EMPTY_INPUT_ROWS = {"approx_distinct_travellers": [("all", None, None, 0, 0)]}


def check(spark, name: str, data_dir: str) -> None:
    result = JOBS[name](spark, data_dir)
    if sql := get_reference_sql(name):
        assert_matches_sql(result, sql, data_dir)
    else:
        assert collect_rows(result) == EMPTY_INPUT_ROWS.get(name, [])


@pytest.fixture(scope="module")
def checks(request, spark, pool):
    """Submit all selected cases to run concurrently; each test waits on its own future."""
    items = request.session.items
    selected = [item.callspec.params for item in items if item.module is request.module]
    return {
        (case["name"], case["tables"]): pool.submit(
            check, spark, case["name"], request.getfixturevalue(f"{case['tables']}_dir")
        )
        for case in selected
    }


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_job_returns_expected_rows(checks, name, tables):
    checks[name, tables].result()
