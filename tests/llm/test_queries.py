"""Tests for corpus jobs that have an equivalent reference SQL query."""

from __future__ import annotations

import duckdb
import pytest

from tests.comparing import assert_same_rows
from tripledger.llm import joins, queries, queries_sql

CASES = [
    (queries.near_duplicate_documents, queries_sql.NEAR_DUPLICATE_DOCUMENTS),
    (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
    (queries.url_verdicts, queries_sql.URL_VERDICTS),
    (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
]


@pytest.mark.parametrize(("job", "sql"), CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql_without_broadcast_hints(
    spark, sample_dir, monkeypatch, job, sql
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with duckdb.connect() as conn:
        for name in ("documents", "pages", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(sql)
        result_df = job(spark, sample_dir)
        types = [
            str(dtype).lower().replace("varchar", "string") for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(result_df, expected.fetchall())
