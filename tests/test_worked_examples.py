"""Test jobs against hand-calculated results on synthetic data covering ties, nulls and thresholds.

Input tables and expected results have one row per line, delimited by ``|``, with ``-`` for null.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from random import Random

import pytest

from tests import making
from tripledger.cli import JOBS

_COLUMN_PARSERS = {"file_id": int, "received_at": datetime.fromisoformat}


def parse_text_table(text: str) -> list[list[str]]:
    return [
        [value.strip() for value in row.split("|")] for row in text.strip().splitlines()
    ]


def rows(text: str) -> list[dict]:
    """Parse a text table with a header into numbered rows, defaulting ``file_id`` to 1."""
    header, *body = parse_text_table(text)
    return [
        {"line_id": line_no, "line_no": line_no, "file_id": 1}
        | {
            name: _COLUMN_PARSERS.get(name, str)(cell)
            for name, cell in zip(header, row)
            if cell != "-"
        }
        for line_no, row in enumerate(body, start=1)
    ]


def written(value: object) -> str:
    if isinstance(value, Decimal | float):
        return f"{float(value):.10g}"
    return (
        ",".join(value)
        if isinstance(value, list)
        else "-" if value is None else str(value)
    )


VERSIONS = """
    file_id | feed          | file_name | received_at
    1       | hotel_invoice | jan.csv   | 2025-02-01
    2       | hotel_invoice | jan.csv   | 2025-02-02
    2       | hotel_invoice | jan.csv   | 2025-02-02
    3       | card          | jan.csv   | 2025-02-03"""

EXAMPLES = {
    "trial_balance_monthly": {
        "hotel_invoice_lines": """
            invoice_no | invoice_date | net_bc | vat_bc | gross_bc
            A          | 31.1.2025    | 100    | 7      | 107
            B          | 1.2.2025     | -30    | -      | -30
            -          | 30.2.2025    | 5      | 1      | 6
            -          | 2.2.2025     | -      | -      | -""",
        "result": """
            1300 | 2025-01-01 | 1 | 0   | 107 | -107
            1300 | 2025-02-01 | 1 | 30  | 0   | -77
            1910 | 2025-01-01 | 1 | 7   | 0   | 7
            1910 | 2025-02-01 | 1 | 0   | 0   | 7
            6300 | -          | 1 | 5   | 0   | 5
            6300 | 2025-01-01 | 1 | 100 | 0   | 105
            6300 | 2025-02-01 | 2 | 0   | 30  | 75""",
    },
    "vat_return_summary": {
        "card_lines": """
            invoice_no | invoice_date | vat_rate | net_amount_sc | tax_sc
            A          | 1.1.2025     | 19       | 100           | 19
            -          | 31.3.2025    | 19,00    | -10           | -1,9
            A          | 1.4.2025     | 7        | 100           | -
            A          | -            | -        | 5             | 0""",
        "result": """
            card | 2025-01-01 | SP | 2 | 90  | 17.1 | -1.9
            card | 2025-04-01 | PL | 1 | 100 | 0    | 0
            card | -          | ZE | 1 | 5   | 0    | 0""",
    },
    "foreign_vat_reclaim": {
        "hotel_expense_lines": """
            invoice_no | hotel_country | provider_tax_no | vat_bc | vat_sc | sales_currency
            A          | hu            | HU1             | 10,50  | 4.200  | HUF
            A          | HU            | -               | -      | 8.000  | HUF
            B          | HU            | -               | -      | 2      | EUR
            C          | HU            | HU1             | -      | 3      | -
            D          | DE            | DE1             | 7      | 7      | EUR""",
        "hotel_invoice_lines": """
            invoice_no | invoice_date | hotel_country | vat_bc
            A          | 31.12.2024   | AT            | 10
            A          | 31.12.2024   | AT            | 0""",
        "result": """
            HU | -    | EUR | 2 | 2 | 12.5 | 10.5
            HU | -    | HUF | 1 | 1 | 8000 | 0
            HU | -    | -   | 1 | 1 | 3    | 3
            AT | 2024 | EUR | 1 | 1 | 10   | 0""",
    },
    "late_posting_accruals": {
        "statement_uploads": """
            file_id | feed | file_name | received_at
            1       | card | a         | 2025-01-31 23:59:59
            2       | card | b         | 2025-02-01
            2       | card | b         | 2025-02-01
            3       | card | c         | 2025-04-01""",
        "card_lines": """
            file_id | travel_date | net_amount_sc
            1       | 1.1.2025    | 1
            2       | 31.1.2025   | 20
            3       | 5.1.2025    | 300
            4       | 5.1.2025    | 4000""",
        "result": """
            - | 2025-01-01 | 2025-02-01 | 1 | 20  | 300
            - | 2025-01-01 | 2025-04-01 | 1 | 300 | 0""",
    },
    "payables_due_schedule": {
        "hotel_invoice_lines": """
            invoice_no | invoice_date | due_date  | gross_bc
            A          | soon         | -         | 60
            A          | 1.1.2025     | 10.1.2025 | 40
            B          | 5.1.2025     | 4.1.2025  | 7
            C          | -            | 6.1.2025  | 1000""",
        "result": """
            2025-01-01 | 100 | 0   | 1 | 100
            2025-01-05 | 7   | 7   | 1 | 100
            2025-01-10 | 0   | 100 | 0 | 0""",
    },
    "spend_rollup": {
        "card_lines": """
            cost_centre | project_no | line_type | net_amount_sc
            K           | -          | SO        | 1
            K           | no         | FL        | 20
            K           | NO         | -         | -""",
        "result": """
            0 | - | - | -   | 3 | 21
            1 | K | - | -   | 3 | 21
            2 | K | - | -   | 1 | 1
            2 | K |   | -   | 2 | 20
            3 | K | - | -   | 1 | 1
            3 | K |   | 100 | 2 | 20""",
    },
    "cost_centre_monthly_spend": {
        "card_lines": """
            invoice_date | line_type | net_amount_sc
            1.2.2024     | FL        | 100
            1.12.2024    | DO        | 20
            1.2.2025     | XX        | 3
            -            | FL        | 9000""",
        "hotel_invoice_lines": """
            invoice_date | net_bc
            28.2.2025    | 50""",
        "result": """
            - | 2024-02-01 | 100 | 0  | 0  | 0 | 100 | 100 | -
            - | 2024-12-01 | 0   | 20 | 0  | 0 | 20  | 120 | -
            - | 2025-02-01 | 0   | 0  | 50 | 3 | 53  | 53  | 100""",
    },
    "top_suppliers_per_cost_centre": {
        "card_lines": """
            merchant | net_amount_sc
            Z  Air   | 4
            z air    | 5
            é        | 5
            d        | 5
            c        | 5
            b        | 5
            a        | 5
            a        | -
            -        | 99""",
        "result": """
            - | 1 | z air | 9 | 2
            - | 2 | a     | 5 | 1
            - | 3 | b     | 5 | 1
            - | 4 | c     | 5 | 1
            - | 5 | d     | 5 | 1""",
    },
    "route_segment_spend": {
        "card_lines": """
            line_type | routing           | net_amount_sc
            FL        | fra/ LHR//FRA/lhr | 100
            DO        | A/A/B             | -0,0001
            FL        | FRA/              | 7
            SO        | FRA/LHR           | 7""",
        "result": """
            FL | FRA | LHR | 2 | 66.6666
            FL | LHR | FRA | 1 | 33.3333
            DO | A   | A   | 1 | -0.0001
            DO | A   | B   | 1 | -0.0001""",
    },
    "traveller_trips": {
        "card_lines": """
            traveller_name | travel_date | net_amount_sc
            Ann Roe        | 30.12.2024  | 100
            ANN  ROE       | 3.1.2025    | -
            ann roe        | 6.1.2025    | 7""",
        "hotel_invoice_lines": """
            traveller_name | travel_date | net_bc
            Ann Roe        | 1.1.2025    | 80""",
        "result": """
            ann roe | 2024-12-30 | 2025-01-03 | 3 | 100 | 80
            ann roe | 2025-01-06 | 2025-01-06 | 1 | 7   | 0""",
    },
    "hotel_double_billing": {
        "hotel_invoice_lines": """
            traveller_name | travel_date | gross_bc
            Roe            | 2.1.2025    | 1000
            Roe            | 2.1.2025    | -5""",
        "hotel_expense_lines": """
            traveller_name | travel_date | gross_bc
            ROE            | 1.1.2025    | 1.000
            Roe            | 3.1.2025    | 1000,00
            Roe            | 4.1.2025    | 1000
            Roe            | 2.1.2025    | -5""",
        "result": """
            1 | 1 | roe | 1000 | -1
            1 | 2 | roe | 1000 | 1""",
    },
    "overlapping_hotel_nights": {
        "hotel_expense_lines": """
            service_code | traveller_name | travel_date | destination | gross_sc | sales_currency
            LOG          | Roe            | 1.1.2025    | Wien        | 100      | EUR
            LOG          | Roe            | 1.1.2025    | Pest        | 90       | EUR
            LOG          | Roe            | 1.1.2025    | Pest        | -4.000   | HUF
            LOG          | Roe            | 1.1.2025    | Pest        | 300      | PLN
            LOG          | Roe            | 2.1.2025    | Pest        | 90       | EUR
            LOG          | Roe            | 2.1.2025    | Pest        | 4.000    | HUF
            LOG          | Roe            | 2.1.2025    | Wien        | 100      | EUR
            LOG          | Roe            | 2.1.2025    | Wien        | -100     | EUR""",
        "result": """
            roe | 2025-01-01 | wien | EUR | 1 | 100 | 2
            roe | 2025-01-01 | pest | EUR | 1 | 90  | 2
            roe | 2025-01-01 | pest | PLN | 1 | 300 | 2""",
    },
    "card_refund_matching": {
        "card_lines": """
            invoice_no | item_no | traveller_name | travel_date | gross_amount
            A          | 1       | Roe            | 1.1.2025    | -50
            A          | 2       | Roe            | 1.1.2025    | 50
            A          | 2       | Roe            | 1.1.2025    | 50
            B          | 1       | ROE            | 1.1.2025    | -50
            B          | 2       | -              | 1.1.2025    | 9
            B          | 3       | -              | 1.1.2025    | -9""",
        "result": """
            1 | -50 | 2 | True
            4 | -50 | - | -
            6 | -9  | - | -""",
    },
    "hotel_rebill_chains": {
        "hotel_invoice_lines": """
            invoice_no | zero_invoice_no | gross_bc
            A          | unknown         | 1
            B          | -               | 20
            B          | A               | -
            C          | B               | 300
            L          | L               | 5""",
        "result": """
            A | - | A | 0 | 321 | True
            B | A | A | 1 | 321 | True
            C | B | A | 2 | 321 | False
            L | L | - | - | -   | False""",
    },
    "receipt_payment_groups": {
        "hotel_expense_lines": """
            receipt_no | payment_receipts | gross_bc
            9          | p, q,            | 1
            10         | q                | 20
            8          | Q                | -
            7          | -                | 4
            -          | q,Q              | 500""",
        "result": """
            9  | 10 | 2 | 2 | 21
            10 | 10 | 2 | 2 | 21
            8  | 8  | 1 | 1 | 0
            7  | 7  | 1 | 0 | 4""",
    },
    "traveller_identity_groups": {
        "hotel_invoice_lines": """
            traveller_name | personal_id
            Roe            | 1
            ROE            | 2
            Poe            | 2
            Poe            | -
            Doe            | 1
            Moe            |""",
        "result": """
            roe | poe | 3 | 2 | 5
            poe | poe | 3 | 2 | 5
            doe | poe | 3 | 2 | 5
            moe | moe | 1 | 0 | 1""",
    },
    "hotel_provider_groups": {
        "hotel_invoice_lines": """
            provider | destination | provider_tax_no | net_bc
            Adler    | Ulm         | T1              | 1
            Adlr     | Ulm         | -               | 20
            Eagle    | Bonn        | T1              | 300
            Alder    | Ulm         | -               | 4
            Adler    | Kiel        | -               | -""",
        "result": """
            adler | ulm  | adler | ulm  | 3 | 321
            adlr  | ulm  | adler | ulm  | 3 | 321
            eagle | bonn | adler | ulm  | 3 | 321
            alder | ulm  | alder | ulm  | 1 | 4
            adler | kiel | adler | kiel | 1 | 0""",
    },
    "ledger_correction_postings": {
        "statement_uploads": VERSIONS,
        "hotel_invoice_lines": """
            file_id | invoice_no | cost_centre | net_bc | vat_bc | gross_bc
            1       | A          | K1          | 100    | 7      | 107
            2       | A          | K2          | 90     | 7      | 97
            9       | A          | K2          | 10     | 0      | 10""",
        "result": """
            hotel_invoice | A | 1300 | -  | - | -  | -117 | -107 | 10
            hotel_invoice | A | 6300 | K1 |   | ZE | 100  | 0    | -100
            hotel_invoice | A | 6300 | K2 |   | ZE | 10   | 100  | 90""",
    },
    "resent_file_changes": {
        "statement_uploads": VERSIONS,
        "hotel_invoice_lines": """
            file_id | position_no | net_bc | cost_centre
            1       | -           | 1      | -
            1       | -           | 2      | -
            1       | 7           | 3      | -
            2       | -           | 1      | -
            2       | -           | 2,0    |
            2       | 07          | 3      | -""",
        "result": """
            hotel_invoice | 1 | 2 | 2 | 5 | changed | cost_centre,net_bc
            hotel_invoice | 1 | 2 | 3 | - | removed |
            hotel_invoice | 1 | 2 | - | 6 | added   |""",
    },
    "ledger_release_run": {
        "statement_uploads": VERSIONS,
        "hotel_invoice_lines": """
            file_id | invoice_no | invoice_date | net_bc | gross_bc
            1       | A          | 1.1.2025     | 10     | 10,009
            1       | B          | 1.1.2025     | 10     | 10
            2       | A          | 1.1.2025     | 10     | 10,009
            2       | A          | 1.1.2025     | 10     | 10,009
            2       | C          | 1.1.2025     | 10     | 10,01
            2       | D          | 31.2.2025    | 10     | 99
            2       | -          | 1.1.2025     | 10     | 10""",
        "card_lines": """
            file_id | invoice_no | action_no
            3       | A          | four""",
        "result": """
            hotel_invoice | A | released   | 1 | 1 | 1 | 3 | -10.009 | 0 | 10
            hotel_invoice | B | withdrawn  | 1 | 0 | 0 | 0 | 0       | 0 | 0
            hotel_invoice | C | unbalanced | 0 | 0 | 1 | 3 | -10.01  | 0 | 10
            hotel_invoice | D | incomplete | 0 | 0 | 1 | 3 | -99     | 0 | 10
            hotel_invoice | - | no_invoice | 0 | 0 | 1 | 1 | 0       | 0 | 10
            card          | A | unreadable | 0 | 0 | 1 | 3 | 0       | 0 | 0""",
    },
    "unassigned_cost_allocation": {
        "hotel_invoice_lines": """
            invoice_no | cost_centre | net_bc
            A          | K3          | 5
            A          | K2          | 5
            A          | K1          | 5
            A          | K0          | -5
            A          | -           | -1
            B          |             | 2""",
        "result": """
            hotel_invoice | A | K1 | -1 | -0.34
            hotel_invoice | A | K2 | -1 | -0.33
            hotel_invoice | A | K3 | -1 | -0.33
            hotel_invoice | B | -  | 2  | 2""",
    },
    "invoice_balance_check": {
        "hotel_invoice_lines": """
            invoice_no | net_bc  | vat_bc | gross_bc
            A          | 10,0099 | 1      | 11
            B          | 9,99    | 1      | 11
            B          | -       | -      | -
            -          | 3       | 1      | 4""",
        "result": """
            hotel_invoice | B | -11 | 1 | 9.99 | -0.01 | 2 | 1
            hotel_invoice | - | 0   | 0 | 3    | 3     | 1 | 0""",
    },
    "vat_line_check": {
        "hotel_invoice_lines": """
            net_bc | vat_bc | gross_bc | vat_rate
            1,50   | 0,13   | 1,65     | 7
            1,50   | 0,08   | -        | 7
            100    | 19     | 119,03   | -""",
        "result": """
            hotel_invoice | 2 | 1.5 | 0.08 | 7 | -0.03 | -
            hotel_invoice | 3 | 100 | 19   | - | -     | 0.03""",
    },
    "hotel_stated_total_check": {
        "hotel_invoice_lines": """
            file_id | invoice_no | invoice_gross | gross_bc
            1       | A          | 10            | 10,009
            1       | B          | ten           | 4
            1       | C          | 10            | 4
            2       | C          | 11            | 6
            1       | D          | 10            | 9,99""",
        "result": """
            hotel_invoice | B | -  | 0 | 4    | -     | 1
            hotel_invoice | C | 10 | 2 | 10   | 0     | 2
            hotel_invoice | D | 10 | 1 | 9.99 | -0.01 | 1""",
    },
    "fare_outliers": {
        "card_lines": """
            line_type | routing | net_amount_sc
            FL        | A/B     | 9
            FL        | a/b     | 10
            FL        | A/B     | 10
            FL        | A/B     | 11
            FL        | A/B     | 21
            FL        | A/B     | 21,01
            DO        | A/B     | 900""",
        "result": "6 | FL | a/b | 21.01 | 6 | 10.5 | 1",
    },
    "invoice_position_gaps": {
        "card_lines": """
            invoice_no | item_no
            A          | 003
            A          | 6
            A          | 4
            A          | 5a
            -          | 9""",
        "result": """
            card | A | 1 | 2 | 2
            card | A | 5 | 5 | 1""",
    },
    "card_invoice_number_collisions": {
        "card_lines": """
            invoice_no | item_no | gross_amount
            A 1        | 1       | 0,125
            A1         | 1       | 0,135
            A1         | 1       | 0,135
            a1         | 1       | 7""",
        "result": """
            A 1 | A1 | 2 | 1 | 1 | -0.12
            A1  | A1 | 2 | 2 | 2 | -0.14""",
    },
    "repeated_uploads": {
        "hotel_invoice_lines": """
            file_id | net_bc
            1       | 1
            1       | -
            2       | -
            2       | 1
            3       | 1
            3       |
            4       | 1
            4       | -""",
        "result": "hotel_invoice | 4 | 1 | 2 | 1 | 0",
    },
    "expense_fallback_revaluation": {
        "hotel_expense_lines": """
            receipt_date | sales_currency | gross_bc | gross_sc
            2.1.2025     | PLN            | 10       | 30
            2.1.2025     | PLN            | 15       | 70
            1.1.2025     | PLN            | -        | 8
            9.3.2025     | PLN            | -        | 8
            9.3.2025     | EUR            | -        | 8""",
        "result": """
            3 | PLN | 8 | -          | -    | -
            4 | PLN | 8 | 2025-01-02 | 0.25 | 2""",
    },
}


@pytest.fixture(scope="module")
def results(spark, pool, tmp_path_factory):
    """Submit all example jobs concurrently; each test then waits on its own future."""

    def run_job(job: str, data_dir: str) -> list[list[str]]:
        return [list(map(written, row)) for row in JOBS[job](spark, data_dir).collect()]

    futures = {}
    for job, example in EXAMPLES.items():
        tables = {
            name: rows(text) for name, text in example.items() if name != "result"
        }
        data_dir = making.write_tables(tmp_path_factory.mktemp(job), **tables)
        futures[job] = pool.submit(run_job, job, data_dir)
    return futures


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(results, job):
    assert sorted(results[job].result()) == sorted(
        parse_text_table(EXAMPLES[job]["result"])
    )


def test_receipt_grouping_handles_long_chain_and_star_graphs(spark, tmp_path):
    chain = Random(0).sample(range(1000, 1600), 600)
    receipts = [(receipt, f"{i},{i + 1}") for i, receipt in enumerate(chain)]
    receipts += [(receipt, "shared") for receipt in range(2000, 5000)]
    lines = [
        {"receipt_no": str(receipt), "payment_receipts": refs}
        for receipt, refs in receipts
    ]
    data_dir = making.write_tables(tmp_path, hotel_expense_lines=lines)

    groups_df = JOBS["receipt_payment_groups"](spark, data_dir)
    sizes_df = groups_df.groupBy("group_receipt", "receipts", "payments").count()
    assert sorted(sizes_df.collect()) == [
        ("1000", 600, 601, 600),
        ("2000", 3000, 1, 3000),
    ]
