"""DuckDB reference queries for validating the jobs in `tripledger.plans.journals`."""

from __future__ import annotations

from tripledger.plans.cells_sql import (
    LINES,
    account,
    comma,
    day,
    first,
    nan,
    total,
    trimmed,
    build_typed_ctes,
)

TAX_CODE = "CASE rate WHEN 19 THEN 'SP' WHEN 7 THEN 'PL' ELSE 'ZE' END"
DASHED_PROJECT = """CASE length(project_no)
    WHEN 16 THEN project_no[:12] || '-0' || project_no[13:]
    WHEN 17 THEN project_no[:14] || '-' || project_no[15:] ELSE project_no END"""
CARD_PROJECT = f"if(upper({trimmed('project_no')}) = 'NO', '', {DASHED_PROJECT})"
HOTEL_PROJECT = f"if(project_no IS NULL OR project_no = 'NO', '', {DASHED_PROJECT})"
HOTEL_ACCOUNT = f"""CASE WHEN project_no LIKE '%650' THEN 4301
    WHEN coalesce({trimmed("project_no")}, '') = '' THEN 6300 ELSE 4300 END::BIGINT"""

# Negated gross total, rounded half-even to the cent.
_GROSS = total("gross")
CARD_CREDIT = f"""(-if(abs({_GROSS}) % 0.02 = 0.005,
    {_GROSS} - sign({_GROSS}) * 0.005, round({_GROSS}, 2)))::DECIMAL(28, 4)"""

ACTIVITIES = """
card_mode AS (
    SELECT *, CASE WHEN line_type = 'FL' THEN 100 WHEN line_type = 'DO' THEN 101
                   WHEN line_type = 'SO' AND service_line2 LIKE '%Flug%' THEN 100
                   WHEN line_type = 'SO' AND service_line2 LIKE '%Bahn%' THEN 101
              END::BIGINT AS own,
           coalesce(line_type IN ('FL', 'DO', 'SO'), true) AS coded
    FROM card),
card_coded AS (
    SELECT *, row_number() OVER so_far AS place_in_table,
           if(coded, last_value(own IGNORE NULLS) OVER so_far, NULL) AS activity_code,
           if(coded, max(if(own IS NULL, NULL, line_id)) OVER so_far, NULL) AS source_line_id
    FROM card_mode WINDOW so_far AS (ORDER BY line_id))"""

JOURNAL_COLUMNS = """account_code, cost_centre, project_no, activity_code, invoice_no, posting_date,
    cur_amount, amount, description, tax_code, posting_type, supid"""


def _card_account(project: str) -> str:
    return f"coalesce({account('action_no')}, if({project} LIKE '%650', 4300, 4301))"


def _card_description(number: str, *cells: str) -> str:
    trip_suffix = "".join(f" || ' ' || coalesce({column}, '')" for column in cells)
    return trimmed(f"{nan(number)} || ' POS' || {nan('item_no')}{trip_suffix}")


def _card_postings(number: str, vat: str, project: str, *cells: str) -> str:
    def build_invoice_leg(leg: str, amount: str, table: str) -> str:
        return f"""
        SELECT '{leg}' AS leg, min(line_id) AS line_id, invoice_key, {number} AS invoice_no,
               {day(first("invoice_date"))} AS posting_date, {amount} AS amount,
               {number} || ' ' || {nan(first("invoice_date"))} AS description
        FROM {table} WHERE invoice_key IS NOT NULL GROUP BY invoice_key"""

    return f"""{build_invoice_leg("payable", CARD_CREDIT, "card_item")}
        UNION ALL {build_invoice_leg("tax", total(vat), "card")}
        UNION ALL BY NAME
        SELECT 'detail' AS leg, line_id, invoice_key, {number} AS invoice_no, posting_date,
               net AS amount, {_card_description(number, *cells)} AS description,
               {_card_account(project)} AS account_code, cost_centre, {project} AS project_no,
               activity_code, {TAX_CODE} AS tax_code
        FROM card_coded"""


def _hotel_description(number: str, transform=str) -> str:
    position, name, service = (
        nan(transform(column))
        for column in ("position_no", "traveller_name", "service_description")
    )
    return (
        f"{nan(number)} || ' POS ' || {position} || ' ' || {name} || ' ' || {service}"
    )


def receipt_reference(transform=str) -> str:
    """Build SQL concatenating receipt, payments and service code, with ``transform`` on each."""
    columns = ("receipt_no", "payment_receipts", "service_code")
    return " || ' ' || ".join(nan(transform(column)) for column in columns)


def _hotel_postings(
    table: str, detail_number: str, number: str, payable: str, tax: str
) -> str:
    def build_invoice_leg(leg: str, amount: str, description: str) -> str:
        return f"""
        SELECT '{leg}' AS leg, min(line_id) AS line_id, invoice_key, {number} AS invoice_no,
               {first("posting_date")} AS posting_date, {amount} AS amount,
               {description} AS description
        FROM {table} WHERE invoice_key IS NOT NULL GROUP BY invoice_key"""

    return f"""{build_invoice_leg("payable", total("-gross"), payable)}
        UNION ALL {build_invoice_leg("tax", total("vat"), tax)}
        UNION ALL BY NAME
        SELECT 'detail' AS leg, line_id, invoice_key, {detail_number} AS invoice_no, posting_date,
               net AS amount, {_hotel_description(detail_number)} AS description,
               {HOTEL_ACCOUNT} AS account_code, cost_centre, {HOTEL_PROJECT} AS project_no,
               110::BIGINT AS activity_code, {TAX_CODE} AS tax_code
        FROM {table}"""


def _journal(feed: str, supplier: int, postings_sql: str) -> str:
    return f"""
    SELECT '{feed}' AS feed, leg, line_id, invoice_key,
           CASE leg WHEN 'payable' THEN 1300 WHEN 'tax' THEN 1910 ELSE account_code END
               AS account_code,
           cost_centre, project_no, activity_code, invoice_no, posting_date,
           amount::DECIMAL(28, 4) AS cur_amount, amount::DECIMAL(28, 4) AS amount, description,
           tax_code, if(leg = 'payable', 'AP', 'GL') AS posting_type, {supplier}::BIGINT AS supid
    FROM ({postings_sql})"""


_CARD = _card_postings(
    "replace(invoice_key, ' ', '')",
    "vat",
    CARD_PROJECT,
    "traveller_name",
    "travel_date",
    "routing",
)
_BASIC_CARD = _card_postings(
    "invoice_key",
    comma("tax"),
    f"if(project_no = 'NO', '', {DASHED_PROJECT})",
    "traveller_name",
    "travel_date",
)
_HOTEL_INVOICE = _hotel_postings(
    "invoice",
    "invoice_key",
    "invoice_key",
    "invoice_key || ' Total'",
    "invoice_key || ' Tax liability '",
)
_EXPENSE_WORDING = _hotel_description(receipt_reference(first), first)
_HOTEL_EXPENSE = _hotel_postings(
    "expense",
    receipt_reference(),
    receipt_reference(first),
    _EXPENSE_WORDING,
    _EXPENSE_WORDING,
)


def ledger(predicate: str = "true") -> str:
    """Build the ``ledger`` CTE and its upstream CTEs over the lines matching ``predicate``."""
    return f"""{build_typed_ctes(predicate)}, {ACTIVITIES},
ledger AS ({_journal("card", 41297, _CARD)}
    UNION ALL {_journal("hotel_invoice", 41253, _HOTEL_INVOICE)}
    UNION ALL {_journal("hotel_expense", 41253, _HOTEL_EXPENSE)})"""


LEDGER = ledger()


def _feed_journal(feed: str, date_column: str, leg: str = "%") -> str:
    return f"""WITH {LEDGER}
SELECT * EXCLUDE (feed) RENAME (posting_date AS {date_column})
FROM ledger WHERE feed = '{feed}' AND leg LIKE '{leg}'"""


CARD_JOURNAL = _feed_journal("card", "invoice_date")
CARD_PAYABLE = _feed_journal("card", "invoice_date", "payable")
CARD_TAX = _feed_journal("card", "invoice_date", "tax")
CARD_DETAIL = _feed_journal("card", "invoice_date", "detail")
HOTEL_INVOICE_JOURNAL = _feed_journal("hotel_invoice", "invoice_date")
HOTEL_INVOICE_PAYABLE = _feed_journal("hotel_invoice", "invoice_date", "payable")
HOTEL_INVOICE_TAX = _feed_journal("hotel_invoice", "invoice_date", "tax")
HOTEL_INVOICE_DETAIL = _feed_journal("hotel_invoice", "invoice_date", "detail")
HOTEL_EXPENSE_JOURNAL = _feed_journal("hotel_expense", "receipt_date")
HOTEL_EXPENSE_PAYABLE = _feed_journal("hotel_expense", "receipt_date", "payable")
HOTEL_EXPENSE_TAX = _feed_journal("hotel_expense", "receipt_date", "tax")
HOTEL_EXPENSE_DETAIL = _feed_journal("hotel_expense", "receipt_date", "detail")

CARD_JOURNAL_BASIC = f"""WITH {LINES}, {ACTIVITIES}
SELECT * EXCLUDE (feed, supid) RENAME (posting_date AS invoice_date)
FROM ({_journal("card", 41297, _BASIC_CARD)})"""

CARD_INVOICE_SUMMARY = f"""WITH {LINES}
SELECT invoice_no, {first("invoice_date")} AS invoice_date, {first("cardholder")} AS cardholder,
       {first("place")} AS place, {CARD_CREDIT} AS gross_amount,
       {first("account_no")} AS account_no, {first("merchant")} AS merchant,
       {first("sales_date")} AS sales_date, 'AP' AS posting_type, 1300::BIGINT AS account_code,
       invoice_no || ' ' || {nan(first("invoice_date"))} AS description
FROM card_item GROUP BY invoice_no"""

CARD_TAX_SUMMARY = f"""
SELECT invoice_no, {first("invoice_date")} AS invoice_date, {first("place")} AS place,
       {total(comma("tax"))} AS tax, {first("sales_date")} AS sales_date,
       'GL' AS posting_type, 1910::BIGINT AS account_code,
       invoice_no || ' ' || {nan(first("invoice_date"))} AS description
FROM card_lines WHERE invoice_no IS NOT NULL GROUP BY invoice_no"""

_REVIEW_PROJECT = f"""if(length(project_no) < 16 AND project_no <> 'NO',
    project_no || ' PROJECT NUMBER INC', {DASHED_PROJECT})"""

CARD_CODING_REVIEW = f"""WITH {LINES}, {ACTIVITIES}
SELECT line_id, invoice_no, invoice_date, {_card_account(_REVIEW_PROJECT)} AS account_code,
       cost_centre, {_REVIEW_PROJECT} AS project_no, activity_code, 'GL' AS posting_type,
       {_card_description("invoice_no", "traveller_name", "travel_date")} AS description
FROM card_coded"""

CARD_PAYABLE_TOTAL = f"""WITH {LINES}
SELECT count(*) AS invoices, coalesce(sum(items), 0)::BIGINT AS item_count,
       {total("payable")} AS total
FROM (SELECT count(*) AS items, {CARD_CREDIT} AS payable FROM card_item GROUP BY invoice_key)"""

CARD_ACTIVITY_CODES = f"""WITH {LINES}, {ACTIVITIES}
SELECT line_id, activity_code, source_line_id FROM card_coded"""

JOURNAL_ENTRY_COUNTS = f"""WITH {LEDGER}
SELECT feed, count(*) FILTER (posting_type = 'AP') AS payable_entries,
       count(*) FILTER (account_code = 1910) AS tax_entries,
       count(*) FILTER (posting_type = 'GL' AND account_code <> 1910) AS detail_entries,
       count(leg) AS total_entries
FROM (VALUES ('card'), ('hotel_invoice'), ('hotel_expense')) feeds(feed)
LEFT JOIN ledger USING (feed) GROUP BY feed"""

_NUMBERED = f"""{LEDGER},
numbered AS (
    SELECT *, count(*) OVER (PARTITION BY feed) AS entries, row_number() OVER (
        PARTITION BY feed ORDER BY list_position(['payable', 'tax', 'detail'], leg),
                                   if(leg = 'detail', NULL, invoice_key), line_id) AS entry_no
    FROM ledger)"""

JOURNAL_IN_ORDER = f"""WITH {_NUMBERED}
SELECT feed, entry_no, leg, line_id, invoice_key, account_code, invoice_no, amount FROM numbered"""

JOURNAL_PREVIEW = f"""WITH {_NUMBERED}
SELECT feed, section, entry_no, {JOURNAL_COLUMNS}
FROM (SELECT *, unnest(['head', 'range_a', 'range_b', 'tail']) AS section FROM numbered)
WHERE CASE section WHEN 'head' THEN entry_no <= 10 WHEN 'range_a' THEN entry_no BETWEEN 3 AND 7
                   WHEN 'range_b' THEN entry_no BETWEEN 8 AND 13 ELSE entry_no > entries - 5 END"""
