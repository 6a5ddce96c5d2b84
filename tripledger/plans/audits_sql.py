"""DuckDB reference queries for the jobs in `tripledger.plans.audits`."""

from __future__ import annotations

from tripledger.plans.cells_sql import (
    LINES,
    account,
    comma,
    day,
    dotted,
    trim_to_null,
    first,
    normalise_name,
    month,
    total,
    trimmed,
)
from tripledger.plans.journals_sql import (
    ACTIVITIES,
    CARD_PROJECT,
    HOTEL_ACCOUNT,
    HOTEL_PROJECT,
    LEDGER,
    receipt_reference,
)
from tripledger.plans.ledger_sql import LINE_CELLS

_FEEDS = ("card", "hotel_invoice", "hotel_expense")
_CARD_AMOUNTS = ["gross_amount", "net_amount_sc", "tax_sc"]
_HOTEL_AMOUNTS = ["net_bc", "vat_bc", "gross_bc"]

TYPED_LINES = f"""WITH {LINES}
SELECT feed, line_id, file_id, invoice_key, posting_date, travel_day AS travel_date,
       net, vat, gross, rate AS vat_rate, fell_back
FROM line"""

UNREADABLE_CELLS = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, line_id, '{column}' AS column_name, file_id, line_no,
               '{kind}' AS kind, {column} AS cell, {feed == "card" and kind != "number"} AS fatal
        FROM {feed}_lines WHERE {column} IS NOT NULL AND {parser(column)} IS NULL"""
    for feed, kind, parser, columns in [
        ("card", "date", day, ["invoice_date"]),
        ("card", "account", account, ["action_no"]),
        ("card", "number", comma, [*_CARD_AMOUNTS, "vat_rate"]),
        ("hotel_invoice", "date", day, ["invoice_date"]),
        ("hotel_invoice", "number", comma, [*_HOTEL_AMOUNTS, "vat_rate"]),
        ("hotel_expense", "date", day, ["receipt_date"]),
        ("hotel_expense", "number", dotted, [*_HOTEL_AMOUNTS, "vat_rate"]),
        ("hotel_expense", "number", dotted, ["net_sc", "vat_sc", "gross_sc"]),
    ]
    for column in columns
)

EMPTY_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, column_name, count(line_id) - count(cell) AS null_cells,
               count(*) FILTER (cell = '') AS empty_cells,
               count(*) FILTER (cell <> '') AS filled_cells, max(length(cell))::INT AS longest,
               CASE WHEN count(cell) = 0 THEN 'drop_null'
                    WHEN empty_cells = count(*) THEN 'drop_empty' ELSE 'keep' END AS verdict
        FROM (DESCRIBE SELECT * EXCLUDE (line_id, file_id, line_no) FROM {feed}_lines)
        LEFT JOIN (FROM {feed}_lines UNPIVOT INCLUDE NULLS
                   (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_id, file_id, line_no)))))
        USING (column_name) GROUP BY column_name"""
    for feed in _FEEDS
)

AMOUNT_READING_AUDIT = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, '{column}' AS column_name, count(*) AS cells,
               {total("own")} AS own_total, count(other) FILTER (own IS NULL) AS lost,
               {total("other", "own IS NULL")} AS lost_total,
               count(*) FILTER (own <> other) AS ambiguous,
               count(*) FILTER (own IS NULL AND other IS NULL) AS hopeless
        FROM (SELECT {feed_parser(column)} AS own, {alternate_parser(column)} AS other
              FROM {feed}_lines WHERE {column} IS NOT NULL)"""
    for feed, feed_parser, alternate_parser, columns in [
        ("card", comma, dotted, _CARD_AMOUNTS),
        ("hotel_invoice", comma, dotted, _HOTEL_AMOUNTS),
        ("hotel_expense", dotted, comma, _HOTEL_AMOUNTS),
    ]
    for column in columns
)

LOAD_COUNTS = f"""WITH {LINES},
sized AS (SELECT feed, file_id, count(*) AS n FROM line GROUP BY ALL)
SELECT feed, {month("received_at")} AS month, count(*) AS files,
       count(*) - count(n) AS empty_files, coalesce(sum(n), 0)::BIGINT AS lines,
       coalesce(max(n), 0) AS largest_file
FROM upload FULL JOIN sized USING (feed, file_id) GROUP BY ALL"""

REPEATED_UPLOADS = f"""WITH {LINES}, {LINE_CELLS},
file AS (
    SELECT feed, file_id, list(cells ORDER BY line_id) AS content, count(*) AS lines,
           {total("net")} AS net, {total("vat")} AS vat
    FROM line JOIN line_cells USING (feed, file_id, line_id) GROUP BY feed, file_id)
SELECT feed, file_id, min(file_id) OVER (PARTITION BY feed, content) AS original_file_id,
       lines, net, vat
FROM file QUALIFY original_file_id < file_id"""

PROJECT_CODING = f"""WITH {LINES}
SELECT project_no, count(*) FILTER (feed = 'card') AS card_count,
       count(*) FILTER (feed <> 'card') AS hotel_count, {CARD_PROJECT} AS card_project,
       if(card_project LIKE '%650', 4300, 4301)::BIGINT AS card_account,
       {HOTEL_PROJECT} AS hotel_project, {HOTEL_ACCOUNT} AS hotel_account,
       card_count > 0 AND hotel_count > 0 AND card_account <> hotel_account AS split
FROM line GROUP BY project_no"""

PROJECT_NUMBER_REPAIR = f"""WITH {LINES},
used AS (SELECT upper({trimmed("project_no")}) AS text, count(*) AS lines FROM line GROUP BY ALL),
whole AS (
    SELECT *, [text[:i - 1] || text[i + 1:] FOR i IN range(1, length(text) + 1)] AS one_lost
    FROM used WHERE length(text) IN (16, 17))
SELECT part.text AS project_text, part.lines, count(whole.text) AS candidates,
       first(whole.text ORDER BY whole.lines DESC, whole.text) AS proposal
FROM (SELECT * FROM used WHERE length(text) BETWEEN 8 AND 15) part
LEFT JOIN whole ON starts_with(whole.text, part.text) OR list_contains(one_lost, part.text)
GROUP BY ALL"""

ACTIVITY_CARRY_AUDIT = f"""WITH {LINES}, {ACTIVITIES}
SELECT heir.line_id, heir.source_line_id, heir.activity_code,
       heir.invoice_no IS DISTINCT FROM source.invoice_no AS other_invoice,
       heir.file_id <> source.file_id AS other_file,
       heir.traveller IS DISTINCT FROM source.traveller AS other_traveller,
       heir.place_in_table - source.place_in_table AS distance
FROM card_coded heir JOIN card_coded source ON heir.source_line_id = source.line_id
WHERE other_invoice OR other_file"""

CARD_INVOICE_NUMBER_COLLISIONS = f"""WITH {LEDGER}
SELECT invoice_key, invoice_no AS printed_no, count(*) OVER (PARTITION BY invoice_no) AS spellings,
       count(*) FILTER (leg = 'detail') AS lines, min(line_id) AS first_line_id,
       {total("amount", "leg = 'payable'")} AS payable
FROM ledger WHERE feed = 'card' AND invoice_key IS NOT NULL
GROUP BY invoice_key, invoice_no QUALIFY spellings > 1"""

EXPENSE_REFERENCE_MISMATCHES = f"""WITH {LINES},
payable AS (
    SELECT invoice_key, {receipt_reference(first)} AS payable_reference
    FROM expense GROUP BY invoice_key)
SELECT invoice_key, payable_reference, count(*) AS lines,
       count(DISTINCT own) AS distinct_references,
       count(*) FILTER (own <> payable_reference) AS stray_lines,
       {total("net", "own <> payable_reference")} AS stray_net
FROM (SELECT *, {receipt_reference()} AS own FROM expense) JOIN payable USING (invoice_key)
GROUP BY ALL HAVING stray_lines > 0"""

INVOICE_POSITION_GAPS = f"""WITH {LINES},
number AS (
    SELECT DISTINCT feed, invoice_key, unnest([0, try_cast(item AS BIGINT)]) AS n FROM line
    WHERE invoice_key IS NOT NULL AND regexp_full_match(item, '[0-9]{{1,18}}'))
SELECT feed, invoice_key, n + 1 AS gap_from,
       lead(n) OVER (PARTITION BY feed, invoice_key ORDER BY n) - 1 AS gap_to,
       gap_to - n AS missing
FROM number QUALIFY missing > 0"""

INVOICE_BALANCE_CHECK = f"""WITH {LEDGER}
SELECT feed, invoice_key, {total("amount", "leg = 'payable'")} AS payable,
       {total("amount", "leg = 'tax'")} AS tax, {total("amount", "leg = 'detail'")} AS detail,
       {total("amount")} AS difference, count(*) FILTER (leg = 'detail') AS lines,
       count(*) FILTER (leg = 'detail' AND amount IS NULL) AS lines_without_net
FROM ledger GROUP BY ALL HAVING abs(difference) >= 0.01"""

VAT_LINE_CHECK = f"""WITH {LINES}
SELECT feed, line_id, net, vat, rate AS vat_rate,
       (vat - round(net::DECIMAL(28, 4) * rate * 0.01, 2))::DECIMAL(28, 4) AS rate_gap,
       if(feed = 'card', NULL, gross::DECIMAL(28, 4) - net - vat)::DECIMAL(28, 4) AS sum_gap
FROM line WHERE abs(rate_gap) > 0.02 OR abs(sum_gap) > 0.02"""

HOTEL_STATED_TOTAL_CHECK = f"""WITH {LINES}
SELECT feed, invoice_key, ({first("stated_gross")})::DECIMAL(28, 4) AS stated,
       count(DISTINCT stated_gross) AS stated_values, {total("gross")} AS summed,
       (summed - stated)::DECIMAL(28, 4) AS difference, count(DISTINCT file_id) AS files
FROM hotel WHERE invoice_key IS NOT NULL GROUP BY feed, invoice_key
HAVING stated IS NULL OR stated_values > 1 OR abs(difference) >= 0.01"""

EXPENSE_FALLBACK_REVALUATION = f"""WITH {LINES},
priced AS (SELECT *, {dotted("gross_bc")} AS euros, {dotted("gross_sc")} AS posted FROM expense),
rates AS (
    SELECT sales_currency, posting_date AS rate_date, sum(euros) / sum(posted) AS rate
    FROM priced WHERE euros > 0 AND posted > 0 AND posting_date IS NOT NULL GROUP BY ALL)
SELECT line_id, priced.sales_currency, posted, rate_date, rates.rate,
       posted * rates.rate AS revalued
FROM priced LEFT JOIN rates
  ON priced.sales_currency = rates.sales_currency AND rate_date <= posting_date
WHERE euros IS NULL AND posted IS NOT NULL AND priced.sales_currency <> 'EUR'
  AND {trim_to_null("priced.sales_currency")} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY rate_date DESC) = 1"""

FARE_OUTLIERS = f"""WITH {LINES},
ticket AS (
    SELECT line_id, line_type, {normalise_name("routing")} AS route, net, net::DECIMAL(28, 8) AS fare,
           count(*) OVER usual AS tickets, median(fare) OVER usual AS middle
    FROM card WHERE line_type IN ('FL', 'DO') AND route IS NOT NULL AND net > 0
    WINDOW usual AS (PARTITION BY line_type, route)),
judged AS (
    SELECT *, median(abs(fare - middle)) OVER (PARTITION BY line_type, route) AS deviation
    FROM ticket)
SELECT line_id, line_type, route, net, tickets, middle::DOUBLE AS median_net,
       deviation::DOUBLE AS spread
FROM judged WHERE tickets >= 5 AND fare > middle + 6 * deviation AND fare > 2 * middle"""

REPEATED_LINES = f"""WITH {LINES}, {LINE_CELLS}
SELECT feed, line_id, file_id, first(line_id) OVER copies AS original_line_id,
       first(file_id) OVER copies AS original_file_id, net, vat
FROM line JOIN line_cells USING (feed, file_id, line_id)
WINDOW copies AS (PARTITION BY feed, cells ORDER BY line_id) QUALIFY original_line_id < line_id"""

INVOICE_IMBALANCE_CAUSES = f"""WITH {LINES},
judged AS (
    SELECT feed, invoice_key, coalesce(net, 0)::DECIMAL(28, 4) + coalesce(vat, 0) AS debit,
           if(line_id = min(line_id) OVER whole, coalesce(gross, 0), 0) AS credit,
           line_id > min(line_id) OVER (PARTITION BY feed, invoice_key, charge, line_type,
                                        service_line2, gross, net, vat) AS again,
           bool_and(net IS NOT NULL AND vat IS NOT NULL) OVER whole
               AND first(gross) OVER (whole ORDER BY line_id) IS NOT NULL AS complete
    FROM (SELECT *, if(feed = 'card', item, line_id::VARCHAR) AS charge FROM line)
    WINDOW whole AS (PARTITION BY feed, invoice_key, charge))
SELECT feed, invoice_key, difference, {total("debit", "again")} AS repeated_lines,
       {total("debit - credit", "NOT again AND NOT complete")} AS missing_amounts,
       {total("debit - credit", "NOT again AND complete")} AS inconsistent_amounts,
       (difference - sum(debit - credit))::DECIMAL(28, 4) AS rounding
FROM judged JOIN ({INVOICE_BALANCE_CHECK}) USING (feed, invoice_key)
GROUP BY feed, invoice_key, difference"""
