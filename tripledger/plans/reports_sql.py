"""DuckDB reference queries for validating the jobs in `tripledger.plans.reports`."""

from __future__ import annotations

from tripledger.plans.cells_sql import (
    LINES,
    currency,
    day,
    trim_to_null,
    first,
    month,
    total,
    trimmed,
)
from tripledger.plans.journals_sql import LEDGER, TAX_CODE
from tripledger.plans.ledger_sql import DEBIT_CREDIT_COLUMNS

TRIAL_BALANCE_MONTHLY = f"""WITH {LEDGER}
SELECT *, (sum(debit - credit) OVER (PARTITION BY account_code ORDER BY month NULLS FIRST))
          ::DECIMAL(28, 4) AS balance
FROM (SELECT account_code, {month("posting_date")} AS month, count(*) AS entries, {DEBIT_CREDIT_COLUMNS}
      FROM ledger GROUP BY ALL)"""

VAT_RETURN_SUMMARY = f"""WITH {LINES}
SELECT feed, date_trunc('quarter', posting_date)::DATE AS quarter, {TAX_CODE} AS tax_code,
       count(*) AS lines, {total("net")} AS net, {total("vat")} AS vat,
       {total("vat", "invoice_key IS NULL")} AS unposted_vat
FROM line GROUP BY ALL"""

FOREIGN_VAT_RECLAIM = f"""WITH {LINES}
SELECT upper({trim_to_null("hotel_country")}) AS country, year(posting_date)::INT AS year,
       {currency("vat")} AS currency,
       count(DISTINCT feed || invoice_key) AS invoices, count(*) AS lines, {total("vat")} AS vat,
       {total("vat", trim_to_null("provider_tax_no") + " IS NOT NULL")} AS documented_vat
FROM hotel WHERE country <> 'DE' AND vat <> 0 GROUP BY ALL"""

LATE_POSTING_ACCRUALS = f"""WITH {LINES},
late AS (
    SELECT cost_centre, {month("travel_day")} AS travel_month,
           {month("received_at")} AS received_month, count(*) AS lines, {total("net")} AS net
    FROM line JOIN upload USING (feed, file_id) WHERE received_month > travel_month GROUP BY ALL)
SELECT *, (SELECT {total("net")} FROM late later
           WHERE later.cost_centre IS NOT DISTINCT FROM late.cost_centre
             AND later.travel_month = late.travel_month
             AND later.received_month > late.received_month) AS still_to_come
FROM late"""

PAYABLES_DUE_SCHEDULE = f"""WITH {LINES},
bill AS (
    SELECT {total("gross")} AS amount, {first("posting_date")} AS opens,
           greatest(opens, {first(day("due_date"))}) AS closes
    FROM invoice WHERE invoice_key IS NOT NULL GROUP BY invoice_key HAVING opens IS NOT NULL),
days AS (SELECT opens AS day FROM bill UNION SELECT closes FROM bill)
SELECT day, {total("amount", "opens = day")} AS billed,
       {total("amount", "closes = day")} AS falling_due,
       count(*) FILTER (closes > day) AS open_invoices,
       {total("amount", "closes > day")} AS open_amount
FROM days JOIN bill ON day BETWEEN opens AND closes GROUP BY day"""

SPEND_ROLLUP = f"""WITH {LEDGER}
SELECT (3 - bit_count(grouping(cost_centre, project_no, activity_code)))::INT AS depth,
       cost_centre, project_no, activity_code, count(*) AS lines, {total("amount")} AS net
FROM ledger WHERE leg = 'detail' GROUP BY ROLLUP (cost_centre, project_no, activity_code)"""

COST_CENTRE_MONTHLY_SPEND = f"""WITH {LEDGER},
spent AS (
    SELECT cost_centre, {month("posting_date")} AS month,
           {total("amount", "activity_code = 100")} AS flight,
           {total("amount", "activity_code = 101")} AS rail,
           {total("amount", "activity_code = 110")} AS hotel,
           {total("amount", "activity_code IS NULL")} AS uncoded, {total("amount")} AS total
    FROM ledger WHERE leg = 'detail' AND posting_date IS NOT NULL GROUP BY ALL)
SELECT spent.*,
       (sum(spent.total) OVER (PARTITION BY spent.cost_centre, year(spent.month)
                               ORDER BY spent.month))::DECIMAL(28, 4) AS year_to_date,
       earlier.total AS prior_year
FROM spent LEFT JOIN spent earlier
  ON earlier.cost_centre IS NOT DISTINCT FROM spent.cost_centre
 AND earlier.month + INTERVAL 1 YEAR = spent.month"""

TOP_SUPPLIERS_PER_COST_CENTRE = f"""WITH {LINES}
SELECT cost_centre,
       (row_number() OVER (PARTITION BY cost_centre ORDER BY net DESC, supplier_name))::INT
           AS ranking,
       supplier_name, net, lines
FROM (SELECT cost_centre, supplier_name, {total("net")} AS net, count(*) AS lines
      FROM line WHERE supplier_name IS NOT NULL AND net IS NOT NULL GROUP BY ALL)
QUALIFY ranking <= 5"""

ROUTE_SEGMENT_SPEND = f"""WITH {LINES},
ticket AS (
    SELECT line_type, (net::DECIMAL(28, 4) * 10000)::HUGEINT AS units,
           [upper({trimmed("piece")}) FOR piece IN string_split(routing, '/')
            IF {trimmed("piece")} <> ''] AS stops
    FROM card WHERE line_type IN ('FL', 'DO') AND net IS NOT NULL),
segment AS (SELECT *, len(stops) - 1 AS legs, unnest(range(1, len(stops))) AS i FROM ticket)
SELECT line_type, stops[i] AS origin, stops[i + 1] AS destination, count(*) AS segments,
       (sum(sign(units) * ((2 * abs(units) + legs) // (2 * legs)))::DECIMAL(28, 0) * 0.0001)
           ::DECIMAL(28, 4) AS net
FROM segment GROUP BY ALL"""

TRAVELLER_TRIPS = f"""WITH {LINES},
dated AS (SELECT * FROM line WHERE traveller IS NOT NULL AND travel_day IS NOT NULL),
days AS (SELECT DISTINCT traveller, travel_day AS first_day FROM dated),
departure AS (
    SELECT * FROM days ANTI JOIN days earlier
      ON earlier.traveller = days.traveller AND days.first_day - earlier.first_day IN (1, 2))
SELECT dated.traveller, first_day, max(travel_day) AS last_day, count(*) AS lines,
       {total("net", "feed = 'card'")} AS card_net, {total("net", "feed <> 'card'")} AS hotel_net
FROM dated ASOF JOIN departure ON dated.traveller = departure.traveller AND travel_day >= first_day
GROUP BY ALL"""
