"""DuckDB reference queries for the final results of the jobs in `tripledger.plans.streams`."""

from __future__ import annotations

from tripledger.plans import journals_sql, matching_sql
from tripledger.plans.cells_sql import LINES, total
from tripledger.plans.journals_sql import CARD_CREDIT, LEDGER

STREAM_UPLOAD_VERSIONS = """
SELECT feed, file_name, count(DISTINCT file_id) AS versions, min(file_id) AS first_file_id,
       max(file_id) AS current_file_id, arg_max(received_at, file_id)::DATE AS current_day
FROM statement_uploads GROUP BY ALL"""

STREAM_HOTEL_JOURNALS = f"WITH {LEDGER} SELECT * FROM ledger WHERE feed <> 'card'"

STREAM_CARD_PAYABLES = f"""WITH {LINES}
SELECT invoice_key, lines, item_count, payable, tax
FROM (SELECT invoice_key, count(*) AS lines, {total("vat")} AS tax FROM card GROUP BY ALL)
JOIN (SELECT invoice_key, count(*) AS item_count, {CARD_CREDIT} AS payable
      FROM card_item GROUP BY ALL) USING (invoice_key)"""

STREAM_CARD_DETAILS = f"SELECT * EXCLUDE (leg) FROM ({journals_sql.CARD_DETAIL})"

STREAM_ROLLING_SPEND = f"""WITH {LINES}
SELECT cost_centre, period_start, count(*) AS lines, {total("net")} AS net, max(net) AS largest_net
FROM (SELECT cost_centre, net, posting_date - unnest(range(28))::INT AS period_start FROM line)
WHERE isodow(period_start) = 1 GROUP BY ALL"""

STREAM_CLOSED_PERIOD_LINES = f"""WITH {LINES}
SELECT feed, line_id, posting_date,
       max(posting_date) OVER (PARTITION BY feed ORDER BY line_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_date,
       (newest_date - posting_date)::INT AS days_late, net
FROM line QUALIFY days_late > 30"""

STREAM_DOUBLE_BILLING = matching_sql.HOTEL_DOUBLE_BILLING
