"""DuckDB reference queries for validating the jobs in `tripledger.plans.ledger`."""

from __future__ import annotations

from tripledger.plans import journals_sql
from tripledger.plans.cells_sql import LINES, account, trim_to_null, month, total
from tripledger.plans.journals_sql import JOURNAL_COLUMNS, LEDGER, ledger

DEBIT_CREDIT_COLUMNS = f"""{total("amount", "amount > 0")} AS debit,
    {total("-amount", "amount < 0")} AS credit"""

# One row per line, with its data columns serialised as a JSON object.
LINE_CELLS = (
    "line_cells AS ("
    + " UNION ALL ".join(
        f"""SELECT '{feed}' AS feed, file_id, line_id, invoice_no, {item_column} AS item,
                   to_json(struct_pack(*COLUMNS(* EXCLUDE (line_id, file_id, line_no)))) AS cells
            FROM {feed}_lines"""
        for feed, item_column in [
            ("card", "item_no"),
            ("hotel_invoice", "position_no"),
            ("hotel_expense", "position_no"),
        ]
    )
    + ")"
)

LEDGER_TABLE_PUBLISH = f"""WITH {LEDGER}
SELECT feed, {month("posting_date")} AS month, count(*) AS entries,
       count(DISTINCT invoice_key) AS invoices, {DEBIT_CREDIT_COLUMNS}
FROM ledger GROUP BY ALL"""

JOURNAL_CSV_EXPORT = f"WITH {LEDGER} SELECT feed, {JOURNAL_COLUMNS} FROM ledger"

JOURNAL_ENTRIES_BY_KIND = (
    f"WITH {LEDGER} SELECT * FROM ledger WHERE account_code = 1910"
)

CARD_JOURNAL_INCREMENTAL = journals_sql.CARD_JOURNAL


def _has_version(comparison: str) -> str:
    """Build a predicate: line ``l``'s statement has a newer (``>``) or older (``<``) version."""
    return f"""EXISTS (
        SELECT 1 FROM statement_uploads own JOIN statement_uploads other USING (feed, file_name)
        WHERE own.feed = l.feed AND own.file_id = l.file_id
          AND other.file_id {comparison} own.file_id)"""


def _ledger_excluding_versions(comparison: str) -> str:
    return f"WITH {ledger(f'NOT {_has_version(comparison)}')} SELECT * FROM ledger"


LEDGER_MERGE_RESENT_FILES = _ledger_excluding_versions(">")

LEDGER_RELEASE_RUN = f"""WITH {LINE_CELLS},
fate AS MATERIALIZED (
    SELECT feed, line_id, invoice_no AS invoice_key, superseded,
           NOT superseded AND line_id = min(line_id) OVER (PARTITION BY feed, superseded, cells)
           AS posted
    FROM (SELECT *, {_has_version(">")} AS superseded FROM line_cells l)),
{ledger("l.line_id IN (SELECT line_id FROM fate WHERE posted AND fate.feed = l.feed)")},
judged AS (
    SELECT feed, invoice_key, count(*) FILTER (superseded) AS superseded_lines,
           count(*) FILTER (NOT superseded AND NOT posted) AS dropped_repeats,
           count(*) FILTER (posted) AS posted_lines, count(leg) AS entries,
           {total("amount", "leg = 'payable'")} AS payable, {total("amount", "leg = 'tax'")} AS tax,
           {total("amount", "leg = 'detail'")} AS detail, bool_or(fatal) AS unreadable,
           bool_or(leg = 'detail' AND (amount IS NULL OR posting_date IS NULL)) AS incomplete
    FROM (SELECT * FROM fate UNION ALL BY NAME SELECT * FROM ledger UNION ALL BY NAME
          SELECT feed, invoice_key, invoice_date IS NOT NULL AND posting_date IS NULL
                 OR action_no IS NOT NULL AND {account("action_no")} IS NULL AS fatal FROM card)
    GROUP BY ALL)
SELECT feed, invoice_key,
       CASE WHEN posted_lines = 0 THEN 'withdrawn' WHEN invoice_key IS NULL THEN 'no_invoice'
            WHEN unreadable THEN 'unreadable' WHEN incomplete THEN 'incomplete'
            WHEN abs(payable + tax + detail) >= 0.01 THEN 'unbalanced'
            ELSE 'released' END AS status,
       * EXCLUDE (feed, invoice_key, unreadable, incomplete)
FROM judged"""

LEDGER_CORRECTION_POSTINGS = f"""
SELECT *, (new_amount - old_amount)::DECIMAL(28, 4) AS correction
FROM (SELECT feed, invoice_key, account_code, cost_centre, project_no, tax_code,
             {total("amount", "NOT latest")} AS old_amount,
             {total("amount", "latest")} AS new_amount
      FROM (SELECT *, false AS latest FROM ({_ledger_excluding_versions("<")})
            UNION ALL SELECT *, true FROM ({_ledger_excluding_versions(">")}))
      GROUP BY ALL)
WHERE old_amount <> new_amount"""

RESENT_FILE_CHANGES = f"""WITH {LINES}, {LINE_CELLS},
step AS (
    SELECT feed, lag(file_id) OVER (PARTITION BY feed, file_name ORDER BY file_id) AS old_file_id,
           file_id AS new_file_id
    FROM upload QUALIFY old_file_id IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY feed, file_id, invoice_no, item ORDER BY line_id) AS k
    FROM line_cells),
earlier AS (SELECT * FROM ranked JOIN step USING (feed) WHERE file_id = old_file_id),
later AS (SELECT * FROM ranked JOIN step USING (feed) WHERE file_id = new_file_id)
SELECT coalesce(o.feed, n.feed) AS feed, coalesce(o.old_file_id, n.old_file_id) AS old_file_id,
       coalesce(o.new_file_id, n.new_file_id) AS new_file_id,
       o.line_id AS old_line_id, n.line_id AS new_line_id,
       CASE WHEN o.k IS NULL THEN 'added' WHEN n.k IS NULL THEN 'removed' ELSE 'changed' END
           AS change,
       if(o.k = n.k, list_sort([name FOR name IN json_keys(o.cells)
                                IF (o.cells ->> name) IS DISTINCT FROM (n.cells ->> name)]), [])
           AS changed_columns
FROM earlier o FULL JOIN later n
  ON o.new_file_id = n.new_file_id AND o.k = n.k
 AND o.invoice_no IS NOT DISTINCT FROM n.invoice_no AND o.item IS NOT DISTINCT FROM n.item
WHERE o.cells IS DISTINCT FROM n.cells"""

TRAVELLER_COST_CENTRE_HISTORY = f"""WITH {LINES},
seen AS (
    SELECT {trim_to_null("personal_id")} AS person, {trim_to_null("cost_centre")} AS centre, travel_day
    FROM hotel WHERE person IS NOT NULL AND centre IS NOT NULL AND travel_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person, travel_day ORDER BY line_id DESC, feed) = 1),
run AS (
    SELECT *, row_number() OVER (PARTITION BY person ORDER BY travel_day)
              - row_number() OVER (PARTITION BY person, centre ORDER BY travel_day) AS run_no
    FROM seen)
SELECT person AS personal_id, min(travel_day) AS valid_from,
       lead(min(travel_day)) OVER (PARTITION BY person ORDER BY min(travel_day)) AS valid_to,
       centre AS cost_centre, count(*) AS days_seen
FROM run GROUP BY person, centre, run_no"""

UNASSIGNED_COST_ALLOCATION = f"""WITH {LINES},
spent AS (
    SELECT feed, invoice_key, {trim_to_null("cost_centre")} AS cost_centre,
           round({total("net")} * 100)::HUGEINT AS cents
    FROM line WHERE invoice_key IS NOT NULL GROUP BY ALL),
split AS (
    SELECT feed, invoice_key, cost_centre, owed,
           coalesce(abs(owed) * cents // sum(cents) OVER bill, abs(owed)) AS whole,
           abs(owed) * cents % sum(cents) OVER bill AS remainder
    FROM (SELECT feed, invoice_key, cents AS owed
          FROM spent WHERE cost_centre IS NULL AND owed <> 0)
    LEFT JOIN (FROM spent WHERE cost_centre IS NOT NULL AND cents > 0) USING (feed, invoice_key)
    WINDOW bill AS (PARTITION BY feed, invoice_key))
SELECT feed, invoice_key, cost_centre, (owed::DECIMAL(28) * 0.01)::DECIMAL(28, 4) AS unassigned,
       ((sign(owed) * (whole + (row_number() OVER (bill ORDER BY remainder DESC, cost_centre)
                                <= abs(owed) - sum(whole) OVER bill)::INT))::DECIMAL(28) * 0.01)
           ::DECIMAL(28, 4) AS share
FROM split WINDOW bill AS (PARTITION BY feed, invoice_key)"""
