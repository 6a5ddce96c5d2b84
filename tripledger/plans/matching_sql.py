"""DuckDB reference queries for validating the jobs in `tripledger.plans.matching`."""

from __future__ import annotations

from tripledger.plans.cells_sql import (
    LINES,
    currency,
    trim_to_null,
    first,
    normalise_name,
    total,
)

HOTEL_DOUBLE_BILLING = f"""WITH {LINES}
SELECT invoice.line_id AS invoice_line_id, expense.line_id AS expense_line_id, traveller, gross,
       (expense.travel_day - invoice.travel_day)::INT AS days_apart
FROM invoice JOIN expense USING (traveller, gross) WHERE gross > 0 AND abs(days_apart) <= 1"""

OVERLAPPING_HOTEL_NIGHTS = f"""WITH {LINES}
SELECT *, count(DISTINCT town) OVER (PARTITION BY traveller, night) AS towns
FROM (SELECT traveller, travel_day AS night, {normalise_name("destination")} AS town,
             {currency("gross")} AS currency, count(*) AS lines, {total("gross")} AS gross
      FROM hotel WHERE service_code = 'LOG' GROUP BY ALL)
WHERE traveller IS NOT NULL AND night IS NOT NULL AND town IS NOT NULL AND gross > 0
QUALIFY towns > 1"""

CARD_REFUND_MATCHING = f"""WITH {LINES},
queued AS (
    SELECT *, row_number() OVER (PARTITION BY traveller, travel_day, gross ORDER BY line_id) AS k
    FROM card_item)
SELECT refund.line_id AS refund_line_id, refund.gross, charge.line_id AS charge_line_id,
       refund.invoice_key = charge.invoice_key AS same_invoice
FROM queued refund LEFT JOIN queued charge
  ON refund.traveller = charge.traveller AND refund.travel_day = charge.travel_day
 AND refund.gross = -charge.gross AND refund.k = charge.k
WHERE refund.gross < 0"""

HOTEL_REBILL_CHAINS = f"""WITH RECURSIVE {LINES},
bill AS (
    SELECT invoice_key, {first("zero_invoice_no")} AS named, {total("gross")} AS gross
    FROM invoice WHERE invoice_key IS NOT NULL GROUP BY invoice_key),
linked AS (
    SELECT bill.*, known.invoice_key AS parent
    FROM bill LEFT JOIN bill known ON bill.named = known.invoice_key),
descent AS (
    SELECT invoice_key, invoice_key AS origin, 0 AS depth FROM linked WHERE parent IS NULL
    UNION ALL
    SELECT linked.invoice_key, origin, depth + 1
    FROM linked JOIN descent ON linked.parent = descent.invoice_key)
SELECT invoice_key, parent, origin, depth,
       if(origin IS NULL, NULL, sum(gross) OVER (PARTITION BY origin))::DECIMAL(28, 4)
           AS chain_gross,
       invoice_key IN (SELECT parent FROM linked WHERE parent <> invoice_key) AS replaced
FROM linked LEFT JOIN descent USING (invoice_key)"""

# Connected components of the node and edge tables, labelled by the smallest reachable node.
_CONNECTED_COMPONENTS = """
reach AS (
    SELECT node, node AS label FROM node
    UNION SELECT b, label FROM reach JOIN edge ON node = a WHERE label < b),
grouped AS (SELECT node, min(label) AS label FROM reach GROUP BY node)"""

_SHARED_LINK_COMPONENTS = f"""
edge AS (SELECT DISTINCT x.node AS a, y.node AS b FROM tie x JOIN tie y USING (link)), {_CONNECTED_COMPONENTS},
link_count AS (
    SELECT label, count(DISTINCT link) AS links
    FROM grouped LEFT JOIN tie USING (node) GROUP BY label)"""

RECEIPT_PAYMENT_GROUPS = f"""WITH RECURSIVE {LINES},
node AS (
    SELECT receipt_no AS node, {total("gross")} AS gross
    FROM expense WHERE receipt_no IS NOT NULL GROUP BY ALL),
tie AS (
    SELECT DISTINCT node, {trim_to_null("piece")} AS link
    FROM (SELECT receipt_no AS node, unnest(string_split(payment_receipts, ',')) AS piece
          FROM expense WHERE receipt_no IS NOT NULL)), {_SHARED_LINK_COMPONENTS}
SELECT node AS receipt_no, label AS group_receipt, count(*) OVER together AS receipts,
       links AS payments, (sum(gross) OVER together)::DECIMAL(28, 4) AS group_gross
FROM node JOIN grouped USING (node) JOIN link_count USING (label)
WINDOW together AS (PARTITION BY label)"""

TRAVELLER_IDENTITY_GROUPS = f"""WITH RECURSIVE {LINES},
node AS (SELECT traveller AS node, count(*) AS n FROM hotel WHERE node IS NOT NULL GROUP BY ALL),
tie AS (
    SELECT DISTINCT traveller AS node, {trim_to_null("personal_id")} AS link
    FROM hotel WHERE traveller IS NOT NULL), {_SHARED_LINK_COMPONENTS}
SELECT node AS traveller, first(node) OVER (PARTITION BY label ORDER BY n DESC, node) AS person,
       count(*) OVER together AS names, links AS personal_ids,
       (sum(n) OVER together)::BIGINT AS lines
FROM node JOIN grouped USING (node) JOIN link_count USING (label)
WINDOW together AS (PARTITION BY label)"""

# DuckDB's edit distance counts bytes, so check for at most one edit using character slices.
_WITHIN_ONE_EDIT = """len([i FOR i IN range(1, greatest(length(x.name), length(y.name)) + 1)
    IF x.name[:i - 1] = y.name[:i - 1] AND (x.name[i + 1:] IN (y.name[i:], y.name[i + 1:])
                                            OR x.name[i:] = y.name[i + 1:])]) > 0"""

HOTEL_PROVIDER_GROUPS = f"""WITH RECURSIVE {LINES},
listed AS (
    SELECT supplier_name AS name, {normalise_name("destination")} AS town, net,
           {trim_to_null("provider_tax_no")} AS link, dense_rank() OVER (ORDER BY name, town) AS node
    FROM hotel WHERE name IS NOT NULL AND town IS NOT NULL),
node AS (SELECT node, name, town, count(*) AS n, {total("net")} AS net FROM listed GROUP BY ALL),
tie AS (SELECT DISTINCT node, link FROM listed),
edge AS (
    SELECT x.node AS a, y.node AS b FROM tie x JOIN tie y USING (link)
    UNION SELECT x.node, y.node FROM node x JOIN node y USING (town) WHERE {_WITHIN_ONE_EDIT}), {_CONNECTED_COMPONENTS}
SELECT name AS provider, town AS destination, first(name) OVER busiest AS main_provider,
       first(town) OVER busiest AS main_destination, count(*) OVER together AS listings,
       (sum(net) OVER together)::DECIMAL(28, 4) AS group_net
FROM node JOIN grouped USING (node)
WINDOW together AS (PARTITION BY label), busiest AS (PARTITION BY label ORDER BY n DESC, node)"""
