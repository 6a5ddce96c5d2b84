"""DuckDB reference queries for the jobs in `tripledger.plans.estimates` that have exact results."""

from __future__ import annotations

from tripledger.plans.cells_sql import LINES, normalise_name

APPROX_FREQUENT_ROUTES = f"""
SELECT {normalise_name("routing")} AS route, count(*) AS tickets,
       (sum(count(*)) OVER ())::BIGINT AS all_tickets
FROM card_lines WHERE line_type IN ('FL', 'DO') AND route IS NOT NULL
GROUP BY route QUALIFY 500 * tickets >= all_tickets"""

AUDIT_SAMPLE_MONETARY_UNIT = f"""WITH {LINES},
running AS (
    SELECT feed, line_id, net,
           (sum(net) OVER (PARTITION BY feed ORDER BY line_id))::DECIMAL(28, 4) AS running_net
    FROM line WHERE net > 0)
SELECT *, (floor(running_net + 5000)::HUGEINT // 10000
           - floor(running_net - net + 5000)::HUGEINT // 10000)::BIGINT AS hits
FROM running WHERE hits > 0"""
