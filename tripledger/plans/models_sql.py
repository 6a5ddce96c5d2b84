"""DuckDB reference queries for the jobs in `tripledger.plans.models` with closed-form results."""

from __future__ import annotations

from tripledger.plans.cells_sql import LINES

SPEND_FORECAST = f"""WITH {LINES},
spent AS (
    SELECT cost_centre, 12 * year(posting_date) + month(posting_date) AS x, sum(net) AS y
    FROM line WHERE posting_date IS NOT NULL AND net IS NOT NULL GROUP BY ALL),
history AS (
    SELECT cost_centre, unnest((SELECT range(min(x), max(x) + 1) FROM spent)) AS x
    FROM (SELECT DISTINCT cost_centre FROM spent)),
trend AS (
    SELECT history.cost_centre, avg(coalesce(y, 0)) AS level,
           max(history.x) - avg(history.x) AS lag,
           if(count(*) > 1, regr_slope(coalesce(y, 0), history.x), 0) AS slope
    FROM history LEFT JOIN spent
      ON history.cost_centre IS NOT DISTINCT FROM spent.cost_centre AND history.x = spent.x
    GROUP BY history.cost_centre)
SELECT cost_centre, months_ahead, slope, level + slope * (lag + months_ahead) AS forecast
FROM (SELECT *, unnest([1, 2, 3]) AS months_ahead FROM trend)"""
