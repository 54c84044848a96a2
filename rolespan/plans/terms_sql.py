"""Reference SQL (DuckDB dialect) for the analyses of terms as stretches of days.

Written without the shortcuts of the Spark plans: people are compared with each other, and days are
listed one by one.
"""

from __future__ import annotations

from rolespan.plans.roster_sql import AS_OF, ROSTER_CTE

COLLEAGUES_IN_OFFICE_SQL = ROSTER_CTE + """,
held AS (SELECT entity_id, started, closed FROM roster WHERE started < closed)
SELECT r.entity_id, count(o.entity_id) AS colleagues
FROM roster r LEFT JOIN held o
  ON r.started < r.closed AND o.started < r.closed AND r.started < o.closed AND o.entity_id != r.entity_id
GROUP BY r.entity_id"""

UNREPRESENTED_PERIODS_SQL = ROSTER_CTE + f""",
days AS (
  SELECT unnest(generate_series(min(started)::TIMESTAMP, {AS_OF} - INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS d FROM roster
),
terms AS (SELECT DISTINCT region, started, closed FROM roster WHERE started < closed),
empty_days AS (
  SELECT code, canton, d, d - (row_number() OVER (PARTITION BY code ORDER BY d))::INTEGER AS island
  FROM canton_domain, days
  WHERE NOT EXISTS (SELECT 1 FROM terms t WHERE t.region = canton AND t.started <= d AND d < t.closed)
)
SELECT code, canton, min(d) AS from_date, max(d) + 1 AS until_date, count(*) AS days
FROM empty_days GROUP BY code, canton, island"""

_SURVIVAL_CTE = ROSTER_CTE + """,
served AS (
  SELECT entity_id, datediff('day', started, closed) AS days, ended IS NOT NULL AS gone FROM roster WHERE started <= closed
),
leaving AS (SELECT days, count(*) AS leavers FROM served WHERE gone GROUP BY days),
risk AS (
  SELECT l.days, l.leavers, (SELECT count(*) FROM served s WHERE s.days >= l.days) AS at_risk FROM leaving l
),
survival AS (
  SELECT days, at_risk, leavers, product(1 - leavers / at_risk) OVER (ORDER BY days) AS share_remaining FROM risk
)"""

TENURE_SURVIVAL_SQL = _SURVIVAL_CTE + "SELECT days, at_risk, leavers, share_remaining FROM survival"

STAY_OUTLOOK_SQL = _SURVIVAL_CTE + """,
still AS (SELECT entity_id, days FROM served WHERE NOT gone)
SELECT entity_id, days AS days_in_office,
  CASE WHEN days + 365 <= (SELECT max(days) FROM served) THEN
    coalesce((SELECT arg_max(share_remaining, v.days) FROM survival v WHERE v.days <= still.days + 365), 1)
    / coalesce((SELECT arg_max(share_remaining, v.days) FROM survival v WHERE v.days <= still.days), 1)
  END AS stay_share
FROM still"""

PARTY_COMPOSITION_PERIODS_SQL = ROSTER_CTE + """,
held AS (SELECT party, started, closed FROM roster WHERE started < closed),
days AS (
  SELECT unnest(generate_series(min(started)::TIMESTAMP, max(closed)::TIMESTAMP - INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS d
  FROM held
),
delta AS (
  SELECT d, party, sum(n) AS n FROM (
    SELECT started AS d, party, 1 AS n FROM held UNION ALL SELECT closed, party, -1 FROM held
  ) GROUP BY d, party
),
parties AS (SELECT DISTINCT party FROM held),
daily AS (
  SELECT days.d, p.party, sum(coalesce(n, 0)) OVER (PARTITION BY p.party ORDER BY days.d)::BIGINT AS seats
  FROM days CROSS JOIN parties p LEFT JOIN delta ON delta.d = days.d AND delta.party IS NOT DISTINCT FROM p.party
),
mix AS (
  SELECT d, string_agg(coalesce(party, '-') || '=' || seats, ';' ORDER BY party NULLS FIRST) AS look, sum(seats) AS total
  FROM daily WHERE seats > 0 GROUP BY d
),
marked AS (
  SELECT d, total, CASE WHEN look = lag(look) OVER w AND d = lag(d) OVER w + 1 THEN 0 ELSE 1 END AS fresh
  FROM mix WINDOW w AS (ORDER BY d)
),
numbered AS (SELECT d, total, sum(fresh) OVER (ORDER BY d) AS period FROM marked),
periods AS (SELECT min(d) AS from_date, max(d) + 1 AS until_date, any_value(total) AS total FROM numbered GROUP BY period)
SELECT from_date, until_date, party, seats, seats / total AS share
FROM periods JOIN daily ON d = from_date WHERE seats > 0"""
