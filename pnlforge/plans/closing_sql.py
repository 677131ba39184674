"""Reference SQL (DuckDB dialect) for the period-close and planning reports."""

from __future__ import annotations

from pnlforge.plans.reference_sql import LOADED, M, _fact_cte, _lines_cte, _pct

LINES = f"WITH {LOADED}, {_lines_cte()}"
FACT = f"{LINES}, {_fact_cte()}"
POSTINGS = """postings AS (
    SELECT * FROM (SELECT *, row_number() OVER () AS pos_ FROM journal_postings) WHERE posting_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY pos_) = 1
)"""
SIDES = """
    CAST(SUM(CASE WHEN side = 'D' THEN coalesce(CAST(amount AS DECIMAL(18,2)), 0) ELSE 0 END) AS DECIMAL(38,2)) AS debit,
    CAST(SUM(CASE WHEN side = 'C' THEN coalesce(CAST(amount AS DECIMAL(18,2)), 0) ELSE 0 END) AS DECIMAL(38,2)) AS credit"""
SIGNED = "CASE account_type WHEN 'Revenue' THEN coalesce(amount_eur, 0) WHEN 'Expense' THEN -coalesce(amount_eur, 0) ELSE 0 END"

JOURNAL_LINES_UNBALANCED = f"""
WITH {POSTINGS}, sums AS (
    SELECT journal_id, entity_code, currency, {SIDES}, COUNT(*) AS line_count
    FROM postings WHERE journal_id IS NOT NULL GROUP BY ALL)
SELECT journal_id, entity_code, currency, debit, credit, debit - credit AS imbalance, line_count
FROM sums WHERE debit <> credit"""

TRIAL_BALANCE = f"""
WITH {LOADED}, {POSTINGS}, months AS (
    SELECT entity_code, account_code, currency, CAST(date_trunc('month', date) AS DATE) AS balance_month, {SIDES}
    FROM postings WHERE date IS NOT NULL AND side IN ('D', 'C')
      AND journal_id IN (SELECT journal_id FROM journals_loaded WHERE status = 'posted')
    GROUP BY ALL),
opened AS (
    SELECT m.*, (SELECT coalesce(SUM(e.debit - e.credit), 0) FROM months e
                 WHERE e.entity_code IS NOT DISTINCT FROM m.entity_code AND e.account_code IS NOT DISTINCT FROM m.account_code
                   AND e.currency IS NOT DISTINCT FROM m.currency AND e.balance_month < m.balance_month) AS opening_balance
    FROM months m)
SELECT entity_code, account_code, currency, balance_month, opening_balance, debit, credit,
       opening_balance + debit - credit AS closing_balance FROM opened"""

FX_RATE_SANITY = """
WITH r AS (SELECT *, row_number() OVER () AS n, TRY_CAST(month || '-01' AS DATE) AS m FROM fx_rates),
broken AS (
    SELECT month, currency, 'eur_not_one' AS rule FROM r WHERE currency = 'EUR' AND rate_to_eur <> 1
    UNION ALL SELECT month, currency, 'not_positive' FROM r WHERE rate_to_eur <= 0
    UNION ALL SELECT month, currency, 'jump' FROM r WHERE rate_to_eur > 0 AND EXISTS (
        SELECT 1 FROM r e WHERE e.currency = r.currency AND e.m + INTERVAL 1 MONTH = r.m AND e.rate_to_eur > 0
          AND 100 * abs(r.rate_to_eur / e.rate_to_eur - 1) > 4.1))
SELECT month AS fx_month, currency, rule, COUNT(*) AS rate_count FROM broken GROUP BY ALL"""

CUSTOMER_REVENUE_COHORTS = f"""
{FACT}, earning AS (
    SELECT salesforce_customer_id AS c, pnl_month, SUM(revenue_eur) AS r FROM pnl_monthly
    WHERE salesforce_customer_id IS NOT NULL AND pnl_month IS NOT NULL GROUP BY ALL HAVING SUM(revenue_eur) > 0),
cohorts AS (SELECT c, MIN(pnl_month) AS cohort_month FROM earning GROUP BY c),
first AS (SELECT cohort_month, COUNT(*) AS n, SUM(r) AS r FROM cohorts JOIN earning USING (c) WHERE pnl_month = cohort_month GROUP BY ALL),
cells AS (SELECT cohort_month, pnl_month, COUNT(*) AS n, SUM(r) AS r FROM cohorts JOIN earning USING (c) GROUP BY ALL)
SELECT cohort_month, pnl_month, first.n AS cohort_customers, cells.n AS earning_customers, CAST(cells.r AS {M}) AS revenue_eur,
       {_pct("cells.r", "first.r")} AS retention_pct
FROM cells JOIN first USING (cohort_month)"""

MARGIN_CHANGE_DRIVERS = f"""
{LINES}, pl AS (
    SELECT *, CAST(date_trunc('month', ledger_date) AS DATE) AS m FROM posted_lines_eur WHERE is_pl_account AND ledger_date IS NOT NULL),
nets AS (SELECT m, entity_id AS e, business_unit_id AS b, gl_account_id AS g, SUM({SIGNED}) AS net FROM pl GROUP BY ALL),
revenue AS (SELECT m, SUM(amount_eur) AS r FROM pl WHERE account_type = 'Revenue' GROUP BY m HAVING SUM(amount_eur) <> 0),
pairs AS (SELECT c.m, c.r, p.m AS pm, p.r AS pr FROM revenue c JOIN revenue p ON p.m + INTERVAL 1 MONTH = c.m),
segments AS (SELECT DISTINCT pairs.*, e, b, g FROM pairs JOIN nets ON nets.m IN (pairs.m, pairs.pm)),
valued AS (
    SELECT s.*, coalesce(c.net, 0) AS net, coalesce(p.net, 0) AS previous FROM segments s
    LEFT JOIN nets c ON c.m = s.m AND (c.e, c.b, c.g) IS NOT DISTINCT FROM (s.e, s.b, s.g)
    LEFT JOIN nets p ON p.m = s.pm AND (p.e, p.b, p.g) IS NOT DISTINCT FROM (s.e, s.b, s.g))
SELECT m AS pnl_month, e AS entity_id, b AS business_unit_id, g AS gl_account_id, CAST(net AS {M}) AS net_eur,
       CAST(previous AS {M}) AS previous_net_eur,
       100 * (CAST(net AS DOUBLE) / CAST(r AS DOUBLE) - CAST(previous AS DOUBLE) / CAST(pr AS DOUBLE)) AS contribution_pts
FROM valued"""

PNL_MONTH_DEVELOPMENT = f"""
{LINES}, months AS (
    SELECT CAST(date_trunc('month', ledger_date) AS DATE) AS pnl_month, CAST(date_trunc('month', posted_at) AS DATE) AS posted_month,
           SUM({SIGNED}) AS net, COUNT(*) AS n
    FROM posted_lines_eur JOIN journals_loaded USING (journal_id)
    WHERE is_pl_account AND ledger_date IS NOT NULL AND posted_at IS NOT NULL GROUP BY ALL)
SELECT pnl_month, posted_month, date_diff('month', pnl_month, posted_month) AS months_after, CAST(net AS {M}) AS net_eur,
       CAST(SUM(net) OVER (PARTITION BY pnl_month ORDER BY posted_month) AS {M}) AS cumulative_net_eur, n AS line_count
FROM months"""

PNL_REPAIRED_RATES = f"""
WITH {LOADED}, rates AS (SELECT *, row_number() OVER () AS pos FROM fx_rates WHERE rate_to_eur IS NOT NULL),
one AS (
    SELECT currency, month, rate_to_eur FROM rates QUALIFY row_number() OVER (PARTITION BY currency, month ORDER BY pos) = 1),
lines AS (
    SELECT l.id, strftime(l.date, '%Y-%m') AS m, l.currency, CAST(l.amount AS DECIMAL(18,2)) AS amount,
           CASE account_type WHEN 'Revenue' THEN 1 WHEN 'Expense' THEN -1 ELSE 0 END AS sign
    FROM ledger_loaded l JOIN journals_loaded j ON l.journal_id = j.journal_id AND j.status = 'posted'
    JOIN accounts a ON l.account_code = a.account_code AND a.is_pl_account WHERE l.date IS NOT NULL),
lines_rated AS (
    SELECT l.*, (SELECT SUM(CAST(rate_to_eur AS DECIMAL(18,4))) FROM rates r WHERE r.currency = l.currency AND r.month = l.m) AS every,
           o.month AS rate_month, CAST(o.rate_to_eur AS DECIMAL(18,4)) AS rate
    FROM lines l LEFT JOIN one o ON o.currency = l.currency
     AND o.month = (SELECT MAX(month) FROM one WHERE one.currency = l.currency AND one.month <= l.m))
SELECT CAST(m || '-01' AS DATE) AS pnl_month, currency AS transaction_currency,
       CAST(coalesce(SUM(sign * amount * every), 0) AS {M}) AS reported_net_eur,
       CAST(coalesce(SUM(sign * amount * rate), 0) AS {M}) AS repaired_net_eur,
       count_if(coalesce(rate_month < m, false)) AS carried_line_count, count_if(rate_month IS NULL) AS unconverted_line_count
FROM lines_rated GROUP BY ALL"""

_MEMBERS = {
    "entity": "entity_id", "territory": "territory_id", "business_unit": "business_unit_id",
    "consolidation_group": "consolidation_group_id", "region": "region", "country_group": "country_group",
    "unit_type": "unit_type", "group_type": "group_type",
}
PNL_REPORT_PACK = f"""
{FACT}, wide AS (
    SELECT f.*, region, country_group, unit_type, group_type FROM pnl_monthly f
    LEFT JOIN territories t ON t.territory = territory_id LEFT JOIN business_units b ON b.business_unit = business_unit_id
    LEFT JOIN consolidation_groups g ON g.consolidation_group = consolidation_group_id)
""" + " UNION ALL ".join(
    f"""SELECT '{d}' AS dimension, {c} AS member, pnl_month, CAST(SUM(revenue_eur) AS {M}) AS revenue_eur,
    CAST(SUM(expense_eur) AS {M}) AS expense_eur, CAST(SUM(net_eur) AS {M}) AS net_eur, SUM(ledger_line_count) AS ledger_line_count
    FROM wide GROUP BY {c}, pnl_month""" for d, c in _MEMBERS.items())

CLOSING_SQL = {
    "journal_lines_unbalanced": JOURNAL_LINES_UNBALANCED,
    "trial_balance": TRIAL_BALANCE,
    "fx_rate_sanity": FX_RATE_SANITY,
    "customer_revenue_cohorts": CUSTOMER_REVENUE_COHORTS,
    "margin_change_drivers": MARGIN_CHANGE_DRIVERS,
    "pnl_month_development": PNL_MONTH_DEVELOPMENT,
    "pnl_repaired_rates": PNL_REPAIRED_RATES,
    "pnl_report_pack": PNL_REPORT_PACK,
}
