"""Reference SQL (DuckDB dialect) for the queries, over the source tables as views.

Each constant states, in plain SQL, what one query returns; the tests run
it in DuckDB over the same Parquet data and compare it with the Spark job.
The loaded ledger and journals keep the first row per key in file order,
which ``row_number() OVER ()`` on a Parquet view yields. Money is decimal;
ratios are rounded half-up from exact integer arithmetic.
"""

from __future__ import annotations

from pnlforge import schemas


def _pct(n: str, d: str, places: int = 1, factor: int = 100, out: str | None = None) -> str:
    """SQL for factor x n / d rounded half-up to ``places``, NULL when d is 0 or NULL."""
    k = factor * 10**places
    nn = f"abs(CAST(({n}) * 1000000 AS HUGEINT))"
    dd = f"abs(CAST(({d}) * 1000000 AS HUGEINT))"
    q = f"sign({n}) * sign({d}) * ((2 * {k} * {nn} + {dd}) // (2 * {dd}))"
    typ = out or f"DECIMAL(10,{places})"
    return (
        f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL "
        f"ELSE CAST(CAST({q} AS DECIMAL(38,0)) / {10**places} AS {typ}) END)"
    )


M = "DECIMAL(38,6)"

LOADED = """
ledger_ordered AS (SELECT *, row_number() OVER () AS pos_ FROM ledger),
ledger_loaded AS (
    SELECT * EXCLUDE (pos_) FROM ledger_ordered WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY pos_) = 1
),
journals_ordered AS (SELECT *, row_number() OVER () AS pos_ FROM journal_entries),
journals_loaded AS (
    SELECT * EXCLUDE (pos_) FROM journals_ordered WHERE journal_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY journal_id ORDER BY pos_) = 1
)"""

def _lines_cte(ledger: str = "ledger_loaded", journals: str = "journals_loaded", fx: str = "fx_rates",
               crm: str = "salesforce_customers", name: str = "posted_lines_eur") -> str:
    return f"""
{name} AS (
    SELECT l.id AS ledger_id, l.journal_id, l.account_code AS gl_account_id,
           l.account_number AS customer_account_id, l.entity_code AS entity_id,
           l.territory AS territory_id, l.business_unit AS business_unit_id,
           l.consolidation_group AS consolidation_group_id, l.ix_code AS ix_code_id,
           c.id AS salesforce_customer_id, l.currency AS transaction_currency,
           a.account_type, a.reporting_group, l.date AS ledger_date,
           l.amount AS amount_original_currency, f.rate_to_eur,
           CAST(CAST(l.amount AS DECIMAL(18,2)) * CAST(f.rate_to_eur AS DECIMAL(18,4)) AS DECIMAL(38,6)) AS amount_eur,
           a.is_pl_account, l.is_adjustment_entry, l.is_manual
    FROM {ledger} l
    JOIN {journals} j ON l.journal_id = j.journal_id AND j.status = 'posted'
    LEFT JOIN {fx} f ON strftime(l.date, '%Y-%m') = f.month AND l.currency = f.currency
    LEFT JOIN accounts a ON l.account_code = a.account_code
    LEFT JOIN {crm} c ON l.account_number = c.account_number
)"""


def _fact_cte(lines: str = "posted_lines_eur", name: str = "pnl_monthly") -> str:
    return f"""
{name} AS (
    SELECT *, CAST(revenue_eur - expense_eur AS {M}) AS net_eur FROM (
        SELECT entity_id, territory_id, business_unit_id, consolidation_group_id, ix_code_id,
               salesforce_customer_id, CAST(date_trunc('month', ledger_date) AS DATE) AS pnl_month,
               CAST(SUM(CASE WHEN account_type = 'Revenue' THEN amount_eur ELSE 0 END) AS {M}) AS revenue_eur,
               CAST(SUM(CASE WHEN account_type = 'Expense' THEN amount_eur ELSE 0 END) AS {M}) AS expense_eur,
               COUNT(*) AS ledger_line_count
        FROM {lines} WHERE is_pl_account
        GROUP BY ALL
    )
)"""


LINES = LOADED + "," + _lines_cte()
FACT = LINES + "," + _fact_cte()

SUMS = f"CAST(SUM(revenue_eur) AS {M}) AS revenue_eur, CAST(SUM(expense_eur) AS {M}) AS expense_eur, CAST(SUM(net_eur) AS {M}) AS net_eur"

POSTED_LINES_EUR_SQL = "WITH " + LINES + " SELECT * FROM posted_lines_eur"

PNL_MONTHLY_SQL = "WITH " + FACT + """
SELECT entity_id, territory_id, business_unit_id, consolidation_group_id, ix_code_id, salesforce_customer_id,
       pnl_month, revenue_eur, expense_eur, net_eur, ledger_line_count FROM pnl_monthly"""

PNL_MONTHLY_BY_ENTITY_TERRITORY_SQL = "WITH " + FACT + f"""
SELECT pnl_month, entity_id, territory_id, {SUMS} FROM pnl_monthly GROUP BY ALL"""

PNL_HEADLINE_SQL = "WITH " + FACT + f"""
SELECT *, {_pct('net_eur', 'revenue_eur')} AS margin_pct FROM (
    SELECT COUNT(*) AS fact_rows, MIN(pnl_month) AS first_month, MAX(pnl_month) AS last_month,
           COUNT(DISTINCT pnl_month) AS month_count, {SUMS} FROM pnl_monthly)"""

PNL_MONTHLY_TREND_SQL = "WITH " + FACT + f"""
SELECT pnl_month, revenue_eur, expense_eur, net_eur, {_pct('net_eur', 'revenue_eur')} AS margin_pct, ledger_lines FROM (
    SELECT pnl_month, {SUMS}, SUM(ledger_line_count) AS ledger_lines FROM pnl_monthly GROUP BY ALL)"""


def _by(dim: str, extra_agg: str = "", extra_out: str = "") -> str:
    return "WITH " + FACT + f"""
SELECT {dim}, revenue_eur, expense_eur, net_eur, {_pct('net_eur', 'revenue_eur')} AS margin_pct,
       CAST(rank() OVER (ORDER BY net_eur DESC NULLS LAST) AS INTEGER) AS net_rank{extra_out}
FROM (SELECT {dim}, {SUMS}{extra_agg} FROM pnl_monthly GROUP BY ALL)"""


PNL_BY_ENTITY_SQL = _by("entity_id")
PNL_BY_TERRITORY_SQL = _by("territory_id")
PNL_BY_BUSINESS_UNIT_SQL = _by(
    "business_unit_id", extra_out=f", {_pct('expense_eur', 'revenue_eur')} AS expense_ratio_pct"
)
PNL_BY_CONSOLIDATION_GROUP_SQL = _by("consolidation_group_id")
PNL_BY_IX_CODE_SQL = _by("ix_code_id", ", COUNT(*) AS fact_rows", ", fact_rows")

PNL_ENTITY_TERRITORY_PIVOT_SQL = "WITH " + FACT + ", " + f"""
e AS (SELECT DISTINCT entity_id FROM pnl_monthly)
SELECT e.entity_id, """ + ", ".join(
    f"(SELECT CAST(SUM(net_eur) AS {M}) FROM pnl_monthly p WHERE p.entity_id IS NOT DISTINCT FROM e.entity_id AND p.territory_id = '{t}') AS \"{t}\""
    for t in ("CZ", "DE", "FR", "GB", "US", "ES", "NL")
) + " FROM e"

FACT_GRAIN_PROFILE_SQL = "WITH " + FACT + f"""
SELECT ledger_line_count, fact_rows, {_pct('fact_rows', 'SUM(fact_rows) OVER ()')} AS share_pct
FROM (SELECT ledger_line_count, COUNT(*) AS fact_rows FROM pnl_monthly GROUP BY ALL)"""

CRM_COVERAGE_SQL = "WITH " + FACT + f"""
SELECT is_matched, fact_rows, revenue_eur, {_pct('revenue_eur', 'SUM(revenue_eur) OVER ()')} AS revenue_share_pct,
       distinct_customers
FROM (SELECT salesforce_customer_id IS NOT NULL AS is_matched, COUNT(*) AS fact_rows,
             CAST(SUM(revenue_eur) AS {M}) AS revenue_eur,
             COUNT(DISTINCT salesforce_customer_id) AS distinct_customers
      FROM pnl_monthly GROUP BY ALL)"""

TOP_CUSTOMERS_SQL = "WITH " + FACT + f""",
per AS (SELECT salesforce_customer_id, CAST(SUM(revenue_eur) AS {M}) AS revenue_eur,
               CAST(SUM(net_eur) AS {M}) AS net_eur, COUNT(*) AS fact_rows
        FROM pnl_monthly WHERE salesforce_customer_id IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY net_eur DESC NULLS LAST, salesforce_customer_id) AS INTEGER) AS rank FROM per)
SELECT r.rank, r.salesforce_customer_id, c.name AS customer_name, c.billing_country, r.revenue_eur, r.net_eur, r.fact_rows
FROM ranked r LEFT JOIN salesforce_customers c ON c.id = r.salesforce_customer_id WHERE r.rank <= 10"""

CUSTOMER_CONCENTRATION_SQL = "WITH " + FACT + f""",
per AS (SELECT salesforce_customer_id AS cid, CAST(SUM(revenue_eur) AS {M}) AS rev, COUNT(*) AS n
        FROM pnl_monthly WHERE salesforce_customer_id IS NOT NULL GROUP BY ALL),
tot AS (SELECT CAST(SUM(rev) AS {M}) AS matched, SUM(n) AS rows_ FROM per),
top AS (SELECT cid, rev FROM per WHERE rev IS NOT NULL ORDER BY rev DESC, cid LIMIT 1)
SELECT tot.matched AS matched_revenue_eur, top.cid AS top_customer_id,
       {_pct('top.rev', 'tot.matched')} AS top_customer_share_pct,
       {_pct('tot.matched', 'tot.rows_', places=2, factor=1, out='DECIMAL(38,2)')} AS mean_revenue_per_row_eur
FROM tot LEFT JOIN top ON TRUE"""

PNL_MONTH_OVER_MONTH_SQL = "WITH " + FACT + f""",
t AS (SELECT pnl_month, net_eur, {_pct('net_eur', 'revenue_eur')} AS margin_pct FROM (
        SELECT pnl_month, {SUMS} FROM pnl_monthly GROUP BY ALL))
SELECT t.pnl_month, t.net_eur, t.margin_pct,
       CAST(t.net_eur - p.net_eur AS {M}) AS net_change_eur,
       CAST(t.margin_pct - p.margin_pct AS DECIMAL(10,1)) AS margin_change_pts,
       coalesce(t.net_eur = (SELECT MAX(net_eur) FROM t), FALSE) AS is_peak,
       coalesce(t.net_eur = (SELECT MIN(net_eur) FROM t), FALSE) AS is_trough
FROM t LEFT JOIN t p ON p.pnl_month = CAST(t.pnl_month - INTERVAL 1 MONTH AS DATE)"""

PNL_DRILLDOWN_GL_ACCOUNT_SQL = "WITH " + LINES + f"""
SELECT gl_account_id, is_manual, is_adjustment_entry, pnl_month, revenue_eur, expense_eur,
       CAST(revenue_eur - expense_eur AS {M}) AS net_eur, line_count FROM (
    SELECT gl_account_id, is_manual, is_adjustment_entry, CAST(date_trunc('month', ledger_date) AS DATE) AS pnl_month,
           CAST(SUM(CASE WHEN account_type = 'Revenue' THEN amount_eur ELSE 0 END) AS {M}) AS revenue_eur,
           CAST(SUM(CASE WHEN account_type = 'Expense' THEN amount_eur ELSE 0 END) AS {M}) AS expense_eur,
           COUNT(*) AS line_count
    FROM posted_lines_eur WHERE is_pl_account GROUP BY ALL)"""

POSTED_LINES_DIVIDE_QUOTE_SQL = "WITH " + LINES + f"""
SELECT ledger_id, salesforce_customer_id, transaction_currency, ledger_date, amount_original_currency, rate_to_eur,
       {_pct('CAST(amount_original_currency AS DECIMAL(18,2))', 'CAST(rate_to_eur AS DECIMAL(18,4))', places=6, factor=1, out=M)} AS amount_eur
FROM posted_lines_eur"""

PNL_DRILLDOWN_CUSTOMER_ACCOUNT_SQL = "WITH " + LINES + f"""
SELECT customer_account_id, pnl_month, revenue_eur, expense_eur,
       CAST(revenue_eur - expense_eur AS {M}) AS net_eur, line_count FROM (
    SELECT customer_account_id, CAST(date_trunc('month', ledger_date) AS DATE) AS pnl_month,
           CAST(SUM(CASE WHEN account_type = 'Revenue' THEN amount_eur ELSE 0 END) AS {M}) AS revenue_eur,
           CAST(SUM(CASE WHEN account_type = 'Expense' THEN amount_eur ELSE 0 END) AS {M}) AS expense_eur,
           COUNT(*) AS line_count
    FROM posted_lines_eur WHERE is_pl_account GROUP BY ALL)"""

LINES_BY_JOURNAL_STATUS_SQL = "WITH " + LOADED + """
SELECT l.id AS ledger_id, l.journal_id, j.status AS journal_status, l.date AS ledger_date, l.amount
FROM ledger_loaded l JOIN journals_loaded j ON l.journal_id = j.journal_id
WHERE j.status IN ('unposted', 'error')"""

TERRITORY_ENRICHMENT_SQL = "WITH " + LOADED + """
SELECT u.territory, CASE WHEN t.territory IS NULL THEN 'UNKNOWN' ELSE t.region END AS region,
       CASE WHEN t.territory IS NULL THEN 'UNKNOWN' ELSE t.country_group END AS country_group, t.description
FROM (SELECT DISTINCT territory FROM ledger_loaded WHERE territory IS NOT NULL) u
LEFT JOIN territories t ON t.territory = u.territory"""

ERP_ONLY_CUSTOMERS_SQL = """
SELECT lower(e.id) AS business_central_customer_id, e.account_number AS customer_account_id,
       e.currency AS customer_currency, e.country_code
FROM business_central_global_customers e
WHERE NOT EXISTS (SELECT 1 FROM salesforce_customers c WHERE c.account_number = e.account_number)"""

JOURNAL_TOTALS_SQL = "WITH " + LOADED + f""",
conv AS (
    SELECT l.id, l.journal_id,
           CAST(SUM(CAST(l.amount AS DECIMAL(18,2)) * CAST(f.rate_to_eur AS DECIMAL(18,4))) AS {M}) AS eur
    FROM ledger_loaded l
    LEFT JOIN fx_rates f ON strftime(l.date, '%Y-%m') = f.month AND l.currency = f.currency
    WHERE l.journal_id IS NOT NULL
    GROUP BY l.id, l.journal_id
),
per AS (SELECT journal_id, COUNT(*) AS line_count, CAST(SUM(eur) AS {M}) AS amount_eur,
               COUNT(*) FILTER (WHERE eur IS NULL) AS unconverted_count FROM conv GROUP BY journal_id)
SELECT j.journal_id, j.status, j.posted_at, coalesce(p.line_count, 0) AS line_count, p.amount_eur,
       coalesce(p.unconverted_count, 0) AS unconverted_count
FROM journals_loaded j LEFT JOIN per p ON p.journal_id = j.journal_id"""

FACT_GRAIN_DUPLICATES_SQL = "WITH " + FACT + """
SELECT entity_id, territory_id, business_unit_id, consolidation_group_id, ix_code_id, salesforce_customer_id,
       pnl_month, COUNT(*) AS row_count FROM pnl_monthly GROUP BY ALL HAVING COUNT(*) > 1"""

UNCONVERTED_LINES_SQL = "WITH " + LINES + """
SELECT ledger_id, strftime(ledger_date, '%Y-%m') AS fx_month, transaction_currency, amount_original_currency,
       rate_to_eur, is_pl_account
FROM posted_lines_eur WHERE amount_eur IS NULL"""

DUPLICATE_LEDGER_CONTENT_SQL = "WITH " + LOADED + """
SELECT journal_id, account_number, account_code, date, currency, amount, COUNT(*) AS line_count, MIN(id) AS first_id
FROM ledger_loaded
GROUP BY journal_id, account_number, account_code, date, currency, amount, ix_code, entity_code, territory,
         business_unit, consolidation_group, is_adjustment_entry, is_manual
HAVING COUNT(*) >= 2"""

JOURNAL_POSTING_LAG_SQL = "WITH " + LOADED + """
SELECT CAST(date_trunc('month', j.posted_at) AS DATE) AS posted_month, j.posted_by, COUNT(*) AS line_count,
       AVG(CAST(j.posted_at AS DATE) - l.date) AS avg_lag_days,
       CAST(MAX(CAST(j.posted_at AS DATE) - l.date) AS INTEGER) AS max_lag_days,
       COUNT(*) FILTER (WHERE CAST(j.posted_at AS DATE) - l.date > 31) AS late_line_count
FROM ledger_loaded l JOIN journals_loaded j ON l.journal_id = j.journal_id
WHERE l.date IS NOT NULL AND j.posted_at IS NOT NULL
GROUP BY ALL"""

UNPOSTED_BACKLOG_BY_MONTH_SQL = "WITH " + LOADED + f"""
SELECT CAST(date_trunc('month', l.date) AS DATE) AS ledger_month, l.entity_code, j.status AS journal_status,
       COUNT(*) AS line_count,
       CAST(SUM(CAST(l.amount AS DECIMAL(18,2)) * CAST(f.rate_to_eur AS DECIMAL(18,4))) AS {M}) AS amount_eur
FROM ledger_loaded l JOIN journals_loaded j ON l.journal_id = j.journal_id
LEFT JOIN fx_rates f ON strftime(l.date, '%Y-%m') = f.month AND l.currency = f.currency
WHERE j.status IS DISTINCT FROM 'posted'
GROUP BY ALL"""

CURRENCY_EXPOSURE_MONTHLY_SQL = "WITH " + LINES + f"""
SELECT CAST(date_trunc('month', ledger_date) AS DATE) AS pnl_month, transaction_currency,
       CAST(SUM(CASE WHEN account_type = 'Revenue' THEN CAST(amount_original_currency AS DECIMAL(18,2)) END) AS DECIMAL(38,2)) AS revenue_original,
       CAST(SUM(CASE WHEN account_type = 'Expense' THEN CAST(amount_original_currency AS DECIMAL(18,2)) END) AS DECIMAL(38,2)) AS expense_original,
       CAST(SUM(CASE WHEN account_type = 'Revenue' THEN amount_eur END) AS {M}) AS revenue_eur,
       CAST(SUM(CASE WHEN account_type = 'Expense' THEN amount_eur END) AS {M}) AS expense_eur,
       COUNT(*) AS line_count
FROM posted_lines_eur WHERE is_pl_account GROUP BY ALL"""

FX_IMPACT_CONSTANT_CURRENCY_SQL = "WITH " + LINES + f""",
single AS (SELECT month, currency, CASE WHEN COUNT(rate_to_eur) = 1 THEN MAX(rate_to_eur) END AS rate
           FROM fx_rates GROUP BY ALL)
SELECT *, CAST(revenue_eur - revenue_prior_rate_eur AS {M}) AS fx_impact_eur FROM (
    SELECT CAST(date_trunc('month', p.ledger_date) AS DATE) AS pnl_month, p.transaction_currency,
           CAST(SUM(p.amount_eur) AS {M}) AS revenue_eur,
           CAST(SUM(CAST(p.amount_original_currency AS DECIMAL(18,2)) * CAST(s.rate AS DECIMAL(18,4))) AS {M}) AS revenue_prior_rate_eur
    FROM posted_lines_eur p
    LEFT JOIN single s ON s.month = strftime(p.ledger_date - INTERVAL 1 MONTH, '%Y-%m')
                      AND s.currency = p.transaction_currency
    WHERE p.is_pl_account AND p.account_type = 'Revenue'
    GROUP BY ALL)"""

PNL_YTD_CUMULATIVE_SQL = "WITH " + FACT + f"""
SELECT entity_id, pnl_month, net_eur,
       CAST(SUM(net_eur) OVER (PARTITION BY entity_id, year(pnl_month) ORDER BY pnl_month) AS {M}) AS ytd_net_eur
FROM (SELECT entity_id, pnl_month, CAST(SUM(net_eur) AS {M}) AS net_eur FROM pnl_monthly GROUP BY ALL)"""

PNL_ROLLING_THREE_MONTH_SQL = "WITH " + FACT + f"""
SELECT territory_id, pnl_month,
       CAST(SUM(rev) OVER w AS {M}) AS rolling_revenue_eur, CAST(SUM(net) OVER w AS {M}) AS rolling_net_eur,
       CAST(COUNT(*) OVER w AS INTEGER) AS months_present
FROM (SELECT territory_id, pnl_month, CAST(SUM(revenue_eur) AS {M}) AS rev, CAST(SUM(net_eur) AS {M}) AS net
      FROM pnl_monthly GROUP BY ALL)
WINDOW w AS (PARTITION BY territory_id ORDER BY pnl_month RANGE BETWEEN INTERVAL 2 MONTH PRECEDING AND CURRENT ROW)"""

PNL_ROLLUP_SUBTOTALS_SQL = "WITH " + FACT + f"""
SELECT entity_id, territory_id, business_unit_id,
       CAST(CASE grouping(entity_id, territory_id, business_unit_id) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS grouping_level,
       {SUMS}
FROM pnl_monthly GROUP BY ROLLUP (entity_id, territory_id, business_unit_id)"""

MANUAL_ADJUSTMENT_SHARE_SQL = "WITH " + LINES + f"""
SELECT *, {_pct('manual_line_count', 'line_count')} AS manual_share_pct FROM (
    SELECT entity_id, CAST(date_trunc('month', ledger_date) AS DATE) AS pnl_month, COUNT(*) AS line_count,
           COUNT(*) FILTER (WHERE is_manual) AS manual_line_count,
           COUNT(*) FILTER (WHERE is_adjustment_entry) AS adjustment_line_count,
           CAST(SUM(CASE WHEN is_manual THEN CASE WHEN account_type = 'Revenue' THEN amount_eur ELSE 0 END END)
              - SUM(CASE WHEN is_manual THEN CASE WHEN account_type = 'Expense' THEN amount_eur ELSE 0 END END) AS {M}) AS manual_net_eur
    FROM posted_lines_eur WHERE is_pl_account GROUP BY ALL)"""

REVENUE_PER_CAPACITY_SQL = "WITH " + FACT + f""",
per AS (SELECT salesforce_customer_id, CAST(SUM(revenue_eur) AS {M}) AS revenue_eur FROM pnl_monthly
        WHERE salesforce_customer_id IS NOT NULL GROUP BY ALL),
cap AS (SELECT id, is_deleted, CAST(CASE WHEN capacity_s IS NULL AND capacity_m IS NULL AND capacity_l IS NULL THEN NULL
              ELSE coalesce(capacity_s, 0) + coalesce(capacity_m, 0) + coalesce(capacity_l, 0) END AS INTEGER) AS total_capacity
        FROM salesforce_customers)
SELECT p.salesforce_customer_id, c.is_deleted, p.revenue_eur, c.total_capacity,
       {_pct('p.revenue_eur', 'c.total_capacity', places=2, factor=1, out='DECIMAL(38,2)')} AS revenue_per_room_eur
FROM per p LEFT JOIN cap c ON c.id = p.salesforce_customer_id"""

CRM_ERP_COUNTRY_MISMATCH_SQL = """
SELECT c.id AS salesforce_customer_id, lower(e.id) AS business_central_customer_id,
       e.account_number AS customer_account_id, c.billing_country, e.country_code
FROM salesforce_customers c JOIN business_central_global_customers e ON c.account_number = e.account_number
WHERE c.billing_country IS NOT NULL AND e.country_code IS NOT NULL
  AND upper(trim(c.billing_country)) <> upper(trim(e.country_code))"""

CUSTOMER_ACTIVITY_CHANGES_SQL = "WITH " + FACT + """,
months AS (SELECT DISTINCT pnl_month FROM pnl_monthly),
act AS (SELECT DISTINCT salesforce_customer_id AS c, pnl_month AS m FROM pnl_monthly WHERE salesforce_customer_id IS NOT NULL),
firsts AS (SELECT c, m FROM act a WHERE NOT EXISTS (SELECT 1 FROM act b WHERE b.c = a.c AND b.m < a.m))
SELECT months.pnl_month,
       (SELECT COUNT(*) FROM act WHERE act.m IS NOT DISTINCT FROM months.pnl_month) AS active_customers,
       (SELECT COUNT(*) FROM firsts WHERE firsts.m IS NOT DISTINCT FROM months.pnl_month) AS new_customers,
       (SELECT COUNT(*) FROM act p WHERE p.m = CAST(months.pnl_month - INTERVAL 1 MONTH AS DATE)
          AND NOT EXISTS (SELECT 1 FROM act q WHERE q.c = p.c AND q.m = months.pnl_month)) AS lost_customers
FROM months"""

DELETED_CUSTOMER_REVENUE_SQL = "WITH " + FACT + f"""
SELECT salesforce_customer_id, {SUMS}, COUNT(*) AS fact_rows, MAX(pnl_month) AS last_month
FROM pnl_monthly
WHERE salesforce_customer_id IN (SELECT id FROM salesforce_customers WHERE is_deleted)
GROUP BY ALL"""

IX_CATEGORY_BY_GROUP_SQL = "WITH " + FACT + f"""
SELECT p.consolidation_group_id, i.category, CAST(SUM(p.revenue_eur) AS {M}) AS revenue_eur,
       CAST(SUM(p.expense_eur) AS {M}) AS expense_eur, CAST(SUM(p.net_eur) AS {M}) AS net_eur, COUNT(*) AS fact_rows
FROM pnl_monthly p LEFT JOIN ix_codes i ON i.ix_code = p.ix_code_id GROUP BY ALL"""

CUSTOMER_MONTHLY_TOP3_SQL = "WITH " + FACT + f"""
SELECT territory_id, pnl_month, rank, salesforce_customer_id, revenue_eur FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY territory_id, pnl_month ORDER BY revenue_eur DESC, salesforce_customer_id) AS INTEGER) AS rank
    FROM (SELECT territory_id, pnl_month, salesforce_customer_id, CAST(SUM(revenue_eur) AS {M}) AS revenue_eur
          FROM pnl_monthly WHERE salesforce_customer_id IS NOT NULL GROUP BY ALL)
    WHERE revenue_eur IS NOT NULL)
WHERE rank <= 3"""

INACTIVE_IX_CODE_USAGE_SQL = "WITH " + FACT + f"""
SELECT ix_code_id, pnl_month, SUM(ledger_line_count) AS ledger_lines, CAST(SUM(net_eur) AS {M}) AS net_eur
FROM pnl_monthly WHERE ix_code_id IN (SELECT ix_code FROM ix_codes WHERE is_active = FALSE)
GROUP BY ALL"""

BALANCE_SHEET_ACTIVITY_SQL = "WITH " + LINES + f"""
SELECT gl_account_id, CAST(date_trunc('month', ledger_date) AS DATE) AS pnl_month, COUNT(*) AS line_count,
       CAST(SUM(amount_eur) AS {M}) AS amount_eur, COUNT(*) FILTER (WHERE amount_eur IS NULL) AS unconverted_count
FROM posted_lines_eur WHERE is_pl_account = FALSE GROUP BY ALL"""

FX_COVERAGE_GAPS_SQL = "WITH " + LOADED + """,
b AS (SELECT MIN(date) AS lo, MAX(date) AS hi FROM ledger_loaded),
months AS (SELECT strftime(m, '%Y-%m') AS fx_month
           FROM b, generate_series(CAST(date_trunc('month', b.lo) AS DATE), CAST(b.hi AS DATE), INTERVAL 1 MONTH) g(m)),
cur AS (SELECT DISTINCT currency FROM fx_rates WHERE currency IS NOT NULL),
cnt AS (SELECT month, currency, COUNT(*) AS n FROM fx_rates WHERE rate_to_eur IS NOT NULL GROUP BY ALL)
SELECT months.fx_month, cur.currency, coalesce(cnt.n, 0) AS rate_count, coalesce(cnt.n, 0) > 0 AS has_rate
FROM months CROSS JOIN cur LEFT JOIN cnt ON cnt.month = months.fx_month AND cnt.currency = cur.currency"""

_TEXT_DIMS = [c for c, _ in schemas.DIMENSIONS if c != "ix_code"]

DERIVE_DIMENSION_MEMBERS_SQL = "WITH " + LOADED + " " + " UNION ".join(
    [f"SELECT '{c}' AS dimension, {c} AS member_text, CAST(NULL AS DOUBLE) AS member_code FROM ledger_loaded WHERE {c} IS NOT NULL"
     for c in _TEXT_DIMS]
    + ["SELECT 'ix_code', CAST(NULL AS VARCHAR), ix_code FROM ledger_loaded WHERE ix_code IS NOT NULL"]
)

ADD_MISSING_DIMENSION_MEMBERS_SQL = "WITH " + LOADED + " " + " UNION ".join(
    [f"SELECT '{c}' AS dimension, {c} AS member_text, CAST(NULL AS DOUBLE) AS member_code FROM ledger_loaded "
     f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM {t} WHERE {c} IS NOT NULL)"
     for c, t in schemas.DIMENSIONS if c != "ix_code"]
    + ["SELECT 'ix_code', CAST(NULL AS VARCHAR), ix_code FROM ledger_loaded WHERE ix_code IS NOT NULL "
       "AND ix_code NOT IN (SELECT ix_code FROM ix_codes WHERE ix_code IS NOT NULL)"]
)

ORPHAN_REFERENCES_SQL = "WITH " + LOADED + " " + " UNION ALL ".join(
    ["SELECT id AS ledger_id, 'journal_id' AS column_name, journal_id AS value FROM ledger_loaded "
     "WHERE journal_id IS NOT NULL AND journal_id NOT IN (SELECT journal_id FROM journals_loaded)",
     "SELECT id, 'account_code', account_code FROM ledger_loaded WHERE account_code IS NOT NULL "
     "AND account_code NOT IN (SELECT account_code FROM accounts WHERE account_code IS NOT NULL)"]
    + [f"SELECT id, '{c}', {c} FROM ledger_loaded WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM {t} WHERE {c} IS NOT NULL)"
       for c, t in schemas.DIMENSIONS if c != "ix_code"]
    + ["SELECT id, 'ix_code', CASE WHEN ix_code = floor(ix_code) THEN CAST(CAST(ix_code AS BIGINT) AS VARCHAR) "
       "ELSE CAST(ix_code AS VARCHAR) END FROM ledger_loaded WHERE ix_code IS NOT NULL "
       "AND ix_code NOT IN (SELECT ix_code FROM ix_codes WHERE ix_code IS NOT NULL)"]
)

DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS key_value, COUNT(*) AS occurrences "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1"
    for t, c in [("ledger", "id"), ("journal_entries", "journal_id"), ("salesforce_customers", "id"),
                 ("salesforce_customers", "account_number"), ("business_central_global_customers", "id"),
                 ("accounts", "account_code")]
)

UNEXPECTED_STATUS_VALUES_SQL = """
SELECT 'journal_entries' AS table_name, 'status' AS column_name, status AS value, COUNT(*) AS occurrences
FROM journal_entries WHERE status NOT IN ('posted', 'unposted', 'error') GROUP BY status
UNION ALL
SELECT 'accounts', 'account_type', account_type, COUNT(*) FROM accounts
WHERE account_type NOT IN ('Revenue', 'Expense', 'Asset', 'Liability') GROUP BY account_type"""

FX_DUPLICATE_RATES_SQL = """
SELECT month AS fx_month, currency, COUNT(*) AS rate_count FROM fx_rates GROUP BY ALL HAVING COUNT(*) > 1"""

POSTED_LINES_FANOUT_SQL = "WITH " + LINES + """,
e AS (SELECT COUNT(*) AS n FROM ledger_loaded l JOIN journals_loaded j ON l.journal_id = j.journal_id AND j.status = 'posted'),
a AS (SELECT COUNT(*) AS n FROM posted_lines_eur)
SELECT e.n AS expected_row_count, a.n AS actual_row_count FROM e, a WHERE e.n <> a.n"""

PNL_RECONCILIATION_SQL = "WITH " + FACT + """,
e AS (SELECT CAST(round(SUM(amount_eur), 2) AS DECIMAL(38,2)) AS t FROM posted_lines_eur WHERE is_pl_account),
a AS (SELECT CAST(round(SUM(revenue_eur) + SUM(expense_eur), 2) AS DECIMAL(38,2)) AS t FROM pnl_monthly)
SELECT e.t AS expected_total_eur, a.t AS actual_total_eur FROM e, a WHERE e.t <> a.t"""

DUPLICATE_ERP_ACCOUNTS_SQL = """
SELECT account_number AS customer_account_id, COUNT(*) AS record_count FROM business_central_global_customers
WHERE account_number IS NOT NULL GROUP BY account_number HAVING COUNT(*) > 1"""

JOURNAL_STATUS_CONFLICTS_SQL = """
WITH o AS (SELECT *, row_number() OVER () AS pos_ FROM journal_entries)
SELECT journal_id, COUNT(*) AS header_count, COUNT(DISTINCT coalesce(status, chr(0) || 'null')) AS status_count,
       arg_min_null(status, pos_) AS first_status
FROM o WHERE journal_id IS NOT NULL GROUP BY journal_id
HAVING COUNT(DISTINCT coalesce(status, chr(0) || 'null')) >= 2"""

PNL_BY_CUSTOMER_COUNTRY_SQL = "WITH " + FACT + f"""
SELECT billing_country, revenue_eur, expense_eur, net_eur, {_pct('net_eur', 'revenue_eur')} AS margin_pct, fact_rows FROM (
    SELECT c.billing_country, CAST(SUM(p.revenue_eur) AS {M}) AS revenue_eur, CAST(SUM(p.expense_eur) AS {M}) AS expense_eur,
           CAST(SUM(p.net_eur) AS {M}) AS net_eur, COUNT(*) AS fact_rows
    FROM pnl_monthly p LEFT JOIN salesforce_customers c ON c.id = p.salesforce_customer_id GROUP BY ALL)"""

FX_RATE_CHANGES_SQL = f"""
WITH s AS (SELECT month, currency, COUNT(*) AS rate_count,
                  CASE WHEN COUNT(rate_to_eur) = 1 THEN MAX(rate_to_eur) END AS rate,
                  try_strptime(month || '-01', '%Y-%m-%d') AS d
           FROM fx_rates GROUP BY month, currency)
SELECT s.month AS fx_month, s.currency, s.rate_count, s.rate,
       {_pct('CAST(s.rate AS DECIMAL(18,4)) - CAST(p.rate AS DECIMAL(18,4))', 'CAST(p.rate AS DECIMAL(18,4))', places=2)} AS change_pct
FROM s LEFT JOIN s p ON p.currency = s.currency AND p.d = s.d - INTERVAL 1 MONTH"""

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(\"{c}\") AS null_count FROM {t}"
    for t, sch in list(schemas.SOURCES.items()) + [("landing_batches", schemas.LANDING_BATCHES)]
    for c in sch.fieldNames()
)

_VIOLATION_KEYS = {
    "ledger": "id", "journal_entries": "journal_id", "salesforce_customers": "id",
    "business_central_global_customers": "id", "fx_rates": None,
}
SOURCE_CONTRACT_VIOLATIONS_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, CAST(NULL AS VARCHAR) AS key_value, '{k}' AS column_name, 'null_key' AS rule FROM {t} WHERE {k} IS NULL"
     for t, k in _VIOLATION_KEYS.items() if k]
    + [f"SELECT '{t}', {('CAST(' + k + ' AS VARCHAR)') if k else 'CAST(NULL AS VARCHAR)'}, '{c}', 'too_long' FROM {t} WHERE length({c}) > {n}"
       for t, k in _VIOLATION_KEYS.items() for c, n in schemas.TEXT_LIMITS[t].items()]
    + ["SELECT 'business_central_global_customers', id, 'id', 'bad_uuid' FROM business_central_global_customers "
       "WHERE NOT regexp_full_match(id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')"]
)

LANDING_BATCH_PROFILE_SQL = """
SELECT batch_id, file_name, v AS is_valid,
       CASE WHEN v THEN CAST(coalesce(json_array_length(payload, '$.ledger.lines'), 0) AS INTEGER) END AS line_count,
       CASE WHEN v THEN CAST(coalesce(json_array_length(payload, '$.journal_entries.entries'), 0) AS INTEGER) END AS journal_count,
       CASE WHEN v THEN CAST(coalesce(json_array_length(payload, '$.fx_rates.rates'), 0) AS INTEGER) END AS rate_count,
       CASE WHEN v THEN CAST(coalesce(json_array_length(payload, '$.salesforce.customers'), 0) AS INTEGER) END AS customer_count,
       COUNT(*) OVER (PARTITION BY file_name) AS same_file_count
FROM (SELECT *, json_valid(payload) AS v FROM landing_batches)"""

LANDING_JSON_KEYS_SQL = """
SELECT batch_id, unnest(json_keys(payload)) AS json_key FROM landing_batches
WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'"""

LANDING_JSON_PATH_SQL = """
SELECT batch_id, CASE WHEN json_valid(payload) THEN
    CASE json_type(payload, '$.ledger.lines[0].amount')
        WHEN 'VARCHAR' THEN json_extract_string(payload, '$.ledger.lines[0].amount')
        WHEN 'NULL' THEN NULL
        ELSE CAST(json_extract(payload, '$.ledger.lines[0].amount') AS VARCHAR) END END AS value
FROM landing_batches"""

_LEDGER_FIELDS = schemas.LEDGER.fieldNames()
_DUCK_TYPES = {"LongType()": "BIGINT", "DoubleType()": "DOUBLE", "BooleanType()": "BOOLEAN"}


def _typed(f) -> str:
    t = f"t_{f.name}"
    name = repr(f.dataType)
    if name == "StringType()":
        return t
    if name == "DateType()":
        return f"CAST(try_strptime({t}, '%Y-%m-%d') AS DATE)"
    return f"TRY_CAST({t} AS {_DUCK_TYPES[name]})"


LANDING_LINES = """
landing_recs AS (
    SELECT b.batch_id, b.received_at, CAST(r.key AS INTEGER) AS record_index, r.value AS rec
    FROM landing_batches b, json_each(b.payload, '$.ledger.lines') r
    WHERE json_valid(b.payload)
),
landing_text AS (
    SELECT batch_id, received_at, record_index, """ + ", ".join(
    f"json_extract_string(rec, '$.{c}') AS t_{c}" for c in _LEDGER_FIELDS) + """
    FROM landing_recs
),
landing_typed AS (
    SELECT *, """ + ", ".join(f"{_typed(f)} AS {f.name}" for f in schemas.LEDGER.fields) + """
    FROM landing_text
),
landing_classified AS (
    SELECT *, CASE
        WHEN t_id IS NULL THEN 'null_key'
        WHEN coalesce(length(t_id) > 64, FALSE) OR coalesce(length(t_currency) > 3, FALSE) THEN 'too_long'
        WHEN """ + " OR ".join(f"(t_{c} IS NOT NULL AND {c} IS NULL)" for c in _LEDGER_FIELDS) + """ THEN 'bad_value'
        END AS reason
    FROM landing_typed
    WHERE NOT (""" + " AND ".join(f"t_{c} IS NULL" for c in _LEDGER_FIELDS) + """)
)"""

QUARANTINED_LANDING_RECORDS_SQL = "WITH " + LANDING_LINES + """
SELECT batch_id, CAST(NULL AS INTEGER) AS record_index, CAST(NULL AS VARCHAR) AS record_id, 'invalid_json' AS reason
FROM landing_batches WHERE NOT json_valid(payload)
UNION ALL
SELECT batch_id, record_index, t_id, reason FROM landing_classified WHERE reason IS NOT NULL"""

LATE_LINE_REPORT_SQL = "WITH " + LANDING_LINES + """
SELECT batch_id, CAST(date_trunc('month', received_at) AS DATE) AS received_month,
       CAST(date_trunc('month', date) AS DATE) AS ledger_month, COUNT(*) AS late_line_count
FROM landing_typed
WHERE date IS NOT NULL AND date_trunc('month', date) < date_trunc('month', received_at)
GROUP BY ALL"""

LOAD_LANDING_BATCHES_SQL = "WITH " + LANDING_LINES + """,
stored AS (SELECT *, 0 AS tier_, CAST(NULL AS TIMESTAMP) AS rec_, CAST(NULL AS BIGINT) AS bat_,
                  row_number() OVER () AS pos_ FROM ledger),
accepted AS (SELECT """ + ", ".join(_LEDGER_FIELDS) + """, 1 AS tier_, received_at AS rec_, batch_id AS bat_,
                    record_index AS pos_ FROM landing_classified WHERE reason IS NULL),
both_ AS (SELECT """ + ", ".join(_LEDGER_FIELDS) + """, tier_, rec_, bat_, pos_ FROM stored
          UNION ALL SELECT * FROM accepted)
SELECT """ + ", ".join(_LEDGER_FIELDS) + """ FROM both_ WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY tier_, rec_, bat_, pos_) = 1"""


def _duck_typed(f) -> str:
    t = f"t_{f.name}"
    name = repr(f.dataType)
    if name == "StringType()":
        return t
    if name == "DateType()":
        return f"CAST(try_strptime({t}, '%Y-%m-%d') AS DATE)"
    if name == "TimestampNTZType()":
        return f"TRY_CAST({t} AS TIMESTAMP)"
    return f"TRY_CAST({t} AS {dict(_DUCK_TYPES, **{'IntegerType()': 'INTEGER'})[name]})"


def _loaded_after(table: str, top: str, arr: str, limits: dict[str, int]) -> str:
    """CTEs ``<table>_after``: the table once every landing batch is applied."""
    fields = schemas.SOURCES[table].fields
    names = [f.name for f in fields]
    key = schemas.KEYS[table]
    cols = ", ".join(names)
    long_ = " OR ".join(f"coalesce(length(t_{c}) > {n}, FALSE)" for c, n in limits.items()) or "FALSE"
    bad = " OR ".join(f"(t_{c} IS NOT NULL AND {c} IS NULL)" for c in names)
    reason = (f"CASE WHEN t_{key} IS NULL THEN 'null_key' WHEN {long_} THEN 'too_long' WHEN {bad} THEN 'bad_value' END"
              if key else f"CASE WHEN {long_} THEN 'too_long' WHEN {bad} THEN 'bad_value' END")
    out = f"""
{table}_text AS (
    SELECT b.batch_id, b.received_at, CAST(r.key AS INTEGER) AS record_index, """ + ", ".join(
        f"json_extract_string(r.value, '$.{c}') AS t_{c}" for c in names) + f"""
    FROM landing_batches b, json_each(b.payload, '$.{top}.{arr}') r WHERE json_valid(b.payload)
),
{table}_acc AS (
    SELECT * FROM (SELECT *, {reason} AS reason FROM (
        SELECT *, """ + ", ".join(f"{_duck_typed(f)} AS {f.name}" for f in fields) + f""" FROM {table}_text)
        WHERE NOT (""" + " AND ".join(f"t_{c} IS NULL" for c in names) + f"""))
    WHERE reason IS NULL
),
{table}_both AS (
    SELECT {cols}, 0 AS tier_, CAST(NULL AS TIMESTAMP) AS rec_, CAST(NULL AS BIGINT) AS bat_,
           row_number() OVER () AS pos_ FROM {table}
    UNION ALL
    SELECT {cols}, 1, received_at, batch_id, record_index FROM {table}_acc
),
{table}_after AS ("""
    if key:
        out += f"""
    SELECT {cols} FROM {table}_both WHERE {key} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY tier_, rec_, bat_, pos_) = 1
)"""
    else:
        out += f"""
    SELECT {cols} FROM {table}_both
)"""
    return out


AFTER_LOAD = ",".join([
    _loaded_after("ledger", "ledger", "lines", {"id": 64, "currency": 3}),
    _loaded_after("journal_entries", "journal_entries", "entries", {"journal_id": 64}),
    _loaded_after("fx_rates", "fx_rates", "rates", {}),
    _loaded_after("salesforce_customers", "salesforce", "customers", {"id": 64}),
]) + "," + _lines_cte("ledger_after", "journal_entries_after", "fx_rates_after", "salesforce_customers_after",
                      "lines_after") + "," + _fact_cte("lines_after", "fact_after")

_FACT_COLS = ("entity_id, territory_id, business_unit_id, consolidation_group_id, ix_code_id, "
              "salesforce_customer_id, pnl_month, revenue_eur, expense_eur, net_eur, ledger_line_count")

PNL_AFTER_LOAD_SQL = "WITH " + AFTER_LOAD + f" SELECT {_FACT_COLS} FROM fact_after"

_GRAIN = ["entity_id", "territory_id", "business_unit_id", "consolidation_group_id", "ix_code_id",
          "salesforce_customer_id", "pnl_month"]

PNL_SNAPSHOT_DIFF_SQL = "WITH " + FACT + "," + AFTER_LOAD + """
SELECT """ + ", ".join(f"coalesce(a.{k}, b.{k}) AS {k}" if k != "pnl_month" else f"coalesce(a.{k}, b.{k}) AS {k}" for k in _GRAIN) + f""",
       CASE WHEN b.ledger_line_count IS NULL THEN 'added' WHEN a.ledger_line_count IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       CAST(coalesce(a.net_eur, 0) * (CASE WHEN a.ledger_line_count IS NOT NULL AND a.net_eur IS NULL THEN NULL ELSE 1 END)
          - coalesce(b.net_eur, 0) * (CASE WHEN b.ledger_line_count IS NOT NULL AND b.net_eur IS NULL THEN NULL ELSE 1 END) AS {M}) AS net_change_eur
FROM fact_after a FULL OUTER JOIN pnl_monthly b ON """ + " AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in _GRAIN) + """
WHERE a.ledger_line_count IS NULL OR b.ledger_line_count IS NULL
   OR a.revenue_eur IS DISTINCT FROM b.revenue_eur OR a.expense_eur IS DISTINCT FROM b.expense_eur
   OR a.ledger_line_count IS DISTINCT FROM b.ledger_line_count"""


CUSTOMER_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE recs AS (
    SELECT 'crm' AS node_type, id AS node_id, account_number FROM salesforce_customers WHERE id IS NOT NULL
    UNION ALL
    SELECT 'erp', lower(id), account_number FROM business_central_global_customers WHERE id IS NOT NULL
),
nodes AS (
    SELECT DISTINCT node_type, node_id, node_type || ':' || node_id AS node FROM (
        SELECT node_type, node_id FROM recs
        UNION ALL
        SELECT 'account', CAST(account_number AS VARCHAR) FROM recs WHERE account_number IS NOT NULL)
),
edges AS (
    SELECT DISTINCT node_type || ':' || node_id AS src, 'account:' || CAST(account_number AS VARCHAR) AS dst
    FROM recs WHERE account_number IS NOT NULL
),
links AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
walk(node, comp) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT l.dst, w.comp FROM walk w JOIN links l ON l.src = w.node
),
comp AS (SELECT node, MIN(comp) AS cluster_id FROM walk GROUP BY node)
SELECT n.node_type, n.node_id, c.cluster_id, COUNT(*) OVER (PARTITION BY c.cluster_id) AS cluster_size
FROM nodes n JOIN comp c ON c.node = n.node"""


REFERENCE_SQL: dict[str, str] = {
    "posted_lines_eur": POSTED_LINES_EUR_SQL,
    "pnl_monthly": PNL_MONTHLY_SQL,
    "pnl_monthly_by_entity_territory": PNL_MONTHLY_BY_ENTITY_TERRITORY_SQL,
    "pnl_headline": PNL_HEADLINE_SQL,
    "pnl_monthly_trend": PNL_MONTHLY_TREND_SQL,
    "pnl_by_entity": PNL_BY_ENTITY_SQL,
    "pnl_by_territory": PNL_BY_TERRITORY_SQL,
    "pnl_by_business_unit": PNL_BY_BUSINESS_UNIT_SQL,
    "pnl_by_consolidation_group": PNL_BY_CONSOLIDATION_GROUP_SQL,
    "pnl_by_ix_code": PNL_BY_IX_CODE_SQL,
    "pnl_entity_territory_pivot": PNL_ENTITY_TERRITORY_PIVOT_SQL,
    "fact_grain_profile": FACT_GRAIN_PROFILE_SQL,
    "crm_coverage": CRM_COVERAGE_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "customer_concentration": CUSTOMER_CONCENTRATION_SQL,
    "pnl_month_over_month": PNL_MONTH_OVER_MONTH_SQL,
    "pnl_drilldown_gl_account": PNL_DRILLDOWN_GL_ACCOUNT_SQL,
    "pnl_drilldown_customer_account": PNL_DRILLDOWN_CUSTOMER_ACCOUNT_SQL,
    "posted_lines_divide_quote": POSTED_LINES_DIVIDE_QUOTE_SQL,
    "lines_by_journal_status": LINES_BY_JOURNAL_STATUS_SQL,
    "territory_enrichment": TERRITORY_ENRICHMENT_SQL,
    "erp_only_customers": ERP_ONLY_CUSTOMERS_SQL,
    "journal_totals": JOURNAL_TOTALS_SQL,
    "fact_grain_duplicates": FACT_GRAIN_DUPLICATES_SQL,
    "unconverted_lines": UNCONVERTED_LINES_SQL,
    "duplicate_ledger_content": DUPLICATE_LEDGER_CONTENT_SQL,
    "journal_posting_lag": JOURNAL_POSTING_LAG_SQL,
    "unposted_backlog_by_month": UNPOSTED_BACKLOG_BY_MONTH_SQL,
    "currency_exposure_monthly": CURRENCY_EXPOSURE_MONTHLY_SQL,
    "fx_impact_constant_currency": FX_IMPACT_CONSTANT_CURRENCY_SQL,
    "pnl_ytd_cumulative": PNL_YTD_CUMULATIVE_SQL,
    "pnl_rolling_three_month": PNL_ROLLING_THREE_MONTH_SQL,
    "pnl_rollup_subtotals": PNL_ROLLUP_SUBTOTALS_SQL,
    "manual_adjustment_share": MANUAL_ADJUSTMENT_SHARE_SQL,
    "revenue_per_capacity": REVENUE_PER_CAPACITY_SQL,
    "crm_erp_country_mismatch": CRM_ERP_COUNTRY_MISMATCH_SQL,
    "customer_activity_changes": CUSTOMER_ACTIVITY_CHANGES_SQL,
    "deleted_customer_revenue": DELETED_CUSTOMER_REVENUE_SQL,
    "ix_category_by_group": IX_CATEGORY_BY_GROUP_SQL,
    "customer_monthly_top3": CUSTOMER_MONTHLY_TOP3_SQL,
    "inactive_ix_code_usage": INACTIVE_IX_CODE_USAGE_SQL,
    "balance_sheet_activity": BALANCE_SHEET_ACTIVITY_SQL,
    "fx_coverage_gaps": FX_COVERAGE_GAPS_SQL,
    "derive_dimension_members": DERIVE_DIMENSION_MEMBERS_SQL,
    "add_missing_dimension_members": ADD_MISSING_DIMENSION_MEMBERS_SQL,
    "orphan_references": ORPHAN_REFERENCES_SQL,
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "unexpected_status_values": UNEXPECTED_STATUS_VALUES_SQL,
    "fx_duplicate_rates": FX_DUPLICATE_RATES_SQL,
    "posted_lines_fanout": POSTED_LINES_FANOUT_SQL,
    "pnl_reconciliation": PNL_RECONCILIATION_SQL,
    "duplicate_erp_accounts": DUPLICATE_ERP_ACCOUNTS_SQL,
    "journal_status_conflicts": JOURNAL_STATUS_CONFLICTS_SQL,
    "pnl_by_customer_country": PNL_BY_CUSTOMER_COUNTRY_SQL,
    "fx_rate_changes": FX_RATE_CHANGES_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "source_contract_violations": SOURCE_CONTRACT_VIOLATIONS_SQL,
    "landing_batch_profile": LANDING_BATCH_PROFILE_SQL,
    "landing_json_keys": LANDING_JSON_KEYS_SQL,
    "landing_json_path": LANDING_JSON_PATH_SQL,
    "quarantined_landing_records": QUARANTINED_LANDING_RECORDS_SQL,
    "late_line_report": LATE_LINE_REPORT_SQL,
    "load_landing_batches": LOAD_LANDING_BATCHES_SQL,
    "stream_landing_batches": LOAD_LANDING_BATCHES_SQL,
    "refresh_pnl_monthly_incremental": PNL_AFTER_LOAD_SQL,
    "stream_pnl_monthly": PNL_AFTER_LOAD_SQL,
    "pnl_snapshot_diff": PNL_SNAPSHOT_DIFF_SQL,
    "customer_identity_clusters": CUSTOMER_IDENTITY_CLUSTERS_SQL,
}
