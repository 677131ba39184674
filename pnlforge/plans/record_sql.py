"""Reference SQL (DuckDB dialect) for queries on customer records, ledger rows and corrections.

Written like ``reference_sql``, whose common parts it uses.
"""

from __future__ import annotations

from pnlforge import schemas
from pnlforge.plans.corrections import CORRECTED_KEYS
from pnlforge.plans.reference_sql import _FACT_COLS, LANDING_LINES, LINES, M, _fact_cte, _lines_cte, _loaded_after

_NO_CRM = _lines_cte(crm="(SELECT NULL::VARCHAR AS id, NULL::BIGINT AS account_number WHERE FALSE)", name="plain_lines")

CUSTOMER_MASTER_SQL = "WITH " + LINES + "," + _NO_CRM + f""",
crm AS (SELECT * FROM salesforce_customers WHERE account_number IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY account_number ORDER BY coalesce(is_deleted, FALSE), id) = 1),
erp AS (SELECT * FROM business_central_global_customers WHERE account_number IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY account_number ORDER BY lower(id), id) = 1),
accounts_ AS (SELECT account_number FROM crm UNION SELECT account_number FROM erp
              UNION SELECT account_number FROM ledger_loaded WHERE account_number IS NOT NULL),
sums AS (SELECT customer_account_id, coalesce(SUM(amount_eur) FILTER (account_type = 'Revenue'), 0) AS revenue,
                coalesce(SUM(amount_eur) FILTER (account_type = 'Expense'), 0) AS expense
         FROM plain_lines WHERE is_pl_account GROUP BY ALL)
SELECT a.account_number AS customer_account_id, c.id AS salesforce_customer_id, lower(e.id) AS business_central_customer_id,
       c.name AS customer_name, coalesce(c.billing_country, e.country_code) AS country, e.currency AS customer_currency,
       CAST(coalesce(revenue, 0) AS {M}) AS revenue_eur, CAST(coalesce(expense, 0) AS {M}) AS expense_eur,
       CAST(coalesce(revenue, 0) - coalesce(expense, 0) AS {M}) AS net_eur
FROM accounts_ a LEFT JOIN crm c USING (account_number) LEFT JOIN erp e USING (account_number)
LEFT JOIN sums s ON s.customer_account_id = a.account_number"""

LEDGER_ROW_OUTCOMES_SQL = "WITH " + LINES + f""",
converted AS (SELECT ledger_id, COUNT(amount_eur) AS amounts, bool_or(coalesce(is_pl_account AND account_type IN ('Revenue', 'Expense'), FALSE)) AS pnl,
                     SUM(CASE WHEN is_pl_account AND account_type = 'Revenue' THEN amount_eur WHEN is_pl_account AND account_type = 'Expense' THEN -amount_eur END) AS net
              FROM posted_lines_eur GROUP BY ALL),
judged AS (
    SELECT l.date, l.entity_code, net, CASE
        WHEN l.id IS NULL THEN 'no_id' WHEN row_number() OVER (PARTITION BY l.id ORDER BY l.pos_) > 1 THEN 'repeated'
        WHEN j.journal_id IS NULL THEN 'no_journal' WHEN j.status IS DISTINCT FROM 'posted' THEN 'not_posted'
        WHEN NOT coalesce(pnl, FALSE) THEN 'not_pnl' WHEN amounts = 0 THEN 'unconverted' WHEN amounts > 1 THEN 'multiplied' ELSE 'reported' END AS outcome
    FROM ledger_ordered l LEFT JOIN journals_loaded j USING (journal_id) LEFT JOIN converted c ON c.ledger_id = l.id)
SELECT CAST(date_trunc('month', date) AS DATE) AS ledger_month, entity_code AS entity_id, outcome, COUNT(*) AS row_count,
       CAST(SUM(CASE WHEN outcome IN ('multiplied', 'reported') THEN coalesce(net, 0) ELSE 0 END) AS {M}) AS net_eur
FROM judged GROUP BY ALL"""

_PLACES = {"ledger": ("ledger", "lines"), "journal_entries": ("journal_entries", "entries"), "fx_rates": ("fx_rates", "rates"),
           "salesforce_customers": ("salesforce", "customers")}
_LAST = ",".join(
    _loaded_after(table, top, records, {"id": 64, "currency": 3} if table == "ledger" else {}) + f""",
{table}_last AS (SELECT {', '.join(schemas.SOURCES[table].names)} FROM {table}_both WHERE {' AND '.join(f'{k} IS NOT NULL' for k in CORRECTED_KEYS[table])}
    QUALIFY row_number() OVER (PARTITION BY {', '.join(CORRECTED_KEYS[table])} ORDER BY tier_ DESC, rec_ DESC, bat_ DESC, pos_ DESC) = 1)"""
    for table, (top, records) in _PLACES.items())

APPLY_LANDING_CORRECTIONS_SQL = "WITH " + _LAST + "," + _lines_cte(*[f"{t}_last" for t in _PLACES], "lines_last") + "," + _fact_cte(
    "lines_last", "fact_last") + f" SELECT {_FACT_COLS} FROM fact_last"

CUSTOMER_RECORD_HISTORY_SQL = "WITH " + LINES + "," + _NO_CRM + "," + _loaded_after("salesforce_customers", "salesforce", "customers", {}) + f""",
stored_once AS (SELECT * FROM salesforce_customers_both WHERE id IS NOT NULL
                QUALIFY tier_ = 1 OR row_number() OVER (PARTITION BY id, tier_ ORDER BY pos_) = 1),
moments AS (SELECT * FROM stored_once QUALIFY row_number() OVER (PARTITION BY id, tier_, rec_ ORDER BY bat_ DESC, pos_ DESC) = 1),
compared AS (SELECT *, row(id, is_deleted, account_number, name, billing_country, capacity_s, capacity_m, capacity_l) AS content,
                    lag(content) OVER w AS former, row_number() OVER w AS nth FROM moments WINDOW w AS (PARTITION BY id ORDER BY tier_, rec_)),
versions AS (SELECT *, CAST(row_number() OVER w AS INTEGER) AS version, lead(rec_) OVER w AS valid_to FROM compared
             WHERE nth = 1 OR content IS DISTINCT FROM former WINDOW w AS (PARTITION BY id ORDER BY tier_, rec_))
SELECT v.id AS salesforce_customer_id, version, CASE WHEN version > 1 THEN rec_ END AS valid_from, valid_to, name AS customer_name, billing_country,
       is_deleted, CAST(coalesce(SUM(amount_eur), 0) AS {M}) AS revenue_eur
FROM versions v LEFT JOIN plain_lines l ON l.customer_account_id = v.account_number AND l.is_pl_account AND l.account_type = 'Revenue'
     AND (version = 1 OR rec_ <= l.ledger_date) AND l.ledger_date IS NOT NULL AND (valid_to IS NULL OR l.ledger_date < valid_to)
GROUP BY ALL"""

MONTHLY_LANDING_LOADS_SQL = "WITH " + LANDING_LINES + """,
months AS (SELECT CAST(date_trunc('month', received_at) AS DATE) AS load_month, COUNT(*) AS batch_count,
                  COUNT(*) FILTER (NOT json_valid(payload)) AS invalid_batch_count FROM landing_batches GROUP BY ALL),
lines_ AS (SELECT CAST(date_trunc('month', received_at) AS DATE) AS load_month, reason, reason IS NULL AND id NOT IN (SELECT id FROM ledger WHERE id IS NOT NULL)
                  AND row_number() OVER (PARTITION BY id, reason IS NULL ORDER BY received_at, batch_id, record_index) = 1 AS is_new FROM landing_classified),
counted AS (SELECT load_month, COUNT(reason) AS refused, COUNT(*) FILTER (is_new) AS added, COUNT(*) FILTER (reason IS NULL AND NOT is_new) AS known
            FROM lines_ GROUP BY ALL)
SELECT load_month, batch_count, invalid_batch_count, coalesce(refused, 0) AS refused_line_count, coalesce(added, 0) AS added_line_count,
       coalesce(known, 0) AS known_line_count,
       CAST((SELECT COUNT(DISTINCT id) FROM ledger) + SUM(coalesce(added, 0)) OVER (ORDER BY load_month) AS BIGINT) AS ledger_row_count
FROM months LEFT JOIN counted USING (load_month)"""

RECORD_SQL = {
    "customer_master": CUSTOMER_MASTER_SQL,
    "ledger_row_outcomes": LEDGER_ROW_OUTCOMES_SQL,
    "apply_landing_corrections": APPLY_LANDING_CORRECTIONS_SQL,
    "customer_record_history": CUSTOMER_RECORD_HISTORY_SQL,
    "monthly_landing_loads": MONTHLY_LANDING_LOADS_SQL,
}
