"""One entry point per query: ``job(spark, source_dir) -> DataFrame``.

``source_dir`` holds one Parquet data set per source table
(``<source_dir>/<table>.parquet``). Jobs are lazy where they can be: the
returned DataFrame is the plan, run when it is collected or written. Jobs
that must store something (the fact table, landing loads, exports,
streams) return a DataFrame over what they wrote. They write to ``target``, a
folder that later runs continue from; without it, to a new one below the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlforge import schemas
from pnlforge.plans import (
    analytics, checked_build, closing, controls, corrections, customers, dimensions, extracts, fx, journals, models, monthly_loads,
    outcomes, refresh, reports,
)
from pnlforge.session import new_run_dir, table_path
from pnlforge.sources import landing, landing_store, sinks
from pnlforge.sources.jsonpath import json_keys, json_value
from pnlforge.sources.tables import Sources
from pnlforge.streaming import landing_stream


def _lines(spark: SparkSession, source_dir: str, quote: str = "multiply") -> DataFrame:
    return models.posted_lines_eur(Sources(spark, source_dir), quote)


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.pnl_monthly(_lines(spark, source_dir))


# --- models ---------------------------------------------------------------

def posted_lines_eur(spark: SparkSession, source_dir: str) -> DataFrame:
    """The line model, published as the temp view ``posted_lines_eur``."""
    return sinks.publish_view(_lines(spark, source_dir), "posted_lines_eur")


def posted_lines_divide_quote(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posted lines converted by dividing by the units-per-EUR rate (6 places, half-up)."""
    return _lines(spark, source_dir, "divide").select(
        "ledger_id", "salesforce_customer_id", "transaction_currency", "ledger_date",
        "amount_original_currency", "rate_to_eur", "amount_eur",
    )


def pnl_monthly(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Build the fact, store it partitioned by month and return it.

    A full rebuild becomes the table's newest version once it is complete; facts
    returned earlier stay readable. The table lies in ``target`` or at the session's
    warehouse location.
    """
    path = target or table_path(spark, "pnl_monthly")
    return refresh.read_fact(spark, sinks.publish_version(_fact(spark, source_dir), path, "pnl_month"))


# --- reports over the fact ------------------------------------------------

def margin_gap_by_entity(spark, source_dir):
    """Each entity's margin minus the overall margin, in points."""
    return reports.margin_gap(_fact(spark, source_dir), "entity_id")


def pnl_drilldown_customer_account(spark, source_dir):
    """P&L by the ledger's customer account number and month (CRM match or not)."""
    return reports.pnl_drilldown(_lines(spark, source_dir), ["customer_account_id"])


def forecast_backtest(spark, source_dir):
    """Forecast each entity-territory series' last month from the months before it."""
    return analytics.forecast_backtest(_fact(spark, source_dir))


def pnl_monthly_by_entity_territory(spark, source_dir):
    """Monthly revenue, expense and net in EUR by entity and territory."""
    return reports.pnl_monthly_by_entity_territory(_fact(spark, source_dir))


def pnl_headline(spark, source_dir):
    """One-row summary of the fact: rows, month range, revenue, expense, net, margin."""
    return reports.pnl_headline(_fact(spark, source_dir))


def pnl_monthly_trend(spark, source_dir):
    """Revenue, expense, net, margin and ledger lines per month."""
    return reports.pnl_monthly_trend(_fact(spark, source_dir))


def pnl_by_entity(spark, source_dir):
    """P&L, margin and net rank per legal entity."""
    return reports.pnl_by_entity(_fact(spark, source_dir))


def pnl_by_territory(spark, source_dir):
    """P&L, margin and net rank per sales territory."""
    return reports.pnl_by_territory(_fact(spark, source_dir))


def pnl_by_business_unit(spark, source_dir):
    """P&L, margin, net rank and expense-to-revenue ratio per business unit."""
    return reports.pnl_by_business_unit(_fact(spark, source_dir))


def pnl_by_consolidation_group(spark, source_dir):
    """P&L, margin and net rank per consolidation group (no eliminations)."""
    return reports.pnl_by_consolidation_group(_fact(spark, source_dir))


def pnl_by_ix_code(spark, source_dir):
    """P&L, margin, net rank and fact rows per intercompany code."""
    return reports.pnl_by_ix_code(_fact(spark, source_dir))


def pnl_entity_territory_pivot(spark, source_dir):
    """Net EUR with one row per entity and one column per territory."""
    return reports.pnl_pivot(_fact(spark, source_dir))


def fact_grain_profile(spark, source_dir):
    """Fact rows by the number of ledger lines they hold, with their share."""
    return reports.grain_profile(_fact(spark, source_dir))


def crm_coverage(spark, source_dir):
    """Fact rows and revenue matched to a CRM customer versus unmatched."""
    return reports.crm_coverage(_fact(spark, source_dir))


def top_customers(spark, source_dir):
    """The ten CRM customers with the highest net, with name and country."""
    return reports.top_customers(_fact(spark, source_dir), Sources(spark, source_dir).salesforce_customers)


def customer_concentration(spark, source_dir):
    """Largest customer's share of matched revenue; mean revenue per matched row."""
    return reports.customer_concentration(_fact(spark, source_dir))


def pnl_month_over_month(spark, source_dir):
    """Change in net and margin from the month before; peak and trough months."""
    return reports.pnl_month_over_month(_fact(spark, source_dir))


def margin_gap_by_territory(spark, source_dir):
    """Each territory's margin minus the overall margin, in points."""
    return reports.margin_gap(_fact(spark, source_dir), "territory_id")


def pnl_drilldown_gl_account(spark, source_dir):
    """P&L by GL account, manual and adjustment flags and month, from the line model."""
    return reports.pnl_drilldown(
        _lines(spark, source_dir), ["gl_account_id", "is_manual", "is_adjustment_entry"]
    )


def pnl_ytd_cumulative(spark, source_dir):
    """Monthly and year-to-date net per entity."""
    return reports.pnl_ytd_cumulative(_fact(spark, source_dir))


def pnl_rolling_three_month(spark, source_dir):
    """Rolling three-month revenue and net per territory."""
    return reports.pnl_rolling_three_month(_fact(spark, source_dir))


def pnl_rollup_subtotals(spark, source_dir):
    """P&L with entity / territory / business-unit subtotals and a grand total."""
    return reports.pnl_rollup_subtotals(_fact(spark, source_dir))


def manual_adjustment_share(spark, source_dir):
    """Share of manual and adjustment lines in the P&L per entity and month."""
    return reports.manual_adjustment_share(_lines(spark, source_dir))


def currency_exposure_monthly(spark, source_dir):
    """P&L revenue and expense per transaction currency and month, original and EUR."""
    return reports.currency_exposure_monthly(_lines(spark, source_dir))


def balance_sheet_activity(spark, source_dir):
    """Posted balance-sheet movements per GL account and month."""
    return reports.balance_sheet_activity(_lines(spark, source_dir))


def ix_category_by_group(spark, source_dir):
    """P&L by consolidation group and intercompany-code category."""
    return reports.ix_category_by_group(_fact(spark, source_dir), Sources(spark, source_dir).raw("ix_codes"))


def inactive_ix_code_usage(spark, source_dir):
    """P&L booked on intercompany codes marked inactive."""
    return reports.inactive_ix_code_usage(_fact(spark, source_dir), Sources(spark, source_dir).raw("ix_codes"))


def customer_monthly_top3(spark, source_dir):
    """The three CRM customers with the most revenue per territory and month."""
    return reports.customer_monthly_top3(_fact(spark, source_dir))


def customer_activity_changes(spark, source_dir):
    """Active, new and lost CRM customers per month."""
    return reports.customer_activity_changes(_fact(spark, source_dir))


def deleted_customer_revenue(spark, source_dir):
    """P&L still booked to CRM customers marked deleted."""
    return reports.deleted_customer_revenue(_fact(spark, source_dir), Sources(spark, source_dir).salesforce_customers)


def revenue_per_capacity(spark, source_dir):
    """Revenue per room of CRM capacity for each customer with P&L activity."""
    return reports.revenue_per_capacity(_fact(spark, source_dir), Sources(spark, source_dir).salesforce_customers)


def pnl_by_customer_country(spark, source_dir):
    """P&L and margin by the customer's CRM billing country."""
    return reports.pnl_by_customer_country(_fact(spark, source_dir), Sources(spark, source_dir).salesforce_customers)


# --- checks and controls --------------------------------------------------

def null_profile(spark, source_dir):
    """Row and NULL counts per column of every raw source table."""
    src = Sources(spark, source_dir)
    names = list(schemas.SOURCES) + ["landing_batches"]
    return controls.null_profile({n: src.raw(n) for n in names})


def source_contract_violations(spark, source_dir):
    """Rows the typed tables would refuse: NULL keys, over-long text, bad ERP UUIDs."""
    return controls.source_contract_violations(Sources(spark, source_dir))


def fact_grain_duplicates(spark, source_dir):
    """Control: grain values occurring more than once in the fact (none expected)."""
    return controls.fact_grain_duplicates(_fact(spark, source_dir))


def unconverted_lines(spark, source_dir):
    """Posted lines left without an EUR amount (missing rate or amount)."""
    return controls.unconverted_lines(_lines(spark, source_dir))


def duplicate_ledger_content(spark, source_dir):
    """Possible double postings: distinct lines identical except for the id."""
    return controls.duplicate_ledger_content(Sources(spark, source_dir).ledger)


def duplicate_keys(spark, source_dir):
    """Key values occurring more than once in the raw tables."""
    return controls.duplicate_keys(Sources(spark, source_dir))


def unexpected_status_values(spark, source_dir):
    """Journal statuses and account types outside their accepted lists."""
    return controls.unexpected_status_values(Sources(spark, source_dir))


def fx_duplicate_rates(spark, source_dir):
    """Month and currency pairs with more than one rate row."""
    return controls.fx_duplicate_rates(Sources(spark, source_dir).fx_rates)


def posted_lines_fanout(spark, source_dir):
    """Control: the line model has one row per posted ledger line."""
    src = Sources(spark, source_dir)
    return controls.posted_lines_fanout(src, models.posted_lines_eur(src))


def pnl_reconciliation(spark, source_dir):
    """Control: the fact's revenue plus expense equals the P&L lines' EUR total."""
    lines = _lines(spark, source_dir)
    return controls.pnl_reconciliation(lines, models.pnl_monthly(lines))


def duplicate_erp_accounts(spark, source_dir):
    """Account numbers carried by several ERP customer records."""
    return controls.duplicate_erp_accounts(Sources(spark, source_dir).business_central_customers)


def orphan_references(spark, source_dir):
    """Loaded lines whose journal, GL account or dimension value has no parent row."""
    return controls.orphan_references(Sources(spark, source_dir))


def ledger_row_outcomes(spark, source_dir):
    """What became of every ledger row received, per month and entity; faulty rows are set aside."""
    return outcomes.ledger_row_outcomes(Sources(spark, source_dir), new_run_dir(spark, "row-outcomes"))


def build_checked_models(spark, source_dir, target=None):
    """Build and check the models in order; publish nothing that depends on one whose checks fail."""
    return checked_build.build_checked_models(Sources(spark, source_dir), target or new_run_dir(spark, "checked-models"))


def check_suite(spark, source_dir):
    """All declared checks and controls as one table of failure counts."""
    from pnlforge.plans.suite import check_suite as run

    return run(Sources(spark, source_dir))


# --- journals, FX, customers, dimensions -----------------------------------

def journal_totals(spark, source_dir):
    """Per journal: status, posting time, line count and EUR total."""
    src = Sources(spark, source_dir)
    return journals.journal_totals(src.ledger, src.journal_entries, src.fx_rates)


def journal_posting_lag(spark, source_dir):
    """Days from ledger date to posting, by posting month and poster."""
    src = Sources(spark, source_dir)
    return journals.journal_posting_lag(src.ledger, src.journal_entries)


def unposted_backlog_by_month(spark, source_dir):
    """EUR held in journals not posted, by month, entity and status."""
    src = Sources(spark, source_dir)
    return journals.unposted_backlog_by_month(src.ledger, src.journal_entries, src.fx_rates)


def journal_status_conflicts(spark, source_dir):
    """Journals sent more than once with different statuses."""
    return journals.journal_status_conflicts(Sources(spark, source_dir).raw_in_file_order("journal_entries"))


def lines_by_journal_status(spark, source_dir):
    """Loaded lines whose journal is unposted or in error."""
    src = Sources(spark, source_dir)
    return journals.lines_by_journal_status(src.ledger, src.journal_entries)


def fx_rate_changes(spark, source_dir):
    """Month-over-month change of each currency's rate."""
    return fx.fx_rate_changes(Sources(spark, source_dir).fx_rates)


def fx_coverage_gaps(spark, source_dir):
    """Month-by-currency grid over the ledger's months, flagging cells without a rate."""
    src = Sources(spark, source_dir)
    return fx.fx_coverage_gaps(src.ledger, src.fx_rates)


def fx_impact_constant_currency(spark, source_dir):
    """Revenue at this month's versus last month's rates, per currency."""
    src = Sources(spark, source_dir)
    return fx.fx_impact_constant_currency(models.posted_lines_eur(src), src.fx_rates)


def erp_only_customers(spark, source_dir):
    """ERP customer records whose account number has no CRM record."""
    src = Sources(spark, source_dir)
    return customers.erp_only_customers(src.business_central_customers, src.salesforce_customers)


def crm_erp_country_mismatch(spark, source_dir):
    """CRM and ERP records of one account number that disagree on the country."""
    src = Sources(spark, source_dir)
    return customers.crm_erp_country_mismatch(src.salesforce_customers, src.business_central_customers)


def customer_identity_clusters(spark, source_dir):
    """CRM records, ERP records and account numbers grouped into customers."""
    src = Sources(spark, source_dir)
    return customers.customer_identity_clusters(src.salesforce_customers, src.business_central_customers)


def customer_master(spark, source_dir, target=None):
    """One record per account number from CRM, ERP and ledger with its P&L, stored as a table."""
    path = target or f"{new_run_dir(spark, 'customer-master')}/customer_master"
    return spark.read.parquet(sinks.publish_version(customers.customer_master(Sources(spark, source_dir)), path))


def customer_record_history(spark, source_dir):
    """Every version of each CRM customer, when it was valid and the revenue booked meanwhile, stored as a table."""
    out = new_run_dir(spark, "customer-history")
    history = customers.customer_record_history(Sources(spark, source_dir), _batches(spark, source_dir), f"{out}/_staging")
    return spark.read.parquet(sinks.publish_version(history, f"{out}/history"))


def derive_dimension_members(spark, source_dir):
    """Distinct members of the five dimensions as used by the ledger."""
    return dimensions.derive_dimension_members(Sources(spark, source_dir).ledger)


def add_missing_dimension_members(spark, source_dir, target=None):
    """Append the ledger's missing members to the dimension tables in ``target``; return those added.

    The tables there start as copies of the source's. A second run adds nothing.
    """
    return dimensions.add_missing_members(Sources(spark, source_dir), target or new_run_dir(spark, "dimensions"))


def territory_enrichment(spark, source_dir):
    """Region, country group and description for every territory the ledger uses."""
    src = Sources(spark, source_dir)
    return dimensions.territory_enrichment(src.ledger, src.raw("territories"))


# --- period close and planning --------------------------------------------

def journal_lines_unbalanced(spark, source_dir):
    """Journals whose debits and credits do not net to zero within an entity."""
    return closing.journal_lines_unbalanced(Sources(spark, source_dir).loaded("journal_postings"))


def trial_balance(spark, source_dir):
    """Opening balance, debits, credits and closing balance per entity, account, currency and month."""
    src = Sources(spark, source_dir)
    return closing.trial_balance(src.loaded("journal_postings"), src.journal_entries)


def fx_rate_sanity(spark, source_dir):
    """Rates that cannot be right, per month, currency and rule."""
    return closing.fx_rate_sanity(Sources(spark, source_dir).fx_rates)


def ignored_line_corrections(spark, source_dir):
    """Lines sent again with another amount, which the landing load ignores."""
    stored = landing.stored_rows(Sources(spark, source_dir).raw_in_file_order("ledger"), "ledger")
    staged = f"{new_run_dir(spark, 'corrections')}/ledger"
    landing.classified_records(landing.parse_batches(_batches(spark, source_dir)), "ledger").write.parquet(staged)
    sent = landing.staged_accepted(spark.read.parquet(staged), "ledger")
    return closing.ignored_line_corrections(stored.unionByName(sent))


def customer_revenue_cohorts(spark, source_dir):
    """Revenue retention of CRM customers by the month of their first revenue."""
    return closing.customer_revenue_cohorts(_fact(spark, source_dir))


def margin_change_drivers(spark, source_dir):
    """What each entity, business unit and account contributed to a month's change in margin."""
    return closing.margin_change_drivers(_lines(spark, source_dir))


def pnl_month_development(spark, source_dir):
    """How each month's net grows as its journals are posted."""
    src = Sources(spark, source_dir)
    return closing.pnl_month_development(models.posted_lines_eur(src), src.journal_entries)


def pnl_repaired_rates(spark, source_dir):
    """Monthly net per currency as reported and with repaired rates."""
    src = Sources(spark, source_dir)
    return closing.pnl_repaired_rates(src.ledger, src.journal_entries, src.accounts, src.raw_in_file_order("fx_rates"))


def pnl_report_pack(spark, source_dir):
    """Store the fact once, then write the standing reports from the stored table."""
    src = Sources(spark, source_dir)
    out = new_run_dir(spark, "report-pack")
    sinks.publish_table(models.pnl_monthly(models.posted_lines_eur(src)), f"{out}/pnl_monthly", "pnl_month")
    fact = refresh.read_fact(spark, f"{out}/pnl_monthly")
    pack = closing.pnl_report_pack(fact, *map(src.raw, ("territories", "business_units", "consolidation_groups")))
    sinks.publish_table(pack, f"{out}/reports")
    return spark.read.parquet(f"{out}/reports")


# --- analytics ------------------------------------------------------------

def approx_distinct_customers_by_month(spark, source_dir):
    """Approximate distinct customer accounts per ledger month."""
    return analytics.approx_distinct_customers_by_month(Sources(spark, source_dir).ledger)


def approx_line_amount_quantiles(spark, source_dir):
    """Approximate p50, p90 and p99 of EUR line amounts per account type."""
    return analytics.approx_line_amount_quantiles(_lines(spark, source_dir))


def audit_sample_by_entity(spark, source_dir):
    """Stratified 1% sample of posted P&L lines per entity, seeded."""
    return analytics.audit_sample_by_entity(_lines(spark, source_dir))


def ledger_line_anomalies(spark, source_dir):
    """Robust z-scores of posted lines within their customer, account and currency."""
    return analytics.ledger_line_anomalies(_lines(spark, source_dir))


def journal_error_model(spark, source_dir):
    """Train on posted vs error journals, then score the unposted ones."""
    src = Sources(spark, source_dir)
    feats = analytics.journal_features(src.ledger, src.journal_entries).persist()
    model, auc = analytics.train_journal_error_model(feats)
    return analytics.score_journals(model, feats, auc)


def net_revenue_forecast(spark, source_dir):
    """Next month's revenue and net per entity and territory (linear trend)."""
    return analytics.net_revenue_forecast(_fact(spark, source_dir))


# --- landing, JSON, streams -----------------------------------------------

def _batches(spark, source_dir):
    return Sources(spark, source_dir).raw("landing_batches")


def load_landing_batches(spark, source_dir, target=None):
    """Apply every landing batch not yet loaded into ``target``; return the ledger."""
    out = target or new_run_dir(spark, "landing-load")
    landing_store.load_pending(spark, source_dir, _batches(spark, source_dir), out)
    return landing_store.read_state(spark, out, "ledger")


def monthly_landing_loads(spark, source_dir, target=None):
    """Load the landing batches month by month, each load continuing the last; return the load log."""
    return monthly_loads.load_by_month(spark, source_dir, _batches(spark, source_dir), target or new_run_dir(spark, "monthly-loads"))


def apply_landing_corrections(spark, source_dir, target=None):
    """Load the landing batches with corrected records replacing stored ones; return the rebuilt fact."""
    out = target or new_run_dir(spark, "corrections")
    return refresh.read_fact(spark, corrections.apply_corrections(Sources(spark, source_dir), _batches(spark, source_dir), out))


def load_source_extracts(spark, source_dir):
    """Load complete source extracts into all eleven tables and build the fact; return the records added."""
    src = Sources(spark, source_dir)
    return extracts.load_extracts(src, src.raw("source_extracts"), new_run_dir(spark, "extract-load"))


def quarantined_landing_records(spark, source_dir):
    """Landing batches and ledger records refused by the load, with reasons."""
    parsed = landing.parse_batches(_batches(spark, source_dir))
    q = landing.quarantine(parsed, ("ledger",))
    return q.select("batch_id", "record_index", "record_id", "reason")


def landing_batch_profile(spark, source_dir):
    """Per landing file: validity, record counts per kind, repeats of its file name."""
    return landing.landing_batch_profile(_batches(spark, source_dir))


def landing_json_keys(spark, source_dir, path: tuple[str, ...] = ()):
    """Keys (or array indexes) under a JSON path of every landing document."""
    return json_keys(_batches(spark, source_dir), "payload", list(path), "batch_id")


def landing_json_keys_ledger_lines(spark, source_dir):
    """Array indexes under ledger.lines of every landing document."""
    return landing_json_keys(spark, source_dir, ("ledger", "lines"))


def landing_json_path(spark, source_dir, segments: tuple[str, ...] = ("ledger", "lines", "0", "amount")):
    """The value at a JSON path of every landing document (NULL when absent)."""
    b = _batches(spark, source_dir)
    return b.select("batch_id", json_value(F.col("payload"), list(segments)).alias("value"))


def export_landing_json(spark, source_dir):
    """Each source table written as JSON records, one data set per table."""
    src = Sources(spark, source_dir)
    out = new_run_dir(spark, "export")
    sinks.export_json({n: src.raw(n) for n in schemas.SOURCES}, out)
    parts = None
    for n in schemas.SOURCES:
        p = spark.read.text(f"{out}/{n}").select(F.lit(n).alias("source_table"), F.col("value").alias("record"))
        parts = p if parts is None else parts.unionByName(p)
    return parts


def refresh_pnl_monthly_incremental(spark, source_dir, target=None):
    """Load new landing batches, then replace only the months of the stored fact that they touch.

    Tables and fact lie in ``target`` and are built there first if it is new.
    """
    return refresh.load_and_refresh(spark, source_dir, _batches(spark, source_dir), target or new_run_dir(spark, "refresh"))


def pnl_snapshot_diff(spark, source_dir):
    """Fact rows added, removed or changed by applying the landing batches.

    Only the months the load can have changed are rebuilt, before and
    after; every other month is identical by construction.
    """
    out = new_run_dir(spark, "snapshot")
    touched = {}
    landing_store.load_pending(spark, source_dir, _batches(spark, source_dir), out, lambda rows, _: touched.update(rows))
    before, after = landing_store.first_tables(spark, source_dir, out), landing_store.state_tables(spark, source_dir, out)
    if touched:
        refresh.months_touched(after, touched).write.parquet(f"{out}/_months")
        months = spark.read.parquet(f"{out}/_months")
    else:
        months = before.ledger.select(F.col("date").alias("pnl_month")).limit(0)
    return refresh.snapshot_diff(refresh.fact_for_months(before, months), refresh.fact_for_months(after, months))


def stream_landing_batches(spark, source_dir, target=None):
    """Landing files ingested as a stream, which goes on where an earlier one into ``target`` stopped; returns the ledger."""
    land, pattern = landing_stream.landing_source(spark, source_dir)
    return landing_stream.stream_landing_batches(spark, source_dir, land, target or new_run_dir(spark, "stream-landing"), pattern)


def stream_pnl_monthly(spark, source_dir, target=None):
    """The fact in ``target`` kept current while landing files stream in, also after a stop."""
    land, pattern = landing_stream.landing_source(spark, source_dir)
    return landing_stream.stream_pnl_monthly(spark, source_dir, land, target or new_run_dir(spark, "stream-pnl"), pattern)


def late_line_report(spark, source_dir):
    """Late landing lines per batch and ledger month, computed as a stream.

    Each landing row holds its own batch, so the counts need no state
    across micro-batches: every micro-batch appends its groups to its own
    epoch folder (rewritten on replay).
    """
    out = new_run_dir(spark, "late-lines")
    report = f"{out}/report"
    empty = landing.late_lines(_batches(spark, source_dir).limit(0))
    empty.write.mode("overwrite").parquet(f"{report}/epoch=-1")

    def handler(batch: DataFrame, epoch: int) -> None:
        landing.late_lines(batch).write.mode("overwrite").parquet(f"{report}/epoch={epoch}")

    land, pattern = landing_stream.landing_source(spark, source_dir)
    q = (
        landing_stream.landing_stream(spark, land, pattern)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{out}/report").select(
        "batch_id", "received_month", "ledger_month", "late_line_count"
    )
