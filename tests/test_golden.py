"""The nine-line golden ledger and its planted faults."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pnlforge import jobs
from pnlforge.plans import models
from pnlforge.sources.sinks import latest_version
from pnlforge.sources.tables import Sources
from tests.builders import golden_tables, write_tables

D = dt.date


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_golden_line_model_and_fact(spark):
    src = write_tables(spark, golden_tables())
    lines = jobs.posted_lines_eur(spark, src)
    assert lines.count() == 7
    fact = jobs.pnl_monthly(spark, src)
    got = {r["salesforce_customer_id"]: r for r in fact.collect()}
    assert set(got) == {"SF1", "SF2", None}
    assert got["SF1"]["revenue_eur"] == Decimal("316") and got["SF1"]["expense_eur"] == Decimal("50")
    assert got["SF1"]["ledger_line_count"] == 3 and got["SF1"]["pnl_month"] == D(2026, 2, 1)
    assert got["SF2"]["revenue_eur"] == 0 and got["SF2"]["net_eur"] == Decimal("-110")
    assert got[None]["revenue_eur"] == Decimal("256011") and got[None]["ledger_line_count"] == 2
    assert jobs.pnl_reconciliation(spark, src).count() == 0
    assert jobs.posted_lines_fanout(spark, src).count() == 0
    head = jobs.pnl_headline(spark, src).first()
    assert head["net_eur"] == Decimal("256167") and head["margin_pct"] == Decimal("99.9")


def test_golden_divide_quote(spark):
    src = write_tables(spark, golden_tables())
    by_id = {r["ledger_id"]: r["amount_eur"] for r in jobs.posted_lines_divide_quote(spark, src).collect()}
    assert by_id["L2"] == Decimal("185.185185")
    assert by_id["L8"] == Decimal("10.000000")
    assert by_id["L1"] == Decimal("100.000000")


def test_repeated_rate_is_reported(spark):
    t = golden_tables()
    t["fx_rates"].append(("2026-02", "USD", 1.08))
    src = write_tables(spark, t)
    assert jobs.posted_lines_eur(spark, src).count() == 8
    assert rows(jobs.fx_duplicate_rates(spark, src), "fx_month", "currency", "rate_count") == [("2026-02", "USD", 2)]
    assert rows(jobs.posted_lines_fanout(spark, src), "expected_row_count", "actual_row_count") == [(7, 8)]
    assert jobs.pnl_reconciliation(spark, src).count() == 0


def test_repeated_rates_count_without_repeating_lines(spark):
    t = golden_tables()
    t["fx_rates"] += [("2026-02", "USD", rate) for rate in (1.08, 1.08, 1.5, None)] + [("2026-03", "EUR", None)]
    src = Sources(spark, write_tables(spark, t))
    assert models.matched_lines(src, models.rate_totals(src.fx_rates)).count() == 7
    want = models.pnl_monthly(models.posted_lines_eur(src))
    assert sorted(map(str, models.pnl_monthly_of(src).collect())) == sorted(map(str, want.collect()))


def test_missing_rate_stays_null(spark):
    t = golden_tables()
    t["fx_rates"] = [r for r in t["fx_rates"] if r[:2] != ("2026-03", "USD")]
    src = write_tables(spark, t)
    fact = {r["salesforce_customer_id"]: r for r in jobs.pnl_monthly(spark, src).collect()}
    assert fact["SF2"]["expense_eur"] is None and fact["SF2"]["net_eur"] is None
    assert fact[None]["revenue_eur"] == Decimal("256000") and fact[None]["ledger_line_count"] == 2
    assert sorted(r["ledger_id"] for r in jobs.unconverted_lines(spark, src).collect()) == ["L7", "L9"]


def test_unknown_account_and_journal_are_orphans(spark):
    t = golden_tables()
    t["ledger"][0] = t["ledger"][0][:3] + ("9999",) + t["ledger"][0][4:]
    t["ledger"][1] = t["ledger"][1][:1] + ("J9",) + t["ledger"][1][2:]
    src = write_tables(spark, t)
    assert rows(jobs.orphan_references(spark, src), "ledger_id", "column_name", "value") == [
        ("L1", "account_code", "9999"), ("L2", "journal_id", "J9"),
    ]
    assert jobs.posted_lines_eur(spark, src).count() == 6


def test_second_crm_record_fans_out(spark):
    t = golden_tables()
    t["salesforce_customers"].append(("SF3", False, 10001, "Hotel One again", "CZ", 1, 1, 1))
    src = write_tables(spark, t)
    assert jobs.posted_lines_eur(spark, src).count() == 11
    assert rows(jobs.posted_lines_fanout(spark, src), "expected_row_count", "actual_row_count") == [(7, 11)]


def test_balance_sheet_flagged_as_pl_breaks_nothing_but_is_reconciled(spark):
    t = golden_tables()
    t["accounts"] = [a if a[0] != "1000" else a[:4] + (True,) for a in t["accounts"]]
    src = write_tables(spark, t)
    got = rows(jobs.pnl_reconciliation(spark, src), "expected_total_eur", "actual_total_eur")
    assert got == [(Decimal("257486.00"), Decimal("256487.00"))]


def test_unexpected_status_is_reported(spark):
    t = golden_tables()
    t["journal_entries"][1] = ("J2", "BC", "user", "draft", dt.datetime(2026, 3, 31))
    src = write_tables(spark, t)
    assert rows(jobs.unexpected_status_values(spark, src), "value", "occurrences") == [("draft", 1)]


def test_first_row_in_file_order_wins(spark):
    t = golden_tables()
    t["ledger"].append(("L1",) + t["ledger"][0][1:6] + (5.0,) + t["ledger"][0][7:])
    t["ledger"].append((None,) * 14)
    t["journal_entries"].append(("J1", "BC", "user", "error", dt.datetime(2026, 4, 1)))
    src = write_tables(spark, t)
    lines = {r["ledger_id"]: r for r in jobs.posted_lines_eur(spark, src).collect()}
    assert len(lines) == 7 and lines["L1"]["amount_original_currency"] == 100.0
    conflicts = rows(jobs.journal_status_conflicts(spark, src), "journal_id", "header_count", "first_status")
    assert conflicts == [("J1", 2, "posted")]


def test_adding_missing_members_twice_adds_nothing(spark, tmp_path):
    t = golden_tables()
    t["ledger"][0] = t["ledger"][0][:8] + ("ENT9", "AT") + t["ledger"][0][10:]
    src, out = write_tables(spark, t), str(tmp_path / "dimensions")
    got = rows(jobs.add_missing_dimension_members(spark, src, out), "dimension", "member_text")
    assert got == [("entity_code", "ENT9"), ("territory", "AT")]
    assert jobs.add_missing_dimension_members(spark, src, out).isEmpty()
    territories = spark.read.parquet(latest_version(spark, f"{out}/territories"))
    assert sorted(map(tuple, territories.collect())) == [("AT", None, None, None), ("CZ", "Czechia", "EMEA", "EU")]


def test_rebuilt_fact_leaves_earlier_rows_readable(spark, tmp_path):
    t, out = golden_tables(), str(tmp_path / "fact")
    first = jobs.pnl_monthly(spark, write_tables(spark, t), out)
    before = first.count()
    t["ledger"] = t["ledger"][:1]
    assert jobs.pnl_monthly(spark, write_tables(spark, t), out).count() == 1 < before == first.count()


def test_margin_gaps(spark):
    """Overall: revenue 1500, expense 300, margin 80 %. Worked out by hand for two entities in two territories."""
    t = golden_tables()
    day = t["ledger"][0][4]
    spec = [("A", "ENT1", "CZ", "4000", 1000.0), ("B", "ENT1", "CZ", "5000", 100.0), ("C", "ENT2", "DE", "4000", 500.0), ("D", "ENT2", "DE", "5000", 200.0)]
    t["ledger"] = [(i, "J1", 1, account, day, "EUR", amount, 1.0, entity, territory, "BU1", "GroupA", False, False)
                   for i, entity, territory, account, amount in spec]
    src = write_tables(spark, t)
    # ENT1 and CZ: 90 % margin, 10 points above; ENT2 and DE: 60 %, 20 points below.
    for job, names in ((jobs.margin_gap_by_entity, ("ENT1", "ENT2")), (jobs.margin_gap_by_territory, ("CZ", "DE"))):
        got = sorted((r[0], *map(float, r[1:])) for r in job(spark, src).collect())
        assert got == [(names[0], 90.0, 80.0, 10.0), (names[1], 60.0, 80.0, -20.0)]


def test_check_suite_counts_planted_faults(spark):
    t = golden_tables()
    t["fx_rates"].append(("2026-02", "USD", 1.08))
    t["journal_entries"][1] = ("J2", "BC", "user", "draft", dt.datetime(2026, 3, 31))
    src = write_tables(spark, t)
    got = {(r["model"], r["check_name"], r["column_name"]): r["failures"] for r in jobs.check_suite(spark, src).collect()}
    assert got[("stg_fx_rates", "fx_rates_unique_month_currency", None)] == 1
    assert got[("int_ledger_posted_eur", "no_fanout", None)] == 1
    assert got[("int_ledger_posted_eur", "unique", "ledger_id")] == 1
    assert got[("stg_journal_entries", "accepted_values", "journal_status")] == 1
    assert got[("fct_pnl_monthly", "reconciles_to_ledger", None)] == 0
    assert got[("stg_ledger", "relationships:stg_journal_entries", "journal_id")] == 0
    assert got[("int_ledger_posted_eur", "not_null", "amount_eur")] == 0
