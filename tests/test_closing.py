"""Period-close reports: against reference SQL, and against results worked out by hand for made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from pnlforge import jobs
from pnlforge.plans import closing
from pnlforge.plans.closing_sql import CLOSING_SQL
from tests.builders import golden_tables, line, write_tables
from tests.compare import compare
from tests.conftest import data_root
from tests.test_landing import landing_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CLOSING_SQL))
def test_matches_reference_sql(spark, name, folder):
    path = f"{data_root()}/{folder}"
    assert compare(getattr(jobs, name)(spark, path), path, CLOSING_SQL[name]) == []


def test_ignored_corrections(spark):
    folder = write_tables(spark, golden_tables() | {"landing_batches": landing_rows()})
    got = sorted(map(tuple, jobs.ignored_line_corrections(spark, folder).collect()))
    assert got == [("L1", 100.0, 5.0, 2), ("L10", 10.0, 99.0, 2), ("L13", 1.0, 2.0, 2)]


JAN, FEB, MAR, APR = (dt.date(2026, month, 1) for month in (1, 2, 3, 4))


def plain(df):
    """Rows as sorted tuples, with decimals as floats."""
    return sorted(tuple(float(v) if hasattr(v, "as_tuple") else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def late_journal(spark):
    """The golden ledger and a revenue line of February whose journal is posted in April."""
    t = golden_tables()
    t["ledger"].append(line("L10", "J4", 10001, "4000", dt.date(2026, 2, 10), "EUR", 10.0))
    t["journal_entries"].append(("J4", "BC", "user", "posted", dt.datetime(2026, 4, 2)))
    return write_tables(spark, t)


def test_balances_by_hand(spark):
    postings = spark.createDataFrame([
        ("J1", "E", "EUR", "D", 100.0, "1000", JAN), ("J1", "E", "EUR", "C", 100.0, "4000", JAN),
        ("J2", "E", "EUR", "D", 30.0, "1000", FEB), ("J2", "E", "EUR", "C", 20.0, "4000", FEB), ("J3", "E", "EUR", "D", 5.0, "1000", FEB),
    ], "journal_id string, entity_code string, currency string, side string, amount double, account_code string, date date")
    assert plain(closing.journal_lines_unbalanced(postings)) == [("J2", "E", "EUR", 30, 20, 10, 2), ("J3", "E", "EUR", 5, 0, 5, 1)]
    journals = spark.createDataFrame([("J1", "posted"), ("J2", "posted"), ("J3", "unposted")], "journal_id string, status string")
    assert plain(closing.trial_balance(postings, journals)) == [
        ("E", "1000", "EUR", JAN, 0, 100, 0, 100), ("E", "1000", "EUR", FEB, 100, 30, 0, 130),
        ("E", "4000", "EUR", JAN, 0, 0, 100, -100), ("E", "4000", "EUR", FEB, -100, 0, 20, -120)]


def test_rate_rules_by_hand(spark):
    rates = spark.createDataFrame([
        ("2026-01", "EUR", 1.0), ("2026-02", "EUR", 1.1), ("2026-01", "USD", 1.0), ("2026-02", "USD", 1.04), ("2026-03", "USD", 1.09),
        ("2026-04", "USD", 0.0), ("2026-05", "USD", 1.0), ("2026-05", "JPY", None)], "month string, currency string, rate_to_eur double")
    assert plain(closing.fx_rate_sanity(rates)) == [
        ("2026-02", "EUR", "eur_not_one", 1), ("2026-02", "EUR", "jump", 1), ("2026-03", "USD", "jump", 1), ("2026-04", "USD", "not_positive", 1)]


def test_cohorts_by_hand(spark):
    fact = spark.createDataFrame([
        ("A", JAN, 100), ("A", FEB, 50), ("B", JAN, 100), ("B", MAR, 30), ("C", FEB, 10), ("D", JAN, 0), (None, JAN, 9),
    ], "salesforce_customer_id string, pnl_month date, revenue_eur int")
    assert plain(closing.customer_revenue_cohorts(fact)) == [
        (JAN, JAN, 2, 2, 200, 100), (JAN, FEB, 2, 1, 50, 25), (JAN, MAR, 2, 1, 30, 15), (FEB, FEB, 1, 1, 10, 100)]


def test_margin_drivers_by_hand(spark):
    # February earns 100 + 216 and spends 50; March earns 256,011 and spends 110.
    got = plain(jobs.margin_change_drivers(spark, write_tables(spark, golden_tables())))
    assert [r[:6] for r in got] == [
        (MAR, "ENT1", "BU1", "4000", 256011, 100), (MAR, "ENT1", "BU1", "4001", 0, 216), (MAR, "ENT1", "BU1", "5000", -110, -50)]
    assert [r[6] for r in got] == pytest.approx([68.354430, -68.354430, 15.779818], abs=1e-6)


def test_month_development_by_hand(spark, late_journal):
    assert plain(jobs.pnl_month_development(spark, late_journal)) == [
        (FEB, MAR, 1, 266, 266, 3), (FEB, APR, 2, 10, 276, 1), (MAR, MAR, 0, 255901, 255901, 3)]


def test_repaired_rates_by_hand(spark):
    t = golden_tables()
    t["fx_rates"].append(("2026-02", "USD", 1.08))  # counted twice in what is reported
    t["ledger"] += [line("L11", "J1", 10001, "4000", MAR, "EUR", 40.0), line("L12", "J1", 10001, "4000", MAR, "GBP", 5.0)]
    assert plain(jobs.pnl_repaired_rates(spark, write_tables(spark, t))) == [
        (FEB, "EUR", 50, 50, 0, 0), (FEB, "USD", 432, 216, 0, 0),
        (MAR, "EUR", 0, 40, 1, 0), (MAR, "GBP", 0, 0, 0, 1), (MAR, "JPY", 256000, 256000, 0, 0), (MAR, "USD", -99, -99, 0, 0)]


def test_report_pack_by_hand(spark):
    members = {"entity": "ENT1", "territory": "CZ", "business_unit": "BU1", "consolidation_group": "GroupA",
               "region": "EMEA", "country_group": "EU", "unit_type": "Sales", "group_type": "Internal"}
    months = [(FEB, 316, 50, 266, 3), (MAR, 256011, 110, 255901, 3)]
    assert plain(jobs.pnl_report_pack(spark, write_tables(spark, golden_tables()))) == sorted((*m, *rest) for m in members.items() for rest in months)
