"""Sketches, sampling, clusters, anomaly scores, the error model and the forecast,
checked against exact or brute-force answers."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from pnlforge import jobs
from pnlforge.operators.graph import connected_components
from pnlforge.plans import analytics, customers, reports
from pnlforge.sources.tables import Sources


def test_approx_distinct_within_five_percent(spark, sf001):
    ledger = Sources(spark, sf001).ledger
    exact = {r[0]: r[1] for r in ledger.where(F.col("date").isNotNull()).groupBy(F.trunc("date", "month"))
             .agg(F.count_distinct("account_number")).collect()}
    approx = {r["ledger_month"]: r["approx_customers"] for r in jobs.approx_distinct_customers_by_month(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for m, n in exact.items():
        assert abs(approx[m] - n) <= 0.05 * n


def test_quantiles_within_rank_tolerance(spark, sf001):
    lines = jobs.posted_lines_eur(spark, sf001).where(F.col("amount_eur").isNotNull())
    values = defaultdict(list)
    for r in lines.select("account_type", F.col("amount_eur").cast("double")).collect():
        values[r[0]].append(r[1])
    for r in jobs.approx_line_amount_quantiles(spark, sf001).collect():
        xs = sorted(values[r["account_type"]])
        n = len(xs)
        for q, col in ((0.5, "p50_eur"), (0.9, "p90_eur"), (0.99, "p99_eur")):
            ranks = [i for i, x in enumerate(xs) if x == r[col]]
            assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


def test_audit_sample_bounds_and_rerun(spark, sf001):
    s1 = jobs.audit_sample_by_entity(spark, sf001)
    rows = s1.collect()
    assert len({r["ledger_id"] for r in rows}) == len(rows)
    pop = (jobs.posted_lines_eur(spark, sf001).where("is_pl_account").select("ledger_id", "entity_id")
           .distinct().groupBy("entity_id").count().collect())
    got = defaultdict(int)
    for r in rows:
        got[r["entity_id"]] += 1
    for r in pop:
        n = r["count"]
        k = got[r["entity_id"]]
        assert k >= 1
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    assert sorted(r["ledger_id"] for r in jobs.audit_sample_by_entity(spark, sf001).collect()) == sorted(
        r["ledger_id"] for r in rows)


def _brute_components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_connected_components_match_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("c", "g"), ("h", "e")]
    nodes = sorted({x for e in edges for x in e} | {"z"})
    got = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string")).collect()}
    want = _brute_components(edges, nodes)
    assert got == want


def test_identity_clusters_follow_case_folded_ids(spark):
    # made-up records: two ERP ids equal up to case link account numbers 1 and 2
    crm = spark.createDataFrame([("C1", 1), ("C2", None), ("C3", 3)], "id string, account_number bigint")
    erp = spark.createDataFrame([("ab-1", 1), ("AB-1", 2), ("x", 2), ("y", None)], "id string, account_number bigint")
    out = {(r["node_type"], r["node_id"]): (r["cluster_id"], r["cluster_size"])
           for r in customers.customer_identity_clusters(crm, erp).collect()}
    assert out[("crm", "C1")] == ("account:1", 5)
    assert out[("erp", "x")] == ("account:1", 5)
    assert out[("account", "2")] == ("account:1", 5)
    assert out[("crm", "C2")] == ("crm:C2", 1)
    assert out[("erp", "y")] == ("erp:y", 1)
    assert out[("crm", "C3")] == ("account:3", 2)


def test_anomaly_flags_outlier(spark):
    rows = [(f"L{i}", 7, "4000", "EUR", dt.date(2026, 1, 1 + i % 28), 100.0 + (i % 5)) for i in range(30)]
    rows.append(("OUT", 7, "4000", "EUR", dt.date(2026, 1, 2), 10000.0))
    lines = spark.createDataFrame(rows, "ledger_id string, customer_account_id bigint, gl_account_id string, "
                                        "transaction_currency string, ledger_date date, amount_original_currency double")
    flagged = {r["ledger_id"] for r in analytics.ledger_line_anomalies(lines).where("is_anomaly").collect()}
    assert flagged == {"OUT"}
    no_customer = lines.withColumn("customer_account_id", F.lit(None).cast("bigint"))
    scored = analytics.ledger_line_anomalies(no_customer)
    assert scored.count() == 31 and scored.where("is_anomaly").first()["ledger_id"] == "OUT"


def test_forecast_extends_a_line(spark):
    rows = [("E", "T", dt.date(2025, m, 1), float(100 * m), float(10 * m)) for m in range(1, 7)]
    fact = spark.createDataFrame(rows, "entity_id string, territory_id string, pnl_month date, revenue_eur double, net_eur double")
    fact = fact.select("entity_id", "territory_id", "pnl_month", F.col("revenue_eur").cast("decimal(38,6)").alias("revenue_eur"),
                       F.col("net_eur").cast("decimal(38,6)").alias("net_eur"))
    r = analytics.net_revenue_forecast(fact).first()
    assert r["forecast_month"] == dt.date(2025, 7, 1)
    assert float(r["revenue_forecast_eur"]) == 700.0 and float(r["net_forecast_eur"]) == 70.0


def test_journal_error_model_scores_unposted(spark, sf001):
    out = jobs.journal_error_model(spark, sf001).collect()
    assert out and all(0.0 <= r["error_probability"] <= 1.0 for r in out)
    assert all(r["status"] == "unposted" for r in out)
    assert out[0]["holdout_auc"] is None or 0.0 <= out[0]["holdout_auc"] <= 1.0


def test_backtest_recovers_a_linear_series(spark):
    rows = [("E", "T", dt.date(2025, m, 1), float(50 * m), float(5 * m)) for m in range(1, 9)]
    fact = spark.createDataFrame(rows, "entity_id string, territory_id string, pnl_month date, revenue_eur double, net_eur double")
    fact = fact.select("entity_id", "territory_id", "pnl_month", F.col("revenue_eur").cast("decimal(38,6)").alias("revenue_eur"),
                       F.col("net_eur").cast("decimal(38,6)").alias("net_eur"))
    r = analytics.forecast_backtest(fact).first()
    assert r["forecast_month"] == dt.date(2025, 8, 1)
    assert float(r["revenue_forecast_eur"]) == float(r["actual_revenue_eur"]) == 400.0


def _fact(spark, rows):
    return spark.createDataFrame(rows, "entity_id string, territory_id string, pnl_month date, revenue_eur double, net_eur double").selectExpr(
        "entity_id", "territory_id", "pnl_month", "cast(revenue_eur as decimal(38,6)) revenue_eur", "cast(net_eur as decimal(38,6)) net_eur")


def test_forecasts_share_a_month_and_bridge_gaps(spark):
    fact = _fact(spark, [
        ("E", "T", dt.date(2025, 1, 1), 100.0, 10.0), ("E", "T", dt.date(2025, 2, 1), 200.0, 20.0), ("E", "T", dt.date(2025, 3, 1), None, None),
        ("E", "T", dt.date(2025, 6, 1), 600.0, 60.0), ("E", None, dt.date(2025, 2, 1), 50.0, 5.0), ("E", "T", None, 9.0, 9.0)])
    got = {r["territory_id"]: (r["forecast_month"], r["months_used"], float(r["revenue_forecast_eur"]), float(r["net_forecast_eur"]))
           for r in analytics.net_revenue_forecast(fact).collect()}
    assert got == {"T": (dt.date(2025, 7, 1), 3, 700.0, 70.0), None: (dt.date(2025, 7, 1), 1, 50.0, 5.0)}
    tested = [tuple(map(str, r)) for r in analytics.forecast_backtest(fact).collect()]
    assert tested == [("E", "T", "2025-06-01", "600.00", "600.000000", "60.00", "60.000000")]


def test_customer_activity_counts_the_null_month(spark):
    rows = [("A", dt.date(2025, 1, 1)), ("A", dt.date(2025, 2, 1)), ("B", dt.date(2025, 1, 1)), ("B", None), ("C", None), (None, dt.date(2025, 3, 1))]
    fact = spark.createDataFrame(rows, "salesforce_customer_id string, pnl_month date")
    got = {r[0]: tuple(r)[1:] for r in reports.customer_activity_changes(fact).collect()}
    assert got == {None: (2, 2, 0), dt.date(2025, 1, 1): (2, 2, 0), dt.date(2025, 2, 1): (1, 0, 1), dt.date(2025, 3, 1): (0, 0, 1)}
