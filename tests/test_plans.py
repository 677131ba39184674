"""Plan properties: no Python UDF and no cartesian product in the main jobs,
and filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import pytest

from pnlforge import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "posted_lines_eur", "pnl_monthly_by_entity_territory", "pnl_headline", "top_customers",
    "orphan_references", "journal_totals", "customer_monthly_top3", "fx_coverage_gaps",
    "crm_coverage", "pnl_by_customer_country",
])
def test_no_python_udf_or_cartesian_product(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for bad in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "CartesianProduct"):
        assert bad not in text


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(jobs.lines_by_journal_status(spark, sf0001))
    assert "ReadSchema: struct<id:string,journal_id:string,date:date,amount:double,_tmp_metadata_row_index" in text
    text = plan_text(jobs.balance_sheet_activity(spark, sf0001))
    assert "PushedFilters: [IsNotNull(is_pl_account), Not(EqualTo(is_pl_account,true))" in text
