"""Customer records, ledger rows and corrections: reference SQL, and the checked build."""

import pytest

from pnlforge import jobs
from pnlforge.plans import checked_build
from pnlforge.plans.record_sql import RECORD_SQL
from pnlforge.sources.sinks import latest_version
from pnlforge.sources.tables import Sources
from tests.builders import golden_tables, write_tables
from tests.compare import compare
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(RECORD_SQL))
def test_matches_reference_sql(spark, name, folder):
    path = f"{data_root()}/{folder}"
    assert compare(getattr(jobs, name)(spark, path), path, RECORD_SQL[name]) == []


def test_checked_build(spark, tmp_path):
    """Sound models are all published; a repeated rate stops the line model and so the fact."""
    t = golden_tables()
    t["fx_rates"] += [("2026-03", "EUR", 1.0)]
    t["ledger"] = [row for row in t["ledger"] if row[5] == "EUR"]
    sound = checked_build.build_checked_models(Sources(spark, write_tables(spark, t)), str(tmp_path / "a"))
    assert {r.model: r.status for r in sound.collect() if r.status != "published"} == {}
    assert latest_version(spark, str(tmp_path / "a/fct_pnl_monthly"))
    t["fx_rates"] += [("2026-02", "EUR", 1.0)]
    faulty = checked_build.build_checked_models(Sources(spark, write_tables(spark, t)), str(tmp_path / "b"))
    found = {r.model: (r.status, r.failed_checks, r.blocked_by) for r in faulty.collect() if r.status != "published"}
    assert found == {"int_ledger_posted_eur": ("failed", ["unique ledger_id"], []), "fct_pnl_monthly": ("skipped", [], ["int_ledger_posted_eur"])}
    assert latest_version(spark, str(tmp_path / "b/int_ledger_posted_eur")) is None
