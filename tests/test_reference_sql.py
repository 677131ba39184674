"""Every job with reference SQL returns the rows DuckDB computes over the same data."""

from __future__ import annotations

import pytest

from pnlforge import jobs
from pnlforge.plans.reference_sql import REFERENCE_SQL
from tests.compare import compare
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, name, folder):
    path = f"{data_root()}/{folder}"
    df = getattr(jobs, name)(spark, path)
    assert compare(df, path, REFERENCE_SQL[name]) == []
