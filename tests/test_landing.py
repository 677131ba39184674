"""Landing ingest: parsing, quarantine, keyed first-row-wins load, streams and refresh.

All landing documents here are made up for the tests, including the
deliberately broken ones.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pnlforge import jobs, schemas
from pnlforge.sources.tables import Sources
from pnlforge.streaming import landing_stream
from tests.builders import golden_tables, write_tables

TS = dt.datetime


def _line(lid, amount, date="2026-03-05", currency="USD", **extra):
    rec = {"id": lid, "journal_id": "J4", "account_number": 10001, "account_code": "4000", "date": date,
           "currency": currency, "amount": amount, "ix_code": 1.74, "entity_code": "ENT1", "territory": "CZ",
           "business_unit": "BU1", "consolidation_group": "GroupA", "is_adjustment_entry": False,
           "is_manual": False}
    rec.update(extra)
    return rec


def landing_rows():
    doc1 = {
        "ledger": {"lines": [
            _line("L10", 10.0),
            _line("L1", 5.0, date="2026-02-01", currency="EUR"),
            {},
            _line(None, 1.0),
            _line("X" * 65, 1.0),
            _line("L20", 1.0, currency="EURO"),
            _line("L21", "n/a"),
            _line("L11", "123.40"),
            _line("L12", 7.0, memo="unknown field"),
            _line("L10", 99.0),
            _line("L13", 1.0, date="2025-11-20"),
        ]},
        "journal_entries": {"entries": [
            {"journal_id": "J4", "source_system": "BC", "posted_by": "api", "status": "posted",
             "posted_at": "2026-03-06 10:00:00"},
            {"journal_id": "J1", "source_system": "BC", "posted_by": "api", "status": "error",
             "posted_at": "2026-03-06 10:00:00"},
        ]},
        "fx_rates": {"rates": [{"month": "2026-03", "currency": "USD", "rate_to_eur": 1.10}]},
        "salesforce": {"customers": [
            {"id": "SF1", "is_deleted": False, "account_number": 10001, "name": "Renamed", "billing_country": "CZ"},
            {"id": "SF4", "is_deleted": False, "account_number": 12002, "name": "Hotel Four", "billing_country": "US"},
        ]},
    }
    doc3 = {"ledger": {"lines": [_line("L13", 2.0, date="2025-11-20"), _line("L14", 3.0)]}}
    return [
        (1, "landing/a.json", TS(2026, 3, 6, 12), json.dumps(doc1)),
        (2, "landing/b.json", TS(2026, 3, 7, 12), '{"ledger": {"lines": [{"id": "L99"'),
        (0, "landing/c.json", TS(2026, 3, 8, 12), json.dumps(doc3)),
    ]


@pytest.fixture(scope="module")
def landed(spark):
    t = golden_tables()
    t["landing_batches"] = landing_rows()
    return write_tables(spark, t)


def test_batch_load_first_row_wins(spark, landed):
    ledger = {r["id"]: r for r in jobs.load_landing_batches(spark, landed).collect()}
    assert sorted(ledger) == sorted([f"L{i}" for i in range(1, 10)] + ["L10", "L11", "L12", "L13", "L14"])
    assert ledger["L1"]["amount"] == 100.0
    assert ledger["L10"]["amount"] == 10.0
    assert ledger["L11"]["amount"] == 123.4
    assert ledger["L13"]["amount"] == 1.0


def test_quarantine_reasons(spark, landed):
    q = sorted((r["batch_id"], r["record_index"], r["reason"]) for r in
               jobs.quarantined_landing_records(spark, landed).collect())
    assert q == [(1, 3, "null_key"), (1, 4, "too_long"), (1, 5, "too_long"), (1, 6, "bad_value"),
                 (2, None, "invalid_json")]


def test_stream_equals_batch_and_resumes(spark, landed, tmp_path):
    rows = landing_rows()
    land = tmp_path / "landing"
    os.makedirs(land)
    out = str(tmp_path / "out")
    first, rest = rows[:1], rows[1:]
    spark.createDataFrame(first, schemas.LANDING_BATCHES).coalesce(1).write.parquet(str(land / "tmp1"))
    part = [f for f in os.listdir(land / "tmp1") if f.endswith(".parquet")][0]
    os.rename(land / "tmp1" / part, land / "landing_batches-1.parquet")
    landing_stream.stream_landing_batches(spark, landed, str(land), out)
    spark.createDataFrame(rest, schemas.LANDING_BATCHES).coalesce(1).write.parquet(str(land / "tmp2"))
    part = [f for f in os.listdir(land / "tmp2") if f.endswith(".parquet")][0]
    os.rename(land / "tmp2" / part, land / "landing_batches-2.parquet")
    streamed = landing_stream.stream_landing_batches(spark, landed, str(land), out)
    batch = jobs.load_landing_batches(spark, landed)
    assert Counter(map(tuple, streamed.collect())) == Counter(map(tuple, batch.collect()))


def _land(spark, rows, folder, name):
    """Put landing rows into ``folder`` as one file."""
    spark.createDataFrame(rows, schemas.LANDING_BATCHES).coalesce(1).write.parquet(f"{folder}/{name}")
    part = [f for f in os.listdir(f"{folder}/{name}") if f.endswith(".parquet")][0]
    os.rename(f"{folder}/{name}/{part}", f"{folder}/landing_batches-{name}.parquet")


def test_stream_job_matches_batch_job(spark, landed):
    got = jobs.stream_landing_batches(spark, landed).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, jobs.load_landing_batches(spark, landed).collect()))


def test_snapshot_diff(spark, landed):
    diff = {r["change"] for r in jobs.pnl_snapshot_diff(spark, landed).collect()}
    assert "added" in diff or "changed" in diff
    late = {(r["batch_id"], r["ledger_month"]): r["late_line_count"] for r in jobs.late_line_report(spark, landed).collect()}
    assert late == {(1, dt.date(2025, 11, 1)): 1, (1, dt.date(2026, 2, 1)): 1, (0, dt.date(2025, 11, 1)): 1}


def test_profile_and_json_paths(spark, landed):
    prof = {r["batch_id"]: r for r in jobs.landing_batch_profile(spark, landed).collect()}
    assert prof[1]["is_valid"] and prof[1]["line_count"] == 11 and prof[1]["customer_count"] == 2
    assert not prof[2]["is_valid"] and prof[2]["line_count"] is None
    assert prof[0]["rate_count"] == 0
    vals = {r["batch_id"]: r["value"] for r in jobs.landing_json_path(spark, landed).collect()}
    assert vals == {1: "10.0", 2: None, 0: "2.0"}
    keys = sorted((r["batch_id"], r["json_key"]) for r in jobs.landing_json_keys(spark, landed).collect())
    assert keys == [(0, "ledger"), (1, "fx_rates"), (1, "journal_entries"), (1, "ledger"), (1, "salesforce")]
    lines = sorted((r["batch_id"], r["json_key"]) for r in
                   jobs.landing_json_keys(spark, landed, ("ledger", "lines")).collect())
    assert lines[:3] == [(0, "0"), (0, "1"), (1, "0")] and len(lines) == 13


def test_export_round_trip(spark, sf0001):
    records = jobs.export_landing_json(spark, sf0001)
    for name in ("ledger", "journal_entries", "fx_rates"):
        schema = schemas.SOURCES[name]
        back = records.where(F.col("source_table") == name).select(
            F.from_json("record", schema, {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}).alias("r")).select("r.*")
        orig = Sources(spark, sf0001).raw(name)
        assert Counter(map(tuple, back.collect())) == Counter(map(tuple, orig.collect()))


def test_create_sources_is_create_if_absent(spark, tmp_path):
    from pnlforge.sources.catalog import create_sources

    first = create_sources(spark, "gl_test", str(tmp_path / "wh"))
    assert sorted(first) == sorted(schemas.SOURCES)
    assert create_sources(spark, "gl_test", str(tmp_path / "wh")) == []
    assert spark.table("gl_test.ledger").schema == schemas.LEDGER
