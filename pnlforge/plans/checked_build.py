"""Build the models in order, check each, and publish nothing that depends on a model whose checks fail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlforge.plans import models, suite
from pnlforge.sources.sinks import publish_version
from pnlforge.sources.tables import Sources

#: The models that are stored, in the order in which they are built, and what each is built from.
BUILT_FROM = {
    "int_ledger_posted_eur": ["stg_ledger", "stg_journal_entries", "stg_fx_rates", "stg_accounts", "stg_salesforce_customers"],
    "fct_pnl_monthly": ["int_ledger_posted_eur"],
}
RESULT = "model string, status string, row_count long, failed_checks array<string>, blocked_by array<string>"


def build_checked_models(src: Sources, out: str, tolerated_share: float = 0.02) -> DataFrame:
    """One row per model: published, failed (its checks) or skipped (``blocked_by`` a model that isn't published).

    A check fails when more than ``tolerated_share`` of the model's rows break it. The line model and the
    fact are written to ``out`` as candidates first; only those that pass become the newest version there.
    Staging models are renamed source columns and are published as temporary views.
    """
    spark, frames, results = src.spark, suite.staging_models(src), []

    def checked(model: str, frame: DataFrame) -> bool:
        rows = frame.count()
        faults = suite.column_checks(frames, model).where(F.col("failures") > tolerated_share * rows)
        failed = sorted(f"{r.check_name} {r.column_name}" for r in faults.collect())  # at most the declared checks
        results.append((model, "failed" if failed else "published", rows, failed, []))
        return not failed

    published = {model for model, frame in list(frames.items()) if checked(model, frame)}
    for model in published:
        frames[model].createOrReplaceTempView(model)
    for model, parents in BUILT_FROM.items():
        blocked = sorted({*parents} - published)
        if blocked:
            results.append((model, "skipped", None, [], blocked))
            continue
        frame = models.posted_lines_eur(src) if model == "int_ledger_posted_eur" else models.pnl_monthly(frames["int_ledger_posted_eur"])
        frames[model] = spark.read.parquet(publish_version(frame, f"{out}/_candidates/{model}"))
        if checked(model, frames[model]):
            publish_version(frames[model], f"{out}/{model}", "pnl_month" if model == "fct_pnl_monthly" else None)
            published.add(model)
    return spark.createDataFrame(results, RESULT)
