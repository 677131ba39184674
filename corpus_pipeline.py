"""Prepare a training corpus: known languages, no copies, no test items, no personal data, mixed by source.

Each stage takes ``(spark, docs, source_dir)``. Its result is written as Parquet
and read back before the next stage starts, so a stage never repeats the work of
the ones before it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlforge.llm.contamination import remove_contamination
from pnlforge.llm.jaccard_join import keep_one_of_each
from pnlforge.llm.language import UNKNOWN, fit_languages, identify_languages
from pnlforge.llm.mixing import emit_mix, mix_sources
from pnlforge.llm.pii import redact_personal_data
from pnlforge.llm.tables import read_table
from pnlforge.session import new_run_dir


COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def other_columns_aside(stage: Callable) -> Callable:
    """Run ``stage`` with all columns but those of documents packed into one, so that none clashes with what it adds."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in COLUMNS]
        if not others:
            return stage(spark, docs, source_dir)
        packed = docs.select(*[c for c in COLUMNS if c in docs.columns], F.struct(*[F.col(f"`{c}`") for c in others]).alias("_others"))
        done = stage(spark, packed, source_dir)
        return done.select(*[F.col("_others")[c].alias(c) if c in others else F.col(c) for c in docs.columns])

    return run_stage


@other_columns_aside
def known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without a letter or in no known language; fill in missing languages.

    If no document has a language, only those without a letter go.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model).where(f"language.lang <> '{UNKNOWN}'")
    return found.selectExpr(*("coalesce(lang, language.lang) as lang" if c == "lang" else f"`{c}`" for c in docs.columns))


@other_columns_aside
def without_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return keep_one_of_each(docs)


@other_columns_aside
def without_test_items(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut benchmark passages out; drop documents that mostly consist of them."""
    return remove_contamination(docs, read_table(spark, source_dir, "benchmark"))


@other_columns_aside
def without_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    return redact_personal_data(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share."""
    return emit_mix(mix_sources(docs))


STAGES = [
    ("language ID", known_languages),
    ("n-gram Jaccard join", without_copies),
    ("benchmark decontamination", without_test_items),
    ("personal data", without_personal_data),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; stage results stay in a new folder below the checkpoint folder."""
    folder, arrow_rows = new_run_dir(spark, "corpus"), spark.conf.get(ARROW_ROWS)
    docs = read_table(spark, source_dir, "documents")
    try:
        for number, (_, stage) in enumerate(STAGES, 1):
            stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
            docs = spark.read.parquet(f"{folder}/{number}")
    finally:
        spark.conf.set(ARROW_ROWS, arrow_rows)  # the operators lower it for long texts
    return docs
