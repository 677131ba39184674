"""Operators over small tables with NULLs, empty and repeated rows, clashing columns and no rows at all."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pnlforge.llm.contamination import find_contamination, remove_contamination
from pnlforge.llm.jaccard_join import keep_one_of_each
from pnlforge.llm.language import fit_languages, identify_languages
from pnlforge.llm.mixing import emit_mix, mix_sources
from pnlforge.llm.pii import find_personal_data, redact_personal_data
from pnlforge.llm.reply_trees import choose_paths, format_paths
from pnlforge.llm.secret_scan import find_secrets
from pnlforge.llm.vector_search import nearest_vectors

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"
LONG = " ".join(f"word{n}" for n in range(80))
ROWS = [  # made-up documents
    (1, LONG, "en", "a", 1, "x"), (2, LONG, None, "a", 1, None), (3, LONG + " end", "en", None, 1, "y"), (4, None, "en", "b", None, None),
    (5, "", None, None, 0, None), (6, "mail me@x.org", "de", "b", 13, None), (6, "mail me@x.org", "de", "b", 13, None), (7, "12 34", "de", "c", 5, None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_scans(spark, docs, nothing):
    items = spark.createDataFrame([(9, "word1 word2 word3"), (None, None)], "item_id long, text string")
    for table, rows in ((docs, 8), (nothing, 0)):
        assert find_personal_data(table).count() == find_secrets(table).count() == rows
        assert find_contamination(table, items).count() == identify_languages(table, fit_languages(table)).count() == rows
    redacted = redact_personal_data(docs)
    assert redacted.columns == docs.columns
    assert [tuple(r) for r in redacted.where("doc_id = 6").select("text", "n_chars").collect()] == [("mail [email]", 12)] * 2
    cleaned = {r.doc_id: r.text for r in remove_contamination(docs, items).collect()}
    assert "word1 word2" not in cleaned[1] and cleaned[6] == "mail me@x.org" and cleaned[4] is None
    assert identify_languages(docs, fit_languages(docs)).where("language.lang = 'und'").select("doc_id").distinct().count() == 3


def test_shards_of_items_find_the_same(spark, docs):
    items = spark.createDataFrame([(n, f"word{n} word{n + 1} word{n + 2}") for n in range(0, 40, 2)] + [(None, "12"), (None, "x org")], "item_id long, text string")
    rows = lambda found: sorted(map(str, found.select("doc_id", "contamination").collect()))
    assert rows(find_contamination(docs, items, clean=True, shard_bytes=150)) == rows(find_contamination(docs, items, clean=True))


def test_mix_reaches_capped_targets(spark, docs, nothing):
    mixed = mix_sources(docs)
    targets = {r.source: (r.source_size, r.target) for r in mixed.select("source", "source_size", "target").distinct().collect()}
    assert all(target <= 2 * size for size, target in targets.values())
    assert sum(t for _, t in targets.values()) == pytest.approx(1.5 * sum(s for s, _ in targets.values()))
    assert sorted(map(tuple, mix_sources(docs).select("doc_id", "copies").collect())) == sorted(map(tuple, mixed.select("doc_id", "copies").collect()))
    assert emit_mix(mixed).count() == mixed.agg(F.sum("copies")).first()[0] and mix_sources(nothing).count() == 0


def test_nearest_vectors(spark):
    rows = [(n, [float(n % 3 + 1), 1.0]) for n in range(9)] + [(20, None), (21, [0.0, 0.0]), (22, [1.0, None]), (23, [float("nan"), 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = [(r.rank, r.vec_id, r.score) for r in nearest_vectors(table, "vec_id = 0", 4).orderBy("rank").collect()]
    assert got == [(1, 2, 4.0), (2, 5, 4.0), (3, 8, 4.0), (4, 1, 3.0)]
    assert nearest_vectors(table.limit(0), "vec_id = 0").count() == 0
    # A hundred different vectors of equal score: the smallest ids are due.
    tied = spark.createDataFrame([(n, [1.0, (n * 37 % 101) / 7.0]) for n in range(1, 101)] + [(0, [1.0, 0.0])], table.schema)
    assert [r.vec_id for r in nearest_vectors(tied, "vec_id = 0", 20).orderBy("rank").collect()] == [*range(1, 21)]


def test_best_branch_of_a_reply_tree(spark):
    nodes = spark.createDataFrame(  # a made-up tree, a circle of parents and a lone node
        [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.9), (1, 4, 3, "user", None, 0.5),
         (2, 1, 2, "user", "x", 1.0), (2, 2, 1, "user", "y", 1.0), (3, 7, 5, None, "alone", None)],
        "tree_id long, node_id long, parent_id long, role string, text string, score double")
    got = {(r.tree_id, r.path): r.formatted for r in format_paths(choose_paths(nodes, 2)).collect()}
    assert got == {(1, 1): "### user: q</turn>\n### assistant: good</turn>\n### user: </turn>\n",
                   (1, 2): "### user: q</turn>\n### assistant: bad</turn>\n", (3, 1): "### : alone</turn>\n"}


def test_pipeline_keeps_clean_documents(spark, sf0001):
    docs = corpus_pipeline.known_languages(spark, spark.read.parquet(f"{sf0001}/documents.parquet"), sf0001)
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(setting, 777)
    assert corpus_pipeline.run(spark, sf0001).count() > 0
    assert spark.conf.get(setting) == "777"


def test_pipeline_without_labels_and_with_clashing_columns(spark, sf0001):
    extra = "language string, contamination string, pii string, component_id string"
    rows = [(n, f"number{n} " + " ".join(f"w{n}x{k}" for k in range(30)), None, "a", 1, "l", "c", "p", "i") for n in range(5)]  # made-up documents
    docs = spark.createDataFrame([*rows, (9, "12 34", None, "a", 1, "l", "c", "p", "i")], "doc_id long, text string, lang string, source string, n_chars long, " + extra)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
    assert sorted(r[0] for r in docs.collect()) == [0, 1, 2, 3, 4]
    assert docs.select("lang", "language", "contamination", "pii", "component_id").distinct().collect() == [(None, "l", "c", "p", "i")]


def test_repeated_ids_are_documents_of_their_own(spark):
    rows = [(1, LONG), (2, LONG), (2, "clean and short"), (3, "other"), (3, "other")]  # made-up documents
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.text for r in kept.collect()) == sorted([LONG, "clean and short", "other"])
