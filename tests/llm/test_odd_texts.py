"""Texts that no one writes but crawls contain: all empty, endless lines of dashes, thousands of secrets. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tickflow.llm import credentials, decontamination, language, licences, mixture, near_duplicates, perplexity, quality, repeats
from tickflow.session import configure

COLUMNS = "doc_id long, text string, lang string, source string, _row int"


@pytest.fixture(scope="module")
def blank(spark):
    rows = [(k, t, "en", "s", 1) for k, t in enumerate([None, "", " \n", "\t", None, ""])]
    return configure(spark).createDataFrame(rows, COLUMNS).coalesce(1)


def test_only_blank_texts(spark, blank):
    labels = blank.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    outs = [near_duplicates.near_duplicates(blank), repeats.remove_repeats(blank), mixture.mix_sources(blank), perplexity.judge_quality(blank),
            quality.score_quality(blank, quality.fit_quality(blank, labels)), language.identify_language(blank, language.fit_language(blank)),
            decontamination.find_benchmark_passages(blank, blank.withColumnRenamed("doc_id", "item_id"))]
    assert [out.count() for out in outs] == [6] * len(outs)
    assert near_duplicates.drop_near_duplicates(blank).count() == 6


def test_long_line_of_dashes(spark):
    files = configure(spark).createDataFrame([("a/x.md", "-" * 100_000), ("a/LICENSE", "." * 100_000 + " MIT License")], "path string, text string")
    assert {r.path: r.licence for r in licences.find_licences(files).collect()} == {"a/x.md": "MIT", "a/LICENSE": "MIT"}


def test_text_with_many_secrets(spark):
    # Secrets made up for the test.
    secret = lambda k: f"é password: abc{k:06d}"
    texts = [" ".join(map(secret, range(50_000))), " ".join(map(secret, range(600)))]
    rows = configure(spark).createDataFrame([(k, t, "en", "s", 1) for k, t in enumerate(texts)], COLUMNS)
    found = {r.doc_id: r.places for r in credentials.scan_credentials(rows).select("doc_id", F.transform("spans", lambda s: F.struct(s["start"], s["stop"])).alias("places")).collect()}
    assert all([tuple(p) for p in found[k]] == [(2 + 22 * j, 21 + 22 * j) for j in range(n)] for k, n in ((0, 50_000), (1, 600)))
    clean = {r.doc_id: r.text for r in credentials.redact_documents(rows).collect()}
    assert all(clean[k] == " ".join(["é password: [REDACTED]"] * n) for k, n in ((0, 50_000), (1, 600)))


def test_rows_with_one_id_are_judged_one_by_one(spark):
    rows = configure(spark).createDataFrame([(5, "some words of a text", "en", "s", 1), (5, None, "en", "s", 1), (None, "some words of a text", "en", "s", 1)], COLUMNS)
    assert sorted(map(str, map(tuple, near_duplicates.near_duplicates(rows).collect()))) == ["(5, 5)", "(5, 5)", "(None, None)"]


def test_a_column_named_like_a_row_number_is_only_data(spark):
    rows = configure(spark).createDataFrame([(1, "an innocent sentence here", "en", "s", 7), (2, "password: abcdef99", "en", "s", 7)], COLUMNS)
    assert {r.doc_id: (r.text, r._row) for r in credentials.redact_documents(rows).collect()} == {1: ("an innocent sentence here", 7), 2: ("password: [REDACTED]", 7)}


def test_mixture_of_rows_without_ids(spark):
    rows = configure(spark).createDataFrame([(None, f"word{k} " * 10, "en", "ab"[k % 2], 1) for k in range(1000)], COLUMNS)
    taken = {r.source_size * r.target: r.taken / r.target for r in mixture.mix_sources(rows).groupBy("target", "source_size").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()}
    assert len(taken) == 2 and all(abs(share - 1) < 0.02 for share in taken.values())


def test_benchmark_items_without_ids_are_cut_too(spark):
    words = " ".join(f"item{k}" for k in range(12))
    items = configure(spark).createDataFrame([(None, words)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"before {words} after", "en", "s", 1)], COLUMNS)
    row = decontamination.find_benchmark_passages(docs, items).first()
    assert [(s.start, s.stop) for s in row.spans] == [(1, 13)] and row["items"] == []
