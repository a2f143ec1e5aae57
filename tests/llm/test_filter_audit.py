"""The filter interaction audit against playing every order step by step. All texts are made up for the test."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from tickforge.llm.filter_audit import filter_interactions, shapley_weights, text_failures
from tickforge.llm.filter_audit_sql import FILTER_INTERACTION_AUDIT_SQL

TEXTS = [None, "", " \n", "plain words", "A SHOUT", "a | table", "go " * 300, "go " * 300, " ".join(map(str, range(250))), "Ünï #tag", "a | table", "plain words"]


def test_shapley_weights_are_those_of_all_orders():
    one, two = shapley_weights(2)
    assert one == [0, 1, -1, 1] and two == [0, -1, 1, 1]
    assert [sum(row[s] for row in shapley_weights(4)) for s in range(16)] == [0] * 15 + [24]


def test_audit_equals_playing_every_order(spark):
    docs = [(i // 2 if i > 9 else i, t, ["en", None, ""][i % 3], "own") for i, t in enumerate(TEXTS)] + [(3, "plain words", "en", "own")]
    labels = [(1, 1, 0), (3, 1, 1), (3, 0, None), (6, None, 1), (7, 1, 1), (99, 1, 1)]
    failures = text_failures(spark.createDataFrame(docs, "doc_id long, text string, lang string, fails string"), "lang")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    found = filter_interactions(failures.join(marks, "doc_id", "left"), "ABCDE", ["good", "toxic"])

    con = duckdb.connect()
    con.execute("create table documents (doc_id bigint, text varchar, lang varchar)")
    con.executemany("insert into documents values (?, ?, ?)", [d[:3] for d in docs])
    con.execute("create table labels (doc_id bigint, quality int, toxic int)")
    con.executemany("insert into labels values (?, ?, ?)", [(1, 1, 0), (3, 1, 1), (6, None, 1), (7, 1, 1), (99, 1, 1)])
    wanted = con.execute(FILTER_INTERACTION_AUDIT_SQL)
    assert found.columns == [c[0] for c in wanted.description]
    assert {tuple(r) for r in found.collect()} == set(wanted.fetchall())


@pytest.mark.parametrize("schema", ["doc_id long, text string, lang string"])
def test_no_documents_give_no_rows(spark, schema):
    failures = text_failures(spark.createDataFrame([], schema), "lang")
    assert filter_interactions(failures, "ABCDE", []).count() == 0


def test_rows_without_an_id_are_never_repeats(spark):
    rows = text_failures(spark.createDataFrame([(None, "same", "en"), (None, "same", "en"), (4, "same", "en"), (5, "same", "en")], "doc_id long, text string, lang string"), "lang")
    assert sorted((r.doc_id or 0, r.fails >> 4) for r in rows.collect()) == [(0, 0), (0, 0), (4, 0), (5, 1)]
