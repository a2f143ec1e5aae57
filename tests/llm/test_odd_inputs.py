"""Large and repeated ids, long unbroken texts, clashing column names, and contained texts. All texts are made up for the test."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

from tickforge.llm import decontamination, fingerprints, jobs, ngram_join, phrase_dedup, pseudonyms, quality, suffix_dedup

PASSAGE = " ".join(f"w{i * i % 97}x{i}" for i in range(60))


@pytest.mark.parametrize("remove", [suffix_dedup.without_repeated_bytes, phrase_dedup.without_repeated_phrases])
def test_large_ids_stay_as_they_are_beside_repeated_rows(spark, remove):
    ids = [(1 << 60) + 1, (1 << 60) + 2, (1 << 62) + 1, -5, -5]
    rows = remove(spark.createDataFrame([(i, PASSAGE) for i in ids], "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in rows) == sorted(ids)
    assert sorted((len(r.kept) > 0, r.doc_id) for r in rows)[-1] == (True, -5) and sum(len(r.kept) > 0 for r in rows) == 1


def test_pseudonyms_of_a_long_unbroken_text_take_seconds(spark):
    text = "a" * 1_000_000 + " 2024-01-31 x@y.com+foo@bar.com"
    begun = time.time()
    found = pseudonyms.pseudonymise(spark.createDataFrame([(1, text)], "doc_id long, text string"), "k").first()
    assert found.n_pseudonyms == 3 and found.text.startswith("a" * 1_000_000 + " ") and "@bar.com" not in found.text
    assert time.time() - begun < 30


def test_without_a_setting_each_session_has_a_key_of_its_own(spark):
    one, two = spark.newSession(), spark.newSession()
    assert len(jobs.pseudonym_key(one)) == 64 and jobs.pseudonym_key(one) == jobs.pseudonym_key(one) != jobs.pseudonym_key(two)


def test_columns_with_the_names_that_stages_use_stay(spark):
    names = ["quality", "rated", "hits", "_row", "_ROW_", "component_id"]
    rows = [(i, f"{PASSAGE} {'more ' * i}", *[f"{n}{i}" for n in names]) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"`{n}` string" for n in names))
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([("a", "nothing like it"), ("b", "nor this")], "item_id string, text string")
    for kept in (quality.of_good_quality(docs, labels), decontamination.without_contaminated(docs, items), decontamination.without_contaminated(docs, items, shard_bytes=9)):
        assert sorted(tuple(r) for r in kept.collect()) == rows
    assert [tuple(r) for r in ngram_join.without_similar(docs).collect()] == rows[:1]


def test_contained_texts_and_merged_fingerprints(spark):
    rng = random.Random(1)
    prose = lambda n: " ".join(str(rng.randrange(10**6)) for _ in range(n))
    rows = [(part, f"{prose(n)} {part} {prose(50)}", f"{part} {prose(3)}") for n in (0, 300) for part in (prose(k) for k in (1, 3, 6, 9, 40, 200))]
    rows += [("", "some words", ""), ("a b", "a b", "c d")]
    sketches = spark.createDataFrame(rows, "part string, whole string, other string").select(*[fingerprints.sketch(F.col(c)).alias(c) for c in ("part", "whole", "other")])
    part, whole, other = map(F.col, ("part", "whole", "other"))
    found = sketches.select("*", fingerprints.containment(part, whole).alias("inside"), fingerprints.merged(part, fingerprints.merged(whole, other)).alias("all")).collect()
    unsigned = lambda h: h % (1 << 64)
    for r in found:
        low = [h for h in r.part if unsigned(h) < 1 << 62]
        assert len(r.part) == 1 or low == r.part
        assert r.inside == (1.0 if low or not r.part or r.part == r.whole else None)
        every = {h for h in [*r.part, *r.whole, *r.other]}
        assert r.all == (sorted(h for h in every if unsigned(h) < 1 << 62) or [min(every, key=unsigned)])
    assert sum(r.inside == 1.0 for r in found) >= 6
