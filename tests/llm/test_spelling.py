"""Spelling variants against comparing all pairs of words. All words are made up for the test."""

from __future__ import annotations

import random

import pytest

from tickforge.llm import spelling

SCHEMA = "word string, n int, form int"


def edits(a: str, b: str) -> int:
    """Levenshtein distance."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def made_up_words() -> list[str]:
    """Words one to three edits apart, rare and frequent, short and very long."""
    rng = random.Random(3)
    made = []
    for stem in ["harbour", "telephone", "écoleß", "abcde", "zzzzz" * 60, "minimum"]:
        made += [stem] * rng.randint(20, 60)
        for _ in range(25):
            word = stem
            for _ in range(rng.randint(1, 3)):
                at = rng.randrange(len(word))
                word = word[:at] + rng.choice(["", "e", "q", "é" + word[at]]) + word[at + 1 :]
            made += [word] * rng.randint(1, 12)
    return made


def by_all_pairs(words: list[str]) -> set[tuple]:
    counts = {w: words.count(w) for w in set(words) if len(w) >= 5 and words.count(w) >= 3}
    near = {w: [o for o in counts if abs(len(o) - len(w)) < 2 and edits(w, o) == 1] for w in counts}
    best = {w: min(o, key=lambda x: (-counts[x], x)) for w, o in near.items() if o}
    form = {w: b for w, b in best.items() if counts[b] >= 2 * counts[w]}
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return rows


@pytest.mark.parametrize("shard_words", [spelling.SHARD_WORDS, 4])
def test_variants_equal_those_of_all_pairs(spark, monkeypatch, shard_words):
    monkeypatch.setattr(spelling, "SHARD_WORDS", shard_words)
    words = made_up_words()
    found = spelling.spelling_variants(spark.createDataFrame([(w, 1, 2) for w in [*words, None, None, None]], SCHEMA).repartition(3))
    assert {tuple(r) for r in found.collect()} == by_all_pairs(words)


def test_no_words_give_no_rows(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Don't STOP, Élan2Go ÀB"), (2, None), (None, "x")], "doc_id long, text string")
    assert [(r.doc_id, r.word) for r in spelling.words_in(docs).collect()] == [(1, "don"), (1, "t"), (1, "stop"), (1, "Élan"), (1, "go"), (1, "Àb"), (None, "x")]


def test_one_edit():
    assert [spelling.one_edit_apart("abcd", b) for b in ["abcd", "abxd", "abd", "abcde", "xabcd", "bacd", "ab", "dcba"]] == [False, True, True, True, True, False, False, False]
