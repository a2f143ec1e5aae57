"""Audit how text filters interact: what each removes in every order, and its fair share of the removals.

What a set of filters (a coalition) removes doesn't depend on their order. So
documents are only counted by which filters they fail, and the removals of all
coalitions follow from these counts. The removals of a step in any order are
the difference of two coalitions. A filter's Shapley value, its removals
averaged over all orders, is found by least squares: of all ways to give each
filter a fixed share, so that all shares add up to the total, it is the one that
fits the removals of the coalitions best under the Shapley kernel. The equations
are solved once in rationals, for any removals, so values are exact.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEWEST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
MARKUP_SIGNS = "[#$%&*|]"
SPACES = r"[\x20\x09-\x0D]+"


def shapley_weights(filters: int) -> list[list[int]]:
    """For each filter, the weight of every coalition's removals in its Shapley value times ``filters`` factorial.

    Coalition ``s`` holds filter ``i`` when bit ``i`` of ``s`` is set. The rows of
    the normal equations are one for each filter and one that makes the shares
    add up to the removals of all filters together.
    """
    every = (1 << filters) - 1
    kernel = {s: Fraction(filters - 1, comb(filters, s.bit_count()) * s.bit_count() * (filters - s.bit_count())) for s in range(1, every)}
    rows = []
    for i in range(filters):
        mine = {s: k for s, k in kernel.items() if s >> i & 1}
        shares = [sum((k for s, k in mine.items() if s >> j & 1), Fraction(0)) for j in range(filters)]
        rows.append([*shares, Fraction(1), *[mine.get(s, Fraction(0)) for s in range(every + 1)]])
    rows.append([*[Fraction(1)] * filters, Fraction(0), *[Fraction(s == every) for s in range(every + 1)]])
    for i in range(filters + 1):
        pivot = next(r for r in range(i, filters + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(filters + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [[int(x * factorial(filters)) for x in row[filters + 1 :]] for row in rows[:filters]]


def filter_interactions(failures: DataFrame, filters: str, marks: list[str], part: str = "part") -> DataFrame:
    """What each filter removes at each step of every order of ``filters``, within each ``part``.

    ``failures`` has one row per document: ``part``, ``fails`` (bit ``i`` is set
    when it fails filter ``i`` of ``filters``, one letter each) and a boolean
    column for each name in ``marks``. Returns per part, ``filter_order`` and
    ``step`` (from 1): ``kept`` after the step, ``removed`` by it, ``redundant``
    (failing its filter but removed earlier), ``unique_fails`` (failing no other
    filter), ``<mark>_lost`` (removed by it and marked), and ``shapley``, the
    filter's removals summed over all orders. An empty table gives no rows. The
    number of orders is a factorial, so this is for a handful of filters.
    """
    every = (1 << len(filters)) - 1
    counts = failures.groupBy(part, "fails").agg(F.count("*").alias("documents"), *[F.count_if(m).alias(m) for m in marks])
    # What each coalition removes, as one array by coalition.
    lost = lambda n: ", ".join(f"sum(if(fails & {s} != 0, `{n}`, 0))" for s in range(every + 1))
    removals = counts.groupBy(part).agg(F.sum("documents").alias("total"), *[F.expr(f"array({lost(n)})").alias(n) for n in ("documents", *marks)])
    shares = ", ".join(" + ".join(f"{w} * documents[{s}]" for s, w in enumerate(row) if w) for row in shapley_weights(len(filters)))

    orders = " ".join(map("".join, permutations(filters)))
    steps = removals.withColumn("shares", F.expr(f"array({shares})")).withColumn("filter_order", F.explode(F.split(F.lit(orders), " ")))
    steps = steps.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    holds = lambda test: F.expr(" + ".join(f"if(instr(filter_order, '{letter}') {test} step, {1 << i}, 0)" for i, letter in enumerate(filters)))
    steps = steps.withColumn("own", holds("=")).withColumn("before", holds("<")).withColumn("after", holds("<="))
    return steps.selectExpr(
        f"`{part}`",
        "filter_order",
        "step",
        "total - documents[after] as kept",
        "documents[after] - documents[before] as removed",
        "documents[own] - documents[after] + documents[before] as redundant",
        f"documents[{every}] - documents[{every} - own] as unique_fails",
        *[f"`{m}`[after] - `{m}`[before] as `{m}_lost`" for m in marks],
        f"shares[instr('{filters}', substr(filter_order, step, 1)) - 1] as shapley",
    )


def text_failures(docs: DataFrame, part: str) -> DataFrame:
    """Which of five filters each text fails: per row ``doc_id``, ``part`` and ``fails``, bits in the order ABCDE.

    A: too few words. B: too few of them distinct. C: too many capitals. D: signs
    of markup or tables. E: the text is that of a smaller ``doc_id``. Null texts
    and parts are empty; other columns are ignored. Repeated rows have the same
    ``doc_id``, so none of them fails E for another; a row without an id is never
    a repeat. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"))
    same = F.sha2("text", 256).alias("digest")
    firsts = docs.select("doc_id", same).groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    words = F.array_remove(F.split("text", SPACES), "").alias("words")
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    shouting = 100 * capitals > MOST_CAPITALS_PERCENT * F.length("text")
    read = docs.select("doc_id", "part", same, words, shouting.alias("c"), F.col("text").rlike(MARKUP_SIGNS).alias("d"))
    few = F.size("words") < FEWEST_WORDS
    alike = 100 * F.size(F.array_distinct("words")) < LEAST_DISTINCT_PERCENT * F.size("words")
    alone = few.cast("int") + alike.cast("int") * 2 + F.col("c").cast("int") * 4 + F.col("d").cast("int") * 8
    judged = read.select("doc_id", "part", "digest", alone.alias("alone")).join(firsts, ["doc_id", "digest"], "left")
    repeat = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return judged.select("doc_id", "part", (F.col("alone") + repeat.cast("int") * 16).alias("fails"))
