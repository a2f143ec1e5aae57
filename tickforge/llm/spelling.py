"""Group spelling variants: words that are one letter apart from a much more frequent word.

Words are arranged in a trie by how often letters occur in them: the first level
splits them by the count of the first group of letters, the next level by that of
the second group, and so on. Inserting, deleting or replacing one letter raises at
most one of these counts by one and lowers at most one by one. So a depth-first
search that may spend one surplus and one deficit on its way down reaches every
word that is one edit away; the words in the leaves it reaches are then compared
letter by letter.

One edit changes only one half of the longer of two near words. So words are dealt
over shards by both halves, each shard has a trie of its own, and near words meet
in at least one. A shard with too many words for one task is split at the first
levels of its trie: a word is then kept below one node, and searched for below
all those that its budget reaches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import compress, count, groupby, islice
from operator import ne

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.texts import cut_lineage, keyed, table
from tickforge.session import ship_package

RUN = "[A-Za-zÀ-ÿ]+"
FEWEST_LETTERS = 5
FEWEST_OCCURRENCES = 3
# A word is a variant of one that occurs so many times as often.
TIMES = 2

# Letters counted together, common ones alone; any other letter counts with the last group.
GROUPS = ["e", "a", "i", "n", "r", "s", "t", "o", "l", "u", "d", "c", "m", "pb", "gk", "fv", "hj", "yzwxq"]
LEAF_WORDS = 2
# Words in a shard; beyond MOST_SHARDS times as many words, shards grow with their number.
SHARD_WORDS = 16384
MOST_SHARDS = 4096
# Rows returned at a time.
ROWS = 10_000


class Letters(dict):
    """Each letter's place in GROUPS as a character, for str.translate."""

    def __missing__(self, letter: int) -> str:
        return chr(len(GROUPS))


LETTERS = Letters({ord(letter): chr(i + 1) for i, group in enumerate(GROUPS) for letter in group})
PLACES = [chr(i + 1) for i in range(len(GROUPS))]


def letter_counts(word: str) -> bytes:
    """The count of each letter group, plus one, in the order of the trie's levels. Counts from 254 on are alike."""
    places = word.translate(LETTERS)
    return bytes([min(places.count(p), 254) + 1 for p in PLACES])


def one_edit_apart(a: str, b: str) -> bool:
    """Whether two words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) == len(b):
        return sum(map(ne, a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    same = next(compress(count(), map(ne, a, b)), len(a))
    return a[same:] == b[same + 1 :]


def build_trie(words: list[tuple[bytes, str, int]], level: int = 0) -> dict | list:
    """Split words (letter counts, word, n) by the count at this level until few are left."""
    if len(words) <= LEAF_WORDS or level == len(GROUPS):
        return words
    parts: dict[int, list] = {}
    for word in words:
        parts.setdefault(word[0][level], []).append(word)
    return {count: build_trie(part, level + 1) for count, part in parts.items()}


def near_words(trie: dict | list, counts: bytes, word: str) -> Iterator[tuple[int, str]]:
    """Frequency and text of every word in the trie that is one edit away."""
    ahead = [(trie, 0, 1, 1)]
    while ahead:
        node, level, surplus, deficit = ahead.pop()
        if isinstance(node, list):
            for _, other, n in node:
                if one_edit_apart(word, other):
                    yield n, other
            continue
        same = counts[level]
        if same in node:
            ahead.append((node[same], level + 1, surplus, deficit))
        if surplus and same + 1 in node:
            ahead.append((node[same + 1], level + 1, 0, deficit))
        if deficit and same - 1 in node:
            ahead.append((node[same - 1], level + 1, surplus, 0))


def roots_of(word: str) -> Iterator[bytes]:
    """The roots of the tries that hold a word: by its first and its last half, with words up to its length or one more."""
    for size in (len(word), len(word) + 1):
        yield f"{size}<{word[: size // 2]}".encode() + b"\0"
        yield f"{size}>{word[size // 2 - size :]}".encode() + b"\0"


def shards_within_reach(split: frozenset[bytes], root: bytes, counts: bytes) -> Iterator[tuple[bytes, bool]]:
    """Each node below a root that is not split and that the budget reaches, and whether it is the word's own."""
    ahead = [(root, 0, 1, 1)]
    while ahead:
        node, level, surplus, deficit = ahead.pop()
        if node not in split or level == len(counts):
            yield node, bool(surplus and deficit)
            continue
        same = counts[level]
        ahead.append((node + bytes([same]), level + 1, surplus, deficit))
        if surplus and same < 255:
            ahead.append((node + bytes([same + 1]), level + 1, 0, deficit))
        if deficit and same > 1:
            ahead.append((node + bytes([same - 1]), level + 1, surplus, 0))


def nearest_in_shard(shard: bytes, rows: list[tuple[bytes, bool, str, int]]) -> Iterator[tuple[str, int, int, str]]:
    """Words with near ones in this shard: the word, their number, and the most frequent one after its negative frequency.

    Near words that meet in several shards count in one: that of the longer
    word's length, and by the last half only if their first halves differ.
    """
    if len(rows) == 1:
        return
    root = shard.split(b"\0")[0].decode()
    size = int(root.replace(">", "<").split("<")[0])
    first = size // 2 if root.startswith(f"{size}>") else None
    words = [(letter_counts(word), word, n, own) for _, own, word, n in rows]
    trie = build_trie([(counts, word, n) for counts, word, n, own in words if own])
    for counts, word, _, _ in words:
        near = [(-n, other) for n, other in near_words(trie, counts, word) if max(len(word), len(other)) == size and (first is None or word[:first] != other[:first])]
        if near:
            yield word, len(near), *min(near)


def nodes_to_split(words: DataFrame, limit: int) -> frozenset[bytes]:
    """Nodes with more than about ``limit`` words; on each level, there are at most four for every ``limit`` words.

    A task leaves out nodes that hold few of its words, so a node with up to
    twice the limit may be missed.
    """
    few = limit // max(1, words.rdd.getNumPartitions())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ahead = [(root, letter_counts(word)) for batch in batches for word in batch.column("word").to_pylist() for root in roots_of(word)]
        for level in range(len(GROUPS)):
            sizes = Counter(root + counts[:level] for root, counts in ahead)
            large = {node: n for node, n in sizes.items() if n > few}
            if not large:
                break
            yield table({"node": pa.array(list(large), pa.binary()), "words": list(large.values())})
            ahead = [(root, counts) for root, counts in ahead if root + counts[:level] in large]

    found = words.select("word").mapInArrow(measure, "node binary, words long").groupBy("node").agg(F.sum("words").alias("words"))
    return frozenset(bytes(row["node"]) for row in found.where(F.col("words") > limit).collect())


def nearest_words(words: DataFrame) -> DataFrame:
    """For each of the distinct ``word`` with a near one: ``n_near``, and the near one of largest ``n`` (ties: the first in order)."""
    ship_package(words.sparkSession)
    split = nodes_to_split(words, max(SHARD_WORDS, words.count() // MOST_SHARDS))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("word").to_pylist()
            reached = [(i, *shard) for i, word in enumerate(texts) for root in roots_of(word) for shard in shards_within_reach(split, root, letter_counts(word))]
            at, shard, own = map(list, zip(*reached)) if reached else ([], [], [])
            rows = batch.take(pa.array(at, pa.int64()))
            yield table({"shard": pa.array(shard, pa.binary()), "own": pa.array(own, pa.bool_()), "word": rows.column("word"), "n": rows.column("n")})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[batch.column(c).to_pylist() for c in ("shard", "own", "word", "n")]))
        found = (row for shard, members in groupby(rows, key=lambda row: row[0]) for row in nearest_in_shard(shard, list(members)))
        while some := list(islice(found, ROWS)):
            yield table(dict(zip(("word", "n_near", "rank", "near"), map(list, zip(*some)))))

    dealt = words.select("word", "n").mapInArrow(deal, "shard binary, own boolean, word string, n long")
    found = dealt.repartition("shard").sortWithinPartitions("shard").mapInArrow(search, "word string, n_near long, rank long, near string")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("rank", "near")).alias("best"))
    return best.selectExpr("word", "n_near", "-best.rank as near_n", "best.near as near")


def last_of_chain(links: DataFrame) -> DataFrame:
    """Follow each ``word`` over its ``form`` to the last one, as ``root``; every pass doubles the steps taken."""
    links = cut_lineage(links.select("word", F.col("form").alias("root")))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if not moved.where("moved").head(1):
            return links
        links = moved.drop("moved")


def words_in(docs: DataFrame) -> DataFrame:
    """One row per run of letters in the whole texts: ``doc_id`` and ``word``, with A to Z in lower case. Null texts have none."""
    runs = keyed(docs).select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("word"))
    plain = F.octet_length("word") == F.length("word")
    latin = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return runs.select("doc_id", F.when(plain, F.lower("word")).otherwise(latin).alias("word"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """Find the usual form of every word, from one row per occurrence in the column ``word``.

    Words count from FEWEST_LETTERS letters and FEWEST_OCCURRENCES occurrences on.
    Returns ``word``, ``form`` (its most frequent near word, if that is at least
    TIMES as frequent; else null), ``root`` (the last word when following forms),
    ``n``, ``n_near`` and ``form_n``. Null words and other columns are ignored; an
    empty table gives an empty result.
    """
    long_enough = words.where(F.length("word") >= FEWEST_LETTERS)
    counted = cut_lineage(long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= FEWEST_OCCURRENCES))
    nearest = counted.join(nearest_words(counted), "word", "left")
    usual = F.col("near_n") >= TIMES * F.col("n")
    formed = cut_lineage(nearest.select("word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("near_n")).alias("form_n")))
    roots = last_of_chain(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
