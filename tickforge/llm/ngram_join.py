"""Link documents whose word shingles overlap, by a size-aware join.

Every text becomes its set of distinct five-word shingles. If two sets are
similar enough, the first few shingles of both (in one global order, common
ones last) have shingles in common. Small sets meet on fixed-size subsets of
those first shingles, which few unrelated texts share; for large sets there
would be too many subsets, so they meet on the inverted lists of single
shingles. The boundary between the two is where the summed cost is least.
Every candidate pair is then checked on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.llm.components import connected_components
from tickforge.llm.texts import LOWER, ROW, blocks, cut_lineage, free_name, keyed, lists, mix, numbered, only_ids, shingle_hashes, slices, table, without_ids, word_hashes, word_spans

SHINGLE_WORDS = 5
PERCENT = 75
# Shingles known to be common; they come last in the global order. Any order gives the same links.
COMMON = 500_000
# What is kept of a key; lists that then have the same one are compared together.
KEY_BITS = (1 << 48) - 1
# Largest set size that may be handled by subsets of two.
MOST_SUBSETS = 64

# Longs in the short bitmap that the entries of a list carry.
MARKS = 32
# In the join each long is a column of its own, never null: otherwise the comparison becomes too long for the JVM to compile.
MARK_COLUMNS = [f"mark_{i}" for i in range(MARKS)]
# A list is dealt over tasks in parts of about this many members; every two parts meet in one place.
PART = 4096

SETS = "doc_id long, n_shingles long, set_a long, set_b long, first array<long>, compared long, bits binary, marks array<long>"


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of every text."""
    for first, data, offsets in blocks(column):
        starts, ends, firsts = word_spans(data, offsets)
        hashes, cuts = shingle_hashes(word_hashes(LOWER[data], starts, ends), firsts, SHINGLE_WORDS)
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            yield first + i, np.unique(hashes[a:b])


def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles held by at least four texts of a batch, with their number of texts."""
    for batch in slices(batches):
        sets = [s for _, s in shingle_sets(batch.column("text"))]
        values, counts = np.unique(np.concatenate(sets) if sets else np.zeros(0, np.uint64), return_counts=True)
        yield table({"shingle": values[counts >= 4].view(np.int64), "texts": counts[counts >= 4].astype(np.int64)})


def first_shingles(size: int, percent: int) -> int:
    """How many first shingles two similar sets need to share one of them."""
    return size - -(-percent * size // 100) + 1


def parities(shingles: np.ndarray, bits: int) -> np.ndarray:
    """Whether the number of shingles that fall on each of ``bits`` places, a power of two, is odd.

    A shingle that only one of two sets has turns one place over. Those that both
    have turn none, however full the places are.
    """
    return np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) % 2 == 1


def bitmap(shingles: np.ndarray) -> bytes:
    """Parities of a set on two to four places for each shingle."""
    size = 1 << max(5, (max(1, len(shingles)) - 1).bit_length() - 2)
    return np.packbits(parities(shingles, 8 * size)).tobytes()


def short_bitmaps(sets: list[np.ndarray]) -> pa.Array:
    """A bitmap of the same length for every set, as longs."""
    marks = np.zeros((len(sets), 64 * MARKS), bool)
    for row, s in zip(marks, sets):
        row[:] = parities(s, 64 * MARKS)
    return lists(np.packbits(marks, axis=1).reshape(-1).view(np.int64), np.arange(len(sets) + 1) * MARKS)


def least_difference(a: bytes, b: bytes) -> int:
    """A number that the shingles of only one of two sets can't fall below, from their bitmaps."""
    rows = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    return int(np.bitwise_count(rows[0] ^ np.bitwise_xor.reduce(rows[1].reshape(-1, len(rows[0])), axis=0)).sum())


def set_writer(common: np.ndarray, ranks: np.ndarray, percent: int):
    """Sets with two sums that identify them, their first shingles (one more than needed to share one,
    so that similar sets share two), and the length of the lists that those needed to share one are in."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            size, a, b, first, compared, bits, sets = [], [], [], [], [], [], []
            for _, s in shingle_sets(batch.column("text")):
                rank = np.zeros(len(s), np.int64)
                if len(common):
                    at = np.minimum(np.searchsorted(common, s), len(common) - 1)
                    rank = np.where(common[at] == s, ranks[at], 0)
                order = np.lexsort((s, rank)) if rank.any() else slice(None)
                needed = first_shingles(len(s), percent) if len(s) > 2 else 0  # smaller sets are only like equal ones
                size.append(len(s))
                a.append(s.sum(dtype=np.uint64))
                b.append(mix(s + np.uint64(99)).sum(dtype=np.uint64))
                first.append(s[order][: needed + 1 if needed else 0])
                compared.append(rank[order][:needed].sum())
                bits.append(bitmap(s))
                sets.append(s)
            yield table({"doc_id": batch.column("doc_id"), "n_shingles": np.array(size, np.int64), "set_a": np.array(a, np.uint64).view(np.int64), "set_b": np.array(b, np.uint64).view(np.int64), "first": lists(np.concatenate([*first, np.zeros(0, np.uint64)]).view(np.int64), np.cumsum([0, *map(len, first)])), "compared": np.array(compared, np.int64), "bits": pa.array(bits, pa.binary()), "marks": short_bitmaps(sets)})

    return write


def choose_boundary(sizes: dict[int, tuple[int, int]], percent: int = PERCENT) -> int:
    """The set size up to which subsets of two cost less than inverted lists.

    ``sizes`` has, for each set size up to MOST_SUBSETS, the number of sets and
    the summed length of the lists that their first shingles are in. A set with
    ``p`` first shingles makes p * (p + 1) / 2 subsets, or ``p`` entries and a
    comparison with each set in their lists.
    """
    best, least, total = 0, 0.0, 0.0
    for size in range(3, MOST_SUBSETS + 1):
        count, compared = sizes.get(size, (0, 0))
        p = first_shingles(size, percent)
        total += count * p * (p + 1) / 2 - count * p - compared
        if total < least:
            best, least = size, total
    return best


def join_keys(boundary: int, percent: int) -> Column:
    """Subsets of two for sets up to the boundary, single shingles beyond it, both for those that may link across it."""
    first, size = F.col("first"), F.col("n_shingles")
    none = F.array().cast("array<long>")
    pairs = F.flatten(F.transform(first, lambda x, i: F.transform(F.slice(first, i + 2, F.size(first)), lambda y: F.xxhash64(F.least(x, y), F.greatest(x, y)))))
    single = F.slice(first, 1, F.greatest(F.size(first) - 1, F.lit(0)))
    return F.concat(F.when(size > boundary, single).otherwise(none), F.when(size <= boundary * 100 // percent, pairs).otherwise(none))


def possible(percent: int):
    """Pairs that may be similar enough by their bitmaps; this drops no pair that is."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            most = (batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()) * (100 - percent) // (100 + percent)
            found = [least_difference(a, b) <= m for a, b, m in zip(batch.column("bits_a").to_pylist(), batch.column("bits_b").to_pylist(), most)]
            yield batch.select(["a", "b"]).filter(pa.array(found, pa.bool_()))

    return check


def verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose whole shingle sets are similar enough: first by bitmaps, then by the sets themselves."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            parts = [s for _, s in shingle_sets(batch.column("text"))]
            yield table({"doc": batch.column("doc_id"), "shingles": lists(np.concatenate([*parts, np.zeros(0, np.uint64)]).view(np.int64), np.cumsum([0, *map(len, parts)]))})

    bits = only_ids(sets.select("doc_id", "n_shingles", "bits"), pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    pairs = pairs.join(bits.toDF("a", "size_a", "bits_a"), "a").join(bits.toDF("b", "size_b", "bits_b"), "b")
    pairs = cut_lineage(pairs.mapInArrow(possible(percent), "a long, b long").distinct())
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b"))
    whole = only_ids(docs, wanted).mapInArrow(write, "doc long, shingles array<long>")
    both = pairs.join(whole.toDF("a", "of_a"), "a").join(whole.toDF("b", "of_b"), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def shared_lists(entries: DataFrame, sizes: DataFrame) -> DataFrame:
    """Lists of several documents (key, doc_id), each with its smallest id as ``head``, and the set sizes of both.

    The entries are by far the most rows of the join, so they are shuffled once:
    counting a list and reading its members use the same shuffle. For that both
    must ask for the same rows, so nulls are dropped before it.
    """
    entries = entries.where("key is not null and doc_id is not null").repartition("key")
    # Shingles of one passage have lists with the same members; one list of them is enough.
    # Sums tell lists apart even if an entry is there twice.
    code = F.xxhash64("doc_id")
    halves = [F.sum(code.bitwiseAND(0xFFFFFFFF)).alias("low"), F.sum(F.shiftright(code, 32)).alias("high")]
    found = entries.groupBy("key").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last"), F.count("*").alias("n"), *halves).where("head < last")
    chosen = found.groupBy("head", "n", "low", "high").agg(F.min("key").alias("key")).select("key", "head")
    return entries.join(chosen, "key").distinct().join(sizes, "doc_id").join(sizes.toDF("head", "head_size"), "head")


def across_groups(lists_: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) within a list, of different components, that may be similar enough by sizes and short bitmaps.

    A shingle that only one of two sets has changes one bit, so sets whose
    bitmaps differ in more bits than similar sets may differ in shingles are
    passed over inside the join; no similar pair is. Both sides of the join are
    the same table, which is shuffled once.
    """
    mixed = lists_.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.ceil(F.count("*") / PART).cast("int").alias("parts")).where("lo != hi")
    members = lists_.join(mixed.select("key", "parts"), "key").withColumn("part", F.expr("pmod(hash(doc_id), parts)"))
    dealt = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).join(marks, ["doc_id", "n_shingles"])
    dealt = dealt.select("key", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"), "part", "doc_id", "n_shingles", "component", *MARK_COLUMNS)
    x, y = (dealt.select("key", "p", "q", *[F.col(c).alias(f"{c}_{side}") for c in dealt.columns[3:]]) for side in "xy")
    differing = " + ".join(f"bit_count({m}_x ^ {m}_y)" for m in MARK_COLUMNS)
    met = x.join(y, ["key", "p", "q"]).where(
        f"component_x < component_y and (p = q or part_x != part_y)"
        f" and n_shingles_x * 100 >= {percent} * n_shingles_y and n_shingles_y * 100 >= {percent} * n_shingles_x"
        f" and ({differing}) * {100 + percent} <= (n_shingles_x + n_shingles_y) * {100 - percent}"
    )
    return met.select(F.least("doc_id_x", "doc_id_y").alias("a"), F.greatest("doc_id_x", "doc_id_y").alias("b")).distinct()


def similar_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group documents by links of at least ``percent`` in Jaccard similarity.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns per
    document row ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    id reachable by links, itself included. Null, empty and blank texts have no
    shingles and link to nothing. Rows without an id are dropped; repeated rows
    link to each other and return as often as they occur. An empty table gives
    an empty result.

    Equal sets are reduced to their smallest id before any join. Large groups
    of near copies are joined through one member of each inverted list first;
    after that only members of different groups are still compared, so a group
    never yields all its pairs, and no link between groups is lost.
    """
    docs = keyed(docs).where("doc_id is not null")
    repeats = docs.mapInArrow(count_repeats, "shingle long, texts long").groupBy("shingle").agg(F.sum("texts").alias("texts"))
    top = repeats.orderBy(F.desc("texts"), "shingle").limit(COMMON).toPandas()
    common = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(common)
    common, ranks = common[order], top["texts"].to_numpy(np.int64)[order]

    sets = cut_lineage(docs.mapInArrow(set_writer(common, ranks, percent), SETS))
    small = sets.where(F.col("n_shingles").between(3, MOST_SUBSETS)).groupBy("n_shingles").agg(F.count("*"), F.sum("compared"))
    boundary = choose_boundary({r[0]: (r[1], r[2]) for r in small.collect()}, percent)

    held = sets.where("n_shingles > 0")
    same = held.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("rep"))
    equal = held.select("doc_id", "set_a", "set_b", "n_shingles").join(same, ["set_a", "set_b", "n_shingles"]).where("doc_id != rep")
    entries = without_ids(held, equal).select("doc_id", F.explode(join_keys(boundary, percent)).alias("key")).withColumn("key", F.col("key").bitwiseAND(KEY_BITS))
    sizes = held.select("doc_id", "n_shingles").distinct()
    listed = cut_lineage(shared_lists(entries, sizes))

    near = lambda x, y: f"{x} * 100 >= {percent} * {y} and {y} * 100 >= {percent} * {x}"
    pair = [F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")]
    tried = cut_lineage(listed.where("doc_id != head and " + near("n_shingles", "head_size")).select(F.col("doc_id").alias("x"), F.col("head").alias("y")).select(*pair).distinct())
    links = cut_lineage(verified(tried, held, docs, percent))
    groups = connected_components(links)

    # What is left: lists that still hold members of different groups.
    labelled = listed.select("key", "doc_id", "n_shingles").distinct().join(groups, F.col("doc_id") == groups["node"], "left").withColumn("component", F.coalesce("component", "doc_id")).drop("node")
    marks = held.select("doc_id", "n_shingles", *[F.coalesce(F.col("marks")[i], F.lit(0)).alias(m) for i, m in enumerate(MARK_COLUMNS)])
    marks = marks.repartition("doc_id", "n_shingles").distinct()
    rest = across_groups(labelled, marks, percent)
    found = verified(cut_lineage(rest.join(tried, ["a", "b"], "anti")), held, docs, percent)
    groups = connected_components(links.union(found))

    member = same.join(groups, same["rep"] == groups["node"], "left").select("set_a", "set_b", "n_shingles", F.coalesce("component", "rep").alias("component_id"))
    grouped = sets.select("doc_id", "n_shingles", "set_a", "set_b").join(member, ["set_a", "set_b", "n_shingles"], "left")
    return grouped.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_similar(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Keep one row of each group of similar documents, with all its columns: the one with the smallest ``doc_id``.

    Rows are compared and dropped one by one, whatever their ids: of equal rows
    one stays, different texts under one id are documents of their own, and a
    row without an id stays only if no similar one has an id.
    """
    row = free_name(docs, ROW)
    rows = numbered(docs, row)
    groups = cut_lineage(similar_documents(rows.select(F.col(row).alias("doc_id"), "text"), percent).select(F.col("doc_id").alias(row), "component_id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row))
    kept = groups.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(first.alias("first")).select(f"first.{row}")
    return without_ids(rows, groups.join(kept, row, "anti"), key=row).select(docs.columns)
