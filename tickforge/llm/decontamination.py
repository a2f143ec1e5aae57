"""Find benchmark passages in documents with one Aho-Corasick automaton.

Both sides are lower-cased (A-Z) and reduced to words of letters, digits and
non-ASCII characters. The automaton holds every window of 13 consecutive words
of the test questions and answers (a shorter item is one window); each document
is scanned once, and hits are mapped back to places in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.llm.texts import ALNUM, ROW, beside, blocks, free_name, keyed, numbered, table, without_ids, word_spans

WINDOW = 13
# Largest total text, in bytes, that one automaton is built from (about 100 times that in memory).
SHARD_BYTES = 1 << 21

FOLD = bytes(b + 32 if 65 <= b < 91 else b if ALNUM[b] else 32 for b in range(256))

SPANS = "doc_id long, n_words long, items array<string>, starts array<long>, ends array<long>, first_words array<long>, last_words array<long>"


def normalised(text: bytes) -> str:
    """Words separated and surrounded by one space each; one character per byte."""
    return f" {b' '.join(text.translate(FOLD).split()).decode('latin-1')} "


def automaton(items: list[tuple[str, str]], window: int = WINDOW) -> ahocorasick.Automaton:
    """All windows of the items; a key's value is (its length, the items that hold it)."""
    found: dict[str, set[str]] = {}
    for name, text in items:
        words = normalised(text.encode()).split()
        for i in range(max(1, len(words) - window + 1) if words else 0):
            found.setdefault(f" {' '.join(words[i : i + window])} ", set()).add(name)
    made = ahocorasick.Automaton()
    for key, names in found.items():
        made.add_word(key, (len(key), tuple(names)))
    made.make_automaton()
    return made


def scanner(items: list[tuple[str, str]], window: int):
    built: list[ahocorasick.Automaton] = []  # once in each task

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not built:
            built.append(automaton(items, window))
        machine = built[0]
        for batch in batches:
            out = {k: [] for k in ("doc_id", "n_words", "items", "starts", "ends", "first_words", "last_words")}
            ids = batch.column("doc_id").to_pylist()
            for first, data, offsets in blocks(batch.column("text")):
                raw = data.tobytes()
                for i in range(len(offsets) - 1):
                    text = normalised(raw[offsets[i] : offsets[i + 1]])
                    hits = list(machine.iter(text)) if len(machine) else []
                    out["doc_id"].append(ids[first + i])
                    out["n_words"].append(text.count(" ") - 1 if len(text) > 2 else 0)
                    out["items"].append(sorted({name for _, (_, names) in hits for name in names}))
                    for k in ("starts", "ends", "first_words", "last_words"):
                        out[k].append([])
                    if hits:
                        # Word numbers of each hit, merged to runs; then bytes of the original, counted in characters.
                        before = np.cumsum(np.frombuffer(text.encode("latin-1"), np.uint8) == 32) - 1
                        runs = merged([(int(before[end - size + 1]), int(before[end])) for end, (size, _) in hits])
                        doc = data[offsets[i] : offsets[i + 1]]
                        a, b, _ = word_spans(doc, np.array([0, len(doc)]), ~ALNUM)
                        chars = np.concatenate(([0], np.cumsum((doc & 0xC0) != 0x80)))
                        for lo, hi in runs:
                            out["first_words"][-1].append(lo)
                            out["last_words"][-1].append(hi)
                            out["starts"][-1].append(int(chars[a[lo]]))
                            out["ends"][-1].append(int(chars[b[hi - 1]]))
            longs = pa.list_(pa.int64())
            yield table(out, {"doc_id": pa.int64(), "n_words": pa.int64(), "items": pa.list_(pa.string()), "starts": longs, "ends": longs, "first_words": longs, "last_words": longs})

    return scan


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open ranges, in order."""
    out: list[tuple[int, int]] = []
    for lo, hi in sorted(runs):
        if out and lo <= out[-1][1]:
            out[-1] = (out[-1][0], max(hi, out[-1][1]))
        else:
            out.append((lo, hi))
    return out


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Every document with the benchmark passages in it.

    ``docs`` has ``doc_id``, ``text``; ``benchmark`` has ``item_id``, ``text``;
    other columns are ignored. Returns one row per document row: ``doc_id``,
    ``n_words``, ``items`` (item ids with a window in the text, sorted as
    strings), and the merged hit runs as character ranges of the original text
    (``starts``, ``ends``) and as word ranges (``first_words``, ``last_words``,
    ends exclusive). Null and wordless texts have no words and no hits; null
    and wordless items match nothing; repeated items count once.

    The test set is held by every task, so its size is checked first: one
    automaton up to ``shard_bytes``, else the documents are scanned once for
    each shard of the test set and the ranges are merged row by row.
    """
    items, shards = test_items(benchmark, shard_bytes)
    docs = keyed(docs)
    if shards == 1:
        return docs.mapInArrow(scanner([tuple(r) for r in items.collect()], window), SPANS)
    return sharded_hits(numbered(docs), items, shards, window).drop(ROW)


def sharded_hits(rows: DataFrame, items: DataFrame, shards: int, window: int) -> DataFrame:
    """Hits of numbered rows, scanned once for each shard of the items."""
    found = None
    for shard in range(shards):
        part = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(shards)) == shard).collect()]
        hits = beside(rows, scanner(part, window), SPANS, "hits").select(ROW, "hits.*")
        found = hits if found is None else found.union(hits)
    return merge_shards(found)


def test_items(benchmark: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """The usable items, and how many shards their text needs."""
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("item_id is not null and text is not null").distinct()
    return items, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // shard_bytes) or 1


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The documents that aren't contaminated, with all their columns."""
    items, shards = test_items(benchmark, shard_bytes)
    if shards > 1:
        row = free_name(docs, ROW)
        rows = numbered(docs, row)
        texts = rows.select(F.col(row).alias(ROW), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        hits = sharded_hits(texts, items, shards, window).withColumn("n_hit", hit_words("last_words", "first_words"))
        return without_ids(rows, hits.where("n_hit > 0 and 20 * n_hit >= n_words").withColumnRenamed(ROW, row), key=row).select(docs.columns)
    hits = free_name(docs, "hits")
    scanned = beside(docs, scanner([tuple(r) for r in items.collect()], window), SPANS, hits)
    n_hit = hit_words(f"{hits}.last_words", f"{hits}.first_words")
    return scanned.where((n_hit == 0) | (20 * n_hit < F.col(f"{hits}.n_words"))).drop(hits)


def merge_shards(hits: DataFrame) -> DataFrame:
    """One row per numbered row from the scans of several shards."""
    def union(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = []
            for r in batch.to_pylist():
                for lo, hi in (("starts", "ends"), ("first_words", "last_words")):
                    runs = merged(list(zip(r[lo], r[hi])))
                    r[lo], r[hi] = [a for a, _ in runs], [b for _, b in runs]
                out.append(r)
            yield pa.RecordBatch.from_pylist(out, batch.schema)

    flat = [F.flatten(F.collect_list(c)).alias(c) for c in ("starts", "ends", "first_words", "last_words")]
    one = hits.groupBy(ROW, "doc_id").agg(F.max("n_words").alias("n_words"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"), *flat)
    return one.mapInArrow(union, f"{ROW} long, {SPANS}")


def hit_words(last: str, first: str) -> Column:
    """Words covered by the merged hit runs."""
    return F.aggregate(F.zip_with(last, first, lambda b, a: b - a), F.lit(0).cast("long"), lambda s, x: s + x)


def contamination(hits: DataFrame) -> DataFrame:
    """Counts and the verdict: contaminated when at least a twentieth of the words are hit."""
    return hits.withColumn("n_hit", hit_words("last_words", "first_words")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        "items", "starts", "ends",
    )
