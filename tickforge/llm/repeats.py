"""Find every window of a text that also starts earlier, in any document.

Shared by the byte-wise and the word-wise removal of repeated passages; they
differ in their units and in how they compare passages.

Each window is led by its anchor: of the short grams in it, the one with the
least hash. Equal windows have equal anchors in equal places, so only text
around anchors that occur more than once needs a closer look. It is cut into
pieces (consecutive windows with one anchor), and equal pieces are reduced to
their first occurrence by their hashes. Only where different pieces share an
anchor are their texts brought together and compared. Where an anchor occurs
very often, each window becomes a piece of its own under its own hash, so such
groups are dealt over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.llm.texts import BYTE_CODES, blocks, cut_lineage, keyed, mix, table, word_hashes, word_spans

# Occurrences of one anchor beyond which its windows are dealt out one by one.
HEAVY = 5_000
# Text of pieces compared at a time, in bytes.
COMPARED_BYTES = 4 << 20
PLACE_BITS = np.uint64(31)

Compare = Callable[[list[bytes], np.ndarray, int], list[np.ndarray]]


@dataclass(frozen=True)
class Units:
    """What a window counts: bytes or words; ``gram`` units make an anchor (a power of two)."""

    words: bool
    window: int
    gram: int

    def codes(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        """A code per unit, each text's first unit (plus the total), and the words' places."""
        if not self.words:
            return BYTE_CODES[data], offsets, None
        starts, ends, firsts = word_spans(data, offsets)
        return word_hashes(data, starts, ends), firsts, np.stack((starts, ends))

    def text(self, data: np.ndarray, spans: np.ndarray | None, first: int, last: int) -> bytes:
        """The text of units first to last (exclusive); words are joined by one space."""
        if spans is None:
            return data[first:last].tobytes()
        return b" ".join(data[spans[0][first] : spans[1][last - 1]].tobytes().split())


def ahead(values: np.ndarray, by: int) -> np.ndarray:
    """Values shifted so that each place holds the one ``by`` places on; the end is repeated."""
    return np.concatenate((values[by:], np.broadcast_to(values[-1:], min(by, len(values)))))


def gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` units from each place on."""
    total, done, part, length, factor = None, 0, codes, 1, np.array([0x9E3779B97F4A7C15], np.uint64)
    while True:
        if size & length:
            total = part if total is None else total + mix(ahead(part, done) + np.uint64(done))
            done += length
        if done == size:
            return mix(total)
        part, factor, length = part * factor + ahead(part, length), factor * factor, 2 * length


def pieces(codes: np.ndarray, firsts: np.ndarray, units: Units) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: text number, first unit (in the block), number of windows, anchor hash."""
    empty = np.zeros(0, np.int64)
    if len(codes) < units.window:
        return empty, empty, empty, empty.view(np.uint64)
    grams = gram_hashes(codes, units.gram)
    order = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(len(codes), dtype=np.uint64)
    width, length = units.window - units.gram + 1, 1
    while 2 * length <= width:
        order, length = np.minimum(order, ahead(order, length)), 2 * length
    order = np.minimum(order, ahead(order, width - length)) if width > length else order
    lead = (order & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    counts = np.maximum(np.diff(firsts) - units.window + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    at = np.repeat(firsts[:-1] - (np.cumsum(counts) - counts), counts) + np.arange(len(owner))
    lead = lead[at]
    new = np.flatnonzero(np.concatenate(([True], (lead[1:] != lead[:-1]) | (owner[1:] != owner[:-1])))[: len(lead)])
    return owner[new], at[new], np.diff(np.append(new, len(lead))), grams[lead[new]]


def list_anchors(units: Units):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for first, data, offsets in blocks(batch.column("text")):
                codes, firsts, _ = units.codes(data, offsets)
                owner, at, n, anchor = pieces(codes, firsts, units)
                # Start and number of windows share one column, which makes the shuffled rows smaller.
                yield table({"anchor": (anchor >> np.uint64(16)).view(np.int64), "key": keys[first + owner], "span": (at - firsts[owner]) << 16 | n})

    return write


@lru_cache(2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a fixed odd number and of its inverse, modulo 2 ** 64."""
    base = 0xD6E8FEB86659FD93
    return tuple(np.cumprod(np.full(size, b, np.uint64)) for b in (base, pow(base, -1, 1 << 64)))


def range_hashes(codes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of the units from first to last (exclusive), for many ranges at once."""
    up, down = powers(1 << max(21, len(codes).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * up[: len(codes)])))
    return mix((sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64))


def marked_pieces(marks: pa.Array, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Flatten the marks of a block's texts: text number, first unit in the block, and the marks' fields."""
    if marks.null_count:
        marks = pa.ListArray.from_arrays(pa.concat_arrays([pa.array([0], pa.int32()), pc.cumulative_sum(pc.fill_null(pc.list_value_length(marks), 0))]), marks.flatten())
    owner = pc.list_parent_indices(marks).to_numpy().astype(np.int64)
    flat = marks.flatten()
    fields = {f.name: flat.field(k).to_numpy(zero_copy_only=False) for k, f in enumerate(flat.type)}
    return owner, firsts[owner] + fields["start"], fields


def hash_pieces(units: Units):
    """Hashes of the marked pieces; of equal pieces in a batch only the first is returned."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, parts = batch.column("key").to_numpy(), []
            for first, data, offsets in blocks(batch.column("text")):
                codes, firsts, _ = units.codes(data, offsets)
                owner, at, marks = marked_pieces(batch.column("marks").slice(first, len(offsets) - 1), firsts)
                anchor, n, heavy = marks["anchor"], marks["n"].astype(np.int64), marks["heavy"].astype(bool)
                if heavy.any():
                    times = np.where(heavy, n, 1)
                    step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    owner, at, heavy = (np.repeat(x, times) for x in (owner, at, heavy))
                    at = at + step
                    anchor = np.where(heavy, gram_hashes(codes, units.window).view(np.int64)[at], np.repeat(anchor, times))
                    n = np.where(heavy, 1, np.repeat(n, times))
                parts.append((anchor, range_hashes(codes, at, at + n - 1 + units.window).view(np.int64), keys[first + owner], at - firsts[owner], n))
            if parts:
                anchor, whole, key, start, n = map(np.concatenate, zip(*parts))
                order = np.lexsort((start, key, whole, anchor))
                anchor, whole = anchor[order], whole[order]
                new = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1])))[: len(order)]
                rest = order[new]
                yield table({"anchor": anchor[new], "whole": whole[new], "key": key[rest], "start": start[rest].astype(np.int32), "n": n[rest].astype(np.int16)})

    return write


def cut_pieces(units: Units):
    """Texts of the listed pieces."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for first, data, offsets in blocks(batch.column("text")):
                _, firsts, spans = units.codes(data, offsets) if units.words else (None, offsets, None)
                owner, at, marks = marked_pieces(batch.column("pieces").slice(first, len(offsets) - 1), firsts)
                ends = at + marks["n"] - 1 + units.window
                yield table({"anchor": marks["anchor"], "piece": pa.array([units.text(data, spans, a, b) for a, b in zip(at.tolist(), ends.tolist())], pa.binary()), "key": keys[first + owner], "start": marks["start"]})

    return cut


def first_windows(units: Units, compare: Compare):
    """Windows of pieces that start nowhere earlier, as ranges; rows come sorted by anchor."""

    def judge(rows: dict[tuple[int, bytes], tuple[int, int]]) -> pa.RecordBatch:
        order = sorted(rows, key=lambda p: rows[p])
        count: dict[int, int] = {}
        for anchor, _ in order:
            count[anchor] = count.get(anchor, 0) + 1
        many = [i for i, (anchor, _) in enumerate(order) if count[anchor] > 1]
        size = [(p.count(b" ") + 1 if units.words else len(p)) - units.window + 1 for _, p in order]
        new = [np.ones(n, bool) for n in size]
        for i, seen in zip(many, compare([order[i][1] for i in many], np.array([order[i][0] for i in many]), units.window) if many else []):
            new[i] = ~seen
        key, start, n = [], [], []
        for piece, flags in zip(order, new):
            edges = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).astype(np.int8)))
            for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
                key.append(rows[piece][0])
                start.append(rows[piece][1] + a)
                n.append(b - a)
        return table({"key": key, "start": start, "n": n}, {"key": pa.int64(), "start": pa.int32(), "n": pa.int16()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[tuple[int, bytes], tuple[int, int]] = {}
        held, last = 0, None
        for batch in batches:
            for anchor, piece, key, start in zip(*(c.to_pylist() for c in batch.columns)):
                if held > COMPARED_BYTES and anchor != last:
                    yield judge(rows)
                    rows, held = {}, 0
                last = anchor
                before = rows.get((anchor, piece))
                if before is None:
                    held += len(piece)
                if before is None or (key, start) < before:
                    rows[(anchor, piece)] = (key, start)
        yield judge(rows)

    return run


def shared_windows(pieces_: list[bytes], anchors: np.ndarray, units: Units) -> np.ndarray:
    """Pieces that may share a window with another: some window's hash occurs twice."""
    data = np.frombuffer(b"".join(pieces_), np.uint8)
    codes, firsts, _ = units.codes(data, np.concatenate(([0], np.cumsum([len(p) for p in pieces_]))).astype(np.int64))
    counts = np.diff(firsts) - units.window + 1
    owner = np.repeat(np.arange(len(counts)), counts)
    at = np.repeat(firsts[:-1] - (np.cumsum(counts) - counts), counts) + np.arange(len(owner))
    _, which, n = np.unique(gram_hashes(codes, units.window)[at], return_inverse=True, return_counts=True)
    return np.unique(owner[n[which] > 1])


def cut_out(units: Units):
    """Remove the repeated units of every text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {k: [] for k in ("n_units", "starts", "ends", "kept")}
            marks, firsts_of = batch.column("marks"), batch.column("first")
            for first, data, offsets in blocks(batch.column("text")):
                _, firsts, spans = units.codes(data, offsets) if units.words else (None, offsets, None)
                for i in range(len(offsets) - 1):
                    size, row = int(firsts[i + 1] - firsts[i]), first + i
                    edges = np.zeros(0, np.int64)
                    keep = np.ones(size, bool)
                    if marks[row].is_valid:
                        seen = np.zeros(size + 1, np.int32)
                        for column, step in ((marks, 1), (firsts_of, -1)):
                            if column[row].is_valid:
                                flat = column[row].values
                                at, n = (flat.field(k).to_numpy().astype(np.int64) for k in ("start", "n"))
                                np.add.at(seen, at, step)
                                np.add.at(seen, at + n, -step)
                        repeated = np.flatnonzero(np.cumsum(seen[:-1]) > 0)
                        cover = np.zeros(size + 1, np.int32)
                        np.add.at(cover, repeated, 1)
                        np.add.at(cover, repeated + units.window, -1)
                        keep = np.cumsum(cover[:-1]) == 0
                        edges = np.flatnonzero(np.diff(np.concatenate(([False], ~keep, [False])).astype(np.int8)))
                    out["n_units"].append(size)
                    out["starts"].append(edges[::2])
                    out["ends"].append(edges[1::2])
                    text = data[offsets[i] : offsets[i + 1]]
                    if units.words:
                        words = text.tobytes().split()
                        out["kept"].append(b" ".join(words if not len(edges) else [w for w, k in zip(words, keep) if k]))
                    else:
                        out["kept"].append((text[keep] if len(edges) else text).tobytes())
            longs = pa.list_(pa.int64())
            yield table({"doc_id": batch.column("doc_id"), **out}, {"n_units": pa.int64(), "starts": longs, "ends": longs, "kept": pa.binary()})

    return cut


def without_repeats(docs: DataFrame, units: Units, compare: Compare) -> DataFrame:
    """Remove every unit covered by a window that also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same one.
    ``docs`` has ``doc_id``, ``text``; other columns are ignored. Returns per row
    ``doc_id``, ``n_units``, the removed runs as unit ranges (``starts``,
    ``ends``) and ``kept``, the remaining UTF-8 bytes. Null and short texts lose
    nothing. Rows without an id are dropped; rows that share one count as
    documents of their own, ordered by their texts. An empty table gives none.
    """
    docs = keyed(docs).where("doc_id is not null").withColumn("text", F.coalesce("text", F.lit("")))
    copies = docs.groupBy("doc_id").count().agg(F.max("count")).first()[0] or 1
    if copies > 1:  # number the rows in the same order, and keep the numbers fixed
        docs = named = cut_lineage(docs.orderBy("doc_id", "text").withColumn("key", F.monotonically_increasing_id()))
    else:
        docs = docs.withColumn("key", F.col("doc_id"))

    # The three joins below read one shuffle of the texts, so all start from the same two columns.
    docs = docs.select("key", "text")

    anchors = docs.mapInArrow(list_anchors(units), "anchor long, key long, span long")
    repeated = anchors.groupBy("anchor").count().where("count > 1").select("anchor", (F.col("count") > HEAVY).alias("heavy"))
    start, n = F.shiftright("span", 16).cast("int").alias("start"), F.col("span").bitwiseAND(0xFFFF).cast("short").alias("n")
    marked = anchors.join(repeated, "anchor").groupBy("key").agg(F.collect_list(F.struct("anchor", start, n, "heavy")).alias("marks"))
    marked = cut_lineage(marked)

    hashed = docs.join(marked, "key").select("key", "text", "marks").mapInArrow(hash_pieces(units), "anchor long, whole long, key long, start int, n short")
    one = Window.partitionBy("anchor", "whole").orderBy("key")
    distinct = hashed.repartition("anchor").withColumn("place", F.row_number().over(one)).where("place = 1")
    # An anchor's pieces are all equal when the least and the greatest hash are.
    same = Window.partitionBy("anchor")
    distinct = distinct.withColumn("varied", F.min("whole").over(same) != F.max("whole").over(same)).drop("place", "whole")

    varied = distinct.where("varied").groupBy("key").agg(F.collect_list(F.struct("anchor", "start", "n")).alias("pieces"))
    texts = docs.join(varied, "key").select("key", "text", "pieces").mapInArrow(cut_pieces(units), "anchor long, piece binary, key long, start int")
    compared = texts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(first_windows(units, compare), "key long, start int, n short")
    first = distinct.where("not varied").select("key", "start", "n").union(compared).groupBy("key").agg(F.collect_list(F.struct("start", "n")).alias("first"))

    whole = docs.join(marked.join(first, "key", "left"), "key", "left")
    cut = whole.select(F.col("key").alias("doc_id"), "text", "marks", "first").mapInArrow(cut_out(units), "doc_id long, n_units long, starts array<long>, ends array<long>, kept binary")
    return cut.withColumnRenamed("doc_id", "key").join(named.select("key", "doc_id"), "key").select(cut.columns) if copies > 1 else cut
