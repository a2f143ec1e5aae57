"""Vectorised access to text columns inside Arrow tasks, and small shared table steps.

A block is a run of rows whose texts lie back to back in one byte array, so
one NumPy pass hashes the words of many documents. Words and shingles are
64-bit hashes; every hash depends on the text alone, never on its position.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickforge.session import ship_package, work_dir

BLOCK_BYTES = 1 << 21
# Text of a batch that is worked on at a time.
SLICE_BYTES = 16 << 20
ROW = "_row"
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# Bytes of letters, digits and non-ASCII characters.
ALNUM = np.zeros(256, bool)
ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def randoms(n: int, salt: int) -> np.ndarray:
    """n fixed pseudo-random 64-bit values; a longer request extends a shorter one."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(salt))


BYTE_CODES = randoms(256, 11)


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks: (first row, bytes, offsets of each text). Null is empty.

    A text longer than ``size`` makes a block of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_binary())
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
        yield first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def release_memory() -> None:
    """Give this process's free memory back to the machine, as Python workers live on between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``size`` bytes of text, or with one longer text, without copying.

    After the last one, memory that the work on them left free is released.
    """
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(first, last - first)
            first = last
    release_memory()


def word_spans(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each text's first word number (plus the total)."""
    gap = np.ones(len(data) + 1, bool)
    gap[:-1] = space[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(~gap[:-1] & (np.concatenate(([True], gap[:-2])) | cut[:-1])) if len(data) else np.zeros(0, np.int64)
    ends = np.flatnonzero(~gap[:-1] & (gap[1:] | cut[1:])) + 1 if len(data) else np.zeros(0, np.int64)
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word's bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    codes = BYTE_CODES[data[np.repeat(starts, lengths) + place]] * randoms(int(lengths.max()), 5)[place]
    return mix(np.add.reduceat(codes, first) + lengths.astype(np.uint64))


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words, and each text's first shingle number (plus the total).

    A text with fewer words, but at least one, has its whole sequence as its only shingle.
    """
    counts = np.diff(firsts)
    rest = np.repeat(firsts[1:], counts) - np.arange(len(words))
    keep = (rest >= width) | ((np.repeat(counts, counts) < width) & (rest == np.repeat(counts, counts)))
    at, rest = np.flatnonzero(keep), rest[keep]
    hashes = np.zeros(len(at), np.uint64)
    for k in range(width):
        word = words[np.minimum(at + k, max(len(words) - 1, 0))]
        hashes = mix(hashes * np.uint64(3) + np.where(rest > k, word, np.uint64(k + 1)))
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    return hashes, np.concatenate(([0], np.cumsum(made)))


def table(columns: dict[str, pa.Array | np.ndarray | list], types: dict[str, pa.DataType] | None = None) -> pa.RecordBatch:
    """A record batch from arrays; ``types`` names the Arrow type where it can't be inferred."""
    types = types or {}
    made = {k: v if isinstance(v, pa.Array) else pa.array(v, types.get(k)) for k, v in columns.items()}
    return pa.RecordBatch.from_arrays(list(made.values()), list(made))


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A list column over one flat array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write a result to the session's shared checkpoint folder and go on from there."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def beside(docs: DataFrame, scan: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], result: str, name: str) -> DataFrame:
    """Add what an Arrow scan returns for each row as the struct column ``name``; all other columns stay.

    ``result`` is the scan's schema; ``name`` must be free. The scan must return its rows in order.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = pa.Table.from_batches(scan(iter([batch]))).combine_chunks().to_batches()[0]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.StructArray.from_arrays(found.columns, found.schema.names)], [*batch.schema.names, name])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(name, StructType.fromDDL(result))]))


def free_name(docs: DataFrame, name: str) -> str:
    """A column name like ``name`` that the table doesn't have yet."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without_ids(docs: DataFrame, ids: DataFrame, most_sent: int = 1_000_000, key: str = "doc_id", how: str = "anti") -> DataFrame:
    """Drop the rows whose ``key`` is in ``ids``; up to ``most_sent`` ids are sent to every task, more are joined by a shuffle."""
    ids = cut_lineage(ids.select(key).distinct())
    return docs.join(F.broadcast(ids) if ids.count() <= most_sent else ids, key, how)


def only_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the rows whose ``doc_id`` is in ``ids``, as :func:`without_ids` drops them."""
    return without_ids(docs, ids, how="semi")


def numbered(docs: DataFrame, row: str = ROW) -> DataFrame:
    """Give each row a number of its own in the column ``row``, as ids may be null or repeated.

    The rows are written once, so that every later read sees the same numbers.
    """
    return cut_lineage(docs.withColumn(row, F.monotonically_increasing_id()))


def read_columns(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Some columns of one input table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, under fixed names, whatever else the table holds.

    Also makes this package importable in the session's Python workers.
    """
    ship_package(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
