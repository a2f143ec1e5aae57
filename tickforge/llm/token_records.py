"""Write token ids as length-delimited binary records, and read them back whole or shuffled.

A record is framed as in TFRecord files, so their readers can open the files:

- length of the data: 8 bytes
- masked CRC-32C of these 8 bytes: 4 bytes
- data: the token ids of one document, 2 bytes each if the vocabulary allows, else 4
- masked CRC-32C of the data: 4 bytes

All numbers are unsigned and little-endian. A separate index, a Parquet table
with each record's file and offset, lets a reader fetch records in any order.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickforge.llm.packing import encode
from tickforge.llm.texts import keyed, table
from tickforge.session import ship_package

END_ID = 2
# Text that goes into one file, unless there would be fewer files than tasks can run at once.
FILE_BYTES = 256 << 20
# Texts encoded, and bytes of neighbouring records read, at a time.
SLICE = 256
READ_BYTES = 8 << 20

INDEX = "file string, file_number int, offset long, length long, doc_id long, start_in_file long, n_tokens long"

# CRC-32C (Castagnoli): the reversed polynomial, and what is added to a rotated sum to mask it.
POLYNOMIAL = 0x82F63B78
MASK = 0xA282EAD8
CHUNK = 256


def chunk_table() -> np.ndarray:
    """What each byte value adds to the checksum of a chunk, for every place in the chunk."""
    last = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        last = np.where(last & 1, (last >> 1) ^ np.uint32(POLYNOMIAL), last >> 1)
    rows = [last]
    for _ in range(CHUNK - 1):
        rows.append(last[rows[-1] & 255] ^ (rows[-1] >> 8))
    return np.stack(rows[::-1])


BY_PLACE = chunk_table()
FLAT = BY_PLACE.ravel()
FIRST, LAST = [row.tolist() for row in BY_PLACE[:4]], BY_PLACE[-1].tolist()
PLACES = np.arange(CHUNK) * 256


def crc32c(data: bytes) -> int:
    """The CRC-32C of some data: short data byte by byte, longer data a chunk at a time.

    Leading zeros don't count, so the data is filled up to whole chunks in front.
    """
    crc = 0xFFFFFFFF
    if len(data) < 16:
        for byte in data:
            crc = LAST[(crc ^ byte) & 255] ^ crc >> 8
        return crc ^ 0xFFFFFFFF
    whole = np.zeros(-(-len(data) // CHUNK) * CHUNK, np.uint8)
    whole[-len(data) :] = np.frombuffer(data, np.uint8)
    whole[len(whole) - len(data) :][:4] ^= 255
    crc = 0
    for part in np.bitwise_xor.reduce(np.take(FLAT, whole.reshape(-1, CHUNK) + PLACES, mode="clip"), axis=1).tolist():
        crc = part ^ FIRST[0][crc & 255] ^ FIRST[1][crc >> 8 & 255] ^ FIRST[2][crc >> 16 & 255] ^ FIRST[3][crc >> 24]
    return crc ^ 0xFFFFFFFF


def masked(data: bytes) -> bytes:
    """The stored form of a checksum: rotated, so that data holding its own checksum is no special case."""
    crc = crc32c(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF)


def framed(data: bytes) -> bytes:
    """One record."""
    length = struct.pack("<Q", len(data))
    return length + masked(length) + data + masked(data)


def unframed(record: bytes) -> bytes:
    """The data of a record; raises an error if its length or a checksum is wrong."""
    length, data = record[:8], record[12:-4]
    if struct.pack("<Q", len(data)) != length or masked(length) != record[8:12] or masked(data) != record[-4:]:
        raise ValueError("damaged record")
    return data


def wide(data: bytes, tokens: int) -> bytes:
    """The ids of a record as 4 bytes each."""
    return np.frombuffer(data, f"<u{len(data) // tokens}").astype("<u4").tobytes()


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> str:
    """Encode whole texts, each ended by ``end_id``, and write them in ascending ``doc_id`` order.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns a new
    folder below ``folder``, on any file system that Arrow can open and all
    machines share. A null or empty text is the end token alone; rows without an
    id come first; repeated rows are written as often as they occur; an empty
    table gives an index without records.

    A file gets its name once it is complete. A repeated task writes the same
    bytes again, and the index is committed by Spark after all files.
    """
    spark, docs = docs.sparkSession, keyed(docs)
    root = f"{folder}/{uuid.uuid4().hex}"
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(spark.sparkContext.defaultParallelism, size // FILE_BYTES)
    end = np.array([end_id], "<u4").tobytes()
    stored = "<u2" if max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        number, attempt = TaskContext.get().partitionId(), TaskContext.get().taskAttemptId()
        fs, base = FileSystem.from_uri(root)
        fs.create_dir(base, recursive=True)
        path, draft = f"{base}/part-{number:06d}.tfrecord", f"{base}/_part-{number:06d}-{attempt}"
        offset = start = 0
        with fs.open_output_stream(draft) as out:
            for whole in batches:
                for first in range(0, whole.num_rows, SLICE):
                    batch = whole.slice(first, SLICE)
                    rows = []
                    for doc, ids in zip(batch.column("doc_id").to_pylist(), encode([t or "" for t in batch.column("text").to_pylist()], tokenizer)):
                        record = framed(np.frombuffer(ids + end, "<u4").astype(stored).tobytes())
                        out.write(record)
                        tokens = len(ids) // 4 + 1
                        rows.append((path, number, offset, len(record), doc, start, tokens))
                        offset, start = offset + len(record), start + tokens
                    names = ["file", "file_number", "offset", "length", "doc_id", "start_in_file", "n_tokens"]
                    yield table(dict(zip(names, map(list, zip(*rows)))), {"file_number": pa.int32(), "doc_id": pa.int64()})
        fs.move(draft, path)

    dealt = docs.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text")
    dealt.mapInArrow(write, INDEX).write.parquet(f"{root}/index")
    return root


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every record's file, offset and length, and ``start``, the number of ids in all records before it."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    sizes = index.groupBy("file_number").agg(F.sum("n_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("file_number").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("file_number", F.coalesce(before, F.lit(0)).alias("file_start"))
    return index.join(starts, "file_number").withColumn("start", F.col("file_start") + F.col("start_in_file"))


def read_records(spark: SparkSession, folder: str, index: DataFrame | None = None) -> DataFrame:
    """Read the records of an index, by default all, from the files in ``folder``.

    ``index`` is any choice of rows of :func:`read_index`, in any order: shuffle
    it to read shuffled. Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids``,
    the token ids as little-endian unsigned 32-bit numbers. Neighbouring records
    are read together. A damaged record stops the read with an error.
    """
    ship_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = FileSystem.from_uri(folder)
        for batch in batches:
            rows = list(zip(*[batch.column(c).to_pylist() for c in ("file", "offset", "length", "n_tokens")]))
            done = 0
            for path, of_file in groupby(rows, key=lambda row: row[0]):
                with fs.open_input_file(path) as source:
                    for spans in neighbours([(offset, length) for _, offset, length, _ in of_file]):
                        first = spans[0][0]
                        data = source.read_at(spans[-1][0] + spans[-1][1] - first, first)
                        sizes = [tokens for *_, tokens in rows[done : done + len(spans)]]
                        ids = [wide(unframed(data[at - first : at - first + length]), tokens) for (at, length), tokens in zip(spans, sizes)]
                        part = batch.slice(done, len(spans))
                        yield table({**{c: part.column(c) for c in ("doc_id", "start", "n_tokens")}, "ids": pa.array(ids, pa.binary())})
                        done += len(spans)

    chosen = read_index(spark, folder) if index is None else index
    return chosen.select("file", "offset", "length", "doc_id", "start", "n_tokens").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def neighbours(spans: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Group spans (offset, length) that follow each other without a gap, up to READ_BYTES."""
    run: list[tuple[int, int]] = []
    for offset, length in spans:
        if run and (offset != run[-1][0] + run[-1][1] or offset + length - run[0][0] > READ_BYTES):
            yield run
            run = []
        run.append((offset, length))
    if run:
        yield run
