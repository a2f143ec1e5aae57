"""Pack tokenised documents into fixed-length training sequences.

Bounded-space online best-fit: pieces arrive one by one, each goes to the open
sequence that it fills best, and only a fixed number of sequences are open. A
bitset keyed by free space finds the best fit; when all places are taken, the
fullest sequence closes first.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickforge.llm.texts import cut_lineage, keyed, release_memory, table

SEQUENCE_LENGTH = 4096
OPEN_SEQUENCES = 2048
END_ID = 1
# Pieces that one packing task takes; each task ends with a few unfilled sequences.
TASK_PIECES = 1_000_000
# Most words whose token ids a process keeps.
CACHED_WORDS = 1_000_000

# Letters before this one have a lower case that doesn't depend on their neighbours.
LATIN_END = "\u0130"
# The vocabulary writes bytes without a printable Latin-1 sign as characters from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SIGNS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordCodes(dict):
    """Token ids of words as little-endian 32-bit numbers; a word is encoded when it is first asked for."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        # Final marks are split off and ASCII words lower-cased first, so fewer words are left to encode.
        parts = stem(word)
        if parts != (word,):
            code = b"".join([self[part] for part in parts])
        elif plain(word):
            ids = [token.id for token in self.merge(word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_SIGNS))]
            code = array("I", ids).tobytes()
        else:
            code = array("I", self.tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids).tobytes()
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = code
        return code


@lru_cache(1)
def word_codes(path: str) -> WordCodes:
    """This process's encoded words."""
    return WordCodes(path)


def encode(texts: list[str], path: str) -> Iterator[bytes]:
    """Token ids of each text as little-endian 32-bit numbers.

    The tokenizer drops white space and never joins letters across it, so the
    ids of a text are those of its words, and each word is encoded once.
    """
    known = word_codes(path)
    for text in texts:
        yield b"".join(map(known.__getitem__, text.replace("\n", " ").split(" ")))


def plain(word: str) -> bool:
    """Lower-case Latin letters only: no normalising or splitting comes before the merges."""
    return word.isalpha() and word.islower() and (word.isascii() or max(word) < LATIN_END)


def stem(word: str) -> tuple[str, ...]:
    """Split a full stop or comma off the letter before it, and lower-case Latin words."""
    mark = word[-1:]
    if mark in (".", ",") and word[-2:-1].lower().isalpha():
        return (*stem(word[:-1]), mark)
    return (word.lower() if word.isalpha() and (word.isascii() or max(word) < LATIN_END) else word,)


def piece_cutter(tokenizer: str, length: int, end_id: int):
    """An Arrow scan that tokenises whole texts, ends each with ``end_id``, and cuts those over ``length`` tokens.

    The words are forgotten when it ends; otherwise every Python worker would go on holding them.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for whole in batches:
            for first in range(0, whole.num_rows, 256):
                batch = whole.slice(first, 256)
                rows = []
                for doc, ids in zip(batch.column("doc_id").to_pylist(), encode([t or "" for t in batch.column("text").to_pylist()], tokenizer)):
                    ids += end
                    for k, at in enumerate(range(0, len(ids), 4 * length)):
                        part = ids[at : at + 4 * length]
                        rows.append((doc, k, at // 4, len(part) // 4, zlib.crc32(part)))
                doc, piece, start, size, crc = zip(*rows)
                yield table({"doc_id": list(doc), "piece": list(piece), "start": list(start), "length": list(size), "ids_crc32": list(crc)}, {"doc_id": pa.int64(), "piece": pa.int32()})
        word_codes(tokenizer).clear()
        release_memory()

    return cut


def token_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id``, and cut those over ``length`` tokens."""
    return keyed(docs).mapInArrow(piece_cutter(tokenizer, length, end_id), PIECES)


class OpenSequences:
    """A fixed number of open sequences, found by their free space."""

    def __init__(self, length: int, places: int, first_id: int) -> None:
        self.length, self.places, self.next_id = length, places, first_id
        self.free = 0  # bit f is set when some open sequence has f tokens left
        self.by_free: dict[int, list[int]] = {}
        self.count = 0

    def take(self, free: int) -> int:
        """Remove one open sequence with this much space."""
        ids = self.by_free[free]
        sequence = ids.pop()
        if not ids:
            self.free ^= 1 << free
        self.count -= 1
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """Sequence and offset for a piece: the fullest open sequence that holds it, else a new one."""
        fits = self.free >> size
        if fits:
            free = size + (fits & -fits).bit_length() - 1
            sequence = self.take(free)
        else:
            if self.count == self.places:
                self.take((self.free & -self.free).bit_length() - 1)
            free, sequence, self.next_id = self.length, self.next_id, self.next_id + 1
        if left := free - size:
            if not self.by_free.get(left):
                self.by_free[left] = []
                self.free |= 1 << left
            self.by_free[left].append(sequence)
            self.count += 1
        return sequence, self.length - free


def pack(pieces: DataFrame, length: int = SEQUENCE_LENGTH, places: int = OPEN_SEQUENCES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``length`` tokens."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenSequences(length, places, TaskContext.get().partitionId() << 40)
        for batch in batches:
            put = [bins.place(size) for size in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([s for s, _ in put], pa.int64()), pa.array([o for _, o in put], pa.int64())], [*batch.schema.names, "sequence_id", "offset"])

    return pieces.mapInArrow(fill, f"{PIECES}, sequence_id long, offset long")


def packed_sequences(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH, places: int = OPEN_SEQUENCES, end_id: int = END_ID) -> DataFrame:
    """Pack every document into sequences of at most ``length`` tokens.

    ``docs`` has ``doc_id``, ``text``; other columns are ignored. Returns one row
    per piece: ``doc_id``, ``piece``, ``start`` (tokens of the document before
    it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``; offsets in a
    sequence are gapless from 0. A null or empty text is the end token alone;
    repeated rows are packed as often as they occur; an empty table gives none.

    Pieces are dealt evenly by a hash and sorted by it before packing, so a
    repeated task gives the same sequences again.
    """
    pieces = cut_lineage(token_pieces(docs, tokenizer, length, end_id))
    tasks = -(-pieces.count() // TASK_PIECES) or 1
    order = F.xxhash64("doc_id", "piece")
    dealt = pieces.repartition(tasks, order).sortWithinPartitions(order, "doc_id", "piece")
    return pack(dealt, length, places)
