"""Binary token records: published checksums, an exact round trip, shuffled reads and damage. All texts are made up for the test."""

from __future__ import annotations

import os
import struct
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickforge.llm.token_records import END_ID, crc32c, framed, masked, neighbours, read_index, read_records, unframed, write_records

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["Two words, twice.", None, "", "é" * 3000, "long " * 20_000, "Two words, twice.", "\n\t", "x"]


def test_checksums_are_the_published_ones():
    assert crc32c(b"123456789") == 0xE3069283
    assert crc32c(bytes(32)) == 0x8A9136AA
    assert crc32c(bytes(range(32))) == 0x46DD794E
    long = bytes(i * i % 251 for i in range(1000))
    plain = 0xFFFFFFFF
    for byte in long:
        plain ^= byte
        for _ in range(8):
            plain = plain >> 1 ^ 0x82F63B78 * (plain & 1)
    assert crc32c(long) == plain ^ 0xFFFFFFFF


def test_damage_is_found():
    record = framed(b"some data")
    assert unframed(record) == b"some data"
    assert record[:8] == struct.pack("<Q", 9) and record[8:12] == masked(record[:8])
    for place in range(len(record)):
        with pytest.raises(ValueError):
            unframed(record[:place] + bytes([record[place] ^ 1]) + record[place + 1 :])


def test_only_gapless_spans_are_read_together():
    assert list(neighbours([(0, 5), (5, 5), (11, 1), (0, 5)])) == [[(0, 5), (5, 5)], [(11, 1)], [(0, 5)]]


def test_records_come_back_in_order_and_shuffled(spark, tmp_path):
    rows = [(i * 7 % 8, t, 1) for i, t in enumerate(TEXTS)] + [(None, "no id", 1), (3, TEXTS[5], 1)]
    folder = write_records(spark.createDataFrame(rows, "doc_id long, text string, start int"), str(tmp_path), PATH)
    found = sorted(read_records(spark, folder).collect(), key=lambda r: r.start)
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    tokenizer = Tokenizer.from_file(PATH)
    wanted = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, END_ID] for _, t, _ in order]
    assert [r.doc_id for r in found] == [r[0] for r in order]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in found] == wanted
    assert [r.start for r in found] == np.cumsum([0, *map(len, wanted)])[:-1].tolist()
    assert [r.n_tokens for r in found] == list(map(len, wanted))

    shuffled = read_index(spark, folder).where("doc_id != 4").orderBy("length", "doc_id")
    assert sorted(tuple(r) for r in read_records(spark, folder, shuffled).collect()) == sorted(tuple(r) for r in found if r.doc_id not in (None, 4))
    assert sum(p.stat().st_size for p in Path(folder).glob("*.tfrecord")) == sum(2 * len(w) + 16 for w in wanted)
    assert not list(Path(folder).glob("_part*"))


def test_ids_beyond_two_bytes_take_four(spark, tmp_path):
    folder = write_records(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), str(tmp_path), PATH, end_id=70_000)
    assert np.frombuffer(read_records(spark, folder).first().ids, "<u4")[-1] == 70_000


def test_no_documents_give_no_records(spark, tmp_path):
    folder = write_records(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path), PATH)
    assert read_records(spark, folder).count() == 0
