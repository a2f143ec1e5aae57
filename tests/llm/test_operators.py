"""Each text operation against a plain version, on small rows built here, odd ones included.

All texts, names, numbers and secrets are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickforge.llm import components, decontamination, fingerprints, licenses, main_text, ngram_join, packing, phrase_dedup, pseudonyms, quality, suffix_dedup

DOCS = "doc_id long, text string, n_words string, key int, count int"


def corpus() -> list[tuple[int, str | None]]:
    """Random prose with exact and near copies, shared passages, periodic, empty and null texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéüß", k=rng.randint(1, 6))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared = prose(60)
    texts: list[str | None] = [prose(rng.randint(1, 300)) for _ in range(40)]
    texts += [f"{prose(30)} {shared}\n{prose(5)}" for _ in range(6)]
    base = prose(200).split()
    for _ in range(8):
        copy = base[:]
        copy[rng.randrange(200)] = "changed"
        texts.append(" ".join(copy))
    texts += [texts[0], texts[0], None, "", " \t\n", "one", "x" * 400, "go on " * 100, prose(6000)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with further columns whose names the operations use themselves."""
    return spark.createDataFrame([(i, t, "own", 7, 8) for i, t in corpus()], DOCS).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def first_seen(units_of, window: int, join):
    """What is left when units covered by an earlier window go, by a plain scan."""
    seen, left = set(), {}
    for i, text in corpus():
        units = units_of((text or "").encode())
        gone = set()
        for k in range(len(units) - window + 1):
            part = tuple(units[k : k + window])
            gone |= set(range(k, k + window)) if part in seen else set()
            seen.add(part)
        left[i] = join([u for k, u in enumerate(units) if k not in gone])
    return left


@pytest.mark.parametrize(
    ("remove", "units_of", "window", "join"),
    [(suffix_dedup.without_repeated_bytes, list, 100, bytes), (phrase_dedup.without_repeated_phrases, bytes.split, 20, b" ".join)],
)
def test_repeats_are_removed_as_by_a_plain_scan(docs, no_docs, remove, units_of, window, join):
    assert {r.doc_id: bytes(r.kept) for r in remove(docs).collect()} == first_seen(units_of, window, join)
    assert remove(no_docs).count() == 0


def test_rows_that_share_an_id_are_documents_of_their_own(spark):
    text = "".join(chr(97 + i * i % 26) + str(i) for i in range(80))
    rows = suffix_dedup.without_repeated_bytes(spark.createDataFrame([(1, text), (1, text), (1, None), (None, text)], "doc_id long, text string")).collect()
    assert sorted(len(r.kept) for r in rows) == [0, 0, len(text)]


def groups_by_all_pairs(texts: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    """Set size and smallest linked id of every text, by comparing all pairs."""
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(s), group[i]) for i, s in sets.items()}


def test_similar_documents_match_all_pairs(docs, no_docs):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs).collect()}
    assert found == groups_by_all_pairs(corpus())
    assert ngram_join.similar_documents(no_docs).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d = (" ".join(f"{k}{i}" for i in range(30)) for k in "abcd")
    rows = [(1, a), (1, a), (2, b), (3, b), (3, c), (None, c), (None, d), (None, d), (4, None), (4, None), (0, a + " end")]
    left = ngram_join.without_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left), key=str) == sorted([(0, a + " end"), (2, b), (3, c), (None, d), (4, None), (4, None)], key=str)


def test_families_that_share_a_passage_keep_their_links(spark, monkeypatch):
    """Chains of ever further changed copies link only between neighbours; a passage puts all of them on the same lists."""
    monkeypatch.setattr(ngram_join, "PART", 7)
    rng = random.Random(8)
    shared = [f"s{k}" for k in range(60)]
    texts = []
    for family in range(6):
        own = [f"{family}w{k}" for k in range(rng.choice([50, 70, 300]))]
        for step in range(12):
            texts.append(" ".join(shared + own))
            for k in range(4):
                own[len(own) - 1 - (4 * step + k)] = f"{family}x{step}y{k}"
    rng.shuffle(texts)
    texts = list(enumerate(texts))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == groups_by_all_pairs(texts)


def test_entries_of_shared_lists_are_shuffled_once(spark):
    """Lists 10 and 11 have the same members, so one of them stays; an entry that is there twice counts once."""
    entries = spark.createDataFrame([(1, 10), (2, 10), (1, 11), (2, 11), (3, 12), (3, 12), (2, 13), (3, 13), (3, 13)], "doc_id long, key long")
    sizes = spark.createDataFrame([(1, 7), (2, 8), (3, 9)], "doc_id long, n_shingles long")
    found = ngram_join.shared_lists(entries, sizes)
    rows = [(r["key"], r.head, r.head_size, r.doc_id, r.n_shingles) for r in found.collect()]
    assert sorted(rows) == [(10, 1, 7, 1, 7), (10, 1, 7, 2, 8), (13, 2, 8, 2, 8), (13, 2, 8, 3, 9)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].splitlines()
    assert sum("REPARTITION_BY_COL" in line and "ReusedExchange" not in line for line in plan) == 1


def test_bitmaps_tell_half_equal_sets_apart_and_pass_similar_ones():
    values = np.random.default_rng(5).integers(0, 1 << 63, 4000).astype(np.uint64)
    for size in (200, 400, 1500):
        for shared in (size // 2, size * 9 // 10, size):
            a, b = values[:size], values[size - shared : 2 * size - shared]
            differing, most = 2 * (size - shared), 2 * size * 25 // 175
            short = np.array(ngram_join.short_bitmaps([a, b]).to_pylist(), np.int64).view(np.uint64)
            for least in (ngram_join.least_difference(ngram_join.bitmap(a), ngram_join.bitmap(b)), np.bitwise_count(short[0] ^ short[1]).sum()):
                assert least <= differing
                assert (least <= most) == (differing <= most)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 140)} or found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)}


def test_benchmark_passages_are_found_in_place(spark):
    item = "What is the name of the ninth river that crosses the old town near Élan?"
    rows = [(1, f"Intro, é. {item.upper().replace('É', 'é')} End"), (2, "short Item!"), (3, None), (4, ""), (5, "nothing here")]
    bench = spark.createDataFrame([("a", item.replace("Élan", "élan")), ("b", "short item"), ("c", None), ("d", "?!")], "item_id string, text string")
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for shard_bytes in (1 << 20, 30):
        hits = {r.doc_id: r for r in decontamination.contamination(decontamination.benchmark_hits(table, bench, shard_bytes=shard_bytes)).collect()}
        assert [(hits[i].n_words, hits[i].n_hit, hits[i].items, hits[i].contaminated) for i in range(1, 6)] == [(18, 15, ["a"], True), (2, 2, ["b"], True), (0, 0, [], False), (0, 0, [], False), (2, 0, [], False)]
        assert rows[0][1][hits[1].starts[0] : hits[1].ends[0]].startswith("WHAT IS")
    assert {r.doc_id for r in decontamination.without_contaminated(table, bench).collect()} == {3, 4, 5}


def test_benchmark_hits_are_those_of_each_row_for_any_number_of_shards(spark):
    rows = [(1, "the first item"), (1, "quite clean"), (1, "quite clean"), (None, "the first item, second thing"), (None, "clean too"), (2, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    bench = spark.createDataFrame([("a", "the first item"), ("b", "second thing"), ("c", "third one")], "item_id string, text string").coalesce(1)
    for shard_bytes in (1 << 20, 20):
        hits = decontamination.contamination(decontamination.benchmark_hits(table, bench, shard_bytes=shard_bytes)).collect()
        assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in hits), key=str) == sorted([(1, 3, 3, ["a"]), (1, 2, 0, []), (1, 2, 0, []), (None, 5, 5, ["a", "b"]), (None, 2, 0, []), (2, 0, 0, [])], key=str)
        left = decontamination.without_contaminated(table, bench, shard_bytes=shard_bytes).collect()
        assert sorted(map(tuple, left), key=str) == sorted([rows[1], rows[2], rows[4], rows[5]], key=str)


def test_pseudonyms_keep_formats_and_links(spark):
    rows = ["card 4111111111111111 and 4111 1111 1111 1111", "born 1985-02-28, not 2021-02-31", "ip 10.1.2.3 +1 (017) 555-7713", "TOKEN 9233A8ECF7C5B09FE5949719B6B82BC439E9329B a.b@mail.example!", None, "", "4 plain words, 12"]
    out = [r.text for r in pseudonyms.pseudonymise(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), "k").orderBy("doc_id").collect()]
    card, spaced = re.fullmatch(r"card (\d{16}) and (\d{4} \d{4} \d{4} \d{4})", out[0]).groups()
    digits = [int(d) for d in reversed(card)]
    assert card == spaced.replace(" ", "") != "4111111111111111"
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert re.fullmatch(r"born (?!1985-02-28)\d{4}-\d\d-\d\d, not 2021-02-31", out[1])
    assert re.fullmatch(r"ip (?!10\.1\.2\.3)[\d.]+ \+1 \(\d{3}\) \d{3}-\d{4}", out[2])
    assert re.fullmatch(r"TOKEN [0-9A-F]{40} user-[0-9a-f]{16}@mail\.invalid!", out[3])
    assert out[4:] == [None, "", "4 plain words, 12"]


def test_only_numbers_with_a_right_check_digit_are_card_numbers(spark):
    """The numbers are made up: well-known test cards, the same with a wrong last digit, a time in milliseconds and a barcode."""
    rows = ["4111111111111111", "4111 1111 1111 1111", "378282246310005", "4111111111111112", "4111-1111-1111-1112", "at 1700000000001 sharp", "4006381333931", "078-05-1120"]
    out = pseudonyms.pseudonymise(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), "k").orderBy("doc_id").collect()
    assert [r.text != text for r, text in zip(out, rows)] == [True] * 3 + [False] * 4 + [True]
    assert [r.n_pseudonyms for r in out] == [1] * 3 + [0] * 4 + [1]


def test_phone_numbers_in_short_groups_are_replaced_in_any_text(spark):
    """The numbers are made up."""
    rows = ["call +45 12 34 56 78", "or +49 171 234 567 now", "or +45 12 34 56 78, a@mail.example"]
    out = pseudonyms.pseudonymise(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), "k").orderBy("doc_id").collect()
    assert [r.n_pseudonyms for r in out] == [1, 1, 2]
    assert "12 34 56 78" not in out[0].text and "171 234 567" not in out[1].text
    assert out[0].text.removeprefix("call ") == out[2].text.removeprefix("or ").split(",")[0]


def test_a_permutation_reaches_every_number_once(spark):
    from pyspark.sql import functions as F

    digits = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    assert digits.select(pseudonyms.permuted_digits("k", "test", F.col("d")).alias("p")).distinct().where("length(p) = 3").count() == 1000


def test_sequences_are_gapless_and_hold_the_tokens(docs, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rows = Tokenizer.from_file(path), packing.packed_sequences(docs, path, length=512).collect()
    for i, text in corpus():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert [zlib.crc32(ids[k : k + 512].tobytes()) for k in range(0, len(ids), 512)] == [r.ids_crc32 for r in sorted(rows, key=lambda r: r.piece) if r.doc_id == i]
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512 and len(ends) <= sum(ends.values()) / 512 + 3
    assert packing.packed_sequences(no_docs, path).count() == 0


def test_a_packing_task_keeps_a_bounded_number_of_words_and_leaves_none(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    monkeypatch.setattr(packing, "CACHED_WORDS", 20)
    text = " ".join(f"word{i} Other{i}." for i in range(200))
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": [text, None]})
    cut = packing.piece_cutter(path, 4096, 1)(iter([batch]))
    rows = next(cut).to_pylist()
    assert 0 < len(packing.word_codes(path)) <= 20
    assert next(cut, None) is None and not packing.word_codes(path)
    ids = np.array([*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 1], "<u4")
    assert [(r["doc_id"], r["length"], r["ids_crc32"]) for r in rows] == [(1, len(ids), zlib.crc32(ids.tobytes())), (2, 1, zlib.crc32(np.array([1], "<u4").tobytes()))]


def test_quality_is_learned_and_held_out_texts_are_told_apart(spark):
    rng = random.Random(2)
    noise = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) + rng.choice(("###", "%%%")) for _ in range(40))
    clean = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40))
    rows = [(i, noise() if i % 3 == 0 else clean()) for i in range(300)] + [(300, None), (301, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    scores = {r.doc_id: r for r in quality.quality_scores(table, labels, "doc_id < 200").collect()}
    assert np.mean([scores[i].predicted == (i % 3 > 0) for i in range(200, 300)]) > 0.95
    assert scores[300].score == scores[301].score and 0 <= scores[300].score <= 1
    assert quality.quality_scores(table, labels, "false").where("score = 0.5").count() == 302


def test_fingerprints_stand_beside_the_other_columns(docs, no_docs):
    rows = fingerprints.fingerprinted(docs, fingerprint="text")
    assert rows.columns == [*docs.columns, "fingerprint"]
    found = {r.doc_id: r for r in rows.withColumn("same", fingerprints.resemblance(F.col("fingerprint"), F.col("fingerprint"))).collect()}
    texts = dict(corpus())
    assert all((found[i].fingerprint == []) == (not (t or "").split()) and found[i].same == 1 for i, t in texts.items())
    assert len({tuple(found[i].fingerprint) for i, t in texts.items() if t == texts[0]}) == 1
    assert fingerprints.fingerprinted(no_docs, fingerprint="text").count() == 0


def test_license_notices_are_found_at_their_place(spark):
    rows = [(1, "é some words here. Released under the MIT License. more"), (2, "LICENSED!! UNDER!! CC!! BY-NC!! 4.0."), (3, None), (4, "the MIT License is not named so")]
    found = [tuple(r) for r in licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()]
    assert found == [(1, "MIT", 19, 49, 1.0), (2, "CC-BY-NC-4.0", 0, 35, 1.0)]


def test_notices_shorter_than_a_shingle_are_found_in_longer_texts(spark):
    rows = [(1, "Some words stand before it, all RIGHTS reserved. And several more stand after it"), (2, "here they have all rights"), (3, "reserved for all"), (4, "All rights reserved")]
    found = [tuple(r) for r in licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()]
    assert found == [(1, "All rights reserved", 28, 47, 1.0), (4, "All rights reserved", 0, 19, 1.0)]


def test_licenses_are_told_apart_by_terms_and_version(spark):
    header = licenses.GNU_HEADER.format("program", "General Public License", "2")
    texts = {
        "Licensed under the MIT License": ["MIT"],
        "Data is licensed under CC BY 4.0, pictures under CC BY-SA 3.0.": ["CC-BY-4.0", "CC-BY-SA-3.0"],
        "under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License": ["CC-BY-NC-ND-4.0"],
        "released under CC0": ["CC0"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU General Public License.": ["GPL"],
        "under the terms of version 2.1 of the GNU Lesser General Public License": ["LGPL-2.1"],
        "distributed under the Mozilla Public License, v. 2.0": ["MPL-2.0"],
        "dual-licensed under MIT or Apache-2.0": ["MIT", "Apache-2.0"],
        "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
        f"Some words. {header} More words.": ["GPL-2.0-or-later file header"],
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007": ["LGPL-3.0 text"],
        "under MIT leadership": [],
    }
    rows = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id", "start").collect()
    assert {text: [r.license for r in rows if r.doc_id == i] for i, text in enumerate(texts)} == texts


def test_main_text_leaves_out_template_and_notices(spark):
    page = "<html><body><div id=top>Site name</div><div class='cookie-notice'>We use cookies</div><div><h2>T&eacute; {0}</h2><p>Body {0} <b>x</b>y&nbsp; z<br>on</div><div class=comments><p>nice</p></div><script>1</script></body>"
    rows = [(i, f"http://site.example/{i}", page.format(i)) for i in range(4)] + [(8, None, None), (9, "http://other.example", "<article><h1>A</h1><form>b</form>c</article>d")]
    found = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Té {i}\nBody {i} xy z on" for i in range(4)} | {8: "", 9: "A\nc"}


def test_site_text_inside_the_article_is_left_out(spark):
    """Made-up pages: all share a line in main, most a box of its own tag, and some are versions of one article."""
    page = "<html><body><main><h1>Title {0}</h1><p>Body {0}</p>{1}<p class=shop>Buy our mug today</p></main></body></html>"
    box = "<section class=offer>Half price this week</section>"
    rows = [(i, f"http://site.example/{i}", page.format(i, box if i % 4 else "")) for i in range(8)]
    rows += [(10 + i, f"http://few.example/{i}", page.format("same", "")) for i in range(5)]
    rows += [(20 + i, f"http://news.example/{i}", f"<article><p>First part<p>Second part<p>Seen {i} times</article>" if i < 3 else f"<article><p>Other {i}</article>") for i in range(5)]
    found = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == (
        {i: f"Title {i}\nBody {i}" for i in range(8)}
        | {10 + i: "Title same\nBody same\nBuy our mug today" for i in range(5)}
        | {20 + i: f"First part\nSecond part\nSeen {i} times" for i in range(3)}
        | {23: "Other 3", 24: "Other 4"}
    )


def test_license_scan_equals_a_plain_search_for_contained_shingles(spark):
    """Made-up notices stand in made-up texts, with more and more of their words changed."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    notices = {f"notice {n}": " ".join(rng.choices(words, k=n)) for n in (5, 7, 12, 40)}
    texts = []
    for notice in notices.values():
        for changes in range(10):
            copy = notice.split()
            for at in rng.sample(range(len(copy)), min(changes // 2, len(copy))):
                copy[at] = "other"
            texts.append(" ".join([*rng.choices(words, k=rng.randint(0, 60)), *copy, *rng.choices(words, k=rng.randint(0, 60))]))
    shingles = lambda text: [tuple(text.split()[i : i + 5]) for i in range(len(text.split()) - 4)]
    contained = lambda notice, text: 4 * len(set(shingles(notice)) & set(shingles(text))) >= 3 * len(set(shingles(notice)))
    expected = {(i, name) for i, text in enumerate(texts) for name, notice in notices.items() if contained(notice, text)}
    found = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), notices)
    assert {(r.doc_id, r.license) for r in found.collect()} == expected


def test_license_statements_are_retrieved_by_their_wordings():
    wordings = licenses.Retrieval(licenses.WORDINGS, licenses.STATEMENT_WORDS, licenses.CONTAINMENT, licenses.COLLISION)
    text = np.frombuffer(b"Some words. Released under the MIT License. More words", np.uint8)
    hashes, _, firsts = licenses.text_words(text, np.array([0, len(text)]))
    assert ("under the MIT License", 3, 6) in {(name, a, b) for _, name, a, b, _, _ in wordings.places(hashes, firsts)}
