"""Extract the main text of web pages by deducing each site's page template.

Tokens of a page are its tags, with the elements around them, and its text
blocks. Tokens that occur equally often on every page of a host share an
occurrence vector and form an equivalence class. Classes whose tokens come on
every page, and repeated classes nested within them, are the host's template,
inside the article as well as around it. What the template doesn't explain fills
its slots; the slots of menus, notices, forms and the like are left out, and the
rest is the main text.

Vectors are compared by keyed sums over a host's pages, so they are computed by
plain aggregation, however many pages a host has.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.texts import cut_lineage, table
from tickforge.session import ship_package

# Comments, elements without running text, other tags, and declarations.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|select|button|title|object|canvas)\b.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:[^<>"']++|"[^"]*"|'[^']*')*+)>|<[!?/a-z][^>]*>""",
    re.S | re.I,
)
LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ASIDE = frozenset("nav footer aside form dialog menu".split())
# Words in class, id and role that name parts beside the article.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice popup promo related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Fewest different pages of a host before text that all of them share counts as template.
LEAST_PAGES = 3
# Largest template table, in bytes, that is sent to every task.
BROADCAST_BYTES = 32 << 20


@dataclass
class Block:
    text: str
    article: bool  # inside an article or main element
    aside: bool  # inside a menu, notice, form or the like


def parts(page: str) -> tuple[list[Block], Counter[str]]:
    """Text blocks of a page in order, and how often each of its tags occurs."""
    blocks: list[Block] = []
    tags: Counter[str] = Counter()
    run: list[str] = []
    article, skipped, depth, at, around = 0, "", 0, 0, ""

    def close() -> None:
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            blocks.append(Block(text, article > 0, bool(skipped)))
        run.clear()

    for m in MARKUP.finditer(page):
        run.append(page[at : m.start()])
        at = m.end()
        if not m["name"]:
            continue
        name, end = m["name"].lower(), bool(m["end"])
        if name in INLINE:
            if name == "br":
                run.append(" ")
            if name not in ("span", "a", "label"):
                continue
        else:
            close()
        labels = " ".join(a or b or c for a, b, c in LABELS.findall(m["rest"])).lower() if "=" in m["rest"] else ""
        tags[f"{around}>{m['end']}{name} {labels}"] += 1
        if name in ("article", "main") and not (words := ASIDE_WORDS & set(re.split(r"[^a-z]+", labels))):
            article = max(0, article + (-1 if end else 1))
            around = name if article else ""
            if not end and skipped not in ("article", "main"):
                skipped, depth = "", 0  # an element left open before the article ends here
        elif skipped:
            if name == skipped:
                depth += -1 if end else 1
                if not depth:
                    if name in INLINE:
                        close()
                    skipped = ""
        elif not end and name not in VOID and name not in ("html", "body"):
            named = ASIDE_WORDS & set(re.split(r"[^a-z]+", labels)) if labels else set()
            if name in ASIDE or named or name == "header" and not article:
                if name in INLINE:
                    close()
                skipped, depth = name, 1
    run.append(page[at:])
    close()
    return blocks, tags


def block_token(block: Block) -> str:
    """Equal text inside and outside the article plays different parts in a page."""
    return f"{'article' if block.article else 'page'} text {block.text}"


def body(blocks: list[Block]) -> list[Block]:
    """The blocks that may hold main text: those of the article, or all where a page has none."""
    inside = any(b.article for b in blocks)
    return [b for b in blocks if not b.aside and b.article >= inside]


def token(text: str) -> int:
    """A 64-bit id of a token."""
    raw = text.encode("utf-8", "surrogatepass")
    return (crc32(raw) << 31) ^ crc32(raw[::-1])


def list_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every tag and text block of every page with its number of occurrences.

    A page is known by its body, so copies of one article are one page.
    """
    for whole in batches:
        for first in range(0, whole.num_rows, 500):
            batch = whole.slice(first, 500)
            hosts, pages, kinds, tokens, counts = [], [], [], [], []
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                blocks, tags = parts(page or "")
                texts = Counter(map(block_token, blocks))
                hosts += [host] * (len(tags) + len(texts))
                pages += [token("\n".join(b.text for b in body(blocks)))] * (len(tags) + len(texts))
                kinds += ["tag"] * len(tags) + [t.split(" ", 1)[0] for t in texts]
                tokens += map(token, [*tags, *texts])
                counts += [*tags.values(), *texts.values()]
            types = {"host": pa.string(), "page": pa.int64(), "kind": pa.string(), "token": pa.int64(), "n": pa.int64()}
            yield table(dict(zip(types, (hosts, pages, kinds, tokens, counts))), types)


def site_templates(pages: DataFrame) -> DataFrame:
    """The template of every host: ``host`` and ``tokens``, the texts of its valid classes.

    A class is valid if its tokens come on every page of the host (the frame), or
    if several tokens share one vector on at least LEAST_PAGES pages and half of
    all (a nested, repeated part such as a list entry). Inside the article, where
    versions of one article also share their texts, such a part must have a tag of
    its own.
    """
    tokens = pages.select("host", "html").mapInArrow(list_tokens, "host string, page long, kind string, token long, n long")
    tokens = tokens.groupBy("host", "page", "kind", "token").agg(F.max("n").alias("n"))
    # Two tokens have the same sums over pages only if they occur equally often on each.
    weight = F.pmod(F.xxhash64("page"), F.lit(1 << 40)).cast("decimal(18,0)")
    vectors = tokens.groupBy("host", "kind", "token").agg(F.sum(weight * F.col("n")).alias("vector"), F.count("*").alias("pages"))
    # A host's classes are reduced to those on most pages at once: its frame is on all of them.
    frame = vectors.groupBy("host").agg(F.max("pages").alias("all_pages"))
    classes = vectors.where(F.col("pages") >= LEAST_PAGES).groupBy("host", "vector", "pages").agg(F.collect_set(F.struct("kind", "token")).alias("members"))
    nested = (2 * F.col("pages") >= F.col("all_pages")) & (F.size("members") > 1)
    tagged = F.exists("members", lambda m: m["kind"] == "tag")
    explained = lambda m: (m["kind"] != "tag") & ((F.col("pages") == F.col("all_pages")) | (nested & (tagged | (m["kind"] == "page"))))
    valid = classes.join(frame, "host").select("host", F.transform(F.filter("members", explained), lambda m: m["token"]).alias("tokens")).where(F.size("tokens") > 0)
    return valid.groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("tokens"))


def fill_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text that is left of each page when its template and the parts beside the article are taken out."""
    for batch in batches:
        texts = []
        for i in range(batch.num_rows):
            blocks, _ = parts(batch.column("html")[i].as_py() or "")
            known = set(batch.column("tokens")[i].as_py() or ())
            texts.append("\n".join(b.text for b in body(blocks) if token(block_token(b)) not in known))
        yield table({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": texts}, {"text": pa.string()})


def main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text``, ``n_chars``.

    ``pages`` has ``page_id``, ``url``, ``html``; other columns are ignored. Blocks
    are joined by one newline, white space within a block is one space, and
    character references are decoded. A null or empty page, or one without main
    text, has an empty text. Pages without a host share one template. Repeated
    pages count once for a template and are returned as often as they occur.
    A line that every page of a host repeats in its article is site text, also if
    it is a heading; a host needs LEAST_PAGES different pages to show that.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"), host.alias("host"))
    found = cut_lineage(site_templates(pages))
    size = found.agg(F.sum(8 * F.size("tokens") + F.length("host"))).first()[0] or 0
    joined = pages.join(F.broadcast(found) if size <= BROADCAST_BYTES else found, "host", "left")
    texts = joined.mapInArrow(fill_slots, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
