"""Main text of web pages, by wrappers inferred from the pages of each host.

A wrapper is a union-free regular expression over a host's markup: elements in
order, each required, optional or repeated, with slots for text.  It is inferred
by aligning the pages' token streams one after another.  Where they differ, a
stretch that repeats the one before it makes that one repeated, and any other
becomes optional; differing texts become slots.  Wrappers themselves align the
same way, so every task infers one from its pages and those merge per host.

The wrapper then tells which slots can hold the article.  Navigation, notices,
adverts, forms and comments never do.  On a page with text in an element that
marks articles, only such slots count.  On any other page, slots that are mostly
links or read the same on every page of the host go, and the rest is the article.

Defined results: null or empty html has an empty text; a null url counts as a
host of its own; markup may be cut off or left open; elements nested deeper than
DEPTH belong to the one above; repeated pages stay.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warnlens.llm.common import per_batch, stage, table

DEPTH = 60
#: Wrappers of one host that are merged together before those results are.
SPREAD = 64

ATTRIBUTES = r"""(?:"[^"]*"|'[^']*'|[^'">])*"""
TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|select|textarea)\b{ATTRIBUTES}>"
                   rf".*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)({ATTRIBUTES})>|<[!?][^>]*>|[^<]+|<", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
#: Elements that end when another of the same set begins.
CLOSES = {tag: group for group in ({"p"}, {"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}) for tag in group}
ENDS_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p "
             "pre section table ul".split())
ARTICLE = {"article", "main"}
#: What a text slot can be: beside the article, in an element that marks one, or in any other.
NEVER, MARKED, PLAIN = 0, 1, 2
#: Elements and words of class, id or role that never hold an article.
BESIDE = set("head nav aside footer form button dialog menu".split())
BESIDE_NAMES = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
                   "consent contentinfo cookie cookies disqus footer form gdpr login masthead menu modal nav navbar "
                   "navigation newsletter notice notices notification popup promo promotion recommended related "
                   "replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
                   "widget".split())


@dataclass
class Node:
    """An element of a page or wrapper; ``name`` '#' is text.  It is optional where ``pages`` is under its parent's."""

    name: str
    pages: int = 1
    repeated: bool = False
    characters: int = 0
    linked: int = 0
    same: str | None = None
    children: list[Node] = field(default_factory=list)
    level: int = 0


def label(tag: str, attributes: str) -> str:
    """Tag and names, without numbers, which tend to differ by page."""
    names = " ".join("".join(m) for m in NAMES.findall(attributes)) if "=" in attributes else ""
    return " ".join([tag, *re.findall(r"[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", names).lower())])


def events(html: str) -> Iterator[tuple[str, str]]:
    """('open', label), ('close', tag), ('text', raw text) and ('space', ''), with every element closed once."""
    inside: list[str] = []
    for m in TOKEN.finditer(html):
        tag = m[3]
        if tag is None:
            if m[0][0] != "<" or m[0] == "<":
                yield "text", m[0]
            continue
        tag = tag.lower()
        if tag in EMPTY:
            if tag not in INLINE:
                yield "space", ""
        elif m[2]:
            # An end tag without its element is ignored; open elements inside it end with it.
            if tag in inside:
                while True:
                    last = inside.pop()
                    yield "close", last
                    if last == tag:
                        break
        else:
            if tag in ENDS_P:
                while "p" in inside[-8:]:
                    yield "close", inside.pop()
            group = CLOSES.get(tag, ())
            if inside and inside[-1] in group:
                yield "close", inside.pop()
            inside.append(tag)
            yield "open", label(tag, m[4])
    while inside:
        yield "close", inside.pop()


def digest(text: str) -> str:
    return blake2b(text.encode("utf-8", "surrogatepass"), digest_size=12).hexdigest()


def shown(name: str) -> bool:
    """Whether an element takes part in the structure: inline ones only if they are named."""
    return name.partition(" ")[0] not in INLINE or " " in name


def read(html: str) -> Node:
    """The page as a tree of structural elements with its runs of text."""
    root = Node("page")
    path: list[Node | None] = [root]
    links = 0
    for kind, value in events(html):
        if kind == "open":
            links += value.partition(" ")[0] == "a"
            structural = shown(value) and len(path) < DEPTH
            if structural:
                node = Node(value)
                next(p for p in reversed(path) if p).children.append(node)
            path.append(node if structural else None)
        elif kind == "close":
            links -= value == "a"
            closed = path.pop()
            if closed:
                closed.children = align([], closed.children, 1)
        elif kind == "text" and not value.isspace():
            text = " ".join(value.split())
            next(p for p in reversed(path) if p).children.append(
                Node("#", characters=len(text), linked=len(text) * bool(links), same=digest(text)))
    root.children = align([], root.children, 1)
    return root


def merge(a: Node, b: Node, again: bool = False) -> None:
    """Add b to a; ``again`` if b repeats a on the same page."""
    a.repeated |= b.repeated or again
    a.pages = max(a.pages, b.pages) if again else a.pages + b.pages
    a.characters += b.characters
    a.linked += b.linked
    a.same = a.same if a.same == b.same else None
    a.children = align(a.children, b.children)


def matches(a: list[Node], b: list[Node]) -> list[tuple[int, int]]:
    """Places of a longest common subsequence of names."""
    if [x.name for x in a] == [x.name for x in b]:
        return [(i, i) for i in range(len(a))]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            best[i][j] = best[i + 1][j + 1] + 1 if a[i].name == b[j].name else max(best[i + 1][j], best[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(a) and j < len(b):
        if a[i].name == b[j].name:
            out.append((i, j))
            i, j = i + 1, j + 1
        elif best[i + 1][j] >= best[i][j + 1]:
            i += 1
        else:
            j += 1
    return out


def align(a: list[Node], b: list[Node], longest: int = 3) -> list[Node]:
    """One sequence for both: what matches is merged, what repeats its predecessor joins it, the rest is optional."""
    out: list[Node] = []

    def add(extra: list[Node]) -> None:
        while extra:
            for n in range(min(longest, len(extra), len(out)), 0, -1):
                if [x.name for x in out[-n:]] == [x.name for x in extra[:n]]:
                    for old, new in zip(out[-n:], extra[:n], strict=True):
                        merge(old, new, again=True)
                    extra = extra[n:]
                    break
            else:
                out.append(extra[0])
                extra = extra[1:]

    i = j = 0
    for x, y in [*matches(a, b), (len(a), len(b))]:
        add(a[i:x])
        add(b[j:y])
        if x < len(a):
            merge(a[x], b[y])
            out.append(a[x])
        i, j = x + 1, y + 1
    return out


def choose(wrapper: Node) -> Node:
    """Mark the text slots that can hold the article."""
    slots: list[tuple[Node, bool]] = []

    def walk(node: Node, marked: bool) -> None:
        tag, *names = node.name.split(" ")
        marked |= tag in ARTICLE
        if tag in BESIDE or not BESIDE_NAMES.isdisjoint(names) or tag == "header" and not marked:
            return
        if tag == "#":
            slots.append((node, marked))
        for child in node.children:
            walk(child, marked)

    walk(wrapper, False)
    fixed = []
    for slot, marked in slots:
        if marked:
            slot.level = MARKED
        elif slot.linked * 2 <= slot.characters:
            if slot.same is not None and slot.pages > 2 and wrapper.pages > 2:
                fixed.append(slot)
            else:
                slot.level = PLAIN
    if not any(slot.level for slot, _ in slots):
        # All pages of the host are copies of one.
        for slot in fixed:
            slot.level = PLAIN
    return wrapper


def extract(html: str | None, wrapper: Node) -> str:
    """Text of the article's slots, blocks and runs of white space parted by one space."""
    out: list[tuple[int, str]] = []
    wanted, links = PLAIN, 0
    # For each open element its place in the wrapper and the number of the child reached there.
    path: list[list] = [[wrapper, 0]]

    def follow(name: str) -> Node | None:
        node, at = path[-1]
        if node is None:
            return None
        ahead = node.children[at:] + node.children[:at]
        for n, child in enumerate(ahead):
            if child.name == name:
                path[-1][1] = (at + n) % len(node.children)
                return child
        return None

    for kind, value in events(html or ""):
        if kind == "text":
            slot = follow("#")
            if slot and slot.level:
                out.append((slot.level, unescape(value)))
                if slot.level == MARKED and not links and not value.isspace():
                    wanted = MARKED
            elif value.isspace():
                out.append((NEVER, " "))
        elif kind == "open":
            structural = shown(value) and len(path) < DEPTH
            path.append([follow(value), 0] if structural else path[-1])
            links += value.partition(" ")[0] == "a"
            if value.partition(" ")[0] not in INLINE:
                out.append((NEVER, " "))
        else:
            if kind == "close":
                path.pop()
                links -= value == "a"
            if value not in INLINE:
                out.append((NEVER, " "))
    return " ".join("".join(text if level in (NEVER, wanted) else " " for level, text in out).split())


def host(url: str | None) -> str:
    found = re.match(r"\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", url or "", re.I)
    return found[1].lower() if found else ""


def wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) inferred from all pages (url, html)."""

    def infer(batch: pa.RecordBatch) -> pa.RecordBatch:
        found: dict[str, Node] = {}
        for url, html in zip(batch.column("url").to_pylist(), batch.column("html").to_pylist(), strict=True):
            page = read(html or "")
            if (h := host(url)) in found:
                merge(found[h], page)
            else:
                found[h] = page
        return pa.record_batch([pa.array(found, pa.string()), pa.array(map(pickle.dumps, found.values()), pa.binary())],
                               ["host", "wrapper"])

    def join(part: pd.DataFrame) -> pd.DataFrame:
        first, *others = map(pickle.loads, part["wrapper"])
        for other in others:
            merge(first, other)
        return pd.DataFrame({"host": part["host"][:1], "wrapper": [pickle.dumps(first)]})

    schema = "host string, wrapper binary"
    parts = pages.select("url", "html").mapInArrow(per_batch(infer), schema)
    some = parts.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(SPREAD))).applyInPandas(join, schema)
    return some.groupBy("host").applyInPandas(join, schema)


def extract_pages(pages: DataFrame) -> DataFrame:
    """pages' page_id and url with the main text of each."""
    known = stage(wrappers(pages), "wrappers")
    chosen: dict[bytes, Node] = {}

    def wrapper(pickled: bytes) -> Node:
        if pickled not in chosen:
            if len(chosen) > 1000:
                chosen.clear()
            chosen[pickled] = choose(pickle.loads(pickled))
        return chosen[pickled]

    main = F.pandas_udf(lambda html, w: pd.Series([extract(h, wrapper(x)) for h, x in zip(html, w, strict=True)]),
                        "string")
    by_host = pages.select("page_id", "url", "html", F.udf(host, useArrow=True)("url").alias("host"))
    return by_host.join(known, "host").select("page_id", "url", main("html", "wrapper").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page and its length in characters."""
    return extract_pages(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
