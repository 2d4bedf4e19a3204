"""The main text of web pages, by deducing each host's page template.

Pages of one host come from one template.  Its tokens are the elements of a page
and its blocks of text.  Tokens that occur equally often on every page of the
host form an equivalence class.  Classes of several tokens that span nearly all
pages are the template; what varies between their members are its slots, and the
slots outside page furniture hold a page's text.  On a page a class holds only
where its members stand in the order that they have on the whole host.  A host of
few different pages shows no template: what they share may well be their text.

Occurrence vectors over all pages of a host are never gathered.  Each token has
the sum of one hash per page and count, and equal vectors give equal sums, so
the classes come from one aggregation however many pages a host has.
"""

from __future__ import annotations

import html as references
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlane.llm.url_filter import host_of
from eventlane.session import materialize

#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body button canvas caption center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre section select summary table"
    " tbody td template tfoot th thead title tr ul".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup; it runs to the closing tag.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
#: Elements that are never part of an article.
FURNITURE = frozenset(
    "aside button canvas dialog footer form head header iframe input menu nav noembed noframes noscript object script select style"
    " svg template textarea title".split()
)
#: Elements that no class or id marks as furniture.
WHOLE = frozenset("article body html main".split())
#: Words in an element's class or id that mark it the same way, unless it holds most of the text of its pages.
NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer login masthead menu"
    " modal nav navbar navigation newsletter notice notices popup promo promoted related replies share sharing sidebar signup social sponsor"
    " sponsored subscribe toolbar widget".split()
)
_HEADERS = frozenset(["header", "page-header", "site-header"])
_SIBLINGS = frozenset("dd dt li option p td th tr".split())
#: Elements that are parts of the passage around them, not passages of their own.
PARTS = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 hgroup li p pre td th tr".split())

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>"'<]++|"[^"<]*+"|'[^'<]*+')*+[^>]*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_CLOSE = {name: re.compile(f"</{name}", re.I) for name in RAW}

#: Tokens counted in a task before their counts are passed on.
HELD = 50_000
#: Percent of a host's pages that a class of the template spans, and its least number of tokens.
SUPPORT = 90
TOKENS = 2
#: Different pages that must share a token before it can belong to the template.
PAGES = 5


def _is_marked(name: str, labels: list[str]) -> bool:
    return name not in WHOLE and any(x in _HEADERS or not NAMES.isdisjoint(re.split("[^a-z0-9]+", x)) for x in labels)


def walk(page: str, is_furniture: Callable[[int], bool]) -> Iterator[tuple[str, int, str, bool]]:
    """Events of a page in order: kind, place, value, whether outside all furniture.

    ``open`` and ``close`` come for block elements, with the element's name;
    ``break`` for a tag that only ends a block; ``text`` for text between tags, as
    written.  A place is a hash of the names, classes and ids from the root down;
    ``is_furniture`` decides for the places of elements whose class or id marks them.
    """
    stack: list[tuple[str, int, bool]] = []
    open_names: dict[str, int] = {}
    place, clean = 0, True

    def pop() -> tuple[str, int, str, bool]:
        nonlocal place, clean
        name, here, was_clean = stack.pop()
        open_names[name] -= 1
        place, clean = stack[-1][1:] if stack else (0, True)
        return "close", here, name, was_clean

    at = 0
    while at < len(page):
        m = _TAG.search(page, at)
        end = m.start() if m else len(page)
        if end > at:
            yield "text", place, page[at:end], clean
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        name = m[2].lower()
        if m[1]:
            if open_names.get(name):
                while stack[-1][0] != name:
                    yield pop()
                yield pop()
            elif name in BLOCKS:
                yield "break", place, name, clean
            continue
        if name in BLOCKS:
            while open_names.get("p") or stack and name in _SIBLINGS and stack[-1][0] == name:
                yield pop()
        if name in VOID:
            if name == "br":
                yield "text", place, " ", clean
            elif name in BLOCKS:
                yield "break", place, name, clean
            continue
        if name in BLOCKS or name in FURNITURE:
            found = _NAMED.findall(m[3]) if m[3] else []
            labels = " ".join(a or b or c for a, b, c in found).lower().split()
            place = crc32(" ".join([name, *sorted(labels)]).encode(), place)
            clean = clean and name not in FURNITURE and not (_is_marked(name, labels) and is_furniture(place))
            stack.append((name, place, clean))
            open_names[name] = open_names.get(name, 0) + 1
            yield "open", place, name, clean
        if name in RAW:
            close = _CLOSE[name].search(page, at)
            at = close.start() if close else len(page)
    while stack:
        yield pop()


def read_blocks(page: str, is_furniture: Callable[[int], bool]) -> tuple[list[tuple[str, int, int]], dict[int, list[int]]]:
    """The blocks of text outside furniture, with the token and passage of each, and every element's number and characters.

    Blocks inside an ``article`` element have the token 0: they are text even if every page has them.
    """
    blocks: list[tuple[str, int, int]] = []
    elements: dict[int, list[int]] = {}
    held = [0]  # characters in each open element, the page itself first
    passages, opened = [0], 0
    articles = 0
    parts: list[str] = []
    at = 0

    def end_block() -> None:
        text = " ".join(references.unescape("".join(parts)).split())
        if text:
            blocks.append((text, 0 if articles else at << 31 ^ crc32(text.encode("utf-8", "replace")), passages[-1]))
            held[-1] += len(text)
        parts.clear()

    for kind, place, value, clean in walk(page, is_furniture):
        if kind == "text":
            if clean:
                parts.append(value)
                at = place
            continue
        if parts:
            end_block()
        if kind == "open":
            opened += 1
            articles += value == "article"
            passages.append(passages[-1] if value in PARTS else opened)
            held.append(0)
        elif kind == "close":
            passages.pop()
            articles -= value == "article"
            chars = held.pop()
            held[-1] += chars
            if clean:
                own = elements.setdefault(place, [0, 0])
                own[0] += 1
                own[1] += chars
    end_block()
    return blocks, elements


COUNTS = ["host", "sort", "token", "pages", "times", "print", "chars", "around", "place", "seen"]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[tuple[str, str, int], list[int]] = {}

    def rows() -> pa.RecordBatch:
        columns = [*zip(*(k + tuple(v) for k, v in totals.items()))]
        totals.clear()
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], COUNTS)

    for batch in batches:
        for host, page in zip(*(batch.column(c).to_pylist() for c in ("host", "html"))):
            marked: set[int] = set()
            blocks, elements = read_blocks(page or "", lambda place: marked.add(place) or False)
            if not blocks:
                continue
            key = crc32("\n".join(text for text, _, _ in blocks).encode("utf-8", "replace"))
            around = sum(len(text) for text, _, _ in blocks)
            first = {token: i for i, (_, token, _) in reversed([*enumerate(blocks)]) if token}
            seen = {("text", token): (times, 0) for token, times in Counter(token for _, token, _ in blocks if token).items()}
            seen |= {("marked" if place in marked else "element", place): own for place, own in elements.items()}
            seen["page", 0] = 1, around
            for (sort, token), (times, chars) in seen.items():
                own = totals.setdefault((host, sort, token), [0] * 7)
                for i, value in enumerate((1, times, (key * (2 * times + 1)) % (1 << 32), chars, around, first.get(token, 0))):
                    own[i] += value
                own[6] |= 1 << key % 63
            if len(totals) > HELD:
                yield rows()
    if totals:
        yield rows()


def deduce_templates(df: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """For every host, ``fixed``: the classes of text in its template, each in page order, and ``spared``: places that are no furniture.

    Pages without text don't count.  A class of the template has at least two
    tokens and spans nine tenths of the host's pages, and about five different
    ones or more; copies of a page count once there.  An element marked as furniture
    by its class or id is spared when it holds most of the text of the pages that have it.
    """
    schema = "host string, sort string, token long, pages long, times long, print long, chars long, around long, place long, seen long"
    counted = df.select(host_of(F.col(url)).alias("host"), F.col(html).alias("html")).mapInArrow(_count, schema)
    sums = [F.sum(c).alias(c) for c in ("pages", "times", "print", "chars", "around", "place")]
    # Different pages set different bits, but for a few that meet in one.
    common = F.bit_count("seen") >= PAGES
    tokens = counted.groupBy("host", "sort", "token").agg(*sums, F.bit_or("seen").alias("seen")).where(common | (F.col("sort") == "marked"))
    tokens = materialize(tokens, "tokens")
    whole = tokens.where("sort = 'page'").select("host", F.col("pages").alias("all_pages"))
    wide = tokens.where(common).join(whole, "host").where(F.col("pages") * 100 >= F.col("all_pages") * SUPPORT)
    # Tokens with equal occurrence vectors are one class; its members share pages, times and print.
    texts = F.sort_array(F.collect_list(F.when(F.col("sort") == "text", F.struct("place", "token"))))
    classes = wide.groupBy("host", "pages", "times", "print").agg(F.count("*").alias("members"), texts.alias("texts")).where(F.col("members") >= TOKENS)
    ordered = classes.where(F.size("texts") > 0).select("host", F.col("texts.token").alias("texts"), F.lit(None).cast("long").alias("place"))
    spared = tokens.where("sort = 'marked' and 2 * chars > around").select("host", F.lit(None).cast("array<long>").alias("texts"), F.col("token").alias("place"))
    return ordered.union(spared).groupBy("host").agg(F.collect_list("texts").alias("fixed"), F.collect_list("place").alias("spared"))


def _in_order(ranks: list[tuple[int, int]]) -> list[int]:
    """Of (rank, block) pairs in page order, the blocks of a longest run whose ranks never fall."""
    ends: list[int] = []
    last: list[int] = []
    before: dict[int, int] = {}
    for rank, block in ranks:
        at = bisect_right(ends, rank)
        before[block] = last[at - 1] if at else -1
        ends[at:at + 1], last[at:at + 1] = [rank], [block]
    run, block = [], last[-1] if last else -1
    while block >= 0:
        run.append(block)
        block = before[block]
    return run


def slot_text(page: str, fixed: list[list[int]] | None, spared: list[int] | None) -> str:
    """The blocks of text in the template's slots, joined by an empty line.

    A slot runs from the first to the last block of a passage that is not fixed,
    so a sentence that every article repeats in its middle stays.
    """
    text_places = frozenset(spared or ())
    blocks = read_blocks(page, lambda place: place not in text_places)[0]
    rank = {token: (n, i) for n, members in enumerate(fixed or ()) for i, token in enumerate(members)}
    found: dict[int, list[tuple[int, int]]] = {}
    for i, (_, token, _) in enumerate(blocks):
        if token in rank:
            found.setdefault(rank[token][0], []).append((rank[token][1], i))
    template = {i for ranks in found.values() for i in _in_order(ranks)}
    slots: dict[int, tuple[int, int]] = {}
    for i, (_, _, passage) in enumerate(blocks):
        if i not in template:
            slots[passage] = slots.get(passage, (i, i))[0], i
    none = (1, 0)
    return "\n\n".join(text for i, (text, _, passage) in enumerate(blocks) if slots.get(passage, none)[0] <= i <= slots.get(passage, none)[1])


def extract_text(df: DataFrame, templates: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Add ``text``, each page's main text; a null page, or one without any, has an empty text.

    Character references are decoded, white space within a block becomes one
    space, and blocks stand in page order with an empty line between them.
    """

    def extract(pages: pa.Array, fixed: pa.Array, spared: pa.Array) -> pa.Array:
        rows = zip(*(c.to_pylist() for c in (pages, fixed, spared)))
        return pa.array([slot_text(page or "", *own) for page, *own in rows], pa.string())

    # Once written, the templates have a known size: small ones go to the pages, instead of the pages to them.
    templates = materialize(templates, "templates")
    texts = templates.select(F.col("host").alias("_host"), F.col("fixed").alias("_fixed"), F.col("spared").alias("_spared"))
    joined = df.withColumn("_host", host_of(F.col(url))).join(texts, "_host", "left")
    text: Column = F.arrow_udf(extract, "string")(F.col(html), F.col("_fixed"), F.col("_spared"))
    return joined.withColumn("text", text).drop("_host", "_fixed", "_spared")
