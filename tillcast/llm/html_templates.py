"""Main text of web pages, found by deducing the templates of their hosts.

After Arasu and Garcia-Molina, "Extracting structured data from web pages"
(2003).  A page is a sequence of tokens: block elements, told apart by their
names and ancestors, and the texts in them.  Over the pages of a host a token
has an occurrence vector, the number of times that each page has it.  Tokens
with equal vectors form an equivalence class.  The classes nest as their
elements do, and what lies between their tokens are the template's slots.

The host's pages together say which slot holds the main text: the innermost
element, there once on every page that has it, around nearly all running text
and the headline.  So menus, headers and notices beside it go whatever their
names.  Inside it go texts in one class with the element directly around them,
which are there whenever the element is, but for headings of a filled slot.  A
passage that some articles share stays, as their other paragraphs have the same
element around them.
"""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.text import broadcast_if_small, filled
from tillcast.session import cut_lineage

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*|[^>]*)>""", re.S)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is not markup, and those without content.
RAW = frozenset("script style textarea title noscript iframe xmp template".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a block, which do not end a word.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Slots below these elements hold no main text, nor do those below elements named so.
ASIDE_ELEMENTS = frozenset("nav footer aside form head script style title noscript iframe button select textarea svg "
                           "template dialog menu object canvas audio video xmp".split())
ASIDE_NAMES = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
                        "cookies disqus footer header login masthead menu modal nav navbar navigation newsletter notice "
                        "notification pagination popup promo promotion recommended related replies reviews search share "
                        "sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets complementary "
                        "contentinfo alert".split())
MAIN = frozenset(["article", "main"])
#: Elements that can be the slot of the main text, and those that head a part of it.
CONTAINERS = frozenset("html body main article section div td center".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 th dt caption summary".split())
#: Text that is no running text of a page, or may outweigh the main text: not shown, typed in or said by readers.
_UNCOUNTED = ASIDE_ELEMENTS - {"nav", "footer", "aside", "menu"}
_READERS = frozenset("comment comments disqus replies reviews".split())
#: Elements that end an open one of the same kind, as their end tags may be missing.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}


def _tokens(page: str) -> Iterator[tuple]:
    """Start tags as (name, attributes), end tags as (name, None), and text as (None, text)."""
    at, size = 0, len(page)
    while at < size:
        found = _MARKUP.search(page, at)
        if found is None:
            yield None, page[at:]
            return
        if found.start() > at:
            yield None, page[at:found.start()]
        at = found.end()
        if found[2]:
            name = found[2].lower()
            if found[1]:
                yield name, None
            else:
                yield name, found[3]
                if name in RAW:
                    end = re.compile(f"</{re.escape(name)}\\s*>", re.I).search(page, at)
                    yield name, None
                    at = end.end() if end else size


def _element(name: str, attributes: str) -> str:
    """An element's name with its classes, id and role; digits in them are dropped, as they often count."""
    names = " ".join(a or b or c for _, a, b, c in _NAMES.findall(attributes)) if "=" in attributes else ""
    return f"{name}.{re.sub(r'[0-9]+', '', names).lower()}" if names else name


def page_blocks(page: str) -> tuple[list, Counter]:
    """The texts of a page, each with the block elements around it and its number of linked characters, and how often
    the page has each element.

    Every block element is given by its path from the root, hashed, and its name.
    """
    texts: list[list] = []
    seen: Counter = Counter()
    stack: list[tuple[int, str]] = []
    fresh, linked = True, False
    for name, value in _tokens(page):
        if name is None:
            if fresh:
                texts.append([[], tuple(stack), 0])
            texts[-1][0].append(value)
            texts[-1][2] += len(value) if linked else 0
            fresh = False
        elif name in INLINE:
            linked = value is not None if name == "a" else linked
        elif name == "br" or name in VOID:
            fresh = True
        elif value is not None:
            fresh = True
            if stack and stack[-1][1].partition(".")[0] in ({"p"} | _CLOSES.get(name, set())):
                stack.pop()
            element = _element(name, value)
            parent = stack[-1][0] if stack else 0
            stack.append((zlib.crc32(element.encode("utf-8", "surrogatepass"), parent), element))
            seen[stack[-1][0]] += 1
        else:
            fresh = True
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][1].partition(".")[0] == name), None)
            if depth is not None:
                del stack[depth:]
    joined = (("".join(parts), around, links) for parts, around, links in texts)
    return [block for block in joined if block[0].strip()], seen


def _kind(element: str) -> str:
    return element.partition(".")[0]


def _named(element: str, names: frozenset) -> bool:
    """Whether all parts of one of an element's classes, id or role are among ``names``."""
    return any(names.issuperset(parts) for parts in (re.findall(r"[^\W_]+", name) for name in element.partition(".")[2].split())
               if parts)


def is_aside(element: str) -> bool:
    """Whether an element is by its kind or names no part of the main text.

    All parts of a name must say so: ``cookie-notice`` does, but not
    ``article-header`` or ``no-sidebar``.  Names of the whole page say nothing.
    """
    kind = _kind(element)
    return kind in ASIDE_ELEMENTS or kind not in ("html", "body") and _named(element, ASIDE_NAMES)


def _place(stack: tuple) -> int | None:
    """Where a text is: 2 in a main element, 1 in one below an element named as an aside, 0 in none; None in an aside."""
    first = next((i for i, (_, element) in enumerate(stack) if element.partition(".")[0] in MAIN and not is_aside(element)), None)
    if any(is_aside(element) for _, element in stack[first or 0:]):
        return None
    if first is None:
        return 0
    above = [element for _, element in stack[:first] if is_aside(element)]
    return None if any(element.partition(".")[0] in ASIDE_ELEMENTS for element in above) else 1 if above else 2


def _hash(data: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "big", signed=True)


def _in_site_header(stack: tuple) -> bool:
    """Whether a text is in a header of the page, not of an article or section."""
    kinds = [_kind(element) for _, element in stack]
    return "header" in kinds and not (MAIN | {"section"}).intersection(kinds[:kinds.index("header")])


def main_blocks(texts: list, slot: int | None = None) -> list:
    """Those of a page's texts that are in no aside, as (text, element, token, kind of the element).

    ``texts`` comes from :func:`page_blocks`.  Only those in the element
    ``slot`` count, and names outside it say nothing; if it is None or has no
    text, all count, but for the site's header, of which only a headline that
    the page has nowhere else does.  If there is an article or main element
    with text, only texts inside count.  One below an element named as an
    aside, which may be a wrapper of the page or a teaser, counts if there is
    no other and it holds more text than the rest.  A token stands for a text
    and the element directly around it.
    """
    inside = []
    for text, stack, _ in texts if slot is not None else ():
        at = next((i for i, (element, _) in enumerate(stack) if element == slot), None)
        if at is not None:
            inside.append((text, stack[at:]))
    if not inside:
        headed = any(_kind(element) in ("h1", "h2") for _, stack, _ in texts if not _in_site_header(stack)
                     for _, element in stack)
        inside = [(text, stack) for text, stack, _ in texts
                  if not _in_site_header(stack) or not headed and any(_kind(element) == "h1" for _, element in stack)]
    places: dict[tuple, int | None] = {}
    found: tuple[list, list, list] = ([], [], [])
    for text, stack in inside:
        if stack not in places:
            places[stack] = _place(stack)
        if places[stack] is not None:
            element, name = stack[-1] if stack else (0, "")
            words = " ".join(text.split())
            found[places[stack]].append((words, element, _hash(f"{element} {words}".encode("utf-8", "surrogatepass")), _kind(name)))
    return found[2] or max(found[:2], key=lambda blocks: sum(len(block[0]) for block in blocks))


def _containers(texts: list, seen: Counter) -> list:
    """The elements of a page that may be its main slot, as (element, depth, share of the running text, has a headline).

    Linked text, as in menus, is no running text.  The page itself is element 0 at depth 0.
    """
    size: Counter = Counter()
    headed, depths = set(), {0: 0}
    for text, stack, linked in texts:
        if any(_kind(element) in _UNCOUNTED or _named(element, _READERS) for _, element in stack):
            continue
        around = [0]
        for depth, (element, name) in enumerate(stack, 1):
            if _kind(name) in CONTAINERS and seen[element] == 1:
                around.append(element)
                depths[element] = depth
        if any(_kind(name) == "h1" for _, name in stack):
            headed.update(around)
        for element in around:
            size[element] += len(text) - linked
    return [(element, depths[element], n / size[0], int(element in headed)) for element, n in size.items()] if size[0] else []


_TOKENS = ("site bigint, page bigint, content bigint, texts array<struct<element: bigint, text: bigint, n: bigint>>, "
           "slots array<struct<element: bigint, depth: int, share: double, headed: int>>")


def page_tokens(pages: DataFrame) -> DataFrame:
    """The tokens of each page that can belong to its site's template.

    ``pages`` has ``site`` and ``page`` (numbers) and ``html``.  Returns
    ``site``, ``page``, ``content`` (a hash of all texts), ``slots`` (see
    :func:`_containers`) and ``texts``: elements with text and how often the
    page has them, with the text null, and the texts that are in every one of
    their elements.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for site, page, text in zip(batch["site"], batch["page"], filled(batch["html"])):
                texts, seen = page_blocks(text)
                # Texts below menus, scripts and the like are never main text, so nobody asks for them.
                blocks = [(stack[-1][0] if stack else 0, " ".join(words.split())) for words, stack, _ in texts
                          if ASIDE_ELEMENTS.isdisjoint(_kind(element) for _, element in stack)]
                times = Counter((element, _hash(f"{element} {words}".encode("utf-8", "surrogatepass")))
                                for element, words in blocks)
                tokens = [(element, None, seen.get(element, 1)) for element in {element for element, _ in times}]
                tokens += [(element, token, n) for (element, token), n in times.items() if n == seen.get(element, 1)]
                # A page's copies may have other menus and adverts, so its main text alone tells it apart.
                content = _hash(" ".join(str(block[2]) for block in main_blocks(texts)).encode())
                rows.append((site, page, content, [{"element": e, "text": t, "n": n} for e, t, n in tokens],
                             [dict(zip(("element", "depth", "share", "headed"), slot)) for slot in _containers(texts, seen)]))
            yield pd.DataFrame(rows, columns=["site", "page", "content", "texts", "slots"])

    return pages.select("site", "page", "html").mapInPandas(read, _TOKENS).filter(
        (F.size("texts") > 0) | (F.size("slots") > 0))


def deduce_templates(found: DataFrame, min_support: int = 3) -> DataFrame:
    """The texts of each site's template, as rows of ``site`` and ``text``.

    ``found`` comes from :func:`page_tokens`.  A token's occurrence vector is
    known by one exclusive or over the hashes of its pages and counts, so no
    task needs all pages of a site; tokens with equal vectors are a class.  At
    least ``min_support`` pages must have it, where copies of a page count
    once: what only copies share is their content.  The template of site 0
    comes from the pages of all sites, for those with few pages.
    """
    every = found.withColumn("site", F.lit(0).cast("bigint"))
    tokens = found.unionByName(every).dropDuplicates(["site", "content"]).select("site", "content", F.explode("texts").alias("t"))
    vectors = tokens.select("site", "content", "t.*").groupBy("site", "element", "text").agg(
        F.count("*").alias("support"), F.bit_xor(F.xxhash64("content", "n")).alias("vector"))
    vectors = cut_lineage(vectors.filter(F.col("support") >= min_support))
    elements = vectors.filter("text is null").select("site", "element", "vector")
    return vectors.filter("text is not null").join(elements, ["site", "element", "vector"], "left_semi").select("site", "text")


def main_slots(found: DataFrame, share: float = 0.8, min_support: int = 2) -> DataFrame:
    """The element around the main text of each site's pages, as ``site`` and ``slot``.

    It is the innermost one that holds, on average over the site's pages, at
    least ``share`` of the running text, and as large a part of the headlines.
    Sites with fewer than ``min_support`` different pages have none, nor do
    those whose pages have no such element in common.
    """
    slots = found.dropDuplicates(["site", "content"]).select("site", F.explode("slots").alias("slot")).select("site", "slot.*")
    slots = cut_lineage(slots.groupBy("site", "element").agg(
        F.first("depth").alias("depth"), F.sum("share").alias("held"), F.sum("headed").alias("headed")))
    whole = slots.filter("element = 0").select("site", F.col("held").alias("pages"), F.col("headed").alias("headlines"))
    fit = slots.filter("element <> 0").join(whole, "site").filter(
        (F.col("pages") >= min_support) & (F.col("held") >= share * F.col("pages")) & (F.col("headed") >= share * F.col("headlines")))
    return fit.groupBy("site").agg(F.max_by("element", F.struct("depth", "element")).alias("slot"))


def slot_text(page: str, template: set, slot: int | None = None) -> str:
    """The main text of a page: what fills the main slot of its template, but for menus, notices and other asides.

    A heading of the template stays if text of the page's own follows it.
    """
    blocks = main_blocks(page_blocks(page)[0], slot)
    kept = []
    for i, (text, _, token, kind) in enumerate(blocks):
        if token in template:
            after = blocks[i + 1] if i + 1 < len(blocks) else None
            if kind not in HEADINGS or kind == "h1" or after is None or after[2] in template:
                continue
        kept.append(text)
    return " ".join(html.unescape(" ".join(kept)).split())


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """``pages`` without its markup, with the main text of each page in ``text``.

    Null pages count as empty and give an empty text; null URLs count as one
    host.  An input column named ``text`` is replaced.  White space within the
    text becomes single spaces, and character references are decoded.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    number = F.xxhash64(F.col(key), F.col(url), F.col(source))
    found = cut_lineage(page_tokens(pages.select(F.xxhash64(host).alias("site"), number.alias("page"),
                                                 F.col(source).alias("html"))))
    templates = broadcast_if_small(cut_lineage(deduce_templates(found)))
    # A page is given only those texts of the templates that it has, so a template may have any size.
    texts = found.select("page", F.explode(F.array("site", F.lit(0).cast("bigint"))).alias("site"), "texts.text").select(
        "page", "site", F.explode("text").alias("text")).filter("text is not null")
    known = cut_lineage(texts.join(templates, ["site", "text"]).groupBy(F.col("page").alias("_page")).agg(
        F.collect_set("text").alias("_template")))
    slots = cut_lineage(main_slots(found).select(F.col("site").alias("_site"), F.col("slot").alias("_slot")))

    @F.pandas_udf("string")
    def read(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, known, slots in batches:
            yield pd.Series([slot_text(t, set() if k is None else set(k), None if s < 0 else s)
                             for t, k, s in zip(filled(texts), known, slots)], dtype="object")

    kept = pages.drop("text")
    out = kept.join(broadcast_if_small(slots), F.xxhash64(host) == slots["_site"], "left")
    out = out.join(broadcast_if_small(known, 5_000), number == known["_page"], "left")
    # Elements are numbered from 0, so -1 stands for none: pandas would turn numbers beside nulls into fractions.
    out = out.withColumn("text", read.asNondeterministic()(F.col(source), F.col("_template"), F.coalesce("_slot", F.lit(-1))))
    return out.select(*[c for c in kept.columns if c != source], "text")
