"""Main text of web pages, read through wrappers inferred for each host.

Pages of a host come from a few templates. They are aligned one after the other, element
by element along their paths from the root, and mismatches turn the common pattern, the
host's wrapper, more general: an element that some pages lack becomes optional, one that a
page has several times in the same place a repeated group, and text that differs a text
slot. Numbers in names count as equal, so that ids of single pages don't keep them apart.
Paths align in any order, so the work is spread over pages, however many a host has.

The wrapper shows where the host's pages keep their text, and which blocks around it
belong to the template: those that every page has, and always with the same text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Collection, Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cafebooks.llm.common import freeze, small_side

# Comments, declarations, elements whose content is no markup, tags.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(script|style|noscript|template|svg|textarea|iframe)\b.*?(?:</\1\s*>|\Z)"
                    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.I | re.S)
_NAMED = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
           "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
           "var", "wbr"}
_SPACING = {"br", "td", "th"}
_HEAD = {"head", "title", "meta", "link", "base", "html"}
# End tags may be left out: these elements end where one of the first kind begins, as long
# as both are in the same element of the second kind.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
         "option": ({"option"}, {"select"}), "body": ({"head"}, set())}
# Elements beside the text, by tag and by the words of a class, id or role. A name such as
# site-footer or ad-box only has words of both lists; one such as search-algorithms does not.
_ASIDE_TAGS = {"aside", "button", "dialog", "footer", "form", "head", "menu", "nav", "select", "title"}
_ASIDE_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "login", "menu", "modal",
                "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related", "replies",
                "respond", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar",
                "widget", "widgets"}
_PLAIN_WORDS = {"", "area", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "form",
                "icons", "inner", "item", "items", "left", "link", "links", "list", "main", "outer", "page", "panel", "post",
                "posts", "primary", "right", "secondary", "section", "signup", "site", "slot", "thread", "top", "unit", "wrap",
                "wrapper"}
# Elements that are too small to hold a page's text, and those that can be a template block.
_PARTS = ["p", "li", "td", "tr", "h1"]
_BLOCKS = ["address", "center", "details", "div", "dl", "fieldset", "figure", "ol", "section", "table", "ul"]


class Element(NamedTuple):
    tag: str
    name: str  # tag with class or id
    path: str  # names from the root on
    aside: bool


class Run(NamedTuple):
    """Text between two tags, the number of its block and the elements around it."""
    block: int
    text: str
    around: tuple[Element, ...]


def beside(tag: str, names: str) -> bool:
    """Whether an element holds something other than the page's text."""
    if tag in _ASIDE_TAGS:
        return True
    for name in names.lower().split() if tag not in ("html", "body", "main") else ():
        words = {w for w in re.split(r"[^a-z0-9]+", name) if not w[-1:].isdigit()}
        if not words.isdisjoint(_ASIDE_WORDS) and words <= _ASIDE_WORDS | _PLAIN_WORDS:
            return True
    return False


def _element(tag: str, attributes: str, parent: str) -> Element:
    named = {k.lower(): v.strip("\"'") for k, v in _NAMED.findall(attributes)} if attributes else {}
    aside = beside(tag, " ".join(named.values()))
    if tag in _INLINE or tag in ("html", "body"):
        return Element(tag, "", parent, aside)
    kind = "main" if named.get("role", "").lower() == "main" else tag
    name = re.sub(r"\d+", "0", f"{kind} {named.get('class') or named.get('id', '')}").replace("/", " ").strip()
    return Element(tag, name, f"{parent}/{name}", aside)


def _holds_text(name: str) -> bool:
    return name.startswith(("article", "main")) and name.split()[0] in ("article", "main")


def text_runs(page: str) -> list[Run]:
    """The texts of a page with the elements that hold them, left-out end tags supplied.
    Article and main elements begin with an empty text."""
    path, runs, block, at = [], [], 0, 0

    def end(tags: Collection[str], stops: Collection[str] | None = ()) -> None:
        """End the innermost of ``tags``, unless one of ``stops`` (None: a block) is in between."""
        for i in range(len(path) - 1, -1, -1):
            tag = path[i].tag
            if tag in tags:
                del path[i:]
                return
            if tag not in _INLINE if stops is None else tag in stops:
                return

    for m in _TOKEN.finditer(page):
        if m.start() > at:
            runs.append(Run(block, page[at:m.start()], tuple(path)))
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        inline = tag in _INLINE
        if tag in _SPACING:
            runs.append(Run(block, " ", tuple(path)))
        elif not inline:
            block += 1
        if m[2]:
            end({tag}, None if inline else ())
            continue
        if not inline and tag != "br":
            end({"p"})
            if tag not in _HEAD:
                end({"head"})
        if tag in _ENDS:
            end(*_ENDS[tag])
        if tag not in _VOID:
            path.append(_element(tag, m[4], path[-1].path if path else ""))
            if _holds_text(path[-1].name):
                runs.append(Run(block, "", tuple(path)))
    if at < len(page):
        runs.append(Run(block, page[at:], tuple(path)))
    return runs


def page_wrapper(page: str) -> dict[str, tuple[int, int]]:
    """For each path of a page, the characters and a hash of all text there; "" is the
    whole page. Text beside the page's own does not count."""
    sizes, hashes = Counter(), Counter()
    for _, text, around in text_runs(page):
        text = text.strip()
        if text and not any(e.aside for e in around):
            own = xxhash.xxh64_intdigest(text.encode("utf-8", "replace"))
            for path in {"", *(e.path for e in around)}:
                sizes[path] += len(text)
                hashes[path] += own
    return {path: (size, hashes[path] % (1 << 63)) for path, size in sizes.items()}


def main_text(page: str, article: str | None = None, region: str | None = None, template: Collection[str] = ()) -> str:
    """The text of a page: its blocks, one a line, without elements beside the text.

    It is in the page's article elements, else in its main element. Of several kinds,
    those named like the host's ``article`` count, else the kind with the most text. On
    other pages it is in the ``region``, a path, if they have it; blocks of the
    ``template`` before and after the text are left out there.
    """
    runs = text_runs(page)
    marked = Counter()
    for _, text, around in runs:
        for name in {e.name for e in around if _holds_text(e.name)}:
            if not any(e.aside and e.tag != "form" for e in around[:[e.name for e in around].index(name) + 1]):
                marked[name] += len(text)
    name = max(marked, key=lambda n: (n.startswith("article"), n == article, marked[n], n), default=None)
    whole = name is None and not any(e.path == region for r in runs for e in r.around)
    blocks: dict[int, list] = {}
    for block, text, around in runs:
        first = 0 if whole else next((i + 1 for i, e in enumerate(around) if (e.name == name if name else e.path == region)), None)
        if first is not None and not any(e.aside or whole and e.tag == "header" for e in around[first:]):
            known = blocks.setdefault(block, ["", not name and any(e.path in template for e in around)])
            known[0] += text
    lines = [(line, fixed) for text, fixed in blocks.values() if (line := " ".join(html.unescape(text).split()))]
    own = [i for i, (_, fixed) in enumerate(lines) if not fixed]
    return "\n".join(line for line, _ in lines[own[0]:own[-1] + 1]) if own else ""


def host_wrappers(pages: DataFrame) -> DataFrame:
    """The aligned paths of each host: (host, path, size, pages, slot), ``slot`` telling
    whether their text differs between pages. Paths on fewer pages than others are optional."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wrapper: dict[tuple[str, str], tuple[int, ...]] = {}
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html")):
                for path, (size, text) in page_wrapper(page.as_py()).items():
                    before = wrapper.get((host, path), (0, 0, text, text))
                    wrapper[host, path] = before[0] + size, before[1] + 1, min(before[2], text), max(before[3], text)
            rows = [(*key, *value) for key, value in wrapper.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], pa.int64() if i > 1 else pa.string()) for i in range(6)],
                ["host", "path", "size", "pages", "low", "high"])

    return (pages.mapInArrow(align, "host string, path string, size long, pages long, low long, high long")
            .groupBy("host", "path").agg(F.sum("size").alias("size"), F.sum("pages").alias("pages"),
                                         (F.min("low") != F.max("high")).alias("slot")))


def host_layouts(pages: DataFrame) -> DataFrame:
    """(host, article, region, template): where each host keeps its text.

    ``article`` is the article or main element with the most text, ``region`` the path of
    the innermost element with most of the text of all pages, and ``template`` the paths of
    blocks in there that are neither optional nor have a text slot. On a single page, or
    where no text differs, nothing tells a template from the text, and it is empty.
    """
    wrappers = freeze(host_wrappers(pages))
    name = F.element_at(F.split("path", "/"), -1)
    tag = F.substring_index(name, " ", 1)
    articles = (wrappers.where(tag.isin("article", "main")).groupBy("host", name.alias("name"))
                .agg(F.struct((F.first(tag) == "article").alias("rank"), F.sum("size").alias("size"), "name").alias("best"))
                .groupBy("host").agg(F.max("best").getField("name").alias("article")))
    whole = wrappers.where("path = ''").select("host", F.col("size").alias("whole"))
    depth = F.size(F.split("path", "/"))
    regions = (wrappers.where("path <> ''").where(~tag.isin(_PARTS)).join(small_side(whole, 100), "host")
               .where("size * 5 >= whole * 4").groupBy("host")
               .agg(F.max(F.struct(depth.alias("depth"), "size", "path", "pages", "slot")).alias("r"))
               .select("host", F.col("r.path").alias("region"), F.col("r.pages").alias("all"), F.col("r.slot").alias("varies")))
    regions = freeze(regions)
    blocks = (wrappers.where(tag.isin(_BLOCKS) & ~F.col("slot")).join(small_side(regions.where("varies"), 300), "host")
              .where(F.col("pages") == F.col("all")).where(F.expr("startswith(path, region || '/')"))
              .groupBy("host").agg(F.collect_list("path").alias("template")))
    return whole.select("host").join(articles, "host", "left").join(regions, "host", "left").join(blocks, "host", "left").select(
        "host", "article", "region", "template")


def page_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars (code points).

    Scripts, styles, menus, headers, footers, sidebars, notices, adverts, forms and
    readers' comments are left out, and so are blocks of the template around the text on
    pages without article or main elements. Nothing else is. Character references are
    decoded, white space within a block is one space, and blocks are joined by a line
    feed. Null pages count as empty and have an empty text. Pages without a valid url form
    one host. Repeated rows get a row each; an empty table gives none. Other columns are
    ignored.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit("")).alias("host"),
                        F.coalesce("html", F.lit("")).alias("html"))
    layouts = freeze(host_layouts(rows.select("host", "html")))

    @F.arrow_udf("string")
    def read(htmls: pa.Array, articles: pa.Array, regions: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py(), a.as_py(), r.as_py(), t.as_py() or ())
                         for h, a, r, t in zip(htmls, articles, regions, templates)], pa.string())

    return (rows.join(small_side(layouts, 500), "host", "left")
            .select("page_id", "url", read("html", "article", "region", "template").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
