"""Main text of web pages, by the templates of their hosts.

Pages of one host share a template.  Tokens (elements with their position in
the tree, and pieces of text) that occur equally often on every page of the
host have equal occurrence vectors and form an equivalence class.  Classes that
hold elements make up the template, nested as the elements are; text in such a
class is part of the template.  The article's slot is the innermost template
element that still holds nearly all text the template leaves open.  Names of
elements and classes are a further check: menus, notices or comments inside the
slot are left out.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsnap.session import materialize

#: Pages of a host on which a class must occur to be part of its template.
MIN_PAGES = 3
#: Part of a host's open text that the article's slot must hold.
SLOT_SHARE = 0.9
#: Size up to which the templates of all hosts are sent to every task.
BROADCAST_BYTES = 50_000_000

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var br wbr img".split()
)
#: Elements whose content is not page text.
_HIDDEN = frozenset("script style noscript template iframe object svg math title textarea select".split())
_ASIDE = frozenset("nav footer aside form menu dialog button".split())
_ARTICLE = frozenset(["article", "main"])
#: Words in a class, id or role that mark an element as something other than the article.
_MARKS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsored sponsor promo promotion banner cookie cookies consent "
    "notice notices alert sidebar menu nav navbar navigation breadcrumb breadcrumbs footer header masthead comment comments "
    "respond discussion share sharing social related recommended newsletter subscribe subscription signup login popup modal "
    "overlay widget widgets toolbar pagination search contentinfo complementary".split()
)
_MARKUP = re.compile(r"<(?:(?P<close>/)?(?P<tag>[A-Za-z][^\s/>]*)|(?P<comment>!--)|(?P<other>[!?]))")
#: Up to the end of one attribute or of the tag.  Quotes only count right after an equals sign.
_ATTRIBUTE = re.compile(r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?)?""")
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_REPEATED = frozenset("p li dt dd tr td th option".split())


@dataclass
class Page:
    """Elements and text blocks of a page, in order.

    An element has its parent's number, a hash of its names and those above it,
    and its depth.  A block has the number of its element and its text.
    """

    parents: list[int] = field(default_factory=lambda: [0])
    paths: list[int] = field(default_factory=lambda: [0])
    depths: list[int] = field(default_factory=lambda: [0])
    articles: list[bool] = field(default_factory=lambda: [False])
    others: list[bool] = field(default_factory=lambda: [False])
    blocks: list[tuple[int, str]] = field(default_factory=list)

    def within(self, path: int) -> list[bool]:
        """Per element, whether it is the one at ``path`` or inside it."""
        inside: list[bool] = []
        for parent, own in zip(self.parents, self.paths):
            inside.append(own == path or bool(inside) and inside[parent])
        return inside


def _hash(token: str) -> int:
    return xxhash.xxh64_intdigest(token.encode("utf-8", "surrogatepass")) - (1 << 63)


def _names(attrs: str) -> tuple[str, bool]:
    """An element's class and id, and whether its names mark it as no article."""
    names = [(kind.lower(), a or b or c) for kind, a, b, c in _NAMES.findall(attrs)]
    words = {w for _, value in names for w in re.split(r"[^a-z]+", value.lower())}
    return "".join(f"[{kind}={value}]" for kind, value in names if kind != "role"), not _MARKS.isdisjoint(words)


def _tag_end(html: str, at: int) -> int:
    """Where the tag whose attributes begin at ``at`` ends; the page's end if it never does."""
    while at < len(html) and html[at] != ">":
        at = _ATTRIBUTE.match(html, at).end()
    return at


def parse_page(html: str | None) -> Page:
    """A whole page, white space collapsed and character references decoded.

    Every character is passed a bounded number of times, however malformed the page is.
    """
    html = html or ""
    page = Page()
    stack, tags = [0], [""]
    is_open: Counter[str] = Counter()
    hard = [False]  # inside an element whose tag alone says that it is no article
    pieces: list[str] = []
    seen_article = False

    def end_block() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            page.blocks.append((stack[-1], text))

    def close(down_to: int) -> None:
        for tag in tags[down_to:]:
            is_open[tag] -= 1
        del stack[down_to:], tags[down_to:]

    at = 0
    while at < len(html):
        start = html.find("<", at)
        pieces.append(html[at : start if start >= 0 else len(html)])
        if start < 0:
            break
        m = _MARKUP.match(html, start)
        if m is None:
            pieces.append("<")
            at = start + 1
            continue
        if m["tag"] is None:
            end = html.find("-->" if m["comment"] else ">", m.end())
            at = len(html) if end < 0 else end + (3 if m["comment"] else 1)
            continue
        end = _tag_end(html, m.end())
        attrs, at = html[m.end() : end], end + 1
        tag = m["tag"].lower()
        if tag in _INLINE:
            if tag == "br":
                pieces.append(" ")
            continue
        end_block()
        if m["close"]:
            if is_open[tag]:
                depth = len(tags) - 1
                while tags[depth] != tag:
                    depth -= 1
                close(depth)
            continue
        if tag in _HIDDEN:
            if not attrs.endswith("/"):
                closing = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
                at = closing.end() if closing else len(html)
            continue
        if tag in _VOID or attrs.endswith("/"):
            continue
        if tags[-1] == "p" or (tag in _REPEATED and tags[-1] == tag):
            close(len(tags) - 1)  # a paragraph ends where another block begins
        parent = stack[-1]
        names, marked = _names(attrs) if attrs else ("", False)
        article, other = page.articles[parent], page.others[parent]
        if tag in ("body", "html"):
            marked = False
        if tag in _ARTICLE and not seen_article and not hard[parent]:
            # A wrapper like "has-sidebar", or an article's own "comments-open", does not make it a sidebar or comment.
            marked, other, seen_article = False, False, True
        by_tag = tag in _ASIDE or (tag == "header" and not article)
        page.parents.append(parent)
        page.paths.append(_hash(f"{page.paths[parent]}/{tag}{names}"))
        page.depths.append(page.depths[parent] + 1)
        page.articles.append(article or tag in _ARTICLE)
        page.others.append(other or marked or by_tag)
        hard.append(hard[parent] or by_tag)
        stack.append(len(page.parents) - 1)
        tags.append(tag)
        is_open[tag] += 1
    end_block()
    return page


def _text_token(path: int, text: str) -> int:
    return _hash(f"{path}\0{text}")


def _host(url: str):
    return F.lower(F.coalesce(F.regexp_extract(F.col(url).cast("string"), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


_COUNTED = pa.schema([(n, pa.int64()) for n in ("token", "depth", "vector_a", "vector_b", "pages", "once", "chars", "content")])


def _page_tokens(html: str | None) -> dict[int, list[int]]:
    """Per token of a page: depth (0 for text), occurrences, and characters of text inside that may be the article's."""
    page = parse_page(html)
    chars = [0] * len(page.parents)
    tokens: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])
    for element, text in page.blocks:
        chars[element] += 0 if page.others[element] else len(text)
        tokens[_text_token(page.paths[element], text)][1] += 1
    for element in range(len(chars) - 1, 0, -1):
        chars[page.parents[element]] += chars[element]
        entry = tokens[page.paths[element]]
        entry[0] = page.depths[element]
        entry[1] += 1
        entry[2] += chars[element]
    return tokens


def host_templates(pages: DataFrame) -> DataFrame:
    """The template of every host with at least :data:`MIN_PAGES` pages.

    Returns ``host``; ``texts``, the hashes of template texts; and ``slot``,
    the path of the element that holds the article.

    Occurrence vectors are compared by two sums of hashes of (page, count), so
    a host with very many pages is reduced map-side to one row per token.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[tuple[str, int], list[int]] = {}
            for host, name, html in zip(batch.column("host").to_pylist(), batch.column("page").to_pylist(), batch.column("html")):
                html = html.as_py()
                content = _hash(html or "")
                for token, (depth, n, chars) in _page_tokens(html).items():
                    seen = xxhash.xxh64_intdigest(f"{name}\0{n}".encode("utf-8", "surrogatepass"))
                    entry = sums.setdefault((host, token), [depth, 0, 0, 0, 0, 0, content])
                    for i, more in enumerate((seen >> 33, seen & 0x7FFFFFFF, 1, n == 1, chars), 1):
                        entry[i] += more
                    # Tells tokens that only copies of one page hold from those of several pages.
                    entry[6] = content if entry[6] == content else 0
            if sums:
                hosts = pa.array([host for host, _ in sums], pa.string())
                columns = [pa.array(c, pa.int64()) for c in zip(*((token, *entry) for (_, token), entry in sums.items()))]
                yield pa.RecordBatch.from_arrays([hosts, *columns], ["host", *_COUNTED.names])

    rows = pages.select(
        _host("url").alias("host"),
        F.concat_ws("\0", F.col("page_id").cast("string"), F.col("url").cast("string")).alias("page"),
        F.col("html").cast("string").alias("html"),
    )
    several = (F.min("content") != F.max("content")) | (F.max("content") == 0)
    tokens = (
        rows.mapInArrow(run, ", ".join(["host string", *(f"{n} long" for n in _COUNTED.names)]))
        .groupBy("host", "token")
        .agg(F.max("depth").alias("depth"), *[F.sum(c).alias(c) for c in ("vector_a", "vector_b", "pages", "once", "chars")], several.alias("several"))
        .where((F.col("pages") >= MIN_PAGES) & F.col("several"))
    )
    element = F.when((F.col("depth") > 0) & (F.col("once") == F.col("pages")), F.struct("depth", "chars", "token"))
    classes = tokens.groupBy("host", "vector_a", "vector_b").agg(
        F.count(F.when(F.col("depth") > 0, 1)).alias("n_elements"),
        F.collect_list(F.when(F.col("depth") == 0, F.col("token"))).alias("texts"),
        F.collect_list(element).alias("elements"),
    )
    hosts = (
        classes.where("n_elements > 0")
        .groupBy("host")
        .agg(F.flatten(F.collect_list("texts")).alias("texts"), F.flatten(F.collect_list("elements")).alias("elements"))
    )
    least = F.array_max("elements.chars") * SLOT_SHARE
    return hosts.select("host", "texts", F.array_max(F.filter("elements", lambda e: e["chars"] >= least))["token"].alias("slot"))


def main_text(page: Page, template_texts: frozenset[int] = frozenset(), slot: int | None = None) -> str:
    """The article among a page's blocks, joined by blank lines.

    It is what the template leaves open in its slot.  A page without text
    there, or of a host without a template, gives its ``article`` or ``main``
    element, and without one the whole page.  Elements marked as something
    else never count, unless nothing else is left in the slot.
    """
    inside = page.within(slot) if slot else [False] * len(page.parents)
    slotted = [(e, text) for e, text in page.blocks if inside[e]]
    own = [(e, text) for e, text in page.blocks if not page.others[e]]
    choices = (
        [(e, text) for e, text in slotted if not page.others[e] and _text_token(page.paths[e], text) not in template_texts],
        [(e, text) for e, text in own if page.articles[e]],
        [(e, text) for e, text in own if _text_token(page.paths[e], text) not in template_texts],
        own,
        slotted,
    )
    return "\n\n".join(text for _, text in next(filter(None, choices), []))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every row of ``pages``.

    A null page has an empty text; pages without a host in their ``url`` share
    one template.  Repeated rows stay, other columns are ignored, and an empty
    table gives no rows.
    """
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), _host("url").alias("host"))
    templates = materialize(host_templates(pages))
    size = templates.agg(F.sum(8 * F.size("texts") + 2 * F.length("host") + 64)).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for html, texts, slot in zip(batch.column("html"), batch.column("texts"), batch.column("slot")):
                found.append(main_text(parse_page(html.as_py()), frozenset(texts.as_py() or ()), slot.as_py()))
            columns = [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    small = F.broadcast(templates) if size <= BROADCAST_BYTES else templates
    joined = rows.join(small, "host", "left").select("page_id", "url", "html", "texts", "slot")
    ids = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in joined.schema[:2])
    return joined.mapInArrow(run, f"{ids}, text string, n_chars long")
