"""The main text of web pages, by what each site repeats on its pages.

The pages of one host are merged into a style tree: nodes with the same path of tags and classes fall together.
A branch that looks the same and says the same on most pages of the site has low entropy and so little
importance; one that differs from page to page is content.  What a tag or class declares about itself, such as a
menu or the article, comes before the entropy.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wordmill.llm.url_rules import url_host
from wordmill.session import scratch_path

MASK = (1 << 64) - 1

#: Comments, tags, other markup, text.  A quote that never ends is an ordinary character of its tag.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|<[!?/][^>]*+>|[^<]++|<""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript iframe template".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
NOISE_TAGS = set("nav aside form button select menu dialog head svg canvas object header footer".split())
MAIN_TAGS = {"article", "main"}
#: An open element that a new element of the first kind ends.
ENDED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
NOISE_NAMES = re.compile(
    r"(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|complementary|cookies?|disqus|footer|header|"
    r"menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|related|replies|reply|search|share|sharing|"
    r"sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])",
    re.I,
)

#: Noise that can't be a wrapper of the main text.  Names of page parts, such as a sidebar, count here only as a whole
#: class or id: wrappers have them in theirs too, as in no-sidebar.
SURE_TAGS = NOISE_TAGS - {"form", "object"}
SURE_NAMES = re.compile(
    rf"(?<!\S)(?:{NOISE_NAMES.pattern}(?!\S)|(?!(?:has|no|with|without)[-_])(?:\S*[^a-z\s])?"
    r"(?:ads?|advert\w*|comments?|disqus|newsletter|promo|related|replies|reply|sponsor\w*|widget)(?![a-z]))",
    re.I,
)

HEADING = re.compile("header", re.I)
#: Elements that hold others; within the main text only these are branches that pages can share.
CONTAINERS = set("div section ul ol dl table figure details fieldset address".split())

LEAST_IMPORTANCE = 0.3
CONTENT_WEIGHT = 0.9
#: A path counts as if it had been seen on so many more pages, with other contents.
UNSEEN_PAGES = 2
MOST_BROADCAST_ROWS = 100_000

PAGE = pa.struct(
    {
        "blocks": pa.list_(pa.struct({"node": pa.int32(), "main": pa.bool_(), "text": pa.string()})),
        "nodes": pa.list_(pa.struct({"parent": pa.int32(), "path": pa.int64(), "main": pa.bool_(), "chars": pa.int64(), "presentation": pa.int64(), "content": pa.int64()})),
    }
)
PAGE_TYPE = (
    "struct<blocks: array<struct<node: int, main: boolean, text: string>>, "
    "nodes: array<struct<parent: int, path: bigint, main: boolean, chars: bigint, presentation: bigint, content: bigint>>>"
)


@dataclass(slots=True)
class Element:
    """An element of a page, by what its text needs to know.

    ``around`` is the place of the element that holds it; ``node`` that of its node in the style tree; ``claims`` and
    ``sure`` say whether it declares noise, and whether it or one around it is noise for sure; ``chars`` counts the text
    within.
    """

    tag: str
    around: int
    node: int
    main: bool
    claims: bool = False
    sure: bool = False
    chars: int = 0


@dataclass(slots=True)
class Node:
    """All elements of a page with one path: tags and content as running checksums."""

    parent: int
    path: int
    main: bool
    chars: int = 0
    presentation: int = 0
    content: int = 0


def read_page(html: str) -> dict[str, list[dict]]:
    """The text blocks of a page that are not noise, in order, and its nodes in the style tree.

    An article ends the noise of its wrappers, and an element around more than half of the page's text is a wrapper,
    too; neither holds for sure noise such as a menu or comments.  A header within the main text is its heading.
    Character references are decoded and white space within a block becomes one space.  The time is in proportion to
    the page's length, however deep its elements are nested and whatever quotes or tags are left open.
    """
    elements = [Element("", -1, 0, False)]
    nodes, by_label = [Node(-1, 0, False)], {}
    found: list[tuple[int, str]] = []
    stack, open_tags = [0], Counter()
    pending: list[str] = []

    def flush() -> None:
        text = " ".join("".join(pending).split())
        pending.clear()
        if text:
            element = elements[stack[-1]]
            found.append((stack[-1], text))
            element.chars += len(text)
            node = nodes[element.node]
            node.chars += len(text)
            node.content = crc32(text.encode(), node.content)

    def close() -> str:
        tag = elements[stack.pop()].tag
        open_tags[tag] -= 1
        return tag

    at, last = 0, html.rfind(">")
    while at < len(html):
        if at > last:  # no tag ends from here on
            pending.append(unescape(html[at:]))
            break
        match = TOKEN.match(html, at)
        at = match.end()
        tag = match[2]
        if tag is None:
            if html[match.start()] != "<" or at - match.start() == 1:
                pending.append(unescape(match[0]))
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br":
                pending.append(" ")
            continue
        flush()
        if match[1]:
            if open_tags[tag]:
                while close() != tag:
                    pass
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*+>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        while elements[stack[-1]].tag in ENDED_BY.get(tag, ()):
            close()
        parent = elements[stack[-1]]
        node = nodes[parent.node]
        node.presentation = crc32(tag.encode(), node.presentation)
        if tag in VOID:
            continue
        names = " ".join(value.strip("\"'") for _, value in ATTRIBUTE.findall(match[3])) if match[3] else ""
        element = Element(tag, stack[-1], parent.node, parent.main or tag in MAIN_TAGS and not parent.sure, sure=parent.sure)
        if tag not in MAIN_TAGS and not parent.sure:
            heading = parent.main and tag == "header"
            own = HEADING.sub("", names) if parent.main else names
            element.claims = tag in NOISE_TAGS and not heading or bool(own) and tag not in ("html", "body") and bool(NOISE_NAMES.search(own))
            element.sure = element.claims and (tag in SURE_TAGS and not heading or bool(own) and bool(SURE_NAMES.search(own)))
        if not parent.main or tag in CONTAINERS:
            label = parent.node, f"{tag} {names}"
            if label not in by_label:
                by_label[label] = len(nodes)
                nodes.append(Node(parent.node, xxh64_intdigest(label[1], node.path & MASK) - (1 << 63), parent.main))
            element.node = by_label[label]
        elements.append(element)
        stack.append(len(elements) - 1)
        open_tags[tag] += 1
    flush()

    for element in reversed(elements[1:]):
        elements[element.around].chars += element.chars
    for node in reversed(nodes[1:]):
        above = nodes[node.parent]
        above.chars += node.chars
        above.content = crc32(node.content.to_bytes(8, "little"), above.content)
    noise = [False]
    for element in elements[1:]:
        around = noise[element.around] and (element.tag not in MAIN_TAGS or element.sure)
        noise.append(around or element.sure or element.claims and 2 * element.chars <= elements[0].chars)
    blocks = [{"node": elements[i].node, "main": elements[i].main, "text": text} for i, text in found if not noise[i]]
    return {"blocks": blocks, "nodes": [{name: getattr(node, name) for name in Node.__slots__} for node in nodes]}


def main_text(page: dict[str, list[dict]], unimportant: set[int]) -> str:
    """The blocks of a page that no unimportant branch holds, joined by line feeds.

    Where a page declares its main text, only that counts, and in it a branch with more than half of the text is no
    repeated part.  If all would go, all stay.
    """
    blocks, nodes = page["blocks"], page["nodes"]
    if declared := [block for block in blocks if block["main"]]:
        blocks = declared
    chars, low = sum(len(block["text"]) for block in blocks), [False]
    for node in nodes[1:]:
        own = node["path"] in unimportant and (node["main"] and 2 * node["chars"] <= chars if declared else True)
        low.append(low[node["parent"]] or own)
    kept = [block["text"] for block in blocks if not low[block["node"]]]
    return "\n".join(kept or [block["text"] for block in blocks])


def unimportant_paths(pages: DataFrame) -> DataFrame:
    """``host`` and ``path`` of the style tree's branches with low importance, from columns host and page.

    For a path on m different pages of a host, the entropy of its presentations, and that of its contents, is taken to
    base m: 0 if all pages are alike and 1 if all differ.  The importance weighs both, and a few pages weigh less than
    many.  Copies of a page count as one page.
    """
    whole = F.element_at("page.nodes", 1)
    distinct = pages.withColumn("whole", whole["content"])
    nodes = F.explode(F.slice("page.nodes", 2, F.greatest(F.size("page.nodes") - 1, F.lit(0)))).alias("n")
    seen = distinct.select("host", "whole", nodes).where("n.chars > 0").select("host", "whole", "n.path", "n.presentation", "n.content").distinct()
    kinds = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("value")) for kind in ("presentation", "content")])).alias("v")
    counts = seen.select("host", "path", kinds).groupBy("host", "path", "v.kind", "v.value").agg(F.count("*").alias("n"))

    def entropy(kind: str) -> Column:
        own = F.when(F.col("kind") == kind, F.col("n"))
        return F.coalesce(F.try_divide(F.sum(own) * F.log(F.sum(own)) - F.sum(own * F.log(own)), F.sum(own) * F.log(F.sum(own))), F.lit(1.0))

    importance = (1 - CONTENT_WEIGHT) * entropy("presentation") + CONTENT_WEIGHT * entropy("content")
    pages_with = F.sum(F.when(F.col("kind") == "content", F.col("n")))
    weighed = (importance * pages_with + UNSEEN_PAGES) / (pages_with + UNSEEN_PAGES)
    return counts.groupBy("host", "path").agg(weighed.alias("importance")).where(F.col("importance") < LEAST_IMPORTANCE).select("host", "path")


def extract(pages: DataFrame, url: str, html: str) -> DataFrame:
    """Replace the column ``html`` by ``text``, the main text, and ``n_chars``, its length in characters.

    Columns with those names are replaced, too.  Null and empty pages have an empty text.  Null urls share one site
    without a name.  Each page is parsed once; what was read is kept in the shared folder.
    """
    @F.arrow_udf(PAGE_TYPE)
    def read(html: pa.Array) -> pa.Array:
        return pa.array([read_page(h.as_py() or "") for h in html], PAGE)

    own = pages.withColumns({"_host": url_host(F.col(url)), "_page": read(F.col(html))}).drop(html, "text", "n_chars")
    own.write.parquet(path := scratch_path(pages.sparkSession, "pages"))
    own = pages.sparkSession.read.parquet(path)
    low = unimportant_paths(own.select(F.col("_host").alias("host"), F.col("_page").alias("page")))
    low = low.groupBy(F.col("host").alias("_host")).agg(F.collect_set("path").alias("_low")).checkpoint()
    if low.count() <= MOST_BROADCAST_ROWS:
        low = F.broadcast(low)

    @F.arrow_udf("string")
    def text_of(page: pa.Array, low: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py(), set(paths.as_py() or ())) for p, paths in zip(page, low, strict=True)], pa.string())

    found = own.join(low, "_host", "left").withColumn("text", text_of(F.col("_page"), F.col("_low")))
    return found.withColumn("n_chars", F.char_length("text").cast("long")).drop("_host", "_page", "_low")
