"""Main text of web pages by site style trees.

Pages of one host share templates. Their element trees are merged into one tree
per host, whose nodes are element paths with classes. Each node keeps how its
layout (the child elements) and its content vary from page to page. A branch that
looks and reads the same on most pages has low entropy, says nothing about a page
and is removed; so are branches whose element or class name states a role such
as navigation, advert or reader comments, unless it holds the main text. If a page marks its article, only text
inside of it remains.

Merging needs one short row per node and page, combined before the shuffle. The
pages themselves are joined only with their host's few unimportant nodes.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.llm.storage import stored

#: A node is unimportant below this entropy (0: same on all pages, 1: different on each).
MIN_IMPORTANCE = 0.3
#: Nodes on fewer pages of a host are not judged.
MIN_PAGES = 10

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
LABELS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body button caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
#: Blocks that hold text directly; inside an article they are never judged by entropy.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote".split())
ARTICLES = frozenset(("article", "main"))
#: Elements whose class, id or role says nothing against their text.
WHOLE_PAGE = ARTICLES | {"html", "body"}
#: Elements, and words in class, id or role, that state another role than main text.
OTHER_ELEMENTS = frozenset("aside button dialog footer head menu nav select".split())
OTHER_ROLES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer menu modal nav "
    "navbar navigation newsletter notice popup promo related share sidebar social sponsored subscribe".split()
)


@dataclass
class Node:
    """An element: its path, the blocks of text in it, and what is known about it."""

    name: str
    path: str
    parent: Node | None
    first_block: int
    in_article: bool
    #: Inside of an element that never holds main text.
    other: bool
    #: A word in class, id or role, or being a form, suggests another role.
    marked: bool = False
    end_block: int = 0
    children: list[str] = field(default_factory=list)


def _drop_marked(elements: list[Node], blocks: list[tuple[str, Node]]) -> None:
    """Set ``other`` for marked elements and all they contain, except for those that hold the page's main text.

    A wrapper may be called "has-sidebar" or be a form. So a mark does not count
    on an element around the article or around most of the page's text. With an
    article elsewhere, a long part such as the comments stays marked.
    """
    sizes = [0, *accumulate(0 if node.other else len(text) for text, node in blocks)]
    size = lambda node: sizes[node.end_block] - sizes[node.first_block]
    under_mark = {id(elements[0]): False}
    for node in elements[1:]:
        under_mark[id(node)] = node.marked or under_mark[id(node.parent)]
    articles = [node for node in elements if node.name in ARTICLES and size(node)]
    article = max(articles, key=lambda node: (not under_mark[id(node)], node.name == "article", size(node)), default=None)
    apart = article is not None and article.name == "article"
    around = set()
    outer = article and article.parent
    while outer:
        around.add(id(outer))
        outer = outer.parent
    for node in elements[1:]:
        if node.marked and id(node) not in around:
            elsewhere = apart and not article.first_block <= node.first_block < article.end_block
            node.other |= elsewhere or 2 * size(node) <= sizes[-1]
        node.other |= node.parent.other


def walk_page(source: str | None) -> tuple[list[tuple[str, str, bool]], list[tuple[str, int, int, str]]]:
    """Text blocks and element nodes of a page.

    Blocks are (text, path, in article), in page order, without those of other
    roles. Nodes are (path, first block, end block, child elements).
    """
    blocks: list[tuple[str, Node]] = []
    stack = [Node("", "", None, 0, False, False)]
    elements = stack[:]
    parts: list[str] = []
    at = 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((text, stack[-1]))
        parts.clear()

    def close(count: int) -> None:
        for _ in range(count):
            stack.pop().end_block = len(blocks)

    source = source or ""
    for token in TOKEN.finditer(source):
        parts.append(source[at : token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if name == "br":
            parts.append(" ")
        if name not in BLOCKS:
            continue
        end_block()
        if token["close"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
            if depth:
                close(len(stack) - depth)
            continue
        if stack[-1].name == "p" or (name == "li" and stack[-1].name == "li"):
            close(1)
        if name == "hr":
            continue
        parent = stack[-1]
        words = re.findall(r"[a-z]+", " ".join(a or b or c for a, b, c in LABELS.findall(token["rest"])).lower())
        style = ".".join([name, *words])
        parent.children.append(style)
        other = parent.other or name in OTHER_ELEMENTS or (name == "header" and not parent.in_article)
        marked = name not in WHOLE_PAGE and (name == "form" or not OTHER_ROLES.isdisjoint(words))
        stack.append(Node(name, f"{parent.path}/{style}", parent, len(blocks), parent.in_article or name in ARTICLES, other, marked))
        elements.append(stack[-1])
    parts.append(source[at:])
    end_block()
    close(len(stack))
    _drop_marked(elements, blocks)
    kept = [0, *accumulate(not node.other for _, node in blocks)]
    nodes = [(node.path, kept[node.first_block], kept[node.end_block], " ".join(node.children)) for node in elements[1:] if not node.other]
    return [(text, node.path, node.in_article) for text, node in blocks if not node.other], nodes


def _judged(path: str, in_article: bool) -> bool:
    name = path.rpartition("/")[2].partition(".")[0]
    return not (name in WHOLE_PAGE or (in_article and name in TEXT_BLOCKS))


def main_text(source: str | None, unimportant: frozenset[str] = frozenset()) -> str:
    """The page's main text, one line per block, without the branches under ``unimportant`` paths."""
    blocks, _ = walk_page(source)
    if unimportant:
        blocks = [block for block in blocks if not any(f"{block[1]}/".startswith(f"{path}/") for path in unimportant)]
    article = [text for text, _, in_article in blocks if in_article]
    return "\n".join(article or [text for text, _, _ in blocks])


def host_of(url: Column) -> Column:
    """Lower-case host name of a URL; NULL without one."""
    host = F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def _entropy(host_nodes: DataFrame, feature: str) -> DataFrame:
    """Entropy of ``feature`` over the pages that have a node, from 0 (all alike) to 1 (all different)."""
    return (
        host_nodes.groupBy("host", "path", feature)
        .agg(F.count(F.lit(1)).alias("pages"))
        .groupBy("host", "path")
        .agg(F.sum("pages").alias("pages"), F.sum(F.col("pages") * F.log2("pages")).alias("weighted"))
        .where(F.col("pages") >= MIN_PAGES)
        .select("host", "path", (1 - F.col("weighted") / (F.col("pages") * F.log2("pages"))).alias(f"{feature}_entropy"))
    )


def unimportant_nodes(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per host, the paths of the branches that hardly vary in layout and content."""

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda text: xxhash.xxh3_64_intdigest(text) >> 1
        for batch in batches:
            rows = []
            for host, source in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                blocks, found = walk_page(source)
                merged: dict[str, list[str]] = {}
                for path, first, end, children in found:
                    if _judged(path, "/article" in path or "/main" in path):
                        merged.setdefault(path, []).extend([children, "\n".join(text for text, _, _ in blocks[first:end])])
                rows += [(host, path, digest("\n".join(x[::2])), digest("\n".join(x[1::2]))) for path, x in merged.items()]
            columns = list(zip(*rows)) or [(), (), (), ()]
            kinds = (pa.string(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["host", "path", "layout", "content"])

    known = pages.select(host_of(F.col(url_col)).alias("host"), F.col(html_col)).where("host is not null")
    found = stored(known.mapInArrow(nodes, "host string, path string, layout bigint, content bigint"), "page-nodes")
    importance = F.greatest("layout_entropy", "content_entropy")
    return (
        _entropy(found, "layout")
        .join(_entropy(found, "content"), ["host", "path"])
        .where(importance < MIN_IMPORTANCE)
        .groupBy("host")
        .agg(F.collect_list("path").alias("paths"))
    )


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with a column ``text``, the main text of each page; an existing ``text`` is replaced.

    NULL and empty pages, and pages with nothing but menus, adverts and the
    like, have an empty text. Pages without a host are judged by element roles
    alone. A host's unimportant nodes are few, as they are on ten pages at least.
    """
    host, paths = "_page_host", "_unimportant_paths"
    noise = stored(unimportant_nodes(pages, url_col, html_col), "unimportant").select(F.col("host").alias(host), F.col("paths").alias(paths))

    @F.arrow_udf("string")
    def extract(sources: pa.Array, unimportant: pa.Array) -> pa.Array:
        return pa.array([main_text(source, frozenset(found or ())) for source, found in zip(sources.to_pylist(), unimportant.to_pylist())], pa.string())

    joined = pages.join(noise, host_of(F.col(url_col)) == F.col(host), "left")
    return joined.withColumn("text", extract(F.col(html_col), F.col(paths))).drop(host, paths)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, with its length in characters."""
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
