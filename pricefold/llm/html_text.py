"""Main text of web pages, by wrapper induction over the pages of each host.

Pages of a host come from one template.  Each page is reduced to its layout: the tree of its block
elements by tag and class, in which siblings of the same kind are one slot.  Then:

1. Layouts whose article seems to stand in the same place, by tags, form a cluster.  The most frequent
   layout of each cluster of a host is a wrapper.
2. Every page is aligned with its cluster's wrapper by simple tree matching, the largest set of pairs of
   like nodes that keeps ancestors and order.  Nodes of one tag match if their names differ, but less.
   Neither the depth nor the number of elements is limited.
3. Over all pages of the host, a slot whose text never changes on a large part of its different
   pages is template, and any other is content; copies of a page count once.  Menus, headers, footers, sidebars, notices, adverts, forms and reader
   comments vary too, so slots that say what they are by tag, class or id are left out.  An article or
   main element with most of what remains is the article; without one, all that remains is.
4. Each page's blocks in the article make its text.  Parts that the wrapper doesn't know follow the
   nearest part that it knows.

What is learned per host is a few numbers per slot, summed before it is shuffled, so a host may have any
share of the pages.  Text: character references are decoded, white space inside a block becomes one
blank, blocks are joined by an empty line.  Null html, or html without an article, gives an empty text.
A page whose address names no host is treated with all others of that kind.
"""

from __future__ import annotations

import functools
import html
import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefold.session import work_dir

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    # a quotation mark counts as such only after "="; a tag that never ends takes the rest of the page
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure"
    " footer form frameset h1 h2 h3 h4 h5 h6 head header html legend li main menu nav ol option p pre search section"
    " select summary table tbody td tfoot th thead tr ul".split()
)
#: What an open element of each kind is ended by, besides its own end tag.
ENDED_BY = {
    "p": BLOCKS - {"html", "head", "body", "td", "th", "tr", "li", "dd", "dt", "caption"},
    **{"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "head": {"body"}},
    **{"td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr", "tbody", "tfoot"}},
}
SPACES = frozenset({"br", "hr"})
ASIDE_TAGS = frozenset("head nav aside footer form menu dialog select fieldset search".split())
#: A class name, id or role tells side matter if one of its words is of these ...
ASIDE_WORD = re.compile(
    r"ads?|advert[a-z]*|banner|sponsor[a-z]*|promo[a-z]*|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|comments?|disqus|respond"
    r"|sidebar|menu|nav[a-z]*|breadcrumbs?|footer|masthead|share|sharing|social|related|pagination|pager|search|login|widgets?|complementary"
    r"|contentinfo"
)
#: ... and the others only say where or what it is: "site-footer" and "comment-list", but not "has-sidebar".
PLACE_WORDS = frozenset(
    "site main page top post posts entry article blog bottom left right primary secondary mobile global area box bar list item body form section"
    " block link links button buttons icon icons signup slot unit header text title reply thread".split()
)
#: Part of the varying text that an article or main element must hold to be the article.
MOST = 0.5
#: Part of a host's different pages on which a template's text stands.
TEMPLATE = 0.5
ALL_PAGES = -1  # stands for a slot where pages are counted

Layout = tuple[tuple[int, str], ...]  # parent and kind of each node; a parent comes before its children


def parse(page: str) -> tuple[Layout, list[tuple[int, str]]]:
    """The layout of a page, and its blocks of text with their nodes."""
    nodes: list[tuple[int, str]] = [(-1, "")]
    known: dict[tuple[int, str], int] = {}
    open_ = [("", 0)]
    blocks: list[tuple[int, str]] = []
    text: list[str] = []
    at = 0

    def end_block() -> None:
        if text:
            words = html.unescape("".join(text)).split()
            if words:
                blocks.append((open_[-1][1], " ".join(words)))
            text.clear()

    for found in MARKUP.finditer(page):
        if found.start() > at:
            text.append(page[at : found.start()])
        at = found.end()
        tag = found["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if tag in SPACES:
            text.append(" ")
        if tag not in BLOCKS:
            continue
        end_block()
        if found["close"]:
            if any(t == tag for t, _ in open_):
                while open_.pop()[0] != tag:
                    pass
            continue
        while tag in ENDED_BY.get(open_[-1][0], ()):
            open_.pop()
        names = " ".join(a or b or c for a, b, c in NAMES.findall(found["attributes"])) if found["attributes"] else ""
        kind = f"{tag} {re.sub(r'[0-9]+', '', names.lower())}".strip()
        parent = open_[-1][1]
        node = known.setdefault((parent, kind), len(nodes))
        if node == len(nodes):
            nodes.append((parent, kind))
        open_.append((tag, node))
    text.append(page[at:])
    end_block()
    return tuple(nodes), blocks


def names_aside(names: str) -> bool:
    for name in names.split():
        words = [word for word in re.split("[_-]+", name) if word]
        sides = [word for word in words if ASIDE_WORD.fullmatch(word)]
        if name == "site-header" or (sides and PLACE_WORDS.issuperset(set(words).difference(sides))):
            return True
    return False


def is_aside(layout: Layout, node: int) -> bool:
    """Whether a node says that it is something else than an article; a header inside an article is part of it."""
    kind = layout[node][1]
    tag, _, names = kind.partition(" ")
    if tag == "header":
        while node > 0:
            node = layout[node][0]
            if layout[node][1].partition(" ")[0] in ("article", "main"):
                return False
        return True
    return tag in ASIDE_TAGS or (tag not in ("html", "body", "article", "main") and names_aside(names))


def children_of(layout: Layout) -> list[dict[str, int]]:
    """The children of each node by kind, in order; siblings have different kinds."""
    children: list[dict[str, int]] = [{} for _ in layout]
    for node, (parent, kind) in enumerate(layout[1:], 1):
        children[parent][kind] = node
    return children


def best_pairs(weights: np.ndarray) -> list[tuple[int, int]]:
    """The pairs (row, column) of greatest total weight that keep the order of both; weight 0 is no pair."""
    best = np.zeros(weights.shape[1] + 1)
    paired = np.zeros(weights.shape, dtype=bool)
    better = np.zeros(weights.shape, dtype=bool)  # than without this row
    for i, row in enumerate(weights):
        with_pair = np.where(row > 0, best[:-1] + row, 0)
        fresh = np.maximum(best[1:], with_pair)
        total = np.maximum.accumulate(fresh)
        paired[i], better[i] = with_pair == total, total > best[1:]
        best[1:] = total
    pairs, i, j = [], len(weights) - 1, weights.shape[1] - 1
    while i >= 0 and j >= 0:
        if not better[i, j]:
            i -= 1
        elif paired[i, j]:
            pairs.append((i, j))
            i, j = i - 1, j - 1
        else:
            j -= 1
    return pairs


@functools.lru_cache(maxsize=50_000)
def align(layout: Layout, wrapper: Layout) -> tuple[int, ...]:
    """For each node of ``layout`` its partner in ``wrapper``, or -1, by simple tree matching.

    A node has at most one partner of its own kind below a pair of parents, which weighs as much as the whole matching below the
    two.  Nodes of one tag but different names weigh less than any such pair, and more if they hold similarly many nodes;
    what is below them is matched once they are chosen.  So there are no more pairs to weigh than nodes, at any depth.
    """
    own, other = children_of(layout), children_of(wrapper)
    sizes = []
    for tree in (layout, wrapper):
        size = [1] * len(tree)
        for node in range(len(tree) - 1, 0, -1):
            size[tree[node][0]] += size[node]
        sizes.append(size)
    # nodes can only be partners under different names if they agree in this
    sort = [[(kind.partition(" ")[0], node in asides(tree)) for node, (_, kind) in enumerate(tree)] for tree in (layout, wrapper)]
    weight: dict[int, float] = {}
    chosen: dict[int, list[tuple[int, int]]] = {}

    def match_children(a: int, b: int) -> None:
        x, y = list(own[a].values()), list(other[b].values())
        kinds = list(own[a]), list(other[b])
        first, last, pairs = 0, 0, []
        while first < min(len(x), len(y)) and kinds[0][first] == kinds[1][first]:
            pairs.append((x[first], y[first]))
            first += 1
        while last < min(len(x), len(y)) - first and kinds[0][-1 - last] == kinds[1][-1 - last]:
            last += 1
            pairs.append((x[-last], y[-last]))
        x, y = x[first : len(x) - last], y[first : len(y) - last]
        if x and y:
            codes = {kind: code for code, kind in enumerate({sort[0][n] for n in x} | {sort[1][n] for n in y})}
            like = np.array([codes[sort[0][n]] for n in x])[:, None] == np.array([codes[sort[1][n]] for n in y])
            size_x, size_y = np.array([sizes[0][n] for n in x])[:, None], np.array([sizes[1][n] for n in y])
            weights = np.where(like, 0.5 + 0.4 * np.minimum(size_x, size_y) / np.maximum(size_x, size_y), 0)
            column = {n: j for j, n in enumerate(y)}
            for i, n in enumerate(x):
                if (j := column.get(other[b].get(layout[n][1], -1))) is not None:
                    weights[i, j] = weight[n]
            pairs += [(x[i], y[j]) for i, j in best_pairs(weights)]
        chosen[a] = pairs
        weight[a] = 1 + sum(weight[n] if layout[n][1] == wrapper[m][1] else 0.5 for n, m in pairs)

    partners, roots = [-1] * len(layout), [(0, 0)]
    while roots:
        below = [roots.pop()]
        for a, b in below:  # grows while it is read: all pairs of one kind below the first
            below += [(n, other[b][kind]) for kind, n in own[a].items() if kind in other[b]]
        for a, b in reversed(below):
            match_children(a, b)
        found = [below[0]]
        for a, b in found:
            partners[a] = b
            for n, m in chosen[a]:
                (found if layout[n][1] == wrapper[m][1] else roots).append((n, m))
    return tuple(partners)


@functools.lru_cache(maxsize=50_000)
def asides(layout: Layout) -> frozenset[int]:
    """Nodes that are or stand in something else than an article.

    If all article and main elements do, what stands around them frames the page instead, whatever its name.
    """
    frame: set[int] = set()
    while True:
        found: set[int] = set()
        for node, (parent, _) in enumerate(layout):
            if parent in found or (node not in frame and is_aside(layout, node)):
                found.add(node)
        tops = [node for node, (_, kind) in enumerate(layout) if kind.partition(" ")[0] in ("article", "main")]
        if frame or not tops or not found.issuperset(tops):
            return frozenset(found)
        for node in tops:
            while node > 0:
                node = layout[node][0]
                frame.add(node)


def article_top(layout: Layout, texts: list[tuple[int, int]]) -> int:
    """The outermost article or main element that holds most of the characters of ``texts``, or else the root."""
    held = [0] * len(layout)
    for node, chars in texts:
        held[node] += chars
    for node in range(len(layout) - 1, 0, -1):
        held[layout[node][0]] += held[node]
    tops = (n for n, (_, kind) in enumerate(layout) if kind.partition(" ")[0] in ("article", "main") and held[n] > MOST * held[0])
    return next(tops, 0)


@functools.lru_cache(maxsize=50_000)
def article_slots(wrapper: Layout, slots: tuple[tuple[int, bool, int], ...]) -> frozenset[int]:
    """Nodes of ``wrapper`` that hold article text.

    ``slots`` has for each node whether its text is always the same, and the characters of text in all pages.
    """
    aside = asides(wrapper)
    constant = {node for node, same, _ in slots if same}
    if not any(node not in aside | constant for node, _, _ in slots):
        constant = set()  # nothing varies: all pages are copies
    top = article_top(wrapper, [(node, chars) for node, _, chars in slots if node not in aside | constant])
    inside = {top}
    for node, (parent, _) in enumerate(wrapper):
        if parent in inside and node not in aside:
            inside.add(node)
    return frozenset(inside - constant)


def own_article(layout: Layout, blocks: list[tuple[int, str]]) -> tuple[int, int]:
    """Where the article of a page seems to stand, judged by this page alone, and a checksum of its text."""
    kept = [(node, text) for node, text in blocks if node not in asides(layout)]
    check = zlib.crc32("\n".join(text for _, text in kept).encode("utf-8", "replace"))
    return article_top(layout, [(node, len(text)) for node, text in kept]), check


def cluster_of(layout: Layout, top: int) -> str:
    """The tags from the root to the article."""
    path = []
    while top > 0:
        path.append(layout[top][1].partition(" ")[0])
        top = layout[top][0]
    return "/".join(reversed(path))


def article(page: str, wrappers: str, slots: str) -> str:
    """The text of the blocks of ``page`` that stand in the article."""
    layout, blocks = parse(page)
    top = own_article(layout, blocks)[0]
    cluster = cluster_of(layout, top)
    wrapper, slots = read_wrappers(wrappers)[cluster], read_slots(slots).get(cluster, ())
    partners, chosen = align(layout, wrapper), article_slots(wrapper, slots)
    inside: list[bool] = []
    for node, (parent, _) in enumerate(layout):
        known = partners[node] >= 0
        # an article that the wrapper doesn't know is taken from the page's own tree
        inside.append(partners[node] in chosen if known else (node == top or inside[parent]) and not is_aside(layout, node))
    return "\n\n".join(text for node, text in blocks if inside[node])


def write_layout(layout: Layout) -> str:
    return json.dumps(layout, ensure_ascii=False, separators=(",", ":"))


@functools.lru_cache(maxsize=50_000)
def read_layout(text: str) -> Layout:
    return tuple((parent, kind) for parent, kind in json.loads(text))


@functools.lru_cache(maxsize=10_000)
def read_wrappers(text: str) -> dict[str, Layout]:
    return {cluster: read_layout(layout) for cluster, layout in json.loads(text).items()}


def texts(column: pa.Array) -> Iterator[str]:
    return (value.as_py() or "" for value in column)


def induce_wrappers(pages: DataFrame, folder: str) -> DataFrame:
    """``host``, the ``wrapper`` of each cluster, and what is known of the wrappers' ``slots``, stored below ``folder``.

    The tables are stored as their size then decides how they are joined.
    """
    spark = pages.sparkSession

    def layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = [parse(page) for page in texts(batch.column(1))]
            clusters = pa.array([cluster_of(layout, own_article(layout, blocks)[0]) for layout, blocks in parsed], pa.string())
            found = pa.array([write_layout(layout) for layout, _ in parsed], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), clusters, found], ["host", "cluster", "layout"])

    counts = pages.select("host", "html").mapInArrow(layouts, "host string, cluster string, layout string")
    counts = counts.groupBy("host", "cluster", "layout").count()
    most = F.max_by("layout", F.struct("count", "layout")).alias("wrapper")
    found = counts.groupBy("host", "cluster").agg(most).groupBy("host")
    by_cluster = F.map_from_entries(F.collect_list(F.struct("cluster", "wrapper")))
    found.agg(F.to_json(by_cluster).alias("wrapper")).write.parquet(f"{folder}/wrappers")
    wrappers = spark.read.schema("host string, wrapper string").parquet(f"{folder}/wrappers")

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page, wrapper in zip(*(texts(column) for column in batch.columns)):
                layout, blocks = parse(page)
                top, check = own_article(layout, blocks)
                cluster = cluster_of(layout, top)
                partners, own = align(layout, read_wrappers(wrapper)[cluster]), {}
                for node, text in blocks:
                    own.setdefault(partners[node], []).append(text)
                rows.append((host, cluster, ALL_PAGES, check, 0, 0))
                for slot, parts in own.items():
                    text = "\n".join(parts)
                    if slot >= 0:
                        rows.append((host, cluster, slot, check, zlib.crc32(text.encode("utf-8", "replace")), len(text)))
            kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 3]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["host", "cluster", "slot", "page", "text", "chars"])

    schema = "host string, cluster string, slot int, page long, text long, chars long"
    found = pages.select("host", "html").join(wrappers, "host").select("host", "html", "wrapper").mapInArrow(slots, schema)
    same = (F.min("text") == F.max("text")).alias("same")
    found = found.groupBy("host", "cluster", "slot").agg(same, F.approx_count_distinct("page", 0.02).alias("n"), F.sum("chars").alias("chars"))
    entries = F.sort_array(F.collect_list(F.struct("cluster", "slot", "same", "n", "chars")))  # as many as the wrappers have nodes
    found.groupBy("host").agg(F.to_json(entries).alias("slots")).join(wrappers, "host", "right").select(
        "host", "wrapper", F.coalesce("slots", F.lit("[]")).alias("slots")
    ).write.parquet(f"{folder}/slots")
    return spark.read.schema("host string, wrapper string, slots string").parquet(f"{folder}/slots")


@functools.lru_cache(maxsize=50_000)
def read_slots(text: str) -> dict[str, tuple[tuple[int, bool, int], ...]]:
    """For each cluster its slots, whether they are template, and their characters."""
    found: dict[str, list[dict]] = {}
    for entry in json.loads(text):
        found.setdefault(entry["cluster"], []).append(entry)
    out = {}
    for cluster, entries in found.items():
        least = max([3, *(TEMPLATE * s["n"] for s in entries if s["slot"] == ALL_PAGES)])
        out[cluster] = tuple((s["slot"], s["same"] and s["n"] >= least, s["chars"]) for s in entries if s["slot"] != ALL_PAGES)
    return out


def extract_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and its length ``n_chars`` of every row of ``pages``."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(texts(batch.column(i)) for i in (2, 3, 4)))
            found = [article(*row) for row in rows]
            lengths = pa.array([len(text) for text in found], pa.int64())
            columns = [batch.column(0), batch.column(1), pa.array(found, pa.string()), lengths]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    hosted = pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host"))
    wrappers = induce_wrappers(hosted, work_dir(pages.sparkSession, "wrappers"))
    rows = hosted.join(wrappers, "host").select("page_id", "url", "html", "wrapper", "slots")
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
