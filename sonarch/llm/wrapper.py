"""Main text of web pages by wrapper induction.

The pages of a host are made by the same template.  Each page becomes a small
tree of its block elements, in which neighbours of one kind are folded into a
repeated node.  Trees of one host are aligned by simple tree matching, first
within each input partition and then along a tree of merges, and the result is
the host's wrapper.  A node whose text is the same on most of the aligned pages
is template, a node whose text varies is content, unless it is part of the
page's frame: by its element or class, or because it is mostly links.  A class
never makes the page's article, or what contains it, part of the frame, and
neither does a form around the article or most of the page's text.  Within an
article only the frame rules count, as articles may share a heading or a list.

To extract, each page is aligned with its host's wrapper, and the text of its
content nodes is returned in page order.  Nodes that the wrapper lacks, as on a
host with a single page, are judged by the frame rules alone.

A null or empty html has empty text.  Pages may be of any length and nested to
any depth: trees are walked in loops, and time grows with the page.  Repeated pages count once in a partition.
Unclosed elements end with their parent or where the next block starts.  Extra
columns are ignored and an empty table gives no rows.
"""

from __future__ import annotations

import html as entities
import json
import re
import zlib
from collections import Counter
from collections.abc import Generator, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonarch.session import work_dir

#: A quote delimits an attribute's value only where the value starts; elsewhere it is a character like any other.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^=>]++|=\s*+(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*+)?)*+)>|<[!?][^>]*>""", re.S)
#: The same without quotes, for the rest of a page in which a quoted value swallows the last tag end.
_PLAIN_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?][^>]*>", re.S)
_TAG_START = re.compile(r"</?[a-zA-Z]")
_MARKS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is no text of the page.
_HIDDEN = frozenset("script style template noscript textarea title select svg math iframe object canvas audio video".split())
_HIDDEN_ENDS = {tag: re.compile(f"</{tag}", re.I | re.A) for tag in _HIDDEN}
#: Elements that stand within a line of text.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base col embed hr input link meta param source track".split())
#: Elements that end where another of the same group starts.
_CLOSES = {**dict.fromkeys(("p", "h1", "h2", "h3", "h4", "h5", "h6"), {"p"}), "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"},
           "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
_ENDS_P = frozenset("address article aside blockquote details div dl fieldset figure footer form header hr main menu nav ol pre section table ul".split())
#: Elements, and whole class names, ids or roles, of a page's frame.
_FRAME = frozenset("nav footer header aside form menu button dialog".split())
_FRAME_WORDS = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus "
                         "footer header login masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted related reply "
                         "replies respond search share sharing sidebar skip social sponsor sponsored subscribe toolbar widget "
                         "ad-banner comment-list comments-area cookie-banner cookie-consent cookie-notice main-nav main-navigation nav-bar related-articles "
                         "related-posts search-form share-buttons site-footer site-header site-navigation social-links".split())
_MAIN = frozenset(("article", "main"))
#: Elements that no class name makes part of the frame.
_UNMARKED = _MAIN | {"html", "body"}


class Node:
    """A kind of block on a page or, with counts over pages, in a wrapper."""

    __slots__ = ("key", "children", "text", "seen", "same", "size", "linked")

    def __init__(self, key: str, children: list[Node] | None = None, text: int = 0, seen: int = 1, same: int = 1, size: int = 0, linked: int = 0):
        self.key, self.children, self.text, self.seen, self.same, self.size, self.linked = key, children or [], text, seen, same, size, linked

    def all(self) -> list[Node]:
        """The node and all below it, in page order."""
        out, left = [], [self]
        while left:
            out.append(left.pop())
            left += reversed(out[-1].children)
        return out

    def pack(self) -> str:
        return json.dumps([[n.key, len(n.children), n.text, n.seen, n.same, n.size, n.linked] for n in self.all()])

    @staticmethod
    def unpack(packed: str) -> Node:
        rows = json.loads(packed)
        nodes = [Node(key, None, *counts) for key, _, *counts in rows]
        open_ = []  # nodes that still lack children, and how many
        for node, (_, children, *_) in zip(nodes, rows):
            if open_:
                open_[-1][0].children.append(node)
                open_[-1][1] -= 1
                if not open_[-1][1]:
                    open_.pop()
            if children:
                open_.append([node, children])
        return nodes[0]


def parse(page: str) -> tuple[Node, list[tuple[Node, str]]]:
    """The folded tree of a page, and its blocks of text in order, each with its node."""
    root = Node("")
    open_, names, blocks, run = [("", root)], Counter(), [], []
    links = linked = at = start = 0
    last, pattern = page.rfind(">"), _TOKEN

    def end_block() -> None:
        nonlocal linked
        if run:
            text = " ".join(entities.unescape("".join(run)).split())
            if text:
                node = open_[-1][1]
                node.text = zlib.crc32(text.encode("utf-8", "replace"), node.text)
                node.size += len(text)
                node.linked += min(linked, len(text))
                blocks.append((node, text))
            run.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece:
            run.append(piece)
            linked += len(piece) if links else 0

    # after the last tag end, only a comment that runs to the end of the page can follow
    while (start := page.find("<" if start <= last else "<!--", start)) >= 0:
        token = pattern.match(page, start)
        if token is None:
            if pattern is _TOKEN and _TAG_START.match(page, start):
                pattern = _PLAIN_TOKEN
            else:
                start += 1
            continue
        add(page[at:start])
        at, (closing, tag, attributes) = token.end(), token.groups()
        start = at
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _HIDDEN:
            if not closing and not attributes.endswith("/"):
                end = _HIDDEN_ENDS[tag].search(page, at)
                at = start = end.start() if end else len(page)
        elif tag in _INLINE:
            if tag == "br":
                add(" ")
            elif tag == "a":
                links = not closing
        elif closing:
            if names[tag]:
                end_block()
                while True:
                    name, _ = open_.pop()
                    names[name] -= 1
                    if name == tag:
                        break
                links = 0
        else:
            end_block()
            links = 0
            ends = _CLOSES.get(tag, {"p"} if tag in _ENDS_P else ())
            while open_[-1][0] in ends:
                names[open_.pop()[0]] -= 1
            if tag not in _VOID:
                marks = " ".join(" ".join(m) for m in _MARKS.findall(attributes)).lower() if "=" in attributes and tag not in _UNMARKED else ""
                words = sorted(set(marks.split()) & _FRAME_WORDS)
                key, siblings = ".".join([tag, *words]), open_[-1][1].children
                if not siblings or siblings[-1].key != key:
                    siblings.append(Node(key))
                open_.append((tag, siblings[-1]))
                names[tag] += 1
    add(page[at:])
    end_block()
    return root, blocks


def _align(a: Node, b: Node) -> Generator[Generator, tuple, tuple]:
    """Simple tree matching as steps: yields the alignments of children that it needs, and returns size and nested pairs."""
    if a.key != b.key:
        return 0, None
    if [c.key for c in a.children] == [c.key for c in b.children]:
        size, below = 1, []
        for x, y in zip(a.children, b.children):
            n, pairs = yield _align(x, y)
            size += n
            below.append(pairs)
        return size, (a, b, below)
    best = [[(0, [])] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
    for i, x in enumerate(a.children):
        for j, y in enumerate(b.children):
            options = [best[i][j + 1], best[i + 1][j]]
            if x.key == y.key:
                n, pairs = yield _align(x, y)
                options.append((best[i][j][0] + n, [*best[i][j][1], pairs]))
            best[i + 1][j + 1] = max(options, key=lambda o: o[0])
    size, below = best[-1][-1]
    return size + 1, (a, b, below)


def match(a: Node, b: Node) -> list[tuple[Node, Node]]:
    """The most pairs of equal nodes that keep order and descent."""
    steps, value = [_align(a, b)], None
    while steps:
        try:
            steps.append(steps[-1].send(value))
            value = None
        except StopIteration as end:
            steps.pop()
            value = end.value
    out, left = [], [value[1]] if value[1] else []
    while left:
        x, y, below = left.pop()
        out.append((x, y))
        left += below
    return out


def merge(wrapper: Node, other: Node) -> None:
    """Align two trees and add the counts and new nodes of the other one to the wrapper."""
    pairs = match(wrapper, other)
    partner = {id(o): w for w, o in pairs}
    for w, o in pairs:
        # the most frequent text, by majority vote
        if w.text == o.text:
            w.same += o.same
        elif o.same > w.same:
            w.text, w.same = o.text, o.same - w.same
        else:
            w.same -= o.same
        w.seen, w.size, w.linked = w.seen + o.seen, w.size + o.size, w.linked + o.linked
        after = 0
        for c in o.children:
            if id(c) in partner:
                after = next(k for k, x in enumerate(w.children) if x is partner[id(c)]) + 1
            else:
                w.children.insert(after, c)
                after += 1


def _is_frame(node: Node, inside: bool, around: bool, most: bool) -> bool:
    """Part of the frame, by its element or class names.

    A header within the article belongs to it.  Class names don't count ``around`` the article, and a
    form doesn't there or where it holds ``most`` of the text.
    """
    tag, *words = node.key.split(".")
    own = {"header"} if inside else {"form"} if around or most else set()
    return tag in _FRAME - own or (not around and bool(set(words) - own))


def _holders(nodes: list[Node]) -> tuple[set[int], set[int]]:
    """Identities of the nodes around a main element or the page's first article, and of those with most of the text.

    Later articles may be comments or teasers.
    """
    tags = [n.key.split(".")[0] for n in nodes]
    first = tags.index("article") if "article" in tags else None
    holds = {id(n) for k, (n, tag) in enumerate(zip(nodes, tags)) if tag == "main" or k == first}
    around, size = set(), {id(n): n.size for n in nodes}
    for n in reversed(nodes):  # children before their parents
        size[id(n)] += sum(size[id(c)] for c in n.children)
        if any(id(c) in holds for c in n.children):
            around.add(id(n))
            holds.add(id(n))
    return around, {key for key, own in size.items() if 2 * own > size[id(nodes[0])]}


def judge(root: Node, wrapper: Node | None = None, least_pages: int = 3) -> dict[int, bool]:
    """Whether each node of a page (by its identity) holds content.

    The wrapper tells which texts are constant and which nodes are mostly links.  Where the page's
    main part lies is seen on the page itself, as pages of one host may be laid out differently.
    """
    nodes = root.all()
    known = {id(own): w for own, w in match(root, wrapper)} if wrapper is not None else {}
    constant = lambda n: n.seen >= least_pages and 2 * n.same > n.seen
    # where even the longest text is constant, the pages are copies of one another and tell nothing about the template
    copies = wrapper is not None and constant(max(wrapper.all(), key=lambda n: n.size / n.seen))
    has_main = any(n.key.split(".")[0] in _MAIN for n in nodes)
    (around, most), out, above = _holders(nodes), {}, {id(root): (False, False)}
    for n in nodes:
        inside, frame = above[id(n)]
        inside = inside or n.key.split(".")[0] in _MAIN
        frame = frame or _is_frame(n, inside, id(n) in around, id(n) in most)
        seen = known.get(id(n), n)
        template = 2 * seen.linked > seen.size or (constant(seen) and not copies)
        out[id(n)] = not (frame or (not inside and (template or has_main)))
        above.update((id(c), (inside, frame)) for c in n.children)
    return out


def main_text(page: str | None, wrapper: Node | None) -> str:
    """The page's content blocks, joined by an empty line."""
    if not page:
        return ""
    root, blocks = parse(page)
    content = judge(root, wrapper)
    return "\n\n".join(text for node, text in blocks if content[id(node)])


def _host() -> Column:
    return F.coalesce(F.lower(F.try_parse_url(F.col("url"), F.lit("HOST"))), F.lit("")).alias("host")


def induce_wrappers(pages: DataFrame, fan_in: int = 64) -> DataFrame:
    """host and wrapper of every host, over all its pages.

    Only the trees travel.  Each partition sends one per host, and up to ``fan_in``
    groups of them are merged before a host's last merge, so a very large host is no single task's work.
    """

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers, seen = {}, set()
        for b in batches:
            for host, page in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                key = hash(page)
                if page and (host, key) not in seen:
                    seen.add((host, key))
                    tree = parse(page)[0]
                    merge(wrappers[host], tree) if host in wrappers else wrappers.update({host: tree})
        yield pa.RecordBatch.from_arrays([pa.array([*wrappers], pa.string()), pa.array([w.pack() for w in wrappers.values()], pa.string())], ["host", "wrapper"])

    def join(table: pa.Table) -> pa.Table:
        trees = sorted(table.column("wrapper").to_pylist())
        wrapper = Node.unpack(trees[0])
        for t in trees[1:]:
            merge(wrapper, Node.unpack(t))
        return pa.table({"host": [table.column("host")[0].as_py()], "wrapper": [wrapper.pack()]})

    shape = "host string, wrapper string"
    first = pages.select(_host(), "html").mapInArrow(start, shape)
    return first.groupBy("host", F.pmod(F.hash("wrapper"), F.lit(fan_in))).applyInArrow(join, shape).groupBy("host").applyInArrow(join, shape)


def extract_text(pages: DataFrame, wrappers: DataFrame, broadcast_bytes: int = 32 << 20) -> DataFrame:
    """page_id, url, main text and its number of code points.

    The wrappers are broadcast if they take at most ``broadcast_bytes``, and joined on the host otherwise.
    """
    work_dir(pages.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str | None, Node | None] = {None: None}
        for b in batches:
            texts = []
            for page, packed in zip(b.column(2).to_pylist(), b.column(3).to_pylist()):
                if packed not in known:
                    if len(known) > 10_000:
                        known = {None: None}
                    known[packed] = Node.unpack(packed)
                texts.append(main_text(page, known[packed]))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    wrappers = wrappers.checkpoint()
    size = wrappers.agg(F.sum(F.length("host") + F.length("wrapper"))).first()[0] or 0
    wrappers = F.broadcast(wrappers) if size <= broadcast_bytes else wrappers
    kind = pages.schema["page_id"].dataType.simpleString()
    return (pages.select("page_id", "url", "html", _host()).join(wrappers, "host", "left")
            .select("page_id", "url", "html", "wrapper").mapInArrow(read, f"page_id {kind}, url string, text string, n_chars long"))
