"""Main text of web pages by composite text density.

The page becomes a tree of block elements.  Menus, forms, adverts, comments and
the like are cut off where the markup names them, unless they wrap the page's
text.  Within an article, a name alone only cuts off adverts and comments: other
elements also need the links or form fields of a menu or a widget, and headings
and paragraphs always stay.  For every remaining node the
composite density is its characters per tag, lowered by the share of link text;
the node whose parts have the largest sum of densities holds the article.  The
lowest density on the way from it up to the body is the threshold for text
beside it.  An <article> around that node is kept as a whole, and so is a <main>
with several dense parts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements that never hold article text.
DROPPED = set(
    "aside audio button canvas datalist dialog footer form head header map menu nav noscript object select svg template video".split()
)
#: Words in a class, id or role that mark an element as no part of the article.
MARKS = set(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs complementary consent "
    "contentinfo cookie cookies disclaimer footer form gdpr header login masthead menu menus modal nav navbar navigation "
    "newsletter notice notices notification overlay pager pagination popup promo promotion recommended related search "
    "share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Whole names of elements that are no part of an article that they stand in, whatever they hold.
ADVERTS = set("ad ads adsense advert adverts advertisement advertising sponsored promo newsletter newsletter-signup cookie-notice sidebar".split())
#: Elements of running text, which stay whatever their name.
PROSE = set("h1 h2 h3 h4 h5 h6 p blockquote pre figcaption li dd dt td th".split())
#: Fields of a form.
FIELDS = set("input textarea select button".split())
#: Elements that show no text of their own.
TEXTLESS = set("audio canvas datalist map noscript object select svg template video".split())
#: Letters before an element named after comments from which on they are an article that it comments on.
COMMENTED = 100
COMMENTS = set("comment comments commentlist disqus discussion replies respond".split())
#: Of these, names that sections of an article may have too.
SECTIONS = set("discussion replies respond".split())
#: An opening tag closes an open element of these kinds, up to the nearest list or table.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "tbody": {"tbody", "thead", "tr"}, "tfoot": {"tbody", "thead", "tr"}}
SCOPES = set("ul ol dl table body article section div".split())
#: Elements whose content is no markup; none of them holds article text.
RAW = set("iframe noembed noframes script style textarea title xmp".split())
#: A comment, a declaration, or a tag with its slash, name and attributes; the page may end within it.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)""", re.I | re.S)
#: The attributes that say what an element is for.
NAMING = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: White space that HTML puts between words where these end.
SPACED = {"br", "td", "th", "img", "option"}


class Node:
    __slots__ = (
        "tag", "words", "names", "parts", "parent", "dropped", "chars", "linked", "tags", "link_tags", "density", "total", "holds_article", "prose",
        "before", "inside", "anchored", "fields")

    def __init__(self, tag: str, words: set[str], names: set[str], parent: Node | None):
        self.tag, self.words, self.names, self.parent, self.parts = tag, words, names, parent, []
        self.tags, self.link_tags, self.dropped, self.fields = 1, 0, False, 0
        self.inside = parent is not None and (parent.inside or parent.tag in ("article", "main"))


class _Tree:
    """Builds the tree of block elements; inline tags only count.  Text parts are (text, is link)."""

    def __init__(self, html: str):
        self.root = self.node = Node("body", set(), set(), None)
        self.link, self.open = False, Counter()
        at = 0
        while tag := TAG.search(html, at):
            self._text(html[at:tag.start()])
            at, name = tag.end(), (tag[2] or "").lower()
            if tag[1]:
                self._end(name)
            elif name in RAW:
                self.node.fields += name in FIELDS
                over = re.compile(f"</{name}[^>]*>?", re.I).search(html, at)
                at = over.end() if over else len(html)
            elif name:
                self._start(name, tag[3])
        self._text(html[at:])

    def _close(self, tags: set[str], scope: set[str] = frozenset()) -> None:
        if not any(self.open[tag] for tag in tags):
            return
        node = self.node
        while node.parent and node.tag not in tags and node.tag not in scope:
            node = node.parent
        if node.tag in tags and node.parent:
            while self.node is not node.parent:
                self.open[self.node.tag] -= 1
                self.node = self.node.parent

    def _start(self, tag: str, attributes: str) -> None:
        if tag in SPACED:
            self.node.parts.append((" ", self.link))
        if tag == "a":
            self.link = True
            self.node.link_tags += 1
        self.node.fields += tag in FIELDS
        words, names = set(), set()
        if attributes and tag not in VOID:
            for name, value in NAMING.findall(attributes):
                names.update(value.strip("\"'").lower().split())
                words.update(re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", value).lower()))
        if tag in VOID or tag in ("html", "body") or tag not in BLOCKS and tag not in DROPPED and not words & (MARKS | COMMENTS):
            self.node.tags += 1
            if tag == "body":
                self._close({"head"})
            return
        if tag in BLOCKS:
            self._close({"p"}, SCOPES)
            self._close({"head"})
            if tag in CLOSES:
                self._close(CLOSES[tag], SCOPES)
        self.node.parts.append(node := Node(tag, words, names, self.node))
        self.node = node
        self.open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag == "a":
            self.link = False
        if tag in SPACED:
            self.node.parts.append((" ", self.link))
        if tag in BLOCKS or tag in DROPPED or self.node.tag == tag:
            self._close({tag})

    def _text(self, text: str) -> None:
        if text:
            self.node.parts.append((unescape(text) if "&" in text else text, self.link))


def _nodes(parts: list) -> list[Node]:
    return [part for part in parts if isinstance(part, Node) and not part.dropped]


def _walk(root: Node) -> list[Node]:
    """The nodes not dropped, parents first; no recursion, as pages may nest without end."""
    found = [root]
    for each in found:
        found.extend(_nodes(each.parts))
    return found


def _count_prose(nodes: list[Node]) -> None:
    """Set each node's ``prose`` and ``anchored``: its characters outside and inside of links, without what is dropped."""
    for node in reversed(nodes):
        node.prose = node.anchored = 0
        if node.tag not in TEXTLESS:
            for part in node.parts:
                if isinstance(part, Node):
                    node.prose += 0 if part.dropped else part.prose
                    node.anchored += 0 if part.dropped else part.anchored
                elif part[1]:
                    node.anchored += len("".join(part[0].split()))
                else:
                    node.prose += len("".join(part[0].split()))


def _count_fields(nodes: list[Node]) -> None:
    for node in reversed(nodes[1:]):
        node.parent.fields += node.fields


def _used(node: Node) -> bool:
    """Whether an element is there to be clicked or filled in rather than read."""
    return node.fields > 0 or node.anchored >= node.prose


def _named_aside(node: Node) -> bool:
    if node.tag in DROPPED:
        return True
    if node.tag in PROSE or node.tag in ("article", "main") or not node.words & MARKS:
        return False
    return not node.inside or bool(node.names & ADVERTS) or _used(node)


def _named_comments(node: Node) -> bool:
    if node.tag in PROSE and node.inside or node.tag == "main" or not node.words & COMMENTS:
        return False
    return not node.inside or bool(node.words & (COMMENTS - SECTIONS)) or _used(node)


def _prune(nodes: list[Node]) -> None:
    """Mark what is no part of the article, but not a wrapper around the article itself.

    An element that holds most of the page's text outside of links is such a
    wrapper, whatever its name, unless the page names a real article elsewhere.
    """
    _count_fields(nodes)
    _count_prose(nodes)
    nodes[0].before = 0
    for node in nodes:  # parents first
        before = node.before
        for part in node.parts:
            if isinstance(part, Node):
                part.before = before
                before += 0 if _named_aside(part) and 2 * part.prose <= nodes[0].prose else part.prose
            elif not part[1]:
                before += len("".join(part[0].split()))
    for node in nodes[1:]:
        if _named_comments(node):
            wraps = 2 * node.prose > nodes[0].prose and (node.tag == "article" or node.before < COMMENTED)
            node.dropped = not wraps
    nodes = _walk(nodes[0])
    _count_prose(nodes)
    named = max((n.prose for n in nodes if n.tag in ("article", "main")), default=0)
    for node in reversed(nodes):
        node.holds_article = any(x.holds_article for x in _nodes(node.parts)) or node.tag in ("article", "main")
        wraps = node.holds_article or node.tag == "header" and node.inside
        wraps = wraps or 2 * node.prose > nodes[0].prose and 10 * named < node.prose
        node.dropped = node.parent is not None and _named_aside(node) and not wraps


def _composite(chars: float, linked: float, tags: float, link_tags: float, link_share: float) -> float:
    """Characters per tag, times a logarithm that falls as links take a larger share."""
    if not chars:
        return 0.0
    base = math.log(chars / max(chars - linked, 1) * max(linked, 1) + link_share * chars + math.e)
    return chars / tags * max(0.0, math.log(chars / max(linked, 1) * tags / max(link_tags, 1))) / math.log(base)


def _measure(nodes: list[Node]) -> None:
    for node in reversed(nodes):
        node.chars = node.linked = 0
        for part in node.parts:
            if isinstance(part, Node):
                if not part.dropped:
                    node.chars += part.chars
                    node.linked += part.linked
                    node.tags += part.tags
                    node.link_tags += part.link_tags
            else:
                size = len(part[0]) - part[0].count(" ") if not part[0].isspace() else 0
                node.chars += size
                node.linked += size * part[1]
    share = nodes[0].linked / max(nodes[0].chars, 1)
    for node in reversed(nodes):
        node.density = _composite(node.chars, node.linked, node.tags, node.link_tags, share)
        below = _nodes(node.parts)
        own, own_linked = node.chars - sum(x.chars for x in below), node.linked - sum(x.linked for x in below)
        node.total = sum(x.density for x in below) + _composite(own, own_linked, 1, 0, share) if below else node.density


def _blocks(kept: list[Node | tuple]) -> list[str]:
    """The text of each block in page order, white space made single."""
    blocks, words = [], []

    def end() -> None:
        if text := " ".join("".join(words).split()):
            blocks.append(text)
        words.clear()

    stack: list = [(iter(kept), True)]
    while stack:
        parts, is_block = stack[-1]
        part = next(parts, None)
        if part is None:
            stack.pop()
        elif not isinstance(part, Node):
            words.append(part[0])
            continue
        elif part.dropped:
            continue
        else:
            is_block = part.tag in BLOCKS or part.tag in DROPPED
            stack.append((iter(part.parts), is_block))
        if is_block:
            end()
    return blocks


def main_text(html: str | None) -> str:
    """The article's text, one line per block; empty if there is none."""
    tree = _Tree(html or "")
    _prune(_walk(tree.root))
    nodes = _walk(tree.root)
    _measure(nodes)
    best = max(nodes, key=lambda n: n.total)  # the first, outermost one of equals
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(n.density for n in path)

    def dense(part: Node | tuple) -> bool:
        return not isinstance(part, Node) or not part.dropped and (part.density >= threshold or part.tag in ("h1", "h2") or article(part))

    def article(part: Node) -> bool:  # short, but one of several in the page's main part
        return in_main and part.tag == "article" and 2 * part.linked < part.chars

    articles = [n for n in path if n.tag == "article"]
    inner = articles[-1] if articles else best  # markup that names the article's extent
    kept, start = [inner], path.index(inner) + 1
    last_main = max((i for i, n in enumerate(path) if n.tag == "main"), default=-1)
    for place, node in enumerate(path[start:], start):
        at, in_main = node.parts.index(inner), place <= last_main
        before, after = [x for x in node.parts[:at] if dense(x)], [x for x in node.parts[at + 1:] if dense(x)]
        kept = before + kept + after
        if node.tag == "main" and (not articles or any(isinstance(x, Node) and x.chars and not x.dropped and (x.density >= threshold or article(x)) for x in before + after)):
            kept = [node]
        inner = node
    return "\n".join(_blocks(kept))


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` (the main text of the whole ``html``, empty for null) and ``n_chars`` (its code points)."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return pages.withColumn("text", extract("html")).withColumn("n_chars", F.char_length("text").cast("long"))
