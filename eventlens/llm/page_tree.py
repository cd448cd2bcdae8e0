"""Parses a web page into its block elements and describes each by numbers."""

from __future__ import annotations

import html
import math
import re

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)([^>"']*+(?:(?:"[^"]*"|'[^']*')[^>"']*+)*+)>|[^<]++|<""", re.S)
ATTRIBUTE = re.compile(r"""(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[a-z]+")

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp "
                   "small span strike strong sub sup time tt u var wbr br img".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SKIPPED = frozenset("script style noscript template svg iframe title select textarea button object".split())
RAW_TEXT = frozenset("script style iframe title textarea".split())
CLOSED_BY_SIBLING = {"li": "li", "dt": "dd dt", "dd": "dd dt", "tr": "tr td th", "td": "td th", "th": "td th"}

TAG_GROUPS = ["p", "div section span", "article main", "nav menu", "header footer aside", "form fieldset", "ul ol dl", "li dt dd",
              "h1 h2 h3 h4 h5 h6", "table tbody tr td th", "blockquote pre figure figcaption"]
MAIN_TOKENS = frozenset("article articlebody body content entry main page post story text".split())
SIDE_TOKENS = frozenset("ad ads advert advertisement alert author banner bar bio breadcrumb breadcrumbs consent cookie cookies "
                        "footer form gdpr header login masthead menu meta modal nav navbar navigation newsletter notice pager "
                        "pagination popup promo promoted recommended related search share sharing sidebar signup social sponsor "
                        "sponsored subscribe tags toolbar topbar widget".split())
REPLY_TOKENS = frozenset("comment comments commentlist discussion disqus replies reply respond responses thread".split())
GROUP_OF = {tag: i for i, group in enumerate(TAG_GROUPS) for tag in group.split()}


class Node:
    """A block element with its own text and totals over its subtree."""

    __slots__ = ("tag", "parent", "depth", "pieces", "chars", "linked", "commas", "blocks", "children", "tokens",
                 "side", "reply", "main", "start", "marked")

    def __init__(self, tag: str, parent: int, depth: int, tokens: frozenset, start: int):
        self.tag, self.parent, self.depth, self.tokens, self.start = tag, parent, depth, tokens, start
        self.pieces: list[tuple[int, str]] = []
        self.chars = self.linked = self.commas = self.children = 0
        self.blocks = 1
        self.side = self.reply = self.main = self.marked = 0


def parse(page: str) -> list[Node]:
    """Block elements in page order, each after its parent; the first is the page itself.

    ``pieces`` holds the runs of text directly inside an element with their place
    among all runs of the page.  A run ends where a block element starts or ends.
    ``<head>`` is no element of its own: what may stand in it is skipped anyway, and
    anything else belongs to the body, also where the tags between them are missing.
    A skipped element that never closes swallows the rest of the page if it holds
    raw text, as in browsers; of others only the tag is ignored.
    """
    nodes = [Node("page", -1, 0, frozenset(), 0)]
    open_: list[int] = [0]
    links = run = at = 0
    last = len(page)
    text: list[str] = []

    def flush() -> None:
        nonlocal run
        if text:
            joined = " ".join("".join(text).split())
            if joined:
                nodes[open_[-1]].pieces.append((run, joined))
                run += 1
            text.clear()

    while at < last:
        token = TOKEN.match(page, at)
        at = token.end()
        tag = token[2]
        if tag is None:
            if token[0][0] != "<" or len(token[0]) == 1:
                piece = html.unescape(token[0]) if "&" in token[0] else token[0]
                text.append(piece)
                if links:
                    nodes[open_[-1]].linked += len(piece)
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                links = 0 if token[1] else 1
            elif tag == "br":
                text.append(" ")
            continue
        flush()
        links = 0
        if token[1]:
            for depth in range(len(open_) - 1, 0, -1):
                if nodes[open_[depth]].tag == tag:
                    del open_[depth:]
                    break
            continue
        if tag in SKIPPED:
            if token[3].endswith("/"):
                continue
            stop = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = stop.end() if stop else last if tag in RAW_TEXT else at
            continue
        if tag in EMPTY or tag == "head":
            continue
        if nodes[open_[-1]].tag == "p":
            open_.pop()
        closing = CLOSED_BY_SIBLING.get(tag, "").split()
        if closing and nodes[open_[-1]].tag in closing:
            open_.pop()
        found = ATTRIBUTE.findall(token[3]) if "=" in token[3] else ()
        tokens = frozenset(WORD.findall(" ".join(a or b or c for _, a, b, c in found).lower()))
        nodes.append(Node(tag, open_[-1], len(open_), tokens, at))
        nodes[-1].marked = "data-main" in token[3]
        open_.append(len(nodes) - 1)
    flush()
    return nodes


def describe(nodes: list[Node], size: int) -> list[list[float]]:
    """The features of each node: subtree density, attribute tokens, depth, siblings and ancestors."""
    for node in reversed(nodes):
        own = sum(len(t) for _, t in node.pieces)
        node.chars += own
        node.commas += sum(t.count(",") + t.count(". ") for _, t in node.pieces)
        if node.parent >= 0:
            up = nodes[node.parent]
            up.chars += node.chars
            up.linked += node.linked
            up.commas += node.commas
            up.blocks += node.blocks
            up.children += 1
    rows = []
    total = nodes[0].chars + 1
    for node in nodes:
        up = nodes[node.parent] if node.parent >= 0 else node
        side, reply, main = (len(node.tokens & s) for s in (SIDE_TOKENS, REPLY_TOKENS, MAIN_TOKENS))
        node.side = up.side + (side > 0) + (node.tag in ("nav", "header", "footer", "aside", "form", "menu"))
        node.reply = up.reply + (reply > 0)
        node.main = up.main + (main > 0 and not side and not reply) + 2 * (node.tag in ("article", "main"))
        own = sum(len(t) for _, t in node.pieces)
        group = GROUP_OF.get(node.tag, -1)
        rows.append([
            math.log1p(node.chars), math.log1p(own), node.chars / total, node.chars / (up.chars + 1),
            node.linked / (node.chars + 1), node.commas / (node.chars / 100 + 1), node.chars / node.blocks,
            node.blocks, node.depth, up.children, up.chars / up.blocks, up.linked / (up.chars + 1), node.start / (size + 1),
            side, reply, main, node.side, node.reply, node.main, group, GROUP_OF.get(up.tag, -1)])
    return rows


def main_text(nodes: list[Node], odds: list[float]) -> str:
    """The text of the best consistent choice of nodes, its runs joined by newlines.

    ``odds`` are log-odds of holding main text.  An element can only be chosen
    together with all its ancestors.  Of all such choices this one has the highest
    total, found from the leaves upwards.  Text outside all elements belongs to the
    page itself, which is chosen if anything in it is or its own odds are good.
    """
    keep, drop = list(odds), [-x for x in odds]
    for i in range(len(nodes) - 1, 0, -1):
        up = nodes[i].parent
        keep[up] += max(keep[i], drop[i])
        drop[up] += drop[i]
    chosen = [True] * len(nodes)
    runs = []
    for i in range(1, len(nodes)):
        chosen[i] = chosen[nodes[i].parent] and keep[i] > drop[i]
        if chosen[i]:
            runs += nodes[i].pieces
    if odds[0] > 0 or any(chosen[1:]):
        runs += nodes[0].pieces
    return "\n".join(t for _, t in sorted(runs))
