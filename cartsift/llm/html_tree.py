"""Block elements of a web page with their text and what the surroundings of each look like."""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form frameset "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose text is never shown as part of a page's text.
UNSEEN = frozenset("script style template noscript head title svg math iframe object canvas audio video select datalist textarea button".split())
#: Elements that can stand in a page's head; anything else ends the head, as its end tag may be left out.
_IN_HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
#: An element that opens ends an open one of these, if no element of the second set lies between.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
#: Words in names of elements, by the role they suggest.
ROLES = {
    "menu": "nav navigation navbar menu menubar breadcrumb breadcrumbs pagination pager tabs toc skip",
    "header": "header masthead banner topbar logo branding",
    "footer": "footer copyright colophon legal bottom contentinfo",
    "sidebar": "aside sidebar rail widget widgets complementary secondary related recommended trending popular more",
    "advert": "ad ads advert advertisement advertising adsense sponsor sponsored promo promotion promoted commercial outbrain taboola",
    "notice": "notice cookie cookies consent gdpr alert popup modal overlay toast message disclaimer paywall hidden",
    "form": "form search newsletter subscribe subscription signup login register input",
    "comments": "comment comments reply replies respond discussion disqus feedback reviews",
    "share": "share sharing social follow like tweet facebook twitter buttons toolbar tags meta",
    "main": "main article content post story entry body text prose hentry",
}
_ROLE = {word: i for i, words in enumerate(ROLES.values()) for word in words.split()}
_TAG_ROLE = {"nav": 0, "menu": 0, "header": 1, "footer": 2, "aside": 3, "form": 6, "fieldset": 6, "dialog": 5, "main": 9, "article": 9}
_WORD = re.compile(r"[A-Z]?[a-z]+")
_KINDS = {t: i for i, ts in enumerate(("p", "h1 h2 h3 h4 h5 h6", "li dt dd", "ul ol dl menu", "div section", "table tbody thead tfoot tr td th caption", "pre blockquote figure figcaption", "body html")) for t in ts.split()}


class Page(HTMLParser):
    """Nodes in page order, the parent before its children: ``parent``, ``tags``, ``roles`` (bits), and ``pieces`` of text,
    each with its node; a new ``block`` of text begins wherever a block element opens or ends."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tags, self.roles, self.links, self.text_sizes = [-1], ["html"], [0], [0], [0]
        self.pieces: list[tuple[int, int, str]] = []
        self._open: list[tuple[str, int]] = []
        self._held: Counter[str] = Counter()
        self._node, self._block, self._unseen, self._linked = 0, 0, 0, 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD:
            self._end_head(whole=tag == "body")
        if tag == "br" or tag in VOID and tag != "hr":
            self.handle_data(" ")
            return
        if tag in BLOCK:
            self._block += 1
            if tag == "hr":
                return
            if self._held["p"] and tag not in ("td", "th", "tr", "tbody"):
                self._end_within({"p"}, {"table", "td"})
            if tag in _ENDS:
                self._end_within(*_ENDS[tag])
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "aria-label"))
            roles = 1 << _TAG_ROLE[tag] if tag in _TAG_ROLE else 0
            for word in _WORD.findall(names):
                role = _ROLE.get(word.lower())
                roles |= 0 if role is None else 1 << role
            if any(k == "hidden" for k, _ in attrs):
                roles |= 1 << 5
            self.parent.append(self._node)
            self.tags.append(tag)
            self.roles.append(roles)
            self.links.append(0)
            self.text_sizes.append(0)
            self._open.append((tag, self._node))
            self._node = len(self.parent) - 1
        else:
            self._open.append((tag, self._node))
            self._unseen += tag in UNSEEN
            self._linked += tag == "a"
        self._held[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math"):  # a slash has no meaning in other elements of HTML
            self.handle_endtag(tag)

    def _end_head(self, whole: bool = False) -> None:
        """End an open head that nothing else is open in; if ``whole``, with all that is."""
        while self._held["head"] and (whole or self._open[-1][0] == "head"):
            self.handle_endtag("head")

    def _end_within(self, tags: set[str], barriers: set[str]) -> None:
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] in barriers:
                return
            if self._open[i][0] in tags:
                self._end_from(i)
                return

    def _end_from(self, i: int) -> None:
        self._node = self._open[i][1]
        for tag, _ in self._open[i:]:
            self._held[tag] -= 1
            self._unseen -= tag in UNSEEN
            self._linked -= tag == "a"
        del self._open[i:]

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK:
            self._block += 1
        if self._held[tag]:
            self._end_from(next(i for i in range(len(self._open) - 1, -1, -1) if self._open[i][0] == tag))

    def handle_data(self, data: str) -> None:
        if self._held["head"] and data.strip():
            self._end_head()
        if self._unseen:
            return
        self.pieces.append((self._node, self._block, data))
        size = len(data) - data.count(" ")
        self.text_sizes[self._node] += size
        if self._linked:
            self.links[self._node] += size

    def features(self) -> np.ndarray:
        """One row for each node: its kind and roles, those of its ancestors, its place, and sums over its subtree."""
        n, parent = len(self.parent), self.parent
        size, links, nodes, paragraphs = self.text_sizes[:], self.links[:], [1] * n, [int(t == "p") for t in self.tags]
        children, depth, above, number = [0] * n, [0] * n, [0] * n, [0] * n
        for i in range(n - 1, 0, -1):
            p = parent[i]
            size[p] += size[i]
            links[p] += links[i]
            nodes[p] += nodes[i]
            paragraphs[p] += paragraphs[i]
        whole, before, rows = max(1, size[0]), 0, []
        inner = [0] * n
        for i in range(n - 1, 0, -1):
            inner[parent[i]] |= inner[i] | self.roles[i]
        for i in range(n):
            p = max(0, parent[i])
            if i:
                depth[i], above[i] = depth[p] + 1, above[p] | self.roles[p]
                number[i] = children[p]
                children[p] += 1
            rows.append((
                _KINDS.get(self.tags[i], 8), self.roles[i], above[i], inner[i], depth[i], number[i], math.log1p(size[i]), size[i] / whole, links[i] / max(1, size[i]),
                size[i] / nodes[i], math.log1p(paragraphs[i]), math.log1p(nodes[i]), before / whole, size[i] / max(1, size[p]), links[p] / max(1, size[p]), math.log1p(paragraphs[p]),
            ))
            before += self.text_sizes[i]
        table = np.array(rows, float)
        bits = [(table[:, k].astype(np.int64)[:, None] >> np.arange(len(ROLES)) & 1).astype(float) for k in (1, 2, 3)]
        return np.concatenate([table[:, :1], table[:, 4:], *bits], axis=1)
