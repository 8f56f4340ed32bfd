"""Web pages as trees of block elements and texts, and what is measured of each node."""

from __future__ import annotations

import re
from html import unescape

import numpy as np

#: Elements that stand within a line of text and so don't begin a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time track tt u var wbr".split()
)
#: Elements without content, and those whose content isn't text of the page.
VOID = frozenset("area base col embed frame hr input keygen link meta param".split())
HIDDEN = frozenset("iframe noembed noframes noscript script style svg template textarea title xmp".split())
#: Elements that end an open one of the same group, unless one of the elements after it is nearer.
SIBLINGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table", "tr")),
    "th": (("td", "th"), ("table", "tr")),
    "option": (("option",), ("select",)),
}
#: Names of elements, classes, ids and roles that tell what a part of a page is for.
PURPOSES = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager tabs toc toolbar skip",
    "edge": "header footer masthead topbar bottom copyright colophon legal contentinfo",
    "side": "aside sidebar side widget rail related recommended trending popular tags complementary",
    "advert": "ad ads adsense advert advertisement adverts banner promo promotion sponsor sponsored",
    "notice": "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal notice notification overlay popup warning",
    "form": "form login newsletter poll search share signin signup social subscribe subscription button select fieldset",
    "comment": "comment comments commentlist discussion disqus replies reply respond responses",
    "main": "article main content post entry story body text articlebody page",
}
_PURPOSE = {word: k for k, words in enumerate(PURPOSES.values()) for word in words.split()}
KINDS = (("h1", "h2", "h3", "h4", "h5", "h6"), ("p", "blockquote", "pre"), ("li", "ul", "ol"), ("td", "th", "tr", "table"), ("",))

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+>|[^>]*>)""", re.DOTALL)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+")
_STOPS = re.compile(r"[.,;:!?](?=\s|$)")


class Page:
    """The nodes of a page in document order, each element before what it holds.

    ``texts`` has the text of text nodes and None for elements; ``ends`` the index after a
    node's last descendant; ``purposes`` a bit for each purpose named by the node or above it.
    """

    def __init__(self, html: str):
        self.texts: list[str | None] = [None]
        self.tags, self.parents, self.purposes, self.own = ["html"], [-1], [0], [0]
        self.linked, self.ends = [0], [0]
        self._parse(html)

    def _add(self, tag: str, parent: int, own: int, text: str | None = None, linked: int = 0) -> None:
        self.texts.append(text)
        self.tags.append(tag)
        self.parents.append(parent)
        self.own.append(own)
        self.purposes.append(own | self.purposes[parent])
        self.linked.append(linked)
        self.ends.append(len(self.texts))

    def _parse(self, html: str) -> None:
        stack, pieces, linked, in_link, at = [0], [], 0, False, 0

        def flush() -> None:
            nonlocal linked
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                self._add("", stack[-1], 0, text, min(linked, len(text)))
            pieces.clear()
            linked = 0

        def close(depth: int) -> None:
            for node in stack[depth:]:
                self.ends[node] = len(self.texts)
            del stack[depth:]

        while match := _TAG.search(html, at):
            piece = html[at : match.start()]
            pieces.append(piece)
            linked += len(piece) if in_link else 0
            at = match.end()
            closing, name, rest = match.groups()
            if not name:
                continue
            name = name.lower()
            if name in HIDDEN:
                if not closing and not rest.endswith("/>"):
                    end = re.compile(rf"</{re.escape(name)}(?![a-z0-9])[^>]*>", re.IGNORECASE).search(html, at)
                    at = end.end() if end else len(html)
                continue
            if name in INLINE:
                in_link = not closing if name == "a" else in_link
                if name == "br":
                    pieces.append(" ")
                continue
            flush()
            if closing:
                depth = next((k for k in range(len(stack) - 1, 0, -1) if self.tags[stack[k]] == name), 0)
                if depth:
                    close(depth)
                continue
            if name in VOID or name in ("html", "body", "head"):
                continue
            if self.tags[stack[-1]] == "p":
                close(len(stack) - 1)
            alike, bounds = SIBLINGS.get(name, ((), ()))
            for k in range(len(stack) - 1, 0, -1) if alike else ():
                if self.tags[stack[k]] in alike:
                    close(k)
                    break
                if self.tags[stack[k]] in bounds:
                    break
            words = [name, *(word.lower() for names in _NAMES.findall(rest) for word in _WORD.findall("".join(names)))]
            own = 0
            for word in words:
                if word in _PURPOSE:
                    own |= 1 << _PURPOSE[word]
            self._add(name, stack[-1], own)
            stack.append(len(self.texts) - 1)
        pieces.append(html[at:])
        flush()
        close(0)

    def features(self) -> np.ndarray:
        """One row of numbers for each node."""
        n = len(self.texts)
        starts, ends, parents = np.arange(n), np.array(self.ends), np.maximum(self.parents, 0)
        chars, words, stops = (np.zeros(n) for _ in range(3))
        for k, text in enumerate(self.texts):
            if text:
                chars[k], words[k], stops[k] = len(text), text.count(" ") + 1, len(_STOPS.findall(text))
        sums = np.concatenate((np.zeros((1, 5)), np.cumsum(np.stack((chars, words, stops, self.linked, chars == 0), axis=1), axis=0)))
        below = sums[ends] - sums[starts]
        size = below[:, 0]
        # Siblings: nodes sorted by parent stay in document order.
        order = np.argsort(parents[1:], kind="stable") + 1
        first = np.flatnonzero(np.diff(parents[order], prepend=-1))
        count = np.diff(np.append(first, len(order)))
        index, siblings, before, after = (np.zeros(n) for _ in range(4))
        siblings[order] = np.repeat(count, count)
        index[order] = np.arange(len(order)) - np.repeat(first, count)
        same = parents[order[1:]] == parents[order[:-1]]
        before[order[1:]] = size[order[:-1]] * same
        after[order[:-1]] = size[order[1:]] * same
        depth = np.zeros(n)
        for k in range(1, n):
            depth[k] = depth[self.parents[k]] + 1
        own, above = np.array(self.own), np.array(self.purposes)
        columns = [
            depth, np.log1p(size), np.log1p(size / (below[:, 4] + 1)), below[:, 3] / np.maximum(size, 1), below[:, 2] / np.maximum(below[:, 1], 1),
            np.log1p(below[:, 1]), sums[starts, 0] / max(size[0], 1), size / max(size[0], 1), size / np.maximum(size[parents], 1),
            np.log1p(siblings), index / np.maximum(siblings, 1), np.log1p(before), np.log1p(after), np.log1p(size[parents] / np.maximum(siblings, 1)),
            *((own | own[parents]) >> k & 1 for k in range(len(PURPOSES))), *(above >> k & 1 for k in range(len(PURPOSES))),
            *(np.array([tag in kind for tag in self.tags]) for kind in KINDS),
        ]
        return np.stack(columns, axis=1).astype(np.float32)
