"""Reading web pages into containers and blocks of text, tolerant of broken markup."""

from __future__ import annotations

import html
import re

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|iframe|svg|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][\w:-]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^<>\"'])*)>"
    r"|<[!?/][^>]*>", re.S | re.I)
CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements that hold others and can be the main container.
CONTAINERS = frozenset("html body main article section div table tbody tr td ul ol dl blockquote figure "
                       "nav aside header footer form head menu dialog fieldset details".split())
#: Elements that start a new block of text but aren't looked at as containers.
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre hr th caption figcaption address summary option".split())
#: Elements and words in class names that mark what isn't the main text.
ASIDE_TAGS = frozenset("head nav aside header footer form menu dialog button select textarea".split())
ASIDE_CLASSES = frozenset("ad ads advert adverts advertisement banner sponsored promo sidebar menu nav navbar navigation "
                          "breadcrumb breadcrumbs header footer comment comments reply replies respond notice notices "
                          "cookie cookies consent popup modal newsletter subscribe share social related login".split())
#: Words that may stand beside these in a class name. Others, as in has-sidebar or comments-open, describe what is around.
ASIDE_PARTS = frozenset("area bar block bottom box button buttons column container entry form global icons inner item items left "
                        "links list main page post posts primary right secondary section site slot text title top unit widget "
                        "widgets wrap wrapper".split())
#: Elements whose class names describe the whole page or its main text.
MAIN_TAGS = frozenset("html body main article".split())


def names_aside(name: str) -> bool:
    """Whether a class name says that its element isn't part of the main text."""
    words = {word for word in re.split(r"[^a-z]+", name) if word}
    return not words.isdisjoint(ASIDE_CLASSES) and words <= ASIDE_CLASSES | ASIDE_PARTS


class Page:
    """The containers of a page and its blocks of text, in page order."""

    def __init__(self, source: str):
        self.paths, self.parents, self.aside = [""], [0], [False]
        self.blocks: list[tuple[int, str, int]] = []  # container, text, characters inside links
        stack, pieces = [("", 0)], []
        link, linked, at = False, 0, 0

        def flush() -> None:
            nonlocal linked
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                self.blocks.append((stack[-1][1], text, linked))
            pieces.clear()
            linked = 0

        for token in TOKEN.finditer(source):
            if token.start() > at:
                pieces.append(source[at:token.start()])
                linked += link * (token.start() - at)
            at = token.end()
            tag = (token["tag"] or "").lower()
            if tag == "a":
                link = not token["close"]
            elif tag == "br":
                pieces.append(" ")
            elif tag in BLOCKS:
                flush()
            elif tag in CONTAINERS or tag in ASIDE_TAGS:
                flush()
                if token["close"]:
                    depth = next((i for i in reversed(range(len(stack))) if stack[i][0] == tag), 0)
                    if depth:
                        del stack[depth:]
                else:
                    if tag == "body":
                        del stack[next((i for i, x in enumerate(stack) if x[0] == "head"), len(stack)):]
                    stack.append((tag, self._add(tag, token["attributes"], stack[-1][1])))
        pieces.append(source[at:])
        flush()

    def _add(self, tag: str, attributes: str, parent: int) -> int:
        found = CLASS.search(attributes)
        names = sorted({re.sub(r"\d+", "#", x.lower()) for x in (found[1] or found[2] or found[3] or "").split()} if found else ())
        self.paths.append("/".join([self.paths[parent], ".".join([tag, *names])]))
        self.parents.append(parent)
        self.aside.append(self.aside[parent] or tag in ASIDE_TAGS or tag not in MAIN_TAGS and any(map(names_aside, names)))
        return len(self.paths) - 1

    def _upwards(self, container: int) -> list[int]:
        """A container and all that it stands in."""
        found = [container]
        while found[-1]:
            found.append(self.parents[found[-1]])
        return found

    def scores(self, fade: float = 0.9) -> dict[str, float]:
        """How much running text each path's containers hold; text further down counts less."""
        found = [0.0] * len(self.paths)
        for container, text, linked in self.blocks:
            weight = 0.0 if self.aside[container] else float(max(0, len(text) - 2 * linked))
            while weight and container:
                found[container] += weight
                container, weight = self.parents[container], weight * fade
        best: dict[str, float] = {}
        for path, score in zip(self.paths, found):
            if score:
                best[path] = best.get(path, 0.0) + score
        return best

    def text(self, path: str) -> str | None:
        """The blocks in and around containers of a path, without asides; None if the page has no such container.

        Each container is widened to its outermost ancestor that adds text other than links.
        """
        inside = [False] * len(self.paths)
        for i in range(1, len(self.paths)):
            inside[i] = inside[self.parents[i]] or self.paths[i] == path
        if not any(inside):
            return None
        further = [0] * len(self.paths)  # text around the containers, less what links take away
        for container, text, linked in self.blocks:
            if not inside[container] and not self.aside[container]:
                for at in self._upwards(container):
                    further[at] += len(text) - 2 * linked
        for i in [i for i in range(1, len(self.paths)) if self.paths[i] == path]:
            widest, below = i, 0
            for at in self._upwards(self.parents[i]):
                if further[at] > below:
                    widest = at
                below = further[at]
            inside[widest] = True
        for i in range(1, len(self.paths)):
            inside[i] = inside[i] or inside[self.parents[i]]
        return "\n".join(text for container, text, _ in self.blocks if inside[container] and not self.aside[container])
