"""Cut web pages into their blocks of text, each with what surrounds it."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass
from html import unescape

# Elements that begin and end a block of text; all others run on within one.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup html ins label legend li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul".split())
# Elements whose contents are no text of the page.
SILENT = frozenset("script style noscript template title textarea select svg math iframe object canvas audio video".split())
# An element of these closes an open one of its group just above it, whose end tag is often left out.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}
# Elements that say what a part of a page is for.
REGIONS = frozenset("article aside dialog footer form header main nav section".split())
OPENING = re.compile(r"</?[a-zA-Z]|<[!?/]")
# A tag, or a declaration without a name; what is in quotes after an equals sign may hold ">".
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+|)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
ATTRIBUTE = re.compile(r"""([^\s"'=/]++)\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s]*+)""")
LONG_NUMBER = re.compile(r"&#[0-9]{9,};?")
#: Marks elements of labelled pages as part of the main text ("yes") or not ("no").
LABEL = "data-main"


@dataclass
class Block:
    """A text without blocks inside, what a classifier sees of it, and its label in a labelled page."""

    text: str
    features: frozenset[str]
    main: bool


class Page:
    """The blocks of one page, collected tag by tag; ``known`` limits features, so that deep nesting stays cheap."""

    def __init__(self, known: Container[str] | None):
        self.known, self.blocks, self.pieces = known, [], []
        self.open = [("", "page", frozenset(), False)]  # tag, region, features and label of open elements
        self.tags, self.link, self.linked = Counter(), False, 0

    def text(self, data: str) -> None:
        if "&" in data:
            data = unescape(LONG_NUMBER.sub("\ufffd", data))
        self.pieces.append(data)
        self.linked += len(data) if self.link else 0

    def flush(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            tag, region, around, main = self.open[-1]
            self.blocks.append(Block(text, around | looks(text, self.linked) | {"in " + tag, f"{tag} in {region}"}, main))
        self.pieces, self.linked = [], 0

    def leave(self) -> None:
        self.tags[self.open.pop()[0]] -= 1

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.text(" ")
        elif tag == "hr":
            self.flush()
        elif tag == "a":
            self.link = True
        elif tag in BLOCKS:
            self.flush()
            if self.open[-1][0] == "p":
                self.leave()
            while self.open[-1][0] in CLOSES.get(tag, ()):
                self.leave()
            _, region, around, main = self.open[-1]
            found = {n.lower(): unescape(v.strip("\"'")) for n, v in ATTRIBUTE.findall(attributes)}
            own = surroundings(tag, found)
            if tag in REGIONS:
                region = f"{tag} of {region.split()[0]}"
                own.add(region)
            new = {f for f in own if f not in around and (self.known is None or f in self.known)}
            main = {"yes": True, "no": False}.get(found.get(LABEL), main)
            self.open.append((tag, region, around | new if new else around, main))
            self.tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "a":
            self.link = False
        elif tag in BLOCKS:
            self.flush()
            self.link = False
            while self.tags[tag] > 0:
                last = self.open[-1][0]
                self.leave()
                if last == tag:
                    break


def surroundings(tag: str, attrs: dict[str, str]) -> set[str]:
    """The features that an element gives to all blocks inside: its tag, and the words of its names."""
    names = " ".join(attrs.get(a, "") for a in ("class", "id", "role", "itemprop"))
    words = re.findall(r"[a-z]+", re.sub(r"([a-z])(?=[A-Z])", r"\1 ", names).lower())
    unseen = attrs.get("aria-hidden") == "true" or "display:none" in attrs.get("style", "").replace(" ", "")
    return {"under " + tag, *("named " + w for w in words), *(["hidden"] if unseen else [])}


def looks(text: str, linked: int) -> set[str]:
    """The features of a block's own text: length, links, and how it ends."""
    words = text.count(" ") + 1
    return {
        f"length {min(words.bit_length(), 7)}", f"links {min(3, 4 * linked // len(text))}",
        "sentence" if text[-1] in ".!?…。\"”»" else "no sentence", *(["rights"] if "©" in text or "®" in text else []),
    }


def blocks_of(html: str, known: Container[str] | None = None) -> list[Block]:
    """The blocks of text of a page, in order, with character references decoded and white space evened out.

    Broken markup is read as browsers do: a comment, script or tag that never ends takes the rest of
    the page.  The time grows with the length of the page, whatever is in it.
    """
    page, at = Page(known), 0
    while at < len(html):
        tag = html.find("<", at)
        page.text(html[at:tag if tag >= 0 else len(html)])
        if tag < 0:
            break
        if html.startswith("<!--", tag):
            at = html.find("-->", tag + 2) + 3
            if at < 3:
                break
        elif not OPENING.match(html, tag):
            page.text("<")
            at = tag + 1
        elif (found := TAG.match(html, tag)) is None:
            break
        else:
            at, name = found.end(), found[2].lower()
            if found[1]:
                page.end(name)
            elif name in SILENT:
                closed = re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE).search(html, at)
                if closed is None:
                    break
                at = closed.start()
            elif name:
                page.start(name, found[3])
    page.flush()
    return page.blocks
