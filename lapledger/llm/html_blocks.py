"""Parse an HTML page into text blocks, each paired with its preceding markup."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# Void elements (no end tag), inline elements, and elements whose content is treated as hidden.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s
    samp small span strike strong sub sup time tt u var wbr""".split()
)
_UNSEEN = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)

# Maps a start tag to the elements it implicitly closes, as their end tags are optional.
_ENDED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and attribute keywords that mark an element as boilerplate.
_FURNITURE_TAGS = frozenset("aside dialog footer form menu nav".split())
_FURNITURE_ROLES = frozenset("alertdialog dialog search".split())
_FURNITURE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment commentlist
    comments complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar social
    sponsor sponsored subscribe widget""".split()
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Classes such as "tag-cookies" describe an element's topic or layout rather than its purpose.
_INCIDENTAL_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*")

_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Fast-path patterns for plain tags: lowercase, with quoted attribute values that need no decoding.
# Raw text elements skip the fast path because the parser must switch modes after their start tag.
_PLAIN_START = re.compile('<([a-z][a-z0-9]*)((?: [a-z][a-z-]*="[^"&<>]*")*)>')
_PLAIN_ATTRIBUTE = re.compile(' ([^=]+)="([^"]*)"')
_PLAIN_END = re.compile("</([a-z][a-z0-9]*)>")
_RAW_TEXT = frozenset(
    "iframe noembed noframes noscript plaintext script style textarea title xmp".split()
)

# Overlong numeric character references are truncated because Python rejects integer strings with
# thousands of digits. Eight significant digits are already outside the Unicode range.
_LONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element(NamedTuple):
    """A block-level element. Elements are indexed in document order, with the root at index 0.

    `slot` is a hash of the tag and class path from the root, so elements in the same template
    position share a slot. `furniture` is the index of the nearest ancestor, or the element itself,
    that is marked as boilerplate (such as a menu or advert), or 0 if there is none.
    """

    tag: str
    parent: int
    slot: int
    styled: bool
    furniture: int


class Block(NamedTuple):
    """A run of `text` in one `element`, its preceding `markup`, and whether it is mostly link text."""

    markup: str
    text: str
    element: int
    linked: bool


class Page(NamedTuple):
    """A parsed page: its elements, text blocks and the trailing markup after the last block."""

    elements: list[Element]
    blocks: list[Block]
    ending: str


def parse_page(html: str) -> Page:
    """Parse `html` into visible text blocks, decoding character references and collapsing whitespace.

    Malformed markup is tolerated: unmatched end tags are ignored, and unclosed elements end with
    their parent. As in a browser, an unterminated tag or comment hides the rest of the page.
    """
    parser = _PageParser()
    # Browsers treat a marked section as a comment, but some versions of HTMLParser reject it.
    parser.feed(_LONG_REFERENCE.sub(r"&#\1", html.replace("<![", "<! [")))
    # Flush the remaining text. Calling close() would retry parsing at each "<" of an unterminated tail.
    parser.feed("\n")
    parser.end_block()
    return Page(parser.elements, parser.blocks, " ".join(parser.markup))


@dataclass(slots=True)
class _OpenTag:
    """An open tag on the parser stack and the state that applies to its text."""

    tag: str
    element: int
    unseen: bool
    in_link: bool


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("", 0, 0, False, 0)]
        self.blocks: list[Block] = []
        self.markup: list[str] = []
        self._stack = [_OpenTag("", 0, False, False)]
        self._open_tags: defaultdict[str, int] = defaultdict(int)
        self._pieces: list[str] = []
        self._link_chars = 0

    def updatepos(self, i: int, j: int) -> int:
        """Advance without tracking line numbers, which are unused here."""
        return j

    def parse_starttag(self, i: int) -> int:
        """Parse a plain start tag with a regex fast path, falling back to the base parser."""
        if not (match := _PLAIN_START.match(self.rawdata, i)) or match[1] in _RAW_TEXT:
            return super().parse_starttag(i)
        self.handle_starttag(
            match[1], _PLAIN_ATTRIBUTE.findall(match[2]) if match[2] else []
        )
        return match.end()

    def parse_endtag(self, i: int) -> int:
        """Parse a plain end tag with a regex fast path, falling back to the base parser."""
        if self.cdata_elem or not (match := _PLAIN_END.match(self.rawdata, i)):
            return super().parse_endtag(i)
        self.handle_endtag(match[1])
        return match.end()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID:
            if tag not in _INLINE:
                self.handle_data(" ")
            return
        attributes = dict(attrs)
        get_attr = attributes.get
        token, is_boilerplate = _classify_tag(
            tag,
            get_attr("class"),
            get_attr("id"),
            get_attr("role"),
            get_attr("itemprop"),
        )
        is_hidden = "hidden" in attributes or bool(
            (style := get_attr("style")) and _HIDING_STYLE.search(style)
        )
        if tag in _INLINE or tag in _UNSEEN:
            # Inside <pre>, a class like "comment" is syntax highlighting rather than boilerplate.
            is_hidden |= tag in _UNSEEN or is_boilerplate and not self._open_tags["pre"]
            element_index = self._stack[-1].element
        else:
            self.end_block()
            self.handle_endtag("p")
            while (
                current_tag := self.elements[self._stack[-1].element].tag
            ) in _ENDED_BY.get(tag, ()):
                self.handle_endtag(current_tag)
            element_index = self._add_element(
                tag, token, is_boilerplate, "class" in attributes or "id" in attributes
            )
        parent = self._stack[-1]
        self._stack.append(
            _OpenTag(
                tag,
                element_index,
                parent.unseen or is_hidden,
                parent.in_link or tag == "a",
            )
        )
        self._open_tags[tag] += 1
        self.markup.append(token)

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            if self._stack[-1].element != self._stack[-2].element:
                self.end_block()
                self.markup.append("</>")
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._pieces.append(data)
            if self._stack[-1].in_link:
                self._link_chars += len(data.strip())

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            is_mostly_links = 2 * self._link_chars > len(text)
            self.blocks.append(
                Block(
                    " ".join(self.markup),
                    text,
                    self._stack[-1].element,
                    is_mostly_links,
                )
            )
            self.markup = []
        self._pieces, self._link_chars = [], 0

    def _add_element(
        self, tag: str, token: str, is_boilerplate: bool, is_styled: bool
    ) -> int:
        index = len(self.elements)
        parent_index = self._stack[-1].element
        # A <header> inside <article> or <main> holds the headline. Any other is site boilerplate.
        is_boilerplate |= tag == "header" and not (
            self._open_tags["article"] or self._open_tags["main"]
        )
        slot = zlib.crc32(token.encode(), self.elements[parent_index].slot)
        boilerplate_index = (
            index if is_boilerplate else self.elements[parent_index].furniture
        )
        self.elements.append(
            Element(tag, parent_index, slot, is_styled, boilerplate_index)
        )
        return index


@lru_cache(maxsize=4096)
def _classify_tag(
    tag: str,
    classes: str | None,
    name: str | None,
    role: str | None,
    itemprop: str | None,
) -> tuple[str, bool]:
    """Return a start tag's token, with normalised classes, and whether the tag marks boilerplate."""
    classes = _INCIDENTAL_CLASS.sub("", classes or "")
    token = f"<{'.'.join([tag, *_NAME_WORD.findall(classes)])}>"
    # A heading's id is usually an anchor slug generated from its text, such as "related-work".
    if tag in _HEADINGS and name not in _FURNITURE_WORDS:
        name = None
    words = _NAME_WORD.findall(" ".join(filter(None, [classes, name, role, itemprop])))
    matches_keyword = not _FURNITURE_WORDS.isdisjoint(map(str.lower, words))
    matches_tag_or_role = tag in _FURNITURE_TAGS or role in _FURNITURE_ROLES
    return token, matches_tag_or_role or matches_keyword and tag not in (
        "html",
        "body",
        "main",
    )
