"""Single-pass streaming HTML parser that extracts a page's text lines and their enclosing block elements."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Boilerplate hints derived from a block's markup. Headings in a header within the content are still eligible.
FURNITURE, HEADER = "furniture", "header"

# In order: paragraph-like elements, block elements (start a new line), void elements (no end tag), non-text elements.
_PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dt figcaption figure li p pre".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | frozenset(
    """address article aside body br caption center details dialog dir div dl fieldset footer form header hgroup hr
    html legend main menu nav ol search section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noframes noscript object script select style svg template textarea title
    video""".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate indicators: tags, ARIA roles, and words in a class or id.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs byline comment
    commentlist comments consent cookie cookies copyright crumbs disclaimer discussion disqus foot footer gdpr head
    header legal login masthead menu modal nav navbar navigation newsletter notice overlay pager pagination popup promo
    promotion rail recommended related replies reply respond responses share sharing side sidebar signup social sponsor
    sponsored subscribe tags toolbar topbar trending widget widgets""".split()
)
# A class with one of these words, such as "has-sidebar" or "tag-social", describes the content and is not boilerplate.
_MODIFIER_WORDS = frozenset(
    "category enabled free has no open tag with without".split()
)
_HEADER_WORDS = frozenset({"head", "header"})

_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_MARKUP_START_PATTERN = re.compile(r"<[a-zA-Z/!?]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block:
    """A block element spanning the lines from ``first_line`` (inclusive) to ``end_line`` (exclusive)."""

    __slots__ = (
        "article",
        "classes",
        "container",
        "end_line",
        "first_line",
        "hint",
        "parent",
        "tag",
    )

    def __init__(
        self, tag: str, classes: str, parent: Block | None, hint: str, first_line: int
    ) -> None:
        self.tag = tag
        self.classes = classes
        self.parent = parent
        self.hint = hint
        self.first_line = self.end_line = first_line
        # The nearest non-paragraph ancestor and the nearest ``article`` ancestor. Either may be this block itself.
        self.container: Block = parent.container if tag in _PARAGRAPH_TAGS else self
        self.article: Block | None = (
            self if tag == "article" else parent and parent.article
        )

    @property
    def size(self) -> int:
        """The number of lines in this block."""
        return self.end_line - self.first_line

    def holds(self, other: Block) -> bool:
        """Return whether this block contains every line of ``other``."""
        return self.first_line <= other.first_line and other.end_line <= self.end_line

    def total(self, prefix_sums: Sequence[int]) -> int:
        """Sum a per-line value over this block, given its exclusive prefix sums."""
        return prefix_sums[self.end_line] - prefix_sums[self.first_line]


class Line(NamedTuple):
    """The text between two block boundaries, with its non-link character count and leading tag count."""

    text: str
    plain_characters: int
    tags: int
    block: Block


class Page(NamedTuple):
    """A page's visible lines and blocks, in document order. The first block is the root and spans the whole page."""

    title: str
    lines: list[Line]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse a page, tolerating malformed HTML as a browser would."""
    parser = _LineParser()
    # Python's integer conversion limit rejects numbers with thousands of digits, even in a character reference.
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    return Page(" ".join(parser.title.split()), parser.lines, parser.blocks)


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.title = ""
        self.lines: list[Line] = []
        self.blocks = [Block("", "", None, "", 0)]
        self._block = self.blocks[0]
        # Stack of open elements as (tag, effect), where effect is "block", "link", "unseen" (hidden) or "".
        self._open: list[tuple[str, str]] = []
        self._open_tags: Counter[str] = Counter()
        self._effects: Counter[str] = Counter({"link": 0, "unseen": 0})
        self._parts: list[str] = []
        self._link_characters = self._tags = 0
        self._in_sentence = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                tag != "br"
                and not self._effects["unseen"]
                and (self._block.tag == "p" or self._block.tag in to_close)
            ):
                self._close(self._block.tag)
        elif tag == "a" and self._open_tags["a"]:
            self._close("a")
        # Don't penalize emphasis or link tags within a sentence. Link text is already excluded from the ratio.
        self._tags += not self._in_sentence
        if tag in _VOID_TAGS:
            return
        attributes = dict(attrs)
        hint = _classify_element(
            tag, attributes.get("role"), attributes.get("class"), attributes.get("id")
        )
        if tag in _NON_TEXT_TAGS or attributes and _is_hidden(attributes):
            effect = "unseen"
        elif (
            tag in _BLOCK_TAGS
            or hint
            and self._block.tag != "p"
            and not self._parts
            and not self._open_tags["pre"]
        ):
            effect = "block"
            self._block = Block(
                tag, attributes.get("class") or "", self._block, hint, len(self.lines)
            )
            self.blocks.append(self._block)
        else:
            effect = "link" if tag == "a" and "href" in attributes else ""
        self._open.append((tag, effect))
        self._open_tags[tag] += 1
        self._effects[effect] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close(tag)
        elif tag in _BLOCK_TAGS:
            self._end_line()

    def handle_data(self, data: str) -> None:
        if self._effects["unseen"]:
            self.title += data if self._open[-1][0] == "title" else ""
        elif self._parts or not data.isspace():
            self._parts.append(data)
            if self._effects["link"]:
                self._link_characters += len(" ".join(data.split()))
            elif not self._in_sentence and (
                not self._open or self._open[-1][1] == "block"
            ):
                self._in_sentence = any(map(str.isalpha, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do, since the standard library parser may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Drop an unterminated tag or comment, as browsers do. The standard library would rescan it at each "<".
        if _MARKUP_START_PATTERN.match(self.rawdata):
            self.rawdata = ""
        super().close()
        while self._open:
            self._close(self._open[-1][0])
        self._end_line()
        self._block.end_line = len(self.lines)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed elements inside it."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, effect = self._open.pop()
            self._open_tags[closed_tag] -= 1
            self._effects[effect] -= 1
            if effect == "block":
                self._end_line()
                self._block.end_line = len(self.lines)
                self._block = self._block.parent

    def _end_line(self) -> None:
        if self._parts and not self._effects["unseen"]:
            if text := " ".join("".join(self._parts).split()):
                plain_characters = max(len(text) - self._link_characters, 0)
                self.lines.append(
                    Line(text, plain_characters, max(self._tags, 1), self._block)
                )
            self._parts, self._link_characters, self._tags, self._in_sentence = (
                [],
                0,
                0,
                False,
            )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style_match = _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    return (
        bool(style_match)
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


@lru_cache(maxsize=4096)
def _classify_element(
    tag: str, role: str | None, classes: str | None, identifier: str | None
) -> str:
    if tag in ("html", "head", "body", "main") or role == "main":
        return ""
    # Ignore heading ids, which are usually slugs of the heading text.
    names = f"{classes or ''} {'' if tag in HEADING_TAGS else identifier or ''}".split()
    word_sets = [
        {word.lower() for word in _IDENTIFIER_WORD_PATTERN.findall(name)}
        for name in names
    ]
    indicators = {
        word
        for words in word_sets
        if not words & _MODIFIER_WORDS
        for word in words & _BOILERPLATE_WORDS
    }
    indicators |= {tag} & _BOILERPLATE_TAGS | {role} & _BOILERPLATE_ROLES
    return "furniture" if indicators - _HEADER_WORDS else "header" if indicators else ""
