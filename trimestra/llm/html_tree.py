"""Parse an HTML page into flat lists of elements and text blocks, both in document order."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Block-level elements start a new text block; void elements never have content.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# A character reference far outside the Unicode range, which may exceed Python's int digit limit.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{32,};?")
_MARKUP_PATTERN = re.compile("<[A-Za-z!/?]")

# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


@dataclass(eq=False, repr=False)
class Element:
    """An HTML element. ``block`` is its nearest block-level ancestor, or itself if block-level."""

    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    parent: "Element | None" = None

    def __post_init__(self):
        self.block = self if self.tag in BLOCK_TAGS else self.parent.block
        is_link = self.tag == "a" and "href" in self.attributes
        self.in_link = is_link or (self.parent is not None and self.parent.in_link)


# The text nodes between two block boundaries, each paired with its parent element.
Block = list[tuple[Element, str]]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.current = Element("html")
        self.elements, self.blocks = [self.current], [[]]
        self.open_tags = Counter()

    def _break_at(self, tag: str) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag in BLOCK_TAGS and self.blocks[-1]:
            self.blocks.append([])

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its unclosed descendants."""
        open_count = self.open_tags[tag]
        while open_count and self.open_tags[tag] == open_count:
            self._break_at(self.current.tag)
            self.open_tags[self.current.tag] -= 1
            self.current = self.current.parent

    def handle_starttag(self, tag, attrs):
        self._break_at(tag)
        if tag in BLOCK_TAGS:
            while (
                block_tag := self.current.block.tag
            ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(block_tag)
        elif tag == "a":
            self._close(tag)
        if tag not in _VOID_TAGS:
            self.current = Element(tag, dict(attrs), self.current)
            self.elements.append(self.current)
            self.open_tags[tag] += 1

    def handle_endtag(self, tag):
        self._break_at(tag)
        self._close(tag)

    def handle_data(self, data):
        self.blocks[-1].append((self.current, data))

    def parse_marked_section(self, i, report=1):
        # Treat "<![...>" as a comment, as browsers do; some versions of HTMLParser raise on it.
        return self.parse_bogus_comment(i, report)


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the elements (parents first) and text blocks, with character references decoded.

    Accepts any string: missing end tags are implied, and unmatched or truncated tags are ignored.
    """
    builder = _TreeBuilder()
    builder.feed(_OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")))
    # Unparsed input that starts like markup is a truncated tag or comment, so don't flush it.
    if not _MARKUP_PATTERN.match(builder.rawdata):
        builder.close()
    return builder.elements, [block for block in builder.blocks if block]
