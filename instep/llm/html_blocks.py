"""Parse an HTML page into a sequence of text blocks, each with its DOM path.

Crawled HTML is often malformed, so the parser only tracks tags on a stack, in a single pass and
without recursion. It never fails: unmatched end tags are ignored and unclosed elements are closed
with their parent.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Inline elements; any other tag ends the current text block.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose text a browser does not render as page content.
_NON_CONTENT_TAGS = frozenset(
    "audio canvas iframe noscript object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to `p`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}

_MARKUP = re.compile(
    r"""<(?:
        (?P<raw>script|style|textarea|title)(?=[\s/>])[^>]*+>?
            (?:(?<=/>)|(?P<content>.*?)(?:</(?P=raw)\s*>|\Z))
      | (?P<end>/)?(?P<tag>[a-z][^\s/>]*+)
            (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | !--.*?(?:-->|\Z)
      | [!?][^>]*+(?:>|\Z)
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAMING_ATTRIBUTES = frozenset({"class", "id", "role", "itemprop", "aria-label"})
# Classes like `has-sidebar` or `tag-social` describe what an element contains, not its role.
_QUALIFIER = re.compile(r"(?<![\w-])(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass
class Page:
    """Elements and text blocks, stored as parallel lists in document order. Element 0 is the root.

    `marks` holds each element's markers: its tag, then the dot-prefixed tokens of its class, id
    and role. `holders` holds the innermost element enclosing each whole block, and `boxes` the
    innermost block-level one.
    """

    title: str = ""
    parents: list[int] = field(default_factory=lambda: [0])
    marks: list[tuple[str, ...]] = field(default_factory=lambda: [("",)])
    texts: list[str] = field(default_factory=list)
    holders: list[int] = field(default_factory=list)
    boxes: list[int] = field(default_factory=list)
    link_shares: list[float] = field(default_factory=list)


def read_page(markup: str) -> Page:
    """Parse HTML into text blocks, decoding character references and collapsing whitespace."""
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(markup):
        if match.start() > position:
            parser.text(markup[position : match.start()])
        position = match.end()
        raw_tag, content, end_slash, tag, attributes = match.groups()
        if end_slash:
            parser.end_tag(tag.lower())
        elif tag:
            parser.start_tag(tag.lower(), attributes)
        elif content and raw_tag.lower() == "title" and not parser.page.title:
            parser.page.title = " ".join(_unescape_entities(content).split())
    parser.text(markup[position:])
    parser.end_block()
    return parser.page


def _unescape_entities(text: str) -> str:
    return (
        html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text
    )


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the tokens of an element's naming attributes, and whether it is hidden."""
    tokens, hidden = [], False
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in _NAMING_ATTRIBUTES:
            tokens += (
                f".{part.lower()}"
                for part in _NAME_PART.findall(_QUALIFIER.sub("", value))
            )
        hidden |= (
            name == "hidden" or name == "style" and bool(_HIDDEN_STYLE.search(value))
        )
    return tokens, hidden


class _PageParser:
    def __init__(self) -> None:
        self.page = Page()
        # One entry per open element: (tag, index, nearest block-level element, hidden flag).
        self._stack = [("", 0, 0, False)]
        self._open = Counter()
        self._unseen = 0
        self._leaves = []
        self._chars = self._link_chars = self._lowest = self._holder = self._box = 0

    def text(self, raw_text: str) -> None:
        if self._unseen or self._stack[-1][3]:
            return
        text_node = _unescape_entities(raw_text)
        self._leaves.append(text_node)
        if text_node and not text_node.isspace():
            if not self._chars:
                self._lowest = len(self._stack)
            _, self._holder, self._box, _ = self._stack[self._lowest - 1]
            self._chars += len(text_node)
            self._link_chars += len(text_node) if self._open["a"] else 0

    def start_tag(self, tag: str, attributes: str) -> None:
        is_block_level = self._is_box(tag)
        if is_block_level:
            self.end_block()
            while tag != "br" and self._is_ended_by(tag):
                self._pop()
        if tag in _VOID_TAGS or attributes.endswith("/") and tag in _NON_CONTENT_TAGS:
            return
        tokens, hidden = _parse_attributes(attributes) if attributes else ((), False)
        _, parent, container, parent_hidden = self._stack[-1]
        element = len(self.page.parents)
        self.page.parents.append(parent)
        self.page.marks.append((tag, *tokens))
        hidden = parent_hidden or hidden and tag not in ("html", "body")
        self._stack.append(
            (tag, element, element if is_block_level else container, hidden)
        )
        self._open[tag] += 1
        self._unseen += tag in _NON_CONTENT_TAGS

    def end_tag(self, tag: str) -> None:
        if self._open[tag]:
            while self._pop() != tag:
                pass
        if self._is_box(tag):
            self.end_block()

    def end_block(self) -> None:
        if self._chars:
            self.page.texts.append(" ".join("".join(self._leaves).split()))
            self.page.holders.append(self._holder)
            self.page.boxes.append(self._box)
            self.page.link_shares.append(self._link_chars / self._chars)
            self._chars = self._link_chars = 0
        self._leaves.clear()

    def _is_box(self, tag: str) -> bool:
        return not (tag in _INLINE_TAGS or tag in _NON_CONTENT_TAGS or self._unseen)

    def _is_ended_by(self, tag: str) -> bool:
        container_tag = self.page.marks[self._stack[-1][2]][0]
        return container_tag == "p" or container_tag in _IMPLIED_END_TAGS.get(tag, ())

    def _pop(self) -> str:
        tag = self._stack.pop()[0]
        self._open[tag] -= 1
        self._unseen -= tag in _NON_CONTENT_TAGS
        self._lowest = min(self._lowest, len(self._stack))
        return tag
