"""Parse web pages into block-level DOM trees and align pairs of trees.

The tree contains only blocks with visible text; inline markup is flattened. Elements whose tag,
role, class or id marks them as boilerplate are dropped, because adverts, comments and menus often
vary between pages and so cannot be detected as constant template text. Outside an article, link
lists are also dropped, as are comment threads that follow the main content.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

TEXT = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Bit flags for what a subtree contains.
ARTICLE, HEADLINE = 1, 2

# Standard HTML tags, grouped by how they are rendered or parsed.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())
_BLOCK_WRAPPER_TAGS = frozenset(
    "a audio button canvas label object select svg video".split()
)
_AUTO_CLOSED_SIBLINGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg "
    "template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe".split()
)
_MAX_DEPTH = 100
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8
_MAX_SIGNATURE_LENGTH = 80
_TAG_FLAGS = {"article": ARTICLE, "main": ARTICLE, "h1": HEADLINE}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (?P<unseen>script|style|title|textarea|noscript|iframe)(?=[\s/>])
          .*?(?:</(?P=unseen)\s*>|\Z)
        | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)
          (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
        | [!?][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_WHITE_SPACE = re.compile(r"[ \t-\r]+")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Truncate numeric references: eight digits already exceed Unicode, and int() rejects thousands.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Node:
    """A block-level node: either a text leaf or a parent of other blocks.

    Attributes:
        label: The tag followed by the words of the first CSS class, separated by spaces.
        digest: A checksum of all text in the subtree.
        size: The number of characters in the subtree, excluding link text.
        marks: Bit flags for whether the subtree contains an ARTICLE or a HEADLINE.
    """

    label: str
    digest: int = 0
    size: int = 0
    marks: int = 0
    children: list[Node] = field(default_factory=list)
    text: str = ""

    @property
    def tag(self) -> str:
        """The element's tag name."""
        return self.label.partition(" ")[0]

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += reversed(node.children)


def parse(page: str) -> Node:
    """Parse a page into a tree. Malformed HTML gets browser-like recovery and never raises."""
    builder, position = _TreeBuilder(), 0
    for match in _MARKUP.finditer(page):
        start, end = match.span()
        if start > position:
            builder.add_text(page[position:start])
        position = end
        _, slash, tag, attributes = match.groups()
        if slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(page[position:])
    return builder.finish()


def align_trees(template: Node, page: Node) -> list[tuple[Node, Node]]:
    """Return the node pairs of the maximum order-preserving, top-down matching by label.

    This is the simple tree matching of Yang, "Identifying syntactic differences between two
    programs" (1991). Pairs with identical text get double weight, which breaks ties between
    siblings with the same label.
    """
    return _match_subtrees(template, page)[1]


def _match_subtrees(template: Node, page: Node) -> tuple[int, list[tuple[Node, Node]]]:
    weight = 1 + (template.digest == page.digest)
    pairs = [(template, page)]
    if not template.children or not page.children:
        return weight, pairs
    table = [[0] * (len(page.children) + 1)]
    child_pairs = {}
    for i, left in enumerate(template.children):
        prev_row, row, best = table[-1], [0], 0
        for j, right in enumerate(page.children):
            if prev_row[j + 1] > best:
                best = prev_row[j + 1]
            if left.label == right.label:
                child_weight, matched = _match_subtrees(left, right)
                if prev_row[j] + child_weight > best:
                    best, child_pairs[i, j] = prev_row[j] + child_weight, matched
            row.append(best)
        table.append(row)

    i = len(template.children) - 1
    j = len(page.children) - 1
    while i >= 0 and j >= 0:
        if (i, j) in child_pairs:
            pairs += child_pairs[i, j]
            i, j = i - 1, j - 1
        elif table[i + 1][j + 1] == table[i + 1][j]:
            j -= 1
        else:
            i -= 1
    return weight + table[-1][-1], pairs


@dataclass(slots=True)
class _OpenElement:
    tag: str
    node: Node
    is_furniture: bool = False
    links: int = 0
    link_characters: int = 0
    last_marked: Node | None = None

    @property
    def is_menu(self) -> bool:
        total_chars = self.link_characters + self.node.size
        return (
            self.links >= _MENU_LINKS
            and self.link_characters >= _MENU_LINK_SHARE * total_chars
        )


class _TreeBuilder:
    """Builds a tree from tags and text received in document order."""

    def __init__(self) -> None:
        self._open = [_OpenElement("", Node("body"))]
        self._pieces: list[str] = []
        self._in_link = self._in_code = False
        self._link_characters = 0
        # The inline boilerplate being skipped: its tag, nesting depth and enclosing block.
        self._muted_tag, self._muted_depth, self._muted_in = "", 0, self._open[0]

    def add_text(self, text: str) -> None:
        if self._muted_depth:
            return
        if "&" in text:
            text = html.unescape(_LONG_REFERENCE.sub(r"&#\1", text))
        self._pieces.append(text)
        self._link_characters += self._in_link * len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        is_self_closing = tag not in _BLOCK_TAGS and attributes.endswith(
            "/" if tag == "svg" else " /"
        )
        if is_self_closing or tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            if tag in ("br", "hr"):
                self._end_text()
            return
        label, is_boilerplate = _classify_element(tag, attributes)
        if tag not in _BLOCK_TAGS and tag != "template":
            self._open_inline(tag, is_boilerplate)
            return
        self._end_block()
        auto_closed = _AUTO_CLOSED_SIBLINGS.get(tag, ())
        while (
            (top := self._open[-1].tag) == "p" or top in HEADINGS or top in auto_closed
        ):
            self._pop()
        if tag == "header" and self._is_in("article", "main"):
            is_boilerplate = False
        if tag in _TAG_FLAGS:
            # Stop skipping so that an unclosed boilerplate tag does not drop the article.
            self._muted_depth = 0
        if len(self._open) < _MAX_DEPTH:
            self._open.append(_OpenElement(tag, Node(label), is_boilerplate))

    def close(self, tag: str) -> None:
        if tag not in _BLOCK_TAGS and tag != "template":
            self._muted_depth -= self._muted_depth > 0 and tag == self._muted_tag
            self._in_link &= tag != "a"
            self._in_code &= tag != "code"
            return
        self._end_block()
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                while len(self._open) > depth:
                    self._pop()
                return

    def finish(self) -> Node:
        self._end_block()
        while len(self._open) > 1:
            self._pop()
        return _finalize_node(self._open[0].node)

    def _open_inline(self, tag: str, is_boilerplate: bool) -> None:
        if tag == self._muted_tag == "a":
            # Links cannot nest, so a new link implicitly closes the previous one.
            self._muted_depth = 0
        # Inside code, a class such as "comment" is syntax highlighting, not boilerplate.
        is_code = self._in_code or self._open[-1].tag == "pre"
        if self._muted_depth:
            self._muted_depth += tag == self._muted_tag
        elif is_boilerplate and (tag in _BOILERPLATE_TAGS or not is_code):
            self._muted_tag, self._muted_depth, self._muted_in = tag, 1, self._open[-1]
        elif tag == "a":
            self._in_link = True
            self._open[-1].links += 1
        elif tag == "code":
            self._in_code = True

    def _is_in(self, *tags: str) -> bool:
        return any(element.tag in tags for element in self._open)

    def _end_block(self) -> None:
        if self._muted_tag not in _BLOCK_WRAPPER_TAGS and "-" not in self._muted_tag:
            self._muted_depth = 0
        self._in_code = False
        self._end_text()

    def _end_text(self) -> None:
        if not self._pieces:
            return
        text = "".join(self._pieces)
        if "  " in text or not text.isprintable():
            text = _WHITE_SPACE.sub(" ", text)
        if text and not text.isspace():
            text = text.strip(" ")
            size = max(len(text) - self._link_characters, 0)
            parent = self._open[-1]
            parent.node.children.append(
                Node(TEXT, zlib.crc32(text.encode()), size, text=text)
            )
            parent.link_characters += self._link_characters
        self._pieces, self._link_characters = [], 0

    def _pop(self) -> None:
        element, parent = self._open.pop(), self._open[-1]
        if element is self._muted_in:
            self._muted_depth = 0
        if not element.node.children:
            return
        node = _finalize_node(element.node)
        node.marks |= _TAG_FLAGS.get(element.tag, 0)
        # A form, or a class such as "with-sidebar", may wrap the whole page including the article.
        if element.is_furniture and not _contains_main_content(node):
            return
        content = parent.last_marked
        is_aside = element.is_menu or (
            content and _is_comment_thread(node) and _contains_main_content(content)
        )
        if is_aside and not node.marks and not self._is_in("article"):
            return
        if node.marks:
            parent.last_marked = node
        parent.node.children.append(node)
        parent.links += element.links
        parent.link_characters += element.link_characters


def _finalize_node(node: Node) -> Node:
    """Aggregate child digests, sizes and flags. A node with a single text child becomes a leaf."""
    for child in node.children:
        node.digest = (node.digest * 1_000_003 + child.digest) % 2**61
        node.size += child.size
        node.marks |= child.marks
    if len(node.children) == 1 and node.children[0].label == TEXT:
        node.text = node.children.pop().text
    return node


def _contains_main_content(node: Node) -> bool:
    """Return whether a node contains a <main> element, or a headline with body text."""
    if not node.marks or node.tag not in ("div", "form", "section", "article", "main"):
        return False
    tags = [descendant.tag for descendant in node.walk()]
    return "main" in tags or (
        "h1" in tags and ("article" in tags or tags.count("p") > 1)
    )


def _is_comment_thread(node: Node) -> bool:
    """Return whether the non-heading children are two or more same-label posts with bylines."""

    def starts_with_byline(post: Node) -> bool:
        if post.tag not in ("div", "li") or len(post.children) < 2:
            return False
        first = post.children[0]
        return first.size <= _MAX_SIGNATURE_LENGTH and first.tag in (TEXT, "div")

    posts = [child for child in node.children if child.tag not in HEADINGS]
    return len({post.label for post in posts}) == 1 < len(posts) and all(
        map(starts_with_byline, posts)
    )


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's label and whether it is boilerplate or hidden."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    words = _tokenize_names(
        " ".join([tag, attrs.get("class", ""), attrs.get("role", "")])
    )
    id_words = _tokenize_names(attrs.get("id", ""))
    # Heading and anchor ids are usually slugs of the heading text, such as "related-work".
    if id_words <= _BOILERPLATE_WORDS or (tag in _BLOCK_TAGS and tag not in HEADINGS):
        words |= id_words
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_WORDS.isdisjoint(words)
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _INVISIBLE_STYLE.search(attrs.get("style", "")) is not None
    )
    first_class = "".join(attrs.get("class", "").split()[:1])
    return " ".join([tag, *_WORD.findall(first_class)]), is_boilerplate


def _tokenize_names(names: str) -> set[str]:
    return set(map(str.lower, _WORD.findall(names)))
