"""Parse HTML into block elements, text blocks and a token sequence, tolerating malformed markup.

An element's token is its *role*: a hash of its path from the root, so the same tag produces different tokens at
different paths. Its end token is the bitwise complement of the role. A text block's token is a hash of its text and
its element's role.
"""

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import xxhash

# Layout containers, text-only elements, and the other elements that end a text block.
CONTAINER_TAGS = frozenset(
    "div main article section form center table tbody tr td".split()
)
PARAGRAPH_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_BLOCK_TAGS = (
    CONTAINER_TAGS
    | PARAGRAPH_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "ul ol li dl dt dd thead tfoot th caption blockquote pre figure figcaption address details summary fieldset".split()
    )
)
# Void elements, and inline elements whose content is never main text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "button select option label svg template object canvas audio video".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
    | [!?][^>]*>?
    | (script|style|title|textarea|noscript|iframe) (?![\w-]) (?![^>]*/>) .*? (?:</\1\s*>|\Z)
    | (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')? )*+) >? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|id|role|hidden|style", re.IGNORECASE)
# Keywords in class names, ids and ARIA roles that indicate boilerplate. Modifiers such as "has-sidebar" are excluded.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"""(?:^|\s) (?!(?:has|with|no|tag|category)[-_]) (?:\S*[-_])?
    (?: nav | navbar | navigation | menu | breadcrumb | pagination | header | masthead | footer | contentinfo
    | sidebar | complementary | widget | related | share | social | newsletter | subscribe | cookie | consent
    | notice | banner | popup | modal | dialog | ad | advert | advertisement | sponsor | sponsored | promo
    | comment | reply | replies ) s? (?![a-z])""",
    re.VERBOSE,
)


@dataclass(eq=False)
class Element:
    """A block-level element. ``label`` is its first class name or its id, with digits removed.

    ``landmarks`` holds the ``h1``, ``article`` and ``main`` tags in its subtree. ``is_furniture`` flags boilerplate:
    elements that are hidden or marked as a menu, header, footer, sidebar, notice, advert, form or comment, and all of
    their descendants.
    """

    name: str
    label: str
    role: int
    parent: "Element | None"
    is_furniture: bool
    children: list["Element"] = field(default_factory=list)
    landmarks: frozenset[str] = frozenset()


@dataclass
class TextBlock:
    """The text between two block-level tags. ``prose`` is the number of characters outside links."""

    element: Element
    text: str
    token: int
    prose: int

    @property
    def is_content(self) -> bool:
        """Whether the block is neither boilerplate nor an entry in a link list."""
        return not self.element.is_furniture and (
            self.element.name in PARAGRAPH_TAGS or 5 * self.prose > len(self.text)
        )


class Page:
    """A parsed HTML page.

    ``elements`` (root first, parents before children), ``blocks`` and ``tokens`` are all in document order.
    """

    def __init__(self, markup: str | None):
        self.root = self._current = Element("", "", 0, None, False)
        self.elements, self.blocks, self.tokens = [self.root], [], [self.root.role]
        self._open, self._siblings = Counter(), Counter()
        self._pieces, self._linked_chars = [], 0
        # Track the block element enclosing an open link or ignored inline element, plus the latter's tag and depth.
        self._link_home = self._muted_home = self._muted_tag = None
        self._muted_depth = 0

        parts = _MARKUP_PATTERN.split((markup or "").removeprefix("\ufeff"))
        self._add_text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while self._current:
            self._close()
        self._settle_furniture()

    def prose(self, blocks: Iterable[TextBlock]) -> dict[Element, int]:
        """Return the total prose length of ``blocks`` within each element's subtree."""
        lengths = dict.fromkeys(self.elements, 0)
        for block in blocks:
            lengths[block.element] += block.prose
        for element in self.elements[:0:-1]:
            lengths[element.parent] += lengths[element]
        return lengths

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                self._current.name in PARAGRAPH_TAGS
                or self._current.name in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close()
            self._open_element(tag, *_parse_attributes(attributes))
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self._end_block()
        elif (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or tag != "a"
            and attributes.endswith("/")
        ):
            return
        elif self._muted_home:
            self._muted_depth += tag == self._muted_tag
        elif tag in _IGNORED_TAGS or _parse_attributes(attributes)[1]:
            self._muted_home, self._muted_tag, self._muted_depth = self._current, tag, 1
        elif tag == "a" and "href" in attributes.lower():
            self._link_home = self._current

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[tag] and self._close() != tag:
                pass
        elif self._muted_home and tag == self._muted_tag:
            self._muted_depth -= 1
            if not self._muted_depth:
                self._muted_home = None
        elif tag == "a":
            self._link_home = None

    def _add_text(self, text: str) -> None:
        if not self._muted_home:
            self._pieces.append(html.unescape(text))
            if self._link_home:
                self._linked_chars += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                token = _hash_token(text, self._current.role)
                self.blocks.append(
                    TextBlock(
                        self._current,
                        text,
                        token,
                        max(len(text) - self._linked_chars, 0),
                    )
                )
                self.tokens.append(token)
            self._pieces, self._linked_chars = [], 0

    def _open_element(self, tag: str, label: str, is_boilerplate: bool) -> None:
        role = _hash_token(f" {tag} {label}", self._current.role)
        if tag in CONTAINER_TAGS:
            # Sibling containers with the same tag and label serve different purposes, so distinguish them by position.
            self._siblings[role] += 1
            role = _hash_token(f" {self._siblings[role]}", role)
        element = Element(
            tag, label, role, self._current, is_boilerplate or tag in _BOILERPLATE_TAGS
        )
        self._current.children.append(element)
        self._current = element
        self._open[tag] += 1
        self.elements.append(element)
        self.tokens.append(role)

    def _close(self) -> str:
        """Close the current element and anything still open inside it, and return its tag name."""
        self._end_block()
        element, self._current = self._current, self._current.parent
        if self._link_home is element:
            self._link_home = None
        if self._muted_home is element:
            self._muted_home = None
        self._open[element.name] -= 1
        self.tokens.append(~element.role)
        return element.name

    def _settle_furniture(self) -> None:
        """Propagate landmarks to ancestors and boilerplate flags to descendants.

        An element that wraps the article is never boilerplate, regardless of its name or a missing end tag.
        """
        prose_lengths = self.prose(self.blocks)
        for element in self.elements[:0:-1]:
            if element.name in ("h1", "article", "main"):
                element.landmarks |= {element.name}
            if tags := element.landmarks:
                if (
                    "main" in tags
                    or "h1" in tags
                    and (
                        "article" in tags
                        or 2 * prose_lengths[element] > prose_lengths[self.root]
                    )
                ):
                    element.is_furniture = False
                if not element.is_furniture:
                    element.parent.landmarks |= tags
        for element in self.elements[1:]:
            element.is_furniture |= element.parent.is_furniture


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's label and whether its attributes mark it as hidden or boilerplate."""
    if not attributes or not _RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
        return "", False
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    names = re.sub("(?<=[a-z])(?=[A-Z])", "-", names).lower()
    style = values.get("style", "").lower().replace(" ", "")
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or "display:none" in style
    )
    return re.sub(r"\d", "", "".join(names.split()[:1])), is_hidden or bool(
        _BOILERPLATE_NAME_PATTERN.search(names)
    )


def _hash_token(text: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(text, seed) >> 1
