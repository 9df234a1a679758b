"""Parses an HTML page into an element tree with browser-style error recovery, inferring tags and dropping hidden content.

Time and memory are linear in the page size, even with deeply nested or unclosed tags.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories of the HTML standard.
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tag_set("dir menu ol ul")
CELL_TAGS = _tag_set("td th")
ROW_GROUP_TAGS = _tag_set("tbody tfoot thead")
PARAGRAPH_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | _tag_set("blockquote dl figure hr listing p pre table xmp")
)
BLOCK_TAGS = PARAGRAPH_TAGS | _tag_set(
    "address article aside caption center dd details dialog div dt fieldset figcaption footer form header hgroup "
    "legend li main nav search section summary"
)
_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_HIDDEN_TAGS = _tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title video"
)
# These are implicit in every page, so their tags are skipped. Head-only elements are hidden wherever they appear.
_DOCUMENT_TAGS = _tag_set("body head html")
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | _tag_set("caption colgroup tr")

# Scope boundaries: an explicit or implied end tag cannot close anything outside these open elements.
_TABLE_SCOPE = _tag_set("table template")
_SCOPE = _TABLE_SCOPE | CELL_TAGS | _tag_set("caption object")

# Maps a start tag to the tags it implicitly closes and the scope boundaries that limit the search.
_IMPLIED_END_TAGS = {
    "li": (_tag_set("li"), _SCOPE | LIST_TAGS),
    "option": (_tag_set("option"), _SCOPE),
    "optgroup": (_tag_set("optgroup option"), _SCOPE),
    "tr": (CELL_TAGS | _tag_set("caption colgroup tr"), _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), (_tag_set("dd dt"), _SCOPE | _tag_set("dl"))),
    **dict.fromkeys(("rp", "rt"), (_tag_set("rp rt"), _SCOPE | _tag_set("ruby"))),
    **dict.fromkeys(
        CELL_TAGS, (CELL_TAGS | _tag_set("caption colgroup"), _TABLE_SCOPE)
    ),
    **dict.fromkeys(
        ROW_GROUP_TAGS | _tag_set("caption colgroup"), (_TABLE_PART_TAGS, _TABLE_SCOPE)
    ),
}

# Matches a comment, declaration or tag. If unterminated, the match extends to the end of the page.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|(?:[!?]|/(?![a-zA-Z]))[^>]*+>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?)""",
    re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

_DISPLAY_NONE = re.compile(r"(?<![\w-])display\s*:\s*none", re.IGNORECASE)
_VISIBILITY = re.compile(
    r"(?<![\w-])visibility\s*:\s*(visible|hidden|collapse)", re.IGNORECASE
)
_STYLE_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)


@dataclass
class Element:
    """A displayed element. Its `children` are elements and visible text."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    shows_text: bool = True
    holds_table: bool = False


class TreeBuilder:
    """Parses a page into its `root` element and its `title`."""

    def __init__(self, page: str):
        self.root, self.title = Element("body"), None
        self._open = [self.root]
        self._depths_of: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [0]
        self._hiding_selectors: set[str] = set()
        self._parse(
            page.removeprefix("\ufeff")
            .replace("\r\n", "\n")
            .replace("\r", "\n")
            .replace("\0", "")
        )

    def _parse(self, page: str) -> None:
        pos = 0
        while markup := _MARKUP.search(page, pos):
            self._add_text(_decode_entities(page[pos : markup.start()]))
            pos, (is_end_tag, name, attribute_text) = markup.end(), markup.groups()
            if not name or (tag := name.lower()) in _DOCUMENT_TAGS:
                continue
            if is_end_tag and tag != "br":
                self._end(tag)
                continue
            self._start(tag, _parse_attributes(attribute_text))
            if tag in _VOID_TAGS or (
                attribute_text.endswith("/") and self._innermost(("svg", "math"))
            ):
                self._close_from(len(self._open) - 1)
            elif tag in _RAW_TEXT_TAGS:
                end = _RAW_TEXT_END[tag].search(page, pos).start()
                self._add_raw_text(tag, page[pos:end])
                pos = end
            elif tag in ("pre", "listing") and page.startswith("\n", pos):
                pos += 1
        self._add_text(_decode_entities(page[pos:]))

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _TABLE_PART_TAGS and not self._depths_of["table"]:
            return self._add_text(" ")
        if tag in _IMPLIED_END_TAGS:
            while self._close(*_IMPLIED_END_TAGS[tag]):
                pass
        if tag in BLOCK_TAGS:
            self._close(("p",), _SCOPE)
        current_tag = self._open[-1].tag
        if (
            tag in HEADING_TAGS and current_tag in HEADING_TAGS
        ) or tag == current_tag == "a":
            self._close_from(len(self._open) - 1)
        if tag in CELL_TAGS and self._innermost(("tr",)) < self._innermost(("table",)):
            self._push(Element("tr"))
        self._push(Element(tag, attributes))

    def _end(self, tag: str) -> None:
        if tag == self._open[-1].tag:
            self._close_from(len(self._open) - 1)
        elif tag in _TABLE_PART_TAGS or tag in _TABLE_SCOPE:
            self._close((tag,), () if tag == "template" else _TABLE_SCOPE - {tag})
        elif tag in BLOCK_TAGS:
            closed = self._close(
                HEADING_TAGS if tag in HEADING_TAGS else (tag,),
                _SCOPE | LIST_TAGS if tag == "li" else _SCOPE,
            )
            if tag == "p" and not closed:
                self._open[-1].children.append(Element("p"))
        elif self._innermost((tag,)) > self._block_depths[-1]:
            self._close((tag,), ())

    def _push(self, element: Element) -> None:
        parent, depth = self._open[-1], len(self._open)
        style = element.attributes.get("style")
        visibility = style and _VISIBILITY.search(style)
        element.shows_text = (
            visibility[1].lower() == "visible" if visibility else parent.shows_text
        )
        if self._is_displayed(element, parent):
            parent.children.append(element)
            if element.tag == "table":
                self._open[self._innermost(("table",))].holds_table = True
        self._open.append(element)
        self._depths_of[element.tag].append(depth)
        if element.tag in BLOCK_TAGS or element.tag in CELL_TAGS:
            self._block_depths.append(depth)

    def _is_displayed(self, element: Element, parent: Element) -> bool:
        tag, attributes = element.tag, element.attributes
        if (
            tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or (tag == "dialog" and "open" not in attributes)
        ):
            return False
        if (tag != "summary" and _is_collapsed(parent)) or _DISPLAY_NONE.search(
            attributes.get("style", "")
        ):
            return False
        return not self._hiding_selectors or self._hiding_selectors.isdisjoint(
            _get_selectors(element)
        )

    def _close(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> bool:
        """Close the innermost of `tags` and its descendants, unless one of `boundary_tags` is open inside it."""
        depth = self._innermost(tags)
        if not depth or depth < self._innermost(boundary_tags):
            return False
        self._close_from(depth)
        return True

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths_of[element.tag].pop()
            if self._block_depths[-1] == len(self._open):
                self._block_depths.pop()

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths_of[tag])], default=0
        )

    def _add_text(self, text: str) -> None:
        if text and (parent := self._open[-1]).shows_text and not _is_collapsed(parent):
            parent.children.append(text)

    def _add_raw_text(self, tag: str, text: str) -> None:
        if tag == "style":
            if self._open[-1].attributes.get("media", "all") in ("all", "screen"):
                self._hiding_selectors.update(_hiding_selectors(text))
        elif tag == "title":
            if self.title is None and not self._depths_of["svg"]:
                self.title = " ".join(_decode_entities(text).split())
        else:
            self._add_text(_decode_entities(text) if tag == "textarea" else text)


def _parse_attributes(text: str) -> dict[str, str]:
    """Parse the attributes of a start tag, keeping the first occurrence of a duplicate name."""
    return (
        {
            name.lower(): "".join(value)
            for name, *value in reversed(_ATTRIBUTE.findall(text))
        }
        if text
        else {}
    )


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text


def _is_collapsed(element: Element) -> bool:
    return element.tag == "details" and "open" not in element.attributes


def _get_selectors(element: Element) -> list[str]:
    selectors = [f".{name}" for name in element.attributes.get("class", "").split()]
    selectors += [f"#{element.attributes['id']}"] if "id" in element.attributes else []
    return [
        element.tag,
        *selectors,
        *(element.tag + selector for selector in selectors),
    ]


def _hiding_selectors(stylesheet: str) -> Iterable[str]:
    """Yield the selectors of a stylesheet's unconditional `display: none` rules."""
    tokens = re.split(r"([{}])", _STYLE_COMMENT.sub("", stylesheet))
    depth = 0
    for i in range(1, len(tokens), 2):
        depth = depth + 1 if tokens[i] == "{" else max(depth - 1, 0)
        if tokens[i] == "{" and depth == 1 and _DISPLAY_NONE.search(tokens[i + 1]):
            yield from (
                selector.strip()
                for selector in tokens[i - 1].rpartition(";")[2].split(",")
            )
