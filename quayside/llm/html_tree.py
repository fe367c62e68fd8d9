"""Parse HTML into a tree of visible elements, tolerating malformed markup.

Implements the parts of the HTML standard's tree construction that affect text placement: raw text,
void elements, implied end tags and implied table elements. Runs in time linear in the page length.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape

from quayside.llm.html_styles import HIDING_VALUES, PageStyles


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the parsing and rendering sections of the HTML standard.
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tag_set("ul ol menu dir")
CELL_TAGS = _tag_set("td th")
ROW_GROUP_TAGS = _tag_set("thead tbody tfoot")
PREFORMATTED_TAGS = _tag_set("pre listing xmp textarea")
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | _tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure"
        " footer form header hgroup hr legend li listing main nav p pre search section summary table"
        " xmp"
    )
)
_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _tag_set(
    "script style title textarea xmp iframe noembed noframes noscript"
)
_NON_RENDERED_TAGS = _tag_set(
    "script style title template iframe noembed noframes noscript datalist rp audio video canvas"
    " desc metadata defs"
)
_SCOPE_TAGS = _tag_set("table td th caption template object button")
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | _tag_set("tr caption colgroup")

# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": (["li"], _SCOPE_TAGS | LIST_TAGS),
    **dict.fromkeys(["dd", "dt"], (["dd", "dt"], _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(["rt", "rp"], (["rt", "rp"], _SCOPE_TAGS | {"ruby"})),
    "option": (["option"], _SCOPE_TAGS),
    "optgroup": (["optgroup"], _SCOPE_TAGS),
    "a": (["a"], _SCOPE_TAGS | BLOCK_TAGS),
}

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+)(>?)"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_MAX_DEPTH = 100


class Element:
    """An HTML element with a ``tag``, ``attributes`` and ``children`` (elements or text).

    If ``is_shown`` is false, the entire subtree is hidden. If ``is_visible`` is false, the
    element's text is omitted, but descendants can override the inherited visibility.
    """

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag, self.attributes = tag, attributes
        self.is_shown = self.is_visible = True
        self.children: list[Element | str] = []


def parse_page(html: str) -> tuple[str | None, Element]:
    """Parse a page and return its title (``None`` if absent) and its tree of visible content."""
    builder, title, position = _TreeBuilder(), None, 0
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            builder.add_text(unescape(html[position : markup.start()]))
        position = markup.end()
        is_end_tag, tag, attribute_text, is_complete = markup.groups()
        if not is_complete:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
        elif builder.start(tag, attribute_text) and tag in _RAW_TEXT_TAGS:
            end_match = re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE).search(
                html, position
            )
            raw_text = html[position : end_match.start()]
            position = end_match.start()
            if tag == "title" and title is None and not builder.is_in_graphic():
                title = " ".join(unescape(raw_text).split())
            elif tag == "style":
                builder.add_sheet(raw_text)
            builder.add_text(unescape(raw_text) if tag == "textarea" else raw_text)
    builder.add_text(unescape(html[position:]))
    return title, builder.root


class _TreeBuilder:
    """Builds the tree using a stack of open elements and an index of stack depths by tag."""

    def __init__(self):
        self.root = Element("body", {})
        self._open = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._styles = PageStyles()

    def add_text(self, text: str) -> None:
        if text and self._open[-1].is_shown and self._open[-1].is_visible:
            self._parent().children.append(text)

    def add_sheet(self, css: str) -> None:
        """Register the current ``style`` element's CSS. It applies only to subsequent elements."""
        if not self._depths["template"]:
            self._styles.add_sheet(css, self._open[-1].attributes.get("media", ""))

    def start(self, tag: str, attribute_text: str = "") -> bool:
        """Handle a start tag and return whether its element is now open."""
        if tag in ("html", "head", "body") or (
            tag in _TABLE_PART_TAGS and not self._depths["table"]
        ):
            return False
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(["p"], _SCOPE_TAGS)
            if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
                self._close(HEADING_TAGS, [])
        elif tag in _TABLE_PART_TAGS:
            self._prepare_table_part(tag)
        self._push(tag, attribute_text)
        if tag in _VOID_TAGS or (attribute_text.endswith("/") and self.is_in_graphic()):
            self._truncate(len(self._open) - 1)
            return False
        return True

    def end(self, tag: str) -> None:
        if self._open[-1].tag == tag != "body":
            self._truncate(len(self._open) - 1)
        elif tag == "br":
            self.start(tag)
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._close([tag], ["table", "template"])
        elif tag in _NON_RENDERED_TAGS:
            self._close([tag], [])
        elif tag in BLOCK_TAGS or tag in _SCOPE_TAGS:
            tags_to_close = HEADING_TAGS if tag in HEADING_TAGS else [tag]
            if (
                not self._close(
                    *_IMPLIED_END_TAGS.get(tag, (tags_to_close, _SCOPE_TAGS))
                )
                and tag == "p"
            ):
                self.start(tag)
                self.end(tag)
        else:
            # A misnested inline end tag closes a nested block only if the inline element is hidden.
            element = self._open[self._innermost([tag])]
            is_hidden = not (element.is_shown and element.is_visible)
            self._close([tag], _SCOPE_TAGS if is_hidden else _SCOPE_TAGS | BLOCK_TAGS)

    def is_in_graphic(self) -> bool:
        return bool(self._depths["svg"] or self._depths["math"])

    def _prepare_table_part(self, tag: str) -> None:
        """Close elements that can't contain this table tag, and open an implied row if needed."""
        parent_tags = {"table", "template"}
        if tag == "tr" or tag in CELL_TAGS:
            parent_tags |= ROW_GROUP_TAGS | ({"tr"} if tag in CELL_TAGS else set())
        self._truncate(self._innermost(parent_tags) + 1)
        if tag in CELL_TAGS and self._open[-1].tag != "tr":
            self._push("tr", "")

    def _push(self, tag: str, attribute_text: str) -> None:
        matches = reversed(_ATTRIBUTE_PATTERN.findall(attribute_text))
        attributes = {name.lower(): "".join(value) for name, *value in matches}
        element = Element(tag, attributes)
        parent = self._open[-1]
        style = self._styles.of(tag, attributes)
        element.is_shown = parent.is_shown and _is_shown(
            tag, attributes, style.get("display")
        )
        element.is_visible = _is_visible(style.get("visibility"), parent.is_visible)
        if element.is_shown:
            self._parent().children.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append(element)

    def _parent(self) -> Element:
        """Return the parent for new nodes, flattening nesting past ``_MAX_DEPTH`` like browsers."""
        return self._open[min(len(self._open), _MAX_DEPTH) - 1]

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> bool:
        depth = self._innermost(tags)
        is_in_scope = depth > 0 and depth >= self._innermost(boundary_tags)
        if is_in_scope:
            self._truncate(depth)
        return is_in_scope

    def _truncate(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].pop()
            if (
                len(self._open) >= _MAX_DEPTH
                and element.is_shown
                and element.tag in BLOCK_TAGS
            ):
                self._parent().children.append(Element("div", {}))


def _is_shown(tag: str, attributes: dict[str, str], display: str | None) -> bool:
    if tag in _NON_RENDERED_TAGS or "hidden" in attributes or display == "none":
        return False
    return tag != "dialog" or "open" in attributes


def _is_visible(visibility: str | None, is_parent_visible: bool) -> bool:
    return visibility in ("visible", "initial") or (
        is_parent_visible and visibility not in HIDING_VALUES
    )
