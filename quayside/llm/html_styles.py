"""Resolve CSS ``display`` and ``visibility`` from embedded style sheets and inline styles.

A rule can hide text only if it is certain to apply: it must be outside any at-rule and select by
tag, by a single class or id, or by both. Any other rule can still unhide elements that match its
rightmost compound selector, so text is kept when its visibility depends on a media query or on
surrounding elements.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

HIDING_VALUES = frozenset({"none", "hidden", "collapse"})

_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*+(display|visibility)\s*+:\s*+([\w-]++)[^;!]*+(!\s*+important)?",
    re.IGNORECASE,
)
_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"?|'[^'\n]*+'?""", re.DOTALL
)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_SIMPLE_SELECTOR = re.compile(r"([\w-]*+)([.#][\w-]++)?")
_ATTRIBUTE_OR_PSEUDO_SELECTOR = re.compile(r"\[[^\]]*+\]?|:++[\w-]*+(?:\([^)]*+\)?)?")
_SELECTOR_NAME = re.compile(r"[.#]?[\w-]+")
_INLINE_SPECIFICITY = (math.inf,)


class PageStyles:
    """Tracks the highest-precedence declaration of each property for each simple selector."""

    def __init__(self):
        self._rules: dict[str, dict[str, tuple]] = {}
        self._n_declarations = 0

    def add_sheet(self, css: str, media: str = "") -> None:
        """Parse a ``style`` element's CSS. Media-specific sheets are treated like at-rules."""
        is_conditional = media.strip().lower() not in ("", "all", "screen")
        prelude_stack: list[str] = []
        for text, brace in _UP_TO_BRACE.findall(_COMMENT_OR_STRING.sub("", css)):
            if brace == "{":
                prelude_stack.append(text.rpartition(";")[2])
            elif prelude_stack:
                selectors = prelude_stack.pop()
                self._add_rule(selectors, text, is_conditional or bool(prelude_stack))

    def of(self, tag: str, attributes: dict[str, str]) -> dict[str, str]:
        """Return an element's cascaded ``display`` and ``visibility`` values, before inheritance.

        Conflicts are resolved by importance, then specificity, then source order.
        """
        if not self._rules and "style" not in attributes:
            return {}
        suffixes = ["", f"#{attributes.get('id', '')}"]
        suffixes += (f".{name}" for name in attributes.get("class", "").split())
        inline = self._declarations(attributes.get("style", ""))
        declarations = [
            (is_important, _INLINE_SPECIFICITY, *rest) for is_important, *rest in inline
        ]
        for selector in (
            prefix + suffix for prefix in ("", tag) for suffix in suffixes
        ):
            declarations += self._rules.get(selector, {}).values()
        return {name: value for *_, name, value in sorted(declarations)}

    def _add_rule(self, selectors: str, block: str, is_conditional: bool) -> None:
        effective_declarations = {
            decl[2]: decl for decl in sorted(self._declarations(block))
        }
        for is_important, order, name, value in effective_declarations.values():
            for selector in filter(None, map(str.strip, selectors.split(","))):
                always_applies = (
                    _SIMPLE_SELECTOR.fullmatch(selector) and not is_conditional
                )
                if always_applies or value not in HIDING_VALUES:
                    candidate = (
                        is_important,
                        _specificity(selector),
                        order,
                        name,
                        value,
                    )
                    rules = self._rules.setdefault(_selector_subject(selector), {})
                    rules[name] = max(candidate, rules.get(name, candidate))

    def _declarations(self, block: str) -> Iterator[tuple[bool, int, str, str]]:
        for name, value, important in _DECLARATION_PATTERN.findall(block):
            self._n_declarations += 1
            yield bool(important), self._n_declarations, name.lower(), value.lower()


def _selector_subject(selector: str) -> str:
    """Return a simple selector at least as broad as ``selector``. An empty one matches anything."""
    rightmost = re.split(r"[\s>+~*]", _ATTRIBUTE_OR_PSEUDO_SELECTOR.sub("", selector))[
        -1
    ]
    tag, class_or_id = _SIMPLE_SELECTOR.match(rightmost).groups("")
    return tag.lower() + class_or_id


def _specificity(selector: str) -> tuple[int, int, int]:
    stripped_selector, n_attribute_or_pseudo = _ATTRIBUTE_OR_PSEUDO_SELECTOR.subn(
        "", selector
    )
    prefixes = [name[0] for name in _SELECTOR_NAME.findall(stripped_selector)]
    n_ids, n_classes = prefixes.count("#"), prefixes.count(".")
    return n_ids, n_classes + n_attribute_or_pseudo, len(prefixes) - n_ids - n_classes
