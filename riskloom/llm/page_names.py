"""Detect boilerplate HTML elements from their class names, ids and roles."""

from __future__ import annotations

import re
from enum import IntEnum

# Keywords that commonly identify adverts, other boilerplate, headers and article content.
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies copyright "
    "disqus footer gdpr login masthead modal nav navbar navigation newsletter pager pagination popup sidebar signup "
    "subscribe toolbar topbar widget".split()
)
HEADER_WORDS = frozenset("head header".split())
ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Ambiguous keywords indicate a topic as often as boilerplate. Layout keywords never indicate a topic.
_AMBIGUOUS_WORDS = frozenset(
    "adv alert aside banner dialog discussion foot legal menu notice recommended related replies reply respond search "
    "share sharing side social".split()
)
_LAYOUT_WORDS = ARTICLE_WORDS | frozenset(
    "area articles bar block bottom box buttons col column container form inner item items left links list outer page "
    "panel posts primary right secondary section site slot stories top wrap wrapper".split()
)
_TEMPLATE_WORDS = _BOILERPLATE_WORDS | _AMBIGUOUS_WORDS | _LAYOUT_WORDS
# Class names such as "has-sidebar" or "tag-social" describe the page rather than the element itself.
_MODIFIER_NAME = re.compile(
    r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*|[-_](?:has|no|with|and)[-_]\S*"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class BoilerplateLevel(IntEnum):
    """How strongly an element's names indicate boilerplate rather than article content."""

    NONE = 0
    HINTED = 1
    NAMED = 2


def tokenise_names(names: str) -> frozenset[str]:
    """Split an element's names into lowercase words, ignoring modifiers such as "has-sidebar"."""
    return frozenset(
        word.lower() for word in _NAME_WORD.findall(_MODIFIER_NAME.sub("", names))
    )


def _classify_name(tag: str, name: str) -> BoilerplateLevel:
    words, is_id = tokenise_names(name), name.startswith("#")
    if words & _BOILERPLATE_WORDS:
        return (
            BoilerplateLevel.HINTED
            if is_id and not words <= _TEMPLATE_WORDS
            else BoilerplateLevel.NAMED
        )
    if words & _AMBIGUOUS_WORDS:
        is_topic = not words <= _TEMPLATE_WORDS or (
            is_id and tag in ("section", "article")
        )
        return BoilerplateLevel.HINTED if is_topic else BoilerplateLevel.NAMED
    return BoilerplateLevel.NONE


def classify_boilerplate(tag: str, names: str) -> BoilerplateLevel:
    """Return the highest boilerplate level among an element's names.

    For example, 'side-bar' is ``NAMED`` while 'side-effects' is only ``HINTED``. Ids (prefixed with '#') are weaker
    evidence because they often refer to a topic.
    """
    return max(
        (_classify_name(tag, name) for name in names.split()),
        default=BoilerplateLevel.NONE,
    )


def is_advert(tag: str, names: str) -> bool:
    """Return whether any of an element's names clearly identifies it as an advert."""
    return any(
        tokenise_names(name) & _ADVERT_WORDS
        and classify_boilerplate(tag, name) == BoilerplateLevel.NAMED
        for name in names.split()
    )
