"""Parse an HTML page into visible text blocks, each with its preceding tags, zone and container."""

import html
import itertools
import re
from collections import Counter
from typing import NamedTuple

# Zones inferred from markup, from least to most likely to be main content. FURNITURE marks boilerplate.
HIDDEN, FURNITURE, LINKS, PLAIN, MAIN, ARTICLE = range(6)
MAX_LINK_DENSITY = 0.7

INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
CONTAINER_TAGS = frozenset("article center div main section td".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Attribute suffixes that mark a self-closing tag. Any other trailing slash is part of an unquoted value.
SELF_CLOSING_SUFFIXES = ("/", " /", '"/', "'/")
# These tags implicitly close an open element of the same type.
OPTIONAL_END_TAGS = frozenset("dd dt li option p td th tr".split())
# Keywords in a class, id or role that indicate boilerplate, and modifiers that make it a layout flag ("has-sidebar").
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead menu menubar modal"
    " nav navbar navigation newsletter notice pager pagination popup promo related replies reply search share"
    " sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
MODIFIER_WORDS = frozenset("category has no tag with without".split())
# Keywords that identify the main content container, and the words allowed alongside them.
CONTENT_WORDS = frozenset("article content entry main post story".split())
CONTAINER_WORDS = CONTENT_WORDS | {"blog", "body", "page", "text"}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Matches a comment, declaration, raw text element or tag. Each may be truncated at the end of the page.
MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"|(iframe|noscript|script|style|textarea|title)(?![^\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


class BlockContext(NamedTuple):
    """The current zone and the innermost container's element id within the page."""

    zone: int
    container: int


class Block(NamedTuple):
    zone: int
    container: int
    tags: str
    text: str


class Element(NamedTuple):
    zone: int
    is_header: bool


def _parse_element(tag: str, attribute_text: str) -> Element:
    attributes = {
        name.lower(): "".join(values)
        for name, *values in ATTRIBUTE.findall(attribute_text)
    }
    return Element(*_classify_element(tag, attributes))


def _classify_element(tag: str, attributes: dict[str, str]) -> tuple[int, bool]:
    """Return an element's zone, ignoring its ancestors, and whether "header" is its only boilerplate marker."""
    css_hidden = re.search(
        r"display\s*:\s*none|visibility\s*:\s*hidden",
        attributes.get("style", "").lower(),
    )
    if (
        tag in HIDDEN_TAGS
        or css_hidden
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    ):
        return HIDDEN, False
    if tag in ("html", "body", "main"):
        return MAIN if tag == "main" else PLAIN, False
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    names = [
        set(map(str.lower, re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name))) for name in names
    ]
    boilerplate = {
        word
        for words in names
        if not words & MODIFIER_WORDS
        for word in words & BOILERPLATE_WORDS
    }
    if boilerplate := boilerplate | (BOILERPLATE_TAGS & {tag}):
        return FURNITURE, boilerplate == {"header"}
    if tag == "article":
        return ARTICLE, False
    return (
        MAIN
        if any(words & CONTENT_WORDS and words <= CONTAINER_WORDS for words in names)
        else PLAIN
    ), False


class BlockParser:
    """Single-pass HTML parser that tolerates unclosed and unmatched tags, as browsers do."""

    def __init__(self):
        self._elements: dict[tuple[str, str], Element] = {}

    def _inside(
        self, parent: BlockContext, tag: str, attributes: str, element_id: int
    ) -> BlockContext:
        if (tag, attributes) not in self._elements:
            self._elements[tag, attributes] = _parse_element(tag, attributes)
        zone, is_header = self._elements[tag, attributes]
        if parent.zone == HIDDEN or (parent.zone == ARTICLE and is_header):
            zone = parent.zone
        elif zone >= PLAIN:
            zone = (
                FURNITURE
                if parent.zone == FURNITURE and tag != "main"
                else max(parent.zone, zone)
            )
        if tag in CONTAINER_TAGS and parent.zone != ARTICLE:
            return BlockContext(zone, element_id)
        return parent if zone == parent.zone else parent._replace(zone=zone)

    def read(self, page: str) -> list[Block]:
        blocks, tags, runs, n_link_chars = [], [], [], 0
        stack, n_open, context, element_ids = (
            [],
            Counter(),
            BlockContext(PLAIN, 0),
            itertools.count(1),
        )

        def flush_block() -> None:
            nonlocal n_link_chars
            # Drop inline boilerplate, such as an ad label, from blocks that also have text in a higher zone.
            max_zone = max(
                (zone for zone, run in runs if not run.isspace()), default=HIDDEN
            )
            content = "".join(
                html.unescape(run)
                for zone, run in runs
                if zone > FURNITURE or zone == max_zone
            )
            if text := " ".join(content.split()):
                is_menu = (
                    PLAIN <= max_zone < ARTICLE
                    and n_link_chars > MAX_LINK_DENSITY * len(text)
                )
                blocks.append(
                    Block(
                        LINKS if is_menu else max_zone,
                        context.container,
                        " ".join(tags),
                        text,
                    )
                )
                tags.clear()
            runs.clear()
            n_link_chars = 0

        parts = [None] * 4 + MARKUP.split(page)
        for slash, tag, attributes, text in zip(
            parts[1::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if tag:
                tag = tag.lower()
                if (
                    runs
                    and context.zone != HIDDEN
                    and tag not in INLINE_TAGS
                    and tag not in HIDDEN_TAGS
                ):
                    flush_block()
                if not runs:
                    tags.append(f"<{slash}{tag}>")
                if n_open[tag] and (
                    slash or (tag in OPTIONAL_END_TAGS and stack[-1][0] == tag)
                ):
                    closed_tag = None
                    while closed_tag != tag:
                        closed_tag, context = stack.pop()
                        n_open[closed_tag] -= 1
                if (
                    not slash
                    and tag not in VOID_TAGS
                    and attributes[-2:] not in SELF_CLOSING_SUFFIXES
                ):
                    stack.append((tag, context))
                    n_open[tag] += 1
                    context = self._inside(context, tag, attributes, next(element_ids))
            if text and context.zone != HIDDEN:
                runs.append((context.zone, text))
                n_link_chars += len(text.strip()) if n_open["a"] else 0
        flush_block()
        return blocks
