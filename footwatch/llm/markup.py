"""Extract lines of text from HTML, removing markup and boilerplate.

The tokenizer tolerates malformed HTML as browsers do, and runs in linear time in the page size.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

# HTML elements grouped by their role in a page.
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address blockquote br caption dd dl dt figcaption figure hgroup hr li ol p pre summary table "
    "tbody tfoot th thead tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header main menu nav "
    "section td".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template "
    "video".split()
)
# Elements that are implicitly closed by another start tag of the same name.
AUTO_CLOSING_TAGS = frozenset("a dd dt li p td th tr".split())
# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright dialog disclaimer foot footer gdpr login masthead menu menubar modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
# Keywords that distinguish an article header from a site header.
ARTICLE_KEYWORDS = frozenset("article entry post story".split())
# A boilerplate element with the page's only h1 and more non-link text than this wraps the article.
WRAPPER_CHARS = 300

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*(?:>|\Z))""",
    re.DOTALL,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b[^>]*(?:>|\Z)|\Z", re.I) for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Classes such as "has-sidebar" or "tag-cookies" describe a wrapper or the article itself.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S*")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_LONG_NUMERIC_ENTITY = re.compile(r"(?<=&#)[0-9]{9,}")


class Line(NamedTuple):
    """A block of text with its link character count and element context."""

    text: str
    link_chars: int
    place: ElementContext


class ElementContext(NamedTuple):
    """Parser state derived from the open elements at a position in the page.

    ``box`` is a hash of the container path (tags and classes), and ``outer_box`` is the hash of its
    parent path. ``article`` is the index of the enclosing article, or 0. ``buried`` flags an
    article nested in boilerplate or in another article, which is usually a teaser or comment.
    ``furniture`` is the index of the innermost element that marks the text as boilerplate, or 0.
    """

    tag: str = ""
    box: int = 0
    outer_box: int = 0
    article: int = 0
    in_main: bool = False
    in_link: bool = False
    in_code: bool = False
    heading: str = ""
    furniture: int = 0
    buried: bool = False

    def enter(self, tag: str, raw_attributes: str, tag_index: int) -> ElementContext:
        """Return the context inside a child element opened by the page's ``tag_index``-th tag."""
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        is_main = tag == "main" or attributes.get("role", "").lower() == "main"
        is_article = (
            tag == "article" or attributes.get("itemprop", "").lower() == "articlebody"
        )
        is_nested = tag == "article" and self.article > 0
        path_hash = self.box
        parent_path_hash = self.outer_box
        if tag in CONTAINER_TAGS:
            name = attributes.get("class") or attributes.get("id", "").rstrip(
                "0123456789"
            )
            path_hash, parent_path_hash = hash((path_hash, tag, name)), path_hash
        inherited_boilerplate = 0 if is_article or is_main else self.furniture
        return ElementContext(
            tag,
            path_hash,
            parent_path_hash,
            self.article or (tag_index if is_article else 0),
            self.in_main or is_main,
            self.in_link or (tag == "a" and "href" in attributes),
            self.in_code or tag in ("code", "pre"),
            tag if tag in HEADING_TAGS else self.heading,
            tag_index if self._surrounds(tag, attributes) else inherited_boilerplate,
            not is_main
            and (self.buried or (self.furniture > 0 and is_article) or is_nested),
        )

    @property
    def in_content(self) -> bool:
        return self.article > 0 or self.in_main

    def _surrounds(self, tag: str, attributes: dict[str, str]) -> bool:
        if tag in BOILERPLATE_TAGS or (tag == "header" and not self.in_content):
            return True
        if not attributes or tag in ("html", "body", "main"):
            return False
        if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
            return True
        # In a code block, a class such as "comment" is only used for syntax highlighting.
        if self.in_code and tag == "span":
            return False
        # Ignore heading ids, which are usually slugs of the heading text.
        keys = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
        tokens = _tokenize_names(" ".join(attributes.get(key, "") for key in keys))
        is_site_header = (
            "header" in tokens and not self.in_content and not tokens & ARTICLE_KEYWORDS
        )
        return is_site_header or bool(tokens & BOILERPLATE_KEYWORDS)


def strip_markup(page: str) -> list[Line]:
    """Return non-empty, non-boilerplate blocks with entities decoded and whitespace collapsed."""
    fragments = list(_parse_fragments(page))
    if wrapper_index := _find_page_wrapper(fragments):
        fragments = list(_parse_fragments(page, wrapper_index))
    lines = []
    content_fragments = (
        fragment for fragment in fragments if not fragment.place.furniture
    )
    for _, block in groupby(content_fragments, key=lambda fragment: fragment.block):
        parts = [
            (_decode_entities(fragment.text), fragment.place) for fragment in block
        ]
        if text := " ".join("".join(part for part, _ in parts).split()):
            link_chars = sum(
                len(part.strip()) for part, context in parts if context.in_link
            )
            lines.append(Line(text, link_chars, parts[0][1]))
    return lines


class _Fragment(NamedTuple):
    """The raw text between two tags, with its block index and element context."""

    text: str
    block: int
    place: ElementContext


def _find_page_wrapper(fragments: list[_Fragment]) -> int:
    """Return the index of a wrapper misclassified as boilerplate (e.g. a page-wide form), or 0."""
    h1_elements = {
        context.furniture for _, _, context in fragments if context.heading == "h1"
    }
    if not h1_elements or 0 in h1_elements:
        return 0
    non_link_chars = Counter()
    for text, _, context in fragments:
        non_link_chars[context.furniture] += 0 if context.in_link else len(text.strip())
    largest = max(sorted(h1_elements), key=non_link_chars.get)
    return (
        largest
        if non_link_chars[largest] > max(non_link_chars[0], WRAPPER_CHARS)
        else 0
    )


def _parse_fragments(page: str, wrapper_index: int = 0) -> Iterator[_Fragment]:
    """Yield every text fragment, treating the element at ``wrapper_index`` as non-boilerplate."""
    stack = [ElementContext()]
    open_tags = Counter()
    block_index = 0

    def close_element(tag: str) -> None:
        target_count = open_tags[tag] - 1
        while open_tags[tag] > target_count >= 0:
            open_tags[stack.pop().tag] -= 1

    for tag_index, (text, is_end_tag, tag, raw_attributes) in enumerate(_scan(page), 1):
        if text:
            yield _Fragment(text, block_index, stack[-1])
        block_index += tag in PARAGRAPH_TAGS or tag in CONTAINER_TAGS
        if is_end_tag:
            close_element(tag)
        elif (
            tag
            and tag not in VOID_TAGS
            and not raw_attributes.endswith(('"/', "'/", " /"))
            and raw_attributes != "/"
        ):
            if tag == "p" or tag in CONTAINER_TAGS:
                close_element("p")
            if tag in AUTO_CLOSING_TAGS and stack[-1].tag == tag:
                close_element(tag)
            context = stack[-1].enter(tag, raw_attributes, tag_index)
            stack.append(
                context._replace(furniture=0) if tag_index == wrapper_index else context
            )
            open_tags[tag] += 1


def _tokenize_names(names: str) -> set[str]:
    """Tokenize class names and ids. "sideBar" produces "sidebar", "side" and "bar"."""
    variants = f"{names} {_CAMEL_CASE_BOUNDARY.sub('-', names)}".lower()
    return set(re.findall("[a-z]+", _MODIFIER_CLASS.sub("", variants)))


def _scan(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(text, is_end_tag, tag, raw_attributes)`` for each text run and the tag after it."""
    position = 0
    while match := _MARKUP.search(page, position):
        text = page[position : match.start()]
        position = match.end()
        is_end_tag = bool(match[1])
        tag = (match[2] or "").lower()
        raw_attributes = match[3] or ""
        if tag in RAW_TEXT_TAGS:
            if not is_end_tag and not raw_attributes.endswith("/"):
                position = _RAW_TEXT_ENDS[tag].search(page, position).end()
            tag = ""
        yield text, is_end_tag, tag, raw_attributes
    yield page[position:], False, "", ""


def _decode_entities(text: str) -> str:
    if "&#" in text:
        # int() rejects strings of thousands of digits; eight digits already exceed the Unicode range.
        text = _LONG_NUMERIC_ENTITY.sub(
            lambda match: match[0].lstrip("0")[:8] or "0", text
        )
    return html.unescape(text)
