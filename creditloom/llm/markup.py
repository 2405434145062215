"""Parse an HTML page into a flat list of tag and text tokens, each with a scoring feature."""

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

# Elements whose content is not page text, void elements, and inline elements.
_OPAQUE_TAGS = "script style title textarea template noscript iframe svg".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)

# Boilerplate indicators: tag names, and keywords in class, id and role attributes.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe".split()
)

# These start tags implicitly close an open element of the same type, e.g. cells and list items.
_IMPLICIT_END_TAGS = frozenset("a dd dt li option td th tr".split())

_ROOT_TAGS = frozenset(["page", "html", "body"])
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags are scored by kind. Unlisted tags default to "container".
_TAG_KINDS = {
    **dict.fromkeys(_INLINE_TAGS, "inline"),
    **dict.fromkeys(_HEADING_TAGS, "heading"),
    **dict.fromkeys("blockquote figcaption figure p pre".split(), "paragraph"),
    **dict.fromkeys(
        "caption dd dl dt li ol table tbody td th thead tr ul".split(), "item"
    ),
}

# The article element is the headline's nearest ancestor with at least this share of the body text.
_ARTICLE_WORD_RATIO = 0.2

_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <(?P<opaque>{"|".join(_OPAQUE_TAGS)})(?:\s[^<>]*)?(?<!/)>.*?(?:</(?P=opaque)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)(?:>|\Z)
    | <[!?][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# False positives for the boilerplate keywords, such as "has-sidebar" and "post-header".
_IGNORED_NAME_PATTERN = re.compile(
    r"\b(?:category|has|no|tag|with)[-_]\S+|(?:article|entry|post)[-_]+header"
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``words`` is its subtree's word count, excluding links and headings."""

    tag: str
    parent: "Element | None" = None
    is_chrome: bool = False
    role: str = "text"
    in_article: bool = False
    in_story: bool = False
    has_headline: bool = False
    words: int = 0

    def child(self, tag: str, attributes: str) -> "Element":
        """Create a child of this element."""
        role = "link" if tag == "a" and self.role == "text" else self.role
        return Element(
            tag,
            self,
            is_chrome=tag in _BOILERPLATE_TAGS
            or _has_boilerplate_attributes(attributes),
            role="heading" if tag in _HEADING_TAGS else role,
            in_article=self.in_article or tag == "article",
            has_headline=tag == "h1",
        )


@dataclass(slots=True, eq=False)
class Token:
    """Either a ``text`` span of ``count`` words, or a start or end tag of ``element``."""

    element: Element
    text: str | None = None
    count: int = 1
    feature: str = ""

    @property
    def is_visible_text(self) -> bool:
        """Whether this is a text token outside boilerplate."""
        return self.text is not None and not self.element.is_chrome


def _has_boilerplate_attributes(attributes: str) -> bool:
    if not attributes:
        return False
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    names = _IGNORED_NAME_PATTERN.sub(
        "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return is_hidden or not _BOILERPLATE_KEYWORDS.isdisjoint(
        map(str.lower, _NAME_WORD.findall(names))
    )


def _parse_html(page: str) -> tuple[list[Token], list[Element]]:
    """Parse tokens and elements in order, inferring missing end tags and ignoring unmatched ones."""
    tokens, elements = [], [Element("page")]
    open_elements = elements[:]
    open_tag_counts = Counter()

    def add_text(text: str) -> None:
        if text := html.unescape(text):
            tokens.append(Token(open_elements[-1], text, len(text.split())))

    def close_tag(tag: str) -> None:
        target_count = max(open_tag_counts[tag] - 1, 0)
        while open_tag_counts[tag] > target_count:
            open_tag_counts[open_elements[-1].tag] -= 1
            tokens.append(Token(open_elements.pop()))

    position = 0
    for match in _MARKUP.finditer(page):
        add_text(page[position : match.start()])
        position = match.end()
        tag = (match["tag"] or "").lower()
        if match["end"]:
            close_tag(tag)
        elif tag:
            if tag not in _INLINE_TAGS:
                close_tag("p")
            if tag in _IMPLICIT_END_TAGS and open_elements[-1].tag == tag:
                close_tag(tag)
            elements.append(open_elements[-1].child(tag, match["attributes"]))
            tokens.append(Token(elements[-1]))
            if tag not in _VOID_TAGS and not (
                tag in _OPAQUE_TAGS and match[0].endswith("/>")
            ):
                open_elements.append(elements[-1])
                open_tag_counts[tag] += 1
    add_text(page[position:])
    return tokens, elements


def _get_ancestors(element: Element | None) -> list[Element]:
    ancestors = []
    while element:
        ancestors.append(element)
        element = element.parent
    return ancestors


def _count_words(tokens: Iterable[Token], elements: list[Element]) -> None:
    for element in elements:
        element.words = 0
    for token in tokens:
        if token.text and token.element.role == "text":
            token.element.words += token.count
    for element in reversed(elements[1:]):
        element.parent.words += element.words
        element.parent.has_headline |= element.has_headline


def _propagate_boilerplate(tokens: list[Token], elements: list[Element]) -> None:
    """Propagate the boilerplate flag (``is_chrome``) to descendants.

    Page-level wrappers and the article's headline are never boilerplate, regardless of their names.
    """
    _count_words(tokens, elements)
    headline = next((e for e in elements if e.tag == "h1" and e.in_article), None)
    main = next((e for e in elements if e.tag == "main"), None)
    wrappers = set(
        _get_ancestors(
            next((e for e in _get_ancestors(headline) if e.tag == "article"), main)
        )
    )
    for element in elements[1:]:
        has_main_content = (
            element.has_headline and 2 * element.words > elements[0].words
        )
        is_wrapper = (
            has_main_content or element in wrappers or element.tag in _ROOT_TAGS
        )
        element.is_chrome |= element.parent.is_chrome
        element.is_chrome &= not is_wrapper and element is not headline


def _find_article_element(
    tokens: list[Token], elements: list[Element]
) -> Element | None:
    """Return the headline's content container, or None if there is none below the page root."""
    _count_words((token for token in tokens if token.is_visible_text), elements)
    min_words = _ARTICLE_WORD_RATIO * elements[0].words
    containers = {}
    for element in elements:
        is_container = element.tag == "article" or element.words >= min_words
        containers[element] = element if is_container else containers[element.parent]

    def find_containers(tag: str) -> list[Element]:
        return [
            containers[e.parent] for e in elements if e.tag == tag and not e.is_chrome
        ]

    candidates = [
        e
        for e in find_containers("h1") or find_containers("h2")[:1]
        if e.tag not in _ROOT_TAGS
    ]
    preferred = [e for e in candidates if e.in_article] or candidates[-1:]
    return max(preferred, key=lambda e: e.words, default=None)


def tokenize_page(page: str) -> list[Token]:
    """Tokenize a page and assign each token a scoring feature.

    A feature combines the token type ("word" or "tag"), its location relative to the article, and
    its kind. Only standalone links, such as menu entries, count as links; those in a sentence don't.
    """
    tokens, elements = _parse_html(page)
    _propagate_boilerplate(tokens, elements)
    article = _find_article_element(tokens, elements)
    for element in elements[1:]:
        element.in_story = element is article or element.parent.in_story
        if element.tag in _INLINE_TAGS:
            element.words = element.parent.words

    for token in tokens:
        element = token.element
        token_type = "tag" if token.text is None else "word"
        location = "story" if element.in_story else "beside" if article else "unplaced"
        if element.is_chrome:
            kind = "chrome"
        elif element.role == "link" and not element.words:
            kind = "link"
        elif token_type == "tag":
            kind = _TAG_KINDS.get(element.tag, "container")
        else:
            kind = "heading" if element.role == "heading" else "text"
        token.feature = f"{token_type} {location} {kind}"
    return tokens


def iter_text_blocks(tokens: Iterable[Token]) -> Iterator[tuple[str, list[Token]]]:
    """Yield the whitespace-normalized text and the tokens of each non-empty block."""
    for is_inline, block in groupby(
        tokens, lambda t: t.text is not None or t.element.tag in _INLINE_TAGS
    ):
        block = list(block)
        parts = (
            t.text if t.is_visible_text else " " * (t.element.tag == "br")
            for t in block
        )
        if is_inline and (text := " ".join("".join(parts).split())):
            yield text, block
