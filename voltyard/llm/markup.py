"""A lenient HTML parser that turns a page, even a malformed one, into text blocks and a tree of their containers."""

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML element categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark math nobr
    picture q rp rt ruby s samp select small source span strike strong sub sup svg time tt u var wbr""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = frozenset("blockquote caption dd dt li p pre tbody tfoot thead".split())
LIST_AND_TABLE_TAGS = frozenset("dl ol table td th tr ul".split())
DOCUMENT_TAGS = frozenset("html head body".split())
# Maps each element with an optional end tag to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
    "option": {"option"},
}
IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Tags, ARIA roles and class or id keywords that indicate boilerplate (noise) rather than article content.
NOISE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
NOISE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
NOISE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie cookies
    copyright footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
COMMENT_WORDS = frozenset(
    """comentario comentarios comment commentaire commentaires commenti commento comments disqus kommentar kommentare
    replies reply""".split()
)
# Keywords that indicate article content, and prefixes of modifier names that only describe it, as in ``has-sidebar``.
ARTICLE_WORDS = frozenset("article content entry post story".split())
MODIFIER_WORDS = frozenset("category has no tag topic with without".split())

# Element hints derived from the markup: boilerplate, no hint, main content, a list or table, and a paragraph.
NOISE, PLAIN, MAIN, LISTING, PARAGRAPH = range(5)
# An element's *prior* is the weight of its text: zero for definite noise, low if its class or id suggests noise, and
# half if that name could also describe the article. Site-level evidence can override all but the first.
SURELY, NAMED, DOUBTFUL = 0.0, 0.1, 0.5
# Elements nested deeper than this are flattened into siblings, as browsers do. Their text is preserved.
MAX_DEPTH = 256

_TAG_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
          |(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)
          |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_CLOSING_TAG_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for name in NON_RENDERED_TAGS
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+\d*(?![^\W_A-Z])|[A-Z]+(?![a-z])")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Container:
    """A structural element of the page. Plain paragraphs, list items and headings belong to the enclosing container."""

    parent: int
    name: str
    hint: int
    prior: float = 1.0
    children: list[str] = field(default_factory=list)
    has_title: bool = False


class Block(NamedTuple):
    """A block of text. ``heading`` is the level of the enclosing heading: 1 for a title, or 0 outside any heading."""

    container: int
    text: str
    link_chars: int
    heading: int


class _Element(NamedTuple):
    tag: str
    container: int
    heading: int


class Page:
    """A parsed page with its ``containers`` (parents first), ``blocks`` (in document order) and declared ``language``.

    A block is the text between two block-level tags or line breaks, with character references decoded and whitespace
    collapsed to single spaces. Scripts, styles, HTML comments and the title element are excluded.
    """

    def __init__(self, html: str):
        self.containers = [Container(-1, "", PLAIN)]
        self.blocks: list[Block] = []
        self.language: str | None = None
        self._open = [_Element("", 0, 0)]
        self._in_code = False
        self._parts: list[str] = []
        self._link_chars, self._link_holder = 0, None
        self._muted: list[str] = []
        self._read(html)

    def _read(self, html: str) -> None:
        pos = 0
        while tag_match := _TAG_PATTERN.search(html, pos):
            if tag_match.start() > pos:
                self._text(html[pos : tag_match.start()])
            pos = tag_match.end()
            closing_slash, tag, raw_attributes = tag_match.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if tag in NON_RENDERED_TAGS:
                if not closing_slash and not raw_attributes.endswith("/"):
                    closing_match = _CLOSING_TAG_PATTERNS[tag].search(html, pos)
                    pos = closing_match.end() if closing_match else len(html)
            elif tag in INLINE_TAGS:
                self._inline(tag, raw_attributes, bool(closing_slash))
            elif closing_slash:
                self._close(tag)
            else:
                self._start(tag, raw_attributes)
        self._text(html[pos:])
        self._end_block()

    def _text(self, text: str) -> None:
        if not self._muted:
            self._parts.append(
                unescape(
                    _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            )
            # An unclosed link ends when its enclosing element is closed.
            if self._link_holder and any(
                element is self._link_holder for element in self._open
            ):
                self._link_chars += len(text)

    def _inline(self, tag: str, raw_attributes: str, is_closing: bool) -> None:
        """Handle an inline tag without ending the current block. Text in elements marked as noise is skipped."""
        if tag == "a":
            self._link_holder = (
                self._open[-1]
                if not is_closing and "href" in raw_attributes.lower()
                else None
            )
        if tag == "code":
            self._in_code = not is_closing
        if is_closing:
            if tag in self._muted[-1:]:
                self._muted.pop()
        elif tag not in VOID_TAGS and not raw_attributes.endswith("/"):
            if (
                tag in self._muted[-1:]
                or self._describe(tag, raw_attributes)[1] == NOISE
            ):
                self._muted.append(tag)

    def _describe(self, tag: str, raw_attributes: str) -> tuple[str, int, float]:
        """Classify an element. Inside code, class names such as ``comment`` indicate syntax highlighting, not noise."""
        classification = _describe(tag, raw_attributes)
        if classification[1] == NOISE and (
            self._in_code or any(element.tag == "pre" for element in self._open)
        ):
            return _describe(tag, "")
        return classification

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in DOCUMENT_TAGS or tag == "meta":
            self.language = self.language or _parse_declared_language(
                tag, raw_attributes
            )
            return
        if self._within_drawing():
            return
        self._end_block()
        if tag in VOID_TAGS:
            return
        while (
            self._open[-1].tag == "p"
            or tag in IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ())
            or len(self._open) > MAX_DEPTH
        ):
            self._open.pop()
        _, container_index, heading_level = self._open[-1]
        name, hint, prior = self._describe(tag, raw_attributes)
        if tag == "header" and any(
            self.containers[ancestor.container].hint == MAIN for ancestor in self._open
        ):
            _, hint, prior = _describe("div", raw_attributes)
        self.containers[container_index].children.append(name)
        if (
            prior < 1
            or hint == MAIN
            or not (tag in HEADING_TAGS or tag in PROSE_TAGS and name == tag)
        ):
            self.containers.append(Container(container_index, name, hint, prior))
            container_index = len(self.containers) - 1
        self._open.append(
            _Element(
                tag,
                container_index,
                heading_level or (int(tag[1]) if tag in HEADING_TAGS else 0),
            )
        )

    def _close(self, tag: str) -> None:
        if (
            tag in DOCUMENT_TAGS
            or self._within_drawing()
            and all(element.tag != tag for element in self._open)
        ):
            return
        self._end_block()
        for depth in range(len(self._open) - 1, 0, -1):
            if (
                self._open[depth].tag == tag
                or tag in HEADING_TAGS
                and self._open[depth].tag in HEADING_TAGS
            ):
                del self._open[depth:]
                return

    def _within_drawing(self) -> bool:
        """Return whether the parser is inside an ``svg``, ``select`` or ``button``, whose children are not structural."""
        return bool(self._muted) and self._muted[-1] in ("svg", "select", "button")

    def _end_block(self) -> None:
        self._muted.clear()
        self._in_code = False
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            _, container_index, heading_level = self._open[-1]
            self.blocks.append(
                Block(
                    container_index,
                    text,
                    min(self._link_chars, len(text)),
                    heading_level,
                )
            )
            self.containers[container_index].has_title |= heading_level == 1
        self._parts.clear()
        self._link_chars = 0


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes))
    }


def _describe(tag: str, raw_attributes: str) -> tuple[str, int, float]:
    """Return an element's name in the style tree, along with the hint and prior derived from its markup."""
    if not raw_attributes:
        return _classify_element(tag, "", "", "", False)
    attributes = _parse_attributes(raw_attributes)
    hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    return _classify_element(
        tag, *(attributes.get(name, "") for name in ("class", "id", "role")), hidden
    )


@lru_cache(maxsize=10_000)
def _classify_element(
    tag: str, classes: str, identifier: str, role: str, hidden: bool
) -> tuple[str, int, float]:
    # Ignore the ids of headings and inline elements: they are anchors derived from the text and unrelated to layout.
    id_labels = [] if tag in HEADING_TAGS or tag in INLINE_TAGS else identifier.split()
    labels = sorted(classes.split()) + id_labels
    # Strip digits from the name so that post-17 and post-18 map to the same part of the site template.
    name = " ".join([tag, *(re.sub(r"\d+", "", label) for label in labels)])
    if hidden or tag in NOISE_TAGS or role.lower() in NOISE_ROLES:
        return name, NOISE, SURELY
    prior = _prior(labels, id_labels if tag == "section" else [])
    if prior < DOUBTFUL:
        return name, NOISE, prior
    if tag in ("article", "main") or role.lower() in ("article", "main"):
        return name, MAIN, prior
    return (
        name,
        (
            LISTING
            if name in LIST_AND_TABLE_TAGS
            else PARAGRAPH if tag in PROSE_TAGS else PLAIN
        ),
        prior,
    )


def _prior(labels: list[str], topic_labels: list[str]) -> float:
    """Return the minimum weight across an element's labels. ``topic_labels`` are those that may just name its topic."""
    words_by_label = {
        label: [
            word.lower().rstrip("0123456789")
            for word in _NAME_WORD_PATTERN.findall(label)
        ]
        for label in labels
    }
    noise_labels = [
        label
        for label in labels
        if not (NOISE_WORDS | COMMENT_WORDS).isdisjoint(words_by_label[label])
    ]
    has_article_label = any(
        ARTICLE_WORDS.intersection(words_by_label[label])
        for label in labels
        if label not in noise_labels
    )

    def get_label_weight(label: str) -> float:
        if words_by_label[label][0] in MODIFIER_WORDS:
            return DOUBTFUL
        if COMMENT_WORDS.intersection(words_by_label[label]):
            return SURELY
        return DOUBTFUL if has_article_label or label in topic_labels else NAMED

    return min(map(get_label_weight, noise_labels), default=1.0)


def _parse_declared_language(tag: str, raw_attributes: str) -> str | None:
    """Return the primary subtag of the declared language code, such as ``de`` for ``de-AT``."""
    attributes = _parse_attributes(raw_attributes)
    if tag != "meta":
        lang_code = attributes.get("lang") or attributes.get("xml:lang")
    else:
        lang_code = (
            attributes.get("content")
            if attributes.get("http-equiv", "").lower() == "content-language"
            else None
        )
    match = re.match(r"\s*([a-z]{2,3})(?![a-z])", (lang_code or "").lower())
    return match and match[1]
