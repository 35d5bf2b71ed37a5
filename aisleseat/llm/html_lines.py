"""Parse an HTML page into lines of text annotated with markup features, using parser events.

A line is the text between two block boundaries, so it does not matter how the source is wrapped.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser


def _parse_name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


HEADINGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
# Elements that group other blocks.
CONTAINERS = _parse_name_set(
    "address article aside body center details dialog div fieldset footer form header html main"
    " menu nav section td"
)
# Elements that start and end a line.
_BLOCK_TAGS = (
    HEADINGS
    | CONTAINERS
    | _parse_name_set(
        "blockquote br caption dd dl dt figcaption figure hgroup hr legend li ol p pre summary"
        " table tbody tfoot th thead tr ul"
    )
)
# Elements without content or an end tag.
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
# Elements whose text is never part of an article.
_NON_CONTENT_TAGS = _parse_name_set(
    "aside audio button canvas datalist dialog footer iframe label menu nav noscript object option"
    " script select style svg template textarea title video"
)
_BOILERPLATE_ROLES = _parse_name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
# Words in a class or id that indicate boilerplate.
_BOILERPLATE_WORDS = _parse_name_set(
    "ad adbox ads adsense adslot advert advertisement advertising adverts aside banner breadcrumb"
    " breadcrumbs comment commentlist comments consent cookie cookies copyright cta disqus foot"
    " footer gdpr masthead menu modal nav navbar navigation newsletter notice overlay pager"
    " pagination popup promo recommended related replies reply respond responses share sharing"
    " sidebar signup social sponsor sponsored subscribe toolbar topbar widget"
)
# Words and patterns in a class or id that indicate an article or its body.
_ARTICLE_WORDS = _parse_name_set("article entry post story")
_BODY_NAME = re.compile(
    r"\b(article|entry|main|post|story)[-_]*(body|content|text)\b", re.I
)
# Modifier classes such as "has-sidebar" or "tag-social" do not identify an element's role.
_MODIFIER_WORDS = _parse_name_set("category has no tag with without")
# Maps a start tag to the tags it implicitly closes when they are the innermost open block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """An HTML element and its classification flags, including inherited ones.

    ``muted`` means its text is discarded during parsing. ``suspect`` marks likely boilerplate that
    may still turn out to wrap the article. ``declared`` means a tag, role, class or id marks the
    element or one of its ancestors as main content.
    """

    tag: str
    parent: Element | None = None
    classes: str = ""
    muted: bool = False
    suspect: bool = False
    declared: bool = False


@dataclass
class Line:
    """A line of ``text`` and its enclosing ``block``. The text is empty if all of it was muted."""

    text: str
    block: Element
    tags: int
    links: int
    link_chars: int


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's lines and blocks, with parent blocks ordered before their children."""
    parser = _LineParser()
    # Browsers treat a marked section as a comment, whereas HTMLParser may reject it.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_line()
    return parser.lines, parser.blocks


class _LineParser(HTMLParser):
    """Stack-based parser that tolerates missing and unmatched end tags, as browsers do."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Element("html")]
        self._open, self._open_blocks = self.blocks[:], self.blocks[:]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._tags = self._links = self._link_chars = 0
        self._has_text = self._article_has_prose = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            if not self._open[-1].muted:
                self.end_line()
            self._close_implied(tag)
        self._tags += 1
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag == "a":
            self._close("a")
            self._links += 1
        element = self._element(tag, {name: value or "" for name, value in attrs})
        if tag == "article" and not self._open_tags[tag]:
            self._article_has_prose = False
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)
            self.blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in ("p", "br") and not self._open[-1].muted:
            self.end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        self._has_text = self._has_text or not data.isspace()
        if not self._open[-1].muted:
            self._pieces.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(" ".join(data.split()))

    def end_line(self) -> None:
        """Flush the current line. If it has no text, carry its tag count over to the next line."""
        if self._has_text:
            text = " ".join("".join(self._pieces).split())
            block = self._open_blocks[-1]
            self.lines.append(
                Line(text, block, self._tags, self._links, self._link_chars)
            )
            self._article_has_prose |= block.tag == "p" and block.parent.tag != "header"
            self._tags = 0
        self._pieces, self._links, self._link_chars, self._has_text = [], 0, 0, False

    def _element(self, tag: str, attrs: dict[str, str]) -> Element:
        parent = self._open[-1]
        role = attrs.get("role", "").lower()
        hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
        hidden = hidden or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
        muted = (
            parent.muted
            or hidden
            or tag in _NON_CONTENT_TAGS
            or role in _BOILERPLATE_ROLES
        )

        is_main = (
            tag == "main" or role == "main" or attrs.get("itemprop") == "articleBody"
        )
        classes = attrs.get("class", "")
        # Ignore heading ids (generated from the text) and classes in code (syntax highlighting).
        names = classes if tag in HEADINGS else f"{classes} {attrs.get('id', '')}"
        in_code = self._open_tags["pre"] or self._open_tags["code"]
        words = set() if in_code or is_main else _extract_name_words(names)
        in_article = parent.declared or not words.isdisjoint(_ARTICLE_WORDS)
        is_page_header = (tag == "header" or "header" in words) and not in_article
        # By HTML convention, an article nested in one that already has prose is a user comment.
        is_comment = (
            tag == "article" and self._open_tags[tag] > 0 and self._article_has_prose
        )
        suspect = (
            tag == "form"
            or is_page_header
            or is_comment
            or not words.isdisjoint(_BOILERPLATE_WORDS)
        )
        if tag not in _BLOCK_TAGS:
            muted = muted or suspect
        has_body_name = attrs.get("id") == "content" or bool(_BODY_NAME.search(names))
        declared = (
            parent.declared
            or is_main
            or tag == "article"
            or has_body_name
            and not suspect
        )
        return Element(tag, self._open_blocks[-1], classes, muted, suspect, declared)

    def _close_implied(self, tag: str) -> None:
        if tag != "br" and self._open_blocks[-1].tag == "p":
            self._close("p")
        while self._open_blocks[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._open_blocks[-1].tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            if self._open[-1] is self._open_blocks[-1]:
                self.end_line()
                self._open_blocks.pop()
            self._open_tags[self._open.pop().tag] -= 1


def _extract_name_words(names: str) -> set[str]:
    name_words = set()
    for name in names.split():
        words = [word.lower() for word in _NAME_WORDS.findall(name)]
        if _MODIFIER_WORDS.isdisjoint(words):
            name_words.update(words)
    return name_words
