"""Tokenize possibly malformed HTML into a balanced stream of block elements and text blocks."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

OPEN, TEXT, CLOSE = range(3)
# Label prefix for elements whose markup identifies them as boilerplate, such as menus or ads.
BOILERPLATE_PREFIX = "!"
# Elements nested deeper than this still split text blocks, but emit no OPEN or CLOSE tokens.
MAX_DEPTH = 48

_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
_PAGE_TAGS = frozenset(("html", "head", "body"))
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_ENDS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
} | dict.fromkeys(_HEADINGS, _HEADINGS)

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_COMMENT_WORDS = frozenset(
    "comment comments disqus replies reply respond responses".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related share sharing "
    "sidebar skip social sponsor sponsored subscribe toolbar".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        ((?i:script|style|title|textarea|noscript|template|iframe|svg))(?=[\s/>]){_ATTRIBUTES}
            (?:(?<=/)>|(?:[^<]++|<(?!/(?i:\1)[\s>]))*+[^>]*+>?)
      | (/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})>?
      | !--(?:-?>|.*?(?:-->|\Z))
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"class|id\s*=|role|hidden|style", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

Token = tuple[int, str, int]


def tokenize_html(html: str) -> Iterator[Token]:
    """Yield ``(OPEN, label, 0)``, ``(CLOSE, "", 0)`` and ``(TEXT, text, link_chars)`` tokens.

    Character references are decoded and whitespace is collapsed to single spaces. Inline markup
    is dropped, ``<br>`` ends a block, and missing end tags are inferred.
    """
    stack: list[tuple[str, bool]] = []
    open_counts: Counter[str] = Counter()
    block = _TextBlock()

    def close_element() -> Iterator[Token]:
        tag, is_hidden = stack.pop()
        open_counts[tag] -= 1
        block.n_hiding -= is_hidden
        if len(stack) < MAX_DEPTH:
            yield CLOSE, "", 0

    parts = _MARKUP.split(html.removeprefix("\ufeff"))
    block.add(parts[0])
    for is_end, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        tag = tag and tag.lower()
        if tag in _BLOCK_TAGS:
            yield from block.finish()
            block.end_inline_elements(is_end)
            if not is_end:
                while stack and stack[-1][0] in ("p", *_IMPLIED_ENDS.get(tag, ())):
                    yield from close_element()
                label = _build_label(tag, attributes)
                is_too_deep = len(stack) >= MAX_DEPTH
                stack.append(
                    (tag, is_too_deep and label.startswith(BOILERPLATE_PREFIX))
                )
                open_counts[tag] += 1
                block.n_hiding += stack[-1][1]
                if not is_too_deep:
                    yield OPEN, label, 0
            elif n_before := open_counts[tag]:
                while open_counts[tag] == n_before:
                    yield from close_element()
        elif tag in ("br", "hr"):
            yield from block.finish()
        elif tag:
            block.inline_tag(tag, is_end, attributes)
        if text:
            block.add(text)
    yield from block.finish()
    while stack:
        yield from close_element()


class _TextBlock:
    """Buffer for text since the last block boundary, excluding buttons, inline ads, etc."""

    def __init__(self) -> None:
        self.n_hiding = 0
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._muting: list[str] = []

    def add(self, text: str) -> None:
        if not self._muting and not self.n_hiding:
            self._pieces.append(unescape(text))
            if self._in_link:
                self._link_chars += len(text)

    def inline_tag(self, tag: str, is_end: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_end
        if self._muting:
            if tag == self._muting[0] and is_end:
                self._muting.pop()
            elif tag == self._muting[0]:
                self._muting.append(tag)
        elif not is_end and _build_label(tag, attributes).startswith(
            BOILERPLATE_PREFIX
        ):
            if (
                tag not in _VOID_TAGS
                and tag not in _PAGE_TAGS
                and not attributes.endswith("/")
            ):
                self._muting.append(tag)

    def end_inline_elements(self, is_end: str) -> None:
        self._muting.clear()
        self._in_link &= not is_end

    def finish(self) -> tuple[Token, ...]:
        if not self._pieces:
            return ()
        text = " ".join("".join(self._pieces).split())
        link_chars = self._link_chars
        self._pieces, self._link_chars = [], 0
        return ((TEXT, text, min(link_chars, len(text))),) if text else ()


def _build_label(tag: str, attributes: str) -> str:
    """Build a label from the tag and its class, id and role words, which recur across a site."""
    if not attributes or not _RELEVANT_ATTRIBUTE.search(attributes):
        return BOILERPLATE_PREFIX + tag if tag in _BOILERPLATE_TAGS else tag
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    # Ignore ids on headings and inline elements: they are link anchors, not part of the layout.
    include_id = tag in _BLOCK_TAGS and tag not in _HEADINGS
    names = (
        attrs.get("class", ""),
        attrs.get("id", "") * include_id,
        attrs.get("role", ""),
    )
    words = {word.lower() for word in _NAME_WORD.findall(" ".join(names))}
    if attrs.get("role") in ("main", "article"):
        tag = attrs["role"]
    boilerplate_words = (
        _COMMENT_WORDS if tag in ("main", "article", "h1") else _BOILERPLATE_WORDS
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or not words.isdisjoint(boilerplate_words)
        or "hidden" in attrs
        or _HIDDEN_STYLE.search(attrs.get("style", "")) is not None
    )
    return BOILERPLATE_PREFIX * is_boilerplate + ".".join([tag, *sorted(words)])[:60]
