"""Parse possibly malformed HTML into a tree of block and text tokens for wrapper induction."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

TEXT = "#text"
PLAIN = "plain"
ARTICLE = "article"
MAIN = "main"
HEADER = "header"
CLUTTER = "clutter"

# HTML tags grouped by parsing behaviour. All other tags are inline and do not split a text run.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = "iframe noscript script style svg template textarea title".split()
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
# Open elements that each start tag implicitly closes. Every block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags and class/id/role keywords that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer "
    "gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
# Class name prefixes that indicate a state or topic rather than a role, e.g. "has-sidebar".
_QUALIFIERS = frozenset(("category", "has", "no", "tag", "with", "without"))

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?][^>]*>?)",
    re.DOTALL,
)
_SKIPPED_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE) for tag in _SKIPPED_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    r"class|id\s*=|role|itemprop|hidden|style", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Token:
    """A block element with `children`, or a text run whose index in the page is `number`."""

    label: str
    role: str = PLAIN
    children: list[Token] = field(default_factory=list)
    text: str = ""
    number: int = 0
    link_chars: int = 0


def parse_page(html: str) -> Token:
    """Parse a page into a token tree, decoding HTML entities and collapsing whitespace."""
    parser, pos = _PageParser(), 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        if markup.start() > pos:
            parser.add_text(html[pos : markup.start()])
        pos = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        if not tag or (tag := tag.lower()) in _DOCUMENT_TAGS:
            continue
        if is_end_tag:
            parser.close(tag)
        elif tag not in _SKIPPED_END_TAG_PATTERNS:
            parser.open(tag, attributes)
        elif not attributes.endswith("/"):
            end_match = _SKIPPED_END_TAG_PATTERNS[tag].search(html, pos)
            pos = end_match.end() if end_match else len(html)
    parser.add_text(html[pos:])
    parser.end_run()
    return parser.root


class _PageParser:
    def __init__(self):
        self.root = Token("page")
        self._tags, self._blocks = [""], [self.root]
        self._open = dict.fromkeys(_BLOCK_TAGS, 0)
        self._run: list[str] = []
        self._runs = self._link_chars = 0
        self._in_link = False
        # The inline tag whose text is suppressed, its nesting depth, and its parent block's level.
        self._muted_by = ""
        self._muted_depth = 0
        self._muted_level = 0

    def add_text(self, raw_text: str) -> None:
        if not self._muted_depth:
            self._run.append(
                _decode_entities(raw_text) if "&" in raw_text else raw_text
            )
            self._link_chars += len(self._run[-1]) * self._in_link

    def end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                link_chars = min(self._link_chars, len(text))
                self._blocks[-1].children.append(
                    Token(TEXT, PLAIN, [], text, self._runs, link_chars)
                )
                self._runs += 1
            self._run, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_run()
            while self._tags[-1] == "p" or self._tags[-1] in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._leave()
            block = Token(*_get_label_and_role(tag, attributes))
            self._blocks[-1].children.append(block)
            self._blocks.append(block)
            self._tags.append(tag)
            self._open[tag] += 1
        elif tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._run.append(" ")
        elif self._muted_depth:
            self._muted_depth += tag == self._muted_by
        elif _get_label_and_role(tag, attributes)[1] == CLUTTER:
            self._muted_by, self._muted_depth, self._muted_level = (
                tag,
                1,
                len(self._tags),
            )
        elif tag == "a":
            self._in_link = True

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_run()
            if self._open[tag]:
                while self._leave() != tag:
                    pass
        elif self._muted_depth:
            self._muted_depth -= tag == self._muted_by
        elif tag == "a":
            self._in_link = False

    def _leave(self) -> str:
        if len(self._tags) <= self._muted_level:
            self._muted_depth = 0
        self._in_link = False
        self._blocks.pop()
        self._open[self._tags[-1]] -= 1
        return self._tags.pop()


def _decode_entities(raw_text: str) -> str:
    try:
        return unescape(raw_text)
    except ValueError:
        # Python rejects integers with thousands of digits, which are invalid code points anyway.
        return unescape(re.sub(r"&#\d{100,};?", "�", raw_text))


def _get_label_and_role(tag: str, attributes: str) -> tuple[str, str]:
    """Return an element's alignment label and role, ignoring digits in its attributes."""
    attrs, keywords, label = {}, (), tag
    if attributes and _RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        names = " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
        name_parts = [
            [part.lower() for part in _NAME_PART_PATTERN.findall(name)]
            for name in names
        ]
        keywords = {
            word
            for parts in name_parts
            if parts and parts[0] not in _QUALIFIERS
            for word in parts
        }
        # Heading ids are generated from the heading text, so they do not indicate a role.
        if tag[0] == "h" and tag[1:].isdigit() and "class" not in attrs:
            keywords = ()
        label = " ".join((tag, *sorted(keywords)))
        if "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")):
            return f"{label} hidden", CLUTTER
    if tag in _BOILERPLATE_TAGS or not _BOILERPLATE_KEYWORDS.isdisjoint(keywords):
        return label, CLUTTER
    if tag == "header" or "header" in keywords:
        return label, HEADER
    if tag == "article" or attrs.get("role") == "article":
        return label, ARTICLE
    return label, MAIN if tag == "main" or attrs.get("role") == "main" else PLAIN
