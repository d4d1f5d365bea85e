"""Tokenize an HTML page into block tags and text runs, tolerating malformed markup."""

import html
import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from typing import NamedTuple

import xxhash

# Blocks that hold body text, and blocks that group other blocks. All other tags are inline.
_TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup "
    "legend li ol p pre summary ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form header html main menu nav section "
    "table tbody td tfoot th thead tr".split()
)

# Elements without an end tag, and elements whose content is boilerplate rather than article text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav object select svg".split()
)

# Keywords in class names, ids and roles that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related share sidebar social sponsor sponsored "
    "subscribe".split()
)

# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_TAGS_CLOSED_BY_BLOCK = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s/>])
             .*?(?:</(?P=raw)\s*>|\Z)
           | (?P<end>/)?(?P<name>[a-z][^\s/>]*)
             (?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
           | [!?][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?"""
)


class TokenKind(IntEnum):
    """Token type. The first three open an element, and the last three are text runs."""

    CONTAINER = 0
    ARTICLE = 1
    TEXT_BLOCK = 2
    END = 3
    TEXT = 4
    HEADLINE = 5
    FURNITURE = 6


class Token(NamedTuple):
    """A tag or text run. ``name`` hashes it with its DOM path; ``weight`` counts non-link chars."""

    name: int
    kind: TokenKind
    weight: int = 0
    text: str = ""


class _Element(NamedTuple):
    tag: str
    path: int
    is_furniture: bool


def _hash(text: str, path: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), path) >> 1


@lru_cache(maxsize=4096)
def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's label among its siblings, and whether it is boilerplate or hidden."""
    values = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    labels = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    label_words = filter(None, (re.findall("[a-z0-9]+", label) for label in labels))
    is_boilerplate = any(
        words[0] not in ("has", "with", "no", "tag", "category")
        and not _BOILERPLATE_KEYWORDS.isdisjoint((words[0], words[-1]))
        for words in label_words
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return (
        re.sub(r"[-_]\d+", "", labels[0]) if labels else ""
    ), is_boilerplate or is_hidden


class _PageTokenizer:
    def __init__(self) -> None:
        self.tokens: list[Token] = []
        self._open = [_Element("", 0, False)]
        self._open_tags: Counter[str] = Counter()
        self._run: list[str] = []
        self._linked_chars = 0
        self._in_link = False
        self._muted_tags: list[str] = []

    def text(self, raw: str) -> None:
        if raw and not self._muted_tags:
            self._run.append(html.unescape(raw))
            self._linked_chars += self._in_link * len(self._run[-1])

    def start(self, tag: str, attributes: str) -> None:
        if tag in _CONTAINER_TAGS or tag in _TEXT_BLOCK_TAGS:
            self._start_block(tag, *_parse_attributes(attributes))
        elif tag in ("br", "hr"):
            self._end_run()
        elif tag not in _VOID_TAGS and attributes[-2:] not in ("/", " /", '"/', "'/"):
            self._in_link |= tag == "a"
            if (
                self._muted_tags
                or tag in _BOILERPLATE_TAGS
                or _parse_attributes(attributes)[1]
            ):
                self._muted_tags += [tag] * (self._muted_tags[-1:] in ([], [tag]))

    def end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._muted_tags[-1:] == [tag]:
            self._muted_tags.pop()
        elif self._open_tags[tag]:
            while self._close() != tag:
                continue

    def finish(self) -> None:
        while len(self._open) > 1:
            self._close()
        self._end_run()

    def _start_block(self, tag: str, label: str, has_boilerplate_marker: bool) -> None:
        self._end_run()
        while self._open[-1].tag in _TAGS_CLOSED_BY_BLOCK.union(
            _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close()
        parent = self._open[-1]
        is_article_header = tag == "header" and self._open_tags["article"] > 0
        has_boilerplate_marker |= tag in _BOILERPLATE_TAGS and not is_article_header
        is_boilerplate = parent.is_furniture or has_boilerplate_marker
        if tag in ("html", "body", "main"):
            label, is_boilerplate = "", False
        self._open.append(
            _Element(tag, _hash(f"<{tag} {label}", parent.path), is_boilerplate)
        )
        self._open_tags[tag] += 1
        kind = TokenKind.TEXT_BLOCK if tag in _TEXT_BLOCK_TAGS else TokenKind.CONTAINER
        self.tokens.append(
            Token(self._open[-1].path, TokenKind.ARTICLE if tag == "article" else kind)
        )

    def _close(self) -> str:
        self._end_run()
        self._muted_tags.clear()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        self.tokens.append(Token(_hash("</", element.path), TokenKind.END))
        return element.tag

    def _end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            element = self._open[-1]
            token_hash = _hash(f">{text}", element.path)
            if element.is_furniture:
                self.tokens.append(Token(token_hash, TokenKind.FURNITURE))
            else:
                kind = TokenKind.HEADLINE if element.tag == "h1" else TokenKind.TEXT
                self.tokens.append(
                    Token(
                        token_hash, kind, max(len(text) - self._linked_chars, 0), text
                    )
                )
        self._run, self._linked_chars = [], 0


def tokenize_page(page: str | None) -> list[Token]:
    """Tokenize a page. Start and end tokens are always balanced, and ``<br>`` ends a text run."""
    page = page or ""
    tokenizer = _PageTokenizer()
    position = 0
    for markup in _MARKUP_PATTERN.finditer(page):
        tokenizer.text(page[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            tokenizer.end(markup["name"].lower())
        elif markup["name"]:
            tokenizer.start(markup["name"].lower(), markup["attributes"])
    tokenizer.text(page[position:])
    tokenizer.finish()
    return tokenizer.tokens
