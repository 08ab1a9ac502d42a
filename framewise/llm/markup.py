"""Tokenize an HTML page into block-level tags and the words of its text blocks."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Block-level elements, void elements, and elements implicitly closed by a sibling of the same type.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li p td th tr".split())

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav object select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu nav navbar navigation "
    "newsletter notice pagination popup promo related replies share sidebar social sponsor "
    "sponsored subscribe".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_NUMBER = re.compile(r"&#[0-9]{100,};?")


class Block(NamedTuple):
    """A text block's token range and DOM context. ``is_furniture`` flags boilerplate."""

    start: int
    stop: int
    parent: int
    in_article: bool
    in_main: bool
    is_furniture: bool
    is_links: bool


class _Element(NamedTuple):
    """An open element and its inherited state. ``depth`` is the nearest block's stack index."""

    name: str = ""
    number: int = 0
    parent: int = 0
    depth: int = 0
    in_article: bool = False
    in_main: bool = False
    in_header: bool = False
    is_furniture: bool = False


def _classify_start_tag(name: str, attributes: str) -> tuple[str, bool, bool, bool]:
    """Return a start tag's token and its article, main content and boilerplate flags."""
    if not attributes:
        return (
            f"<{name} >",
            name == "article",
            name == "main",
            name in _BOILERPLATE_TAGS,
        )
    attrs = {
        key: "".join(value) for key, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    is_article = name == "article" or attrs.get("itemprop") == "articlebody"
    is_main = name == "main" or attrs.get("role") == "main"
    hints = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    # Ignore names such as has-sidebar, which describe the page layout rather than mark boilerplate.
    words = re.findall(
        "[a-z]+", re.sub(r"\b(?:has|with|no|tag|category)[-_]\S*", "", hints)
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    has_keyword = name not in (
        "html",
        "body",
        "main",
    ) and not _BOILERPLATE_KEYWORDS.isdisjoint(words)
    token = f"<{name} {attrs.get('class', '')}>"
    return (
        token,
        is_article,
        is_main,
        name in _BOILERPLATE_TAGS or is_hidden or has_keyword,
    )


class Page:
    """A page parsed into tokens and text blocks. Malformed HTML is tolerated, as in a browser."""

    def __init__(self, source: str):
        self.tokens: list[str] = []
        self.blocks: list[Block] = []
        self._open, self._n_open = [_Element()], Counter()
        self._text, self._linked_chars = [], 0
        position = 0
        for tag in _MARKUP.finditer(source):
            self._add_text(source[position : tag.start()])
            position = tag.end()
            _, is_end_tag, name, attributes = tag.groups()
            if name and is_end_tag:
                self._end(name.lower())
            elif name:
                self._start(name.lower(), attributes)
        self._add_text(source[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        current = self._open[-1]
        is_inline_boilerplate = (
            current.is_furniture and not self._open[current.depth].is_furniture
        )
        if text and not is_inline_boilerplate:
            if "&" in text:
                text = html.unescape(_OVERLONG_NUMBER.sub("�", text))
            self._text.append(text)
            self._linked_chars += len(text) if self._n_open["a"] else 0

    def _end_block(self) -> None:
        text = "".join(self._text).strip()
        if text:
            element = self._open[self._open[-1].depth]
            start = len(self.tokens)
            self.tokens += text.split()
            is_title = element.name in ("h1", "h2") and (
                element.in_article or element.in_main
            )
            is_boilerplate = element.is_furniture or (
                element.in_header and not is_title
            )
            context = (
                element.parent,
                element.in_article,
                element.in_main,
                is_boilerplate,
            )
            is_link_dense = 2 * self._linked_chars > len(text)
            self.blocks.append(Block(start, len(self.tokens), *context, is_link_dense))
        self._text, self._linked_chars = [], 0

    def _close(self, name: str) -> None:
        closed_tag = None
        while closed_tag != name:
            closed_tag = self._open.pop().name
            self._n_open[closed_tag] -= 1

    def _start(self, name: str, attributes: str) -> None:
        token, is_article, is_main, is_boilerplate = _classify_start_tag(
            name, attributes
        )
        if name == "br":
            self._add_text(" ")
        elif name in _BLOCK_TAGS:
            self._end_block()
            self.tokens.append(token)
            enclosing_tag = self._open[self._open[-1].depth].name
            if enclosing_tag == "p" or (
                enclosing_tag == name and name in _OPTIONAL_END_TAGS
            ):
                self._close(enclosing_tag)
        if name in _VOID_TAGS or (name not in _BLOCK_TAGS and attributes.endswith("/")):
            return
        current = self._open[-1]
        tree_position = current.number, current.parent, current.depth
        if name in _BLOCK_TAGS:
            tree_position = len(self.tokens), current.number, len(self._open)
        element = _Element(
            name,
            *tree_position,
            in_article=current.in_article or is_article,
            in_main=current.in_main or is_main,
            in_header=current.in_header or name == "header",
            is_furniture=is_boilerplate or (current.is_furniture and not is_main),
        )
        self._open.append(element)
        self._n_open[name] += 1

    def _end(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_block()
            self.tokens.append(f"</{name} >")
        if self._n_open[name]:
            # Closing an inline element also closes any unclosed block nested inside it.
            for element in reversed(self._open):
                if element.name in _BLOCK_TAGS:
                    self._end_block()
                if element.name == name:
                    break
            self._close(name)
