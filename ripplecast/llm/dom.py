"""Parse HTML into a tree of block-level elements and their text blocks. Tolerates arbitrarily malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption address".split()
)
MAIN_TAGS = frozenset(["article", "main"])
# Layout containers. Without a class or an id, they can only be distinguished by position.
_CONTAINER_TAGS = frozenset("div section table tr td th center".split())
_BOILERPLATE_TAGS = frozenset("nav aside header footer form menu dialog".split())
_CONTROL_TAGS = frozenset("button label svg object video audio canvas".split())
_BLOCK_TAGS = (
    PROSE_TAGS
    | MAIN_TAGS
    | _CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | frozenset("details summary fieldset hgroup".split())
)
_CHILDLESS_TAGS = frozenset(
    "area base col embed img input link meta source track wbr html head body".split()
)
# Maps each element with an optional end tag to the open elements that its start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Boilerplate levels inferred from markup: no signal, possible boilerplate, explicit boilerplate, not displayed.
PLAIN, HINTED, DECLARED, HIDDEN = range(4)
# Words in a class, id or role that explicitly mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement breadcrumb breadcrumbs complementary consent contentinfo footer masthead nav
    navbar newsletter pagination popup promo sidebar sponsored toolbar widget""".split()
)
# Ambiguous words that content also uses (e.g. share-price). DECLARED only when alone or combined with layout words.
_BOILERPLATE_HINT_WORDS = frozenset(
    """advertising banner comment comments cookie cookies menu modal navigation notice related replies responses share
    social sponsor subscribe""".split()
)
_LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box button buttons container content entry form inner item items link
    links list main page panel post posts reader section site stories thread top user wrap wrapper""".split()
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template|iframe|select)(?=[\s>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names such as has-sidebar or tag-social describe the page rather than the element they are set on.
_STATE_NAME = re.compile(r"(?<![\w-])(?:has|with|no|is|tag|category)[-_][\w-]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Node:
    """All elements of a page that share a DOM path. ``key`` is a hash of the host and that path."""

    key: int
    parent: int
    tag: str
    is_named: bool = False
    suspicion: int = PLAIN
    children: list[str] = field(default_factory=list)


@dataclass(frozen=True, slots=True)
class Block:
    node: int
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    """An unclosed element on the parser stack. Inline boilerplate gets no node of its own and its text is dropped."""

    tag: str
    node: int
    muted: int = PLAIN


class Page:
    """A parsed page with ``nodes`` (parents first) and text ``blocks`` (in document order).

    Block text has HTML entities decoded and whitespace collapsed.
    """

    def __init__(self, markup: str, host: str) -> None:
        self.nodes = [Node(_node_key(host, 0), 0, "html")]
        self.blocks = []
        self._positions, self._siblings = {}, Counter()
        self._open = [_OpenElement("html", 0)]
        self._open_tags = Counter()
        self._parts = []
        self._link_chars = 0
        self._in_link = False
        self._after_break = False

        leading_text, *tokens = _MARKUP.split(markup)
        self._add_text(leading_text)
        for slash, tag, attributes, text in zip(
            tokens[1::5], tokens[2::5], tokens[3::5], tokens[4::5]
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._open[-1].muted:
            text = html.unescape(text)
            self._parts.append(text)
            self._link_chars += self._in_link * len(text)
            self._after_break &= text.isspace()

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(self._open[-1].node, text, min(self._link_chars, len(text)))
                )
            self._parts, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif tag == "hr" or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag not in _CHILDLESS_TAGS and not attributes.endswith("/"):
            element_level = (
                HIDDEN
                if tag in _CONTROL_TAGS
                else _classify_element(tag, attributes)[1] if attributes else PLAIN
            )
            if (
                level := max(element_level, self._open[-1].muted)
            ) >= DECLARED or self._open_tags[tag]:
                self._push(
                    _OpenElement(
                        tag, self._open[-1].node, level if level >= DECLARED else PLAIN
                    )
                )

    def _start_block(self, tag: str, attributes: str) -> None:
        """Open a block-level element.

        It inherits the level of any enclosing inline boilerplate, unless it implicitly closes a paragraph around both.
        """
        self._end_block()
        while self._open_tags["p"] or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()
        _, parent, inherited_level = self._open[-1]
        names, element_level = (
            _classify_element(tag, attributes) if attributes else ("", PLAIN)
        )
        label = f"{tag}.{names}" + "!" * inherited_level
        self.nodes[parent].children.append(label)
        if tag in _CONTAINER_TAGS and not names:
            self._siblings[parent, tag] += 1
            label += str(self._siblings[parent, tag])
        node_index = self._positions.setdefault((parent, label), len(self.nodes))
        if node_index == len(self.nodes):
            is_article_header = tag == "header" and any(
                self._open_tags[main_tag] for main_tag in MAIN_TAGS
            )
            level = max(
                element_level,
                inherited_level,
                (
                    DECLARED
                    if tag in _BOILERPLATE_TAGS and not is_article_header
                    else PLAIN
                ),
            )
            self.nodes.append(
                Node(
                    _node_key(label, self.nodes[parent].key),
                    parent,
                    tag,
                    bool(names),
                    level,
                )
            )
        self._push(_OpenElement(tag, node_index))

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self._end_block()
            self._in_link = False
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def _push(self, element: _OpenElement) -> None:
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _pop(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag


def _node_key(label: str, parent_key: int) -> int:
    return xxhash.xxh3_64_intdigest(label.encode(), parent_key) >> 1


def _classify_element(tag: str, attributes: str) -> tuple[str, int]:
    """Return an element's normalized class, id and role names, and its boilerplate level.

    Digits are stripped because they vary between pages. Heading ids are ignored because they are just link anchors
    that repeat the heading text.
    """
    attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    if (
        "hidden" in attrs
        or "true" in attrs.get("aria-hidden", "")
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    ):
        return "hidden", HIDDEN
    raw_names = " ".join(
        attrs.get(name, "")
        for name in ("class", "id", "role")
        if name != "id" or tag not in HEADING_TAGS
    )
    word_sets = [
        {word.lower() for word in _NAME_WORD.findall(name)}
        for name in _STATE_NAME.sub("", raw_names).split()
    ]
    return ".".join(sorted(set().union(*word_sets))), max(
        map(_boilerplate_level, word_sets), default=PLAIN
    )


def _boilerplate_level(words: set[str]) -> int:
    if words & _BOILERPLATE_WORDS:
        return DECLARED
    if words & _BOILERPLATE_HINT_WORDS:
        return HINTED if words - _BOILERPLATE_HINT_WORDS - _LAYOUT_WORDS else DECLARED
    return PLAIN
