"""Parse a web page into visible text blocks in a single pass, tolerating malformed HTML."""

import html
import re
from collections import Counter
from typing import NamedTuple

# HTML tags grouped by role.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())

# Words in a class, id or role that indicate boilerplate, and full names that indicate main content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies footer gdpr header masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup promo related replies reply share
    sharing side sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
_CONTENT_NAME = re.compile(
    r"(article|entry|main|post|story)([-_]*(body|content|text))?|content"
)
# Names with these words, such as "has-sidebar", describe the surrounding layout, not the element.
_LAYOUT_WORDS = frozenset(
    "category closed enabled has no open tag with without".split()
)

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}
            (?:(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
        | (?P<closes>/)?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
        | !--(?:-?>|.*?(?:--!?>|\Z))
        | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_WORD_CHARACTER = re.compile(r"\w")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_ENTITY = re.compile(r"&#[0-9]{100,};?")

# Bit flags set on an element and inherited by its descendants.
_LINK, _HEADING, _CONTENT, _FURNITURE, _FORM, _INTRO, _HIDDEN = (
    1 << bit for bit in range(7)
)


class Block(NamedTuple):
    """Text between block-level tags, with the markup flags that apply to the majority of it."""

    text: str
    links: int
    link_density: float
    is_heading: bool
    marked_content: bool
    marked_furniture: bool


def extract_text_blocks(page: str) -> list[Block]:
    """Return the page's text blocks in order, with entities decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    for markup in _MARKUP.finditer(page):
        if markup.start() > position:
            parser.read(page[position : markup.start()])
        position = markup.end()
        if markup["closes"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"])
    parser.read(page[position:])
    parser.end_block()
    return parser.blocks


class _Element(NamedTuple):
    tag: str
    block: str
    marks: int


class _BlockParser:
    """Tracks the stack of open elements and buffers the text of the current block."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [_Element("", "", 0)]
        self._depths: Counter[str] = Counter()
        self._runs: list[tuple[str, int]] = []
        self._links = 0

    def read(self, text: str) -> None:
        flags = self._open[-1].marks
        if not flags & _HIDDEN:
            self._runs.append((html.unescape(_OVERLONG_ENTITY.sub("�", text)), flags))

    def open(self, tag: str, attributes: str) -> None:
        parent_block = self._open[-1].block
        if tag in _BLOCK_TAGS:
            closes_sibling = (
                tag in _SIBLING_CLOSED_TAGS and parent_block in _SIBLING_CLOSED_TAGS
            )
            if (
                closes_sibling
                or parent_block == "p"
                or (parent_block in _HEADING_TAGS and tag != "div")
            ):
                self.close(parent_block)
            self.end_block()
        elif tag == "br":
            self.read(" ")
        elif tag == "a":
            self.close("a")
            self._links += 1
        if tag not in _VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
            parent = self._open[-1]
            block = tag if tag in _BLOCK_TAGS else parent.block
            self._open.append(
                _Element(tag, block, _get_element_flags(tag, attributes, parent.marks))
            )
            self._depths[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if self._depths[tag]:
            closed_tag = None
            while closed_tag != tag:
                closed_tag = self._open.pop().tag
                self._depths[closed_tag] -= 1

    def end_block(self) -> None:
        runs, links = self._runs, self._links
        self._runs, self._links = [], 0
        if not runs or not (text := " ".join("".join(run for run, _ in runs).split())):
            return
        # Count only word characters, so separators do not dilute a menu's link density.
        visible_runs = [(run, flags) for run, flags in runs if run.strip()]
        has_mixed_flags = len(
            {flags for _, flags in visible_runs}
        ) > 1 and _WORD_CHARACTER.search(text)
        sizes = [
            (len(_WORD_CHARACTER.findall(run)) if has_mixed_flags else 1, f)
            for run, f in visible_runs
        ]
        total = sum(size for size, _ in sizes)

        def get_flag_ratio(mask: int) -> float:
            return sum(size for size, flags in sizes if flags & mask) / total

        self.blocks.append(
            Block(
                text,
                links,
                link_density=get_flag_ratio(_LINK),
                is_heading=get_flag_ratio(_HEADING) > 0.5,
                marked_content=get_flag_ratio(_CONTENT) > 0.5,
                marked_furniture=get_flag_ratio(_FURNITURE | _FORM | _INTRO) > 0.5,
            )
        )


def _get_element_flags(tag: str, attributes: str, parent_flags: int) -> int:
    attr_flags = (
        _get_attribute_flags(attributes)
        if attributes and tag not in ("html", "body")
        else 0
    )
    if tag == "a":
        return (
            parent_flags | attr_flags | (_LINK if "href" in attributes.lower() else 0)
        )
    if tag in _HEADING_TAGS:
        # The headline is the only part of an article's header that counts as main content.
        return parent_flags & ~_INTRO | attr_flags | _HEADING
    if tag == "main":
        return parent_flags & _HIDDEN | attr_flags & _HIDDEN | _CONTENT
    if tag == "article":
        # Some sites wrap the whole page in a form.
        return parent_flags & ~_FORM | attr_flags | _CONTENT
    if tag == "header" and parent_flags & _CONTENT:
        return parent_flags | attr_flags & _HIDDEN | _INTRO
    if tag == "form":
        return parent_flags | attr_flags | _FORM
    if tag in _BOILERPLATE_TAGS:
        return parent_flags | attr_flags | _FURNITURE
    return parent_flags | attr_flags | (_HIDDEN if tag in _HIDDEN_TAGS else 0)


def _get_attribute_flags(attributes: str) -> int:
    normalised = _CAMEL_CASE_BOUNDARY.sub("-", attributes).lower()
    values = {name: "".join(groups) for name, *groups in _ATTRIBUTE.findall(normalised)}
    flags = (
        _HIDDEN
        if "hidden" in values or _HIDDEN_STYLE.search(values.get("style", ""))
        else 0
    )
    names = " ".join(values.get(key, "") for key in ("class", "id", "role", "itemprop"))
    for name in names.split():
        words = re.findall("[a-z]+", name)
        if _CONTENT_NAME.fullmatch(name):
            flags |= _CONTENT
        elif _LAYOUT_WORDS.isdisjoint(words) and not _BOILERPLATE_WORDS.isdisjoint(
            words
        ):
            flags |= _FURNITURE
    return flags
