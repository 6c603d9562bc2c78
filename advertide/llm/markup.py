"""Parse possibly malformed HTML into text blocks, each with its chain of enclosing elements."""

import html
import re
from collections import Counter
from dataclasses import dataclass

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that structure text content, as opposed to page layout.
TEXT_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure header hgroup li ol p pre "
    "summary table tbody td tfoot th thead tr ul".split()
)
LAYOUT_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form html main menu nav section".split()
)
BLOCK_TAGS = TEXT_TAGS | LAYOUT_TAGS

_LINE_BREAK_TAGS = BLOCK_TAGS | {"br", "hr"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "b big code em font head i s small strong sub sup tt u".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys((*HEADINGS, "p"), HEADINGS),
}

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | (?P<end>/)?(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    tag: str
    attributes: str
    parent: "Element | None"

    def __post_init__(self) -> None:
        is_block = self.parent is None or self.tag in BLOCK_TAGS
        self.block: Element = self if is_block else self.parent.block
        is_link = self.tag == "a" and "href" in self.attributes.lower()
        self.in_link: bool = is_link or (
            self.parent is not None and self.parent.in_link
        )


# The text fragments between two block boundaries, each paired with its innermost element.
Block = list[tuple[Element, str]]


def parse_html(page: str) -> tuple[list[Element], list[Block]]:
    """Return elements (parents first) and blocks in document order, skipping scripts and styles."""
    current = Element("", "", None)
    elements, blocks, open_tags = [current], [[]], Counter()

    def close_tag(tag: str) -> None:
        nonlocal current
        closed_tag = None
        while closed_tag != tag:
            closed_tag, current = current.tag, current.parent
            open_tags[closed_tag] -= 1
            if closed_tag in BLOCK_TAGS and blocks[-1]:
                blocks.append([])

    position = 0
    for match in _MARKUP.finditer(page):
        if match.start() > position:
            blocks[-1].append((current, page[position : match.start()]))
        position = match.end()
        tag = (match["tag"] or "").lower()
        if tag in _LINE_BREAK_TAGS and blocks[-1]:
            blocks.append([])
        if not tag or tag in _VOID_TAGS or tag in _IGNORED_TAGS:
            continue
        if match["end"]:
            if open_tags[tag]:
                close_tag(tag)
        elif tag in BLOCK_TAGS or tag == "a" or not match["rest"].endswith("/"):
            while tag in BLOCK_TAGS and current.block.tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                close_tag(current.block.tag)
            current = Element(tag, match["rest"], current)
            elements.append(current)
            open_tags[tag] += 1
    blocks[-1].append((current, page[position:]))
    return elements, blocks


def to_plain_text(source: str) -> str:
    """Decode HTML character references and collapse whitespace to single spaces."""
    if "&#" in source:
        source = _OVERLONG_REFERENCE.sub(r"&#\1", source)
    return " ".join(html.unescape(source).split())
