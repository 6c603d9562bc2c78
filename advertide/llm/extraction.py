"""Extract the main text of web pages using tag-path ratios.

Article blocks share a root-to-leaf tag path and, unlike menus and notices, are long and punctuated.
Text length and punctuation counts are therefore aggregated per path and converted to ratios, which
are smoothed across related paths, combined into one score and compared with the page's best path
(based on Wu et al., "Web news extraction via path ratios", 2013). Text whose markup identifies it
as boilerplate is removed first. The job runs in a single scan with no shuffle.
"""

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertide.llm.frames import apply_text_udf
from advertide.llm.markup import (
    BLOCK_TAGS,
    HEADINGS,
    TEXT_TAGS,
    Block,
    Element,
    to_plain_text,
    parse_html,
)

THRESHOLD = 0.4

# Weights for smoothing a path's ratios towards those of an adjacent container.
_STRONG_SMOOTHING_WEIGHT = 0.5
_WEAK_SMOOTHING_WEIGHT = 0.2
# Ratio multiplier for paths outside the article, if the page has one.
_OUTSIDE_ARTICLE_WEIGHT = 0.1
# Ratio multiplier for paths in the same container as a headline.
_UNDER_HEADLINE_WEIGHT = 3.0

_NON_TEXT_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs byline comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog footer header "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo recommended related replies reply search share sharing sidebar signup social sponsor "
    "sponsored subscribe tags toolbar widget".split()
)

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_STATE_CLASS = re.compile(r"\b(?:has|no|with|tag|category)-\S+")
_NAME_WORD = re.compile(r"(?:[A-Z]|(?<![a-z0-9]))[a-z0-9]*[a-z]|[A-Z]+(?![a-z])")
_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؟।]")


@dataclass(eq=False)
class TagPath:
    """Text statistics for a tag path. ``container`` is the path of its nearest layout element."""

    tag: str
    parent: "TagPath | None"
    is_layout: bool
    length: int = 0
    link_length: int = 0
    punctuation: int = 0
    holders: set[Element] = field(default_factory=set)

    def __post_init__(self) -> None:
        self.container: TagPath = self if self.is_layout else self.parent.container
        parent_article = self.parent and self.parent.article
        self.article: TagPath | None = (
            self if self.tag in ("article", "main") else parent_article
        )


def _parse_attributes(element: Element) -> dict[str, str]:
    matches = _ATTRIBUTE.findall(element.attributes)
    return {name.lower(): "".join(values) for name, *values in reversed(matches)}


def _find_boilerplate(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Return the elements that are hidden or marked as boilerplate, and their descendants.

    Boilerplate tags and keywords are ignored on wrappers, such as a form around the whole page.
    A wrapper contains either the ``main`` element, or the headline and most of the text.
    """
    text_lengths: Counter[Element] = Counter()
    for block in blocks:
        for element, text in block:
            text_lengths[element] += len(text.strip())
    main_ancestors, headline_ancestors = set(), set()
    for element in reversed(elements):
        text_lengths[element.parent] += text_lengths[element]
        if element.tag == "main" or element in main_ancestors:
            main_ancestors |= {element, element.parent}
        if element.tag == "h1" or element in headline_ancestors:
            headline_ancestors.add(element.parent)

    boilerplate, in_article = set(), set()
    for element in elements:
        if element.tag in ("article", "main") or element.parent in in_article:
            in_article.add(element)
        if element.parent in boilerplate or element.tag in _NON_TEXT_TAGS:
            boilerplate.add(element)
        elif element.attributes or element.tag in _BOILERPLATE_TAGS:
            attributes = _parse_attributes(element)
            is_wrapper = element in main_ancestors or (
                element in headline_ancestors
                and 2 * text_lengths[element] > text_lengths[elements[0]]
            )
            names = (
                set() if is_wrapper else _match_boilerplate_names(element, attributes)
            )
            if _is_hidden(attributes) or names - (
                {"header"} if element in in_article else set()
            ):
                boilerplate.add(element)
    return boilerplate


def _is_hidden(attributes: dict[str, str]) -> bool:
    is_hidden_by_style = bool(_HIDING_STYLE.search(attributes.get("style", "")))
    return (
        is_hidden_by_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _match_boilerplate_names(element: Element, attributes: dict[str, str]) -> set[str]:
    """Return the boilerplate names found in an element's tag, class, id and role.

    Page roots, headings and code are skipped, as their attributes describe topic, not function.
    """
    if element.tag in ("html", "body", *HEADINGS) or element.block.tag == "pre":
        return set()
    names = " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
    words = {word.lower() for word in _NAME_WORD.findall(_STATE_CLASS.sub("", names))}
    return (words & _BOILERPLATE_KEYWORDS) | ({element.tag} & _BOILERPLATE_TAGS)


def _places(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, tuple[TagPath, Element]]:
    """Map each element to its tag path and the layout element that contains its text.

    Each path segment is keyed by a block's tag and classes, plus the id (ignoring numbers) for
    layout elements. A ``div`` or ``td`` with several children and no class or id is keyed by its
    child tags instead.
    """
    child_tags = defaultdict(list)
    for element in elements:
        if element.tag in BLOCK_TAGS:
            child_tags[element.parent.block].append(element.tag)
    for block in blocks:
        if any(text.strip() for _, text in block):
            child_tags[block[0][0].block].append("text")

    path_cache: dict[tuple, TagPath] = {}
    locations = {elements[0]: (TagPath("", None, is_layout=True), elements[0])}
    for element in elements[1:]:
        path, layout_element = locations[element.parent]
        if element.tag in BLOCK_TAGS:
            is_composite = element.tag in ("div", "td") and len(child_tags[element]) > 1
            is_layout = is_composite or element.tag not in TEXT_TAGS
            attributes = _parse_attributes(element)
            names = attributes.get("class", "").split()
            if is_layout:
                names += _NAME_WORD.findall(attributes.get("id", ""))
            child_signature = frozenset(
                child_tags[element] if is_composite and not names else ()
            )
            key = (path, element.tag, child_signature, *names)
            path = path_cache.get(key) or path_cache.setdefault(
                key, TagPath(element.tag, path, is_layout)
            )
            # Paragraphs wrapped in their own div are attributed to the enclosing layout element.
            layout_element = (
                element
                if is_layout and len(child_tags[element]) > 1
                else layout_element
            )
        locations[element] = path, layout_element
    return locations


def _blocks_by_path(html: str) -> list[tuple[TagPath, str]]:
    """Return the path and text of each non-boilerplate block, accumulating per-path statistics."""
    elements, blocks = parse_html(html)
    boilerplate = _find_boilerplate(elements, blocks)
    locations = _places(elements, blocks)
    content_blocks = []
    for block in blocks:
        fragments = [
            (element, source) for element, source in block if element not in boilerplate
        ]
        if text := to_plain_text("".join(source for _, source in fragments)):
            path, layout_element = locations[fragments[0][0]]
            link_text = "".join(
                source for element, source in fragments if element.in_link
            )
            path.length += len(text)
            path.link_length += len(to_plain_text(link_text))
            path.punctuation += len(_PUNCTUATION.findall(text))
            path.holders.add(layout_element)
            content_blocks.append((path, text))
    return content_blocks


def _smooth_ratios(ratios: dict[TagPath, float]) -> dict[TagPath, float]:
    """Smooth ratios so that headings, lists and captions score like the surrounding prose.

    Each path starts from the maximum ratio in its container and is raised towards the best
    neighbouring ratio: in the parent container, a direct child container, or the same article.
    Bare text uses the weak smoothing weight, and only headings use the strong weight for child
    containers.
    """
    container_max = defaultdict(float)
    child_max = defaultdict(float)
    article_max = defaultdict(float)
    for path, ratio in ratios.items():
        container_max[path.container] = max(container_max[path.container], ratio)
        if path.article and path.article.tag == "article":
            article_max[path.article] = max(article_max[path.article], ratio)
    parents = {
        container: container.parent and container.parent.container
        for container in container_max
    }
    for container, parent in parents.items():
        child_max[parent] = max(child_max[parent], container_max[container])

    def smooth(path: TagPath) -> float:
        base_ratio = container_max[path.container]
        outer_gain = (
            max(container_max[parents[path.container]], article_max[path.article])
            - base_ratio
        )
        inner_gain = child_max[path.container] - base_ratio
        return base_ratio + max(
            outer_gain
            * (
                _STRONG_SMOOTHING_WEIGHT
                if path.tag in TEXT_TAGS
                else _WEAK_SMOOTHING_WEIGHT
            ),
            inner_gain
            * (
                _STRONG_SMOOTHING_WEIGHT
                if path.tag in HEADINGS
                else _WEAK_SMOOTHING_WEIGHT
            ),
            0.0,
        )

    return {path: smooth(path) for path in ratios}


def _score_paths(paths: set[TagPath]) -> dict[TagPath, float]:
    """Score paths by the geometric mean of smoothed length and punctuation per layout element."""
    prose_paths = [
        path
        for path in paths
        if 2 * path.link_length <= path.length or path.tag == "h1"
    ]
    has_article = any(path.article for path in prose_paths)
    headline_containers = {path.container for path in prose_paths if path.tag == "h1"}
    lengths, punctuation = {}, {}
    for path in prose_paths:
        weight = _OUTSIDE_ARTICLE_WEIGHT if has_article and not path.article else 1.0
        weight *= (
            _UNDER_HEADLINE_WEIGHT if path.container in headline_containers else 1.0
        )
        lengths[path] = weight * (path.length - path.link_length) / len(path.holders)
        punctuation[path] = weight * (path.punctuation + 1) / len(path.holders)
    lengths, punctuation = _smooth_ratios(lengths), _smooth_ratios(punctuation)
    return {path: math.sqrt(lengths[path] * punctuation[path]) for path in prose_paths}


def extract_main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return the blocks whose path scores at least ``threshold`` times the best, one per line."""
    blocks = _blocks_by_path(html)
    scores = _score_paths({path for path, _ in blocks})
    min_score = threshold * max(scores.values(), default=0.0)
    return "\n".join(
        text for path, text in blocks if path in scores and scores[path] >= min_score
    )


def with_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add or replace ``text`` with the main content extracted from each row's full ``html``.

    The text is empty for null or empty pages, and for pages with only boilerplate or links.
    Unclosed and unmatched tags are tolerated, and all paths with tied scores are kept. Other
    columns pass through unchanged, and duplicate rows are preserved.
    """

    def extract(data: bytes) -> str:
        return extract_main_text(data.decode("utf-8-sig", errors="replace"), threshold)

    return pages.withColumn("text", apply_text_udf(extract, "string", F.col("html")))
