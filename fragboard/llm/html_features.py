"""Block features for the extraction model, based on DOM ancestors, text and page position."""

import re
from collections import Counter
from functools import lru_cache

from fragboard.llm.html_blocks import Block, Element, Page

# Page sections, with the tags, roles and class name tokens that usually identify them.
SECTION_KEYWORDS = {
    "content": "article content entry main post prose story",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toc toolbar",
    "header": "banner header masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "advert": "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment commentlist comments discussion disqus replies reply respond responses",
    "byline": "author bio byline meta share sharing social tags",
}
_SECTION_BY_KEYWORD = {
    keyword: section
    for section, keywords in SECTION_KEYWORDS.items()
    for keyword in keywords.split()
}
_BOILERPLATE_FEATURES = frozenset(
    f"in {section}" for section in SECTION_KEYWORDS if section != "content"
)
_SEMANTIC_TAGS = frozenset(
    "article aside blockquote figure footer form main nav pre table".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_BOILERPLATE_PATTERN = re.compile(
    r"©|cookie|rights reserved|subscribe|sign in|log in|advertis|sponsored"
)
_BOILERPLATE_MAX_CHARS = 300
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?i)(?:\w+ )?(?:comments?|replies|responses)[\W\d]*"
)

# Content root scoring: boilerplate, content and title multipliers, and the inherited weight cap.
_IN_SIDE_PART = 0.02
_IN_CONTENT = 4
_BESIDE_TITLE = 8
_AT_MOST = 64

SectionsByElement = dict[Element, frozenset[str]]


def extract_block_features(page: Page) -> list[list[str]]:
    """Return each block's feature names. Features per block and vocabulary size are bounded."""
    if not page.blocks:
        return []
    sections = _map_element_sections(page)
    content_root = _find_content_root(page, sections)
    headline_idx = _find_headline(page, content_root)
    article = content_root
    while not article.holds(headline_idx):
        article = article.parent
    inherited_features = _compute_inherited_features(
        sections, content_root, headline_idx
    )
    has_article_container = article.tag not in (
        "",
        "html",
        "body",
    ) and article.end - article.first < len(page.blocks)

    features = []
    for idx, block in enumerate(page.blocks):
        text, tag = block.text, block.element.tag[:12]
        if idx == headline_idx and tag.startswith("h"):
            zone = "headline"
        elif content_root.holds(idx):
            zone = (
                "core"
                if content_root in (block.element, block.element.parent)
                else "deep in core"
            )
        else:
            zone = (
                "above"
                if idx < headline_idx
                else "lead" if idx < content_root.first else "below"
            )
            zone += " in story" * (has_article_container and article.holds(idx))
        in_boilerplate = not _BOILERPLATE_FEATURES.isdisjoint(
            inherited_features[block.element]
        )
        zone += ", set apart" * in_boilerplate
        region = "inner" if content_root.holds(idx) and not in_boilerplate else "outer"
        word_count_bin = min((text.count(" ") + 1).bit_length(), 7)
        link_density_bin = (
            (block.link_share > 0) + (block.link_share > 0.4) + (block.link_share > 0.8)
        )
        block_features = [
            f"tag={tag}",
            f"set apart={in_boilerplate}",
            f"zone={zone}",
            f"zone={zone} tag={tag}",
            f"zone={zone} links={link_density_bin}",
            f"links={link_density_bin}",
            f"{region} words={word_count_bin}",
            f"{region} sentence={text[-1] in '.!?。'}",
        ]
        if len(text) <= _BOILERPLATE_MAX_CHARS and _BOILERPLATE_PATTERN.search(
            text.lower()
        ):
            block_features.append(f"{region} stock phrase")
        features.append([*block_features, *inherited_features[block.element]])
    return features


@lru_cache(maxsize=4096)
def _detect_sections(tag: str, names: str) -> frozenset[str]:
    """Return the sections indicated by an element's tag and names.

    More specific sections override ``content``, so ``comment-content`` maps to ``comments`` only.
    """
    tokens = (tag, *map(str.lower, _NAME_TOKEN_PATTERN.findall(names)))
    sections = frozenset(
        _SECTION_BY_KEYWORD[token] for token in tokens if token in _SECTION_BY_KEYWORD
    )
    return sections - {"content"} or sections


def _map_element_sections(page: Page) -> SectionsByElement:
    """Map each element to its `_detect_sections` result, in document order.

    An element that starts with a comments heading is also classified as a comments section.
    """
    sections = {
        element: _detect_sections(element.tag, element.names)
        for element in page.elements
    }
    for idx, block in enumerate(page.blocks):
        tag = block.element.tag
        parent = block.element.parent
        is_leading_heading = tag in ("h2", "h3", "h4") and parent.first == idx
        if is_leading_heading and _COMMENTS_HEADING_PATTERN.fullmatch(block.text):
            sections[parent] = frozenset(["comments"])
    return sections


def _find_content_root(page: Page, sections: SectionsByElement) -> Element:
    """Return the element whose own paragraphs have the most non-link text, weighted by context."""
    weights = {None: 1.0}
    for element, element_sections in sections.items():
        factor = (
            1
            if not element_sections
            else _IN_CONTENT if "content" in element_sections else _IN_SIDE_PART
        )
        weights[element] = min(weights[element.parent] * factor, _AT_MOST)
    scores, title_containers = Counter(), set()
    for block in page.blocks:
        element = block.element
        while (
            element.parent
            and element.end - element.first == 1
            and element.tag != "article"
        ):
            element = element.parent
        score = weights[block.element] * len(block.text) * (1.01 - block.link_share)
        if _repeats_title(page, block):
            title_containers.add(element)
            score /= _BESIDE_TITLE
        if element.tag in ("ul", "ol", "blockquote", "section"):
            scores[element.parent] += 0.7 * score
        scores[element] += score
    return max(
        scores,
        key=lambda element: scores[element]
        * _BESIDE_TITLE ** (element in title_containers),
    )


def _repeats_title(page: Page, block: Block) -> bool:
    return block.element.tag in ("h1", "h2") and page.title.startswith(block.text)


def _find_headline(page: Page, content_root: Element) -> int:
    """Return the block index of the headline.

    Prefers a heading that repeats the page title, then the ``h1`` nearest the content root, and
    falls back to the content root's first block.
    """

    def rank(idx: int) -> tuple[bool, bool, int]:
        is_title = _repeats_title(page, page.blocks[idx])
        return is_title, content_root.holds(idx), -abs(idx - content_root.first)

    heading_indices = (
        idx
        for idx, block in enumerate(page.blocks[: content_root.end])
        if block.element.tag == "h1" or _repeats_title(page, block)
    )
    return max(heading_indices, key=rank, default=content_root.first)


def _compute_inherited_features(
    sections: SectionsByElement, content_root: Element, headline_idx: int
) -> dict[Element | None, frozenset[str]]:
    """Return the features that each element propagates to its descendants.

    A section keyword means something different on an element that wraps the content root (e.g.
    ``has-sidebar``) or contains the headline (e.g. an article's own header), so those cases get
    separate features.
    """
    inherited = {None: frozenset()}
    for element in sections:
        wraps_root = (
            element.first <= content_root.first and content_root.end <= element.end
        )
        relation = (
            "around" if wraps_root else "over" if element.holds(headline_idx) else "in"
        )
        features = [f"{relation} {section}" for section in sections[element]]
        if element.tag in _SEMANTIC_TAGS:
            features.append(f"{relation} <{element.tag}>")
        inherited[element] = (
            inherited[element.parent].union(features)
            if features
            else inherited[element.parent]
        )
    return inherited
