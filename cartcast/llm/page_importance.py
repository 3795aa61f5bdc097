"""Score a page's subtrees against its site style tree and filter out boilerplate."""

from collections.abc import Mapping
from typing import NamedTuple

from cartcast.llm.html_tree import PROSE_TAGS, Element, Page

MIN_IMPORTANCE = 0.35

# Fraction of a subtree's importance that comes from its content rather than its own presentation.
_ATTENUATION = 0.9

# Tags, and words in class names, ids and roles, that indicate boilerplate around an article.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_BOILERPLATE_NAMES = set(
    "[hidden] ad ads advert advertisement banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies footer header masthead menu nav navbar"
    " navigation newsletter notice popup promo related replies share sidebar social sponsor"
    " sponsored subscribe".split()
)
_ARTICLE_TAGS = {"article", "main"}
_STRUCTURE_TAGS = PROSE_TAGS | {"dl", "ol", "table", "td", "th", "tr", "ul"}


class StyleNode(NamedTuple):
    """Statistics for a style tree node: the number of distinct pages that contain it, and the
    entropy (0 to 1) of its child layout and of its own text across those pages."""

    pages: int
    presentation: float
    content: float


_SINGLE_PAGE_NODE = StyleNode(1, 1.0, 1.0)


def get_main_text(
    page: Page, tree: Mapping[int, StyleNode], min_importance: float
) -> str:
    """Return the text blocks that score at least `min_importance`, in page order, one per line."""
    importance = compute_subtree_importance(page, tree)
    return "\n".join(
        text for element, text in page.blocks if importance[element] >= min_importance
    )


def compute_subtree_importance(
    page: Page, tree: Mapping[int, StyleNode]
) -> dict[Element, float]:
    """Compute each element's composite importance, from 0 (fixed template) to 1 (unique content).

    Two heuristics adjust the entropy scores. Comments and rotating ads vary as much as articles
    do, so elements marked up as boilerplate, or outside a declared article, score 0. Within an
    article, plain paragraphs, headings and lists score at least as high as their parent, so that
    a recurring heading is not dropped from the text.
    """
    char_counts, h1_ancestors = _compute_subtree_sizes(page)
    boilerplate, in_article = _find_semantic_regions(page, char_counts, h1_ancestors)
    has_article = any(element in in_article for element, _ in page.blocks)

    importance = {}
    weighted_chars = dict.fromkeys(page.elements, 0.0)
    for element in reversed(page.elements):
        node = tree.get(element.path, _SINGLE_PAGE_NODE)
        own_chars = sum(map(len, element.texts))
        if element in boilerplate or has_article and element not in in_article:
            importance[element] = 0.0
            continue
        if own_chars:
            non_link_ratio = 1 - min(element.linked_chars / own_chars, 1)
            # Smooth the entropy so that text must repeat on several pages to count as a template.
            content_score = non_link_ratio * (
                node.content + (1 - node.content) / node.pages**2
            )
            weighted_chars[element] += own_chars * content_score
        else:
            content_score = weighted_chars[element] / max(char_counts[element], 1)
        style_weight = 1 - _ATTENUATION if element.children else 0
        importance[element] = (
            style_weight * node.presentation + (1 - style_weight) * content_score
        )
        if element.parent:
            weighted_chars[element.parent] += weighted_chars[element]

    for element in page.elements:
        if element in in_article and element.parent not in in_article:
            importance[element] = 1.0
        elif (
            element in in_article
            and element.tag in _STRUCTURE_TAGS
            and not element.names
        ):
            importance[element] = max(importance[element], importance[element.parent])
    return importance


def _compute_subtree_sizes(page: Page) -> tuple[dict[Element, int], set[Element]]:
    """Return each subtree's character count and the set of elements with an `<h1>` descendant."""
    char_counts = dict.fromkeys(page.elements, 0)
    h1_ancestors = set()
    for element in reversed(page.elements):
        char_counts[element] += sum(map(len, element.texts))
        if element.parent:
            char_counts[element.parent] += char_counts[element]
            if element.tag == "h1" or element in h1_ancestors:
                h1_ancestors.add(element.parent)
    return char_counts, h1_ancestors


def _find_semantic_regions(
    page: Page, char_counts: Mapping[Element, int], h1_ancestors: set[Element]
) -> tuple[set[Element], set[Element]]:
    """Return the boilerplate elements, and the remaining elements inside a declared article."""
    boilerplate, in_article = set(), set()
    root, *elements = page.elements
    for element in elements:
        markers = _BOILERPLATE_NAMES.intersection(element.names) | _BOILERPLATE_TAGS & {
            element.tag
        }
        if element.parent in in_article:
            markers.discard("header")
        # Page wrappers, such as a "page-with-sidebar" div or a page-wide form, are not boilerplate.
        wraps_page = (
            element in h1_ancestors and 2 * char_counts[element] > char_counts[root]
        )
        if (
            element.parent in boilerplate
            or markers
            and not (wraps_page and element.tag != "header")
        ):
            boilerplate.add(element)
        elif element.parent in in_article or element.tag in _ARTICLE_TAGS:
            in_article.add(element)
    return boilerplate, in_article
