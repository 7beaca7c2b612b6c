"""Extract the main text of web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

An element's density is its characters per tag, scaled down by its proportion of links. The article is the
element with the highest sum of child densities. The lowest density on the path from that element to the
body is the threshold for including further subtrees and for dropping link lists inside the article.
Semantic markup takes precedence: the selection expands to an explicit `article` element, and boilerplate
such as a `nav` counts as link text and is always dropped.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskvane.llm.html_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    parse_page,
)

# Minimum fraction of the core's density sum for another subtree, and of its density for a sibling section.
_MIN_PART_RATIO = 0.5
_MIN_SECTION_RATIO = 1 / 3


def _compute_subtree_stats(elements: list[Element]) -> None:
    """Sum the character, tag and link counts of every subtree, and flag boilerplate.

    A form, or an element with a class such as `has-sidebar`, can also wrap a whole page. These hints are
    therefore ignored for an element that encloses the page's title or all its paragraphs, provided it holds
    most of the text or is the `article`.
    """
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.tags += element.tags + 1
    landmarks = [
        next((e for e in elements if e.tag == tag), elements[0])
        for tag in ("main", "h1")
    ]
    wrappers = {element for landmark in landmarks for element in landmark.path()}
    if paragraphs := [element for element in elements if element.tag == "p"]:
        wrappers |= set(paragraphs[0].path()) & set(paragraphs[-1].path())

    for element in reversed(elements[1:]):
        wraps_page = element in wrappers and (
            2 * element.chars > elements[0].chars or element.tag == "article"
        )
        element.furniture |= element.named_furniture and not wraps_page
        is_link = element.tag == "a" or element.furniture
        if is_link:
            element.link_chars, element.link_tags = element.chars, element.tags
        element.parent.link_chars += element.link_chars
        element.parent.link_tags += element.link_tags + is_link
        element.parent.furniture_chars += (
            element.chars if element.furniture else element.furniture_chars
        )


def composite_density(element: Element, page_link_ratio: float) -> float:
    """Return characters per tag, scaled by a log factor that falls to zero as the share of link text grows."""
    chars = element.chars
    link_chars = element.link_chars
    tags = element.tags or 1
    if chars == link_chars:
        return 0.0
    base = math.log(
        chars / (chars - link_chars) * link_chars + page_link_ratio * chars + math.e
    )
    return (
        chars
        / tags
        * math.log(chars / (link_chars or 1) * tags / (element.link_tags or 1), base)
    )


def _compute_densities(elements: list[Element]) -> None:
    _compute_subtree_stats(elements)
    page_link_ratio = (elements[0].link_chars or 1) / (elements[0].chars or 1)
    for element in elements:
        element.furniture |= bool(element.parent and element.parent.furniture)
        element.density = (
            0.0 if element.furniture else composite_density(element, page_link_ratio)
        )
        if element.parent:
            element.parent.density_sum += element.density
        # Count text directly inside a container as a separate paragraph.
        if element.tag in CONTAINER_TAGS and not element.furniture:
            direct_chars = sum(
                len(item.strip()) for item in element.content if isinstance(item, str)
            )
            element.density_sum += composite_density(
                Element("p", chars=direct_chars), page_link_ratio
            )


def _is_article_continuation(element: Element, core: Element) -> bool:
    """Check whether an element has paragraphs comparable to the core's, shares its markup, or is sibling prose."""
    paragraph_densities = [
        child.density for child in element.children() if child.tag == "p"
    ]
    if (
        len(paragraph_densities) > 1
        and sum(paragraph_densities) >= _MIN_PART_RATIO * core.density_sum
    ):
        return True
    if core.classes and (element.tag, element.classes) == (core.tag, core.classes):
        return True
    parent = core.parent
    if element.parent is not parent or not parent.parent:
        return False
    siblings_have_few_links = (
        10 * (parent.link_chars - core.link_chars) <= parent.chars - core.chars
    )
    is_section = (
        siblings_have_few_links and element.density >= _MIN_SECTION_RATIO * core.density
    )
    return is_section or element.tag == "p" or element.tag in HEADING_TAGS


def _find_article_subtrees(elements: list[Element]) -> tuple[set[Element], float]:
    """Return the subtrees that make up the article, and the density threshold."""
    path = max(elements, key=lambda element: element.density_sum).path()
    threshold = min(element.density for element in path)
    title = next(
        (
            element
            for element in elements
            if element.tag == "h1" and not element.furniture
        ),
        Element("h1"),
    )
    title_ancestors = [
        element
        for element in title.path()
        if element.chars - element.link_chars > 2 * title.chars
    ]
    if articles := [
        element for element in path + title_ancestors if element.tag == "article"
    ]:
        return {articles[0]}, threshold

    core = next(element for element in path if element.tag in CONTAINER_TAGS)
    subtrees = {core}
    ancestors = set(path)
    stack = [elements[0]]
    while stack:
        element = stack.pop()
        if element is core or element.furniture:
            continue
        if element is title:
            subtrees.add(element)
        elif element.density < threshold:
            continue
        elif element not in ancestors and (
            element is title.parent or _is_article_continuation(element, core)
        ):
            subtrees.add(element)
        else:
            stack += element.children()
    return subtrees, threshold


def _is_link_list(element: Element, threshold: float) -> bool:
    chars = element.chars - element.furniture_chars
    link_chars = element.link_chars - element.furniture_chars
    return (
        element.tag in ("div", "ol", "section", "ul")
        and link_chars > 0.75 * chars
        and element.density < threshold
    )


def _iter_text_blocks(
    body: Element, subtrees: set[Element], threshold: float
) -> Iterator[str]:
    """Yield the raw text of each block in `subtrees`, in document order. None on the stack ends a block."""
    block, stack = [], [(body, False)]
    while stack:
        item, in_article = stack.pop()
        if isinstance(item, str):
            if in_article:
                block.append(item)
            continue
        if item is None or item.tag in BLOCK_TAGS:
            yield "".join(block)
            block = []
        if (
            item is not None
            and not item.furniture
            and not (in_article and _is_link_list(item, threshold))
        ):
            if item.tag in BLOCK_TAGS:
                stack.append((None, in_article))
            in_article = in_article or item in subtrees
            stack += [(child, in_article) for child in reversed(item.content)]


def extract_page_text(html: str | None) -> str:
    """Return a page's article text, one line per block, with HTML entities decoded and whitespace collapsed."""
    elements = parse_page(html or "")
    _compute_densities(elements)
    lines = (
        " ".join(block.split())
        for block in _iter_text_blocks(elements[0], *_find_article_subtrees(elements))
    )
    return "\n".join(filter(None, lines))


def _extract_text_batch(pages: pa.Array) -> pa.Array:
    texts = (
        extract_page_text((page.as_py() or b"").decode(errors="replace"))
        for page in pages
    )
    return pa.array(texts, pa.string(), size=len(pages))


def extract_main_text(pages: DataFrame, *, html_col: str = "html") -> DataFrame:
    """Add a `text` column with the result of `extract_page_text` for each page, without a shuffle.

    Null, empty and boilerplate-only pages produce an empty string. Pages are parsed in full, regardless of
    length or nesting depth. Density ties go to the first element, and duplicate rows are preserved.
    """
    return pages.withColumn(
        "text",
        F.arrow_udf(_extract_text_batch, "string")(F.col(html_col).cast("binary")),
    )
