"""Main content extraction from web pages using per-host templates.

A template identifies constant text, link-list slots, and the average amount of non-link text in
each slot across the host. The highest-scoring slot is selected as the article, even on pages where
it is short, along with the containers under the same headline. Slots marked up as navigation,
adverts, comments or similar boilerplate are skipped, since text statistics cannot distinguish them
from article content.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import dropwhile, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from ratewake.llm.frames import PassthroughColumns, Columns, map_texts, quoted_col
from ratewake.llm.markup import HEADING_TAGS, Block, Element, Page, parse_page
from ratewake.llm.page_templates import attach_templates, deduce_templates, extract_host

RESULT_COLUMNS = "text string"

_MAX_LINK_DENSITY = 0.6
# Boost the scores of containers that hold the headline or the first few blocks after it.
_LEAD_BLOCKS, _LEAD_WEIGHT = 4, 3


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    url_col: str = "url",
    html_col: str = "html",
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return the ``keep`` columns and article ``text`` for each input row, one line per block.

    Character references are decoded, and whitespace within a block is collapsed to one space.
    ``templates`` is the output of ``deduce_templates``, run on ``pages`` by default. Linked
    headings, links between the article's paragraphs, and text shared by versions of the same
    article are preserved.

    Pages with no URL or no host template use only their own slot statistics. Null or empty HTML
    and pages without an article give empty text. Ties go to the first slot. Duplicate rows get
    identical results, a ``keep`` column named ``text`` is overwritten, and empty input gives
    empty output.
    """
    if templates is None:
        templates = deduce_templates(pages, url_col, html_col)
    passthrough = PassthroughColumns(pages, keep, RESULT_COLUMNS)
    url = quoted_col(url_col)
    html = quoted_col(html_col)
    page_cols = (
        extract_host(url).alias("host"),
        html.alias("html"),
        xxhash64(url, html).alias("page"),
    )
    joined = attach_templates(pages.select(*passthrough.columns, *page_cols), templates)
    inputs = {name: col(name) for name in ("html", "host", "classes", "rare_classes")}
    return passthrough.restore(
        map_texts(joined, inputs, passthrough.aliases, RESULT_COLUMNS, _extract_batch)
    )


@dataclass
class _Slot:
    """Per-occurrence character counts of the variable text directly inside a template element."""

    chars: float
    link_chars: float

    def is_mostly_links(self) -> bool:
        return self.link_chars > _MAX_LINK_DENSITY * max(self.chars, 1)


class _Template:
    """Constant tokens and slots from the given token classes, optionally extending ``base``."""

    def __init__(self, classes: list[dict] | None, base: "_Template | None" = None):
        self.constants: set[int] = set(base.constants) if base else set()
        self.slots: dict[int, _Slot] = dict(base.slots) if base else {}
        self.class_of: dict[int, int] = dict(base.class_of) if base else {}
        for token_class in classes or ():
            count = token_class["occurrences"]
            for token in token_class["tokens"]:
                key = token["token"]
                self.class_of[key] = token_class["class_id"]
                if token["text_in"] is None:
                    self.slots[key] = _Slot(
                        token["chars"] / count, token["link_chars"] / count
                    )
                elif token["is_constant"]:
                    self.constants.add(key)

    def link_lists(self, page: Page) -> set[int]:
        """Return paths with high link density, using page statistics where the host has none."""
        page_slots: dict[int, _Slot] = {}
        for block in page.blocks:
            if block.element.tag != "h1":
                page_slot = page_slots.setdefault(block.element.path, _Slot(0, 0))
                page_slot.chars += len(block.text)
                page_slot.link_chars += block.link_chars
        resolved = {
            path: self.slots.get(path, page_slot)
            for path, page_slot in page_slots.items()
        }
        return {path for path, slot in resolved.items() if slot.is_mostly_links()}


def _extract_batch(batch: pa.RecordBatch) -> Columns:
    templates, texts = {}, []
    for row, (host, html) in enumerate(
        zip(batch["host"].to_pylist(), batch["html"].to_pylist())
    ):
        if host not in templates:
            templates[host] = _Template(batch["classes"][row].as_py())
        rare_classes = batch["rare_classes"][row].as_py()
        template = (
            _Template(rare_classes, templates[host])
            if rare_classes
            else templates[host]
        )
        page = parse_page(html)
        # Fall back to an empty template: an article on all of a host's pages counts as constant.
        blocks = _select_article_blocks(page, template) or _select_article_blocks(
            page, _Template(None)
        )
        texts.append("\n".join(block.text for block in blocks))
    return {"text": texts}


def _select_article_blocks(page: Page, template: _Template) -> list[Block]:
    boilerplate = _find_boilerplate_elements(page)
    link_lists = template.link_lists(page)
    candidates = [block for block in page.blocks if block.element not in boilerplate]
    prose = [block for block in candidates if block.element.path not in link_lists]
    variable = [block for block in prose if block.token not in template.constants]
    blocks = _filter_to_landmark(page, variable, boilerplate)
    if not blocks or _is_constant_article(page, prose, variable):
        return []

    body = _find_main_container(page, blocks, template)
    body_elements = _subtree_elements(page, {body})
    if shared_blocks := _shared_version_blocks(prose, body, body_elements, template):
        blocks = _in_page_order(prose, blocks + shared_blocks)
    article = _with_headline(page, blocks, body, body_elements)
    return _in_page_order(
        candidates,
        article + _find_article_links(article, candidates, link_lists, template),
    )


def _in_page_order(blocks: list[Block], selected: list[Block]) -> list[Block]:
    selected_set = set(selected)
    return [block for block in blocks if block in selected_set]


def _filter_to_landmark(
    page: Page, blocks: list[Block], boilerplate: set[Element]
) -> list[Block]:
    """Return the blocks in a plausible ``<article>`` or ``<main>`` landmark, else all blocks."""
    for tag in ("article", "main"):
        landmarks = {
            element for element in page.elements if element.tag == tag
        } - boilerplate
        landmark_elements = _subtree_elements(page, landmarks)
        landmark_blocks = [
            block for block in blocks if block.element in landmark_elements
        ]
        has_headline = any(block.element.tag == "h1" for block in landmark_blocks)
        if has_headline or (
            len(landmarks) == 1 and 4 * _size(landmark_blocks) > _size(blocks)
        ):
            return landmark_blocks
    return blocks


def _is_constant_article(page: Page, prose: list[Block], variable: list[Block]) -> bool:
    """Return whether an ``<article>`` has a headline, and no headline or article text varies."""
    if any(block.element.tag == "h1" for block in variable):
        return False
    article_elements = _subtree_elements(
        page, {element for element in page.elements if element.tag == "article"}
    )
    has_headline = any(
        block.element.tag == "h1" and block.element in article_elements
        for block in prose
    )
    return has_headline and not any(
        block.element in article_elements for block in variable
    )


def _shared_version_blocks(
    prose: list[Block], body: Element, body_elements: set[Element], template: _Template
) -> list[Block]:
    """Return the main container's constant blocks if the host's pages are versions of one article.

    Pages count as versions if the headline is constant and either belongs to an ``<article>``
    element or accompanies more constant than variable text. If only some pages are versions,
    return the constant blocks in the same token class as their headline.
    """
    constant, variable = [], []
    for block in prose:
        element = block.element
        if element in body_elements or (
            element.tag == "h1" and element.parent is body.parent
        ):
            (constant if block.token in template.constants else variable).append(block)
    headlines = {block.element for block in constant if block.element.tag == "h1"}
    headline_classes = {
        template.class_of.get(block.token)
        for block in variable
        if block.element.tag == "h1"
    }
    if headline_classes or not headlines:
        return [
            block
            for block in constant
            if template.class_of[block.token] in headline_classes
        ]
    has_article_headline = body.tag == "article" and not headlines.isdisjoint(
        body_elements
    )
    return constant if has_article_headline or _size(constant) > _size(variable) else []


def _with_headline(
    page: Page, blocks: list[Block], body: Element, body_elements: set[Element]
) -> list[Block]:
    """Return the body's blocks, extended to include a preceding headline and its section.

    The section runs to the end of the lowest common ancestor of the headline and body. If that is
    the page root and the headline has its own container, like a site title, it ends with the body.
    """
    positions = [i for i, block in enumerate(blocks) if block.element in body_elements]
    article = blocks[positions[0] : positions[-1] + 1]
    headline_positions = [
        i for i in range(positions[-1] + 1) if blocks[i].element.tag == "h1"
    ]
    if not headline_positions or headline_positions[-1] >= positions[0]:
        return article
    headline_pos = headline_positions[-1]
    headline = blocks[headline_pos].element
    body_ancestors = set(_ancestors(body))
    common_ancestor = next(
        element for element in _ancestors(headline) if element in body_ancestors
    )
    if common_ancestor.parent or headline.box is None:
        section_elements = _subtree_elements(page, {common_ancestor})
        return [
            block
            for block in blocks[headline_pos:]
            if block.element in section_elements
        ]
    is_adjacent = common_ancestor is body.parent
    return (
        blocks[headline_pos : positions[0] if is_adjacent else headline_pos + 1]
        + article
    )


def _find_article_links(
    article: list[Block],
    candidates: list[Block],
    link_lists: set[int],
    template: _Template,
) -> list[Block]:
    """Return variable links in the article's containers: headings and links between paragraphs."""
    paragraphs = [block for block in article if block.element.tag not in HEADING_TAGS]
    if not paragraphs:
        return []
    containers = {block.element.box for block in paragraphs}
    start, first, last = map(
        candidates.index, (article[0], paragraphs[0], paragraphs[-1])
    )
    if (
        start
        and candidates[start - 1].element.tag in HEADING_TAGS
        and article[0].element.tag != "h1"
    ):
        start -= 1
    return [
        block
        for i, block in enumerate(candidates[start:last], start)
        if block.element.path in link_lists
        and block.token not in template.constants
        and block.element.box in containers
        and block.element.tag != "div"
        and (i > first or block.element.tag in HEADING_TAGS)
    ]


def _size(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def _ancestors(element: Element) -> list[Element]:
    """Return the element's ancestors, from its parent to the root."""
    ancestors = []
    while element := element.parent:
        ancestors.append(element)
    return ancestors


def _subtree_elements(page: Page, roots: set[Element]) -> set[Element]:
    """Return ``roots`` and all their descendants."""
    subtree = set(roots)
    for element in page.elements if roots else ():
        if element.parent in subtree:
            subtree.add(element)
    return subtree


def _find_boilerplate_elements(page: Page) -> set[Element]:
    """Return the elements marked up as boilerplate, including their descendants.

    A form, or an element with a name like ``has-sidebar``, may wrap the whole page, so the hint is
    ignored on elements that contain the main landmark, or a headline and most paragraph text.
    """
    paragraph_chars = Counter()
    contains_h1 = set()
    contains_main = set()
    for block in page.blocks:
        paragraph_chars[block.element] += len(block.text) * (block.element.tag == "p")
    for element in reversed(page.elements):
        paragraph_chars[element.parent] += paragraph_chars[element]
        for contains_tag, tag in ((contains_h1, "h1"), (contains_main, "main")):
            if element.tag == tag or element in contains_tag:
                contains_tag.update((element, element.parent))
    wrappers = contains_main | {
        element
        for element in contains_h1
        if 2 * paragraph_chars[element] > paragraph_chars[None]
    }
    return _subtree_elements(
        page, {element for element in page.elements if element.surrounding} - wrappers
    )


def _find_main_container(
    page: Page, blocks: list[Block], template: _Template
) -> Element:
    """Return the container with the most non-link text, using template averages where available.

    Paragraphs, lists and tables count towards their enclosing container, and everything inside an
    ``<article>`` counts towards that article. Repeated containers also roll up, but are averaged
    so that a long comment thread does not outweigh the article itself.
    """
    path_counts = Counter(element.path for element in page.elements)
    containers, weights = {}, {}
    for element in page.elements:
        parent_container = containers.get(element.parent)
        is_container = element.is_box
        count = path_counts[element.path]
        if parent_container is None or (
            is_container and count == 1 and parent_container.tag != "article"
        ):
            containers[element], weights[element] = element, 1.0
        else:
            containers[element] = parent_container
            weights[element] = 1 / count if is_container else weights[element.parent]

    non_link_chars = Counter()
    for block in blocks:
        non_link_chars[block.element] += len(block.text) - block.link_chars
    scores = Counter()
    for element, chars in non_link_chars.items():
        slot = template.slots.get(element.path)
        expected_chars = slot.chars - slot.link_chars if slot else chars
        scores[containers[element]] += weights[element] * expected_chars
    lead_blocks = islice(
        dropwhile(lambda block: block.element.tag != "h1", blocks), _LEAD_BLOCKS
    )
    for lead_container in {containers[block.element] for block in lead_blocks}:
        scores[lead_container] *= _LEAD_WEIGHT
    return max(scores, key=scores.get)
