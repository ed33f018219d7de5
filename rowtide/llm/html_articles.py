"""Main content extraction for web pages, based on the article slots in each host's template."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.frames import as_text, materialize
from rowtide.llm.html_pages import Block, Element, Hint, Page, parse_page
from rowtide.llm.html_templates import Template, infer_templates, hash_layout
from rowtide.operators.skew import broadcast_if_small

_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"
# Score multipliers for containers inside semantic article markup, and for those that follow the headline.
_SEMANTIC_MARKUP_BONUS = 50
_HEADLINE_BONUS = 8
# A list whose fraction of non-link text is below this threshold is treated as a menu.
_MIN_PROSE_SHARE = 0.2


def extract_articles(
    pages: DataFrame,
    *,
    url_column: str = "url",
    html_column: str = "html",
    min_pages: int = 3,
) -> DataFrame:
    """Replace the HTML column of ``pages`` with the extracted article ``text``, overwriting any column of that name.

    Blocks are joined with newlines in document order, with HTML entities decoded and whitespace collapsed. A template
    fragment must appear on at least ``min_pages`` distinct pages of a host, regardless of the host's total page count.
    A page with no such fragment, or with a null URL, is treated as a single slot.

    Pages are parsed in full. Null or empty pages, and pages without an article, yield an empty string. Duplicate rows
    are preserved but cannot form a template on their own. Ties between containers go to the first one.
    """
    host = F.nullif(
        F.lower(F.regexp_extract(as_text(url_column), _HOST_PATTERN, 1)), F.lit("")
    )
    passthrough_columns = [
        name
        for name in pages.columns
        if name.lower() not in (html_column.lower(), "text")
    ]
    html_df = pages.select(
        F.struct(*(pages[f"`{name}`"] for name in passthrough_columns)).alias("others"),
        F.when(host.isNotNull(), F.xxhash64(host)).alias("host"),
        F.nvl(as_text(html_column), F.lit("")).alias("html"),
    )
    tokens_df = materialize(
        infer_templates(html_df.where("host IS NOT NULL AND html <> ''"), min_pages)
    )
    token_struct = F.struct("token", "class", "support", "slot_prose")
    templates_df = materialize(
        tokens_df.groupBy("host", "layout").agg(
            F.collect_list(token_struct).alias("template")
        )
    )

    @F.arrow_udf("long")
    def hash_layout_udf(documents: pa.Array) -> pa.Array:
        return pa.array(
            [hash_layout(parse_page(markup.as_py())) for markup in documents],
            pa.int64(),
        )

    @F.arrow_udf("string")
    def extract_article_udf(
        hosts: pa.Array, layouts: pa.Array, documents: pa.Array, templates: pa.Array
    ) -> pa.Array:
        template_cache, texts = {}, []
        for index, key in enumerate(zip(hosts.to_pylist(), layouts.to_pylist())):
            if key not in template_cache:
                template_cache[key] = Template(templates[index].as_py() or ())
            texts.append(
                extract_article_text(
                    parse_page(documents[index].as_py()), template_cache[key]
                )
            )
        return pa.array(texts, pa.string())

    # Re-parse each page for its layout, because looking it up with a join would shuffle the HTML.
    with_layout_df = html_df.withColumn("layout", hash_layout_udf("html"))
    with_template_df = with_layout_df.join(
        broadcast_if_small(templates_df, tokens_df.count()), ["host", "layout"], "left"
    )
    return with_template_df.select(
        "others.*",
        extract_article_udf("host", "layout", "html", "template").alias("text"),
    )


def extract_article_text(page: Page, template: Template) -> str:
    """Return the text of the slots in the article container, excluding embedded menus and labelled widgets."""
    semantic_regions, template_tokens = _find_semantic_regions(
        page
    ), template.tokens_on(page.tokens)
    content_blocks = _get_blocks_outside(
        page,
        _find_boilerplate(page, semantic_regions, template_tokens),
        range(len(page.blocks)),
    )
    semantic_blocks = [
        block for block in content_blocks.values() if block.element in semantic_regions
    ]
    # If all of a host's pages share an article headline, they are versions of one article, so its text is content.
    if any(
        block.token in template_tokens and block.element.tag == "h1"
        for block in semantic_blocks
    ):
        template_tokens -= {block.token for block in semantic_blocks}
    slots = {
        index: block
        for index, block in content_blocks.items()
        if block.token not in template_tokens
    }
    if not any(
        block.prose or block.element in semantic_regions for block in slots.values()
    ):
        return ""

    headline_index = next(
        (index for index, block in slots.items() if _is_headline(block)), None
    )
    container = _select_best_container(
        slots, headline_index, semantic_regions, template
    )
    region = (
        semantic_regions[container]
        if container in semantic_regions
        and semantic_regions[container].hint is Hint.ARTICLE
        else _expand_to_siblings(container, page)
    )
    article_indices = {index for index in slots if region.start <= index < region.end}
    if (
        headline_index is not None
        and headline_index < region.start
        and all(slots[index].element.tag != "h1" for index in article_indices)
    ):
        article_indices.update(_find_lead_blocks(slots, headline_index, region))
    boilerplate = (
        element
        for element in _find_inline_boilerplate(page, template_tokens, container)
        if region.contains(element) and not element.contains(container)
    )
    article_blocks = _get_blocks_outside(
        page,
        (
            element
            for element in boilerplate
            if headline_index is None
            or not element.start <= headline_index < element.end
        ),
        article_indices,
    )
    return "\n".join(block.text for block in article_blocks.values())


def _get_blocks_outside(
    page: Page, elements: Iterable[Element], indices: Iterable[int]
) -> dict[int, Block]:
    """Return the blocks at ``indices`` that are not inside any of ``elements``, in document order."""
    depth_deltas = [0] * (len(page.blocks) + 1)
    for element in elements:
        depth_deltas[element.start] += 1
        depth_deltas[element.end] -= 1
    depth = list(accumulate(depth_deltas))
    return {index: page.blocks[index] for index in sorted(indices) if not depth[index]}


def _find_semantic_regions(page: Page) -> dict[Element, Element]:
    """Map each element in an article or main region to that region, preferring the outermost article."""
    regions = {}
    for element in page.elements:
        parent_region = regions.get(element.parent)
        if element.hint in (Hint.ARTICLE, Hint.MAIN) and not (
            parent_region and parent_region.hint is Hint.ARTICLE
        ):
            regions[element] = element
        elif parent_region:
            regions[element] = parent_region
    return regions


def _is_headline(block: Block) -> bool:
    """Return whether the block is an ``h1`` with non-link text, which rules out linked site names."""
    return block.element.tag == "h1" and block.prose > 0


def _find_boilerplate(
    page: Page, semantic_regions: dict[Element, Element], template_tokens: set[int]
) -> Iterator[Element]:
    """Yield the elements that the markup identifies as boilerplate.

    Tag and class names can mislead, so there are two exceptions: a header whose headline is a template slot, and a
    wrapper around the article's start that either holds most of the page's prose or is an article with a headline.
    """
    cumulative_prose = [0, *accumulate(block.prose for block in page.blocks)]
    cumulative_headlines = [
        0,
        *accumulate(
            _is_headline(block) and block.token not in template_tokens
            for block in page.blocks
        ),
    ]
    non_empty_elements = [
        element for element in page.elements if element.start < element.end
    ]
    article_start = next(
        (
            element
            for element in non_empty_elements
            if element in semantic_regions or element.tag == "h1"
        ),
        None,
    )
    for element in non_empty_elements:
        parent_region = semantic_regions.get(element.parent)
        has_headline = (
            cumulative_headlines[element.end] > cumulative_headlines[element.start]
        )
        if element.hint is Hint.HEADER:
            is_boilerplate = not parent_region and not (
                has_headline and element.role in template_tokens
            )
        elif element.hint is Hint.FURNITURE or (
            parent_region and element.tag == parent_region.tag == "article"
        ):
            has_most_prose = (
                2 * (cumulative_prose[element.end] - cumulative_prose[element.start])
                > cumulative_prose[-1]
            )
            may_wrap_article = has_most_prose or (
                has_headline and element.tag in ("article", "main")
            )
            is_boilerplate = not (
                may_wrap_article and article_start and element.contains(article_start)
            )
        else:
            is_boilerplate = element.hint is Hint.SILENT
        if is_boilerplate:
            yield element


def _select_best_container(
    slots: dict[int, Block],
    headline_index: int | None,
    semantic_regions: dict[Element, Element],
    template: Template,
) -> Element:
    """Return the top-scoring container, based on its slots' prose length on this page and on average for the host."""
    prose_chars: Counter[Element] = Counter()
    for block in slots.values():
        prose_chars[block.element.holder] += block.prose
    blocks_from_headline = [
        block
        for index, block in slots.items()
        if headline_index is not None and index >= headline_index
    ]
    headline_containers = {block.element.holder for block in blocks_from_headline[:2]}

    def score_container(container: Element) -> float:
        avg_prose_chars = template.slot_prose.get(
            container.role, prose_chars[container]
        )
        bonus = (_SEMANTIC_MARKUP_BONUS if container in semantic_regions else 1) * (
            _HEADLINE_BONUS if container in headline_containers else 1
        )
        return (
            bonus * (prose_chars[container] + 1) ** 0.25 * (avg_prose_chars + 1) ** 0.75
        )

    return max(prose_chars, key=score_container)


def _expand_to_siblings(container: Element, page: Page) -> Element:
    """Expand to the parent if the container is a section or paragraph-like ``div`` with siblings of the same role."""
    parent = container.parent
    if parent and (container.tag == "section" or (container.is_leaf and parent.parent)):
        if (
            sum(
                element.parent is parent and element.role == container.role
                for element in page.elements
            )
            > 1
        ):
            return parent
    return container


def _find_lead_blocks(
    slots: dict[int, Block], headline_index: int, region: Element
) -> list[int]:
    """Return the indices of a headline above the article region and of the blocks after it in its own container."""
    container = slots[headline_index].element.holder
    candidate_indices = (
        [index for index in slots if headline_index <= index < region.start]
        if container.parent
        else [headline_index]
    )
    return [
        index for index in candidate_indices if slots[index].element.holder is container
    ]


def _find_inline_boilerplate(
    page: Page, template_tokens: set[int], container: Element
) -> Iterator[Element]:
    """Yield boilerplate elements that can be nested inside an article.

    These are template elements that are link lists or start with a fixed label, such as "Read more", and lists of
    records, such as comments, that follow the article's last text block.
    """
    cumulative_prose = [0, *accumulate(block.prose for block in page.blocks)]
    cumulative_chars = [0, *accumulate(len(block.text) for block in page.blocks)]
    block_counts = Counter(block.element.holder for block in page.blocks)
    last_article_index = max(
        index
        for index, block in enumerate(page.blocks)
        if block.element.holder.role == container.role
    )
    div_parents = {element.parent for element in page.elements if element.tag == "div"}
    for element in page.elements:
        start, end = element.start, element.end
        if start < end and (element.holder is element or element.tag in ("ol", "ul")):
            is_menu = cumulative_prose[end] - cumulative_prose[
                start
            ] < _MIN_PROSE_SHARE * (cumulative_chars[end] - cumulative_chars[start])
            is_trailing_list = (
                start > last_article_index
                and element in div_parents
                and block_counts[element] <= 1
            )
            if is_trailing_list or (
                element.role in template_tokens
                and (is_menu or page.blocks[start].token in template_tokens)
            ):
                yield element
