"""Extract the main text of web pages from the main content slot of each host's template."""

from collections.abc import Iterator, Mapping, Set

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.arrays import extend_schema
from tillroll.llm.html_pages import CONTAINER_TAGS, Element, Page
from tillroll.llm.html_templates import infer_templates
from tillroll.llm.words import slice_batches
from tillroll.operators.skew import lookup_join, ensure_parallelism

# The main slot search descends into a container that scores at least DOMINANCE_RATIO times as high as any alternative.
# The score is the prose length, multiplied by LANDMARK_WEIGHT for each landmark tag (``h1``, ``article``, ``main``).
DOMINANCE_RATIO = 1.5
LANDMARK_WEIGHT = 4


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each row of ``page_id``, ``url`` and ``html``.

    Removes the host's template text (:mod:`html_templates`) and all slots except the main one. Scripts, styles, forms,
    link lists and elements marked as menus, adverts, notices or comments are removed wherever they appear. Character
    references are decoded, whitespace within a block is collapsed to a single space, and blocks are joined with a
    blank line in document order.

    Null or empty HTML produces empty text, and long or malformed pages are parsed in full. A page without a template
    (its URL is null or has no host, or its host has too few pages) is scored on its own prose. Duplicate rows are
    preserved, null ids are allowed, and an empty input gives an empty result. Tied slots are both kept.
    """
    host_col = F.nullif(
        F.lower(
            F.regexp_extract("url", r"^(?:[\w+.-]+:)?//(?:[^/?#]*@)?([^/?#:]*)", 1)
        ),
        F.lit(""),
    )
    html_df = pages_df.select(
        "page_id",
        "url",
        host_col.alias("host"),
        F.make_valid_utf8("html").alias("text"),
    )
    joined_df = lookup_join(
        ensure_parallelism(html_df),
        infer_templates(html_df.select("host", "text")),
        "host",
        "left",
    )
    return joined_df.mapInArrow(
        _extract_batches,
        extend_schema(pages_df.select("page_id", "url"), "text string"),
    )


def extract_page_text(
    page: Page, slots: Mapping[int, float], template_tokens: Set[int]
) -> str:
    """Extract the article text of one page using its host's template, which may be empty."""
    content_blocks = [block for block in page.blocks if block.is_content]
    candidates = [
        block
        for block in content_blocks
        if template_tokens.isdisjoint((block.token, block.element.role))
    ]
    # An article duplicated on most of a host's pages is mistaken for template text, which would leave them empty.
    if not candidates and "article" in page.root.landmarks:
        candidates, slots = content_blocks, {}
    prose_lengths, current, selected = page.prose(candidates), page.root, set()
    while current.name != "article" and (
        best_child := _find_dominant_child(current, prose_lengths, slots)
    ):
        if not best_child.landmarks and any(
            child.name == "h1" and prose_lengths[child] for child in current.children
        ):
            # The headline and its sibling paragraphs are part of the article, even though the body is nested deeper.
            selected.update(
                child for child in current.children if child.name not in CONTAINER_TAGS
            )
        current = best_child
    selected.add(current)
    for element in page.elements:
        if element.parent in selected:
            selected.add(element)
    return "\n\n".join(block.text for block in candidates if block.element in selected)


def _find_dominant_child(
    parent: Element, prose_lengths: Mapping[Element, int], slots: Mapping[int, float]
) -> Element | None:
    """Return the child container of ``parent`` that holds the entire article, or ``None``.

    Template slots are scored by their content across the host, so a long comment cannot outweigh a short article.
    """
    children = [child for child in parent.children if prose_lengths[child]]
    scores: dict[int, float] = {}
    for child in children:
        score = (
            slots[child.role]
            if child.role in slots
            else scores.get(child.role, 0) + prose_lengths[child]
        )
        scores[child.role] = (
            score * LANDMARK_WEIGHT ** len(child.landmarks)
            if child.name in CONTAINER_TAGS
            else score
        )
    container_scores = {
        child: scores.pop(child.role)
        for child in children
        if child.name in CONTAINER_TAGS
    }
    if not container_scores:
        return None
    # Compare the best container with each other container, and with all of the parent's remaining text combined.
    best = max(container_scores, key=container_scores.get)
    remaining_score = (
        sum(scores.values())
        + prose_lengths[parent]
        - sum(prose_lengths[child] for child in children)
    )
    if container_scores.pop(best) < DOMINANCE_RATIO * max(
        [remaining_score, *container_scores.values()]
    ):
        return None
    if best.landmarks - {"h1"}:
        return best
    # A single paragraph, or one of several similar sections or rows, is only part of the article.
    similar_count = sum(
        (child.name, child.label) == (best.name, best.label) for child in children
    )
    is_paragraph = not best.children and best.role not in slots
    is_section = similar_count > 1 and (
        best.name == "section"
        or not best.landmarks
        and (best.label or best.name == "tr")
    )
    return None if is_paragraph or is_section else best


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        templates, texts = {}, []
        for row, (host, markup) in enumerate(
            zip(batch["host"].to_pylist(), batch["text"].to_pylist())
        ):
            if host not in templates:
                templates[host] = dict(batch["slots"][row].as_py() or ()), set(
                    batch["fixed"][row].as_py() or ()
                )
            texts.append(extract_page_text(Page(markup), *templates[host]))
        yield batch.select(["page_id", "url"]).append_column("text", pa.array(texts))
