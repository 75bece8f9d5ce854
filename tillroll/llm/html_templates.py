"""Infer each host's page template from equivalence classes of tokens (Arasu and Garcia-Molina, 2003).

Tokens that a template emits together occur equally often on every page, so they share an *occurrence vector*. Large,
frequent equivalence classes are validated on every page: a valid class has a consistent token order and always lies
in the same gap of the same parent class. The nested valid classes form the template, and any text between their
tokens is slot content.
"""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.html_pages import CONTAINER_TAGS, Page
from tillroll.llm.steps import stored
from tillroll.llm.words import Columns, map_texts
from tillroll.operators.skew import lookup_join

# A class is frequent if it appears on at least this number and this fraction of a host's distinct pages. A host
# therefore has at most five times as many frequent tokens as its average page has tokens.
MIN_PAGES = 4
FREQUENT_TOKEN_THRESHOLD = 0.2
# Text is part of the template if it appears on this fraction of pages, or if its labelled element always contains it.
FIXED_TEXT_THRESHOLD = 0.8
# A slot that rotates through boilerplate, such as adverts, is also part of the template. At least this fraction of
# its prose must come from texts that appear in that slot on multiple pages.
ROTATING_TEXT_THRESHOLD = 0.8

_TOKEN_LIST_TYPE = pa.list_(
    pa.struct(
        {
            "token": pa.int64(),
            "owner": pa.int64(),
            "is_text": pa.bool_(),
            "has_own_element": pa.bool_(),
            "count": pa.int32(),
            "prose": pa.int64(),
        }
    )
)
_TOKEN_COLUMNS_SCHEMA = """sequence array<bigint>, tokens array<struct<
    token: bigint, owner: bigint, is_text: boolean, has_own_element: boolean, count: int, prose: bigint>>"""
_CLASS_NESTING_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "class": pa.int64(),
        "parent": pa.int64(),
        "shape": pa.int64(),
    }
)
_TEMPLATE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "slots": pa.map_(pa.int64(), pa.float64()),
        "fixed": pa.list_(pa.int64()),
    }
)
_ROWS_PER_BATCH = 256


def infer_templates(pages: DataFrame) -> DataFrame:
    """Infer templates from pages with ``host`` and ``text`` columns. Duplicate pages count once.

    Returns one row per host that has a template. ``fixed`` lists the tokens of the template's fixed texts and the
    roles of boilerplate-only slots. ``slots`` maps each template element's role to the average number of prose
    characters that pages insert into it.
    """
    tokenised = map_texts(
        pages.filter(F.col("host").isNotNull()), _tokenise, _TOKEN_COLUMNS_SCHEMA
    )
    distinct_pages = stored(
        tokenised.withColumn("page", F.xxhash64("sequence")).dropDuplicates(
            ["host", "page"]
        )
    )
    members = _find_class_members(distinct_pages)
    class_by_token = F.map_from_entries(F.collect_list(F.struct("token", "class")))
    host_classes = members.groupBy("host").agg(class_by_token.alias("classes"))
    class_nesting = lookup_join(
        distinct_pages.select("host", "sequence"), stored(host_classes), "host"
    ).mapInArrow(
        _compute_class_nesting, "host string, class bigint, parent bigint, shape bigint"
    )
    is_valid = (F.count("shape") == F.count("*")) & (F.min("shape") == F.max("shape"))
    class_validity = class_nesting.groupBy("host", "class").agg(
        is_valid.alias("is_valid"), F.min("parent").alias("parent")
    )
    annotated = members.join(class_validity, ["host", "class"])
    by_host = annotated.groupBy("host").agg(
        F.collect_list(F.struct(*annotated.drop("host").columns)).alias("members")
    )
    return stored(
        by_host.mapInArrow(
            _build_templates,
            "host string, slots map<bigint, double>, fixed array<bigint>",
        )
    )


def nest_classes(
    sequence: list[int], class_by_token: dict[int, int]
) -> dict[int, tuple[int | None, int | None]]:
    """Map each class on a page to its parent class and a hash of its token order and gap (None if invalid)."""
    classified = [
        (token, class_by_token[opening])
        for token in sequence
        if (opening := max(token, ~token)) in class_by_token
    ]
    occurrences = defaultdict(list)
    for token, class_id in classified:
        occurrences[class_id].append(token)
    orders = {
        class_id: list(dict.fromkeys(tokens))
        for class_id, tokens in occurrences.items()
    }
    valid = {
        class_id
        for class_id, order in orders.items()
        if occurrences[class_id] == order * (len(occurrences[class_id]) // len(order))
    }

    # The stack holds the currently open classes, each with its most recent token.
    stack, gaps = [(None, 0)], defaultdict(set)
    for token, class_id in classified:
        if class_id not in valid:
            continue
        if token == orders[class_id][0]:
            gaps[class_id].add(stack[-1])
        else:
            while (open_class := stack.pop()[0]) != class_id:
                valid.discard(open_class)
        if token != orders[class_id][-1]:
            stack.append((class_id, token))

    nesting = dict.fromkeys(occurrences, (None, None))
    for class_id in valid:
        if len(gaps[class_id]) == 1:
            ((parent, preceding_token),) = gaps[class_id]
            nesting[class_id] = parent, hash((preceding_token, *orders[class_id]))
    return nesting


def _tokenise(html_texts: pa.Array) -> Columns:
    sequences, token_lists = [], []
    for page in map(Page, html_texts.to_pylist()):
        content_blocks = [block for block in page.blocks if block.is_content]
        prose_by_element, counts, prose_totals = (
            page.prose(content_blocks),
            defaultdict(int),
            defaultdict(int),
        )
        for element in page.elements:
            key = element.role, element.parent and element.parent.role, False, False
            counts[key] += 1
            prose_totals[key] += prose_by_element[element]
        for block in content_blocks:
            key = (
                block.token,
                block.element.role,
                True,
                bool(block.element.label or block.element.name in CONTAINER_TAGS),
            )
            counts[key] += 1
            prose_totals[key] += block.prose
        sequences.append(page.tokens)
        token_lists.append(
            [(*key, count, prose_totals[key]) for key, count in counts.items()]
        )
    return {
        "sequence": pa.array(sequences, pa.list_(pa.int64())),
        "tokens": pa.array(token_lists, _TOKEN_LIST_TYPE),
    }


def _find_class_members(distinct_pages: DataFrame) -> DataFrame:
    """Return the tokens of large, frequent classes. A class is identified by a hash of its occurrence vector.

    The hash is aggregated incrementally over pages, so the vectors are never collected, regardless of host size. An
    element counts as two tokens: its start tag and its end tag.
    """
    occurrences = distinct_pages.select("host", "page", F.inline("tokens"))
    token_stats = occurrences.groupBy(
        "host", "token", "owner", "is_text", "has_own_element"
    ).agg(
        F.bit_xor(F.xxhash64("page", "count")).alias("class"),
        F.count("*").alias("support"),
        F.sum("prose").alias("prose"),
    )
    recurring = stored(token_stats.filter("support > 1"))
    page_counts = distinct_pages.groupBy("host").agg(F.count("*").alias("pages"))
    boilerplate = (
        recurring.filter("has_own_element")
        .groupBy("host", F.col("owner").alias("token"))
        .agg(F.when(F.count("*") > 1, F.sum("prose")).alias("stock_prose"))
    )
    is_frequent = F.col("support") >= F.greatest(
        FREQUENT_TOKEN_THRESHOLD * F.col("pages"), F.lit(MIN_PAGES)
    )
    frequent = (
        lookup_join(recurring, stored(page_counts), "host")
        .filter(is_frequent)
        .join(boilerplate, ["host", "token"], "left")
    )
    classes = frequent.groupBy("host", "class", "support", "pages").agg(
        F.sum(F.when(F.col("is_text"), 1).otherwise(2)).alias("size"),
        F.expr(
            "collect_list(struct(token, owner, is_text, has_own_element, prose, stock_prose)) AS tokens"
        ),
    )
    is_everywhere = F.col("support") >= FIXED_TEXT_THRESHOLD * F.col("pages")
    large_classes = classes.filter((F.col("size") > 1) | is_everywhere)
    return stored(
        large_classes.select(
            "host",
            "class",
            "support",
            is_everywhere.alias("is_everywhere"),
            F.inline("tokens"),
        )
    )


def _compute_class_nesting(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for pages in _iter_row_lists(batches):
        nesting_rows = {
            (page["host"], class_id, *nesting)
            for page in pages
            for class_id, nesting in nest_classes(
                page["sequence"], dict(page["classes"])
            ).items()
        }
        yield pa.RecordBatch.from_pylist(
            [dict(zip(_CLASS_NESTING_SCHEMA.names, row)) for row in nesting_rows],
            _CLASS_NESTING_SCHEMA,
        )


def _build_templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for hosts in _iter_row_lists(batches):
        templates = [
            {"host": host["host"], **_build_host_template(host["members"])}
            for host in hosts
        ]
        yield pa.RecordBatch.from_pylist(templates, _TEMPLATE_SCHEMA)


def _build_host_template(members: list[dict]) -> dict:
    """Build a host's template by traversing its valid classes top-down and subtracting fixed text from the slots."""
    children = defaultdict(set)
    for member in members:
        if member["is_valid"]:
            children[member["parent"]].add(member["class"])
    reachable, frontier = set(), children[None]
    while frontier:
        reachable |= frontier
        frontier = {child for parent in frontier for child in children[parent]}

    by_token = {member["token"]: member for member in members}
    elements = [
        member
        for member in members
        if not member["is_text"] and member["class"] in reachable
    ]
    boilerplate_slots = (
        slot
        for slot in elements
        if (slot["stock_prose"] or -1) >= ROTATING_TEXT_THRESHOLD * slot["prose"]
    )
    # Map each fixed token to the element to subtract it from and its prose length.
    fixed = {slot["token"]: (slot, slot["stock_prose"]) for slot in boilerplate_slots}
    if 2 * sum(prose_chars for _, prose_chars in fixed.values()) > max(
        member["prose"] for member in members
    ):
        # Text that makes up most of a host's prose is not boilerplate: the host serves each article on several pages.
        fixed.clear()
    for text in (
        member
        for member in members
        if member["is_text"] and member["class"] in reachable
    ):
        element = by_token[text["owner"]]
        is_fixed = (
            text["is_everywhere"]
            or text["has_own_element"]
            and element["class"] == text["class"]
        )
        if is_fixed and text["owner"] not in fixed:
            fixed[text["token"]] = element, text["prose"]
    for element, prose_chars in fixed.values():
        while element:
            element["prose"] -= prose_chars
            element = by_token.get(element["owner"])
    return {
        "slots": [
            (slot["token"], slot["prose"] / slot["support"]) for slot in elements
        ],
        "fixed": list(fixed),
    }


def _iter_row_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_BATCH):
            yield batch.slice(offset, _ROWS_PER_BATCH).to_pylist()
