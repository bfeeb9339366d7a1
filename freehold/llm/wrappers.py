"""Extract the main text of web pages using wrapper induction.

The DOM trees of a host's pages are incrementally aligned with a wrapper tree using simple tree matching
(Yang, 1991; Zhai and Liu, 2005). Nodes with the same text on nearly all pages are treated as template,
and the region with the most variable text is the main content. Large hosts are hash-partitioned into
cohorts that each induce their own wrapper, so every page is used and no task processes an entire large host.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    lit,
    lower,
    pmod,
    regexp_extract,
    xxhash64,
)

from freehold.llm.corpus import each, make_arrow_table_builder, utf8_bytes
from freehold.llm.dom import HEADING_TAGS, PROSE_TAGS, Block, Node, parse_html
from freehold.operators.execution import store
from freehold.operators.joins import salted_lookup

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"

# When more than this many siblings have the same label, they are treated as list items and share a slot.
_MAX_LAYOUT_LENGTH = 6
# Text is constant if it appears in its slot on at least this fraction of the pages.
_CONSTANT_SHARE = 0.9
# Minimum pages needed to classify body text as template, since two articles may share a paragraph by chance.
_PAGES_FOR_BODY = 5
# Score multiplier for regions with a headline or a semantic tag (<article>, <main>).
_LANDMARK_BOOST = 4
_LINK_DENSITY_THRESHOLD = 0.7


def extract_main_text(pages: DataFrame, cohort_pages: int = 64) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text``, with text blocks separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. Pages are never truncated.
    HTML that is null or has no text yields an empty string. Pages whose URL is null or has no host are
    grouped as one host. A host with a single page has no template, so extraction relies on markup alone.
    Duplicate pages are counted once, so their article is not mistaken for template. Rows with null or
    duplicate ids are all returned. Other columns are ignored, and empty input produces no rows.
    """
    url = col("url").cast("string")
    host = lower(regexp_extract(coalesce(url, lit("")), _HOST_PATTERN, 1))
    host_pages = pages.select(
        col("page_id").cast("bigint"),
        url,
        host.alias("host"),
        utf8_bytes("html").alias("html"),
    )
    cohort_counts = host_pages.groupBy("host").agg(
        ceil(count("*") / cohort_pages).alias("cohorts")
    )
    large_hosts = store(cohort_counts.filter(col("cohorts") > 1))

    @arrow_udf("binary")
    def compress_html(html_docs: pa.Array) -> pa.Array:
        return pa.array(
            list(map(zstandard.ZstdCompressor().compress, each(html_docs))), pa.binary()
        )

    schema = "page_id bigint, url string, text string"
    build_table = make_arrow_table_builder(schema)

    def extract_cohort_text(cohort: pa.Table) -> pa.Table:
        cohort = cohort.sort_by("draw")
        html_docs = map(zstandard.ZstdDecompressor().decompress, each(cohort["html"]))
        texts = extract_with_wrapper(
            [parse_html(html.decode(errors="replace")) for html in html_docs]
        )
        return build_table(
            zip(each(cohort["page_id"]), each(cohort["url"]), texts, strict=True)
        )

    return (
        salted_lookup(host_pages, large_hosts, ["host"], "page_id")
        .withColumn("draw", xxhash64("page_id", "url", "html"))
        .withColumns(
            {
                "cohort": pmod("draw", coalesce("cohorts", lit(1))),
                "html": compress_html("html"),
            }
        )
        .groupBy("host", "cohort")
        .applyInArrow(extract_cohort_text, schema)
    )


def extract_with_wrapper(trees: Sequence[Node]) -> list[str]:
    """Induce a wrapper from the DOM trees of one host's pages and return the main text of each page."""
    wrapper = Slot("body", "body")
    aligned_pages = []
    seen = set()
    for tree in trees:
        aligned_pages.append(align(wrapper, [tree]))
        dedup_key = tuple(block.text for node in tree.walk() for block in node.blocks)
        if dedup_key not in seen:
            seen.add(dedup_key)
            for content in aligned_pages[-1].walk():
                content.slot.observe(content, page=len(seen))
    return [
        "\n\n".join(block.text for block in _extract_content_blocks(page))
        for page in aligned_pages
    ]


@dataclass(eq=False)
class Slot:
    """A wrapper tree node with statistics across pages. ``texts`` maps each text to the pages containing it."""

    tag: str
    label: str
    children: list[Slot] = field(default_factory=list)
    pages: set[int] = field(default_factory=set)
    texts: dict[str, set[int]] = field(default_factory=dict)
    elements: int = 0
    chars: int = 0
    linked: int = 0

    def observe(self, content: SlotContent, page: int) -> None:
        self.pages.add(page)
        self.elements += content.elements
        for block in content.blocks:
            self.texts.setdefault(block.text, set()).add(page)
            self.chars += len(block.text)
            self.linked += block.linked

    def walk(self) -> Iterator[Slot]:
        yield self
        for child in self.children:
            yield from child.walk()

    @cached_property
    def constants(self) -> set[str]:
        return {
            text
            for text, pages in self.texts.items()
            if len(pages) >= max(2, _CONSTANT_SHARE * len(self.pages))
        }

    @cached_property
    def body_constants(self) -> set[str]:
        """Template text in the body. Empty if the body is mostly constant, which indicates near-duplicate articles."""
        constant_chars = sum(
            len(text) * len(self.texts[text]) for text in self.constants
        )
        return (
            self.constants
            if len(self.pages) >= _PAGES_FOR_BODY and 2 * constant_chars < self.chars
            else set()
        )

    @cached_property
    def own_mass(self) -> float:
        """Average number of variable, non-link characters per page. Text shared by several pages counts once."""
        variable_chars = sum(len(text) for text in self.texts.keys() - self.constants)
        return (
            variable_chars
            * (1 - self.linked / max(self.chars, 1))
            / max(len(self.pages), 1)
        )

    @cached_property
    def mass(self) -> float:
        """Total ``own_mass`` of the subtree. A list of records, such as comments or teasers, counts as one record."""
        record_masses = [
            child.mass * len(child.pages) / child.elements
            for child in self.listed_records
        ]
        other_masses = (
            child.mass for child in self.children if child not in self.listed_records
        )
        return (
            self.own_mass
            + sum(other_masses)
            + sum(record_masses) / max(len(record_masses), 1)
        )

    @cached_property
    def is_record(self) -> bool:
        """Whether this is a container with multiple fields, such as author and text. Headings do not count as fields."""
        num_fields = sum(
            bool(slot.texts) and slot.tag not in HEADING_TAGS for slot in self.walk()
        )
        return (
            num_fields > 1
            and self.tag in ("div", "li", "article")
            and not self.has_headline
        )

    @cached_property
    def listed_records(self) -> list[Slot]:
        """The child slots that are repeated records."""
        records = [child for child in self.children if child.is_record]
        label_counts = Counter(child.label for child in records)
        return [
            child
            for child in records
            if label_counts[child.label] > 1 or child.elements > len(child.pages)
        ]

    @cached_property
    def has_headline(self) -> bool:
        return any(slot.tag == "h1" for slot in self.walk())

    @cached_property
    def appeal(self) -> float:
        has_landmark = any(
            slot.tag == "main" or (slot.tag == "h1" and not slot.constants)
            for slot in self.walk()
        )
        return (self.mass + 1) * _LANDMARK_BOOST ** (
            has_landmark + (self.tag in ("article", "main"))
        )

    @cached_property
    def is_link_list(self) -> bool:
        link_chars = sum(slot.linked for slot in self.walk())
        total_chars = sum(slot.chars for slot in self.walk())
        return (
            self.tag not in HEADING_TAGS
            and self.tag not in ("p", "td", "th")
            and link_chars > _LINK_DENSITY_THRESHOLD * total_chars
        )


class SlotContent(NamedTuple):
    """One page's content in a slot: the number of ``elements``, their direct ``blocks``, and the child contents."""

    slot: Slot
    elements: int
    blocks: list[Block]
    children: list[SlotContent]

    def walk(self) -> Iterator[SlotContent]:
        yield self
        for child in self.children:
            yield from child.walk()


def align(slot: Slot, nodes: list[Node]) -> SlotContent:
    """Recursively align sibling ``nodes`` with ``slot``, adding new slots for unmatched children."""
    nodes_by_slot: dict[Slot, list[Node]] = {}
    for node in (node for node in nodes if node.children):
        groups = _group_siblings(node)
        matches = match_children(slot, groups)[1]
        insert_index = 0
        for group_index, group in enumerate(groups):
            first_node, matched_slot = group[0], matches.get(group_index)
            if matched_slot is None and (
                first_node.tag in PROSE_TAGS or len(group) > 1
            ):
                matched_slot = next(
                    (
                        child
                        for child in slot.children
                        if child.label == first_node.label
                    ),
                    None,
                )
            if matched_slot is None:
                slot.children.insert(
                    insert_index, matched_slot := Slot(first_node.tag, first_node.label)
                )
            insert_index = slot.children.index(matched_slot) + 1
            nodes_by_slot.setdefault(matched_slot, []).extend(group)
    child_contents = [align(child, group) for child, group in nodes_by_slot.items()]
    return SlotContent(
        slot,
        len(nodes),
        [block for node in nodes for block in node.blocks],
        child_contents,
    )


def _group_siblings(node: Node) -> list[list[Node]]:
    """Return the children in order, grouping same-label paragraphs and list items at their first occurrence."""
    label_counts = Counter(child.label for child in node.children)
    groups = {}
    for child in node.children:
        is_repeating = (
            child.tag in PROSE_TAGS or label_counts[child.label] > _MAX_LAYOUT_LENGTH
        )
        groups.setdefault(child.label if is_repeating else child, []).append(child)
    return list(groups.values())


def match_children(slot: Slot, groups: list[list[Node]]) -> tuple[int, dict[int, Slot]]:
    """Find the best order-preserving match by simple tree matching. Return its score and the slots by group index."""
    scores = [[0] * (len(groups) + 1)]
    for child in slot.children:
        prev_row, row = scores[-1], [0]
        for group_index, group in enumerate(groups):
            row.append(
                max(
                    row[-1],
                    prev_row[group_index + 1],
                    prev_row[group_index] + _tree_similarity(child, group[0]),
                )
            )
        scores.append(row)
    matches = {}
    child = len(slot.children)
    group_index = len(groups)
    while scores[child][group_index]:
        if scores[child][group_index] == scores[child - 1][group_index]:
            child -= 1
        elif scores[child][group_index] == scores[child][group_index - 1]:
            group_index -= 1
        else:
            child, group_index = child - 1, group_index - 1
            matches[group_index] = slot.children[child]
    return scores[-1][-1], matches


def _tree_similarity(slot: Slot, node: Node) -> int:
    """Count the matching nodes of two trees. A node whose text was already observed in the slot counts twice."""
    if slot.label != node.label:
        return 0
    children_score = (
        match_children(slot, _group_siblings(node))[0]
        if slot.children and node.children
        else 0
    )
    return 1 + any(block.text in slot.texts for block in node.blocks) + children_score


def _extract_content_blocks(page: SlotContent) -> list[Block]:
    """Return the content region's blocks in document order, prepending the headline if it precedes the region."""
    region = _drop_comment_sections(_find_content_region(page))
    body_label = max(
        region.walk(), key=lambda content: content.slot.chars - content.slot.linked
    ).slot.label
    blocks = sorted(_iter_non_template_blocks(region, body_label))
    if blocks and not any(content.slot.tag == "h1" for content in region.walk()):
        headlines = [
            block
            for content in page.walk()
            for block in content.blocks
            if content.slot.tag == "h1"
            and block < blocks[0]
            and block.text not in content.slot.constants
        ]
        return sorted(headlines)[-1:] + blocks
    return blocks


def _find_content_region(content: SlotContent) -> SlotContent:
    """Descend into the best-scoring child until the variable text spans several children or an <article> is reached."""
    containers = [
        child for child in content.children if child.slot.tag not in PROSE_TAGS
    ]
    if content.slot.tag == "article" or not containers:
        return content
    best = max(containers, key=lambda child: child.slot.appeal)
    prose_masses = [
        child.slot.mass
        for child in content.children
        if child.slot.tag in PROSE_TAGS - HEADING_TAGS
    ]
    has_continuation = any(
        _is_continuation(best.slot, other.slot)
        for other in containers
        if other is not best
    )
    if (
        has_continuation
        or 3 * (content.slot.own_mass + sum(prose_masses)) > best.slot.appeal
    ):
        return content
    return _find_content_region(best)


def _is_continuation(best: Slot, other: Slot) -> bool:
    """Check whether two sibling containers hold parts of one text. Plain divs must also have comparable content."""
    if other.label != best.label or best.has_headline or best.tag in ("td", "tr"):
        return False
    if best.label != "div" or not best.children:
        return True
    is_plain_prose = all(
        child.tag in PROSE_TAGS and not child.constants for child in other.children
    )
    return bool(other.children) and is_plain_prose and 3 * other.mass > best.mass


def _drop_comment_sections(region: SlotContent) -> SlotContent:
    """Drop containers of repeated records (comments or teasers) if the region has paragraphs of its own."""
    if not any(child.slot.tag == "p" and child.slot.mass for child in region.children):
        return region

    def contains_records(slot: Slot) -> bool:
        return slot in region.slot.listed_records or any(
            descendant.listed_records for descendant in slot.walk()
        )

    content_children = [
        child
        for child in region.children
        if child.slot.tag in PROSE_TAGS or not contains_records(child.slot)
    ]
    return region._replace(children=content_children)


def _iter_non_template_blocks(content: SlotContent, body_label: str) -> Iterator[Block]:
    slot = content.slot
    if not slot.is_link_list:
        template_texts = (
            slot.body_constants
            if slot.label == body_label or slot.tag == "h1"
            else slot.constants
        )
        yield from (
            block for block in content.blocks if block.text not in template_texts
        )
        for child in content.children:
            yield from _iter_non_template_blocks(child, body_label)
