"""Article extraction by wrapper induction: infer each host's template from the content its pages share."""

from __future__ import annotations

from collections import Counter
from collections.abc import Generator, Iterable, Iterator
from itertools import dropwhile, groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, expr, lit, sha2, struct, unhex

from platterhouse.llm.frames import pack_rows, unpack_rows
from platterhouse.llm.html_tree import (
    BOILERPLATE_TAGS,
    BOILERPLATE_NAMES,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    TEXT_TAG,
    Node,
    Page,
    walk_preorder,
    parse,
)
from platterhouse.operators.side_tables import SideTable
from platterhouse.storage.scratch import materialize

# A slot is constant if at least this fraction of its values recur on other pages. This also catches rotating notices.
CONSTANT_SHARE = 0.8

# A slot is treated as a menu if more than this fraction of its characters are link text.
LINK_SHARE = 0.6

# The article search descends into a child holding at least this fraction of its parent's variable text.
DOMINANT_SHARE = 0.7

# Pages with the same headline are near-duplicates if at most this fraction of their text differs.
VERSION_SHARE = 0.05

# Maximum length in characters of a label, such as a name, date or widget title.
LABEL_CHARS = 80

# A non-h1 heading counts as the headline if it covers more than this fraction of the page title.
TITLE_SHARE = 0.3

# Number of unmatched siblings allowed in the first alignment attempt. Affects performance only, not results.
_SLACK = 8

# Tags that can form a record (a comment or teaser), and nested tags that do not count as record fields.
_RECORD_TAGS = frozenset({"div", "li", "section", "article"})
_EMBEDDED_CONTENT_TAGS = frozenset({"ul", "ol", "dl", "table", "pre", "figure"})

# Class, id or role tokens that mark any element as a heading.
_HEADING_NAMES = frozenset(
    {"title", "subtitle", "headline", "heading", "subheading", "subhead", "question"}
)

_HEADER_MARKERS = frozenset({"header", "banner"})
_LANDMARKS = frozenset({"article", "main"})

# A token following one of these describes what an element contains rather than what it is, e.g. `has-sidebar`.
_QUALIFIERS = frozenset({"has", "with", "without", "no"})

# A container with content in one of these tags is the article itself. Table rows may be layout only, so are excluded.
_PROSE_TAGS = PARAGRAPH_TAGS - {"tr"} | {TEXT_TAG}

# A tree-matching coroutine. It yields (slot, run) subproblems and receives the score and matched pairs for each.
type _Steps = Generator[tuple[_Slot, _Run], tuple[int, list], tuple[int, list]]


def extract_articles(pages: DataFrame, cohort_pages: int = 64) -> DataFrame:
    """Given `url` and `html` columns, replace `html` with `text`, the article's newline-separated text blocks.

    Each host's distinct pages are hash-partitioned into cohorts of about `cohort_pages`, so a large host spans
    many tasks and every page contributes to its cohort's wrapper; see `extract_host_articles`. A task holds
    one full cohort in memory at a time. Cohorts with many duplicates are deduplicated before extraction, and
    the text is joined back to the original rows.

    Null or empty HTML and pages with no article produce empty text. Long pages are not truncated. Pages
    without a host are processed individually. Duplicate rows are preserved but do not count as evidence of
    a template. Empty input produces empty output, and an existing `text` column is overwritten.
    """
    html_col = coalesce("html", lit(""))
    packed_df = pack_rows(
        pages,
        host=expr("lower(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''))"),
        digest=unhex(sha2(html_col, 256)),
        html=html_col,
    ).withColumn("row", col("row").dropFields("html"))
    digest_counts = materialize(packed_df.groupBy("host", "digest").count())
    cohort_counts = digest_counts.groupBy("host").agg(
        ceil(F.count("*") / cohort_pages).alias("n_cohorts")
    )
    large_hosts = SideTable(cohort_counts.filter("n_cohorts > 1"))

    def assign_cohorts(df: DataFrame) -> DataFrame:
        cohort = expr("pmod(xxhash64(digest), coalesce(n_cohorts, 1))")
        return (
            large_hosts.joined_to(df, ["host"], "left")
            .withColumn("cohort", cohort)
            .drop("n_cohorts")
        )

    duplicate_counts = (
        assign_cohorts(digest_counts)
        .groupBy("host", "cohort")
        .agg(expr("sum(count - 1) AS copies"))
    )
    skewed_cohorts = SideTable(duplicate_counts.filter(f"copies > {cohort_pages}"))
    if not skewed_cohorts.count:
        return unpack_rows(_extract_cohort_texts(assign_cohorts(packed_df)), "text")

    packed_df = skewed_cohorts.joined_to(
        assign_cohorts(packed_df), ["host", "cohort"], "left"
    )
    skewed_df = packed_df.filter("copies IS NOT NULL")
    deduped_df = (
        skewed_df.select("host", "cohort", "digest", "html")
        .distinct()
        .withColumn("row", struct("host", "digest"))
    )
    texts = SideTable(_extract_cohort_texts(deduped_df).select("row.*", "text"))
    joined_df = texts.joined_to(
        skewed_df.select("row", "host", "digest"), ["host", "digest"]
    ).select("row", "text")
    return unpack_rows(
        _extract_cohort_texts(packed_df.filter("copies IS NULL")).union(joined_df),
        "text",
    )


def extract_host_articles(html_pages: Iterable[str]) -> list[str]:
    """Return the article text of each page, given HTML pages from a single host.

    Pages are aligned with the wrapper and merged into it one at a time using simple tree matching (Yang, 1991).
    Slots with constant text are template; those with variable text are content. Ads, menus and comments can
    also vary, so slots are further filtered by markup and link density. Slots outside the article's subtree
    are excluded too, as are record lists such as comments and teasers, unless the pages have no other prose.
    A single page has no constant slots, so only the other heuristics apply.
    """
    wrapper = _Slot(())
    trees = []
    first_by_headline = {}
    for page in map(parse, html_pages):
        tree = _build_run_tree(page)
        wrapper.absorb(tree, _match_trees(wrapper, tree)[1])
        trees.append(tree)

        # Near-duplicate articles share more than the template, so only count values from the first version.
        leaves = tree.leaves()
        blocks = {
            node.text for leaf in leaves if not leaf.furniture for node in leaf.nodes
        }
        headline = (page.title, *(leaf.text for leaf in leaves if leaf.in_headline))
        if headline not in first_by_headline or not _are_near_duplicates(
            blocks, first_by_headline[headline]
        ):
            first_by_headline.setdefault(headline, blocks)
            for leaf in leaves:
                leaf.slot.values[leaf.text] += 1

    constant_slots = {
        slot
        for slot in {leaf.slot for tree in trees for leaf in tree.leaves()}
        if slot.is_constant()
    }
    template = constant_slots | wrapper.listed()
    if template != constant_slots and not any(
        leaf.is_prose()
        for tree in trees
        for leaf in _find_content_leaves(tree, template)
    ):
        template = constant_slots
    texts = [_extract_article_text(tree, template) for tree in trees]
    return (
        texts if any(texts) else [_extract_article_text(tree, set()) for tree in trees]
    )


def _extract_cohort_texts(df: DataFrame) -> DataFrame:
    """Return each `row` with its extracted `text`, independent of row order and batching within a cohort."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, texts = list(batches), {}
        html_by_digest = {
            digest.as_py(): html
            for batch in buffered
            for digest, html in zip(batch["digest"], batch["html"])
        }
        for cohort in (
            [sorted(html_by_digest)]
            if buffered[0]["host"][0].as_py()
            else [[digest] for digest in html_by_digest]
        ):
            texts.update(
                zip(
                    cohort,
                    extract_host_articles(
                        html_by_digest[digest].as_py() for digest in cohort
                    ),
                )
            )
        for batch in buffered:
            text_array = pa.array(
                [texts[digest] for digest in batch["digest"].to_pylist()],
                batch["html"].type,
            )
            yield pa.record_batch([batch["row"], text_array], names=["row", "text"])

    schema = df.select("row", col("html").alias("text")).schema
    return df.groupBy("host", "cohort").applyInArrow(extract, schema)


class _Run:
    """Consecutive nodes on a page that repeat a pattern, such as paragraphs, and map to a single slot."""

    def __init__(
        self, nodes: list[Node], title: str, in_headline: bool = False
    ) -> None:
        self.nodes = nodes
        self.tag = nodes[0].tag
        self.names = nodes[0].names
        self.classes = nodes[0].classes
        self.label = _node_signature(nodes[0])
        self.in_headline = in_headline or _is_headline(nodes[0], title)
        self.text = (
            "\n".join(node.text for node in nodes) if self.tag == TEXT_TAG else ""
        )
        self.opens_title = bool(self.text) and title.startswith(self.text)
        self.children = []
        self.page_leaves = []
        self.first_leaf = 0
        self.furniture = False
        self.in_article = False
        self.slot = None

    def sum_up(self, shapes: dict[Node, tuple | None]) -> None:
        """Aggregate subtree statistics and flag repeated records. Must be called on the children first."""
        self.n_leaves = (self.tag == TEXT_TAG) + sum(
            child.n_leaves for child in self.children
        )
        self.has_wide = len(self.children) > _SLACK or any(
            child.has_wide for child in self.children
        )
        self.chars = len(self.text) + sum(child.chars for child in self.children)
        self.tags = {self.tag}.union(*(child.tags for child in self.children))
        self.has_headline = self.in_headline or any(
            child.has_headline for child in self.children
        )
        self.records = (
            [] if self.has_headline else list(filter(None, map(shapes.get, self.nodes)))
        )
        self.repeats = len(self.records) > 1
        for left, right in pairwise(self.children):
            if left.records and left.records[-1:] == right.records[:1]:
                left.repeats = right.repeats = True

    def is_prose(self) -> bool:
        return not self.in_headline and self.slot.usual_chars() > LABEL_CHARS

    def is_running_text(self) -> bool:
        """Return whether this run's slot typically holds multiple paragraphs, unlike a lead or byline."""
        return (
            self.slot.chars > LABEL_CHARS * self.slot.nodes
            and self.slot.nodes >= 2 * self.slot.pages
        )

    def leaves(self) -> list[_Run]:
        return self.page_leaves[self.first_leaf : self.first_leaf + self.n_leaves]

    def mark_furniture(self, page_chars: int) -> None:
        """Flag boilerplate, exempting the article's own header and any form or container wrapping the article."""
        names = (
            name
            for previous, name in pairwise(("", *self.names))
            if previous not in _QUALIFIERS
        )
        markers = BOILERPLATE_NAMES.intersection(names) | BOILERPLATE_TAGS.intersection(
            [self.tag]
        )
        is_article_header = (
            self.in_article and "h1" in self.tags and markers <= _HEADER_MARKERS
        )
        is_large = "article" in self.tags or 2 * self.chars > page_chars
        contains_article = (
            is_large
            if "h1" in self.tags
            else self.tag == "form" and self.chars == page_chars
        )
        is_container = "main" in self.tags or (
            contains_article and not markers & _HEADER_MARKERS
        )
        self.furniture |= bool(markers) and not is_article_header and not is_container
        for child in self.children:
            child.furniture, child.in_article = (
                self.furniture,
                self.in_article or self.tag in _LANDMARKS,
            )


class _Slot:
    """A node in the wrapper tree that tracks the text values seen at its position across pages."""

    def __init__(self, label: tuple, classes: str = "") -> None:
        self.label = label
        self.classes = classes
        self.children = []
        self.values = Counter()
        self.pages = self.nodes = self.records = self.chars = self.linked = 0
        self.repeats = self.has_headline = False

    def absorb(self, run: _Run, pairs: list) -> None:
        """Merge a page's run into this slot. Children unmatched in `pairs` become new slots, preserving order."""
        stack = [(self, run, pairs)]
        while stack:
            stack += _Slot._take(*stack.pop())

    def _take(self, run: _Run, pairs: list) -> Iterator[tuple[_Slot, _Run, list]]:
        """Merge a single run and yield (slot, child run, matched pairs) for each of its children."""
        run.slot = self
        self.pages += 1
        self.nodes += len(run.nodes)
        self.records += len(run.records)
        self.repeats |= run.repeats
        self.has_headline |= run.has_headline
        self.chars += len(run.text)
        self.linked += sum(node.linked for node in run.nodes)
        matches = {
            run_idx: (slot_idx, child_pairs) for slot_idx, run_idx, child_pairs in pairs
        }
        merged, next_slot_idx = [], 0
        for child_idx, child in enumerate(run.children):
            slot_idx, child_pairs = matches.get(child_idx, (None, []))
            if slot_idx is None:
                merged.append(_Slot(child.label, child.classes))
            else:
                merged += self.children[next_slot_idx : slot_idx + 1]
                next_slot_idx = slot_idx + 1
            yield merged[-1], child, child_pairs
        self.children = merged + self.children[next_slot_idx:]

    def is_constant(self) -> bool:
        repeated_count = sum(count for count in self.values.values() if count > 1)
        return (
            repeated_count > 0
            and repeated_count >= CONSTANT_SHARE * self.values.total()
        )

    def usual_chars(self) -> int:
        return self.chars // self.pages

    def listed(self) -> set[_Slot]:
        """Return the slots in record lists, including containers that hold only such a list and a label.

        Records need only repeat on one page, so a single comment on another page is detected too.
        """
        slots = list(walk_preorder(self))
        subtree_chars = {}
        list_slots = set()
        for slot in reversed(slots):
            for child in slot.children:
                subtree_chars[child] = child.usual_chars() + sum(
                    map(subtree_chars.get, child.children)
                )
            other_children = (
                slot.children
                if slot.has_headline
                else [child for child in slot.children if child not in list_slots]
            )
            is_list_container = (
                len(other_children) < len(slot.children)
                and sum(map(subtree_chars.get, other_children)) <= LABEL_CHARS
            )
            if is_list_container or (
                slot.repeats and slot.records >= CONSTANT_SHARE * slot.nodes
            ):
                list_slots.add(slot)
        for slot in slots:
            if slot in list_slots:
                list_slots.update(slot.children)
        return list_slots


def _build_run_tree(page: Page) -> _Run:
    """Group the page's nodes into a tree of runs and flag boilerplate."""
    tree, runs, leaves, shapes = _Run([page.root], page.title), [], [], {}
    for run in walk_preorder(tree):
        child_nodes = [child for node in run.nodes for child in node.children]
        run.children = [
            _Run(nodes, page.title, run.in_headline)
            for nodes in _group_into_runs(child_nodes)
        ]
        run.page_leaves, run.first_leaf = leaves, len(leaves)
        runs.append(run)
        if run.tag == TEXT_TAG:
            leaves.append(run)
    for run in reversed(runs):
        shapes |= {node: _record_shape(node, shapes) for node in run.nodes}
        run.sum_up(shapes)
    for run in runs:
        run.mark_furniture(tree.chars)
    return tree


def _node_signature(node: Node) -> tuple:
    return node.tag, node.names


def _group_into_runs(nodes: list[Node]) -> list[list[Node]]:
    """Group adjacent paragraphs or same-class elements. Classless containers stay separate, as their roles may differ."""
    runs = []
    for (tag, _, classes), group in groupby(
        nodes, lambda node: (*_node_signature(node), node.classes)
    ):
        runs += (
            [list(group)]
            if classes or tag in PARAGRAPH_TAGS or tag == TEXT_TAG
            else [[node] for node in group]
        )
    return runs


def _unlinked_heading_text(node: Node) -> str:
    """Return a heading's non-link text, or an empty string if the node is not a heading."""
    if node.tag not in HEADING_TAGS and _HEADING_NAMES.isdisjoint(node.names):
        return ""
    return " ".join(
        child.text for child in node.children if child.text and not child.linked
    )


def _is_headline(node: Node, title: str) -> bool:
    heading = _unlinked_heading_text(node)
    return node.tag == "h1" or (
        len(heading) > TITLE_SHARE * len(title) and heading in title
    )


def _record_shape(node: Node, child_shapes: dict[Node, tuple | None]) -> tuple | None:
    """Return a record's field signatures, or None. A record has text and a leading or trailing label (author, link).

    Text under an unlinked heading is an article section, not a record.
    """
    if node.tag not in _RECORD_TAGS:
        return None
    if len(node.children) == 1 and node.children[0].tag in _RECORD_TAGS:
        return child_shapes[node.children[0]]
    fields = [
        child
        for child in node.children
        if child.chars and child.tag not in _EMBEDDED_CONTENT_TAGS
    ]
    if not fields or any(map(_unlinked_heading_text, fields)):
        return None
    body = max(fields, key=lambda child: child.chars)
    label_signatures = {
        (*_node_signature(field), field.classes)
        for field in (fields[0], fields[-1])
        if field.chars <= LABEL_CHARS
    }
    return (
        tuple(dict.fromkeys(map(_node_signature, fields)))
        if label_signatures - {(*_node_signature(body), body.classes)}
        else None
    )


def _match_trees(slot: _Slot, run: _Run) -> tuple[int, list]:
    """Return the score and child pairs of the maximum tree matching that preserves sibling order and depth.

    Equal text and equal classes each add a point, so an optional element does not misalign similar siblings.
    Uses an explicit stack of coroutines because pages can nest deeper than Python's recursion limit.
    """
    stack = [((slot, run), _compare_subtrees(slot, run))]
    result = None
    cache = {}
    while stack:
        pair, steps = stack[-1]
        try:
            subproblem = steps.send(result)
        except StopIteration as stop:
            stack.pop()
            result = stop.value
            if pair[1].has_wide:
                cache[pair] = result
        else:
            if (result := cache.get(subproblem)) is None:
                stack.append((subproblem, _compare_subtrees(*subproblem)))
    return result


def _compare_subtrees(slot: _Slot, run: _Run) -> _Steps:
    score, pairs = 0, []
    if width := min(len(slot.children), len(run.children)):
        steps = (
            _align_wide(slot, run)
            if width > _SLACK
            else _align(slot.children, run.children, 0, _SLACK)
        )
        score, pairs = yield from steps
    return (
        1 + score + (run.text in slot.values) + (run.classes == slot.classes != ""),
        pairs,
    )


def _align(slots: list[_Slot], runs: list[_Run], start: int, slack: int) -> _Steps:
    """Run a banded alignment from `start`. Exact if the optimum skips at most `slack` items of the shorter list."""
    lower_band = slack + max(len(slots) - len(runs), 0)
    upper_band = slack + max(len(runs) - len(slots), 0)
    best = [(0, None)] * (len(runs) + 1)
    for slot_idx in range(start, len(slots)):
        band_start = max(start, slot_idx - lower_band)
        diagonal = best[band_start]
        for run_idx in range(band_start, min(len(runs), slot_idx + upper_band + 1)):
            above = best[run_idx + 1]
            choice = above if above[0] >= best[run_idx][0] else best[run_idx]
            if slots[slot_idx].label == runs[run_idx].label:
                score, child_pairs = yield slots[slot_idx], runs[run_idx]
                if diagonal[0] + score > choice[0]:
                    choice = (
                        diagonal[0] + score,
                        (diagonal[1], (slot_idx, run_idx, child_pairs)),
                    )
            diagonal, best[run_idx + 1] = above, choice
    (score, backpointer), pairs = best[-1], []
    while backpointer:
        backpointer, pair = backpointer
        pairs.append(pair)
    return score, pairs


def _align_wide(slot: _Slot, run: _Run) -> _Steps:
    """Align long child lists with the same result as an all-pairs comparison, in near-linear time if they are similar.

    Greedily matches the prefix while both children reach their score upper bounds. For the remainder, widens
    the band until leaving more children unmatched is guaranteed to score lower.
    """
    slots, runs = slot.children, run.children
    slot_bounds, run_bounds = _score_upper_bounds(slot, run)
    prefix_score, prefix_pairs = 0, []
    for idx, (child_slot, child_run) in enumerate(zip(slots, runs)):
        score, child_pairs = (
            (yield child_slot, child_run)
            if child_slot.label == child_run.label
            else (0, [])
        )
        if score < max(slot_bounds[idx], run_bounds[idx]):
            break
        prefix_score += score
        prefix_pairs.append((idx, idx, child_pairs))
    upper_bounds = sorted(min(slot_bounds, run_bounds, key=len)[len(prefix_pairs) :])
    slack = _SLACK
    while True:
        score, pairs = yield from _align(slots, runs, len(prefix_pairs), slack)
        if slack >= len(upper_bounds) or score > sum(upper_bounds[slack + 1 :]):
            return prefix_score + score, prefix_pairs + pairs
        slack *= 4


def _score_upper_bounds(slot: _Slot, run: _Run) -> tuple[list[int], list[int]]:
    """Return an upper bound on the match score for each child of the slot and of the run."""
    slot_features = {
        feature
        for node in walk_preorder(slot)
        for feature in (node.classes, *node.values)
        if feature
    }
    shared = slot_features.intersection(
        feature for node in walk_preorder(run) for feature in (node.classes, node.text)
    )
    slot_bounds = [
        sum(
            1 + (node.classes in shared) + (not shared.isdisjoint(node.values))
            for node in walk_preorder(child)
        )
        for child in slot.children
    ]
    run_bounds = [
        sum(
            1 + (node.classes in shared) + (node.text in shared)
            for node in walk_preorder(child)
        )
        for child in run.children
    ]
    max_score = min(max(slot_bounds), max(run_bounds))
    return [min(bound, max_score) for bound in slot_bounds], [
        min(bound, max_score) for bound in run_bounds
    ]


def _are_near_duplicates(blocks: set[str], other_blocks: set[str]) -> bool:
    """Return whether the differing blocks of two pages are negligible or, by bigram overlap, edits of each other."""
    unique_blocks = blocks - other_blocks
    bigrams, other_bigrams = (
        {pair for block in diff for pair in pairwise(block.split())}
        for diff in (unique_blocks, other_blocks - blocks)
    )
    return sum(map(len, unique_blocks)) <= VERSION_SHARE * sum(
        map(len, blocks)
    ) or 2 * len(bigrams & other_bigrams) > len(bigrams)


def _find_content_leaves(tree: _Run, template: set[_Slot]) -> set[_Run]:
    def is_menu(leaf: _Run) -> bool:
        return not leaf.in_headline and leaf.slot.linked > LINK_SHARE * leaf.slot.chars

    return {
        leaf
        for leaf in tree.leaves()
        if not (leaf.furniture or leaf.slot in template or is_menu(leaf))
    }


def _extract_article_text(tree: _Run, template: set[_Slot]) -> str:
    content = _find_content_leaves(tree, template)
    container = _find_article_container(tree, content)
    headline = {
        leaf
        for leaf in container.leaves()
        if leaf.in_headline and not leaf.furniture and container is not tree
    }
    article_leaves = [
        leaf for leaf in container.leaves() if leaf in content or leaf in headline
    ]
    if not any(leaf.in_headline for leaf in article_leaves):
        article_leaves += [
            leaf
            for leaf in content
            if leaf.in_headline and (leaf.opens_title or len(leaf.slot.values) > 1)
        ]
    blocks = {node for leaf in article_leaves for node in leaf.nodes}
    return "\n".join(
        node.text for node in walk_preorder(tree.nodes[0]) if node in blocks
    )


def _find_article_container(run: _Run, content: set[_Run]) -> _Run:
    """Return the deepest container that holds the article."""
    while child := _find_article_child(run, content):
        run = child
    return run


def _find_article_child(run: _Run, content: set[_Run]) -> _Run | None:
    """Return the child containing the whole article, if any, weighting slots by their average text length.

    A child with both the headline and body text qualifies regardless of the surrounding content. Without
    body text it may be only the article's header, so its weight is compared with the siblings that follow it.
    """
    leaves_by_child = {
        child: leaves
        for child in run.children
        if (leaves := content.intersection(child.leaves()))
    }
    if run.tag == "article" or not leaves_by_child:
        return None
    weights = {
        child: sum(leaf.slot.usual_chars() for leaf in leaves)
        for child, leaves in leaves_by_child.items()
    }
    total = sum(weights.values())
    with_headline = [
        child
        for child, leaves in leaves_by_child.items()
        if {leaf.in_headline for leaf in leaves} == {True, False}
    ]
    with_landmark = [child for child in leaves_by_child if child.tags & _LANDMARKS]
    candidates = [child for child in with_headline if child in with_landmark]
    candidates = candidates or [
        child
        for child in with_headline
        if any(leaf.is_running_text() for leaf in leaves_by_child[child])
    ]
    if article_start := next(
        (
            child
            for child in with_headline
            if any(leaf.is_prose() for leaf in leaves_by_child[child])
        ),
        None,
    ):
        total = sum(
            weights[child]
            for child in dropwhile(
                lambda child: child is not article_start, leaves_by_child
            )
        )
    candidates = candidates or [
        child
        for child in with_headline or with_landmark
        if weights[child] >= (1 - DOMINANT_SHARE) * total
    ]
    if not candidates and not any(
        child.tag in _PROSE_TAGS for child in leaves_by_child
    ):
        candidates = [
            child
            for child in leaves_by_child
            if weights[child] >= DOMINANT_SHARE * total
        ]
    return max(candidates, key=weights.get, default=None)
