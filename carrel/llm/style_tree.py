"""Extract the main text of web pages using site style trees (Yi, Liu and Li 2003).

The pages of each host are merged into one tree of layout nodes. A branch is important if its layout or content varies
across pages, as measured by entropy; a branch that never varies is template boilerplate.

Merging and scoring are aggregations, so large hosts are distributed across tasks and no task holds an entire tree.
Each page is joined only to the nodes it contains.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from math import prod
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    element_at,
    explode,
    greatest,
    lit,
    ln,
    lower,
    octet_length,
    regexp_extract,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from carrel.llm.frames import (
    materialize_with_join_hint,
    null_to_empty,
    temp_column_names,
    configure_arrow_batch_size,
)
from carrel.llm.html_blocks import Page
from carrel.llm.texts import text_slices
from carrel.operators.joins import join_totals, without_broadcast
from carrel.session import materialize

# A page emits three kinds of record per node: its presence, the layout of its children, and each of its text blocks.
# The page outline (the list of all its nodes) is emitted in the same pass to avoid parsing the page again.
PRESENCE, LAYOUT, TEXT, OUTLINE = range(4)
NODE_OCCURRENCE_SCHEMA = pa.schema(
    {"host": pa.string(), "page": pa.int64(), "nodes": pa.list_(pa.int64())}
    | dict.fromkeys(("kind", "feature", "chars", "plain_chars"), pa.int64())
)
# A branch reaches full prominence at this fraction of the highest information among its siblings.
PROMINENT_SHARE = 0.1
# Score multiplier for headlines and content marked as an article, so only clear boilerplate is removed from them.
ARTICLE_WEIGHT = 4


def build_site_style_trees(pages: DataFrame) -> DataFrame:
    """Build a tree per host from `pages` (url, html), as (host, node, parent, pages, importance, information, is_prose).

    `importance`, from 0 to 1, is the maximum variability of layout or non-link text anywhere in the branch.
    `information` counts the branch's novel characters, and `is_prose` is true if most belong to the node itself.
    Every node shared by at least two distinct pages is returned. Nodes unique to one page and its exact duplicates are
    rolled up into their ancestor.
    """
    return _propagate_importance(_count_nodes(pages)[0])


def extract_main_text(
    pages: DataFrame, *, threshold: float = 0.5, use_markup: bool = True
) -> DataFrame:
    """Add the main `text` to every row of `pages` (url, html, ...), with one block per line in page order.

    Branches whose importance times prominence is below `threshold` are removed. Prominence drops from 1 to 0 when a
    branch or one of its ancestors has very little information relative to a sibling on the same page. With
    `use_markup`, semantic markup is also used: elements marked as menus, ads, comments and so on, and everything outside
    a marked article, are dropped regardless of variability. Otherwise only the style tree is used.

    Null html yields empty text. Scoring falls back to markup alone for pages with no host, single-page hosts and hosts
    whose pages do not vary. Duplicate rows count as additional pages and get identical text.
    An unclosed tag, comment or script consumes the rest of the page, as in a browser.
    """
    host_col, page_col, shape_col, branches_col = temp_column_names(
        pages, "host", "page", "shape", "branches"
    )
    nodes, outlines = _count_nodes(pages)
    # Pages with the same nodes get the same shape hash and share one list of branches.
    outlines = outlines.withColumn("shape", xxhash64("nodes"))
    shape_nodes = (
        outlines.drop("page")
        .distinct()
        .select("host", "shape", explode("nodes").alias("node"))
    )
    scored = without_broadcast(shape_nodes).join(
        materialize(_propagate_importance(nodes)), ["host", "node"]
    )
    branch = struct("node", "pages", "importance", "information", "is_prose")
    shape_branches = (
        scored.groupBy("host", "shape")
        .agg(collect_list(branch))
        .toDF(host_col, shape_col, branches_col)
    )
    shapes = outlines.select("host", "page", "shape").toDF(
        host_col, page_col, shape_col
    )

    @arrow_udf("string")
    def remove_boilerplate(htmls: pa.Array, page_branches: pa.Array) -> pa.Array:
        rows = zip(htmls, page_branches, strict=True)
        texts = [
            _extract_page_text(
                Page(html.as_py()), branches.as_py() or [], threshold, use_markup
            )
            for html, branches in rows
        ]
        return pa.array(texts, pa.string())

    joined = (
        pages.withColumns(
            {host_col: _extract_host("url"), page_col: xxhash64(null_to_empty("html"))}
        )
        .join(
            materialize_with_join_hint(shapes, octet_length(host_col) + 16),
            [host_col, page_col],
            "left",
        )
        .join(
            materialize_with_join_hint(
                shape_branches, octet_length(host_col) + 56 * size(branches_col)
            ),
            [host_col, shape_col],
            "left",
        )
    )
    return joined.withColumn(
        "text", remove_boilerplate(null_to_empty("html"), branches_col)
    ).drop(host_col, page_col, shape_col, branches_col)


def _count_nodes(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the shared nodes with their statistics and root `path`, and the page outlines as (host, page, nodes)."""
    configure_arrow_batch_size(pages)
    with_host = pages.select(
        _extract_host("url").alias("host"), null_to_empty("html").alias("html")
    ).where("host != ''")
    occurrences = with_host.withColumn("page", xxhash64("html")).mapInArrow(
        _parse_page_batches, from_arrow_schema(NODE_OCCURRENCE_SCHEMA)
    )
    features = occurrences.groupBy("host", "nodes", "kind", "feature").agg(
        count("*").alias("n"),
        *(F.sum(name).alias(name) for name in ("chars", "plain_chars")),
        F.min("page").alias("first_page"),
        F.max("page").alias("last_page"),
    )

    def sum_for_kind(kind: int, value: Column) -> Column:
        return F.sum(when(col("kind") == kind, value).otherwise(0))

    n = col("n")
    num_pages = sum_for_kind(PRESENCE, col("n"))
    # The entropy log base is the node's page count, plus two to discount nodes seen on very few pages.
    base = ln(num_pages + 2)
    stats = features.groupBy(
        "host", "nodes", when(col("kind") == OUTLINE, col("feature")).alias("page")
    ).agg(
        num_pages.alias("pages"),
        *(
            sum_for_kind(PRESENCE, col(name)).alias(name)
            for name in ("chars", "plain_chars")
        ),
        (
            (ln(num_pages) - try_divide(sum_for_kind(LAYOUT, n * ln(n)), num_pages))
            / base
        ).alias("layout_entropy"),
        (sum_for_kind(TEXT, col("plain_chars") * ln(n)) / base).alias("repeated_chars"),
        (F.min("first_page") < F.max("last_page")).alias("is_shared"),
    )
    stats = materialize(stats.where("is_shared OR page IS NOT NULL"))
    nodes = stats.where("is_shared").withColumnRenamed("nodes", "path")
    nodes = nodes.withColumns(
        {"node": element_at("path", -1), "parent": try_element_at("path", lit(-2))}
    )
    return nodes.fillna(-1, "parent"), stats.where("page IS NOT NULL").select(
        "host", "page", "nodes"
    )


def _propagate_importance(nodes: DataFrame) -> DataFrame:
    """Roll importance and information up to all ancestors in one aggregation by exploding each node's path."""
    child_totals = (
        nodes.groupBy("host", "parent")
        .sum("chars", "plain_chars")
        .toDF("host", "node", "below", "plain_below")
    )
    nodes = join_totals(nodes, child_totals, ["host", "node"], "left").fillna(
        0, ["below", "plain_below"]
    )
    novel = greatest(
        col("plain_chars") - col("plain_below") - col("repeated_chars"), lit(0)
    )
    variability = 1 - (1 - novel / greatest(col("chars") - col("below"), lit(1))) * (
        1 - col("layout_entropy")
    )
    contributions = nodes.withColumns(
        {"novel": novel, "varies": variability, "sender": col("node")}
    )

    def get_node_value(name: str) -> Column:
        return F.max(when(col("sender") == col("node"), col(name)))

    branches = contributions.withColumn("node", explode("path")).groupBy("host", "node")
    return branches.agg(
        *(get_node_value(name).alias(name) for name in ("parent", "pages")),
        F.max("varies").alias("importance"),
        F.sum("novel").alias("information"),
        (2 * get_node_value("novel") > F.sum("novel")).alias("is_prose"),
    )


def _extract_host(url_col: str) -> Column:
    return lower(
        regexp_extract(
            null_to_empty(url_col),
            r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)",
            1,
        )
    )


def _parse_page_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["html"]):
            rows = [
                (row["host"], row["page"], *occurrence)
                for row in batch[row_slice].to_pylist()
                for occurrence in _extract_node_occurrences(
                    Page(row["html"]), row["page"]
                )
            ]
            yield pa.record_batch(
                list(map(list, zip(*rows, strict=True))), schema=NODE_OCCURRENCE_SCHEMA
            )


def _extract_node_occurrences(page: Page, fingerprint: int) -> Iterator[tuple]:
    """Yield NODE_OCCURRENCE_SCHEMA rows without host and page, identifying each node by its path from the root.

    `plain_chars` excludes link text. The character counts in a PRESENCE row cover the node's entire branch.
    """
    paths = {}
    for node in page.nodes:
        paths[node.key] = [*(paths[node.parent.key] if node.parent else ()), node.key]
    yield list(paths), OUTLINE, fingerprint, 0, 0
    blocks = defaultdict(dict)
    chars = Counter()
    plain_chars = Counter()
    for block in page.blocks:
        text = block.text()
        blocks[block.element.node.key][crc32(text.encode())] = len(text), round(
            len(text) * (1 - block.link_share())
        )
    for node in reversed(page.nodes):
        key = node.key
        parent = node.parent.key if node.parent else -1
        for feature, (length, plain_length) in blocks[key].items():
            chars[key] += length
            plain_chars[key] += plain_length
            yield paths[key], TEXT, feature, length, plain_length
        yield paths[key], LAYOUT, crc32(" ".join(node.layout).encode()), 0, 0
        yield paths[key], PRESENCE, 0, chars[key], plain_chars[key]
        chars[parent] += chars[key]
        plain_chars[parent] += plain_chars[key]


def _score_shared_nodes(
    page: Page, branches: list[dict]
) -> dict[int, tuple[float, float]]:
    """Return (importance, prominence) for each of a page's shared nodes.

    A branch is compared only with its siblings on this page, using information per page, so large or text-heavy
    sections elsewhere on the host do not skew the baseline.
    """
    shared = {branch["node"]: branch for branch in branches}
    children = defaultdict(list)
    root = page.nodes[0].key
    # If nothing varies, the pages are duplicates and the template cannot be distinguished from the content.
    if root not in shared or shared[root]["importance"] <= 0.5:
        return {}
    for node in page.nodes[1:]:
        if node.key in shared:
            children[node.parent.key].append(shared[node.key])
    scores = {root: (shared[root]["importance"], 1.0)}
    for parent, siblings in children.items():
        page_counts = {x["pages"] for x in siblings}
        max_info = {
            pages: max(x["information"] / max(x["pages"], pages) for x in siblings)
            for pages in page_counts
        }
        for child in siblings:
            cutoff = PROMINENT_SHARE * max_info[child["pages"]]
            # A list or table embedded in prose is part of it and is not penalized for being small.
            ratio = (
                child["information"] / child["pages"] / cutoff
                if cutoff and not shared[parent]["is_prose"]
                else 1.0
            )
            scores[child["node"]] = child["importance"], min(ratio, scores[parent][1])
    return scores


def _extract_page_text(
    page: Page, branches: list[dict], threshold: float, use_markup: bool
) -> str:
    low_scores = {
        node: score
        for node, score in _score_shared_nodes(page, branches).items()
        if prod(score) < threshold
    }
    blocks = [
        (block.element, text)
        for block in page.blocks
        if (text := block.text(skip_frames=use_markup))
    ]
    has_article = use_markup and any(element.in_article for element, _ in blocks)
    lines = []
    for element, text in blocks:
        importance, weight = low_scores.get(element.node.key, (1.0, 1.0))
        if has_article:
            importance = max(importance, element.node.is_article)
            weight = ARTICLE_WEIGHT * element.in_article
        elif element.tag == "h1":
            weight *= ARTICLE_WEIGHT
        if importance * weight >= threshold:
            lines.append(text)
    return "\n".join(lines)
