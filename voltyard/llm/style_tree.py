"""Main text extraction from web pages using a site style tree (Yi, Liu and Li 2003).

A host's pages are merged into one tree, where containers with the same path of tags and classes share a node.
Anything a site repeats is boilerplate, so a node is important if its *presentation* (its sequence of children) and
*content* (its text blocks) vary between pages. Both are measured by entropy over all of the host's pages.

Entropy cannot distinguish comments or rotating ads from an article, and gives no signal for single-page hosts, so each
node also gets a prior from its markup. Site-level evidence can lower any prior and override one based only on a name.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    nullifzero,
    posexplode,
    reverse,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from voltyard.llm.addresses import extract_host
from voltyard.llm.page_tree import (
    COUNT_COLUMNS,
    DIGIT_BITS,
    STAT_FIELDS,
    PAGE_TREE_TYPE,
    STRUCTURE_FIELDS,
    page_trees,
)
from voltyard.llm.pruning import Layout, LayoutNode
from voltyard.llm.tasks import map_values
from voltyard.llm.text import map_text_batches
from voltyard.operators.joins import MAX_BROADCAST_ROWS, summary_to_join
from voltyard.session import materialize

# Presentation importance is weighted by 1 - ATTENUATION ** styles, so it grows with a node's number of styles.
ATTENUATION = 0.9
# Weight of the prior, as a pseudo-count of pages.
PRIOR_PAGES = 0.5
# A block on at least this fraction of a node's pages is boilerplate (``fixtures``), even inside an important node.
# Longer blocks must appear on more pages: each additional page raises the length limit by CHARS_PER_PAGE.
FIXTURE_SHARE, CHARS_PER_PAGE = 0.9, 20

_NODE = ["site", "path"]
_LISTS = ("paths", "fixtures", "asides", "others")
_VERDICT = pa.struct(
    {**dict.fromkeys(_LISTS, pa.list_(pa.int64())), "title": pa.int64()}
)


def extract_main_text(pages: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` extracted from ``html``, and ``n_chars`` for each page.

    The text contains the blocks of the page's main branch, one per line, excluding nodes with importance below
    ``threshold``. Headings, paragraphs and lists located between article blocks are always kept, however often the
    site repeats them. If two branches tie, the earlier one is the main branch.

    Null or navigation-only ``html`` produces empty text, and long HTML is never truncated. Pages without a host are
    scored on markup alone. Duplicate rows are preserved, but duplicate pages count once in the site statistics.
    Empty input returns no rows. Only ``page_id``, ``url`` and ``html`` are read. Each page is parsed once, and a
    host's pages are never collected into a single task.
    """
    parsed_df = parse_pages(pages)
    pruned_layouts = materialize(
        _prune_layouts(
            parsed_df, materialize(build_site_style_tree(parsed_df)), threshold
        )
    )
    if (
        pruned_layouts.agg(F.sum(sum(map(size, _LISTS)) + 1)).first()[0] or 0
    ) <= MAX_BROADCAST_ROWS:
        pruned_layouts = broadcast(pruned_layouts)

    def is_main_content(block: Column) -> Column:
        in_article = array_contains("paths", block.path) & ~array_contains(
            "fixtures", block.feature
        )
        return in_article | block.is_title & block.path.eqNullSafe(col("title"))

    def should_keep_block(block: Column, index: Column) -> Column:
        in_paths = array_contains("paths", block.path)
        before_last = index < col("last")
        keep_boilerplate = in_paths & (index >= col("first")) & before_last
        keep_aside = (
            array_contains("asides", block.path)
            & (index >= col("first_paragraph"))
            & before_last
        )
        keep_heading = (
            block.is_heading
            & (in_paths | array_contains("others", block.path))
            & get("own", index + 1)
        )
        return get("own", index) | keep_boilerplate | keep_aside | keep_heading

    # The explode and inline generators prevent Spark from re-evaluating these expressions for every block.
    flagged_df = parsed_df.join(pruned_layouts, "layout").withColumn(
        "own", explode(array(transform("blocks", is_main_content)))
    )
    paragraph_mask = zip_with(
        "own", "blocks.is_title", lambda is_content, is_title: is_content & ~is_title
    )
    content_bounds = struct(
        nullifzero(array_position("own", True)).alias("first"),
        nullifzero(array_position(paragraph_mask, True)).alias("first_paragraph"),
        (size("own") - array_position(reverse("own"), True)).alias("last"),
    )
    text = array_join(F.filter("blocks", should_keep_block)["text"], "\n")
    texts_df = flagged_df.select("*", inline(array(content_bounds))).select(
        "page_id", "url", text.alias("text")
    )
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into ``site``, ``nodes`` and ``blocks``. Pages with the same nodes share a ``layout``, pruned once."""
    parsed_df = pages.select(
        "page_id",
        "url",
        map_text_batches(page_trees, from_arrow_type(PAGE_TREE_TYPE), "html").alias(
            "page"
        ),
    )
    host = extract_host("url")
    site = when(host != "", xxhash64(host)).otherwise(xxhash64("page"))
    parsed_df = parsed_df.select("page_id", "url", site.alias("site"), "page.*")
    return materialize(
        parsed_df.withColumn("layout", xxhash64("site", _layout_structure()))
    )


def build_site_style_tree(parsed_df: DataFrame) -> DataFrame:
    """Compute ``presentation`` and ``content`` importance and text statistics per ``site`` and node (``path``).

    Entropies use the node's page count as the log base, so they range from 0 to 1. Presentation is important when
    style entropy is high. Content is important when per-block entropy is low; a block on ``n`` pages has entropy log n.
    Pages are first deduplicated by layout and wording.
    """
    pages, uses = col("pages"), col("uses")
    blocks = arrays_zip(
        *(col(f"blocks.{name}").alias(name) for name in ("path", "feature", "chars"))
    )
    page_summary = struct("nodes", array_distinct(blocks).alias("blocks"))
    distinct_pages = (
        parsed_df.groupBy("site", "layout", "wording")
        .agg(F.min(page_summary).alias("page"))
        .select("site", "page.*")
    )

    sum_aggs = [F.sum(name).alias(name) for name in COUNT_COLUMNS]
    styles = (
        distinct_pages.select("site", inline("nodes"))
        .groupBy(*_NODE, "style")
        .agg(count("*").alias("uses"), *sum_aggs)
    )
    mean_log_uses = F.sum(uses * log(uses)) / F.sum(uses)
    style_aggs = [
        F.sum(uses).alias("pages"),
        count("*").alias("styles"),
        mean_log_uses.alias("sameness"),
    ]
    nodes = summary_to_join(styles, _NODE, *style_aggs, *sum_aggs)

    features = distinct_pages.select("site", inline("blocks")).groupBy(
        *_NODE, shiftright("feature", DIGIT_BITS)
    )
    constant_feature = when(
        F.min("feature") == F.max("feature"), F.min("feature")
    ).alias("feature")
    repeated_blocks = features.agg(
        count("*").alias("uses"), F.sum("chars").alias("length"), constant_feature
    ).where(uses > 1)
    is_boilerplate = (uses >= FIXTURE_SHARE * pages) & (
        col("length") / uses <= CHARS_PER_PAGE * (uses - 1)
    )
    repetition_stats = summary_to_join(
        repeated_blocks.join(nodes, _NODE),
        _NODE,
        F.sum(col("length") / col("chars") * log(least(uses, pages))).alias("spread"),
        collect_list(when(is_boilerplate, col("feature"))).alias("fixtures"),
    )

    def normalize_entropy(nats: Column) -> Column:
        return coalesce(try_divide(nats, log(pages)), lit(0.0))

    presentation = normalize_entropy(log(pages) - col("sameness")) * (
        1 - F.pow(lit(ATTENUATION), "styles")
    )
    content_diversity = 1 - normalize_entropy(col("spread")) * (pages - 1) / (
        pages - 1 + PRIOR_PAGES
    )
    non_link_chars = col("chars") - col("link_chars")
    # Round so that the scores do not depend on floating-point summation order.
    return nodes.join(repetition_stats, _NODE, "left").select(
        *_NODE,
        F.round(presentation, 9).alias("presentation"),
        F.round(
            content_diversity * non_link_chars / greatest("chars", lit(1)), 9
        ).alias("content"),
        *((col(name) / pages).alias(name) for name in ("blocks", "headings")),
        (non_link_chars / pages).alias("chars"),
        "fixtures",
    )


def _layout_structure() -> Column:
    return transform("nodes", lambda node: node.dropFields(*STAT_FIELDS))


def _prune_layouts(
    parsed_df: DataFrame, style_tree: DataFrame, threshold: float
) -> DataFrame:
    def prune_batch(layouts: pa.Array) -> pa.Array:
        trees = ([LayoutNode(**node) for node in nodes.as_py()] for nodes in layouts)
        return pa.array(
            [Layout(nodes, threshold).verdict() for nodes in trees], _VERDICT
        )

    layout_nodes = parsed_df.select(
        "layout", "site", posexplode(_layout_structure()).alias("place", "node")
    ).distinct()
    layout_nodes = layout_nodes.select("layout", "site", "place", "node.*").join(
        style_tree, _NODE
    )
    nodes = sort_array(
        collect_list(
            struct("place", *STRUCTURE_FIELDS, *style_tree.drop(*_NODE).columns)
        )
    )
    layouts = layout_nodes.groupBy("layout").agg(nodes.alias("nodes"))
    pruning_result = map_values(col("nodes"), prune_batch, from_arrow_type(_VERDICT))
    return layouts.select("layout", pruning_result.alias("verdict")).select(
        "layout", "verdict.*"
    )
