"""Extract the main text of web pages using site style trees (Yi, Liu and Li, KDD 2003).

Each host's pages are merged into one tree, where elements with the same path share a node. Boilerplate has the same
children and text on every page, so a node's importance measures how much these vary:

- ``presentation`` is the entropy of its styles (its sequences of children).
- ``content`` is 1 minus the length-weighted mean entropy of its text blocks' distribution over pages.

Both use log base m + 1 for a node that appears on m pages, so single-page hosts need no special handling.
The tree is stored as a table and only aggregated by node, which makes it robust to host skew. Pruning is computed
once per distinct layout. Pages are parsed twice because that is cheaper than storing their text.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ripplecast.llm.arrays import split_batches
from ripplecast.llm.dom import Page
from ripplecast.llm.pruning import Branch, content_node_mask
from ripplecast.llm.tables import write_and_measure, text_or_empty
from ripplecast.session import shuffle_partitions

MIN_IMPORTANCE = 0.5
_HOST = r"^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)"
_OUTLINE_SCHEMA = """
    layout binary,
    nodes array<struct<node bigint, parent int, tag string, is_named boolean, suspicion tinyint>>,
    styles array<bigint>,
    blocks array<struct<node bigint, block bigint, chars int, link_chars int>>"""
_TEXT_SCHEMA = "layout binary, blocks array<struct<position int, text string>>"


def site_style_trees(pages: DataFrame) -> DataFrame:
    """Return one row per node: ``host``, ``node``, ``parent_node``, ``tag``, ``n_pages`` and importance metrics."""
    outlines = _build_outlines(pages)
    paths = outlines.select(
        "host", F.col("nodes.node").alias("keys"), F.inline("nodes")
    )
    paths = paths.selectExpr(
        "host", "node", "nullif(keys[parent], node) AS parent_node", "tag"
    ).distinct()
    return paths.join(_compute_importance(outlines), "node")


def extract_main_text(
    pages: DataFrame, min_importance: float = MIN_IMPORTANCE
) -> DataFrame:
    """Extract the article from each page's ``html``, returning ``page_id``, ``url`` and ``text``.

    ``text`` is the article's blocks joined by blank lines, and is empty if the page is null, empty or has no article.
    Ties between candidate article branches go to the first. Pages without a host are treated as one site, and there
    is no limit on page length or depth. Every input row contributes to the statistics and produces one output row,
    including rows with null or duplicate ids. Other columns are ignored, and empty input returns no rows.
    """

    @F.arrow_udf("array<boolean>")
    def compute_masks(layouts: pa.Array) -> pa.Array:
        trees = ([Branch(**node) for node in layout.as_py()] for layout in layouts)
        return pa.array(
            [content_node_mask(tree, min_importance) for tree in trees],
            pa.list_(pa.bool_()),
        )

    outlines = _build_outlines(pages)
    nodes = (
        outlines.select("layout", "nodes")
        .distinct()
        .select("layout", F.posexplode("nodes"))
    )
    nodes = write_and_measure(_compute_importance(outlines)).attach_to(
        nodes.select("layout", "pos", "col.*"), "node"
    )
    branch = F.struct(*nodes.drop("layout", "pos", "node").columns).alias("branch")
    layouts = nodes.groupBy("layout").agg(
        F.array_sort(F.collect_list(F.struct("pos", branch))).alias("nodes")
    )
    masks = write_and_measure(
        layouts.select("layout", compute_masks("nodes.branch").alias("shown")),
        F.size("shown"),
    )

    # Replicate each layout's mask for every salt its pages use, so that a common layout does not skew the join.
    salted = write_and_measure(
        masks.attach_to(outlines.select("layout", "salt").distinct(), "layout"),
        F.size("shown"),
    )
    blocks = F.expr("filter(blocks, block -> shown[block.position]).text")
    texts = _map_pages(pages, _extract_text_blocks, _TEXT_SCHEMA).join(
        salted.sized, ["layout", "salt"]
    )
    return texts.select("page_id", "url", F.array_join(blocks, "\n\n").alias("text"))


def _build_outlines(pages: DataFrame) -> DataFrame:
    return write_and_measure(
        _map_pages(pages, _extract_outline, _OUTLINE_SCHEMA).drop("page_id", "url")
    ).rows


def _compute_importance(outlines: DataFrame) -> DataFrame:
    """Compute each node's ``n_pages``, effective ``n_styles``, importance scores and mean character counts per page."""
    styles = outlines.select(
        F.inline(F.arrays_zip(F.col("nodes.node").alias("node"), "styles"))
    )
    styles = (
        styles.groupBy("node", "styles")
        .count()
        .groupBy("node")
        .agg(
            F.expr("sum(count) AS n_pages"),
            F.expr("ln(sum(count)) - sum(count * ln(count)) / sum(count) AS entropy"),
        )
    )
    blocks = (
        outlines.select(F.inline("blocks"))
        .groupBy("node", "block")
        .agg(
            F.count("*").alias("count"),
            F.sum("chars").alias("chars"),
            F.sum("link_chars").alias("link_chars"),
        )
    )
    text_stats = blocks.groupBy("node").agg(
        F.expr("sum(chars / count * ln(count)) / sum(chars / count) AS spread"),
        F.sum("chars").alias("chars"),
        F.sum("link_chars").alias("link_chars"),
    )
    # Round so that nondeterministic floating-point summation order cannot affect tie-breaking.
    return styles.join(text_stats.hint("merge"), "node", "left").selectExpr(
        "node",
        "n_pages",
        "round(exp(entropy), 9) AS n_styles",
        "round(entropy / ln(n_pages + 1), 9) AS presentation",
        "round(coalesce(1 - spread / ln(n_pages + 1), 0), 9) AS content",
        "coalesce(chars, 0) / n_pages AS chars",
        "coalesce(link_chars, 0) / n_pages AS link_chars",
    )


def _map_pages(
    pages: DataFrame, extract_fields: Callable[[Page], tuple], schema: str
) -> DataFrame:
    """Parse pages into ``page_id``, ``url``, ``host``, ``salt`` and the ``schema`` columns from ``extract_fields``."""
    inputs = pages.select(
        "page_id",
        "url",
        F.lower(F.regexp_extract(text_or_empty("url"), _HOST, 1)).alias("host"),
        F.pmod(
            F.hash("page_id", "url"), F.lit(shuffle_partitions(pages.sparkSession))
        ).alias("salt"),
        F.make_valid_utf8(text_or_empty("html")).alias("text"),
    )
    extracted_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(extracted_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            rows = map(
                extract_fields,
                map(Page, chunk["text"].to_pylist(), chunk["host"].to_pylist()),
            )
            result = chunk.drop_columns("text")
            for field, values in zip(arrow_schema, zip(*rows)):
                result = result.append_column(field, pa.array(values, field.type))
            yield result

    return inputs.mapInArrow(
        parse_batches,
        StructType(inputs.drop("text").schema.fields + extracted_schema.fields),
    )


def _hash(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) >> 1


def _layout_digest(page: Page) -> bytes:
    return xxhash.xxh3_128_digest(
        repr([(node.key, node.suspicion) for node in page.nodes]).encode()
    )


def _text_fingerprint(text: str) -> bytes:
    """Strip digits so that templated dates and counters are ignored, unless digits are at least half of the bytes."""
    encoded = text.encode()
    without_digits = encoded.translate(None, b"0123456789")
    return without_digits if 2 * len(without_digits) > len(encoded) else encoded


def _extract_outline(page: Page) -> tuple:
    """Return a page's structure without its text. Blocks are deduplicated by node key and text fingerprint."""
    blocks = {
        (page.nodes[block.node].key, _hash(_text_fingerprint(block.text))): block
        for block in page.blocks
    }
    return (
        _layout_digest(page),
        [
            (node.key, node.parent, node.tag, node.is_named, node.suspicion)
            for node in page.nodes
        ],
        [_hash(" ".join(node.children).encode()) for node in page.nodes],
        [(*keys, len(block.text), block.link_chars) for keys, block in blocks.items()],
    )


def _extract_text_blocks(page: Page) -> tuple:
    return _layout_digest(page), [(block.node, block.text) for block in page.blocks]
