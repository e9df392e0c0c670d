"""Build a trie of conversation prefixes and measure how much text prefix sharing saves.

Each distinct prefix of turns is a node, whose members are the conversations that start with it. Texts are hashed during
the scan and never shuffled. A node's key is a sum of hashes of its turns and their depths, 128 bits in all. It can
therefore be computed as a running total in slices, even when one conversation holds a third of all turns.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplecast.llm.centroids import KEY_BYTES, MAX_LIGHT_MASS, subtree_sums
from ripplecast.llm.tables import write_and_measure, text_or_empty
from ripplecast.operators.running_totals import with_running_totals

ID_BITS_PER_LIST, DIGESTS_PER_BATCH = 10, 10_000
_KEY_HALVES = ("low", "high")


def number_turns(conversations: DataFrame) -> DataFrame:
    """Number each conversation's turns, returning ``conv_id``, ``depth``, ``role``, ``digest`` and ``n_bytes``.

    Expects ``conv_id``, ``turn``, ``role`` and ``text``. Depths start at 1 in ``turn`` order, nulls first, and each
    conversation also gets an empty row at depth 0. Ties are broken by role and then by the SHA-256 of the text, and a
    duplicate row counts as another turn. A null role or text is treated as empty, and long texts are hashed in full.
    Rows with a null ``conv_id`` are dropped, and extra columns are ignored.
    """
    turns = conversations.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint"),
        "turn",
        text_or_empty("role").alias("role"),
        F.unhex(F.sha2(text_or_empty(), 256)).alias("digest"),
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        F.lit(1).alias("turns"),
    )
    numbered = with_running_totals(
        write_and_measure(turns).rows,
        ["conv_id"],
        F.struct("turn", "role", "digest"),
        ["turns"],
    )
    depths = numbered.withColumn(
        "depth",
        F.expr("explode(if(running_turns = 1, array(0L, 1L), array(running_turns)))"),
    )
    return depths.selectExpr(
        "conv_id",
        "depth",
        "if(depth > 0, role, NULL) AS role",
        "if(depth > 0, digest, NULL) AS digest",
        "if(depth > 0, n_bytes, 0) AS n_bytes",
    )


@dataclass(frozen=True)
class PrefixTrie:
    """A trie of conversation prefixes, stored as one path per conversation.

    For each ``conv_id`` and ``depth``, ``paths`` holds the ``node``, its ``parent`` and the number of remaining turns
    (``n_later``). Empty input produces no nodes, not even a root.
    """

    paths: DataFrame

    @classmethod
    def of(cls, conversations: DataFrame) -> "PrefixTrie":
        return cls.of_turns(write_and_measure(number_turns(conversations)).rows)

    @classmethod
    def of_turns(cls, turns: DataFrame) -> "PrefixTrie":
        """Build a trie from rows in the ``number_turns`` schema. A conversation with only depth 0 ends at the root."""
        hashes = {
            half: F.expr(f"if(depth > 0, xxhash64('{half}', depth, role, digest), 0)")
            for half in _KEY_HALVES
        }
        terms = {
            half: hash_col.cast("decimal(20)") for half, hash_col in hashes.items()
        }
        hashed = turns.withColumns(terms).select(
            "conv_id", "depth", "n_bytes", F.lit(1).alias("rows"), *_KEY_HALVES
        )
        paths = with_running_totals(
            hashed, ["conv_id"], F.col("depth"), ["rows", *_KEY_HALVES]
        ).select(
            "conv_id",
            "depth",
            _node_key("running_{0}").alias("node"),
            F.when(F.col("depth") > 0, _node_key("running_{0} - {0}")).alias("parent"),
            "n_bytes",
            F.expr("total_rows - running_rows AS n_later"),
        )
        return cls(write_and_measure(paths).rows)

    @property
    def endings(self) -> DataFrame:
        """The terminal ``node`` of each ``conv_id``. Conversations with the same terminal node are duplicates."""
        return self.paths.filter("n_later = 0").select("node", "conv_id")

    def nodes(self, max_light_mass: int = MAX_LIGHT_MASS) -> DataFrame:
        """Return one row per ``node`` with its ``parent``, ``depth``, ``n_children`` and summary statistics.

        ``conv_id`` and ``parent_conv_id`` are the smallest member ids of the node and its parent. ``n_convs`` counts
        its members and ``n_ends`` those that end at it. ``n_leaves`` counts the leaves of its subtree, and
        ``saved_bytes`` is the text saved in that subtree by storing each turn once instead of once per member.
        """
        node_stats = self.paths.groupBy("node", "parent", "depth", "n_bytes").agg(
            F.expr("min(conv_id) AS conv_id"),
            F.expr("count(*) AS n_convs"),
            F.expr("count_if(n_later = 0) AS n_ends"),
            # A node's weight is its member count, so the total weight (mass) of a subtree is known before any rollup.
            F.expr("sum(n_later + 1) AS mass"),
        )
        metrics = {
            "n_leaves": F.expr("bigint(n_ends = n_convs)"),
            "saved_bytes": F.expr("(n_convs - 1) * n_bytes"),
        }
        forest = write_and_measure(
            node_stats.withColumns(
                metrics | {"top": _node_key("0"), "path_id": F.col("conv_id")}
            )
        ).rows
        edges = self.paths.selectExpr("conv_id AS path_id", "parent", "node")
        subtree_totals = write_and_measure(
            subtree_sums(forest, edges, list(metrics), max_light_mass)
        ).rows
        return _with_parent_and_child_count(subtree_totals).select(
            "node",
            "parent",
            "depth",
            "conv_id",
            "parent_conv_id",
            "n_convs",
            "n_ends",
            "n_children",
            *metrics,
        )

    def report(self, max_light_mass: int = MAX_LIGHT_MASS) -> DataFrame:
        """Summarise ``nodes``, omitting node keys, reporting bytes as tokens and adding ``ends_sha256``.

        ``ends_sha256`` hashes the sorted, comma-separated ids of the conversations that end at the node. The ids are
        sorted and serialised in small chunks. Only hashing a node's chunks is sequential, as SHA-256 requires, and it
        processes one chunk at a time.
        """
        id_chunks = self.endings.groupBy(
            "node", F.shiftright("conv_id", ID_BITS_PER_LIST).alias("list")
        ).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
        sorted_chunks = id_chunks.repartition("node").sortWithinPartitions(
            "node", "list"
        )
        digests = sorted_chunks.mapInArrow(
            _digest_lists, "node binary, ends_sha256 string"
        )
        return (
            self.nodes(max_light_mass)
            .join(digests.hint("merge"), "node", "left")
            .selectExpr(
                *(
                    "conv_id",
                    "depth",
                    "parent_conv_id",
                    "n_convs",
                    "n_children",
                    "n_leaves",
                ),
                "saved_bytes AS saved_tokens",
                "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256",
            )
        )


def _node_key(sql_template: str) -> Column:
    """Build a node key from its two hash sums, formatting ``sql_template`` with the name of each key half."""
    return F.unhex(
        F.md5(
            F.concat_ws(
                " ",
                *(
                    F.expr(sql_template.format(name)).cast("string")
                    for name in _KEY_HALVES
                ),
            )
        )
    )


def _with_parent_and_child_count(nodes: DataFrame) -> DataFrame:
    """Add ``n_children`` and ``parent_conv_id``.

    Most nodes are leaves or have a single child with the same smallest member id. Only the rest need a lookup.
    """
    stacked = nodes.selectExpr(
        "conv_id", "stack(2, node, false, parent, true) AS (node, is_child)"
    ).dropna()
    child_stats = stacked.groupBy("node").agg(
        F.expr("count_if(is_child) AS n_children"),
        F.min("conv_id").alias("first"),
        F.max("conv_id").alias("last"),
    )
    lookup = write_and_measure(
        child_stats.filter("first < last").drop("last"), KEY_BYTES
    )
    with_parent = lookup.select(F.col("node").alias("parent"), "first").attach_to(
        nodes, "parent", "left"
    )
    return with_parent.join(
        lookup.select("node", "n_children").sized, "node", "left"
    ).withColumns(
        {
            "n_children": F.expr("coalesce(n_children, bigint(n_ends < n_convs))"),
            "parent_conv_id": F.expr("if(depth > 0, coalesce(first, conv_id), NULL)"),
        }
    )


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_chunks(chunks: Iterator[tuple[bytes, str]]) -> str:
        hasher = hashlib.sha256(next(chunks)[1].encode())
        for _, ids in chunks:
            hasher.update(f",{ids}".encode())
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
    )
    digests = (
        (node, hash_chunks(chunks)) for node, chunks in groupby(rows, itemgetter(0))
    )
    for digest_batch in batched(digests, DIGESTS_PER_BATCH):
        yield pa.record_batch(list(zip(*digest_batch)), ["node", "ends_sha256"])
