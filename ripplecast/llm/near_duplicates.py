"""Group near-duplicate documents into connected components by shingle set similarity.

Documents that share a MinHash band are candidates. Candidate pairs are filtered by the bit counts of their
signatures and then verified on the full sets, so there are no false positives. A bucket's pairs are never materialised:

1. Documents with identical shingle sets are deduplicated.
2. A bucket's leader is the member with the largest total bucket size, typically the original of a group of copies.
   Each document is compared with two of its leaders. This takes linear time and connects most of a group of any size.
3. Only buckets that still span several components are searched exhaustively, skipping comparisons within the largest
   component.
4. If a bucket is still oversized, as with pages that share a template, documents that can be matched by their rarest
   shingles are first moved into smaller buckets.

Both searches run in tiles of bounded size, each of which returns a spanning forest of its verified edges.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripplecast.llm.arrays import lists_to_matrix, lengths_to_offsets
from ripplecast.llm.components import connected_components
from ripplecast.llm.minhash import BitMinHash
from ripplecast.llm.rare_shingles import split_by_rare_shingles
from ripplecast.llm.tables import (
    Stored,
    has_duplicate_ids,
    write_and_measure,
    text_or_empty,
)

BLOCK_SHINGLES, BLOCK_DOCUMENTS = 2**19, 384
MAX_MINOR_BLOCKS = 4
TILE_ASSIGNMENT_COLUMNS = (
    "tile",
    "band",
    "doc_id",
    "component_id",
    "is_row",
    "is_column",
)


def near_duplicate_groups(
    documents: DataFrame,
    minhash: BitMinHash = BitMinHash(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` (its component's smallest id) and ``kept``.

    Texts are never truncated, and the similarity threshold is inclusive. A document with no words (null, empty or
    blank text) or a null id matches nothing and is kept. Rows with the same id and text are deduplicated into one
    row; different texts with the same id share a component. Extra columns are ignored, and empty input produces
    empty output. ``block_documents`` controls the tile size and does not affect the result.
    """
    return _build_groups(
        _deduplicate_rows(documents.select("doc_id", "text")), minhash, block_documents
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: BitMinHash = BitMinHash()
) -> DataFrame:
    """Return the documents that ``near_duplicate_groups`` marks as ``kept``, preserving all columns."""
    documents = _deduplicate_rows(documents)
    groups = _build_groups(documents, minhash, BLOCK_DOCUMENTS)
    duplicate_ids = write_and_measure(groups.filter("NOT kept").select("doc_id")).sized
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "anti"
    )


def _deduplicate_rows(documents: DataFrame) -> DataFrame:
    return (
        documents.dropDuplicates(["doc_id", "text"])
        if has_duplicate_ids(documents)
        else documents
    )


def _build_groups(
    documents: DataFrame, minhash: BitMinHash, block_documents: int
) -> DataFrame:
    sketches = write_and_measure(minhash.sketch(documents)).rows
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    equal_sets = valid_sketches.groupBy("set_digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n")
    )
    with_original = write_and_measure(equal_sets.filter("n > 1")).attach_to(
        valid_sketches, "set_digest", "left"
    )
    edges = with_original.filter("doc_id != original").select("doc_id", "original")

    deduplicated = with_original.filter("doc_id = coalesce(original, doc_id)")
    members = _shared_buckets(deduplicated, block_documents)
    if members.n_rows:
        search = _TileSearch(
            minhash,
            members.rows,
            _select_candidates(documents, sketches, members.rows),
            block_documents,
        )
        components = connected_components(search.confirm(search.seat_with_leaders()))
        edges = edges.union(components.rows).union(
            search.confirm(search.screen(search.seat_open_buckets(components)))
        )

    labelled = _with_components(
        sketches.select("doc_id", "n_shingles"), connected_components(edges)
    )
    return labelled.withColumn("kept", F.expr("doc_id <=> component_id"))


def _shared_buckets(sketches: DataFrame, block_documents: int) -> Stored:
    """Return the members of buckets that contain more than one document.

    ``load`` is the fraction of a block that a document occupies, and ``popularity`` is the total size of its buckets.
    """
    load = F.greatest(F.col("n_shingles") / BLOCK_SHINGLES, F.lit(1 / block_documents))
    members = sketches.select(
        "doc_id", load.alias("load"), F.posexplode("bands").alias("band", "bucket")
    )
    shared = write_and_measure(
        members.groupBy("bucket").count().filter("count > 1")
    ).attach_to(members, "bucket")
    return write_and_measure(
        shared.withColumn(
            "popularity", F.sum("count").over(Window.partitionBy("doc_id"))
        ).drop("count")
    )


def _select_candidates(
    documents: DataFrame, sketches: DataFrame, members: DataFrame
) -> DataFrame:
    """Materialise the candidates' texts and sketches so that later stages do not rescan the corpus."""
    ids = write_and_measure(members.select("doc_id").distinct()).sized
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        ids, "doc_id", "semi"
    )
    candidate_sketches = sketches.select("doc_id", "signature", "bands").join(
        ids, "doc_id", "semi"
    )
    return write_and_measure(
        candidate_sketches.join(texts.hint("merge"), "doc_id")
    ).rows


def _with_components(df: DataFrame, components: Stored) -> DataFrame:
    joined = df.join(components.sized, "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _block_id(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_blocks_col)


def _unresolved_buckets(members: DataFrame) -> Stored:
    """Return the buckets that span several components, with their ``largest`` component and block counts."""
    buckets = (
        members.groupBy("bucket", "component_id")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            F.max_by("component_id", "load").alias("largest"),
            F.ceil(F.max("load")).alias("n_major"),
            F.ceil(F.sum("load") - F.max("load")).alias("n_minor"),
        )
    )
    return write_and_measure(buckets.filter("n_minor > 0"))


@dataclass(frozen=True)
class _TileSearch:
    """Assigns documents to tiles (``TILE_ASSIGNMENT_COLUMNS``) and compares each tile's rows with its columns."""

    minhash: BitMinHash
    members: DataFrame
    candidates: DataFrame
    block_documents: int

    def seat_with_leaders(self) -> DataFrame:
        """Assign documents to tiles with a leader as the only row and a block of its followers as the columns."""
        signatures = self.candidates.select("doc_id", "signature").hint("merge")
        leaders = self.members.groupBy("bucket").agg(
            F.max(F.struct("popularity", "doc_id")).alias("leader"),
            F.ceil(F.sum("load")).alias("n_blocks"),
        )
        followers = (
            write_and_measure(leaders)
            .attach_to(self.members.select("doc_id", "bucket"), "bucket")
            .filter("doc_id != leader.doc_id")
            .groupBy("doc_id", "leader")
            .agg(F.max("n_blocks").alias("n_blocks"))
            .select(
                "doc_id",
                F.struct("leader", _block_id("n_blocks").alias("block")).alias("tile"),
            )
        )
        # Replicate the leader's signature to each of its tiles first, to avoid a skewed join on the leader's id.
        tile_leaders = (
            followers.select("tile", "tile.leader.doc_id")
            .distinct()
            .join(signatures, "doc_id")
        )
        selected = (
            followers.join(signatures, "doc_id")
            .join(
                tile_leaders.select("tile", F.col("signature").alias("leading")).hint(
                    "merge"
                ),
                "tile",
            )
            .withColumn("estimate", self.minhash.estimate("signature", "`leading`"))
            .filter(F.col("estimate") >= self.minhash.min_estimate)
            .groupBy(F.col("doc_id").alias("follower"))
            .agg(
                F.max(F.struct("estimate", "tile"))["tile"].alias("likeliest"),
                F.max("tile").alias("most_popular"),
            )
            .selectExpr("follower", "explode(array(likeliest, most_popular)) AS tile")
        )
        assigned = selected.selectExpr(
            "tile",
            "stack(2, tile.leader.doc_id, true, follower, false) AS (doc_id, is_row)",
        )
        return assigned.distinct().selectExpr(
            "*", "0 AS band", "doc_id AS component_id", "NOT is_row AS is_column"
        )

    def seat_open_buckets(self, components: Stored) -> DataFrame:
        """Assign documents to tiles that cover every cross-component pair within each bucket.

        Each bucket is split into minor blocks, followed by major blocks that hold its largest component.
        There is one tile for every pair of blocks in which at least one is minor.
        """
        members = _with_components(
            self.members.select("doc_id", "load", "band", "bucket"), components
        )
        unresolved_buckets = _unresolved_buckets(members)
        if not unresolved_buckets.rows.filter(
            F.col("n_minor") > MAX_MINOR_BLOCKS
        ).isEmpty():
            members = self._thin_out(
                unresolved_buckets.attach_to(members, "bucket")
            ).rows
            unresolved_buckets = _unresolved_buckets(members)
        is_major = F.col("component_id") == F.col("largest")
        n_minor = F.col("n_minor")
        n_paired_blocks = F.when(is_major, n_minor).otherwise(
            n_minor + F.col("n_major")
        )
        return (
            unresolved_buckets.attach_to(members, "bucket")
            .withColumn(
                "own",
                F.when(is_major, n_minor + _block_id("n_major")).otherwise(
                    _block_id("n_minor")
                ),
            )
            .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
            .withColumn(
                "tile",
                F.expr(
                    "struct(bucket, least(own, other) AS low, greatest(own, other) AS high)"
                ),
            )
            .selectExpr("*", "own <= other AS is_row", "own >= other AS is_column")
            .select(*TILE_ASSIGNMENT_COLUMNS)
        )

    def _thin_out(self, members: DataFrame) -> Stored:
        """Move documents from oversized buckets into smaller ones, where doing so cannot lose a match."""
        is_oversized = F.col("n_minor") > MAX_MINOR_BLOCKS
        oversized_docs = write_and_measure(
            members.filter(is_oversized)
            .groupBy("doc_id", "component_id")
            .agg(F.max("load").alias("load"))
        )
        texts = self.candidates.select("doc_id", "text").join(
            oversized_docs.sized, "doc_id", "semi"
        )
        buckets, covered_ids = split_by_rare_shingles(
            texts, self.minhash, self.block_documents
        )
        moved = buckets.join(oversized_docs.sized, "doc_id").withColumn(
            "band", F.lit(0)
        )
        remaining = members.filter(is_oversized).join(
            write_and_measure(covered_ids).sized, "doc_id", "anti"
        )
        return write_and_measure(
            members.filter(~is_oversized)
            .unionByName(remaining)
            .select(moved.columns)
            .union(moved)
        )

    def screen(self, assignments: DataFrame) -> DataFrame:
        """Keep the assignments that have a candidate match in their tile, without shuffling any text."""
        minhash = self.minhash

        def filter_assignments(tile: pa.Table) -> pa.Table:
            return tile.select(TILE_ASSIGNMENT_COLUMNS).take(
                np.unique(_candidate_pairs(minhash, tile))
            )

        with_signatures = assignments.join(
            self.candidates.drop("text").hint("merge"), "doc_id"
        )
        return with_signatures.groupBy("tile").applyInArrow(
            filter_assignments, assignments.schema
        )

    def confirm(self, assignments: DataFrame) -> DataFrame:
        """Return verified edges that connect the near duplicates within each tile."""
        minhash = self.minhash

        def find_edges(tile: pa.Table) -> pa.Table:
            # Sort so that task retries are deterministic: partial output from two different forests may not connect.
            return pa.table(
                dict(
                    zip(
                        ("one", "other"),
                        _spanning_edges(minhash, tile.sort_by("doc_id")).T,
                    )
                )
            )

        with_texts = assignments.join(self.candidates.hint("merge"), "doc_id")
        return with_texts.groupBy("tile").applyInArrow(
            find_edges, "one bigint, other bigint"
        )


def _candidate_pairs(
    minhash: BitMinHash, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of unconnected pairs that meet the estimated similarity threshold, ordered by left index.

    A pair that shares several bands is handled only by the tile for the first of them.
    """
    rows, columns = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_row", "is_column")
    )
    signatures = lists_to_matrix(tile["signature"])
    components = tile["component_id"].to_numpy()
    is_candidate = (
        minhash.estimates(signatures[rows], signatures[columns]) >= minhash.min_estimate
    )
    is_diagonal_tile = len(rows) + len(columns) > len(tile)
    is_candidate &= (np.less if is_diagonal_tile else np.not_equal)(
        components[rows, None], components[columns]
    )
    for band_keys in lists_to_matrix(tile["bands"]).T[: tile["band"][0].as_py()]:
        if is_candidate.any():
            is_candidate &= band_keys[rows, None] != band_keys[columns]
    row_indices, column_indices = np.nonzero(is_candidate)
    return rows[row_indices], columns[column_indices]


def _spanning_edges(minhash: BitMinHash, tile: pa.Table) -> np.ndarray:
    """Verify candidate pairs by exact Jaccard similarity, skipping pairs already connected by earlier edges."""
    left_indices, right_indices = _candidate_pairs(minhash, tile)
    ids = tile["doc_id"].to_numpy()
    components = tile["component_id"].to_numpy().copy()
    sets = minhash.shingle_sets(tile["text"].combine_chunks())
    sizes = np.array([len(shingles) for shingles in sets])
    vocabulary, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sets, last_seen_in = np.split(codes, lengths_to_offsets(sizes)[1:-1]), np.full(
        len(vocabulary), -1
    )

    edges = []
    unique_left, group_starts = np.unique(left_indices, return_index=True)
    for left, candidates in zip(unique_left, np.split(right_indices, group_starts[1:])):
        candidates = candidates[
            (components[candidates] != components[left]) & (sizes[candidates] > 0)
        ]
        if not len(candidates):
            continue
        last_seen_in[sets[left]] = left
        is_shared = (
            last_seen_in[np.concatenate([sets[right] for right in candidates])] == left
        )
        n_shared = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1]
        )
        for right in candidates[
            100 * n_shared
            >= minhash.min_percent * (sizes[left] + sizes[candidates] - n_shared)
        ]:
            if components[right] != components[left]:
                components[components == components[right]] = components[left]
                edges.append((ids[left], ids[right]))
    return np.array(edges, np.int64).reshape(-1, 2)
