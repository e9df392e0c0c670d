"""Prefix filtering: bucket documents by their rarest shingles, missing no similar pair (Chaudhuri et al., ICDE 2006).

Sort every shingle set in the same global order, rarest first. At similarity threshold t, a set of size n shares at
least t * n shingles with any similar set, so the first shared shingle is among its first n - t * n + 1, its prefix.
Dissimilar documents that share a template have only their own text in their prefixes, so they yield few candidate pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ripplecast.llm.arrays import chunk_slices, list_array, lengths_to_offsets
from ripplecast.llm.minhash import BitMinHash
from ripplecast.llm.tables import document_key, write_and_measure


def split_by_rare_shingles(
    documents: DataFrame, minhash: BitMinHash, max_doc_freq: int
) -> tuple[DataFrame, DataFrame]:
    """Return small buckets (``doc_id``, ``bucket``) and each ``doc_id`` whose similar pairs they fully cover.

    A shingle is rare if it occurs in at most ``max_doc_freq`` of the ``documents``, which also bounds the bucket size.
    """

    @F.arrow_udf("array<bigint>")
    def extract_shingles(texts: pa.Array) -> pa.Array:
        sets = [
            shingles
            for chunk in chunk_slices(texts)
            for shingles in minhash.shingle_sets(texts[chunk])
        ]
        return list_array(
            np.concatenate(sets).view(np.int64),
            lengths_to_offsets([len(shingles) for shingles in sets]),
        )

    sets = documents.select(
        document_key().alias("key"), extract_shingles("text").alias("shingles")
    )
    shingles = write_and_measure(
        sets.selectExpr(
            "key", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
        )
    ).rows
    doc_freqs = write_and_measure(
        shingles.groupBy("shingle").count().filter("count > 1")
    )
    rank = F.row_number().over(Window.partitionBy("key").orderBy("count", "shingle"))
    ranked = (
        doc_freqs.attach_to(shingles, "shingle", "left")
        .fillna({"count": 1})
        .withColumn("rank", rank)
    )
    in_prefix = 100 * (F.col("rank") - 1) <= (100 - minhash.min_percent) * F.col("size")
    prefixes = write_and_measure(
        ranked.filter(in_prefix).select("key.doc_id", "shingle", "count")
    ).rows

    rare = prefixes.filter(F.col("count").between(2, max_doc_freq))
    buckets = (
        rare.groupBy("shingle")
        .agg(F.array_sort(F.collect_set("doc_id")).alias("ids"))
        .select("ids")
        .distinct()
    )
    covered_docs = (
        prefixes.groupBy("doc_id")
        .agg(F.max("count").alias("count"))
        .filter(F.col("count") <= max_doc_freq)
    )
    return buckets.selectExpr(
        "explode(ids) AS doc_id", "xxhash64(ids) AS bucket"
    ), covered_docs.select("doc_id")
