"""Distinguish revisions of a document from unrelated documents by comparing fingerprints."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ripplecast.llm.scaled_sketch import (
    ScaledSketch,
    to_base64,
    containment,
    jaccard_similarity,
)
from ripplecast.llm.tables import text_or_empty
from ripplecast.operators.small_tables import top_n_rows
from ripplecast.session import shuffle_partitions

IDS_PER_RANGE = 50


def with_next_text(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``next_text`` by ascending id, wrapping around from the last to the first.

    Ids are range-partitioned into roughly equal sizes. The first document of each range is replicated to the previous
    range (flagged ``is_guest``), so one shuffle and a window per range suffice. Rows with the same id are ordered by
    text, and a row with a null id gets its own text as ``next_text``.
    """
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    ids = texts.select("doc_id").dropna()
    sampled_ids = top_n_rows(
        ids,
        IDS_PER_RANGE * shuffle_partitions(documents.sparkSession),
        F.xxhash64("doc_id"),
    )
    split_points = sorted(row.doc_id for row in sampled_ids.collect())[
        IDS_PER_RANGE::IDS_PER_RANGE
    ]
    range_starts = np.unique([ids.agg(F.min("doc_id")).first()[0] or 0, *split_points])

    @F.arrow_udf("range int, is_first boolean")
    def assign_range(doc_ids: pa.Array) -> pa.Array:
        values = doc_ids.fill_null(range_starts[0]).to_numpy()
        range_ids = (
            np.searchsorted(range_starts, values, side="right").astype(np.int32) - 1
        )
        return pa.StructArray.from_arrays(
            [range_ids, range_starts[range_ids] == values], ["range", "is_first"]
        )

    replicated = texts.withColumn("place", assign_range("doc_id")).selectExpr(
        "*",
        "explode(if(place.is_first AND doc_id IS NOT NULL, array(0, 1), array(0))) AS is_guest",
    )
    replicated = replicated.selectExpr(
        "doc_id",
        "text",
        "is_guest",
        f"pmod(place.range - is_guest, {len(range_starts)}) AS range",
    )
    next_text = F.lead("text").over(
        Window.partitionBy("range").orderBy("is_guest", "doc_id", "text")
    )
    paired = replicated.repartitionById(len(range_starts), "range").select(
        "*",
        F.when(F.isnull("doc_id"), F.col("text"))
        .otherwise(next_text)
        .alias("next_text"),
    )
    return paired.filter("is_guest = 0").select("doc_id", "text", "next_text")


def compare_revisions(
    texts: DataFrame, sketch: ScaledSketch = ScaledSketch()
) -> DataFrame:
    """Estimate the similarity of each row's ``text`` to its ``edited_text`` and, as a baseline, to its ``next_text``.

    The output includes fingerprints of the first two. Null texts are treated as empty, two empty texts have similarity
    1, and long texts are not truncated. Rows are processed independently, even with null or duplicate ids, and other
    columns are ignored.
    """
    fingerprints = texts.select(
        "doc_id",
        F.length(text_or_empty()).cast("bigint").alias("n_chars"),
        F.sha2(text_or_empty("edited_text"), 256).alias("edited_sha256"),
        sketch.fingerprint("text").alias("own"),
        sketch.fingerprint("edited_text").alias("edited"),
        sketch.fingerprint("next_text").alias("following"),
    )
    return fingerprints.select(
        *("doc_id", "n_chars", "edited_sha256"),
        to_base64("own").alias("fingerprint"),
        to_base64("edited").alias("edited_fingerprint"),
        jaccard_similarity("own", "edited").alias("near_edited"),
        jaccard_similarity("own", "following").alias("near_next"),
        containment(sketch.rescale("own"), "edited").alias("contained_in_edited"),
    )
