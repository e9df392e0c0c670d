"""The token co-occurrence matrix, stored as an edge table with one row per unordered pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplecast.functions.tokens import TEXT_COLUMN, token_array, tokenize
from ripplecast.functions.vectors import dot
from ripplecast.operators.lookup import lookup_join
from ripplecast.operators.vocabulary import deduplicate_texts
from ripplecast.operators.word_vectors import WordVectors
from ripplecast.session import checkpoint, shuffle_partitions

DEFAULT_WINDOW = 10
# The exponent (alpha) and cutoff (x_max) of the GloVe weighting function.
IMPORTANCE_POWER = 0.75
FULL_IMPORTANCE_WEIGHT = 100.0
# 2^14 registers give a standard error below 1%.
SKETCH_PRECISION = 14
SKETCH_MERGE_GROUPS = 256


def _count_pairs_by_distance(log: DataFrame, window: int) -> DataFrame:
    """Return ``(token_a, token_b, distance, copies)`` for each pair of different tokens at most ``window`` apart.

    A tweet is logged once per reader, so texts are deduplicated and counted before being expanded. Pairs
    come from zipping a text with itself shifted by each distance, which is linear in the text length.
    """
    if window < 1:
        raise ValueError(f"The window must be at least 1, not {window}")
    texts = (
        deduplicate_texts(log)
        # Repartition explicitly: AQE would size partitions by the input texts, not by the exploded pairs.
        .repartition(
            shuffle_partitions(log.sparkSession), F.xxhash64(TEXT_COLUMN)
        ).select("copies", tokenize(F.col(TEXT_COLUMN)).alias("tokens"))
    )
    pairs_sql = "arrays_zip(slice(tokens, 1, size(tokens) - distance), slice(tokens, distance + 1, size(tokens)))"
    return (
        texts.selectExpr("*", f"explode(sequence(1, {window})) AS distance")
        .filter("distance < size(tokens)")
        .selectExpr("distance", "copies", f"inline({pairs_sql}) AS (earlier, later)")
        .filter("earlier <> later")
        .selectExpr(
            "least(earlier, later) AS token_a",
            "greatest(earlier, later) AS token_b",
            "distance",
            "copies",
        )
    )


def count_cooccurrences(log: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Return ``(token_a, token_b, weight)``. Different tokens at distance d <= ``window`` in a log row add 1/d."""
    return (
        _count_pairs_by_distance(log, window)
        .groupBy("token_a", "token_b")
        .agg(F.expr("sum(copies / distance) AS weight"))
    )


def estimate_matrix_size(log: DataFrame, max_window: int = DEFAULT_WINDOW) -> DataFrame:
    """Estimate the matrix size for each window up to ``max_window`` without building the matrix.

    Builds a HyperLogLog sketch of the pairs at each distance, using distance 0 for individual tokens,
    then unions the sketches within each window. Pairs are never shuffled, and sketches are merged
    in two stages so that no single task receives them all.
    """
    pairs = _count_pairs_by_distance(log, max_window).selectExpr(
        "distance", "xxhash64(token_a, token_b) AS item", "copies"
    )
    tokens = log.select(F.explode(token_array(log)).alias("token")).selectExpr(
        "0", "xxhash64(token)", "0"
    )
    all_distances = log.sparkSession.range(max_window + 1, numPartitions=1).selectExpr(
        "int(id)", "NULL", "0"
    )
    sketches = (
        pairs.union(tokens)
        .union(all_distances)
        .withColumn("merge_group", F.spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("distance", "merge_group")
        .agg(
            F.hll_sketch_agg("item", SKETCH_PRECISION).alias("sketch"),
            F.sum("copies").alias("n_pairs"),
        )
        .groupBy("distance")
        .agg(
            F.hll_union_agg("sketch").alias("sketch"), F.sum("n_pairs").alias("n_pairs")
        )
    )
    windows = sketches.selectExpr(
        "*", f"explode(sequence(greatest(distance, 1), {max_window})) AS window_size"
    )
    return windows.groupBy("window_size").agg(
        F.expr("sum(n_pairs) AS n_position_pairs"),
        F.expr(
            "hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE distance > 0)) AS approx_pairs"
        ),
        F.expr(
            "hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE distance = 0)) AS approx_tokens"
        ),
    )


def pair_importance(weight: Column) -> Column:
    return F.least(F.lit(1.0), (weight / FULL_IMPORTANCE_WEIGHT) ** IMPORTANCE_POWER)


def loss_by_token(pairs: DataFrame, vectors: WordVectors) -> DataFrame:
    """Compute the per-token GloVe loss of ``vectors`` on in-vocabulary pairs. Each pair counts toward both tokens."""
    if not vectors.is_small:
        pairs = checkpoint(pairs)
    for side in "ab":
        lookup_df = vectors.table.selectExpr(
            *(f"{name} AS {name}_{side}" for name in ("token", "vector", "bias"))
        )
        pairs = lookup_join(pairs, lookup_df, f"token_{side}", vectors.n_bytes)
    error = dot("vector_a", "vector_b", vectors.width) + F.expr(
        "bias_a + bias_b - ln(weight)"
    )
    return (
        pairs.select(
            "token_a",
            "token_b",
            pair_importance(F.col("weight")).alias("importance"),
            error.alias("error"),
        )
        .selectExpr(
            "explode(array(token_a, token_b)) AS token",
            "importance",
            "importance * error * error AS loss",
        )
        .groupBy("token")
        .agg(
            F.count("*").alias("n_pairs"),
            F.sum("importance").alias("importance"),
            F.sum("loss").alias("loss"),
        )
    )
