"""Check the operators that distribute skewed data across tasks against brute-force reference results."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ripplecast.operators import lookup, order_statistics as selection, shards
from ripplecast.operators.bands import fit_quantile_bands
from ripplecast.operators.running_totals import with_dense_ids, with_running_totals
from ripplecast.operators.small_tables import create_small_dataframe
from ripplecast.session import configured
from tests.support import assert_same_rows, column

RNG = np.random.default_rng(1)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}
EDGE_CASE_SERIES = {
    "double": [
        RNG.standard_cauchy(3000),
        1700 + RNG.random(3000) * 1e-9,
        np.where(RNG.random(3000) < 0.6, 1.0, RNG.random(3000) * 2),
        2.0 ** -np.arange(1000),
        np.array([-np.inf, -1e308, -5e-324, 0.0, 5e-324, 1e308, np.inf]),
        np.array([4.0]),
    ],
    "bigint": [
        RNG.integers(-(2**63), 2**63 - 1, 3000),
        2**63 - 1 - RNG.integers(0, 500, 3000),
        RNG.integers(-2, 3, 3000),
    ],
}


@pytest.mark.parametrize("fine_bins", [selection.FINE_BINS, 16])
@pytest.mark.parametrize("kind", EDGE_CASE_SERIES)
def test_order_statistics_are_exact(spark, monkeypatch, kind, fine_bins):
    monkeypatch.setattr(selection, "FINE_BINS", fine_bins)
    series = EDGE_CASE_SERIES[kind]
    rows = [
        (series_id, value)
        for series_id, values in enumerate(series)
        for value in [*values.tolist(), None]
    ]

    def get_ranks(n):
        return [0, n // 7, n // 2, n - 1]

    stats = selection.compute_order_statistics(
        create_small_dataframe(spark, [*rows, (99, None)], f"series int, value {kind}"),
        get_ranks,
    )
    assert sorted(stats) == list(range(len(series)))
    for series_id, values in enumerate(series):
        assert stats[series_id].n_values == len(values)
        assert stats[series_id].at_rank == {
            rank: np.sort(values)[rank] for rank in get_ranks(len(values))
        }


@pytest.mark.parametrize(
    "values",
    [[5], [3, 3, 3], [None], [1, None, 2, 2, 2, 2, 3, 9, 9, 10, 11], list(range(23))],
)
def test_quantile_bands_match_fraction_of_smaller_values(spark, values):
    df = create_small_dataframe(spark, enumerate(values), "row_id int, value bigint")
    non_null = [value for value in values if value is not None]
    expected = [
        (
            0
            if v is None
            else 1 + 5 * sum(other < v for other in non_null) // len(non_null)
        )
        for v in values
    ]
    assert (
        column(df.withColumn("band", fit_quantile_bands(df, "value", 5)), "band")
        == expected
    )


def test_running_totals_span_partitions_and_group_null_keys_separately(spark):
    team_expr = "if(id % 3 = 0, NULL, if(id % 3 = 1, -1, id % 200))"
    df = spark.range(3000).selectExpr("id", f"{team_expr} AS team", "id % 7 AS n")
    with configured(spark, NO_COALESCE_CONF):
        result_pdf = (
            with_running_totals(df, ["team"], F.desc("id"), ["n"])
            .toPandas()
            .sort_values("id", ascending=False)
        )
    by_team = result_pdf.groupby("team", dropna=False)["n"]
    assert len(result_pdf) == 3000
    assert result_pdf["running_n"].equals(by_team.cumsum())
    assert result_pdf["total_n"].equals(by_team.transform("sum"))


def test_dense_ids_have_no_gaps(spark):
    with configured(spark, NO_COALESCE_CONF):
        numbered_df = with_dense_ids(
            spark.range(2000).selectExpr("md5(string(id)) AS key"), "key", "number"
        )
        assert column(numbered_df, "number", "key") == list(range(2000))


@pytest.mark.parametrize(
    "hot_key", ["1", "-1", "NULL"], ids=["matched", "missing", "null"]
)
def test_lookup_join_avoids_hot_key_skew_when_table_is_too_large_to_broadcast(
    spark, monkeypatch, hot_key
):
    monkeypatch.setattr(lookup, "HOT_KEYS", 3)
    skewed_df = spark.range(9000, numPartitions=8).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(8000).selectExpr("id AS key", "2 * id AS value")
    with configured(spark, NO_COALESCE_CONF):
        for how in ("inner", "left"):
            joined_df = lookup.lookup_join(skewed_df, lookup_df, "key", 10**12, how)
            assert_same_rows(
                joined_df.toArrow(), skewed_df.join(lookup_df, "key", how).toArrow()
            )
            assert (
                joined_df.select(F.spark_partition_id()).toPandas().value_counts().max()
                < 1000
            )


def test_shard_sums_are_exact_with_deep_tree_aggregation(spark, monkeypatch):
    values = RNG.integers(0, 100, (500, 3))
    df = spark.createDataFrame(
        pa.table({"row_id": np.arange(500), "vector": values.tolist()})
    )
    vector_shards = shards.Shards(
        shards.shuffle_into_shards(df, ["row_id"], 11, seed=0).select("vector"), 11
    )
    monkeypatch.setattr(shards, "FAN_IN", 2)
    totals = vector_shards.sum_batches(lambda vectors: {"sum": vectors.sum(axis=0)})
    np.testing.assert_array_equal(totals["sum"], values.sum(axis=0))


@pytest.mark.parametrize("n_rows", [0, 5_000, 10**6, 10**8 + 1, 10**12])
def test_shard_count_is_at_least_two_and_bounds_shard_size(n_rows):
    assert shards.choose_shard_count(n_rows) >= max(2, n_rows / shards.FULL_SHARD_ROWS)
