"""Join a large, skewed table to a lookup table with a unique join key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplecast.operators.small_tables import top_n_rows
from ripplecast.session import checkpoint

MAX_BROADCAST_BYTES_KEY = "spark.ripplecast.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
HOT_KEYS, MAX_RANKED_KEYS = 5_000, 100_000


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    return n_bytes <= int(
        spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def broadcast_if_small(table: DataFrame, n_bytes: int) -> DataFrame:
    """Hint a broadcast or sort-merge join by measured size. Spark can badly underestimate compressed inputs."""
    return table.hint(
        "broadcast" if fits_broadcast(table.sparkSession, n_bytes) else "merge"
    )


def lookup_join(
    rows: DataFrame, table: DataFrame, key: str, table_bytes: int, how: str = "inner"
) -> DataFrame:
    """Inner or left join on ``key``, which is unique in ``table`` but may be heavily skewed in ``rows``.

    Broadcasts ``table`` if its measured size allows; otherwise falls back to ``skewed_join``.
    """
    if fits_broadcast(rows.sparkSession, table_bytes):
        return rows.join(F.broadcast(table), key, how)
    return skewed_join(rows, table, key, how)


def skewed_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join skewed ``rows`` to a lookup ``table`` of any size.

    Only the lookup rows for up to ``HOT_KEYS`` frequent keys are broadcast. The remaining rows use a shuffle join
    in which no key, whether null, unmatched or matched, can account for more than 1/``HOT_KEYS`` of all rows.
    """
    # Fewer than n keys can each have more than 1/n of the rows, which bounds the input to the single ranking task.
    frequent_keys = (
        rows.groupBy(key)
        .count()
        .filter(F.col("count") > rows.count() // MAX_RANKED_KEYS)
    )
    top_keys = top_n_rows(frequent_keys, HOT_KEYS, F.desc("count"), key)
    hot_keys = F.broadcast(checkpoint(top_keys.select(F.col(key).alias("_hot"))))
    is_hot = F.col(key).eqNullSafe(F.col("_hot"))
    hot_df = rows.join(hot_keys, is_hot, "semi").join(
        F.broadcast(table.join(hot_keys, is_hot, "semi")), key, how
    )
    cold_df = rows.join(hot_keys, is_hot, "anti").join(table.hint("merge"), key, how)
    return hot_df.unionByName(cold_df)
