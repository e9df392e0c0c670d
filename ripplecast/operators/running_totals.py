"""Running sums and dense ids over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripplecast.session import checkpoint


def with_running_totals(
    df: DataFrame, by: Sequence[str], order_by: Column, columns: Sequence[str]
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_X`` and the group total ``total_X`` for each X in ``columns``.

    Sums are grouped on ``by`` and ordered by ``order_by``, which must be unique within a group. A plain
    window would sort each group in a single task. Instead, rows are evenly range-partitioned and summed
    per partition, and groups that span partitions then add their subtotals from the other partitions.
    The partitioned rows are checkpointed so that both steps see the same partition boundaries.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*by, order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    join_key = F.struct("_slice", *by)

    # Only a partition's first and last groups can span partitions, so this has at most two rows per partition.
    group_window = Window.partitionBy(*by).orderBy("_slice")
    preceding_frame = group_window.rowsBetween(Window.unboundedPreceding, -1)
    group_frame = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned_df.groupBy("_slice", *by)
        .agg(*(F.sum(name).alias(name) for name in columns))
        .select(
            join_key.alias("_piece"),
            F.count("*").over(group_frame).alias("_n_slices"),
            *(
                F.sum(name).over(preceding_frame).alias(f"_earlier_{name}")
                for name in columns
            ),
            *(
                F.sum(name).over(group_frame).alias(f"_everywhere_{name}")
                for name in columns
            ),
        )
        .filter("_n_slices > 1")
    )

    local_window = Window.partitionBy("_slice", *by).orderBy(order_by)
    running_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_sums = partitioned_df.select(
        "*",
        *(F.sum(name).over(running_frame).alias(f"_so_far_{name}") for name in columns),
        *(F.sum(name).over(local_frame).alias(f"_whole_{name}") for name in columns),
    )
    return local_sums.join(
        F.broadcast(offsets), join_key == F.col("_piece"), "left"
    ).select(
        *df.columns,
        *(
            F.expr(f"_so_far_{name} + coalesce(_earlier_{name}, 0) AS running_{name}")
            for name in columns
        ),
        *(
            F.expr(f"coalesce(_everywhere_{name}, _whole_{name}) AS total_{name}")
            for name in columns
        ),
    )


def with_dense_ids(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Add consecutive zero-based ids as ``id_col``, ordered by the unique column ``key``."""
    single_group_df = df.withColumns({"_group": F.lit(0), "ones": F.lit(1)})
    numbered_df = with_running_totals(single_group_df, ["_group"], F.asc(key), ["ones"])
    return numbered_df.select(*df.columns, (F.col("running_ones") - 1).alias(id_col))
