"""Equal-frequency binning into quantile bands, such as author popularity quintiles."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplecast.operators.order_statistics import compute_order_statistics


def fit_quantile_bands(df: DataFrame, column: str, n_bands: int) -> Column:
    """Return a band expression: 1 + floor(``n_bands`` * fraction of strictly smaller values), or 0 for null.

    Equal values share a band. A value is in band k + 1 or higher exactly when it exceeds one order statistic,
    so computing those few thresholds avoids ranking the whole table.
    """

    def get_threshold_ranks(n_values: int) -> list[int]:
        return [
            math.ceil(Fraction(k * n_values, n_bands)) - 1 for k in range(1, n_bands)
        ]

    stats = compute_order_statistics(
        df.selectExpr("0 AS series", f"{column} AS value"), get_threshold_ranks
    ).get(0)
    thresholds = (
        [stats.at_rank[rank] for rank in get_threshold_ranks(stats.n_values)]
        if stats
        else []
    )
    band = sum(
        ((F.col(column) > threshold).cast("int") for threshold in thresholds), F.lit(1)
    )
    return F.when(F.col(column).isNull(), 0).otherwise(band)
